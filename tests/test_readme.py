"""Tests that the Python examples in the README run unmodified."""

import re
from pathlib import Path


def test_examples_run(spark, sample_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    exec(
        "\n".join(examples), {"spark": spark, "data": sample_dir, "out": str(tmp_path)}
    )
