"""Check that the Python examples in the package README run unmodified."""

import re
from pathlib import Path

from tallyplane import llm


def test_examples_run(spark, sample_dir, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    examples = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    assert examples
    exec(
        "\n".join(examples), {"spark": spark, "data": sample_dir, "out": str(tmp_path)}
    )
