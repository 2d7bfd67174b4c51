"""Intermediate results are written to shared storage, and session settings are restored after use."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyplane import workspace
from tallyplane.settings import configured, session_defaults


def test_checkpoints_and_scratch_folders_are_created_in_shared_folder(spark):
    shared_folder = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    checkpoints_before = set(shared_folder.glob("*/rdd-*"))
    materialized = workspace.measure(spark.range(5), total=F.sum("id"))
    assert (materialized.rows, materialized.totals) == (5, {"total": 10})
    assert len(set(shared_folder.glob("*/rdd-*")) - checkpoints_before) == 1
    first, second = (
        Path(workspace.create_scratch_folder(spark, "test")) for _ in range(2)
    )
    assert first != second and first.parent == second.parent == shared_folder


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_session_defaults_preserve_explicit_settings_and_reset_on_exit(spark):
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    with configured(spark, {explicit_key: "1"}):
        with session_defaults(spark, {explicit_key: "2", unset_key: "2"}):
            assert [spark.conf.get(key) for key in (explicit_key, unset_key)] == [
                "1",
                "2",
            ]
        assert [spark.conf.get(key, None) for key in (explicit_key, unset_key)] == [
            "1",
            None,
        ]


def test_materializing_to_files_bounds_partition_size_and_cleans_up_on_exit(spark):
    shared_folder = Path(workspace.get_shared_folder(spark))
    open_cost_key = "spark.sql.files.openCostInBytes"
    state_before = set(shared_folder.iterdir()), spark.conf.get(open_cost_key, None)
    with workspace.measured_in_files(
        spark.range(25, numPartitions=1), file_rows=10
    ) as materialized:
        partition_counts = (
            materialized.frame.groupBy(F.spark_partition_id()).count().collect()
        )
    assert materialized.rows == 25 and sorted(
        row["count"] for row in partition_counts
    ) == [5, 10, 10]
    with pytest.raises(KeyError), workspace.measured_in_files(
        spark.range(1), file_rows=10
    ):
        raise KeyError
    assert (
        set(shared_folder.iterdir()),
        spark.conf.get(open_cost_key, None),
    ) == state_before
