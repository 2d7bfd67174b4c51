"""Loads are idempotent and atomic: an interrupted load leaves the table unchanged."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyplane.jobs.artists import merge_dump
from tallyplane.jobs.deliveries import (
    moments_table,
    split_into_monthly_loads,
    upsert_table,
)
from tallyplane.jobs.vector_index import VectorIndex
from tallyplane.ml.lsh import HyperplaneLSHModel
from tallyplane.operators import bucket_search, hashing, similarity
from tallyplane.operators.moments import partial_moments
from tallyplane.settings import BROADCAST_BYTES, TILE_ROWS, configured
from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.snapshots import SnapshotTable
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_physical_plan, write_files

LOAD_SCHEMA = "key string, x double"


def test_failed_load_is_not_visible_and_committed_load_is_skipped(spark, tmp_path):
    january_df = create_local_dataframe(spark, [("a", 1), ("a", 3)], LOAD_SCHEMA)
    february_df = create_local_dataframe(spark, [("a", 5), ("b", 2)], LOAD_SCHEMA)
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "if(id < 8, 1D, raise_error('outage')) AS x"
    )
    table = moments_table(spark, str(tmp_path), ["key"])
    assert table.read() is None
    table.append("2025/01", partial_moments(january_df, "x", ["key"]))
    with pytest.raises(Exception, match="outage"):
        table.append("2025.02", partial_moments(failing_df, "x", ["key"]))

    reopened = moments_table(spark, str(tmp_path), ["key"])
    assert_rows_equal(reopened.read(), [("a", 2, 2.0, 2.0)])
    reopened.append("2025/01", partial_moments(failing_df, "x", ["key"]))
    reopened.append("2025.02", partial_moments(february_df, "x", ["key"]))
    assert reopened.loads() == ["2025/01", "2025.02"]
    assert_rows_equal(reopened.read(), [("a", 3, 3.0, 4.0), ("b", 1, 2.0, None)])


@pytest.mark.parametrize("sequence", [(0, 1), (1, 0, 1, 0)])
def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, sequence):
    loads = [[("a", 1), ("a", 4), ("b", None)], [("a", 2), ("b", 3), ("c", None)]]
    table = upsert_table(spark, str(tmp_path), ["key"], [F.desc("x")])
    for load_id, load_index in enumerate(sequence):
        table.append(
            str(load_id), create_local_dataframe(spark, loads[load_index], LOAD_SCHEMA)
        )
    assert_rows_equal(table.read(), [("a", 4.0), ("b", 3.0), ("c", None)])


def test_small_loads_are_compacted_without_rewriting_large_base(spark, tmp_path):
    def open_table():
        return upsert_table(spark, str(tmp_path), ["key"], [F.desc("x")])

    open_table().append(
        "base", spark.range(50_000).selectExpr("string(id) AS key", "rand(1) AS x")
    )
    (base_folder,) = open_table().folders()
    for load_id in range(1, 18):
        open_table().append(
            str(load_id),
            create_local_dataframe(spark, [(str(load_id % 5), load_id)], LOAD_SCHEMA),
        )
        oldest_folder, *newer_folders = open_table().folders()
        assert (
            oldest_folder == base_folder
            and len(newer_folders) < 9
            and spark.read.parquet(newer_folders[-1]).count() <= 5
        )
    assert open_table().read().count() == 50_000
    assert_rows_equal(
        open_table().read().filter("x >= 1"),
        [(str(n % 5), float(n)) for n in range(13, 18)],
    )


def test_monthly_split_scans_source_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    days_df = spark.range(365).selectExpr("date_add(DATE'2025-01-01', int(id)) AS day")
    loads = split_into_monthly_loads(
        days_df.mapInArrow(count_rows, days_df.schema), "day"
    )
    monthly_counts = [(month, load_df.count()) for month, load_df in loads]
    assert (
        monthly_counts[:2] == [("2025-01", 31), ("2025-02", 28)]
        and len(monthly_counts) == 12
    )
    assert rows_read.value == 365


def test_merging_dump_twice_preserves_columns_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic artist records, including malformed lines.
    lines = [
        "head",
        "x,,old,,,,,1,1,true",
        'x,,"new, name",,,,,2,n/a,',
        ",,no id,,,,,1,1,",
        "y,1",
    ]
    dump_path = write_files(tmp_path / "dump", {"a.csv": "\n".join(lines)})
    table = SnapshotTable(spark, str(tmp_path / "artists"))
    expected_row = ("x", None, "new, name", None, None, None, None, 2, None, None)
    for load_id, outcome in enumerate(["inserted", "updated"]):
        merge_dump(
            spark,
            dump_path,
            table,
            f"dump {load_id}",
            str(tmp_path / f"records{load_id}"),
        )
        assert_rows_equal(table.read(), [(*expected_row, outcome)])
    assert (
        spark.read.parquet(str(tmp_path / "records0" / "status=quarantined")).count()
        == 2
    )


def test_index_add_is_idempotent(any_limits, tmp_path):
    def make_vectors_df(*rows):
        return create_local_dataframe(any_limits, rows, "id int, vector array<double>")

    model = HyperplaneLSHModel(planes=[[1, 0], [0, 1]])
    VectorIndex.create(make_vectors_df((1, [1, 1])), model, str(tmp_path))
    index = VectorIndex(any_limits, str(tmp_path))
    batch_df = make_vectors_df((2, [3, 3]), (3, [-1, 0]))
    assert_rows_equal(index.nearest(batch_df, k=1), [(2, 1, 0.0, 1)])
    index.add(batch_df)
    index.add(batch_df)
    assert_rows_equal(
        index.entries().drop("vector"), [(1, [1, 1]), (2, [1, 1]), (3, [-1, 0])]
    )
    assert_rows_equal(index.nearest(batch_df, k=1), [(2, 1, 0.0, 1), (3, 3, 0.0, 1)])


def test_large_query_batch_uses_bucketed_index_scans(cramped, tmp_path, monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(300, 6))
    matrix[::3] = matrix[0]
    df = create_local_dataframe(
        cramped, enumerate(matrix), "id long, vector array<double>"
    )
    first_df, second_df, queries_df = (
        df.filter(f"id % 4 {condition}") for condition in ("< 2", "= 2", "= 3")
    )
    planes = hashing.generate_ternary_planes(tables=5, depth=2, dimension=6, seed=1)
    index = VectorIndex.create(
        first_df, HyperplaneLSHModel(planes=planes), str(tmp_path)
    )
    files_before = set(tmp_path.rglob("part-*"))
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(StoragePath, "make_marker", lambda path: None)
        index.add(second_df)
    assert index.entries().count() == 150
    index.add(second_df)
    assert index.entries().count() == 225 and files_before < set(
        tmp_path.rglob("part-*")
    )

    plans = []
    original_measure = bucket_search.measure

    def spy_measure(df, **totals):
        plans.append(get_physical_plan(df))
        return original_measure(df, **totals)

    monkeypatch.setattr(bucket_search, "measure", spy_measure)
    result_df = index.nearest(queries_df, k=3)
    with configured(cramped, {BROADCAST_BYTES: "1000000"}):
        expected = similarity.find_nearest_neighbors(
            queries_df, first_df.union(second_df), planes, 3
        ).collect()
    assert_rows_equal(result_df, expected)
    bucketed_tables = re.findall(
        r"Bucketed: true\nLocation: .*/(\w+)]",
        get_physical_plan(result_df) + "".join(plans),
    )
    assert set(bucketed_tables) == {"codes", "entries"}


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def _make_batches_and_model(spark):
    """Return two vector DataFrames and an LSH model. A third of the rows share the same vector."""
    matrix = np.random.default_rng(0).normal(size=(600, 6))
    matrix[::3] = matrix[0]
    df = create_local_dataframe(
        spark, enumerate(matrix), "id long, vector array<double>"
    )
    planes = hashing.generate_ternary_planes(tables=5, depth=2, dimension=6, seed=1)
    return (
        df.filter("id < 150"),
        df.filter("id >= 150"),
        HyperplaneLSHModel(planes=planes),
    )


def test_load_shuffles_once_per_index_table_and_adds_one_file_per_shard(
    spark, tmp_path, monkeypatch
):
    first_df, second_df, model = _make_batches_and_model(spark)
    shuffle_counts = []
    original_insert_into = DataFrameWriter.insertInto

    def spy_insert_into(writer, table_name):
        shuffle_counts.append(_count_shuffles(get_physical_plan(writer._df)))
        original_insert_into(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert_into)
    VectorIndex.create(first_df, model, str(tmp_path), shards=3).add(second_df)
    # The check against existing IDs has already partitioned the new vectors by shard.
    assert shuffle_counts == [1, 1, 0, 1]
    assert [
        len(list(tmp_path.glob(f"{subfolder}/part-*")))
        for subfolder in ("entries", "codes")
    ] == [6, 6]


def test_query_batch_codes_are_shuffled_once(spark, tmp_path, monkeypatch):
    queries_df, indexed_df, model = _make_batches_and_model(spark)
    expected = similarity.find_nearest_neighbors(
        queries_df, indexed_df, model.getPlanes(), 3
    ).collect()
    shuffle_counts = []
    original_matches = bucket_search._matches

    def spy_matches(tiles_df, *args):
        shuffle_counts.append(_count_shuffles(get_physical_plan(tiles_df)))
        return original_matches(tiles_df, *args)

    monkeypatch.setattr(bucket_search, "_matches", spy_matches)
    with configured(spark, {BROADCAST_BYTES: "4000", TILE_ROWS: "32"}):
        index = VectorIndex.create(indexed_df, model, str(tmp_path), shards=3)
        assert_rows_equal(index.nearest(queries_df, k=3), expected)
    assert shuffle_counts[0] == 1


def test_oversized_batch_uses_more_tasks_than_shards(spark, tmp_path):
    indexed_df, batch_df, model = _make_batches_and_model(spark)
    expected = similarity.find_nearest_neighbors(
        batch_df, indexed_df, model.getPlanes(), 3
    ).collect()
    with configured(spark, {BROADCAST_BYTES: "4000", TILE_ROWS: "16"}):
        index = VectorIndex.create(indexed_df, model, str(tmp_path), shards=2)
        assert_rows_equal(index.nearest(batch_df, k=3), expected)
        files_before = set(tmp_path.glob("codes/part-*"))
        index.add(batch_df)
    task_ids = [
        file.name.split("-")[1]
        for file in set(tmp_path.glob("codes/part-*")) - files_before
    ]
    assert len(task_ids) == len(set(task_ids)) > 2


def test_index_handles_null_ids_duplicate_ids_and_empty_batches(any_limits, tmp_path):
    def make_vectors_df(*rows):
        return create_local_dataframe(any_limits, rows, "id int, vector array<double>")

    model = HyperplaneLSHModel(planes=[[1, 0], [0, 1]])
    index = VectorIndex.create(make_vectors_df(), model, str(tmp_path))
    batch_df = make_vectors_df((1, [1, 1]), (1, [1, 1]), (None, [-1, -1]), (2, [0, 0]))
    for df in (batch_df, make_vectors_df(), batch_df):
        index.add(df)
    assert_rows_equal(
        index.entries().select("id"), [(1,), (1,), (2,), (None,), (None,)]
    )
    queries_df = make_vectors_df(*((i, [i, i]) for i in range(10)))
    assert_rows_equal(
        index.nearest(queries_df, 1, 0.1), [(i, 1, 0.0, 1) for i in range(1, 10)]
    )
