"""Recovery tests that restart each streaming job after every micro-batch and reprocess that batch."""

import math
import os
from datetime import date

import numpy as np
import pytest

from tallyplane.ml.linear import LinearModel
from tallyplane.operators.hashing import exact_search_planes
from tallyplane.plans import streams, streams_sql
from tallyplane.settings import ROCKSDB_STATE_STORE_CONF, session_defaults
from tallyplane.sources.tables import read_table, create_local_dataframe, table_path
from tallyplane.streaming import learning, scoring, statistics
from tallyplane.streaming.replay import feed_parquet_files, feed_rows, replay
from tallyplane.streaming.sinks import read_result, checkpointed_writer
from tests import brute_force as brute
from tests.support import assert_matches_sql, assert_rows_equal

POINTS_SCHEMA = "features array<double>, label double"


@pytest.fixture
def deliver(cramped, tmp_path):
    """Provide a function that runs a job on one micro-batch and returns the job's folder.

    The latest checkpoint commit is then deleted and the job rerun. This simulates a crash between
    writing output and committing the batch, which makes a non-idempotent sink duplicate rows.
    """
    input_folder = str(tmp_path / "inbox")
    job_folder = tmp_path / "job"

    def run_job(job, schema):
        writer = job(
            cramped.readStream.schema(schema).parquet(input_folder), str(job_folder)
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def process_and_replay_batch(job, schema, rows):
        create_local_dataframe(cramped, rows, schema).coalesce(1).write.parquet(
            input_folder, mode="append"
        )
        run_job(job, schema)
        latest_commit = max((job_folder / "progress" / "commits").glob("[0-9]"))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
        run_job(job, schema)
        return str(job_folder)

    return process_and_replay_batch


def test_running_moments(spark, deliver):
    def job(values_df, folder):
        return statistics.running_moments(values_df, "x", folder)

    assert_rows_equal(
        read_result(spark, deliver(job, "x double", [(1,), (None,)])), [(1, 1.0, None)]
    )
    assert_rows_equal(
        read_result(spark, deliver(job, "x double", [(3,), (5,)])), [(3, 3.0, 4.0)]
    )


def test_running_top_tags_retains_counts_outside_top_k(spark, deliver):
    def job(tags_df, folder):
        return statistics.running_top_tags(tags_df, "tags", 1, folder)

    assert_rows_equal(
        read_result(spark, deliver(job, "tags string", [("a;a;a;b;b",)])), [("a", 3)]
    )
    assert_rows_equal(
        read_result(spark, deliver(job, "tags string", [("b; b",)])), [("b", 4)]
    )


def test_running_idf(spark, deliver):
    def job(docs_df, folder):
        return statistics.running_document_frequency(docs_df, "text", folder)

    deliver(job, "text string", [("a a b",), (None,)])
    terms_df = statistics.read_idf(spark, deliver(job, "text string", [("a",)]))
    assert_rows_equal(terms_df, [("a", 2, math.log(1.5)), ("b", 1, math.log(3))])


def test_daily_moments_includes_late_events_and_drops_duplicates(spark, deliver):
    def job(events_df, folder):
        return statistics.daily_moments(events_df, "x", "day", ["kind"], "id", folder)

    schema = "id int, day date, kind string, x double"
    old_day = date(2020, 1, 1)
    new_day = date(2025, 1, 1)
    with session_defaults(spark, ROCKSDB_STATE_STORE_CONF):
        deliver(
            job,
            schema,
            [(1, old_day, None, 1), (1, old_day, None, 1), (2, new_day, "a", 7)],
        )
        folder = deliver(
            job,
            schema,
            [(1, old_day, None, 1), (3, old_day, None, 3), (4, None, "a", 9)],
        )
    assert_rows_equal(
        read_result(spark, folder),
        [(old_day, None, 2, 2.0, 2.0), (new_day, "a", 1, 7.0, None)],
    )


def test_least_squares_coefficients_are_null_until_solution_is_unique(spark, deliver):
    def train_on_batch(rows):
        folder = deliver(
            lambda df, job_folder: learning.running_least_squares(df, 1, job_folder),
            POINTS_SCHEMA,
            rows,
        )
        return read_result(spark, folder).select("n", "coefficients")

    assert_rows_equal(train_on_batch([([1], 3)]), [(1, None)])
    assert_rows_equal(train_on_batch([]), [(1, None)])
    assert_rows_equal(train_on_batch([([2], 5)]), [(2, [2.0, 1.0])])


def test_online_gradient_descent_resumes_from_saved_model(spark, deliver):
    def job(points_df, folder):
        return learning.online_gradient_descent(
            points_df, 2, folder, step_size=0.1, steps=3
        )

    rng = np.random.default_rng(0)
    expected_model = None
    for batch_number in (1, 2):
        x, y = rng.random((5, 2)), rng.random(5)
        expected_model = brute.gradient_descent(x, y, 3, 0.1, expected_model)
        result_df = read_result(
            spark, deliver(job, POINTS_SCHEMA, zip(x, y, strict=True))
        )
        assert_rows_equal(
            [result_df.first()[:3]],
            [(batch_number, 5 * batch_number, list(expected_model))],
        )


def test_scoring_quarantines_incomplete_rows(spark, deliver):
    def job(features_df, folder):
        return scoring.score_stream(features_df, LinearModel(weights=[2]), folder)

    schema = "id int, features array<double>"
    deliver(job, schema, [(1, [1]), (2, [None])])
    folder = deliver(job, schema, [(3, [1])])
    output_df = scoring.read_output(
        spark, folder, "id int, prediction double, status string"
    )
    assert_rows_equal(
        output_df, [(1, 2.0, "scored"), (2, None, "quarantined"), (3, 2.0, "scored")]
    )


def test_probe_matches_are_emitted_exactly_once(spark, deliver):
    schema = "id int, vector array<double>"
    probes_df = create_local_dataframe(spark, [(7, [1, 0])], schema)

    def job(vectors_df, folder):
        return scoring.match_probes(
            vectors_df, probes_df, exact_search_planes(2), 0.5, folder
        )

    deliver(job, schema, [(1, [3, 4]), (2, [0, 1])])
    folder = deliver(job, schema, [(3, [2, 0])])
    output_df = scoring.read_output(
        spark, folder, "query_id int, match_id int, distance double"
    )
    assert_rows_equal(output_df.drop("batch"), [(7, 1, 0.4), (7, 3, 0.0)])


@pytest.mark.parametrize("in_place", [True, False])
def test_replay_delivers_each_row_once_across_multiple_batches(
    spark, tmp_path, in_place
):
    table_folder, batches = tmp_path / "table", []
    spark.range(0, 50, numPartitions=5).write.parquet(str(table_folder))
    for year_offset, part_file in enumerate(table_folder.glob("part-*")):
        os.utime(part_file, (0, year_offset * 365 * 86400))

    def job(stream_df, folder):
        return checkpointed_writer(stream_df, folder).foreachBatch(
            lambda df, _: batches.append(df.collect())
        )

    source_df = spark.read.parquet(str(table_folder))
    feed = (
        feed_parquet_files(spark, str(table_folder), "id bigint")
        if in_place
        else feed_rows(source_df, "id")
    )
    replay(spark, feed, job)
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(50))


def test_partitioned_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    listings_df = read_table(spark, odd_dir, "listings")
    listings_df.write.partitionBy("delivered_on").parquet(
        table_path(str(tmp_path), "listings")
    )
    result_df = streams.stream_daily_price_windows(spark, str(tmp_path))
    assert_matches_sql(result_df, odd_dir, streams_sql.DEDUPLICATED_DAILY_MOMENTS)
