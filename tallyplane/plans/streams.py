"""Streaming jobs that replay full tables in multiple micro-batches and across a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.functions.digests import row_digest
from tallyplane.functions.numbers import to_number
from tallyplane.jobs.artists import TAGS
from tallyplane.jobs.csv_statistics import PRICE_FIELD
from tallyplane.ml.linear import LeastSquaresRegression, LinearModel
from tallyplane.operators.charts import ranking_order
from tallyplane.operators.features import assemble_features, filter_valid_points
from tallyplane.operators.ranking import top_k
from tallyplane.operators.reshape import parse_finite
from tallyplane.plans import admissions, descent
from tallyplane.plans.staging import new_scratch_path
from tallyplane.plans.vector_inputs import (
    load_lsh_model,
    read_valid_probes,
    select_valid_vectors,
)
from tallyplane.settings import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_STORE_CONF,
    configured,
    session_defaults,
    task_count,
)
from tallyplane.sources.csv_files import LF_CSV, stream_csv_column
from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.tables import (
    SCHEMAS,
    read_repartitioned,
    read_table,
    table_path,
)
from tallyplane.streaming import learning, scoring, statistics
from tallyplane.streaming.replay import (
    NUM_BATCHES,
    StreamingJob,
    feed_text_files,
    feed_parquet_files,
    feed_rows,
    replay,
)
from tallyplane.streaming.sinks import read_result

_BYTES_PER_PARTITION = 16 * 2**20
_COEFFICIENTS = [
    f"coefficients[{index}] AS {name}"
    for index, name in enumerate(["w1", "w2", "w3", "bias"])
]


def stream_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV exports and return the final running price count, mean and variance."""

    def job(fields: DataFrame, output_dir: str) -> DataStreamWriter:
        prices = fields.select(to_number(F.col("value")).alias("price"))
        return statistics.running_moments(prices, "price", output_dir)

    lines = read_table(spark, data_dir, "listing_lines")
    feed = feed_text_files(
        lines,
        lambda input_dir: stream_csv_column(spark, input_dir, PRICE_FIELD, LF_CSV),
    )
    return read_result(spark, replay(spark, feed, job))


def stream_daily_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by scrape date and room type, dropping duplicates but keeping late rows."""

    def job(listings: DataFrame, output_dir: str) -> DataStreamWriter:
        digest = row_digest(*listings.drop("delivered_on").columns)
        records = listings.withColumns(
            {"digest": digest, "seen_on": F.to_date("scraped_at")}
        )
        parsed = parse_finite(records, "price")
        return statistics.daily_moments(
            parsed, "price", "seen_on", ["room_type"], "digest", output_dir
        )

    with session_defaults(spark, ROCKSDB_STATE_STORE_CONF):
        return read_result(
            spark, _replay(spark, data_dir, "listings", "delivered_on", job)
        )


def stream_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all artists and rank the ten most frequent tags."""

    def job(artists: DataFrame, output_dir: str) -> DataStreamWriter:
        return statistics.running_top_tags(artists, TAGS, 10, output_dir)

    with session_defaults(spark, ROCKSDB_STATE_STORE_CONF):
        tag_counts = read_result(
            spark, _replay(spark, data_dir, "artists", "mbid", job)
        )
    ranked = top_k(tag_counts, ranking_order("tag_cnt", "tag"), 10, "place")
    return ranked.select("place", "tag", "tag_cnt")


def stream_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return each term's document frequency and IDF."""

    def job(reviews: DataFrame, output_dir: str) -> DataStreamWriter:
        return statistics.running_document_frequency(reviews, "review", output_dir)

    output_dir = _replay(spark, data_dir, "reviews", "review_id", job)
    return statistics.read_idf(spark, output_dir)


def stream_applicant_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete application in the stream with a saved least-squares model."""
    model_path = new_scratch_path(spark, "admission_model")
    training = assemble_features(
        read_table(spark, data_dir, "admissions"), admissions.FEATURES
    )
    estimator = LeastSquaresRegression(
        labelCol=admissions.LABEL, numFeatures=admissions.WIDTH
    )
    estimator.fit(training).save(model_path)
    model = LinearModel.load(model_path)

    def job(applicants: DataFrame, output_dir: str) -> DataStreamWriter:
        assembled = assemble_features(applicants, admissions.FEATURES)
        return scoring.score_stream(
            assembled.select("row_id", "features"), model, output_dir
        )

    output_dir = _replay(spark, data_dir, "applicants", "row_id", job)
    output = scoring.read_output(
        spark, output_dir, "row_id bigint, prediction double, status string"
    )
    return output.filter("status = 'scored'").drop("status")


def stream_ols_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit an OLS model after each micro-batch and return the final coefficients."""

    def job(df: DataFrame, output_dir: str) -> DataStreamWriter:
        points = filter_valid_points(df, descent.WIDTH)
        return learning.running_least_squares(points, descent.WIDTH, output_dir)

    model = read_result(
        spark, _replay(spark, data_dir, "training_points", "point_id", job)
    )
    return model.selectExpr("n", *_COEFFICIENTS)


def stream_gd_online_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online gradient descent and return the final model with its MSE on the last batch."""

    def job(df: DataFrame, output_dir: str) -> DataStreamWriter:
        points = filter_valid_points(df, descent.WIDTH)
        return learning.online_gradient_descent(
            points, descent.WIDTH, output_dir, step_size=0.5
        )

    # The model depends on batch boundaries, so batch by ID rather than by file layout.
    feed = feed_rows(read_table(spark, data_dir, "training_points"), "point_id")
    model = read_result(spark, replay(spark, feed, job))
    return model.selectExpr("batches", "n", *_COEFFICIENTS, "mse_before", "mse_after")


def stream_probe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed vectors to static probes in the same LSH bucket within a distance of 0.2."""
    probes = read_valid_probes(spark, data_dir)
    planes = load_lsh_model(spark, data_dir, "banded").getPlanes()

    def job(df: DataFrame, output_dir: str) -> DataStreamWriter:
        return scoring.match_probes(
            select_valid_vectors(df), probes, planes, 0.2, output_dir
        )

    output_dir = _replay(spark, data_dir, "feature_vectors", "vector_id", job)
    schema = "query_id bigint, match_id bigint, distance double"
    matches = scoring.read_output(spark, output_dir, schema)
    return matches.selectExpr(
        "query_id AS probe_id", "match_id AS vector_id", "distance"
    )


def _replay(
    spark: SparkSession, data_dir: str, table: str, key: str, job: StreamingJob
) -> str:
    """Replay a table through a streaming job, copying it only if it has too few files to batch."""
    path = table_path(data_dir, table)
    num_files, size_bytes = StoragePath(spark, path).usage()
    if num_files > NUM_BATCHES:
        feed = feed_parquet_files(spark, path, SCHEMAS[table])
    else:
        feed = feed_rows(read_repartitioned(spark, data_dir, table), key)
    # Spark never coalesces streaming state partitions, so use fewer for small tables.
    num_partitions = task_count(spark, size_bytes // _BYTES_PER_PARTITION)
    with configured(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        return replay(spark, feed, job)
