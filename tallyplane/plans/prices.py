"""Price statistics over listing records and pre-aggregated summaries from other markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.moments import MOMENTS, variance_or_zero
from tallyplane.functions.numbers import is_finite, number_status
from tallyplane.jobs.csv_statistics import merge_summaries_job
from tallyplane.jobs.deliveries import (
    moments_table,
    split_into_monthly_loads,
    upsert_table,
)
from tallyplane.operators import moments, sketches
from tallyplane.operators.reshape import parse_finite, pivot_fill
from tallyplane.plans.staging import new_scratch_path
from tallyplane.settings import SHUFFLE_PARTITIONS
from tallyplane.sources.csv_files import write_tsv
from tallyplane.sources.outputs import overwrite_table
from tallyplane.sources.tables import read_table

_ROOM_COLUMNS = {
    "whole home": "whole_home",
    "private room": "private_room",
    "shared room": "shared_room",
    "other": "other_room",
}


def listing_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing record's raw price, parse status and numeric value if valid."""
    with_status = read_table(spark, data_dir, "listings").select(
        "listing_id",
        "delivered_on",
        F.col("price").alias("price_text"),
        number_status(F.col("price")).alias("status"),
    )
    parsed_price = F.when(
        F.col("status") == "ok", F.col("price_text").try_cast("double")
    )
    return with_status.withColumn("price", parsed_price)


def chunk_mean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge chunk summaries into a mean price per market."""
    return moments.merge_means(_read_valid_chunks(spark, data_dir), ["market"])


def chunk_variance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge chunk summaries into the sample and chunked price variances per market."""
    variance = variance_or_zero(F.col("n"), F.col("variance"))
    chunks = _read_valid_chunks(spark, data_dir).filter(
        is_finite(variance) & (variance >= 0)
    )
    merged = moments.merge_variances(chunks, ["market"])
    return merged.withColumnRenamed("variance", "sample_variance")


def price_summaries_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage chunk summaries as TSV and merge them into an overall count, mean and variance."""
    chunks = read_table(spark, data_dir, "price_chunks").drop("market")
    tsv_path = new_scratch_path(spark, "chunk_summaries")
    num_files = int(spark.conf.get(SHUFFLE_PARTITIONS))
    write_tsv(chunks.distinct().repartition(max(num_files, 2), "chunk_id"), tsv_path)
    merged = merge_summaries_job(
        spark, tsv_path, new_scratch_path(spark, "merged_summary")
    )
    return merged.select(
        "merged", "skipped", *MOMENTS, "within_variance", "chunked_variance"
    )


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row and distinct counts per host without shuffling raw rows by host alone."""
    listings = read_table(spark, data_dir, "listings")
    deduplicated = listings.groupBy(*listings.columns).agg(F.count("*").alias("copies"))
    host_counts = deduplicated.groupBy("host_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.nvl2("last_review", "copies", F.lit(0))).alias("reviewed_rows"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("neighbourhood").alias("n_neighbourhoods"),
    )
    return host_counts.withColumn(
        "row_share", F.col("n_rows") / listings.agg(F.count("*")).scalar()
    )


def price_pivot_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean prices per neighbourhood by room type, filling empty cells with zero."""
    room_type = F.col("room_type")
    listings = _read_priced_listings(spark, data_dir).withColumn(
        "room", F.when(room_type.isin(*_ROOM_COLUMNS), room_type).otherwise("other")
    )
    pivoted = pivot_fill(
        listings, "neighbourhood", "room", list(_ROOM_COLUMNS), F.avg("price")
    )
    return pivoted.withColumnsRenamed(_ROOM_COLUMNS)


def price_moments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price moments by neighbourhood, by district and overall."""
    group_cols = ["neighbourhood_group", "neighbourhood"]
    level = F.lit(["total", "group", "neighbourhood"])[F.col("depth")]
    summaries = moments.rollup_moments(
        _read_priced_listings(spark, data_dir), "price", group_cols
    )
    return summaries.select(level.alias("level"), *group_cols, *MOMENTS)


def price_moments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price moments per district by incrementally merging monthly batches."""
    group_cols = ["seen_on", "neighbourhood_group"]
    input_cols = ["price", "scraped_at", "delivered_on"]
    listings = read_table(spark, data_dir, "listings").select(
        "neighbourhood_group", *input_cols
    )
    table = moments_table(spark, new_scratch_path(spark, "daily_prices"), group_cols)
    for month, batch in split_into_monthly_loads(listings, "delivered_on"):
        table.append(
            month, moments.partial_moments(_with_prices(batch), "price", group_cols)
        )
    return table.read()


def price_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day price moments for each neighbourhood and scrape date."""
    listings = _read_priced_listings(spark, data_dir)
    return moments.trailing_moments(
        listings, "price", ["neighbourhood"], "seen_on", days=7
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices with an absolute z-score above 3 within their neighbourhood and room type."""
    group_cols = ["neighbourhood", "room_type"]
    listings = _read_priced_listings(spark, data_dir).select(
        "listing_id", *group_cols, "price"
    )
    return moments.find_outliers(listings, "price", group_cols)


def listing_price_vs_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing record's price with its host's price count, mean and variance."""
    listings = _read_priced_listings(spark, data_dir).select(
        "listing_id", "host_id", "price"
    )
    enriched = moments.with_group_moments(
        listings.filter("host_id IS NOT NULL"), "price", ["host_id"]
    )
    return enriched.withColumnsRenamed(
        {"n": "host_rows", "mean": "host_mean", "variance": "host_variance"}
    )


def listings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches and return the latest record for each listing."""
    order_cols = ["scraped_at", "delivered_on", "price", "neighbourhood", "room_type"]
    newest_first = [F.desc_nulls_last(column) for column in order_cols]
    listings = read_table(spark, data_dir, "listings").select("listing_id", *order_cols)
    table = upsert_table(
        spark, new_scratch_path(spark, "current_listings"), ["listing_id"], newest_first
    )
    for month, batch in split_into_monthly_loads(listings, "delivered_on"):
        table.append(month, batch)
    return table.read()


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-district price percentiles, which are robust to outliers."""
    estimates = sketches.approximate_percentiles(
        _read_priced_listings(spark, data_dir),
        "price",
        ["neighbourhood_group"],
        [25, 50, 75, 95, 99],
    )
    return estimates.select("neighbourhood_group", "pct", "n", "estimate")


def distinct_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct host and listing counts per neighbourhood from stored daily sketches."""
    sketch_cols = {"hosts": "host_id", "listings": "listing_id"}
    listings = read_table(spark, data_dir, "listings")
    daily = sketches.build_distinct_sketches(
        listings, ["neighbourhood", "delivered_on"], sketch_cols
    )
    saved_sketches = overwrite_table(daily, new_scratch_path(spark, "daily_sketches"))
    return sketches.estimate_distinct(
        saved_sketches, ["neighbourhood"], list(sketch_cols)
    )


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_prices(read_table(spark, data_dir, "listings"))


def _with_prices(listings: DataFrame) -> DataFrame:
    """Parse prices, keep rows with a finite price and add the scrape date as ``seen_on``."""
    return parse_finite(listings, "price").withColumn(
        "seen_on", F.to_date("scraped_at")
    )


def _read_valid_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate chunks with a finite mean. Redelivered chunks are exact duplicates."""
    chunks = read_table(spark, data_dir, "price_chunks").toDF(
        "chunk_id", "market", *MOMENTS
    )
    return chunks.filter(is_finite(F.col("mean"))).distinct()
