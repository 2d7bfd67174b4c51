"""Popularity rankings and tag analytics for music artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.moments import moment_aggregates
from tallyplane.functions.text import is_non_empty
from tallyplane.jobs.artists import (
    ARTIST,
    COUNTRY,
    LISTENERS,
    SCROBBLES,
    TAGS,
    load_artists,
    merge_dump,
    popularity_report,
)
from tallyplane.operators import charts, tag_similarity
from tallyplane.operators.ranking import first_per_group, with_row_id
from tallyplane.operators.reshape import (
    explode_distinct_items,
    explode_delimited,
    non_empty_items,
)
from tallyplane.plans.staging import export_files, new_scratch_path
from tallyplane.sources.delimited import scratch_table
from tallyplane.sources.snapshots import SnapshotTable
from tallyplane.sources.tables import SCHEMAS, read_table
from tallyplane.sources.text_files import write_concatenated_files


def artists_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump into the typed artists table and return its rows."""
    dump_path = export_files(spark, data_dir, "artist_lines", repeat_header=True)
    with scratch_table(spark, "artists", SCHEMAS["artists"]) as table:
        return load_artists(spark, dump_path, table)


def artist_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump and compute all four popularity rankings."""
    return popularity_report(artists_table_load(spark, data_dir))


def artist_most_scrobbled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist with the most plays."""
    return charts.top_entity(_read_artists(spark, data_dir), ARTIST, SCROBBLES).select(
        ARTIST
    )


def tag_most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent non-empty tag."""
    return charts.top_tags(_read_artists(spark, data_dir), TAGS)


def artists_of_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top artists by listener count among those with any of the ten most frequent tags."""
    artists = _read_artists(spark, data_dir)
    return charts.top_entities_in_top_tags(artists, ARTIST, LISTENERS, TAGS).select(
        ARTIST
    )


def top_artist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country distribution of the top 100 artists by listeners that have a country."""
    countries = charts.top_n_distribution(
        _read_artists(spark, data_dir), COUNTRY, LISTENERS, ["mbid"]
    )
    return countries.withColumnRenamed("cnt", "country_cnt")


def artist_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each artist's tag list into one row per entry."""
    exploded = explode_delimited(_read_artists(spark, data_dir), TAGS, "tag")
    return exploded.select("mbid", "item_no", "tag", "n_items")


def artist_listener_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artist rows by listener count and return them in rank order."""
    output_cols = ["mbid", ARTIST, LISTENERS, SCROBBLES]
    # The row id breaks ties between duplicate rows, so the sort can spread them across tasks.
    artists = with_row_id(_read_artists(spark, data_dir).select(*output_cols), "copy")
    order = [
        F.desc_nulls_last(LISTENERS),
        *charts.ranking_order(SCROBBLES, "mbid", ARTIST, "copy"),
    ]
    return with_row_id(artists, "pos", order).select(
        (F.col("pos") + 1).alias("place"), *output_cols
    )


def artists_dump_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer dump into the artists table and return each row with its ``outcome``."""
    dedup_order = [
        F.desc_nulls_last(LISTENERS),
        *charts.ranking_order(SCROBBLES, ARTIST),
    ]
    table = SnapshotTable(spark, new_scratch_path(spark, "artists"))
    table.apply(
        "base",
        lambda _: first_per_group(
            _read_artists(spark, data_dir), ["mbid"], dedup_order
        ),
    )

    dump_path = new_scratch_path(spark, "dump")
    write_concatenated_files(read_table(spark, data_dir, "artist_lines"), dump_path)
    merge_dump(spark, dump_path, table, "dump", new_scratch_path(spark, "dump_records"))
    return table.read().select("mbid", ARTIST, LISTENERS, SCROBBLES, "outcome")


def top_artists_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by listener count for each tag."""
    valid_artists = _read_artists(spark, data_dir).filter(
        is_non_empty(ARTIST) & F.col(LISTENERS).isNotNull()
    )
    top_artists = charts.top_entities_per_tag(valid_artists, ARTIST, LISTENERS, TAGS)
    return top_artists.select(
        "tag", "place", ARTIST, F.col(LISTENERS).alias("listeners")
    )


def tag_audience_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of listener counts and the total plays for each tag."""
    return (
        explode_distinct_items(_read_artists(spark, data_dir), TAGS, "tag")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_rows"),
            *moment_aggregates(LISTENERS),
            F.coalesce(F.sum(SCROBBLES), F.lit(0)).alias("scrobbles"),
        )
    )


def tag_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tag pairs shared by at least five artists by the cosine similarity of their artist sets."""
    return tag_similarity.find_related_tags(
        _read_artists(spark, data_dir), "mbid", TAGS
    )


def country_distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive tags for each country, ranked by TF-IDF."""
    artist_countries = explode_distinct_items(
        _read_artists(spark, data_dir), COUNTRY, "country"
    )
    return tag_similarity.find_distinctive_tags(
        non_empty_items(artist_countries, TAGS, "tag"), "country"
    )


def similar_artists_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the top 100 tagged artists by listeners, find the five with the most similar tags."""
    similar = tag_similarity.find_similar_entities(
        _read_artists(spark, data_dir), "mbid", LISTENERS, TAGS
    )
    return similar.withColumnRenamed("similar", "similar_mbid")


def _read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artists")
