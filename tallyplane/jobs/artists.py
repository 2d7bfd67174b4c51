"""Jobs for raw dumps of the artists table: build the popularity report and upsert newer dumps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyplane.jobs.csv_ingest import write_by_status
from tallyplane.operators import charts
from tallyplane.operators.ranking import first_per_group, top_k
from tallyplane.operators.upsert import upsert_rows
from tallyplane.sources.csv_files import MALFORMED, SINGLE_LINE_CSV, scan_csv
from tallyplane.sources.delimited import create_delimited_table, load_table, cast_field
from tallyplane.sources.file_order import scan_order
from tallyplane.sources.snapshots import SnapshotTable
from tallyplane.sources.tables import SCHEMAS
from tallyplane.workspace import checkpoint

ARTIST = "artist_lastfm"
COUNTRY = "country_lastfm"
TAGS = "tags_lastfm"
LISTENERS = "listeners_lastfm"
SCROBBLES = "scrobbles_lastfm"


def load_artists(spark: SparkSession, dump_path: str, table: str) -> DataFrame:
    """Create the artists table if it does not exist, and overwrite it from an unquoted dump."""
    create_delimited_table(spark, table, SCHEMAS["artists"])
    return load_table(spark, dump_path, table)


def popularity_report(artists: DataFrame) -> DataFrame:
    """Return the four popularity charts as rows of ``report``, ``item`` and ``amount``."""
    top_tags = checkpoint(charts.top_tags(artists, TAGS, 10))
    reports = {
        "top_artist": charts.top_entity(artists, ARTIST, SCROBBLES),
        "top_tag": top_k(top_tags, charts.ranking_order("tag_cnt", "tag"), 1),
        "tag_artists": charts.top_entities_in_chart(
            artists, ARTIST, LISTENERS, TAGS, top_tags
        ),
        "countries": charts.top_n_distribution(
            artists, COUNTRY, LISTENERS, ties=["mbid"]
        ),
    }
    sections = [
        report_df.toDF("item", "amount").select(
            F.lit(report_name).alias("report"), "item", F.col("amount").cast("long")
        )
        for report_name, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, sections)


def merge_dump(
    spark: SparkSession,
    dump_path: str,
    table: SnapshotTable,
    load_id: str,
    staging_dir: str,
) -> None:
    """Upsert a quoted dump into the artists table by ``mbid``, keeping the last record per id.

    Records are staged in ``staging_dir``, which must be a new directory. Records that lack an id
    or do not have exactly ten fields are quarantined there and not merged.
    """
    schema = StructType.fromDDL(SCHEMAS["artists"])

    def upsert_dump(target_df: DataFrame | None) -> DataFrame:
        records = scan_csv(spark, dump_path, SINGLE_LINE_CSV, schema.names, places=True)
        is_valid = F.col(MALFORMED).isNull() & F.col("mbid").isNotNull()
        accepted_df = write_by_status(records, is_valid, staging_dir).accepted
        reverse_scan_order = [key.desc() for key in scan_order()]
        updates = first_per_group(accepted_df, ["mbid"], reverse_scan_order).select(
            *[cast_field(F.col(field.name), field) for field in schema]
        )
        return upsert_rows(
            updates.limit(0) if target_df is None else target_df, updates, ["mbid"]
        )

    table.apply(load_id, upsert_dump)
