"""Read and write web archives packaged as indexed ZIP files (WACZ).

Archives are read without extraction. :func:`read_index` parses each central directory (including
ZIP64) and loads the index as a DataFrame of byte ranges. After any filtering, :func:`read_records`
fetches only the remaining ranges, splitting large archives across tasks.

Tasks access files through Arrow, which supports mounted paths, HDFS, S3 and Google Cloud Storage.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyplane.llm.kernels import wacz
from tallyplane.llm.rows import column, split_hot_keys, text_or_empty
from tallyplane.settings import task_count
from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.outputs import require_empty
from tallyplane.workspace import checkpoint, measure

_CHUNK_BYTES = 4 * 2**20
_TASK_BYTES = 32 * 2**20
_UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> int:
    """Write one record per row to archives in a new or empty folder and return the archive count.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id (nulls sort first) becomes
    the response and the others become revisits. Duplicate rows produce duplicate records. A null
    URL is written as ``about:blank``, and invalid URL characters are percent-encoded.

    Archives are committed only after all are written, from one successful attempt per task. Output
    from lost or speculative attempts remains in hidden files.
    """
    require_empty(pages.sparkSession, folder)
    output_dir = StoragePath(pages.sparkSession, folder)
    output_dir.make_folder()

    payload = text_or_empty(html_col).cast("binary")
    records = pages.select(
        column(id_col).alias("page_id"),
        column(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    ).withColumn("record_id", _record_id())
    payload_groups = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = payload_groups.agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("n"),
    )
    joined = split_hot_keys(originals.where("n > 1"), "n").join(
        records, ["content"], "left"
    )
    output_records = joined.select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.nullif("original.record_id", "record_id").alias("original_id"),
        F.col("original.url").alias("original_url"),
    )
    write = partial(
        wacz.write_drafts,
        folder=str(output_dir),
        captured_at=(captured_at or datetime.now()).astimezone(UTC),
        archive_bytes=archive_bytes,
    )
    staged_files = checkpoint(
        output_records.mapInArrow(write, "draft string, archive string")
    )
    num_archives = staged_files.mapInArrow(
        wacz.publish_drafts, staged_files.schema
    ).count()
    StoragePath(pages.sparkSession, f"{output_dir}/_SUCCESS").make_marker()
    return num_archives


def read_index(
    spark: SparkSession, path: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return one row per index entry in the archives at ``path`` (a file, folder or glob).

    ``archive``, ``member``, ``offset`` and ``length`` locate the record; ``url``, ``timestamp``,
    ``mime`` and ``status`` are its metadata. An unindexed WARC member yields a single entry without
    metadata. A corrupt archive fails the job with an error naming the file.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    schema = from_arrow_schema(wacz.INDEX_SCHEMA)
    return files.select("path").mapInArrow(wacz.list_indexes, schema)


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records referenced by :func:`read_index` entries, returning each record once.

    The output has columns for the common headers, the full ``headers`` map, ``http_head``, the raw
    ``payload``, ``payload_bytes`` and a recomputed ``payload_digest``.
    Revisit records have no payload; see :func:`resolve_revisits`.
    """
    ranges = measure(
        entries.select("archive", "member", "offset", "length"), size=F.sum("length")
    )
    num_tasks = task_count(
        entries.sparkSession, (ranges.totals["size"] or 0) // _TASK_BYTES
    )
    partitioned = ranges.frame.repartition(
        num_tasks, "archive", F.floor(F.col("offset") / _CHUNK_BYTES)
    )
    records = partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        wacz.read_ranges, from_arrow_schema(wacz.RECORD_SCHEMA)
    )
    headers = F.col("headers")
    return records.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"],
            "refers_to": headers["warc-refers-to"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return metadata for :func:`read_records` output, resolving revisits to their responses.

    Payloads are omitted. Each revisit gets the payload size, digest and ``original_page_id`` from
    the response it references; all three are null if that response is missing from ``records``.
    """
    metadata_cols = ["page_id", "payload_bytes", "payload_digest"]
    metadata = checkpoint(
        records.select("record_id", "record_type", "url", "refers_to", *metadata_cols)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit)
    non_revisits = metadata.where(~is_revisit)
    ref_counts = revisits.groupBy("refers_to").agg(F.count("*").alias("uses"))
    responses = non_revisits.groupBy(F.col("record_id").alias("refers_to"))
    originals = ref_counts.join(
        responses.agg(F.max(F.struct(*metadata_cols)).alias("original")), "refers_to"
    )

    joined = split_hot_keys(originals, "uses").join(revisits, ["refers_to"], "left")
    resolved = joined.withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "original_page_id": F.col("original.page_id"),
        }
    )
    return resolved.drop("uses", "original").unionByName(
        non_revisits, allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a deterministic name-based UUID so revisit references stay valid on task retries."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(digest, _UUID_GROUPS, "<urn:uuid:$1-$2-3$3-8$4-$5>")
