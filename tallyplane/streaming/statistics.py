"""Running statistics, top-k rankings and term counts. Read results with ``sinks.read_result``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.functions.text import LITERAL_TOKENIZER, Tokenizer
from tallyplane.operators.charts import top_tags
from tallyplane.operators.moments import column_variance, partial_moments
from tallyplane.operators.ranking import first_per_group
from tallyplane.streaming.sinks import (
    append_result,
    read_result,
    replace_result,
    update_result,
)


def running_moments(stream: DataFrame, value_col: str, folder: str) -> DataStreamWriter:
    """Maintain the running count, mean and variance of ``value_col``."""
    return replace_result(column_variance(stream, value_col), folder)


def running_top_tags(
    stream: DataFrame, tags_col: str, k: int, folder: str
) -> DataStreamWriter:
    """Maintain the ``k`` most frequent tags. All tags are counted, so any can reach the top later.

    State grows with tag cardinality; use :data:`tallyplane.settings.ROCKSDB_STATE_STORE_CONF`.
    """
    return replace_result(top_tags(stream, tags_col, k), folder)


def running_document_frequency(
    docs: DataFrame,
    text_col: str,
    folder: str,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
) -> DataStreamWriter:
    """Maintain ``doc_freq`` per term. Each micro-batch writes counts only for its own terms.

    The null term counts all documents, with or without text. :func:`read_idf` returns the totals.
    """
    distinct_terms = F.coalesce(F.array_distinct(tokenizer(text_col)), F.array())
    terms = docs.select(
        F.explode(F.array_append(distinct_terms, F.lit(None).cast("string"))).alias(
            "term"
        )
    )
    return append_result(terms.withColumn("doc_freq", F.lit(1)), folder, _sum_per_term)


def read_idf(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the terms written by :func:`running_document_frequency` with their current ``idf``."""
    counts = read_result(spark, folder, _sum_per_term)
    if counts is None:
        return None
    num_docs = counts.filter("term IS NULL").select("doc_freq").scalar()
    return counts.filter("term IS NOT NULL").withColumn(
        "idf", F.log(num_docs / F.col("doc_freq"))
    )


def daily_moments(
    events: DataFrame,
    value_col: str,
    date_col: str,
    group_cols: Sequence[str],
    id_col: str,
    folder: str,
) -> DataStreamWriter:
    """Maintain summary statistics per day and group, deduplicating events by ``id_col``.

    Events and duplicates can arrive arbitrarily late, so there is no watermark and the state holds
    every id. Keep ids short and use :data:`tallyplane.settings.ROCKSDB_STATE_STORE_CONF`.
    """
    keys = [date_col, *group_cols]
    dated_events = events.filter(F.col(date_col).isNotNull()).select(
        id_col, *keys, value_col
    )
    summaries = partial_moments(dated_events.dropDuplicates([id_col]), value_col, keys)

    def upsert_summaries(
        previous_df: DataFrame | None, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        # Counts only increase, so the summary with the highest count is the latest.
        union_df = (
            updates_df if previous_df is None else previous_df.unionByName(updates_df)
        )
        return first_per_group(union_df, keys, [F.desc("n")])

    return update_result(summaries, folder, upsert_summaries, "update")


def _sum_per_term(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("doc_freq").alias("doc_freq"))
