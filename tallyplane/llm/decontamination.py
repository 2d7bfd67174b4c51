"""Detect and remove benchmark text in training documents, using one FM-index per shard.

Each task indexes its documents one shard at a time, runs a backward search for the benchmark's
n-grams, locates the matches and merges them into spans. Documents are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.llm.kernels import fm_index
from tallyplane.llm.kernels.spans import CUT_FIELDS, SPANS_TYPE
from tallyplane.llm.kernels.words import SLICE_BYTES
from tallyplane.llm.rows import column, apply_text_kernel, text_or_empty, unpack
from tallyplane.settings import broadcast_bytes
from tallyplane.workspace import checkpoint, measure, estimate_row_bytes

_TABLE_BYTES_PER_TEXT_BYTE = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``items`` and ``clean_text`` to every row.

    Words are runs of letters and digits, with A-Z lowercased. A window is ``window`` consecutive
    words of a benchmark item, or the whole item if it is shorter; an item without words has none.
    A word counts as a hit if it is part of any window match. ``spans`` are the runs of hit words,
    zero-based and end-exclusive; ``clean_text`` is the text with them removed. ``items`` lists the
    sorted, distinct ids of the matched items, with null treated as a regular id.

    A null text has no words and stays null. Duplicate rows get identical results.

    A benchmark that exceeds the broadcast size limit is split into chunks, with one pass per chunk.
    """
    items_df = _select_benchmark_items(benchmark, item_col, item_text_col)
    matches_df = _search_phrase_tables(
        docs,
        text_col,
        items_df,
        _broadcast_phrase_tables(items_df, window),
        shard_bytes,
    )
    result_cols = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.col("found.n_removed"),
        "spans": F.col("found.spans"),
        "items": F.sort_array("items"),
        "clean_text": _clean_text(text_col),
    }
    return unpack(matches_df, result_cols)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination`, keeping the same columns.

    A document is dropped if all its words match, or if removing the spans creates a new window
    match. Documents without a match are returned unchanged, including null and empty ones.
    """
    items_df = _select_benchmark_items(benchmark, item_col, item_text_col)
    tables = list(_broadcast_phrase_tables(items_df, window))
    retained_df = _search_phrase_tables(
        docs, text_col, items_df, tables, shard_bytes
    ).filter(
        "found.n_removed = 0 OR (found.n_removed < found.n_words AND NOT found.fused)"
    )
    if len(tables) > 1:
        # The final cleaned text has only been checked against the last benchmark chunk.
        cleaned_df = checkpoint(retained_df.select("row", "found", "found.remainder"))
        rechecked_df = _search_phrase_tables(
            cleaned_df, "remainder", items_df, tables[:-1], shard_bytes
        )
        retained_df = rechecked_df.filter("found.n_removed = 0").select("row.*")
    return unpack(retained_df, {text_col: _clean_text(text_col)})


def _search_phrase_tables(
    docs: DataFrame,
    text_col: str,
    items_df: DataFrame,
    tables: Iterable[Broadcast],
    shard_bytes: int,
) -> DataFrame:
    """Return each ``row`` with its matches across all tables (``found``) and matched ``items``."""
    items_type = f"array<{items_df.schema['item'].dataType.simpleString()}>"

    def search(phrase_table: Broadcast) -> Column:
        return apply_text_kernel(
            lambda texts, spans: fm_index.search_and_recheck(
                phrase_table.value, texts, spans
            ),
            f"{CUT_FIELDS}, items {items_type}, fused boolean",
            F.col("row")[text_col].cast("string"),
            F.col("found.spans"),
            size=shard_bytes,
        )

    matches_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.array().cast(SPANS_TYPE).alias("spans")).alias("found"),
        F.array().cast(items_type).alias("items"),
    )
    for chunk_id, phrase_table in enumerate(tables):
        matches_df = (checkpoint(matches_df) if chunk_id else matches_df).withColumn(
            "found", search(phrase_table)
        )
        matches_df = matches_df.withColumn(
            "items", F.array_union("items", "found.items")
        )
    return matches_df


def _clean_text(text_col: str) -> Column:
    return F.coalesce("found.remainder", F.col("row")[text_col].cast("string"))


def _select_benchmark_items(
    benchmark: DataFrame, item_col: str, text_col: str
) -> DataFrame:
    return benchmark.select(
        column(item_col).alias("item"), text_or_empty(text_col).alias("text")
    )


def _broadcast_phrase_tables(items_df: DataFrame, window: int) -> Iterator[Broadcast]:
    """Broadcast the benchmark's windows as phrase tables, chunked to fit the broadcast limit."""
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = items_df.sparkSession
    measured = measure(
        items_df.distinct(), size=F.sum(estimate_row_bytes(items_df.schema))
    )
    estimated_bytes = (measured.totals["size"] or 1) * _TABLE_BYTES_PER_TEXT_BYTE
    num_chunks = min(
        math.ceil(estimated_bytes / broadcast_bytes(spark)), max(measured.rows, 1)
    )
    for chunk_id in range(num_chunks):
        chunk = measured.frame.filter(
            F.pmod(F.xxhash64("item", "text"), num_chunks) == chunk_id
        ).toArrow()
        ids, texts = (values.combine_chunks() for values in chunk.columns)
        yield spark.sparkContext.broadcast(
            fm_index.build_phrase_table(ids, texts, window)
        )
