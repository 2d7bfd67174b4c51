"""Remove long passages that also occur in an earlier document, using a sparse suffix array.

1. Select anchors: the suffixes that start at a minimiser, about one in eighteen by default. Two
   copies of a minimum-length passage are guaranteed to share an anchor.
2. Sort the anchors by their leading words and compare adjacent rows to find prefixes shared across
   documents. Range partitioning also splits runs of equal suffixes across tasks.
3. Sort the shared anchors by the words that follow, and extend matches between adjacent rows in
   both directions.
4. For runs too large for one task, deduplicate by window instead: an aggregation finds the first
   document containing each window, and the window is removed from all other documents.

There is no sampling or truncation, so the result equals an exhaustive comparison of all windows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.text import quoted
from tallyplane.llm.kernels import suffixes
from tallyplane.llm.kernels.spans import CUT_FIELDS
from tallyplane.llm.rows import (
    KEY_TYPE,
    column,
    document_key,
    apply_text_kernel,
    text_or_empty,
    join_to_rows,
    unpack,
)
from tallyplane.operators.ranking import first_per_group
from tallyplane.workspace import MeasuredTable, checkpoint, measure

_DOC_FIELD = f"doc {KEY_TYPE}"
_OWNED_SCHEMA = f"{_DOC_FIELD}, owned array<long>"
_RUNS_PER_BIN = 128


def find_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 50,
    run_size: int = 256,
) -> DataFrame:
    """Remove repeated passages from each text and add ``n_words``, ``n_removed`` and ``spans``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. The first document containing a passage keeps all its occurrences. Words are
    runs of letters and digits, with A-Z lowercased, so duplicates may differ in punctuation.
    ``spans`` lists the removed word ranges, zero-based and end-exclusive.

    Every row is returned. Null texts and texts without repeats are unchanged. Null ids sort last.
    Rows with the same id and text count as one document and get identical results; rows that share
    only the id are ordered by a hash of their text.

    ``run_size`` is the maximum number of suffixes with the same prefix that are compared together.
    It does not affect the result.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    doc_key = document_key(docs, id_col, text_or_empty(text_col)).alias("doc")
    texts = docs.select(doc_key, text_or_empty(text_col).alias("text"))
    sizes = {"window": min_words, "seed": max(min_words // 3, 1)}

    anchor_schema = "keys array<long>, positions array<int>"
    anchors_col = apply_text_kernel(
        partial(suffixes.select_anchors, **sizes), anchor_schema, F.col("text")
    )
    doc_anchors = checkpoint(texts.select("doc", anchors_col.alias("anchors")))

    # All three uses of the texts have the same plan, so Spark reuses a single shuffle.
    unique_texts = first_per_group(texts, ["doc"], ["doc"])
    shared = _shared_anchors(doc_anchors, run_size)
    anchors = shared.frame
    bins = 1 + (shared.totals["crowded"] or 0) // (_RUNS_PER_BIN * run_size)
    spans = _matched_spans(
        _select_non_empty_anchors(anchors, "shared").join(unique_texts, "doc"), sizes
    )
    owned_windows = _owned_windows(
        _select_non_empty_anchors(anchors, "crowded").join(unique_texts, "doc"),
        sizes,
        bins,
    )
    annotated = unique_texts
    for annotations in (
        spans,
        _select_non_empty_anchors(anchors, "crowded"),
        owned_windows,
    ):
        annotated = annotated.join(annotations, "doc", "left")

    joined = join_to_rows(
        annotated,
        docs.select(doc_key, _without_text(text_col)),
        doc_anchors.select("doc"),
    )
    input_cols = map(F.col, ("text", "spans", "crowded", "owned"))
    dedup_result = apply_text_kernel(
        partial(suffixes.cut_repeats, **sizes), CUT_FIELDS, *input_cols
    )
    deduped_text = F.when(
        F.col("row")[text_col].isNotNull(), F.coalesce("cut.remainder", "text")
    )
    stats = {name: F.col("cut")[name] for name in ("n_words", "n_removed", "spans")}
    return unpack(
        joined.withColumn("cut", dedup_result), {text_col: deduped_text} | stats
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Like :func:`find_repeated_passages`, but return only the input columns.

    Documents whose words were all removed are dropped. Those that never had any words are kept.
    """
    packed = docs.select(
        column(id_col).alias("doc_id"),
        column(text_col).alias("text"),
        _without_text(text_col),
    )
    deduped = find_repeated_passages(packed, **options).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return unpack(deduped, {text_col: F.col("text")})


def _without_text(text_col: str) -> Column:
    """Pack all columns into a ``row`` struct, replacing non-null text with an empty string."""
    placeholder = F.when(column(text_col).isNotNull(), "")
    return F.struct("*").withField(quoted(text_col), placeholder).alias("row")


def _shared_anchors(doc_anchors: DataFrame, run_size: int) -> MeasuredTable:
    """Collect each document's shared anchor positions into ``shared`` and ``crowded`` arrays."""
    exploded = doc_anchors.select(
        "doc",
        F.inline(F.arrays_zip("anchors.keys", "anchors.positions")).alias(
            "key", "position"
        ),
    )
    sorted_anchors = exploded.repartitionByRange("key", "doc").sortWithinPartitions(
        "key", "doc"
    )
    compare = partial(suffixes.shared_anchors, crowd=run_size)
    shared = sorted_anchors.mapInArrow(
        compare, f"{_DOC_FIELD}, position int, crowded boolean"
    )
    positions_by_doc = shared.groupBy("doc").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("position"))).alias("shared"),
        F.collect_set(F.when(F.col("crowded"), F.col("position"))).alias("crowded"),
    )
    return measure(positions_by_doc, crowded=F.sum(F.size("crowded")))


def _select_non_empty_anchors(anchors: DataFrame, positions_col: str) -> DataFrame:
    return anchors.filter(F.size(positions_col) > 0).select("doc", positions_col)


def _matched_spans(texts: DataFrame, sizes: dict[str, int]) -> DataFrame:
    contexts = texts.mapInArrow(
        partial(suffixes.anchor_contexts, **sizes),
        f"key long, after binary, before binary, {_DOC_FIELD}, position int",
    )
    sorted_contexts = contexts.repartition("key").sortWithinPartitions("key", "after")
    extend = partial(suffixes.extend_matches, window=sizes["window"])
    spans = sorted_contexts.mapInArrow(
        extend, f"{_DOC_FIELD}, span struct<start: int, end: int>"
    )
    return spans.groupBy("doc").agg(F.collect_list("span").alias("spans"))


def _owned_windows(texts: DataFrame, sizes: dict[str, int], bins: int) -> DataFrame:
    binned_windows = texts.mapInArrow(
        partial(suffixes.crowded_windows, **sizes, bins=bins),
        f"bin long, windows array<long>, docs array<{KEY_TYPE}>",
    )
    first_occurrences = binned_windows.groupBy("bin").applyInArrow(
        suffixes.first_holders, _OWNED_SCHEMA
    )
    return first_occurrences.groupBy("doc").agg(
        F.flatten(F.collect_list("owned")).alias("owned")
    )
