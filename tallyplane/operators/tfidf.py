"""TF-IDF over a DataFrame of text documents.

``tf`` is a term's count divided by the document length, and ``idf = ln(N / doc_freq)`` is not
smoothed. ``N`` counts every row, including null texts. Terms are counted within each row, so
tokens are never shuffled; the only shuffle carries one partial count per term and task.

Functions that explode documents keep every column of ``docs`` except the text column.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.numbers import rounded_sort_key
from tallyplane.functions.text import LITERAL_TOKENIZER, Tokenizer
from tallyplane.kernels.terms import common_terms
from tallyplane.operators.charts import ranking_order
from tallyplane.operators.joins import join_lookup, null_safe_join
from tallyplane.operators.ranking import top_k, top_k_per_group

MAX_MODEL_TERMS = 100_000
_RUN_SPANS = [4 * 8**exponent for exponent in range(6)]


def tokenize(
    docs: DataFrame, text_col: str, tokenizer: Tokenizer = LITERAL_TOKENIZER
) -> DataFrame:
    """Return one row per token with the document length ``n_terms``, 0-based ``pos`` and ``term``."""
    return (
        _with_terms(docs, text_col, tokenizer)
        .select("*", F.size("_terms").alias("n_terms"))
        .select("*", F.posexplode_outer("_terms").alias("pos", "term"))
        .filter(F.col("pos").isNotNull())
        .drop("_terms")
    )


def term_frequency(
    docs: DataFrame, text_col: str, tokenizer: Tokenizer = LITERAL_TOKENIZER
) -> DataFrame:
    """Return one row per document and distinct ``term``, with count ``cnt`` and frequency ``tf``."""
    # Sorting groups equal terms into runs. Each run's length is computed at its first token, from
    # the smallest slice span that covers it. This keeps the work linear and avoids an interpreted
    # lambda.
    span_cases = " ".join(
        f"WHEN NOT get(_terms, _at + {n}) <=> term THEN {n}" for n in _RUN_SPANS
    )
    lookahead_sql = f"slice(_terms, _at + 1, CASE {span_cases} ELSE size(_terms) END)"
    return (
        _with_terms(docs, text_col, tokenizer)
        .withColumn("_terms", F.sort_array("_terms"))
        .select("*", F.posexplode_outer("_terms").alias("_at", "term"))
        .filter("NOT get(_terms, _at - 1) <=> term")
        .selectExpr(
            "*", f"if(get(_terms, _at + 1) <=> term, {lookahead_sql}, NULL) AS _ahead"
        )
        .selectExpr(
            "*", "nvl(array_size(_ahead) - size(array_remove(_ahead, term)), 1L) AS cnt"
        )
        .selectExpr("*", "cnt / size(_terms) AS tf")
        .drop("_terms", "_at", "_ahead")
    )


def document_frequency(
    docs: DataFrame,
    text_col: str,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each ``term`` with ``doc_freq``, the number of documents that contain it."""
    doc_terms = docs.select(
        *by, F.explode(F.array_distinct(tokenizer(text_col))).alias("term")
    )
    return doc_terms.groupBy(*by, "term").agg(F.count("*").alias("doc_freq"))


def top_vocabulary(
    frequencies: DataFrame, size: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` terms by ``doc_freq`` with their ``place``, breaking ties by code point."""
    order = ranking_order("doc_freq", "term")
    if by:
        return top_k_per_group(frequencies, by, order, size)
    return top_k(frequencies, order, size, "place")


def inverse_document_frequency(
    frequencies: DataFrame, docs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``idf`` to the document frequencies of ``docs``."""
    doc_counts = docs.groupBy(*by).agg(F.count("*").alias("_docs"))
    if by:
        with_doc_counts = null_safe_join(frequencies, doc_counts, by)
    else:
        with_doc_counts = frequencies.withColumn("_docs", doc_counts.scalar())
    return with_doc_counts.withColumn("idf", F.expr("ln(_docs / doc_freq)")).drop(
        "_docs"
    )


def fit_vocabulary(
    docs: DataFrame,
    text_col: str,
    size: int | None = 100,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``term``, ``doc_freq`` and ``idf`` for the top ``size`` terms by document frequency.

    All terms are kept if ``size`` is None. Each ``by`` group is a separate corpus with its own
    vocabulary.
    """
    frequencies = document_frequency(docs, text_col, tokenizer, by)
    if size is not None:
        frequencies = top_vocabulary(frequencies, size, by)
    return inverse_document_frequency(frequencies, docs, by)


def vocabulary_weights(
    docs: DataFrame, text_col: str, size: int, tokenizer: Tokenizer = LITERAL_TOKENIZER
) -> dict[str, float]:
    """Collect a vocabulary small enough for a model or schema as ``{term: idf}``, sorted by term."""
    if size > MAX_MODEL_TERMS:
        raise ValueError(
            f"a vocabulary held in memory can have at most {MAX_MODEL_TERMS} terms"
        )
    return dict(
        sorted(
            fit_vocabulary(docs, text_col, size, tokenizer)
            .select("term", "idf")
            .collect()
        )
    )


def weigh_terms(
    term_counts: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tf_idf`` from :func:`term_frequency` rows, keeping only vocabulary terms."""
    join_keys = [*by, "term"]
    matched = join_lookup(
        term_counts,
        vocabulary.select(*join_keys, "doc_freq", "idf"),
        join_keys,
        "doc_freq",
    )
    return matched.withColumn("tf_idf", F.expr("tf * idf")).drop(
        "cnt", "tf", "doc_freq", "idf"
    )


def tfidf(
    docs: DataFrame,
    text_col: str,
    vocab_size: int | None = 100,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document and vocabulary ``term`` it contains, with its ``tf_idf``."""
    vocabulary = fit_vocabulary(docs, text_col, vocab_size, tokenizer, by)
    return weigh_terms(term_frequency(docs, text_col, tokenizer), vocabulary, by)


def top_keywords(scores: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """Return the ``k`` highest-scoring terms for each document."""
    return top_k_per_group(
        scores, [id_col], [rounded_sort_key("tf_idf").desc(), "term"], k
    )


def search_index(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    k: int = 10,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
) -> DataFrame:
    """Build an inverted index of the top ``k`` documents per term, with ``place`` and ``tf_idf``.

    IDF does not affect the ranking within a term, so it is joined after selecting the top ``k``.
    """
    term_counts = term_frequency(docs.select(id_col, text_col), text_col, tokenizer)
    top_docs = top_k_per_group(term_counts, ["term"], [F.desc("tf"), id_col], k)
    scored = top_docs.join(
        fit_vocabulary(docs, text_col, None, tokenizer).hint("merge"), "term"
    )
    return scored.select("term", "place", id_col, F.expr("tf * idf").alias("tf_idf"))


def approximate_frequent_terms(
    docs: DataFrame,
    text_col: str,
    support: float,
    error: float,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
) -> DataFrame:
    """Find all terms in at least a ``support`` fraction of the documents, with ``est_doc_freq``.

    Each batch emits only the terms found in more than an ``error`` fraction of its documents, so
    the long tail of rare terms is never shuffled. Estimates therefore undercount by at most
    ``error * N``, and no term in fewer than ``(support - error) * N`` documents is returned.
    """
    doc_terms = docs.select(F.array_distinct(tokenizer(text_col)))
    partial_counts = doc_terms.mapInArrow(
        partial(common_terms, error=error), "term string, cnt bigint"
    )
    estimates = partial_counts.groupBy("term").agg(F.sum("cnt").alias("est_doc_freq"))
    num_docs = docs.agg(F.count("*")).scalar()
    return estimates.filter(F.col("est_doc_freq") >= num_docs * (support - error))


def _with_terms(docs: DataFrame, text_col: str, tokenizer: Tokenizer) -> DataFrame:
    """Replace the text column with the token array ``_terms``.

    Use an outer explode on this array. For an inner explode, Spark adds a non-empty filter and
    inlines the whole tokenizer into it, which repeats the tokenization.
    """
    return docs.withColumn("_terms", tokenizer(text_col)).drop(text_col)
