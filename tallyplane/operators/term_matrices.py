"""Wide-format matrices of the long-format scores from :func:`tallyplane.operators.tfidf.tfidf`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.text import LITERAL_TOKENIZER, Tokenizer, quoted
from tallyplane.kernels.terms import as_vocabulary, dense_scores, term_rows
from tallyplane.operators.joins import join_lookup
from tallyplane.operators.ranking import number_rows
from tallyplane.operators.reshape import pivot_fill
from tallyplane.operators.tfidf import tfidf, vocabulary_weights

MAX_TERM_COLUMNS = 2000


def tfidf_matrix(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    vocab_size: int = 100,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
    prefix: str = "t_",
    is_sorted: bool = False,
) -> DataFrame:
    """Build a document-term matrix, sorted by id, with zero-filled ``<prefix><term>`` columns.

    The prefix gives the empty term a column name and prevents collisions with ``id_col``.
    Documents with no vocabulary terms are omitted. Set ``is_sorted`` to skip the shuffle when the
    documents are already sorted by id.
    """
    vocabulary = _fit_dense_vocabulary(docs, text_col, vocab_size, tokenizer)

    @F.arrow_udf("struct<scores: array<double>, matched: boolean>")
    def score_terms(terms: pa.Array) -> pa.Array:
        return dense_scores(terms, vocabulary)

    # Sort before scoring and mark the UDF as nondeterministic, so that neither the sort's sampling
    # pass nor the filter makes Spark evaluate it a second time.
    scores_expr = score_terms.asNondeterministic()(tokenizer(text_col)).alias("dense")
    scored = (docs if is_sorted else docs.orderBy(id_col)).select(id_col, scores_expr)
    terms = vocabulary["term"].to_pylist()
    term_exprs = [
        f"dense.scores[{i}] AS {quoted(prefix + term)}" for i, term in enumerate(terms)
    ]
    return scored.filter("dense.matched").selectExpr(quoted(id_col), *term_exprs)


def unpivot_matrix(matrix: DataFrame, id_col: str, prefix: str = "t_") -> DataFrame:
    """Unpivot a :func:`tfidf_matrix` into one row per cell, with ``term`` and ``tf_idf``."""
    term_cols = matrix.drop(id_col).columns
    terms = F.lit([name.removeprefix(prefix) for name in term_cols]).cast(
        "array<string>"
    )
    scores = F.array(*map(quoted, term_cols)).cast("array<double>")
    exploded = matrix.select(
        quoted(id_col), F.posexplode(scores).alias("_at", "tf_idf")
    )
    return exploded.select(quoted(id_col), terms[F.col("_at")].alias("term"), "tf_idf")


def term_by_document_pages(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    vocab_size: int = 100,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
    page_width: int = 1000,
) -> DataFrame:
    """Build a term-document matrix, split into pages of ``page_width`` documents in id order.

    One column per document does not scale to billions of documents, so the columns are paginated.
    Each ``page`` has one row per vocabulary ``term``. ``doc_ids`` holds the column labels and
    ``scores`` holds the values, with zero where a document does not contain the term.
    """
    vocabulary = _fit_dense_vocabulary(docs, text_col, vocab_size, tokenizer)
    numbered = number_rows(docs.select(id_col), [id_col]).frame
    page_lookup = numbered.selectExpr(
        quoted(id_col), f"pos DIV {page_width} AS page", "1 AS _rows"
    )
    paged_docs = join_lookup(
        docs.select(id_col, text_col), page_lookup, [id_col], "_rows"
    ).repartition("page")
    tokenized = paged_docs.select(
        "page", F.col(id_col).alias("doc_id"), tokenizer(text_col).alias("terms")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return tokenized.groupBy("page").applyInArrow(
        lambda page: term_rows(page, vocabulary),
        f"page bigint, term string, doc_ids array<{id_type}>, scores array<double>",
    )


def mean_score_by_class(
    docs: DataFrame,
    text_col: str,
    label_col: str,
    classes: Sequence[int | str],
    vocab_size: int = 100,
    tokenizer: Tokenizer = LITERAL_TOKENIZER,
) -> DataFrame:
    """Return one row per vocabulary term, with its mean TF-IDF over all documents of each class."""
    scores = tfidf(docs.select(label_col, text_col), text_col, vocab_size, tokenizer)
    score_sums = scores.groupBy("term", label_col).agg(F.sum("tf_idf").alias("total"))
    class_sizes = (
        docs.filter(F.col(label_col).isin(*classes))
        .groupBy(label_col)
        .agg(F.count("*").alias("size"))
    )
    joined = score_sums.join(F.broadcast(class_sizes), label_col, "left")
    pivoted = pivot_fill(
        joined, "term", label_col, classes, F.first(F.expr("total / size"))
    )
    return pivoted.withColumnsRenamed(
        {str(value): f"{label_col}_{value}" for value in classes}
    )


def _fit_dense_vocabulary(
    docs: DataFrame, text_col: str, size: int, tokenizer: Tokenizer
) -> pa.Table:
    if size > MAX_TERM_COLUMNS:
        raise ValueError(f"a dense matrix can have at most {MAX_TERM_COLUMNS} terms")
    return as_vocabulary(vocabulary_weights(docs, text_col, size, tokenizer))
