"""Rank documents for a batch of free-text searches by TF-IDF cosine similarity."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.numbers import rounded_sort_key
from tallyplane.functions.text import WHITESPACE_TOKENIZER, Tokenizer
from tallyplane.kernels.sparse import best_per_search
from tallyplane.operators.ranking import top_k_per_group
from tallyplane.operators.text_vectors import Vocabulary
from tallyplane.settings import broadcast_bytes
from tallyplane.workspace import checkpoint, measure, estimate_row_bytes


def find_best_matches(
    searches: DataFrame,
    docs: DataFrame,
    k: int = 10,
    tokenizer: Tokenizer = WHITESPACE_TOKENIZER,
) -> DataFrame:
    """Return the top ``k`` documents per search as ``search_id``, ``place``, ``doc_id``, ``cosine``.

    Both inputs need a unique ``id`` and a ``text`` column. IDF is computed from the documents over
    their full vocabulary. Only positive similarities are returned, with ties broken by lowest id.

    The searches are sent to every task, in batches that fit the broadcast size limit. Each task
    scores its documents against an inverted index of the searches and emits only the top matches
    for each search.
    """
    vocabulary = Vocabulary.of(docs, "text", tokenizer)
    search_vectors, doc_vectors = (
        vocabulary.vectors(df.select("id", "text"), "text", "id").select(
            "id", "features"
        )
        for df in (searches, docs)
    )
    measured = measure(
        search_vectors, size=F.sum(estimate_row_bytes(search_vectors.schema))
    )
    max_batch_bytes = broadcast_bytes(docs.sparkSession)
    num_batches = min(
        math.ceil((measured.totals["size"] or 1) / max_batch_bytes),
        max(measured.rows, 1),
    )
    if num_batches > 1:
        doc_vectors = checkpoint(doc_vectors)
    id_types = (df.schema["id"].dataType.simpleString() for df in (searches, docs))
    schema = "search_id {}, doc_id {}, cosine double".format(*id_types)

    def score_batch(batch_id: int) -> DataFrame:
        batch = measured.frame.filter(
            F.pmod(F.xxhash64("id"), num_batches) == batch_id
        ).toArrow()
        scored = doc_vectors.mapInArrow(
            partial(best_per_search, searches=batch, k=k), schema
        )
        top_matches = top_k_per_group(
            scored, ["search_id"], [rounded_sort_key("cosine").desc(), "doc_id"], k
        )
        return checkpoint(top_matches) if num_batches > 1 else top_matches

    matches = reduce(DataFrame.union, map(score_batch, range(num_batches)))
    return matches.select("search_id", "place", "doc_id", "cosine")
