"""Cluster exact and near-duplicate documents with ProbMinHash.

Each document is a bag of word shingles weighted by count. Words are runs of letters and digits,
with A-Z lowercased. Two documents are linked if the probability Jaccard similarity of their bags
meets the threshold; without repeated shingles, this equals the standard Jaccard similarity.
A class is a connected component of the resulting graph.

1. Signatures are computed map-side, and identical texts are deduplicated.
2. Texts whose signatures match in a band share an LSH bucket. Buckets with the same first document
   are merged into a candidate group, to avoid comparing a pair once per band.
3. Groups are verified against the full shingle bags in bounded-size tiles. Each tile returns a
   spanning forest of its links rather than all matching pairs.
4. A group larger than one tile is first split into random tiles, which connects a large cluster of
   near duplicates in linear time.
5. Exact bounds then prune most remaining pairs in such a group, and the rest are compared block by
   block; see :mod:`tallyplane.llm.crowded_groups`. No candidate is skipped.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.digests import row_digest
from tallyplane.llm.components import connected_components
from tallyplane.llm.crowded_groups import crossing_tiles, refine_candidate_groups
from tallyplane.llm.kernels import minhash
from tallyplane.llm.rows import (
    KEY_TYPE,
    column,
    document_key,
    split_hot_keys,
    apply_text_kernel,
    text_or_empty,
)
from tallyplane.operators.ranking import first_per_group
from tallyplane.workspace import checkpoint, measure

_BYTES_PER_PLACE = 4096
_BLOCKS_PER_BATCH = 4
_RANDOM_TILE_TEXTS = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s^band_size)^bands: by default
    0.9993 at the threshold and 0.99999999 at 0.9. A tile holds about ``tile_texts`` texts from
    each of two blocks, where a long text counts once per 4 KB.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 6
    tile_texts: int = 512

    def __post_init__(self):
        if not 0.01 <= self.threshold <= 1:
            raise ValueError("the threshold must be between 0.01 and 1")
        if min(self.shingle_words, self.bands, self.band_size, self.tile_texts) < 1:
            raise ValueError("shingles, bands and tiles cannot be empty")


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return the id, ``class_id`` and ``is_duplicate`` flag for each input row.

    ``class_id`` is the smallest id in the class, and all its other documents are duplicates. Texts
    without words, including null and empty ones, match only identical texts. A text shorter than a
    shingle counts as one shingle. Null ids sort last. Rows with the same id and text are one
    document and get the same result; rows that share only the id are different documents.
    """
    is_first_id = F.col("first.id") == F.col("doc.id")
    return _classify(docs, id_col, text_col, likeness).select(
        F.col("id").alias(id_col),
        F.when(is_first_id, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        (F.col("first") != F.col("doc")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    likeness: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_classes`."""
    duplicates = (
        _classify(docs, id_col, text_col, likeness).filter("first != doc").select("doc")
    )
    key = document_key(docs, id_col, text_or_empty(text_col))
    keyed = docs.select(key.alias("doc"), F.struct("*").alias("row"))
    deduplicated = first_per_group(keyed, ["doc"], [F.col("row")[text_col].isNull()])
    return deduplicated.join(duplicates, "doc", "left_anti").select("row.*")


def _classify(
    docs: DataFrame, id_col: str, text_col: str, likeness: MinHashConfig
) -> DataFrame:
    """Return each row's ``id``, document key (``doc``) and the smallest key in its class (``first``)."""
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        document_key(docs, id_col, text_or_empty(text_col)).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )
    compute_band_keys = partial(
        minhash.band_keys,
        length=likeness.shingle_words,
        bands=likeness.bands,
        band_size=likeness.band_size,
    )
    sketches = checkpoint(
        texts.select(
            "id",
            "doc",
            row_digest("text").alias("content"),
            F.ceil(F.octet_length("text") / _BYTES_PER_PLACE).alias("places"),
            apply_text_kernel(compute_band_keys, "array<long>", F.col("text")).alias(
                "buckets"
            ),
        )
    )
    distinct_sketches = checkpoint(
        sketches.groupBy("content").agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.least(F.first("places"), F.lit(likeness.tile_texts)).alias("places"),
            F.first("buckets").alias("buckets"),
        )
    )
    links = _verify_candidate_links(
        _find_candidate_groups(distinct_sketches), texts.select("doc", "text"), likeness
    )
    canonical_keys = (
        distinct_sketches.join(links, F.col("doc") == F.col("node"), "left")
        .filter("copies > 1 OR parent IS NOT NULL")
        .select("content", "copies", F.coalesce("parent", "doc").alias("first"))
    )
    doc_digests = sketches.select("id", "doc", "content")
    classified = split_hot_keys(canonical_keys, "copies").join(
        doc_digests, ["content"], "left"
    )
    return classified.select("id", "doc", F.coalesce("first", "doc").alias("first"))


def _find_candidate_groups(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, deduplicated per bucket ``leader``.

    Most buckets are singletons. One sort removes them, and range partitioning splits hot buckets.
    """
    exploded = distinct_sketches.select(
        "doc", "places", F.explode("buckets").alias("bucket")
    )
    sorted_entries = exploded.repartitionByRange("bucket", "doc").sortWithinPartitions(
        "bucket"
    )
    entries = checkpoint(sorted_entries.mapInArrow(minhash.with_mates, exploded.schema))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc").alias("leader"), F.count("*").alias("n")
    )
    members = split_hot_keys(buckets.filter("n > 1"), "n").join(entries, ["bucket"])
    return checkpoint(members.select("leader", "doc", "places").distinct())


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Verify candidates and link each ``node`` to the first document in its class (``parent``)."""
    candidates = checkpoint(
        texts.join(members.select("doc"), "doc", "left_semi").distinct()
    )
    find_links = partial(
        minhash.tile_links, length=likeness.shingle_words, threshold=likeness.threshold
    )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates, "doc").repartition("tile")
        sorted_tiles = tiles.sortWithinPartitions("tile", "doc")
        return sorted_tiles.mapInArrow(
            find_links, f"node {KEY_TYPE}, parent {KEY_TYPE}"
        )

    group_sizes = members.groupBy("leader").agg(F.sum("places").alias("size"))
    skewed_groups = split_hot_keys(
        group_sizes.filter(F.col("size") > likeness.tile_texts), "size"
    )
    skewed_size = F.sum(F.when(F.isnotnull("size"), F.col("places")))
    measured = measure(
        skewed_groups.join(members, ["leader"], "left"), crowded=skewed_size
    )
    links = connected_components(
        verify_tiles(_assign_random_tiles(measured.frame, likeness.tile_texts))
    )
    if not measured.totals["crowded"]:
        return links

    skewed_members = measured.frame.filter("size IS NOT NULL")
    skewed_texts = candidates.join(skewed_members, "doc", "left_semi")
    classified = skewed_texts.join(links, F.col("doc") == F.col("node"), "left").select(
        "doc", "text", F.xxhash64(F.coalesce("parent", "doc")).alias("class")
    )
    n_batches = math.ceil(
        measured.totals["crowded"] / (_BLOCKS_PER_BATCH * likeness.tile_texts)
    )
    refined = refine_candidate_groups(
        skewed_members,
        classified,
        n_batches,
        likeness.shingle_words,
        likeness.threshold,
    )
    remaining_tiles = crossing_tiles(refined, likeness.threshold, likeness.tile_texts)
    return connected_components(links.unionByName(verify_tiles(remaining_tiles)))


def _assign_random_tiles(members: DataFrame, tile_texts: int) -> DataFrame:
    """Assign one tile per group, or hash-partition an oversized group twice so its tiles overlap.

    Small tiles connect a cluster just as well and balance the load across tasks more evenly.
    """
    n_blocks = F.ceil(F.col("size") / min(tile_texts, _RANDOM_TILE_TEXTS))
    random_tiles = F.array(
        *(
            F.xxhash64("leader", F.lit(seed), _assign_block(seed, n_blocks))
            for seed in (1, 2)
        )
    )
    tiles = F.when(F.col("size").isNull(), F.array(F.xxhash64("leader"))).otherwise(
        random_tiles
    )
    return members.select("doc", F.explode(tiles).alias("tile"))


def _assign_block(seed: int, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "leader", "doc"), n_blocks)
