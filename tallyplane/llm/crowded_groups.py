"""Prune pairwise comparisons within oversized groups of near-duplicate candidates.

If the shingles common to two documents make up fractions a and b of their weights, the documents
reach similarity t only if 1/a + 1/b <= 1 + 1/t. This gives three exact filters:

- Both fractions must be at least t, so a document with more than 1 - t of its weight in unique
  shingles has no match. This prunes documents that only share a boilerplate passage.
- The rarest common shingle must be within the rarest 1 - t of each document's weight (prefix
  filtering). Classes that no such shingle connects are separated, such as two clusters that share
  a passage.
- One of the fractions must be at least 2t / (1 + t), so documents with less overlap need not be
  compared with each other. This prunes pairs of pages built from the same template.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.llm.components import connected_components
from tallyplane.llm.kernels import rare_shingles
from tallyplane.llm.rows import KEY_TYPE, split_hot_keys
from tallyplane.workspace import checkpoint

_SHINGLE_COUNTS_SCHEMA = "shingles array<long>, holders array<long>"
_ROUNDING_ERROR = 1e-9


def refine_candidate_groups(
    members: DataFrame,
    docs: DataFrame,
    num_shards: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Split candidate groups and drop the members that cannot have a match.

    ``members`` has the columns ``leader``, ``doc`` and ``places``. ``docs`` has one row per member
    ``doc``, with its ``text`` and the numeric id of its known ``class``, and is processed in
    ``num_shards`` shards. The result replaces ``leader`` with a ``group`` id, and adds each
    document's ``class`` and the ``shared`` fraction of its weight.
    """
    min_overlap = threshold - _ROUNDING_ERROR
    candidates = _with_component_ids(
        _rarest_shingles(docs, num_shards, shingle_words, min_overlap)
    )
    columns = (
        F.xxhash64("leader", "circle").alias("group"),
        "doc",
        "places",
        "class",
        "shared",
    )
    regrouped = checkpoint(members.join(candidates, "doc").select(*columns))
    group_stats = regrouped.groupBy("group").agg(
        F.max("shared").alias("most"), F.count("*").alias("n")
    )
    can_match = 1 / F.col("shared") + 1 / F.col("most") <= 1 + 1 / min_overlap
    return (
        split_hot_keys(group_stats, "n")
        .join(regrouped, ["group"])
        .filter(can_match)
        .drop("most", "n")
    )


def crossing_tiles(members: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Assign each ``doc`` to tiles so that it shares a ``tile`` with every remaining potential match.

    ``members`` is the output of :func:`refine_candidate_groups`. Each group is split into three kinds
    of block: its largest class, other high-overlap documents, and low-overlap documents. Every pair
    of distinct blocks forms a tile, unless both are from the largest class or both are low-overlap.
    """
    is_high_overlap = (
        F.col("shared") >= 2 * threshold / (1 + threshold) - _ROUNDING_ERROR
    )
    class_stats = members.groupBy("group", "class").agg(
        F.sum("places").alias("size"),
        F.sum(F.when(is_high_overlap, F.col("places")).otherwise(0)).alias("much"),
    )
    group_stats = class_stats.groupBy("group").agg(
        F.max(F.struct("size", "much", "class")).alias("largest"),
        F.sum("size").alias("size"),
        F.sum("much").alias("much"),
    )
    with_stats = split_hot_keys(group_stats.filter("size > largest.size"), "size").join(
        members, ["group"]
    )

    remaining_size, high_overlap_size = (
        F.col(name) - F.col("largest")[name] for name in ("size", "much")
    )
    start = F.lit(0)
    high_start = F.ceil(F.col("largest.size") / block_size)
    low_start = high_start + F.ceil(high_overlap_size / block_size)
    end = low_start + F.ceil((remaining_size - high_overlap_size) / block_size)
    blocks = (
        F.when(
            F.col("class") == F.col("largest.class"),
            _blocks((start, high_start), (high_start, end)),
        )
        .when(is_high_overlap, _blocks((high_start, low_start), (start, end)))
        .otherwise(_blocks((low_start, end), (start, low_start)))
    )
    block_pairs = with_stats.select("group", "doc", blocks.alias("blocks")).select(
        "group", "doc", "blocks.own", F.explode("blocks.others").alias("other")
    )
    tile_id = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.filter("own != other").select("doc", tile_id.alias("tile"))


def _blocks(
    own_range: tuple[Column, Column], other_range: tuple[Column, Column]
) -> Column:
    """Hash a member to a block in ``own_range`` and list the ``other_range`` blocks to compare with."""
    block_id = own_range[0] + F.pmod(
        F.xxhash64("group", "doc"), own_range[1] - own_range[0]
    )
    return F.struct(
        block_id.alias("own"),
        F.sequence(other_range[0], other_range[1] - 1).alias("others"),
    )


def _rarest_shingles(
    docs: DataFrame, num_shards: int, length: int, min_overlap: float
) -> DataFrame:
    docs_by_shard = checkpoint(
        docs.withColumn("lot", F.pmod(F.xxhash64("doc"), num_shards))
    ).groupBy("lot")
    partial_counts = docs_by_shard.applyInArrow(
        lambda shard: rare_shingles.count_shingles_by_bin(shard, length, num_shards),
        f"bin long, {_SHINGLE_COUNTS_SCHEMA}, lot long",
    )
    global_counts = partial_counts.groupBy("bin").applyInArrow(
        rare_shingles.recurring, f"lot long, {_SHINGLE_COUNTS_SCHEMA}"
    )
    prefixes = docs_by_shard.cogroup(global_counts.groupBy("lot")).applyInArrow(
        lambda shard, counts: rare_shingles.select_rarest_shingles(
            shard, counts, length, min_overlap
        ),
        f"doc {KEY_TYPE}, class long, shared double, keys array<long>",
    )
    return checkpoint(prefixes)


def _with_component_ids(docs: DataFrame) -> DataFrame:
    """Add a connected component id, ``circle``, for classes linked transitively by shared keys."""
    class_keys = docs.select(
        F.col("class").alias("node"), F.explode("keys").alias("key")
    )
    key_stats = class_keys.groupBy("key").agg(
        F.min("node").alias("parent"), F.count("*").alias("n")
    )
    edges = (
        split_hot_keys(key_stats.filter("n > 1"), "n")
        .join(class_keys, ["key"])
        .filter("node != parent")
    )
    components = connected_components(edges).withColumnRenamed("node", "class")
    class_sizes = (
        docs.groupBy("class").agg(F.count("*").alias("n")).join(components, "class")
    )
    with_components = split_hot_keys(class_sizes, "n").join(docs, ["class"], "left")
    return with_components.select(
        "doc", "class", "shared", F.coalesce("parent", "class").alias("circle")
    )
