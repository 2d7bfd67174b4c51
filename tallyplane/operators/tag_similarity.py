"""Tag co-occurrence, tag-based entity similarity, and per-group TF-IDF tag ranking."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.digests import row_digest
from tallyplane.functions.numbers import rounded_sort_key
from tallyplane.functions.text import has_items
from tallyplane.kernels.sparse import best_per_seed
from tallyplane.operators.charts import ranking_order
from tallyplane.operators.joins import Lookup, join_lookup
from tallyplane.operators.ranking import top_k, top_k_per_group, with_row_id
from tallyplane.operators.reshape import explode_distinct_items, non_empty_items
from tallyplane.operators.tiles import find_skewed_groups, split_into_tiles
from tallyplane.settings import fixed_partitions, task_count, tile_rows
from tallyplane.workspace import MeasuredTable, checkpoint, measure


def find_related_tags(
    df: DataFrame,
    entity_col: str,
    tags_col: str,
    min_shared: int = 5,
    tile_tags: int = 256,
) -> DataFrame:
    """Find pairs ``tag_a < tag_b`` that co-occur in at least ``min_shared`` entities.

    Returns ``n_shared`` and the ``cosine`` similarity of the two tags' entity sets. These
    optimisations reduce the cost of long or duplicated tag lists without changing the result:

    * Entities with identical lists are deduplicated before exploding and weighted by their count.
    * Tags with fewer than ``min_shared`` entities cannot be in any pair and are pruned.
    * Every qualifying pair still occurs after removing any ``min_shared - 1`` entities. The
      entities with the longest lists can therefore skip pair generation; they are encoded in a
      bitmask on each tag and counted with a bitwise AND.
    * Other lists with more than ``tile_tags`` tags are split into tiles counted by separate tasks.
    """
    tag_sets = _deduplicate_tag_sets(df, entity_col, tags_col)
    skewed_sets = checkpoint(
        find_skewed_groups(tag_sets.frame, ["id", "copies"], "tag", "tag", tile_tags)
    )
    single_entity_sets = skewed_sets.filter("copies = 1")
    max_bitmask_entities = min(min_shared - 1, 62)
    largest_sets = top_k(
        single_entity_sets,
        ranking_order("members", "id"),
        max_bitmask_entities,
        "place",
    )
    entity_bits = checkpoint(
        largest_sets.selectExpr("id", "shiftleft(1L, place) AS bit")
    )
    with_bits = tag_sets.frame.join(F.broadcast(entity_bits), "id", "left")

    tag_stats = with_bits.groupBy("tag").agg(
        F.sum("copies").alias("uses"), F.bit_or("bit").alias("bits")
    )
    tag_lookup = Lookup.of(
        with_row_id(tag_stats.filter(F.col("uses") >= min_shared), "number"), "uses"
    )
    with_tag_ids = tag_lookup.select("tag", "number").join(
        with_bits.filter("bit IS NULL"), ["tag"]
    )
    entity_tags = with_tag_ids.selectExpr("id", "copies", "number AS a", "number AS b")
    pairs = _count_pairs(entity_tags, tag_sets.rows, skewed_sets)
    for side in "ab":
        lookup_cols = [
            F.col(name).alias(f"{name}_{side}") for name in ("tag", "uses", "bits")
        ]
        pairs = tag_lookup.select(F.col("number").alias(side), *lookup_cols).join(
            pairs, [side]
        )

    n_shared = F.expr("counted + nvl(bit_count(bits_a & bits_b), 0)")
    return pairs.filter(n_shared >= min_shared).select(
        F.least("tag_a", "tag_b").alias("tag_a"),
        F.greatest("tag_a", "tag_b").alias("tag_b"),
        n_shared.alias("n_shared"),
        (n_shared / F.expr("sqrt(double(uses_a) * uses_b)")).alias("cosine"),
    )


def find_similar_entities(
    df: DataFrame,
    entity_col: str,
    metric_col: str,
    tags_col: str,
    n_seeds: int = 100,
    k: int = 5,
) -> DataFrame:
    """Find the ``k`` entities whose tags are most similar to those of each seed entity.

    Seeds are the top ``n_seeds`` tagged entities by ``metric_col``. Tags are weighted by IDF,
    ``ln(entities / entities with the tag)``. Returns the seed id in ``entity_col``, the rank
    ``place``, the ``similar`` entity and their positive ``cosine`` similarity.

    Each tag stores a bitmask of the seeds that have it. A task can then score its entities against
    all seeds at once and emit only the top matches, avoiding a seed-by-entity cross join.
    """
    entity_stats = df.groupBy(F.col(entity_col).alias("id")).agg(
        F.max(metric_col).alias("metric"),
        F.bool_or(has_items(tags_col, ";")).alias("tagged"),
    )
    tagged_entities = measure(entity_stats.filter("tagged AND id IS NOT NULL"))
    top_entities = top_k(
        tagged_entities.frame, ranking_order("metric", "id"), n_seeds, "place"
    )
    seeds = F.broadcast(checkpoint(top_entities.selectExpr("id", "place - 1 AS seed")))

    tag_sets = _build_tag_sets(df, entity_col, tags_col).frame
    bitmask_words = [
        F.expr(f"bit_or(if(seed DIV 64 = {word_index}, shiftleft(1L, seed % 64), 0L))")
        for word_index in range(n_seeds // 64 + 1)
    ]
    tag_stats = (
        tag_sets.join(seeds, "id", "left")
        .groupBy("tag")
        .agg(F.count("*").alias("uses"), F.array(*bitmask_words).alias("seeds"))
        .withColumn("square", F.pow(F.log(tagged_entities.rows / F.col("uses")), 2))
    )
    weighted = join_lookup(
        tag_sets, tag_stats.filter("square > 0"), ["tag"], weight="uses"
    )
    squared_norms = dict(
        weighted.join(seeds, "id").groupBy("seed").sum("square").collect()
    )
    seed_norms = np.sqrt([squared_norms.get(seed, 1.0) for seed in range(n_seeds)])

    # Pre-aggregating by bitmask reduces even the longest tag list to a few rows.
    partial_sums = weighted.groupBy("id", "seeds").agg(F.sum("square").alias("square"))
    select_top_matches = partial(best_per_seed, seed_norms=seed_norms, k=k + 1)
    scored = (
        partial_sums.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(
            select_top_matches,
            partial_sums.selectExpr("0L AS seed", "id", "0D AS cosine").schema,
        )
        .withColumnRenamed("id", "similar")
        .join(seeds, "seed")
        .filter("similar != id")
    )
    top_matches = top_k_per_group(
        scored, ["seed"], [rounded_sort_key("cosine").desc(), "similar"], k
    )
    return top_matches.select(
        F.col("id").alias(entity_col), "place", "similar", "cosine"
    )


def find_distinctive_tags(uses: DataFrame, group: str, k: int = 5) -> DataFrame:
    """Return each group's top ``k`` tags by TF-IDF, treating groups as documents and tags as terms.

    ``uses`` has one row per occurrence of a ``tag`` in a ``group``.
    """
    tag_counts = checkpoint(uses.groupBy(group, "tag").agg(F.count("*").alias("cnt")))
    group_sizes = tag_counts.groupBy(group).agg(
        F.sum("cnt").alias("length"), F.count("*").alias("tags")
    )
    doc_freqs = tag_counts.groupBy("tag").agg(F.count("*").alias("groups"))
    n_groups = tag_counts.agg(F.count_distinct(group)).scalar()
    idf_weights = doc_freqs.withColumn("idf", F.log(n_groups / F.col("groups")))

    scored = join_lookup(tag_counts, group_sizes, [group], weight="tags")
    scored = join_lookup(scored, idf_weights, ["tag"], weight="groups")
    scored = scored.select(group, "tag", F.expr("cnt / length * idf").alias("tf_idf"))
    top_tags = top_k_per_group(
        scored, [group], [rounded_sort_key("tf_idf").desc(), "tag"], k
    )
    return top_tags.select(group, "place", "tag", "tf_idf")


def _build_tag_sets(df: DataFrame, entity_col: str, tags_col: str) -> MeasuredTable:
    """Return the distinct (``id``, ``tag``) pairs across all rows, excluding null entity ids."""
    tag_lists = (
        df.select(entity_col, tags_col).toDF("id", "tags").filter("id IS NOT NULL")
    )
    return measure(non_empty_items(tag_lists, "tags", "tag").distinct())


def _deduplicate_tag_sets(
    df: DataFrame, entity_col: str, tags_col: str
) -> MeasuredTable:
    """Merge entities with identical tag lists, returning one row per set and distinct ``tag``.

    ``copies`` is the number of entities merged. ``id`` is a numeric surrogate key, which is much
    cheaper to repeat on every tag row than the original entity id.
    """
    spark = df.sparkSession
    tag_lists = (
        df.select(entity_col, tags_col)
        .toDF("id", "tags")
        .filter("id IS NOT NULL AND tags != ''")
    )
    all_equal = F.min(row_digest("tags")) == F.max(row_digest("tags"))
    agg_exprs = F.when(all_equal, F.min("tags")).alias("only_list"), F.count("*").alias(
        "rows"
    )
    entities = measure(tag_lists.groupBy("id").agg(*agg_exprs), lists=F.sum("rows"))

    # For entities with one distinct list, deduplicate tags within the row to avoid a shuffle.
    grouped_by_list = entities.frame.filter("only_list IS NOT NULL").groupBy(
        "only_list"
    )
    distinct_lists = with_row_id(
        grouped_by_list.agg(F.count("*").alias("copies")), "id"
    )
    single_list_tags = explode_distinct_items(distinct_lists, "only_list", "tag")

    multi_list_ids = entities.frame.filter("only_list IS NULL").select("id", "rows")
    multi_list_tags = _union_tag_sets(
        join_lookup(tag_lists, multi_list_ids, ["id"], weight="rows").drop("rows")
    )

    # The lists are much smaller than their exploded output, so prevent partition coalescing.
    n_partitions = task_count(
        spark, (entities.totals["lists"] or 0) // tile_rows(spark)
    )
    with fixed_partitions(spark, n_partitions):
        return measure(single_list_tags.unionByName(multi_list_tags))


def _union_tag_sets(lists: DataFrame) -> DataFrame:
    """Build the :func:`_deduplicate_tag_sets` rows for entities with multiple distinct tag lists.

    Their surrogate keys are negative to avoid collisions with those of single-list entities.
    """
    distinct_lists = checkpoint(lists.distinct())
    digest_aggs = [
        F.bit_xor(row_digest("tags")[field]).alias(field) for field in ("low", "high")
    ]
    entity_digests = distinct_lists.groupBy("id").agg(
        F.count("*").alias("lists"), *digest_aggs
    )
    grouped_by_digest = entity_digests.groupBy("lists", "low", "high")
    representatives = grouped_by_digest.agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    representative_lists = join_lookup(
        distinct_lists, with_row_id(representatives, "number"), ["id"], weight="lists"
    )
    with_surrogate_keys = representative_lists.selectExpr(
        "-1 - number AS id", "copies", "tags"
    )
    return non_empty_items(with_surrogate_keys, "tags", "tag").distinct()


def _count_pairs(
    entity_tags: DataFrame, n_rows: int, skewed_sets: DataFrame
) -> DataFrame:
    """Count the entities that contain each pair of tag ids ``a < b``, as ``counted``."""
    array_aggs = [
        F.sort_array(F.collect_list(side)).alias(f"all_{side}") for side in "ab"
    ]
    tiles = split_into_tiles(entity_tags, skewed_sets, ["id", "copies"], "a", "b")
    tile_lists = tiles.groupBy("id", "tile", "copies").agg(*array_aggs)
    list_counts = tile_lists.groupBy("all_a", "all_b").agg(
        F.sum("copies").alias("count")
    )
    # The lists are much smaller than the pairs they generate, so prevent partition coalescing.
    n_partitions = task_count(
        entity_tags.sparkSession, n_rows // tile_rows(entity_tags.sparkSession)
    )
    return (
        list_counts.repartition(n_partitions, "all_b", "all_a")
        .select(F.explode("all_a").alias("a"), "all_b", "count")
        .select("a", F.explode("all_b").alias("b"), "count")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("counted"))
    )
