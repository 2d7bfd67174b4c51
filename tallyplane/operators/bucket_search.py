"""Compare vectors within LSH buckets without shuffling each full vector once per hash table.

1. Each hash table gets a compact quantized code of the vector. The quantization error is bounded,
   so prefiltering on the codes with that tolerance produces no false negatives.
2. The candidate pairs are deduplicated.
3. Full vectors are joined in for those pairs only, once per block of pairs found together.

*Members* are rows with a ``member`` key, a packed ``vector``, ``buckets``, and the ids ``query_id``
and ``match_id``. A member appears on each side for which it has an id; self-matches are excluded.
The blocks returned by this module are the input to ``matching.measure_blocks``.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyplane.kernels import matching
from tallyplane.kernels.batches import from_packed, to_matrix, to_packed_binary
from tallyplane.kernels.cosine import max_quantization_error, from_codes, to_codes
from tallyplane.kernels.matching import TILE_KEYS, MatchCriteria
from tallyplane.operators.joins import join_lookup
from tallyplane.operators.tiles import (
    find_skewed_groups,
    prefilter_skewed_groups,
    split_into_tiles,
)
from tallyplane.settings import task_count, tile_rows
from tallyplane.workspace import checkpoint, measure, measured_in_files

_BUCKET_COLUMNS = ["table_no", "bucket"]
SLICE_COLUMNS = [*_BUCKET_COLUMNS, "slice"]

_MAX_PREFIX_KEYS = 3
# A task explodes, counts or sorts roughly this many times tile_rows entries.
_TILES_PER_TASK = 64

Decoder = Callable[[pa.Array], np.ndarray]


def build_candidate_blocks(
    vectors: DataFrame, tables: int, dimension: int, wanted: MatchCriteria
) -> DataFrame:
    """Assign member keys and build candidate blocks, shuffling the codes of both sides.

    Members are written to files small enough for one task to explode, so the codes are shuffled
    directly to their buckets. They are repartitioned first only when a very large number of hash
    tables would make those files too small.
    """
    spark = vectors.sparkSession
    prefilter = replace(wanted, error=max_quantization_error(dimension))
    keyed_df = vectors.withColumns(
        {"member": F.monotonically_increasing_id(), "code": _encode_vector()}
    )
    id_exprs = [
        f"nvl2({id_column}, member, NULL) AS {id_column}"
        for id_column in ("query_id", "match_id")
    ]
    rows_per_file = max(_entries_per_task(spark) // tables, tile_rows(spark))
    with measured_in_files(keyed_df, rows_per_file) as materialized:
        encoded_df = materialized.frame.selectExpr(
            "member", *id_exprs, "code AS vector", "buckets"
        )
        entry_count = materialized.rows * tables
        entries = explode_buckets(
            repartition_members(
                encoded_df, entry_count, per_task=rows_per_file * tables
            )
        )
        matches = tile_matches(entries, entry_count, prefilter, from_codes)
        return checkpoint(
            _build_pair_blocks(
                matches, {"ab": materialized.frame.drop("code")}, entry_count, prefilter
            )
        )


def build_blocks_from_slices(
    queries: DataFrame,
    candidates: DataFrame,
    slices: DataFrame,
    shards: int,
    dimension: int,
    wanted: MatchCriteria,
) -> DataFrame:
    """Build candidate blocks by matching queries against precomputed code slices.

    Both sides need ``id``, ``vector`` and ``buckets`` columns, with ids of the same type.
    ``slices`` is the output of :func:`build_code_slices` for the candidates. The slices avoid a
    shuffle if stored in ``shards`` by ``SLICE_COLUMNS``, as do the candidates if clustered by id.
    """
    materialized = measure(
        _as_members(queries, "query_id"), entries=F.sum(F.size("buckets"))
    )
    entry_count = materialized.totals["entries"] or 0
    query_codes = _build_query_code_lists(
        materialized.frame, entry_count, slices, shards
    )
    tiles = query_codes.join(slices.hint("merge"), SLICE_COLUMNS).withColumns(
        {"tile": F.monotonically_increasing_id(), "queries": F.size("asking")}
    )
    entries = tiles.select("*", F.posexplode(F.concat("asking", "codes"))).selectExpr(
        *TILE_KEYS,
        "col.*",
        "if(pos < queries, col.member, NULL) AS query_id",
        "if(pos < queries, NULL, col.member) AS match_id",
    )
    prefilter = replace(wanted, error=max_quantization_error(dimension))
    members_by_side = {
        "a": materialized.frame,
        "b": _as_members(candidates, "match_id"),
    }
    matches = _matches(entries, prefilter, from_codes)
    return _build_pair_blocks(matches, members_by_side, entry_count, prefilter)


def build_code_slices(members: DataFrame, count: int, shards: int) -> DataFrame:
    """Collect member ``codes`` into one list per bucket, or per ``slice`` of a skewed bucket.

    ``count`` is the approximate total number of entries. Each output partition falls within one of
    the ``shards`` of a table clustered by ``SLICE_COLUMNS``, so writing it needs no shuffle.
    """
    spark = members.sparkSession
    tasks = _shard_task_count(spark, count, shards)
    # A task that groups and then writes entries holds two copies in memory, so halve its input,
    # unless there are too few entries to justify a second file.
    if count > shards * tile_rows(spark):
        tasks *= 2
    return _collect_code_lists(
        _build_sliced_entries(members, count), SLICE_COLUMNS, tasks
    )


def slice_schema(member_type: str) -> str:
    """Return the DDL schema of the :func:`build_code_slices` output."""
    code_type = f"struct<member: {member_type}, vector: binary, buckets: array<long>>"
    return f"table_no int, bucket long, slice int, codes array<{code_type}>"


def with_packed_vector(rows: DataFrame) -> DataFrame:
    """Pack the ``vector`` array as binary for faster transfer, unless it is already packed."""
    if dict(rows.dtypes)["vector"] == "binary":
        return rows
    pack_udf = F.arrow_udf(
        lambda vectors: to_packed_binary(to_matrix(vectors)), "binary"
    )
    return rows.withColumn("vector", pack_udf("vector"))


def repartition_members(
    members: DataFrame, count: int, per_task: float = math.inf
) -> DataFrame:
    """Repartition members with about ``count`` total entries to limit exploded rows per task.

    Each member explodes into one row per hash table, and a task may buffer its entire output. The
    shuffle is skipped if ``count`` or the known entries ``per_task`` is already within the limit.
    """
    spark = members.sparkSession
    if min(count, per_task) <= _entries_per_task(spark):
        return members
    return members.repartition(_entry_task_count(spark, count), "member")


def explode_buckets(members: DataFrame) -> DataFrame:
    """Explode each member into one row per hash table, keeping only its first few bucket keys.

    The retained keys suppress duplicates of pairs that collided in one of the first tables, which
    covers most pairs in a tight cluster. Other pairs may be emitted more than once.
    """
    entries = members.select("*", F.posexplode("buckets").alias(*_BUCKET_COLUMNS))
    return entries.withColumn("buckets", F.slice("buckets", 1, _MAX_PREFIX_KEYS))


def tile_matches(
    entries: DataFrame, count: int, wanted: MatchCriteria, decode: Decoder
) -> DataFrame:
    """Find similar member pairs (``a``, ``b``) in each bucket, given about ``count`` entries."""
    spark = entries.sparkSession
    id_columns = ("query_id", "match_id")
    skewed_buckets = _find_skewed_buckets(entries, count, *id_columns)
    tiles = split_into_tiles(
        entries,
        skewed_buckets,
        _BUCKET_COLUMNS,
        *id_columns,
        mirrored=not wanted.unordered,
    )
    # Spark would otherwise coalesce partitions by size, which underestimates a tile's compute cost.
    tiles = tiles.repartition(_entry_task_count(spark, count), *TILE_KEYS)
    # Spark's fast prefix comparison covers only the first sort key, so maximize its cardinality.
    return _matches(
        tiles.sortWithinPartitions(F.xxhash64(*TILE_KEYS), *TILE_KEYS), wanted, decode
    )


def _build_sliced_entries(members: DataFrame, count: int) -> DataFrame:
    """Emit each member's code once per hash table and assign it to a ``slice`` of its bucket."""
    entries = explode_buckets(
        members.select("member", _encode_vector().alias("vector"), "buckets")
    )
    skewed_buckets = _find_skewed_buckets(entries, count, "member", "member")
    joined_df = join_lookup(
        entries, skewed_buckets, _BUCKET_COLUMNS, weight="members", how="left"
    )
    return joined_df.withColumn(
        "slice", F.expr("int(pmod(xxhash64(member), nvl(tiles_down, 1)))")
    )


def _collect_code_lists(entries: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Shuffle into ``tasks`` partitions on ``SLICE_COLUMNS`` and collect ``codes`` by ``keys``."""
    codes = F.collect_list(F.struct("member", "vector", "buckets"))
    return (
        entries.repartition(tasks, *SLICE_COLUMNS)
        .groupBy(*keys)
        .agg(codes.alias("codes"))
    )


def _build_query_code_lists(
    queries: DataFrame, count: int, slices: DataFrame, shards: int
) -> DataFrame:
    """Collect query codes into ``asking`` lists, replicated to each stored slice of the bucket."""
    entries = _build_sliced_entries(queries, count).withColumnRenamed(
        "slice", "own_slice"
    )
    skewed_buckets = (
        slices.filter("slice > 0")
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.max("slice").alias("last_slice"))
    )
    joined_df = join_lookup(
        entries, skewed_buckets, _BUCKET_COLUMNS, weight="last_slice", how="left"
    )
    replicated_df = joined_df.withColumn(
        "slice", F.expr("explode(sequence(0, nvl(last_slice, 0)))")
    )
    tasks = _shard_task_count(queries.sparkSession, count, shards)
    code_lists = _collect_code_lists(
        replicated_df, [*SLICE_COLUMNS, "own_slice"], tasks
    )
    # Spark skips this shuffle unless the batch was large enough to need multiple tasks per shard.
    return code_lists.select(
        *SLICE_COLUMNS, F.col("codes").alias("asking")
    ).repartition(shards, *SLICE_COLUMNS)


def _find_skewed_buckets(
    entries: DataFrame, count: int, left_id: str, right_id: str
) -> DataFrame:
    spark = entries.sparkSession
    tiling_args = (_BUCKET_COLUMNS, left_id, right_id, tile_rows(spark))
    if count > _entries_per_task(spark):
        entries = prefilter_skewed_groups(entries, *tiling_args, count)
    return find_skewed_groups(entries, *tiling_args)


def _entries_per_task(spark: SparkSession) -> int:
    return _TILES_PER_TASK * tile_rows(spark)


def _entry_task_count(spark: SparkSession, count: int) -> int:
    """Return the task count, which may exceed the shuffle partitions due to entry fan-out."""
    min_tasks = math.ceil(count / _entries_per_task(spark))
    return max(task_count(spark, count // tile_rows(spark)), min_tasks)


def _shard_task_count(spark: SparkSession, count: int, shards: int) -> int:
    """Return a task count that is a multiple of ``shards``, so no task spans two shards."""
    return shards * (1 + count // (shards * _entries_per_task(spark)))


def _matches(tiles: DataFrame, wanted: MatchCriteria, decode: Decoder) -> DataFrame:
    member_type = tiles.schema["member"].dataType.simpleString()
    return tiles.mapInArrow(
        partial(matching.match_tiles, wanted=wanted, decode=decode),
        f"a {member_type}, b {member_type}, distance double, table_no int, bucket long, block long",
    )


def _build_pair_blocks(
    matches: DataFrame,
    members_by_side: Mapping[str, DataFrame],
    entries: int,
    prefilter: MatchCriteria,
) -> DataFrame:
    """Group deduplicated pairs and their member vectors into blocks. ``members_by_side`` has
    separate DataFrames for ``a`` and ``b``, or a shared one under ``ab``.
    """
    spark = matches.sparkSession
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    if prefilter.k is not None:
        all_members = reduce(union, map(with_packed_vector, members_by_side.values()))
        matches = _resolve_ties(
            matches, all_members, entries, replace(prefilter, error=0.0)
        )
    pairs = measure(_deduplicate_pairs(matches, prefilter))

    def fetch_vectors(sides: str) -> DataFrame:
        block_members = pairs.frame.select(
            "block", F.explode(F.array(*sides)).alias("member")
        ).distinct()
        vectors = members_by_side[sides].drop("buckets").hint("merge")
        return with_packed_vector(block_members.join(vectors, "member"))

    combined_df = reduce(union, map(fetch_vectors, members_by_side), pairs.frame)
    tasks = task_count(spark, pairs.rows // tile_rows(spark))
    return combined_df.repartition(tasks, "block").sortWithinPartitions("block")


def _deduplicate_pairs(matches: DataFrame, prefilter: MatchCriteria) -> DataFrame:
    """Return one row per viable candidate pair, with its first shared table and a ``block``."""
    if prefilter.unordered:
        matches = matches.withColumns(
            {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
        )
    pairs = matches.groupBy("a", "b").agg(
        F.min("distance").alias("distance"),
        F.min("table_no").alias("table_no"),
        F.min_by(F.xxhash64(*_BUCKET_COLUMNS, "block"), "table_no").alias("block"),
    )
    if prefilter.k is not None:
        running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
        kth_distance = F.nth_value("distance", prefilter.k).over(
            running_window.partitionBy("a").orderBy("distance")
        )
        distance_gap = F.col("distance") - F.coalesce(kth_distance, "distance")
        pairs = pairs.withColumn("behind", distance_gap).filter(
            F.col("behind") <= prefilter.doubt
        )
    return pairs.select("a", "b", "table_no", "block")


def _resolve_ties(
    matches: DataFrame, members: DataFrame, entries: int, wanted: MatchCriteria
) -> DataFrame:
    """Repeat the search with full vectors in buckets where quantization leaves many near-ties."""
    materialized = measure(matches, unsettled=F.count_if(F.isnull("b")))
    if not materialized.totals["unsettled"]:
        return materialized.frame
    tied_buckets = (
        materialized.frame.filter("b IS NULL").groupBy(*_BUCKET_COLUMNS).count()
    )
    tied_entries = join_lookup(
        explode_buckets(members), tied_buckets, _BUCKET_COLUMNS, "count"
    ).drop("count")
    resolved_matches = tile_matches(tied_entries, entries, wanted, from_packed)
    return materialized.frame.filter("b IS NOT NULL").unionByName(resolved_matches)


def _as_members(df: DataFrame, id_alias: str) -> DataFrame:
    return df.selectExpr("id AS member", f"id AS {id_alias}", "vector", "buckets")


def _encode_vector() -> Column:
    return F.arrow_udf(to_codes, "binary")("vector")
