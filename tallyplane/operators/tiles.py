"""Split the pairwise comparisons of skewed groups into tiles, so no task holds a large group.

Each group forms a grid of its left rows against its right rows. A row is on the left side if its
``left_id`` column is not null and on the right side if ``right_id`` is not null. It may be on both.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.operators.joins import join_lookup

# Average rows per hash slot as a fraction of the skew threshold. Kept low so few slots exceed it.
_SLOT_LOAD_FACTOR = 1 / 8


def find_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    left_id: str,
    right_id: str,
    max_side_rows: int,
) -> DataFrame:
    """Find groups with more than ``max_side_rows`` rows on either side.

    Returns each group's row count ``members`` and grid size ``tiles_down`` by ``tiles_across``.
    """

    def count_tiles(id_col: str) -> Column:
        return F.greatest(F.ceil(F.count(id_col) / max_side_rows), F.lit(1))

    grid_sizes = df.groupBy(*group_cols).agg(
        F.count("*").alias("members"),
        count_tiles(left_id).alias("tiles_down"),
        count_tiles(right_id).alias("tiles_across"),
    )
    return grid_sizes.filter("tiles_down > 1 OR tiles_across > 1")


def prefilter_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    left_id: str,
    right_id: str,
    max_side_rows: int,
    num_rows: int,
) -> DataFrame:
    """Filter ``df``, which has about ``num_rows`` rows, to the groups that may be skewed.

    Keeps all groups that :func:`find_skewed_groups` would return, plus a few false positives.
    Groups are always kept or dropped whole.

    When most groups are tiny, exact counts need nearly one counter per row. Instead, group keys
    are hashed into slots that share a counter: a group can only be skewed if its slot is.
    """
    num_slots = 1 + math.floor(num_rows / (max_side_rows * _SLOT_LOAD_FACTOR))
    hashed = df.withColumn("_slot", F.pmod(F.xxhash64(*group_cols), F.lit(num_slots)))
    skewed_slots = find_skewed_groups(
        hashed, ["_slot"], left_id, right_id, max_side_rows
    )
    slot_counts = skewed_slots.selectExpr("_slot", "members AS _load")
    return join_lookup(hashed, slot_counts, ["_slot"], "_load").drop("_slot", "_load")


def split_into_tiles(
    df: DataFrame,
    skewed_groups: DataFrame,
    group_cols: Sequence[str],
    left_id: str,
    right_id: str,
    mirrored: bool = True,
) -> DataFrame:
    """Add ``tile``, replicating rows across tiles for the groups from :func:`find_skewed_groups`.

    Each id is set to null in tiles where the row is not on that side, so every left-right pair
    appears in exactly one tile. Groups that are not skewed stay whole in tile 0.

    When every row is on both sides, the grid is symmetric. ``mirrored=False`` drops the tiles below
    the diagonal, so each pair appears once, or in both orders within a diagonal tile.
    """
    joined = join_lookup(df, skewed_groups, group_cols, weight="members", how="left")

    height = F.coalesce("tiles_down", F.lit(1))
    width = F.coalesce("tiles_across", F.lit(1))
    grid_row = F.pmod(F.xxhash64(left_id), height)
    grid_column = F.pmod(F.xxhash64(right_id), width)
    row_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_tiles = F.sequence(grid_column, grid_column + (height - 1) * width, width)
    tiles = (
        F.when(F.col("members").isNull(), F.array(F.lit(0)))
        .when(F.col(right_id).isNull(), row_tiles)
        .when(F.col(left_id).isNull(), column_tiles)
        .otherwise(F.array_union(row_tiles, column_tiles))
    )
    tile = F.col("tile")
    masked_ids = {
        left_id: F.when(tile - tile % width == grid_row * width, F.col(left_id)),
        right_id: F.when(tile % width == grid_column, F.col(right_id)),
    }
    tiled = joined.withColumn("tile", F.explode(tiles))
    if not mirrored:
        tiled = tiled.filter(F.floor(tile / width) <= tile % width)
    return tiled.withColumns(masked_ids).drop("members", "tiles_down", "tiles_across")
