"""Sum fixed-size arrays over a DataFrame, for aggregates too wide to express as columns."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyplane.kernels.batches import split_batches
from tallyplane.kernels.sums import stripe_total, sum_partition
from tallyplane.settings import broadcast_bytes

_STRIPE_SCHEMA = "start bigint, cells array<double>"
_BATCH_ROWS = 4096


def sum_over_batches(
    rows: DataFrame,
    contribution: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    tasks: int | None = None,
) -> np.ndarray:
    """Sum ``contribution(batch)``, an array of the given shape, over all batches of ``rows``.

    Each task computes a partial sum, and a shuffle merges them by stripe (a contiguous slice), so
    the driver collects one array regardless of the task count. The shuffle is skipped if the number
    of ``tasks`` is known and their combined partial sums fit within the broadcast budget.
    """
    stripes = rows.mapInArrow(
        lambda batches: sum_partition(
            split_batches(batches, _BATCH_ROWS), contribution
        ),
        _STRIPE_SCHEMA,
    )
    total = np.zeros(math.prod(shape))
    if tasks is None or tasks * total.nbytes > broadcast_bytes(rows.sparkSession):
        stripes = stripes.groupBy("start").applyInArrow(stripe_total, _STRIPE_SCHEMA)
    collected = stripes.toArrow()
    for start, values in zip(
        collected["start"].to_numpy(), collected["cells"].to_numpy(), strict=True
    ):
        total[start : start + len(values)] += values
    return total.reshape(shape)
