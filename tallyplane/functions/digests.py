"""Compact row hashes for detecting duplicates without shuffling or storing wide rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyplane.functions.text import quoted


def row_digest(*columns: str) -> Column:
    """Return a null-safe 128-bit hash of the given columns.

    The risk of an accidental collision is negligible, even across trillions of rows.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return F.expr(
        f"struct(xxhash64({hash_args}) AS low, xxhash64(1, {hash_args}) AS high)"
    )
