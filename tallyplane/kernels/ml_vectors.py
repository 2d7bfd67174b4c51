"""ML vectors in Arrow: structs of ``type``, ``size``, ``indices`` and ``values``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPARSE = 0


def to_ml_vectors(arrays: pa.Array) -> pa.Array:
    """Lists of doubles as ML vectors. One that has a zero is stored sparsely."""
    sizes, owners, places, values = _flatten_entries(arrays)
    dense = np.bincount(owners[values == 0], minlength=len(arrays)) == 0
    stored = values != 0

    def lists(
        column: np.ndarray, kept: np.ndarray, absent: pa.Array | None = None
    ) -> pa.Array:
        offsets = np.searchsorted(owners[kept], np.arange(len(arrays) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, column[kept], mask=absent)

    fields = {
        "type": dense.astype(np.int8),
        "size": pa.array(sizes, pa.int32(), mask=dense),
        "indices": lists(
            places.astype(np.int32), stored & ~dense[owners], pa.array(dense)
        ),
        "values": lists(values, stored),
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=arrays.is_null()
    )


def linear_scores(vectors: pa.Array, coefficients: np.ndarray) -> pa.Array:
    """``vector . weights + bias`` for lists or ML vectors; null for any that is not usable."""
    weights, rows = coefficients[:-1], len(vectors)
    if pa.types.is_struct(vectors.type):
        kind, size, indices, stored = vectors.flatten()
        sizes, owners, places, values = _flatten_entries(stored)
        sparse = pc.equal(kind, _SPARSE).fill_null(False).to_numpy(zero_copy_only=False)
        sizes = np.where(sparse, size.fill_null(0), sizes)
        places[sparse[owners]] = indices.filter(sparse).flatten()
    else:
        sizes, owners, places, values = _flatten_entries(vectors)
    broken = np.bincount(owners[~np.isfinite(values)], minlength=rows) > 0
    unusable = broken | (sizes != len(weights))
    used = ~unusable[owners]
    dots = np.bincount(owners[used], values[used] * weights[places[used]], rows)
    return pa.array(dots + coefficients[-1], mask=unusable)


def _flatten_entries(arrays: pa.Array) -> tuple[np.ndarray, ...]:
    """Each list's length, then each entry's row, place and value. Null entries become NaN."""
    lists = arrays.cast(pa.list_(pa.float64()), safe=False)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    owners = np.arange(len(lists)).repeat(sizes)
    places = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners]
    return sizes, owners, places, lists.flatten().to_numpy(zero_copy_only=False)
