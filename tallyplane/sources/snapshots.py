"""A versioned Parquet table with idempotent, exactly-once loads."""

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyplane.sources.filesystem import StoragePath

Combine = Callable[[DataFrame], DataFrame]

_COMPACTION_THRESHOLD = 8


def keep_all(rows: DataFrame) -> DataFrame:
    return rows


class _Commit(NamedTuple):
    """A committed load. Its folder is named ``<version>-<random>-<first included version>``."""

    folder: str
    load_id: str

    @property
    def first(self) -> int:
        return int([*self.folder.split("-"), 0][2])


class SnapshotTable:
    """A table stored as one folder per commit, for a single writer and concurrent readers.

    Each load writes a new folder, then an empty commit marker named after the folder and load id.
    Readers only see committed folders, so a partial load has no effect, and a load that is
    already committed is skipped.

    :meth:`apply` overwrites the table. :meth:`append` writes the load as an incremental layer.
    Layers are merged on read by ``combine``, such as a sum or the latest row per key. It must
    give the same result whether or not some of the rows were already combined.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Combine = keep_all):
        self._spark = spark
        self._path = path.rstrip("/")
        self._combine = combine
        self._known: list[_Commit] = []
        self._schemas: dict[str, StructType] = {}

    def loads(self) -> list[str]:
        """Return the ids of the committed loads, oldest first."""
        return [commit.load_id for commit in self._commits()]

    def folders(self) -> list[str]:
        """Return the current snapshot's folders. Others can be deleted once their readers finish."""
        return [self._location(layer) for layer in self._layers()]

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or ``None`` before the first load."""
        layers = self._layers()
        if len(layers) > 1:
            return self._combine(self._scan(layers))
        return self._scan(layers) if layers else None

    def apply(
        self, load_id: str, update_fn: Callable[[DataFrame | None], DataFrame]
    ) -> bool:
        """Overwrite the table with ``update_fn(snapshot)``. Return ``False`` if already committed."""
        if load_id in self.loads():
            return False
        self._commit(load_id, update_fn(self.read()), first=0)
        return True

    def append(self, load_id: str, rows: DataFrame) -> bool:
        """Append rows as a new layer. Return ``False`` if the load is already committed.

        At the compaction threshold, recent layers are merged into this one, back to the oldest that
        is no larger than all newer ones combined. A row is thus rewritten only when its layer doubles.
        """
        if load_id in self.loads():
            return False
        to_compact = self._due_for_merging(self._layers())
        union_df = reduce(
            DataFrame.unionByName, (self._scan([layer]) for layer in to_compact), rows
        )
        first = to_compact[0].first if to_compact else len(self._known)
        self._commit(load_id, self._combine(union_df), first)
        return True

    def _due_for_merging(self, layers: list[_Commit]) -> list[_Commit]:
        if len(layers) < _COMPACTION_THRESHOLD:
            return []
        sizes = [
            StoragePath(self._spark, self._location(layer)).usage().size
            for layer in layers
        ]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return layers[next(candidate_indices, len(layers)) :]

    def _commit(self, load_id: str, rows: DataFrame, first: int) -> None:
        commit = _Commit(
            f"{len(self._known):010d}-{uuid.uuid4().hex[:8]}-{first}", load_id
        )
        rows.write.parquet(self._location(commit))
        marker = f"{self._path}/commits/{commit.folder}.{quote(load_id, safe='')}.done"
        StoragePath(self._spark, marker).make_marker()
        self._known.append(commit)
        self._schemas = {commit.folder: rows.schema}

    def _commits(self) -> list[_Commit]:
        """Return all commits. Markers are append-only, so relist them only if their count changed."""
        markers = StoragePath(self._spark, f"{self._path}/commits")
        if (markers.usage().files if markers.exists() else 0) != len(self._known):
            parts = (
                marker.removesuffix(".done").partition(".")
                for marker in markers.names()
            )
            self._known = [
                _Commit(folder, unquote(load_id)) for folder, _, load_id in parts
            ]
        return self._known

    def _layers(self) -> list[_Commit]:
        """Return the commits not superseded by a later one, oldest first."""
        commits, layers = self._commits(), []
        end = len(commits)
        while end:
            layers.insert(0, commits[end - 1])
            end = layers[0].first
        return layers

    def _scan(self, layers: list[_Commit]) -> DataFrame:
        locations = list(map(self._location, layers))
        return self._spark.read.load(
            locations, "parquet", self._schemas.get(layers[-1].folder)
        )

    def _location(self, commit: _Commit) -> str:
        return f"{self._path}/{commit.folder}"
