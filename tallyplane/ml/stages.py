"""Shared support for this package's pipeline stages: keyword construction and persistence."""

import json
import time
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame

from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.workspace import checkpoint


def param(name: str, doc: str, converter: Any) -> Param:
    """Declare a Spark ML ``Param`` on a stage."""
    return Param(Params._dummy(), name, doc, converter)


class SavedStage(Params, MLWritable, MLReadable):
    """A stage whose params are persisted in Spark ML's standard JSON metadata.

    Coefficients and planes are params too. Doubles round-trip exactly through JSON, so a loaded
    model gives identical results, standalone or inside a ``Pipeline`` or ``PipelineModel``. State
    that grows with the data belongs in ``table``, which is saved alongside the params as Parquet.
    """

    table: DataFrame | None = None

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(**self.defaults())
        self._set(**kwargs)

    def defaults(self) -> dict[str, Any]:
        return {}

    def setParams(self, **kwargs: Any) -> "SavedStage":
        return self._set(**kwargs)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    """Writes the ``DefaultParamsWriter`` format without launching a Python task per cluster core."""

    def __init__(self, stage: SavedStage):
        super().__init__()
        self._stage = stage

    def save(self, path: str) -> None:
        existing_names = StoragePath(self.sparkSession, path).names()
        if existing_names and "metadata" not in existing_names:
            raise FileExistsError(f"{path} holds something other than a saved stage")
        super().save(path)

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        param_map = stage.extractParamMap()
        metadata = {
            "class": _qualified_class_name(type(stage)),
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": stage.uid,
            "paramMap": {
                p.name: value for p, value in param_map.items() if stage.isSet(p)
            },
            "defaultParamMap": {
                p.name: value for p, value in param_map.items() if not stage.isSet(p)
            },
        }
        metadata_df = create_local_dataframe(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        )
        metadata_df.write.text(f"{path}/metadata")
        if stage.table is not None:
            stage.table.write.parquet(f"{path}/table")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> SavedStage:
        metadata = self.loadMetadata(path, self.sparkSession)
        if metadata["class"] != _qualified_class_name(self.cls):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self.cls.__name__}"
            )
        stage = self.cls()._resetUid(metadata["uid"])
        self.getAndSetParams(stage, metadata)
        if StoragePath(self.sparkSession, f"{path}/table").exists():
            # Checkpoint so the loaded stage stays valid if a later save overwrites this path.
            stage.table = checkpoint(self.sparkSession.read.parquet(f"{path}/table"))
        return stage


def _qualified_class_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__name__}"
