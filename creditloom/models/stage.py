"""Base class and persistence helpers for the library's ``pyspark.ml`` stages."""

from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.pipeline import PipelineModel, PipelineSharedReadWrite
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
)

from creditloom.sources.storage import check_replaceable, write_file


def param(name: str, doc: str) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc)


class _MetadataWriter(DefaultParamsWriter):
    """Writes the standard metadata file directly; the default writer runs one Python task per cluster core."""

    def saveImpl(self, path: str, params: dict[str, Any] | None = None) -> None:
        metadata = self._get_metadata_to_save(
            self.instance, self.sparkSession, paramMap=params
        )
        write_file(self.sparkSession, f"{path}/metadata/part-00000", metadata.encode())


class _PipelineWriter(_MetadataWriter):
    def saveImpl(self, path: str) -> None:
        stages = self.instance.stages
        for index, stage in enumerate(stages):
            stage.save(
                PipelineSharedReadWrite.getStagePath(
                    stage.uid, index, len(stages), f"{path}/stages"
                )
            )
        super().saveImpl(
            path, {"stageUids": [stage.uid for stage in stages], "language": "Python"}
        )


def save_pipeline(pipeline: PipelineModel, path: str) -> None:
    """Save a pipeline for ``PipelineModel.load``, overwriting any existing one. A partial write cannot be loaded."""
    writer = _PipelineWriter(pipeline)
    check_replaceable(writer.sparkSession, path)
    writer.overwrite().save(path)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that stores all state in params, passed as keywords, so it serialises to readable JSON."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _MetadataWriter(self)
