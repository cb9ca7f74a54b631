"""Scoring interface for fitted risk models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.preprocessing import FeatureList
from creditloom.models.stage import save_pipeline


class Scorer(Protocol):
    """Interface for computing per-row risk probabilities from raw features, in batch or streaming."""

    @property
    def features(self) -> Sequence[str]:
        """The names of the raw input features, in order."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to ``df``, leaving other columns unchanged. Missing feature columns default to 0."""


@dataclass(frozen=True)
class RiskModel:
    """A single pipeline from feature list to classifier, so scoring applies the same steps as training."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> "RiskModel":
        """Load a saved model from its self-contained directory."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its preprocessing stages, overwriting any existing model at ``path``."""
        save_pipeline(self.pipeline, path)

    @property
    def features(self) -> Sequence[str]:
        return self.pipeline.stages[0].getInputCols()

    def behind(self, preprocessing: PipelineModel) -> "RiskModel":
        """Return a model that scores raw rows by prepending the ``preprocessing`` stages used in training."""
        return RiskModel(PipelineModel([*preprocessing.stages, *self.pipeline.stages]))

    def for_matrix_rows(self) -> "RiskModel":
        """Return the model as originally fitted, without any preprocessing stages prepended by ``behind``."""
        stages = self.pipeline.stages
        start_index = max(
            index
            for index, stage in enumerate(stages)
            if isinstance(stage, FeatureList)
        )
        return RiskModel(PipelineModel(stages[start_index:]))

    def score(self, df: DataFrame) -> DataFrame:
        inputs = df.select(
            F.struct("*").alias("_row"),
            *(name for name in self.features if name in df.columns)
        )
        probability = vector_to_array("probability")[1].alias("probability")
        return self.pipeline.transform(inputs).select("_row.*", probability)
