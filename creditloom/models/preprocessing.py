"""Pipeline stages that turn raw features into model inputs.

Spark's built-in stages behave slightly differently: ``Imputer`` uses an approximate median without
interpolation, and ``StandardScaler`` divides by the sample standard deviation. Each fitted stage here
stores a few statistics per feature and applies them as literals, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import map_bins_to_values, number
from creditloom.models.stage import Stage, param
from creditloom.operators.binning import distinct_edges
from creditloom.operators.columns import align_features, stack_numeric_columns
from creditloom.operators.evidence import WOE_BINS, weight_of_evidence
from creditloom.operators.quantiles import exact_quantiles
from creditloom.schema import WOE_SUFFIX


def woe_name(feature: str) -> str:
    """Return the name of a feature's weight of evidence (WoE) column."""
    return feature + WOE_SUFFIX


class FeatureList(Stage, Model, HasInputCols):
    """The ordered list of a model's raw features. Missing feature columns are added and filled with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return align_features(dataset, self.getInputCols())


class MedianImputerModel(Stage, Model):
    """Replaces null and NaN values with the fitted medians, in place."""

    medians = param("medians", "median of each column; None if it had no values")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = self.getOrDefault(self.medians)
        return dataset.withColumns(
            {name: F.coalesce(number(name), F.lit(medians[name])) for name in medians}
        )

    def filled_count(self) -> Column:
        """Return the number of values per row that ``transform`` would impute."""
        imputable_cols = [
            name
            for name, median in self.getOrDefault(self.medians).items()
            if median is not None
        ]
        return sum(
            (number(name).isNull().cast("bigint") for name in imputable_cols),
            F.lit(0).cast("bigint"),
        )


class MedianImputer(Stage, Estimator, HasInputCols):
    """Computes the exact, interpolated median of each input column."""

    fallback = param(
        "fallback", "what fills a column that has no values; None leaves it empty"
    )

    def __init__(self, **params: Any):
        super().__init__(**{"fallback": None, **params})

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        quantiles = exact_quantiles(dataset, self.getInputCols(), 2)
        fallback = self.getOrDefault(self.fallback)
        medians = {
            name: edges[1] if edges else fallback for name, edges in quantiles.items()
        }
        return MedianImputerModel(medians=medians)


class PopulationScalerModel(Stage, Model):
    """Standardizes columns in place. Columns that were constant or empty during fitting are set to 0."""

    centers = param("centers", "mean of each column")
    spreads = param(
        "spreads", "population standard deviation of each column; 0 if it did not vary"
    )

    def scaled(self, name: str) -> Column:
        """Return the standardized value (z-score) of a column."""
        mean = self.getOrDefault(self.centers)[name]
        stddev = self.getOrDefault(self.spreads)[name]
        return (number(name) - mean) / stddev if stddev else F.lit(0.0)

    def unscaled(self, name: str) -> Column:
        """Convert a standardized column back to its original units."""
        return (
            number(name) * self.getOrDefault(self.spreads)[name]
            + self.getOrDefault(self.centers)[name]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: self.scaled(name) for name in self.getOrDefault(self.centers)}
        )


class PopulationScaler(Stage, Estimator, HasInputCols):
    """Computes the mean and the population standard deviation of each input column."""

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        input_cols = self.getInputCols()
        stddev_expr = F.when(
            F.min("value") < F.max("value"), F.stddev_pop("value")
        ).otherwise(0.0)
        moments = (
            stack_numeric_columns(dataset, input_cols)
            .groupBy("slot")
            .agg(F.avg("value"), stddev_expr)
            .collect()
        )
        means = dict.fromkeys(input_cols)
        stddevs = dict.fromkeys(input_cols, 0.0)
        for col_index, mean, stddev in moments:
            means[input_cols[col_index]], stddevs[input_cols[col_index]] = mean, stddev
        return PopulationScalerModel(centers=means, spreads=stddevs)


class WoeEncoderModel(Stage, Model):
    """Adds a ``<feature>_woe`` column with the fitted WoE of each value's bin, or 0 if there is none.

    By default the bin edges come from the training data, so each row is encoded independently of the
    others. With ``rebin``, a batch is binned on its own quantiles, into as many bins as were non-empty
    in training, so a row's WoE depends on its rank within the batch.
    """

    bins = param(
        "bins",
        "for each feature its inner edges, its weights and the number of occupied bins",
    )
    rebin = param(
        "rebin",
        "whether to take the edges from the table being transformed (batch only)",
    )

    def __init__(self, **params: Any):
        super().__init__(**{"rebin": False, **params})

    @classmethod
    def from_table(
        cls, woe_df: DataFrame, features: Sequence[str]
    ) -> "WoeEncoderModel":
        """Build a model from a ``weight_of_evidence`` table."""
        rows = sorted(woe_df.collect(), key=lambda row: row.bin)
        bins = {}
        for feature in features:
            feature_rows = [row for row in rows if row.feature == feature]
            bins[feature] = {
                "edges": [row.lower_edge for row in feature_rows[1:]],
                "weights": [row.woe for row in feature_rows],
                "occupied": sum(
                    row.events + row.non_events > 0 for row in feature_rows
                ),
            }
        return cls(bins=bins)

    def _batch_edges(self, dataset: DataFrame) -> dict[str, Sequence[float]]:
        """Compute inner bin edges from the batch, omitting features that cannot be binned."""
        bin_counts = {
            name: spec["occupied"]
            for name, spec in self.getOrDefault(self.bins).items()
            if spec["occupied"]
        }
        edges = distinct_edges(exact_quantiles(dataset, list(bin_counts), bin_counts))
        return {
            name: edges[name][1:-1]
            for name in bin_counts
            if bin_counts[name] == 1 or len(edges[name]) > 1
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = self.getOrDefault(self.bins)
        training_edges = {name: spec["edges"] for name, spec in bins.items()}
        edges = (
            self._batch_edges(dataset)
            if self.getOrDefault(self.rebin)
            else training_edges
        )

        def encode_feature(name: str) -> Column:
            return (
                map_bins_to_values(name, edges[name], bins[name]["weights"], missing=0)
                if name in edges
                else F.lit(0.0)
            )

        return dataset.withColumns(
            {woe_name(name): encode_feature(name) for name in bins}
        )


class WoeEncoder(Stage, Estimator, HasInputCols, HasLabelCol):
    """Fits the weight of evidence of each input column's exact quantile bins."""

    numBins = param("numBins", "number of equal-frequency bins")

    def __init__(self, **params: Any):
        super().__init__(**{"numBins": WOE_BINS, **params})

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        input_cols = self.getInputCols()
        quantiles = exact_quantiles(
            dataset, input_cols, self.getOrDefault(self.numBins)
        )
        return WoeEncoderModel.from_table(
            weight_of_evidence(dataset, quantiles, self.getLabelCol()), input_cols
        )
