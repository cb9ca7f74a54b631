"""Logistic regression models stored as tables of terms and evaluated as a single column expression."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import (
    map_bins_to_values,
    flush_to_zero,
    number,
    sigmoid,
)
from creditloom.models.preprocessing import (
    FeatureList,
    MedianImputerModel,
    PopulationScalerModel,
)
from creditloom.models.risk_model import RiskModel
from creditloom.sources.tables import literal_table, read_table


@dataclass(frozen=True)
class Term:
    """A feature's log-odds contribution: a weighted sum of its scaled value and weight of evidence (WoE)."""

    feature: str
    fill_value: float | None
    center: float | None
    spread: float
    coefficient: float
    woe_edges: Sequence[float] = ()
    woe_weights: Sequence[float] = (0.0,)
    woe_coefficient: float = 0.0

    def log_odds(self, has_column: bool) -> Column:
        """Build the term's log-odds expression. An absent column defaults to 0; missing values use ``fill_value``."""
        default_value = self.fill_value if has_column else 0.0
        value = (
            F.coalesce(number(self.feature), F.lit(default_value))
            if has_column
            else F.lit(default_value)
        )
        linear_term = (
            self.coefficient * (value - self.center) / self.spread
            if self.spread
            else F.lit(0.0)
        )
        if not self.woe_coefficient:
            return linear_term
        bin_scores = [self.woe_coefficient * weight for weight in self.woe_weights]
        default_score = bin_scores[bisect_left(self.woe_edges, default_value or 0.0)]
        return linear_term + (
            map_bins_to_values(self.feature, self.woe_edges, bin_scores, default_score)
            if has_column
            else default_score
        )


@dataclass(frozen=True)
class Scorecard:
    """An intercept and one term per feature. Scoring requires no join, shuffle or Python UDF."""

    intercept: float
    terms: Sequence[Term]

    @classmethod
    def from_model(cls, model: RiskModel) -> "Scorecard":
        """Build a scorecard from a logistic model fitted on median-imputed, standardised raw features."""
        stages = model.pipeline.stages
        expected_types = [
            FeatureList,
            MedianImputerModel,
            PopulationScalerModel,
            VectorAssembler,
            LogisticRegressionModel,
        ]
        if list(map(type, stages)) != expected_types:
            raise ValueError(
                "Only a logistic model on filled and scaled raw features has one term per feature."
            )
        _, imputer, scaler, _, regression = stages
        medians = imputer.getOrDefault(imputer.medians)
        means = scaler.getOrDefault(scaler.centers)
        stddevs = scaler.getOrDefault(scaler.spreads)
        terms = [
            Term(name, medians[name], means[name], stddevs[name], coefficient)
            for name, coefficient in zip(
                model.features, regression.coefficients.toArray().tolist()
            )
        ]
        return cls(regression.intercept, terms)

    @property
    def features(self) -> Sequence[str]:
        return [term.feature for term in self.terms]

    def score(self, df: DataFrame) -> DataFrame:
        columns = set(df.columns)
        log_odds = sum(
            (term.log_odds(term.feature in columns) for term in self.terms),
            F.lit(self.intercept),
        )
        scored = df.withColumn("probability", sigmoid(log_odds))
        return scored.withColumn("probability", flush_to_zero(F.col("probability")))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its fill value, scaling and coefficient, plus an intercept row."""
        rows = [{"term": term.feature, **asdict(term)} for term in self.terms]
        rows.append({"term": "intercept", "coefficient": self.intercept})
        schema = "term string, fill_value double, center double, spread double, coefficient double"
        return literal_table(spark, rows, schema)


def _load_model_rows(
    spark: SparkSession, folder: str, table: str, model_names: Sequence[str]
) -> list[Row]:
    """Collect model rows to the driver. The tables are small: one row per model, or per model and feature."""
    df = read_table(spark, folder, table)
    return (
        df.filter(F.col("model_name").isin(*model_names)) if model_names else df
    ).collect()


def load_terms(
    spark: SparkSession, folder: str, *model_names: str
) -> dict[str, list[Term]]:
    """Load the terms of the named models (all by default) from ``risk_model_terms`` in ``folder``."""
    terms_by_model: dict[str, dict[str, Term]] = {}
    for row in sorted(
        _load_model_rows(spark, folder, "risk_model_terms", model_names),
        key=lambda row: row.term_no,
    ):
        term = Term(**{field.name: row[field.name] for field in fields(Term)})
        terms_by_model.setdefault(row.model_name, {})[term.feature] = term
    return {
        name: list(terms_by_feature.values())
        for name, terms_by_feature in terms_by_model.items()
    }


def load_scorecards(
    spark: SparkSession, folder: str, *model_names: str
) -> dict[str, Scorecard]:
    """Load the named scorecards (all by default) from ``risk_models`` and ``risk_model_terms`` in ``folder``."""
    terms = load_terms(spark, folder, *model_names)
    model_rows = _load_model_rows(spark, folder, "risk_models", model_names)
    scorecards = {
        row.model_name: Scorecard(row.intercept, terms.get(row.model_name, []))
        for row in model_rows
    }
    if missing_names := set(model_names) - scorecards.keys():
        raise LookupError(
            f"{folder} has no stored model named {', '.join(sorted(missing_names))}."
        )
    return scorecards


def load_scorecard(spark: SparkSession, folder: str, model_name: str) -> Scorecard:
    """Load a single scorecard by name."""
    return load_scorecards(spark, folder, model_name)[model_name]
