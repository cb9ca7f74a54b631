"""Score a feature table with a fitted model to produce lending decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numeric import number
from creditloom.models.risk_model import Scorer
from creditloom.operators.customers import modelling_features
from creditloom.operators.decisions import DECISION, with_decision
from creditloom.schema import CUSTOMER_KEY
from creditloom.sources.tables import (
    Source,
    open_features,
    open_transactions,
    write_table,
)


def compute_decisions(
    model: Scorer, features: DataFrame, keep: Sequence[str], fill_missing: bool = True
) -> DataFrame:
    """Return the ``keep`` columns and the decision for each row, in a single stage with no shuffle.

    The model imputes null and NaN features. If ``fill_missing`` is False, those rows get no decision.
    """
    scored_df = model.score(features)
    if not fill_missing:
        null_flags = (
            number(name).isNull().cast("int")
            for name in model.features
            if name in features.columns
        )
        scored_df = scored_df.withColumn(
            "probability", F.when(sum(null_flags, F.lit(0)) == 0, F.col("probability"))
        )
    return with_decision(scored_df).select(*keep, *DECISION)


def score_table(
    spark: SparkSession,
    model: Scorer,
    features: Source,
    output: str,
    keep: Sequence[str] = (CUSTOMER_KEY,),
    fill_missing: bool = True,
) -> DataFrame:
    """Run ``compute_decisions`` on ``features``, write the result to ``output/decisions``, and return it.

    Columns are matched to model features by name. Extra columns are ignored, and missing columns default to 0.
    """
    return write_table(
        compute_decisions(model, open_features(spark, features), keep, fill_missing),
        f"{output}/decisions",
    )


def preapprove_customers(
    spark: SparkSession, model: Scorer, transactions: Source, output: str
) -> DataFrame:
    """Run ``score_table`` for every customer with a purchase, using the same features as the matrix jobs."""
    return score_table(
        spark, model, modelling_features(open_transactions(spark, transactions)), output
    )
