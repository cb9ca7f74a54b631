"""Monitor data drift between a model's scoring requests and its training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.temporal import utc_date
from creditloom.models.risk_model import Scorer
from creditloom.operators.columns import align_features
from creditloom.operators.decisions import with_decision
from creditloom.operators.drift import fit_baseline, population_stability_index
from creditloom.schema import SCORE_REQUESTS
from creditloom.sources.requests import parse_requests
from creditloom.sources.storage import working_tables
from creditloom.sources.tables import Source, open_features, open_table, write_table


def monitor_request_drift(
    spark: SparkSession, model: Scorer, requests: Source, output: str, training: Source
) -> DataFrame:
    """Write the daily ``population_stability_index`` of each model feature and the credit score to ``drift``.

    The baseline is the full ``training`` table, scored by the same model. Requests are grouped by the UTC date of
    ``received_at``, regardless of when they were logged. Retries are included; requests with errors are excluded.
    Absent features default to 0, as they do in scoring, and ``absent_values`` shows when this is the cause of drift.
    """
    monitored_cols = [*model.features, "credit_score"]

    def score_rows(df: DataFrame) -> DataFrame:
        return with_decision(model.score(df))

    with working_tables(spark) as materialize:
        customers = align_features(open_features(spark, training), model.features)
        baseline = fit_baseline(
            materialize(score_rows(customers).select(monitored_cols)), monitored_cols
        )

    request_log = open_table(
        spark, requests, {field.name: field.dataType for field in SCORE_REQUESTS}
    )
    parsed_df = parse_requests(
        request_log.select(utc_date("received_at").alias("request_date"), "body"),
        model.features,
    )
    report = population_stability_index(
        score_rows(parsed_df.filter(F.col("error").isNull())),
        baseline,
        "request_date",
        "absent",
    )
    return write_table(report.withColumnRenamed("rows", "requests"), f"{output}/drift")
