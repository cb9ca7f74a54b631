"""Score streaming requests and monitor the responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.temporal import utc_hour_start
from creditloom.models.risk_model import Scorer
from creditloom.operators.decisions import DECISION, offer_shift, with_decision
from creditloom.schema import SCORE_REQUESTS
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.requests import BAD_BODY, BAD_VALUE, parse_requests
from creditloom.streaming.runner import FileStreamSource, upsert_writer


def score_request_rows(model: Scorer, requests: DataFrame) -> DataFrame:
    """Score batch or streaming requests, returning either an ``error`` or a decision for each."""
    scored_df = model.score(parse_requests(requests, model.features))
    masked_df = scored_df.withColumn(
        "probability", F.when(F.col("error").isNull(), F.col("probability"))
    )
    return with_decision(masked_df).select(
        "request_id", "received_at", "error", *DECISION
    )


def replay_requests(
    old_model: Scorer, new_model: Scorer, requests: DataFrame
) -> DataFrame:
    """Compute the ``offer_shift`` from ``old_model`` to ``new_model`` on logged requests valid for both."""
    features = list(dict.fromkeys([*old_model.features, *new_model.features]))
    valid_df = parse_requests(requests, features).filter(F.col("error").isNull())
    scored_df = new_model.score(
        old_model.score(valid_df).withColumnRenamed("probability", "old_probability")
    )
    return offer_shift(scored_df, "old_probability", "probability")


def aggregate_hourly_totals(responses: DataFrame) -> DataFrame:
    """Aggregate request, error and high-risk counts, amount offered and mean score by UTC hour received."""
    return responses.groupBy(utc_hour_start("received_at").alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("error") == BAD_BODY).alias("bad_bodies"),
        F.count_if(F.col("error") == BAD_VALUE).alias("bad_values"),
        F.count_if(F.col("is_high_risk") == 1).alias("high_risk"),
        F.coalesce(F.sum("recommended_amount"), F.lit(0)).alias("total_amount"),
        F.avg("credit_score").alias("mean_score"),
    )


def start_scoring(
    spark: SparkSession, model: Scorer, requests: FileStreamSource, output: str
) -> StreamingQuery:
    """Append exactly one response per request to the table read by ``read_responses``."""
    responses = score_request_rows(model, requests.read(spark, SCORE_REQUESTS))
    return requests.start(
        spark,
        responses.writeStream.format("parquet").option("path", f"{output}/answers"),
        output,
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses from all micro-batches committed by ``start_scoring``."""
    return spark.read.parquet(f"{output}/answers")


def _hourly_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/hourly_totals", "hour_start")


def start_decision_totals(
    spark: SparkSession, model: Scorer, requests: FileStreamSource, output: str
) -> StreamingQuery:
    """Incrementally upsert ``aggregate_hourly_totals`` results, updating past hours for late-arriving requests."""
    hourly_totals = aggregate_hourly_totals(
        score_request_rows(model, requests.read(spark, SCORE_REQUESTS))
    )
    return requests.start(
        spark, upsert_writer(hourly_totals, _hourly_table(spark, output)), output
    )


def current_decision_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly totals maintained by ``start_decision_totals``."""
    return _hourly_table(spark, output).read()
