"""Training run tracking, model selection and the versioned model registry used by scoring jobs.

The tables here have one row per training run, so their size does not depend on the number of customers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.models.risk_model import RiskModel
from creditloom.operators.metrics import CONFUSION_COLUMNS, RATE_COLUMNS, evaluate
from creditloom.operators.ordering import with_global_row_number
from creditloom.sources.storage import exists
from creditloom.sources.tables import literal_table

_VERSIONS_SCHEMA = "model_version bigint, run_id bigint, model_type string, auc double"
_RUN_ORDER = ("started_at", "run_id")


def run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ``test_rows``, confusion matrix counts, rates and AUC for each ``run_id``."""
    test_rows = sum(map(F.col, CONFUSION_COLUMNS)).alias("test_rows")
    return evaluate(predictions, ["run_id"]).select(
        "run_id", test_rows, *CONFUSION_COLUMNS, *RATE_COLUMNS, "auc"
    )


def leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return every run with its test metrics, which are null if it has no logged predictions.

    ``is_winner`` flags the run with the highest positive AUC in each session, and ``model_version``
    numbers those runs. Earlier runs win ties and get lower versions.
    """
    runs_with_metrics = runs.join(
        run_metrics(predictions).drop(*CONFUSION_COLUMNS), "run_id", "left"
    ).fillna(0, ["test_rows"])
    session_rank = F.row_number().over(
        Window.partitionBy("session_id").orderBy(F.desc("auc"), *_RUN_ORDER)
    )
    is_winner = F.coalesce((session_rank == 1) & (F.col("auc") > 0), F.lit(False))
    version = (
        F.row_number()
        .over(Window.partitionBy("is_winner").orderBy(*_RUN_ORDER))
        .cast("bigint")
    )
    return runs_with_metrics.withColumn("is_winner", is_winner).withColumn(
        "model_version", F.when(F.col("is_winner"), version)
    )


@dataclass(frozen=True)
class ModelRegistry:
    """File-based registry that stores the ``runs`` and ``versions`` tables and each run's model.

    Writes are append-only, so every registered version stays loadable. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def model_path(self, run_id: int) -> str:
        """Return the path of a run's saved model."""
        return f"{self.folder}/models/{run_id}"

    def record(self, runs: DataFrame) -> None:
        """Append completed runs to the ``runs`` table."""
        runs.write.mode("append").parquet(f"{self.folder}/runs")

    def runs(self) -> DataFrame:
        """Return all recorded runs."""
        return self.spark.read.parquet(f"{self.folder}/runs", mergeSchema=True)

    def versions(self) -> DataFrame:
        """Return one row per registered version."""
        path = f"{self.folder}/versions"
        if not exists(self.spark, path):
            return literal_table(self.spark, [], _VERSIONS_SCHEMA)
        return self.spark.read.schema(_VERSIONS_SCHEMA).parquet(path)

    def register(self, best_runs: DataFrame) -> None:
        """Assign the next version numbers to the runs in start time order, skipping those already registered."""
        registered = self.versions()
        latest_version = F.coalesce(
            registered.agg(F.max("model_version")).scalar(), F.lit(0)
        )
        new_runs = with_global_row_number(
            best_runs.join(registered, "run_id", "left_anti"), "place", _RUN_ORDER
        )
        entries = new_runs.select(
            (latest_version + F.col("place")).alias("model_version"),
            "run_id",
            "model_type",
            "auc",
        )
        entries.write.mode("append").parquet(f"{self.folder}/versions")

    def entry(self, version: int | None = None) -> dict:
        """Return the registry entry for ``version``, defaulting to the latest."""
        versions = self.versions()
        candidates = (
            versions
            if version is None
            else versions.filter(F.col("model_version") == version)
        )
        row = candidates.orderBy(F.desc("model_version")).first()
        if row is None:
            raise LookupError(
                f"{self.folder} has no model version {version or 'at all'}."
            )
        return row.asDict()

    def load(self, version: int | None = None) -> RiskModel:
        """Load the model for ``version``, defaulting to the latest."""
        return RiskModel.load(self.model_path(self.entry(version)["run_id"]))
