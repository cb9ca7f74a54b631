"""Command-line interface for the jobs: ``python -m creditloom COMMAND INPUT OUTPUT [options]``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from creditloom.jobs import (
    features,
    ingest,
    leaderboard,
    lending_chain,
    profiling,
    refresh,
    scoring,
    training,
)
from creditloom.jobs.backfill import backfill_credit_history
from creditloom.jobs.feature_reports import report_on_features
from creditloom.jobs.monitoring import monitor_request_drift
from creditloom.models.classifiers import MIN_LEAF_SHARE
from creditloom.models.registry import ModelRegistry
from creditloom.models.risk_model import RiskModel, Scorer
from creditloom.models.scorecard import load_scorecard
from creditloom.schema import CUSTOMER_KEY, RFM_SCORES
from creditloom.streaming.ingest import start_export_ingest
from creditloom.streaming.runner import FileStreamSource
from creditloom.streaming.scoring import start_decision_totals, start_scoring
from creditloom.streaming.transactions import start_customer_rfm, start_daily_activity

Command = Callable[[SparkSession, Namespace], object]

SESSION_DEFAULTS = {
    # The JVM does not JIT-compile methods above this size, so Spark should split them for very wide models.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_EXPORTS = "folder of raw CSV exports, or a table of export lines"
_TRANSACTIONS = "transactions as Parquet or headed CSV"
_FEATURES = "feature table as Parquet or headed CSV"


def _load_model(spark: SparkSession, args: Namespace) -> Scorer:
    if args.registry:
        return ModelRegistry(spark, args.registry).load(args.version)
    return (
        load_scorecard(spark, *args.scorecard)
        if args.scorecard
        else RiskModel.load(args.model)
    )


def _make_batch_command(job: Callable, *options: str) -> Command:
    """Build a command that calls ``job(spark, [model,] input, output=..., **options)``."""

    def run(spark: SparkSession, args: Namespace) -> None:
        model_args = [_load_model(spark, args)] if "model" in args else []
        job(
            spark,
            *model_args,
            args.input,
            output=args.output,
            **{name: getattr(args, name) for name in options},
        )

    return run


def _make_stream_command(start_query: Callable) -> Command:
    """Build a command that calls ``start_query(spark, [model,] source, output)`` and awaits termination."""

    def run(spark: SparkSession, args: Namespace) -> None:
        model_args = [_load_model(spark, args)] if "model" in args else []
        source = FileStreamSource(
            args.input, args.format, args.max_files, args.interval
        )
        start_query(spark, *model_args, source, args.output).awaitTermination()

    return run


def _add_command(
    subparsers, name: str, description: str, input_help: str, run: Command
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.add_argument("input", help=input_help)
    parser.add_argument("output", help="output folder")
    parser.set_defaults(run=run)
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--model", help="folder of a saved model")
    source_group.add_argument("--registry", help="output folder of the train command")
    source_group.add_argument(
        "--scorecard",
        nargs=2,
        metavar=("FOLDER", "NAME"),
        help="a model in the model tables",
    )
    parser.add_argument(
        "--version", type=int, help="version in the registry (default: the newest)"
    )


def _add_data_commands(subparsers) -> None:
    for name, description, input_help, job in [
        (
            "ingest",
            "load raw exports and quarantine bad records",
            _EXPORTS,
            ingest.ingest_exports,
        ),
        (
            "profile",
            "write the exploration reports",
            _TRANSACTIONS,
            profiling.profile_transactions,
        ),
        (
            "features",
            "build the basic customer table",
            _EXPORTS,
            features.build_credit_features,
        ),
        (
            "rule-matrix",
            "label by the rule, build the matrix",
            _TRANSACTIONS,
            features.build_rule_model_matrix,
        ),
        (
            "cluster-matrix",
            "label by cluster, build the matrix",
            _TRANSACTIONS,
            features.build_cluster_model_matrix,
        ),
    ]:
        _add_command(
            subparsers, name, description, input_help, _make_batch_command(job)
        )

    run = _make_batch_command(refresh.refresh_customer_features, "deliveries")
    parser = _add_command(
        subparsers,
        "refresh",
        "merge new exports into the customer table",
        _TRANSACTIONS,
        run,
    )
    parser.add_argument(
        "--delivery", dest="deliveries", action="append", default=[], help=_EXPORTS
    )


_TRAINING_OPTIONS = {
    "label": {
        "help": "the 0/1 column to learn (default: the label that the table has)"
    },
    "encoding": {
        "help": "the encoding of a model matrix (default: the one saved beside it)"
    },
    "exclude": {
        "nargs": "+",
        "default": (),
        "metavar": "FEATURE",
        "help": "features to leave out",
    },
    "min_leaf_share": {
        "type": float,
        "default": MIN_LEAF_SHARE,
        "help": "least share of the weight in a leaf of a tree of unlimited depth, or 0 (default: %(default)s)",
    },
    "partitions": {
        "type": int,
        "help": "tasks that share the rows of a forest (default: by the number of rows)",
    },
    "start_at": {
        "choices": lending_chain.STAGES,
        "default": lending_chain.STAGES[0],
        "help": "the first stage to run",
    },
}


def _add_training_options(parser: argparse.ArgumentParser, *options: str) -> None:
    for name in options:
        parser.add_argument(f"--{name.replace('_', '-')}", **_TRAINING_OPTIONS[name])


def _add_training_commands(subparsers) -> None:
    table_options = ("label", "encoding", "exclude")
    forest_options = ("min_leaf_share", "partitions")
    for name, description, job, options in [
        (
            "train-baseline",
            "fit and save the baseline model",
            training.train_baseline_model,
            table_options,
        ),
        (
            "train",
            "tune both families and register the better",
            training.train_and_register_model,
            table_options + forest_options,
        ),
        (
            "train-matrix",
            "train on a saved matrix as it stands",
            training.train_on_matrix,
            table_options + forest_options,
        ),
    ]:
        _add_training_options(
            _add_command(
                subparsers,
                name,
                description,
                _FEATURES,
                _make_batch_command(job, *options),
            ),
            *options,
        )

    run = _make_batch_command(report_on_features, "label", "encoding")
    parser = _add_command(
        subparsers,
        "feature-reports",
        "rank, cluster and try out a saved matrix",
        _FEATURES,
        run,
    )
    parser.add_argument(
        "--encoding",
        help="the matrix's encoding, to describe the clusters in raw units",
    )
    _add_training_options(parser, "label")

    run = _make_batch_command(leaderboard.publish_leaderboard, "predictions")
    parser = _add_command(
        subparsers,
        "leaderboard",
        "rank logged runs and register winners",
        "training runs",
        run,
    )
    parser.add_argument(
        "--predictions", required=True, help="the test predictions that the runs logged"
    )


def _add_pipeline_commands(subparsers) -> None:
    options = "start_at", "exclude", "min_leaf_share", "partitions"
    for name, description, job in [
        ("chain", "label, train and score in one go", lending_chain.run_lending_chain),
        (
            "matrix-chain",
            "save the cluster matrix, train on it and score",
            lending_chain.run_matrix_chain,
        ),
    ]:
        _add_training_options(
            _add_command(
                subparsers,
                name,
                description,
                _TRANSACTIONS,
                _make_batch_command(job, *options),
            ),
            *options,
        )

    run = _make_batch_command(
        lending_chain.run_baseline_chain, "applications", "start_at", "exclude"
    )
    parser = _add_command(
        subparsers,
        "baseline-chain",
        "go from exports to baseline decisions",
        _EXPORTS,
        run,
    )
    parser.add_argument(
        "--applications", required=True, help=f"the applicants' {_FEATURES}"
    )
    _add_training_options(parser, "start_at", "exclude")
    parser.set_defaults(exclude=RFM_SCORES)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _run_scoring(spark: SparkSession, args: Namespace) -> None:
    fill_missing = (
        not args.scorecard if args.fill_missing is None else args.fill_missing
    )
    scoring.score_table(
        spark,
        _load_model(spark, args),
        args.input,
        args.output,
        args.keep,
        fill_missing,
    )


def _add_scoring_commands(subparsers) -> None:
    parser = _add_command(
        subparsers,
        "score",
        "decide on every row of a feature table",
        _FEATURES,
        _run_scoring,
    )
    parser.add_argument(
        "--fill-missing",
        action=argparse.BooleanOptionalAction,
        help="decide on rows with missing values too (default: yes for a trained model, no for a scorecard)",
    )
    parser.add_argument(
        "--keep",
        nargs="*",
        default=[CUSTOMER_KEY],
        help="columns to copy to the output",
    )
    _add_model_options(parser)

    run = _make_batch_command(scoring.preapprove_customers)
    _add_model_options(
        _add_command(
            subparsers, "preapprove", "decide on every customer", _TRANSACTIONS, run
        )
    )

    run = _make_batch_command(backfill_credit_history, "months")
    parser = _add_command(
        subparsers,
        "backfill",
        "rebuild features and offers as of each month",
        _TRANSACTIONS,
        run,
    )
    parser.add_argument(
        "--months",
        nargs="+",
        type=_parse_month,
        metavar="YYYY-MM",
        help="those to rebuild (default: all)",
    )
    _add_model_options(parser)

    run = _make_batch_command(monitor_request_drift, "training")
    parser = _add_command(
        subparsers,
        "drift",
        "compare each day's requests with the training table",
        "request log",
        run,
    )
    parser.add_argument("--training", required=True, help=_FEATURES)
    _add_model_options(parser)


def _add_streaming_commands(subparsers) -> None:
    for name, description, start_query, file_format in [
        ("stream-ingest", "load raw exports as they land", start_export_ingest, "text"),
        (
            "stream-rfm",
            "keep each customer's RFM current",
            start_customer_rfm,
            "parquet",
        ),
        (
            "stream-daily",
            "keep daily volume and fraud current",
            start_daily_activity,
            "parquet",
        ),
        ("stream-score", "answer scoring requests", start_scoring, "parquet"),
        (
            "stream-totals",
            "keep hourly totals of the answers",
            start_decision_totals,
            "parquet",
        ),
    ]:
        parser = _add_command(
            subparsers,
            name,
            description,
            "folder in which files land",
            _make_stream_command(start_query),
        )
        parser.add_argument(
            "--format",
            default=file_format,
            help="format of the files (default: %(default)s)",
        )
        parser.add_argument("--max-files", type=int, help="most files in one batch")
        parser.add_argument(
            "--interval",
            help="keep running, with a batch every interval, such as '30 seconds'",
        )
        if start_query in (start_scoring, start_decision_totals):
            _add_model_options(parser)


def _create_spark_session(command: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"creditloom {command}").getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, or in a new one using the ``spark-submit`` configuration."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_data_commands(subparsers)
    _add_training_commands(subparsers)
    _add_pipeline_commands(subparsers)
    _add_scoring_commands(subparsers)
    _add_streaming_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("creditloom").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or _create_spark_session(args.command), args
    )
