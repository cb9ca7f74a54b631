import pytest
from pyspark.sql import functions as F

from creditloom.jobs import features, lending_chain, refresh
from creditloom.jobs.ingest import ingest_exports
from creditloom.jobs.leaderboard import publish_leaderboard
from creditloom.jobs.profiling import profile_transactions
from creditloom.jobs.scoring import score_table
from creditloom.models.registry import ModelRegistry
from creditloom.operators.sampling import stratified_split
from creditloom.plans import customers_sql, ingest_sql
from creditloom.plans import profiling as profiling_queries
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.tables import open_transactions, read_csv, read_table, write_csv
from tests import brute_force
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_column,
    make_transactions_df,
    make_export_record,
    run_sql,
)

RFM_COLUMNS = ("recency", "frequency", "monetary")
SMALL_GRIDS = {
    "logistic_regression": [{"c": 1.0}],
    "random_forest": [{"trees": 5, "max_depth": 2}],
}


@pytest.fixture
def awkward(spark, awkward_dir):
    return lambda table_name: read_table(spark, awkward_dir, table_name)


def test_csv_ingest_matches_export_lines_and_is_idempotent(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "loaded")
    landing_dir.mkdir()
    for file_name, lines in (
        brute_force.load(awkward_dir, "export_lines")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (landing_dir / file_name).write_text("\n".join(lines.raw_line) + "\n")

    ingest_exports(spark, str(landing_dir), output_dir)
    result = ingest_exports(spark, str(landing_dir), output_dir)
    expected_accepted = run_sql(
        ingest_sql.ACCEPTED_TRANSACTIONS, awkward_dir
    ).drop_columns("line_id")
    assert_same_rows(result.transactions.drop("line_id"), expected_accepted)
    assert_same_rows(
        open_transactions(spark, f"{output_dir}/records"), expected_accepted
    )
    expected_rejected = run_sql(ingest_sql.REJECTED_RECORDS, awkward_dir).drop_columns(
        "line_id"
    )
    assert_same_rows(result.quarantine.drop("line_id"), expected_rejected)

    empty_result = ingest_exports(spark, str(landing_dir / "b.csv"), output_dir)
    assert (empty_result.transactions.count(), empty_result.quarantine.count()) == (
        0,
        0,
    )


def test_written_profiling_reports_match_queries(spark, awkward, awkward_dir, tmp_path):
    reports = profile_transactions(spark, awkward("transactions"), str(tmp_path))
    assert len(reports) == 13
    for name in reports.keys() - {"column_profile"}:
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            getattr(profiling_queries, name)(spark, awkward_dir),
        )


def test_leaderboard_registers_each_winner_once(spark, awkward, tmp_path):
    runs = awkward("training_runs")
    predictions = awkward("holdout_predictions")
    output_dir = str(tmp_path)
    publish_leaderboard(spark, runs.filter("session_id = 1"), predictions, output_dir)
    for _ in range(2):
        leaderboard = publish_leaderboard(spark, runs, predictions, output_dir)
    assert leaderboard.count() == runs.count()
    winning_run_ids = collect_column(
        leaderboard.filter("is_winner"), "run_id", "session_id"
    )
    assert (
        collect_column(
            ModelRegistry(spark, output_dir).versions(), "run_id", "model_version"
        )
        == winning_run_ids
    )


def test_lending_chain_rejects_single_customer_high_risk_cluster(
    spark, awkward, tmp_path
):
    with pytest.raises(ValueError, match="Both splits need both classes"):
        lending_chain.run_lending_chain(spark, awkward("transactions"), str(tmp_path))


def test_lending_chain_resumes_from_saved_output(
    spark, small_data_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    output_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lending_chain, "train_and_register_model", raise_interrupted)
        lending_chain.run_lending_chain(
            spark, read_table(spark, small_data_dir, "transactions"), output_dir
        )
    assert collect_column(
        spark.read.parquet(f"{output_dir}/clusters"), "is_high_risk", "cluster"
    ) == [1, 0, 0]

    resumed_df = lending_chain.run_lending_chain(
        spark,
        "not read again",
        output_dir,
        "training",
        SMALL_GRIDS,
        exclude=RFM_COLUMNS,
    )
    decisions = resumed_df.toArrow()
    assert set(
        ModelRegistry(spark, f"{output_dir}/registry").load().features
    ).isdisjoint(RFM_COLUMNS)
    assert_same_rows(
        lending_chain.run_lending_chain(spark, "not read again", output_dir, "scoring"),
        decisions,
    )
    assert ModelRegistry(spark, f"{output_dir}/registry").versions().count() == 1


def test_refresh_handles_redelivery_interruption_and_any_file_batching(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    def make_delivery(*file_names):
        return awkward("export_lines").filter(F.col("file_name").isin(*file_names))

    def raise_interrupted(*_):
        raise InterruptedError

    state = refresh.CustomerState(spark, str(tmp_path / "state"))
    state.build(awkward("transactions"))
    assert state.merge(make_delivery("d.csv"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        state.merge(make_delivery("a.csv", "c.csv"))
    assert state.quarantine().filter("file_name = 'c.csv'").isEmpty()
    assert not state.merge(make_delivery("d.csv"))

    deliveries = [
        make_delivery("b.csv"),
        make_delivery("c.csv", "d.csv"),
        make_delivery("a.csv", "c.csv"),
    ]
    features_df = refresh.refresh_customer_features(
        spark, "not read again", deliveries, str(tmp_path)
    )
    assert_same_rows(
        features_df, run_sql(customers_sql.REFRESHED_CUSTOMER_FEATURES, awkward_dir)
    )
    assert_same_rows(
        state.quarantine(), run_sql(ingest_sql.REJECTED_RECORDS, awkward_dir)
    )


def test_merge_accepts_files_with_same_name_but_skips_redelivered_file(spark, tmp_path):
    for day, customer_id in {
        "d1": "a",
        "d2": "b",
        "d3": "c",
        "d4": "c",
        "d5": "a",
    }.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "export.csv").write_text(
            f"{HEADER}\n{make_export_record(customer_id=customer_id)}"
        )
    state = refresh.CustomerState(spark, str(tmp_path / "state"))
    state.build(make_transactions_df(spark))
    assert [
        state.merge(f"{tmp_path}/{day_glob}/export.csv")
        for day_glob in ("d1", "d[234]", "d5")
    ] == [True, True, False]
    features_df = state.publish(str(tmp_path / "features"))
    assert dict(features_df.select("customer_id", "frequency").collect()) == {
        "a": 1,
        "b": 1,
        "c": 1,
    }
