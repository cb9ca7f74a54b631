import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creditloom.schema import EXPORT_LINES
from creditloom.sources import exports, storage, tables
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.requests import parse_requests
from tests.support import (
    HEADER,
    assert_same_rows,
    parse_utc,
    collect_by_key,
    collect_column,
    make_export_record,
    make_df,
)


def parse(spark, *records):
    lines = [(i, "a.csv", i + 2, line) for i, line in enumerate(records)]
    return exports.parse_lines(make_df(spark, lines, EXPORT_LINES))


def test_csv_round_trip_preserves_values_nulls_and_whitespace(
    spark, tmp_path, far_time_zone
):
    texts = [
        " a ",
        "",
        None,
        "NA",
        'q"q',
        '"',
        "a,b",
        "back\\",
        '\\"',
        "#c",
        "two\nlines",
        "cr\rx",
        "\r\n",
        "保险",
        "\t",
    ]
    rows = [
        (i, text, i / 3e9, parse_utc("2024-09-28T14:00:00.000001") if i else None)
        for i, text in enumerate(texts)
    ]
    input_df = make_df(
        spark, rows, "id bigint, text string, x double, time timestamp"
    ).select("text", "id", "x", "time")
    tables.write_csv(input_df.limit(1), str(tmp_path))
    assert_same_rows(tables.write_csv(input_df, str(tmp_path)), input_df, tolerance=0)


def test_open_transactions_maps_platform_headers_to_column_names(
    spark, tmp_path, far_time_zone
):
    (tmp_path / "data.csv").write_text(
        "Amount,CustomerId,Value,TransactionStartTime,LoyaltyPoints\n5,007,NA,2024-01-01 10:00:00,3\n"
    )
    for path in (tmp_path, tmp_path / "data.csv", tmp_path / "*.csv"):
        assert tables.open_transactions(spark, str(path)).toArrow().to_pylist() == [
            {
                "amount": 5.0,
                "customer_id": "007",
                "gross_value": None,
                "start_time": parse_utc("2024-01-01T10:00:00"),
                "loyalty_points": 3,
            }
        ]


def test_open_transactions_raises_on_invalid_timestamp(spark, tmp_path):
    (tmp_path / "data.csv").write_text("customer_id,start_time\na,yesterday\n")
    with pytest.raises(
        PySparkException, match="start_time must be a timestamp, but is: yesterday"
    ):
        tables.open_transactions(spark, str(tmp_path))


def test_write_table_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_fields_are_unquoted_but_not_trimmed(spark):
    fields = {
        '"a, ""b"""': 'a, "b"',
        " pad ": " pad ",
        '""""': '"',
        '""': None,
        '"NULL"': None,
        "Null": "Null",
    }
    parsed_df = parse(
        spark, *(make_export_record(product_category=field) for field in fields)
    )
    assert collect_column(
        exports.get_accepted_records(parsed_df), "product_category", "line_id"
    ) == list(fields.values())


def test_long_fields_are_parsed_without_truncation(spark):
    content = 'x"y,' * 200_000
    quoted = '"' + content.replace('"', '""') + '"'
    parsed_df = parse(
        spark,
        make_export_record(product_category=quoted),
        make_export_record(product_category=quoted[:-1]),
    )
    assert collect_column(parsed_df, "status", "line_id") == ["accepted", "rejected"]
    assert exports.get_accepted_records(parsed_df).first().product_category == content


def test_rejected_records_report_first_invalid_field(spark):
    # Synthetic records, deliberately corrupted.
    parsed_df = parse(
        spark,
        make_export_record(amount='"1,5"', start_time="x"),
        make_export_record(start_time="x", fraud_result="n"),
        "a,b",
    )
    assert [
        tuple(row)[3:6]
        for row in sorted(exports.get_rejected_records(parsed_df).collect())
    ] == [
        ("bad_number", "amount", "1,5"),
        ("bad_time", "start_time", "x"),
        ("malformed", None, None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        HEADER,
        *(
            (
                ""
                if line_no % 50 == 0
                else make_export_record(transaction_id=f"t{line_no}")
            )
            for line_no in range(2, 400)
        ),
    ]
    (tmp_path / "plain.csv").write_text("\r\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    lines_df = exports.open_export_lines(spark, str(tmp_path))
    assert len(collect_by_key(lines_df, "line_id")) == 2 * len(lines)
    for file_name in ("plain.csv", "packed.csv.gz"):
        file_lines_df = lines_df.filter(F.col("file_name") == file_name)
        assert {row.line_no: row.raw_line for row in file_lines_df.collect()} == dict(
            enumerate(lines, start=1)
        )


def test_parse_requests_aligns_features_or_returns_error_code(spark):
    # Synthetic request bodies, some deliberately malformed.
    expected = {
        '{"features": {"a": "1.5", "extra": [true]}}': (1.5, 0.0, [False, True], None),
        '{"features": {"a": "word", "a": 2, "b": null}}': (
            2.0,
            None,
            [False, False],
            None,
        ),
        '{"features": {"a": 1, "note": "'
        + "x" * 500_000
        + '", "b": 2}}': (1.0, 2.0, [False, False], None),
        '{"features": {"a": 3, "deep": '
        + "[" * 5000
        + "]" * 5000
        + "}}": (3.0, 0.0, [False, True], None),
        '{"features": {"a": "1", "long": '
        + "9" * 1500
        + "}}": (1.0, 0.0, [False, True], None),
        '{"features": {"a": 1, "long": '
        + "9" * 1500
        + "}}": (1.0, 0.0, [False, True], None),
        '{"features": {"a": null, "deep": '
        + "[" * 5000
        + "]" * 5000
        + "}}": (None, 0.0, [False, True], None),
        '{"deep": '
        + "[" * 5000
        + "]" * 5000
        + ', "features": {"b": "2"}}': (0.0, 2.0, [True, False], None),
        '{"features": 7, "features": {"a":null, "b": 2, "note": ": null"}}': (
            None,
            2.0,
            [False, False],
            None,
        ),
        '{"features": {"a": 1}, "features": null}': (None, None, None, "bad_body"),
        '{"features": {"a": ' + "9" * 2000 + "}}": (None, None, None, "bad_value"),
        '{"features": {"a": 1, "b": true}}': (None, None, None, "bad_value"),
        '{"features": {"a": 1e999}}': (None, None, None, "bad_value"),
        '{"features": {"a": 1}': (None, None, None, "bad_body"),
        '{"features": {"a": 1}}}': (None, None, None, "bad_body"),
        '{"features": "{}"}': (None, None, None, "bad_body"),
    }
    parsed_df = parse_requests(
        make_df(spark, list(enumerate(expected)), "id bigint, body string"), ["a", "b"]
    )
    assert [tuple(row)[2:] for row in sorted(parsed_df.collect())] == list(
        expected.values()
    )


class TestKeyedTable:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), "key", max_changes=2)

    @staticmethod
    def upsert(store, commit_id, rows):
        store.upsert(
            make_df(store.spark, list(rows.items()), "key string, value bigint"),
            commit_id,
        )

    def test_compaction_preserves_latest_row_per_key(self, store, tmp_path):
        expected = {}
        for commit_id in range(8):
            changes = {
                "hot": commit_id,
                f"k{commit_id % 3}": commit_id,
                None if commit_id % 2 else "even": commit_id,
            }
            self.upsert(store, commit_id, changes)
            expected |= changes
            assert {
                key: row["value"]
                for key, row in collect_by_key(store.read(), "key").items()
            } == expected
        assert sorted(int(path.name[:12]) for path in tmp_path.glob("*-snapshot")) == [
            3,
            6,
        ]

    def test_cleanup_bounds_directory_count_and_retains_previous_run_snapshot(
        self, store, tmp_path
    ):
        self.upsert(KeyedTable(store.spark, store.path, "key"), 0, {"first": 0})
        for commit_id in range(1, 101):
            self.upsert(store, commit_id, {"last": commit_id})
            assert len(list(tmp_path.iterdir())) <= 1 + 2 * (store.max_changes + 1)
        assert dict(store.read().collect()) == {"first": 0, "last": 100}
        assert (tmp_path / f"{0:012d}-snapshot").exists()

    def test_upsert_is_idempotent_for_latest_commit_and_rejects_older_commits(
        self, store
    ):
        for commit_id in (0, 0, 1, 1):
            self.upsert(store, commit_id, {"a": commit_id})
        assert dict(store.read().collect()) == {"a": 1}
        with pytest.raises(ValueError, match="older"):
            self.upsert(store, 0, {"a": 0})

    def test_incomplete_commit_is_ignored(self, store, tmp_path):
        assert store.last_commit() is None
        self.upsert(store, 0, {"a": 0})
        self.upsert(store, 1, {"a": 1, "b": 1})
        next(tmp_path.glob("*-changes/_COMMITTED")).unlink()
        assert (store.last_commit(), dict(store.read().collect())) == (0, {"a": 0})
        self.upsert(store, 1, {"c": 2})
        assert dict(store.read().collect()) == {"a": 0, "c": 2}


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = storage.materialize(spark.range(3))
    shared_dir = storage.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with storage.working_tables(spark) as materialize:
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)


def test_new_output_folder_uses_configured_output_root(spark, tmp_path):
    spark.conf.set(storage.OUTPUT_ROOT_CONF, str(tmp_path))
    output_dir = storage.new_output_folder(spark, "forest")
    spark.conf.unset(storage.OUTPUT_ROOT_CONF)
    assert output_dir.startswith(f"{tmp_path}/forest-")
