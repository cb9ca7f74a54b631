"""Shared test helpers."""

import math
import os
from datetime import datetime, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.schema import TABLES, TRANSACTIONS
from creditloom.sources.storage import OUTPUT_ROOT_CONF
from creditloom.sources.tables import table_path

NAN = float("nan")
HEADER = ",".join(TRANSACTIONS.fieldNames())


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples or dicts using ``make_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_transactions_df(spark: SparkSession, *rows) -> DataFrame:
    """Build transactions from (customer_id, amount, start_time) tuples with an optional dict of extra columns."""
    records = [
        {
            "customer_id": customer_id,
            "amount": amount,
            "start_time": start_time and parse_utc(start_time),
            **(extra[0] if extra else {}),
        }
        for customer_id, amount, start_time, *extra in rows
    ]
    return make_df(spark, records, TRANSACTIONS)


def make_export_record(**overrides: str) -> str:
    """Build a CSV export record from valid defaults, overriding the given fields with raw text."""
    defaults = "t1,b1,a1,s1,c1,QZL,990,pv,pr,food,web,10.5,10.5,2024-03-01T10:00:00Z,2,0".split(
        ","
    )
    return ",".join(
        {**dict(zip(TRANSACTIONS.fieldNames(), defaults)), **overrides}.values()
    )


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows as dicts indexed by ``key_cols``, which must form a unique key. Timestamps are UTC-aware."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by the unique key ``order_by``."""
    return [row[column] for _, row in sorted(collect_by_key(df, order_by).items())]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


class QueryResult(NamedTuple):
    result: DataFrame
    folder: Path


def run_with_output(
    spark: SparkSession, query, data_dir: str, output_root: Path
) -> QueryResult:
    """Run a query and return its result and the single directory it writes under ``output_root``."""
    spark.conf.set(OUTPUT_ROOT_CONF, str(output_root))
    try:
        return QueryResult(query(spark, data_dir), *output_root.iterdir())
    finally:
        spark.conf.unset(OUTPUT_ROOT_CONF)


def assert_follows_loan_rule(decisions_pdf: pd.DataFrame) -> None:
    """Assert that credit scores and loan terms match the risk probability, and are null where it is null."""
    expected_score = np.floor(850 - 550 * decisions_pdf.risk_probability)
    tier_masks = [expected_score >= 700, expected_score >= 600, expected_score < 600]
    np.testing.assert_array_equal(decisions_pdf.credit_score, expected_score)
    np.testing.assert_array_equal(
        decisions_pdf.recommended_amount, np.select(tier_masks, [5000, 3000, 1000], NAN)
    )
    np.testing.assert_array_equal(
        decisions_pdf.recommended_duration_months,
        np.select(tier_masks, [12, 6, 3], NAN),
    )


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sorted_rows(data: DataFrame | pa.Table) -> tuple[list[str], list[tuple]]:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in data.columns))
    ]
    # Sort by floating-point columns last because they are compared with a tolerance.
    sort_order = sorted(
        range(data.num_columns),
        key=lambda i: pa.types.is_floating(data.schema.types[i]),
    )
    return data.column_names, sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within ``tolerance``."""
    (columns, rows), (expected_columns, expected_rows) = _sorted_rows(
        actual
    ), _sorted_rows(expected)
    assert columns == expected_columns
    assert len(rows) == len(expected_rows)
    for row, expected_row in zip(rows, expected_rows):
        for column, value, expected_value in zip(columns, row, expected_row):
            if isinstance(value, float) and isinstance(expected_value, float):
                is_equal = math.isclose(
                    value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_equal = value == expected_value and type(value) is type(
                    expected_value
                )
            assert is_equal, f"{column} differs:\n{row}\n{expected_row}"
