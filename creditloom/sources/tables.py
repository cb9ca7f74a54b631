"""Read and write tables as Parquet or CSV with a header row."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from creditloom import schema
from creditloom.functions.numeric import nested_literal
from creditloom.functions.parsing import parse_as, without_null_words
from creditloom.sources.storage import (
    check_replaceable,
    find_first_file_name,
    materialize,
)

Source = DataFrame | str

# Payment platform headers that differ from the canonical column names by more than casing.
HEADER_ALIASES = {"value": "gross_value", "transaction_start_time": "start_time"}

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always read as null. Setting nullValue to a sentinel that never occurs
# in the data preserves quoted empty fields as empty strings.
_NULL_SENTINEL = chr(0xFFFF)
_VERBATIM_CSV_OPTIONS = {
    "lineSep": "\n",
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
}


def table_path(folder: str, table_name: str) -> str:
    """Return the Parquet path of ``table_name`` in a data folder."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``schema.TABLES``."""
    return spark.read.schema(schema.TABLES[table_name]).parquet(
        table_path(folder, table_name)
    )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the entire table written to ``path`` by a previous run."""
    check_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from literal rows, such as fitted parameters. Missing keys become null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema_ddl}>>"))
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files that include a header row, and read them back losslessly."""
    options = {
        **CSV_DIALECT,
        "lineSep": "\n",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    overwrite_writer(df, path).options(**options).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(**options)
    return reader.csv(path, **_VERBATIM_CSV_OPTIONS)


def column_name(header: str) -> str:
    """Convert a CSV header to snake_case and resolve aliases.

    For example, ``CustomerId`` becomes ``customer_id`` and ``RFM_score`` becomes ``rfm_score``.
    """
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
    return HEADER_ALIASES.get(name, name)


def parse_or_fail(column_name: str, data_type: DataType) -> Column:
    """Strictly parse a CSV string column as ``data_type``. An invalid value fails the job."""
    raw_value = without_null_words(F.col(column_name))
    message = F.concat(
        F.lit(f"{column_name} must be a {data_type.simpleString()}, but is: "),
        raw_value,
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(parse_as(raw_value, data_type), F.raise_error(message)),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType] | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, with a common header row and one record per line.

    Columns in ``column_types`` are parsed strictly, and an invalid value fails the job. Other
    column types are inferred, which requires an extra scan. For exports that may contain invalid
    records, use ``sources.exports``, which quarantines them instead.

    Set ``verbatim`` for ``write_csv`` output, where strings may be empty, span lines or match a null marker.
    """
    column_types, dialect = column_types or {}, (
        CSV_DIALECT | _VERBATIM_CSV_OPTIONS if verbatim else CSV_DIALECT
    )

    def read(**options: Any) -> DataFrame:
        return spark.read.options(**dialect, mode="FAILFAST", enforceSchema=False).csv(
            path, **options
        )

    fields = read().schema.fields
    column_names = [column_name(field.name) for field in fields]
    if any(name not in column_types for name in column_names):
        inferred_fields = read(inferSchema=True).schema.fields
        fields = [
            StructField(f.name, schema.TEXT) if n in column_types else f
            for n, f in zip(column_names, inferred_fields)
        ]
    df = read(schema=StructType(fields)).toDF(*column_names)
    columns_to_parse = [
        name
        for name in column_names
        if name in column_types and not (verbatim and column_types[name] == schema.TEXT)
    ]
    return df.withColumns(
        {name: parse_or_fail(name, column_types[name]) for name in columns_to_parse}
    )


def is_csv(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` is a CSV file, glob pattern or folder, including compressed CSV."""
    if isinstance(source, DataFrame):
        return False
    return (
        re.search(
            r"\.csv(\.\w+)?$",
            find_first_file_name(spark, source) or source,
            re.IGNORECASE,
        )
        is not None
    )


def open_table(
    spark: SparkSession,
    source: Source,
    column_types: Mapping[str, DataType] | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Load a job's input from a DataFrame, a Parquet path or a path to CSV with a header row.

    Jobs scan their input multiple times, so CSV is parsed once and materialized to a scratch table.
    """
    if is_csv(spark, source):
        return materialize(read_csv(spark, source, column_types, verbatim))
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def open_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Load transactions with ``open_table``.

    For ingested exports, keep only accepted records and drop the lineage and validation columns.
    """
    df = open_table(
        spark, source, {field.name: field.dataType for field in schema.TRANSACTIONS}
    )
    if set(schema.EXPORT_VALIDATION_RESULT.fieldNames()) <= set(df.columns):
        df = df.filter(F.col("status") == "accepted")
    return df.drop(
        *schema.EXPORT_LINES.fieldNames(), *schema.EXPORT_VALIDATION_RESULT.fieldNames()
    )


def open_features(spark: SparkSession, source: Source) -> DataFrame:
    """Load a customer or applicant feature table with ``open_table``.

    CSV written by an upstream job is read ``verbatim`` to preserve customer IDs exactly.
    """
    numeric_columns = (
        name + suffix
        for name in schema.FEATURES_WITH_SCORES
        for suffix in ("", schema.WOE_SUFFIX)
    )
    column_types = {
        schema.CUSTOMER_KEY: schema.TEXT,
        **dict.fromkeys(numeric_columns, schema.DOUBLE),
    }
    label_types = dict.fromkeys((schema.RISK_LABEL, schema.RULE_LABEL), schema.BIGINT)
    is_spark_output = isinstance(source, str) and (
        find_first_file_name(spark, source) or ""
    ).startswith("part-")
    return open_table(
        spark, source, column_types | label_types, verbatim=is_spark_output
    )
