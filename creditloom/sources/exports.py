"""Parse and validate raw payment exports: CSV files with a header row that may contain invalid records.

Spark's CSV reader silently repairs malformed quoting and cannot report which field or line failed.
Exports are therefore read as text lines, then validated and split with string functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.money import cent_remainder, money_total, whole_cents
from creditloom.functions.numeric import nested_literal
from creditloom.functions.parsing import parse_as, without_null_words
from creditloom.operators.columns import prevent_filter_pushdown
from creditloom.scale import broadcast_stored_if_small
from creditloom.schema import (
    BIGINT,
    DOUBLE,
    EXPORT_LINES,
    EXPORT_RECORDS,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
)
from creditloom.sources.storage import materialize, new_scratch_folder
from creditloom.sources.tables import (
    HEADER_ALIASES,
    Source,
    is_csv,
    literal_table,
    open_table,
    overwrite_writer,
    write_table,
)

COLUMNS = TRANSACTIONS.fieldNames()

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(COLUMNS) - 1}}}\z"
_CONTENT_BEFORE_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|[^",]*+)"?,'


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its source file and input split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_line"),
    )


def assign_line_numbers(
    text_df: DataFrame, scratch_folder: str, first_id: int = 0
) -> DataFrame:
    """Assign line numbers and IDs starting at ``first_id`` to the output of ``with_file_position``.

    Lines within a split get consecutive sequence numbers, materialized in ``scratch_folder`` to keep them
    stable. A line's number is its position in the split plus the line count of the file's preceding splits,
    which avoids shuffling a whole file into one task. Each line also includes its ``file_path`` and the
    ``field_order`` derived from the file's header.
    """
    lines_df = write_table(
        text_df.withColumn("serial", F.monotonically_increasing_id()),
        f"{scratch_folder}/lines",
    )
    split_keys = ["file_path", "split_start"]
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.min("serial").alias("serial"), F.count("*").alias("lines")
    )
    split_stats_df = write_table(split_stats_df, f"{scratch_folder}/sizes")
    file_window = Window.partitionBy("file_path").orderBy("split_start")

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - F.col("lines") - F.col("serial")

    offsets_df = lines_df.join(
        broadcast_stored_if_small(split_stats_df), [*split_keys, "serial"]
    ).select(
        *split_keys,
        (compute_offset(Window.orderBy(*split_keys)) + first_id).alias("id_shift"),
        (compute_offset(file_window) + 1).alias("number_shift"),
        F.first(_field_order(F.col("raw_line"))).over(file_window).alias("field_order"),
    )
    numbered_df = lines_df.join(
        broadcast_stored_if_small(write_table(offsets_df, f"{scratch_folder}/shifts")),
        split_keys,
    ).withColumns(
        {
            "line_id": F.col("serial") + F.col("id_shift"),
            "line_no": F.col("serial") + F.col("number_shift"),
        }
    )
    return numbered_df.select(*EXPORT_LINES.fieldNames(), "file_path", "field_order")


def _field_order(header: Column) -> Column:
    """Return the header index of each of ``COLUMNS``, defaulting to its schema position if not found."""
    header_names = F.split(F.regexp_replace(F.lower(header), "[^a-z,]", ""), ",")

    def find_index(default_position: int, name: str) -> Column:
        candidates = [
            name,
            *(
                alias
                for alias, canonical_name in HEADER_ALIASES.items()
                if canonical_name == name
            ),
        ]
        matches = (
            F.nullif(
                F.array_position(header_names, candidate.replace("_", "")), F.lit(0)
            )
            for candidate in candidates
        )
        return (F.coalesce(*matches, F.lit(default_position + 1)) - 1).cast("int")

    return F.array(
        *(find_index(position, name) for position, name in enumerate(COLUMNS))
    )


def open_export_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load export lines from an existing table or from CSV files with a header row."""
    if is_csv(spark, source):
        return assign_line_numbers(
            with_file_position(spark.read.text(source)), new_scratch_folder(spark)
        )
    return open_table(spark, source)


def _is_record() -> Column:
    return (F.col("line_no") > 1) & (F.trim("raw_line") != "")


def _split_fields(line: Column) -> Column:
    """Split a CSV line into strings, with nulls for missing values. Return null if the quoting is malformed."""
    escaped_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_BEFORE_COMMA)
    )
    unescaped_fields = F.transform(
        escaped_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    # Fast path: most lines have no quotes and can simply be split on commas.
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), unescaped_fields
    )
    return F.transform(fields, without_null_words)


def _is_well_formed(fields: Column) -> Column:
    return F.array_size(fields).eqNullSafe(len(COLUMNS))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed transaction columns and a validation result (``schema.EXPORT_RECORDS``).

    ``status`` is 'accepted', 'rejected' or 'skipped' (a header or blank line). Rejected records keep
    their raw text and get a ``reason``; for type errors, ``column_name`` and ``bad_value`` identify
    the first invalid field. If ``field_order`` is present, it maps fields to columns, and lines are
    rejected if it maps two columns to the same position.
    """
    fields = F.col("fields")
    bad_field_index = F.col("bad_field")
    default_order = nested_literal(list(range(len(COLUMNS))), "array<int>")
    field_order = (
        F.col("field_order") if "field_order" in lines_df.columns else default_order
    )
    raw_values = [
        F.get(fields, F.get(field_order, position)) for position in range(len(COLUMNS))
    ]
    typed_columns = {
        field.name: parse_as(raw_value, field.dataType)
        for field, raw_value in zip(TRANSACTIONS, raw_values)
    }
    typed_df = lines_df.withColumn(
        "fields", _split_fields(F.col("raw_line"))
    ).withColumns(typed_columns)

    invalid_positions = (
        F.when(raw_values[position].isNotNull() & F.col(field.name).isNull(), position)
        for position, field in enumerate(TRANSACTIONS)
        if field.dataType != TEXT
    )
    reasons = [
        "bad_time" if field.dataType == TIMESTAMP else "bad_number"
        for field in TRANSACTIONS
    ]
    type_error = F.get(nested_literal(reasons, "array<string>"), bad_field_index)
    status = (
        F.when(~_is_record(), "skipped")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    format_error = F.when(
        F.sort_array(field_order) != default_order, "bad_header"
    ).when(~_is_well_formed(fields), "malformed")
    validated_df = (
        typed_df.withColumn("reason", format_error)
        .withColumn(
            "bad_field",
            F.when(F.col("reason").isNull(), F.coalesce(*invalid_positions)),
        )
        .withColumn("reason", F.coalesce("reason", type_error))
        .withColumn("status", prevent_filter_pushdown(status))
    )

    error_details = {
        "raw_line": F.col("raw_line"),
        "reason": F.col("reason"),
        "column_name": F.get(nested_literal(COLUMNS, "array<string>"), bad_field_index),
        "bad_value": F.get(fields, bad_field_index),
    }
    rejection_columns = {
        name: F.when(F.col("status") == "rejected", value)
        for name, value in error_details.items()
    }
    return validated_df.withColumns(rejection_columns).select(
        *EXPORT_RECORDS.fieldNames()
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_records`` from ``path`` or its partition folders."""
    return spark.read.schema(EXPORT_RECORDS).parquet(path)


def write_records(lines_df: DataFrame, path: str) -> DataFrame:
    """Parse ``lines_df``, overwrite the records at ``path`` and read them back.

    Output is partitioned by status in one pass: ``status=accepted`` holds the typed transactions and
    ``status=rejected`` the quarantined records. Both are committed together, so they stay consistent.
    """
    overwrite_writer(parse_lines(lines_df), path).partitionBy("status").parquet(path)
    return read_records(lines_df.sparkSession, path)


def get_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed transaction columns of accepted records, without deduplicating."""
    return records_df.filter(F.col("status") == "accepted").select("line_id", *COLUMNS)


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return rejected records with their source location and reason, so the sender can fix them."""
    columns = (
        "line_id",
        "file_name",
        "line_no",
        "reason",
        "column_name",
        "bad_value",
        "raw_line",
    )
    return records_df.filter(F.col("status") == "rejected").select(*columns)


def build_file_report(records_df: DataFrame) -> DataFrame:
    """Summarize each file with line counts by status and the purchase total and time range of accepted records."""
    is_accepted = F.col("status") == "accepted"
    purchase_amount = F.when(
        is_accepted & (F.col("amount") > 0), F.col("amount")
    ).otherwise(0.0)
    start_time = F.when(is_accepted, F.col("start_time"))
    return records_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in ("skipped", "accepted", "rejected")
        ),
        money_total(
            F.sum(whole_cents(purchase_amount)), F.sum(cent_remainder(purchase_amount))
        ).alias("purchase_total"),
        F.min(start_time).alias("first_time"),
        F.max(start_time).alias("last_time"),
    )


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Count each column's values by data type across well-formed records and infer the column's type.

    ``inferred_type`` must fit every value, so one non-numeric value makes the column a string;
    ``usual_type`` is the most frequent type. Repeats of a file's own header row are excluded.
    """
    headers_df = broadcast_stored_if_small(
        materialize(
            lines_df.filter(F.col("line_no") == 1).select("file_name", "raw_line")
        )
    )
    records_df = lines_df.filter(_is_record()).join(
        headers_df, ["file_name", "raw_line"], "left_anti"
    )
    fields = F.col("fields")
    fields_df = records_df.select(_split_fields(F.col("raw_line")).alias("fields"))
    values_df = fields_df.select(
        F.posexplode(F.when(_is_well_formed(fields), fields)).alias("slot", "text")
    )

    value_type = F.when(F.col("text").isNull(), "null")
    for data_type in (BIGINT, DOUBLE, TIMESTAMP, TEXT):
        value_type = value_type.when(
            parse_as(F.col("text"), data_type).isNotNull(), data_type.simpleString()
        )
    type_counts_df = values_df.groupBy("slot", value_type.alias("kind")).count()

    type_names = ("bigint", "double", "timestamp", "string")
    zero_count_rows = [
        {"slot": position, "kind": "null", "count": 0}
        for position in range(len(COLUMNS))
    ]
    count_exprs = (
        F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("null", *type_names)
    )
    pivoted_df = (
        type_counts_df.unionByName(
            literal_table(
                lines_df.sparkSession,
                zero_count_rows,
                "slot int, kind string, count bigint",
            )
        )
        .groupBy("slot")
        .agg(*count_exprs)
    )

    count_by_type = {name: F.col(f"{name}_count") for name in type_names}
    max_count = F.greatest(*count_by_type.values())
    inferred_type = (
        F.when(count_by_type["timestamp"] + count_by_type["string"] > 0, "string")
        .when(count_by_type["double"] > 0, "double")
        .when(count_by_type["bigint"] > 0, "bigint")
    )
    most_common_type = F.when(
        max_count > 0,
        F.coalesce(
            *(F.when(count_by_type[name] == max_count, name) for name in type_names)
        ),
    )
    return pivoted_df.select(
        (F.col("slot") + 1).cast("bigint").alias("column_no"),
        F.get(nested_literal(COLUMNS, "array<string>"), "slot").alias("column_name"),
        "null_count",
        *count_by_type.values(),
        inferred_type.alias("inferred_type"),
        most_common_type.alias("usual_type"),
    )
