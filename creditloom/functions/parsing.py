"""Strict string parsing. Each parser returns null for input that is invalid for its type.

A plain cast is too lenient for data used in lending decisions: it trims whitespace, accepts ``300d`` as a
number and ``2024`` as a timestamp, and interprets timestamps without a zone in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditloom.functions.numeric import infinity_to_nan
from creditloom.functions.temporal import MICROS_PER_MINUTE
from creditloom.schema import BIGINT, DOUBLE, TEXT, TIMESTAMP

# CSV field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:mm")


def without_null_words(text: Column) -> Column:
    """Replace any value in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_bigint(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.nanvl(infinity_to_nan(text.try_cast("double")), F.lit(None)),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC if no zone is given.

    Timestamps may have up to six fractional digits and a ``Z`` suffix or UTC offset.
    """
    length = F.length(text)
    offset_sign = F.substring(text, -_OFFSET_LENGTH, 1)
    has_offset = (length > _DATE_LENGTH) & offset_sign.isin("+", "-")
    normalized_text = (
        F.when(text.endswith("Z"), text)
        .when(length == _DATE_LENGTH, F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(
            F.concat(
                F.when(has_offset, F.left(text, length - _OFFSET_LENGTH)).otherwise(
                    text
                ),
                F.lit("Z"),
            )
        )
    )
    abs_offset_minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    offset_minutes = (
        F.when(~has_offset, 0)
        .when(offset_sign == "+", abs_offset_minutes)
        .otherwise(-abs_offset_minutes)
    )
    local_micros = F.unix_micros(normalized_text.try_cast(TIMESTAMP))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.timestamp_micros(local_micros - offset_minutes * MICROS_PER_MINUTE),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``: string, bigint, double or timestamp."""
    if data_type == TEXT:
        return text
    return {BIGINT: parse_bigint, DOUBLE: parse_double, TIMESTAMP: parse_timestamp}[
        data_type
    ](text)
