"""Parse scoring requests with JSON bodies of the form ``{"features": {"recency": 10, ...}}``.

An invalid request produces a row with an ``error`` instead of failing the job or stream.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import infinity_to_nan
from creditloom.functions.parsing import parse_double
from creditloom.operators.columns import prevent_filter_pushdown

BAD_BODY = "bad_body"
BAD_VALUE = "bad_value"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    # Lift the parser's size limits, since fields that no model uses may contain arbitrary data.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"
_STRING_LIKE_AN_OBJECT = r'"(?=\{|\\u007[bB])'
_NULL_VALUE = r"(?<=[:\s])null"


def _with_parsed_json(
    df: DataFrame, output_col: str, json_text: Column, data_type: str
) -> DataFrame:
    """Parse ``json_text`` into ``output_col``, yielding null unless it is one strict JSON object of ``data_type``.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is wrapped in an
    array, followed by a sentinel object with an unguessable key. The parser only finds the sentinel as the
    second element if nothing trails the value.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed_df = df.withColumn(
        output_col,
        F.from_json(
            wrapped_json,
            f"{_SENTINEL} array<{data_type}>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    objects = F.col(output_col)[_SENTINEL]
    is_valid = (
        F.col(output_col)["fault"].isNull() & F.get(objects, 1)[_SENTINEL].isNotNull()
    )
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(objects, 0)))


def _with_features(
    df: DataFrame, output_col: str, body: Column, data_type: str
) -> DataFrame:
    """Extract the last ``features`` field of ``body`` into ``output_col``, ignoring other fields.

    Every occurrence of ``features`` must match ``data_type``.
    """
    parsed_df = _with_parsed_json(
        df, output_col, body, f"struct<features {data_type}, {_SENTINEL} string>"
    )
    return parsed_df.withColumn(output_col, F.col(output_col)["features"])


def _features_struct_ddl(features: Sequence[str], data_type: str) -> str:
    return f"struct<{', '.join(f'`{name}` {data_type}' for name in features)}>"


def _with_fast_path_parse(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``_plain`` in a single parse for the common case where all features are unquoted numbers or absent.

    The result is a struct of feature ``values`` (NaN if invalid) and ``absent`` flags.
    """
    null_free_body = F.when(~F.col("body").contains("null"), F.col("body"))
    parsed_df = _with_features(
        requests_df, "_plain", null_free_body, _features_struct_ddl(features, "double")
    )
    feature_values = [F.col("_plain")[name] for name in features]
    parse_result = F.struct(
        F.array(
            *(
                F.coalesce(infinity_to_nan(value), F.lit(0.0))
                for value in feature_values
            )
        ).alias("values"),
        F.array(*map(F.isnull, feature_values)).alias("absent"),
    )
    return parsed_df.withColumn(
        "_plain", F.when(F.col("_plain").isNotNull(), parse_result)
    )


def _with_fallback_parse(
    requests_df: DataFrame, body: Column, features: Sequence[str]
) -> DataFrame:
    """Add ``_careful`` by extracting features as strings and parsing them; null if there is no features object.

    The parser cannot distinguish null from absent, so bodies with nulls are reparsed with ``true`` in their place.
    """
    string_schema = _features_struct_ddl(features, "string")
    parsed_df = _with_features(requests_df, "_direct", body, string_schema)

    # With duplicate features keys, only the last value must be an object. Objects and strings are both
    # returned as text here, so prefix strings that start with "{" with a space to tell them apart.
    unparsed_body = F.regexp_replace(
        F.when(F.col("_direct").isNull(), body), _STRING_LIKE_AN_OBJECT, '" '
    )
    parsed_df = _with_features(parsed_df, "_last", unparsed_body, "string")
    deduplicated_body = F.when(
        F.col("_last").startswith("{"),
        F.concat(F.lit('{"features":'), "_last", F.lit("}")),
    )
    parsed_df = _with_features(parsed_df, "_alone", deduplicated_body, string_schema)

    parseable_body = F.when(F.col("_direct").isNotNull(), body).otherwise(
        deduplicated_body
    )
    null_free_body = F.when(
        parseable_body.contains("null"),
        F.regexp_replace(parseable_body, _NULL_VALUE, "true"),
    )
    parsed_df = _with_features(parsed_df, "_named", null_free_body, string_schema)
    raw_values = F.coalesce("_direct", "_alone")
    present_fields = F.coalesce("_named", "_direct", "_alone")
    fields = F.array(
        *(
            F.struct(
                raw_values[name].alias("text"),
                present_fields[name].isNull().alias("absent"),
            )
            for name in features
        )
    )

    def parse_value(field: Column) -> Column:
        number = F.coalesce(parse_double(field.text), F.lit(math.nan))
        return F.when(field.absent, 0.0).when(field.text.isNotNull(), number)

    parse_result = F.struct(
        F.transform("_members", parse_value).alias("values"),
        F.col("_members.absent").alias("absent"),
    )
    return parsed_df.withColumn(
        "_members", F.when(raw_values.isNotNull(), fields)
    ).withColumn("_careful", F.when(F.col("_members").isNotNull(), parse_result))


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add one double column per feature, ``absent`` (a flag per feature) and ``error``.

    Valid values are finite numbers (quoted or unquoted) or null. Absent features default to 0. Duplicate
    keys resolve to the last value, and other fields are ignored. If ``error`` is set, all values are null.
    """
    unparsed_body = F.when(F.col("_plain").isNull(), F.col("body"))
    parsed_df = _with_fallback_parse(
        _with_fast_path_parse(requests_df, features), unparsed_body, features
    )
    parse_result = F.coalesce("_plain", "_careful")
    error = F.when(parse_result.isNull(), BAD_BODY).when(
        F.array_contains(parse_result["values"], math.nan), BAD_VALUE
    )
    valid_result = F.when(F.col("error").isNull(), parse_result)
    validated_df = parsed_df.withColumn(
        "error", prevent_filter_pushdown(error)
    ).withColumns({"_values": valid_result["values"], "absent": valid_result["absent"]})
    feature_columns = (
        F.get("_values", position).alias(name) for position, name in enumerate(features)
    )
    return validated_df.select(
        *requests_df.columns, *feature_columns, "absent", "error"
    )


def request_values(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``parse_requests`` to one row per request and feature, for auditing model inputs."""
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            F.get("absent", i).alias("is_absent"),
        )
        for i, name in enumerate(features)
    )
    return parse_requests(requests_df, features).select(
        "request_id", F.inline(F.array(*feature_structs)), "error"
    )
