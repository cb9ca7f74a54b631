"""Pack input columns into a struct to avoid name collisions with an operator's temporary columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row_struct(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and add ``temp_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in temp_cols.items())
    )


def unpack_row_struct(
    packed_df: DataFrame, new_cols: Mapping[str, Column]
) -> DataFrame:
    """Unpack the ``row`` struct and append ``new_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_cols),
        *(col.alias(name) for name, col in new_cols.items())
    )
