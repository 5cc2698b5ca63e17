"""Helpers that avoid name collisions between an operator's working columns and its input."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def wrap_rows(table: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in the `ROW` struct and add `working_cols` alongside it."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return table.select(F.struct("*").alias(ROW), *aliased_cols)


def unwrap_rows(
    wrapped_df: DataFrame, *keep_cols: str, **computed_cols: Column
) -> DataFrame:
    """Reverse `wrap_rows`, keeping working columns in `keep_cols` and adding `computed_cols`."""
    result_cols = {name: F.col(name) for name in keep_cols} | computed_cols
    row_cols = [
        result_cols.pop(name.lower(), F.col(ROW)[name]).alias(name)
        for name in wrapped_df.schema[ROW].dataType.names
    ]
    return wrapped_df.select(
        *row_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def expand_struct(table: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns. The struct is computed once."""
    temp_name = f"result_{uuid.uuid4().hex}"
    with_struct = table.withColumn(temp_name, struct_col)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)
