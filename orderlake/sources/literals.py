"""Small DataFrames embedded in the query plan as literals, so they need no Python worker."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from `rows`."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    parsed = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    empty_rows = F.inline(F.array().cast(ArrayType(schema)))
    return spark.range(1, numPartitions=1).select(empty_rows).limit(0)
