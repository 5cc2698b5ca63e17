"""Data quality rules inferred from historical data."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.numbers import is_finite
from orderlake.functions.order_rules import has_trusted_amount
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranks import exact_quantiles, histogram
from orderlake.quality.checks import is_unexpected
from orderlake.schemas import INGESTION_DATE, DOUBLE, STRING, make_fields
from orderlake.sources.parquet import overwrite_table, read_table

# Minimum fraction of historical rows for a code to be allowed. Caps each column at 100 codes.
_MIN_CODE_SHARE = Fraction(1, 100)
_MIN_AMOUNTS = 30
_RANGE_QUANTILES = {"low": Fraction(1, 100), "high": Fraction(99, 100)}

_CODE_COUNTERS = {
    "order_status": "unusual_status_rows",
    "region": "unusual_region_rows",
}
_CODES_SCHEMA = StructType(make_fields(column_name=STRING, value=STRING))
_RANGES_SCHEMA = StructType(make_fields(product_id=STRING, low=DOUBLE, high=DOUBLE))


@dataclass(frozen=True)
class LearnedRules:
    """Allowed `codes` per column and expected amount `ranges` per product."""

    codes: DataFrame
    ranges: DataFrame

    @classmethod
    def learn(cls, silver_df: DataFrame) -> "LearnedRules":
        codes_df = (
            silver_df.unpivot([], list(_CODE_COUNTERS), "column_name", "value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .count()
            .where(F.col("count") >= math.ceil(silver_df.count() * _MIN_CODE_SHARE))
        )
        amounts_df = silver_df.where(
            F.col("product_id").isNotNull() & has_trusted_amount()
        )
        histogram_df = histogram(amounts_df, "product_id", "order_amount")
        quantiles_df = exact_quantiles(
            histogram_df, "product_id", "order_amount", _RANGE_QUANTILES
        )
        ranges_df = quantiles_df.where(F.col("group_size") >= _MIN_AMOUNTS)
        return cls(
            codes_df.select(*_CODES_SCHEMA.names),
            ranges_df.select(*_RANGES_SCHEMA.names),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearnedRules":
        return cls(
            read_table(spark, f"{path}/codes", _CODES_SCHEMA),
            read_table(spark, f"{path}/ranges", _RANGES_SCHEMA),
        )

    def save(self, path: str) -> None:
        overwrite_table(self.codes, f"{path}/codes")
        overwrite_table(self.ranges, f"{path}/ranges")

    def test(self, clean_df: DataFrame) -> DataFrame:
        """Count cleaned rows with unexpected codes or out-of-range amounts per ingestion date."""
        codes_by_column_df = self.codes.groupBy("column_name").agg(
            F.collect_list("value")
        )
        allowed = dict(codes_by_column_df.collect())
        amount = F.col("order_amount")
        is_testable = is_finite(amount) & F.col("low").isNotNull()
        orders_df = clean_df.select(
            INGESTION_DATE, "product_id", amount, *_CODE_COUNTERS
        )
        return (
            lookup_join(orders_df, self.ranges, "product_id", "left")
            .groupBy(INGESTION_DATE)
            .agg(
                F.count("*").alias("row_count"),
                *(
                    F.count_if(
                        is_unexpected(F.col(column), allowed.get(column, []))
                    ).alias(count_col)
                    for column, count_col in _CODE_COUNTERS.items()
                ),
                F.count_if(is_testable).alias("tested_amount_rows"),
                F.count_if(is_testable & (amount < F.col("low"))).alias(
                    "low_amount_rows"
                ),
                F.count_if(is_testable & (amount > F.col("high"))).alias(
                    "high_amount_rows"
                ),
            )
        )
