"""Segment customers by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.columns import record
from orderlake.functions.dates import date_literal
from orderlake.functions.numbers import spread
from orderlake.operators.marts import sales
from orderlake.schemas import DOUBLE, STRING, LONG, make_fields
from orderlake.sources.literals import create_literal_df
from orderlake.sources.parquet import create_table, read_table

RFM_FEATURES = ("recency_days", "sale_orders", "revenue")

_SCALING_SCHEMA = StructType(make_fields(figure=STRING, mean=DOUBLE, deviation=DOUBLE))
_CENTROID_SCHEMA = StructType(
    make_fields(segment=LONG, **dict.fromkeys(RFM_FEATURES, DOUBLE))
)


def compute_rfm_features(orders: DataFrame, as_of_date: date | str) -> DataFrame:
    """Compute each customer's `RFM_FEATURES` from positive sales on or before `as_of_date`."""
    cutoff = date_literal(as_of_date)
    return (
        sales(orders)
        .where((F.col("revenue") > 0) & (F.col("order_date") <= cutoff))
        .groupBy("customer_id")
        .agg(
            F.datediff(cutoff, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("sale_orders"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


@dataclass(frozen=True)
class Segments:
    """K-means centroids over the log-transformed, standardised `RFM_FEATURES`.

    `scaling` holds the mean and standard deviation of each log-transformed feature.
    """

    scaling: dict[str, tuple[float, float]]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, count: int = 5, seed: int = 1) -> "Segments":
        """Fit up to `count` segments. Materialise `rfm_df` first, as it is read several times."""
        log_features = [F.log1p(feature) for feature in RFM_FEATURES]
        stats = (
            F.struct(F.zeroifnull(F.avg(col)), F.zeroifnull(spread(col)))
            for col in log_features
        )
        scaling = dict(zip(RFM_FEATURES, map(tuple, rfm_df.agg(*stats).first())))
        if not any(stddev for _, stddev in scaling.values()):
            return cls(scaling, [[0.0] * len(RFM_FEATURES)])
        training = rfm_df.select(
            array_to_vector(F.array(*_scaled_features(scaling))).alias("features")
        )
        model = KMeans(k=count, seed=seed, maxIter=100, tol=0.005).fit(training)
        return cls(
            scaling, sorted(centroid.tolist() for centroid in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        scaling = read_table(spark, f"{path}/scaling", _SCALING_SCHEMA).collect()
        centroids = read_table(spark, f"{path}/centres", _CENTROID_SCHEMA).collect()
        return cls(
            {row.figure: (row.mean, row.deviation) for row in scaling},
            [list(row[1:]) for row in sorted(centroids)],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        scaling = [(feature, *stats) for feature, stats in self.scaling.items()]
        centroids = [
            (segment, *centroid) for segment, centroid in enumerate(self.centres)
        ]
        create_table(
            create_literal_df(spark, scaling, _SCALING_SCHEMA), f"{path}/scaling"
        )
        create_table(
            create_literal_df(spark, centroids, _CENTROID_SCHEMA), f"{path}/centres"
        )

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid. Segment 0 has the most recent buyers."""
        scaled_cols = {
            f"_{feature}": col
            for feature, col in zip(RFM_FEATURES, _scaled_features(self.scaling))
        }
        candidates = [
            record(
                distance=sum(
                    (F.col(name) - coord) ** 2
                    for name, coord in zip(scaled_cols, centroid)
                ),
                segment=F.lit(segment),
            )
            for segment, centroid in enumerate(self.centres)
        ]
        nearest = F.array_min(F.array(*candidates))["segment"]
        return rfm_df.withColumns(scaled_cols).select(
            *rfm_df.columns, nearest.alias("segment")
        )


def _scaled_features(scaling: dict[str, tuple[float, float]]) -> list[Column]:
    """Return z-scores of the log-transformed features, or 0 for a feature with zero variance."""
    stats = ((feature, *scaling[feature]) for feature in RFM_FEATURES)
    return [
        (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in stats
    ]
