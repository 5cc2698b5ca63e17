"""Builders for small test tables. All orders and customers are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.schemas import BRONZE_ORDERS, ORDER_FEED, SILVER_ORDERS

HEADER = ",".join(ORDER_FEED.names)
RUN_TIME = datetime(2025, 6, 1, 2)


def may_date(day: int) -> date:
    return date(2025, 5, day)


def make_order(seq: int, order_id: str | None, day: int = 1, **overrides) -> dict:
    """Build a valid, completed order placed and ingested on the given day of May."""
    row = {
        "seq": seq,
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "order_amount": 10.0,
        "order_status": "COMPLETED",
        "order_date": datetime(2025, 5, day, 9),
        "region": "NORTH",
        "_source_system": "shop",
        "_ingestion_timestamp": datetime(2025, 5, day, 23),
        "_ingestion_date": may_date(day),
        "_source_file": f"shop_{day}.csv",
        "_dq_amount_valid": True,
        "_silver_processed_at": RUN_TIME,
    }
    return row | overrides


def line(order_id: str, amount: str = "10") -> str:
    """Return a landing file CSV line for a completed order placed on 1 May."""
    return f"{order_id},C1,P1,{amount},COMPLETED,2025-05-01 09:00:00,NORTH"


def make_arrow_table(records: list[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: list[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_bronze_df(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, list(orders), BRONZE_ORDERS)


def make_silver_df(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, list(orders), SILVER_ORDERS)


def write_table(
    output_dir: Path, name: str, records: list[dict | tuple], schema: StructType
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    path = str(output_dir / f"{name}.parquet")
    pq.write_table(make_arrow_table(records, schema), path, row_group_size=100)
    return path


def write_csv(output_dir: Path, name: str, *lines: str) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return output_dir / name


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark gives every file it writes a unique name."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
