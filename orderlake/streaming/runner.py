"""Helpers for reading tables as streams and running streaming queries on all available data.

The jobs in this package return a configured `DataStreamWriter`. Pass it to `run_available_now` for
a scheduled run, or call its `start()` to run it continuously.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
# No job uses a watermark, so results do not depend on this size or on file order.
MAX_BATCH_BYTES = 64 * 1024**3


def build_file_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Build a reader for new files, oldest first, lifting Spark's default one-week age limit."""
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files under `path` as a streaming DataFrame."""
    return build_file_reader(spark, batch_bytes).schema(schema).parquet(path)


def build_foreach_batch_writer(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Build a writer that calls `write_batch(batch_df, query_id, batch_id)` for each micro-batch.

    The query ID is stable across restarts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sc = batch_df.sparkSession.sparkContext
        write_batch(batch_df, sc.getLocalProperty("sql.streaming.queryId"), batch_id)

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def make_load_id(query_id: str, batch_id: int) -> str:
    """Return an ID that is unique to a micro-batch and stable across retries."""
    return f"{query_id}-{batch_id}"


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently on all available data, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
