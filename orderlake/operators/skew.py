"""Data skew handling: detect hot keys and salt them across multiple tasks.

Hot keys are detected from a sample, which only affects partitioning: every row is processed, and
results are the same regardless of which keys are classified as hot.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import ColumnNames, key_hash, named, names
from orderlake.session import shuffle_partitions

SALT = "_salt"

_SAMPLE_FRACTION = 0.01

# A key or salt bucket with fewer sampled rows than this is too small to cause a straggler task.
_MIN_SAMPLED_ROWS = 10

# Maximum size of a salt bucket, as a fraction of the average shuffle partition.
_SALT_BUCKET_FRACTION = 1 / 8

# Types hashed into the salt. Computed doubles are excluded: their last digits can differ on retry.
_EXACT_TYPES = ("string", "bigint", "int", "date", "timestamp", "timestamp_ntz")


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. `pieces` maps each key's hash (`digest`) to its number of salt buckets."""

    digest: Column
    pieces: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, key: ColumnNames) -> "HotKeys":
        """Find keys with over half an average partition's rows. Scans the key columns once."""
        digest = key_hash(rows.schema, key)
        sample = rows.select(*names(key)).sample(_SAMPLE_FRACTION, seed=0)
        counts = sample.select(digest.alias("digest")).rollup("digest").count()
        frequent_keys = counts.where(F.col("count") >= _MIN_SAMPLED_ROWS).orderBy(
            F.desc("count")
        )
        num_partitions = shuffle_partitions(rows.sparkSession)
        # The rollup total sorts first, and fewer than 2 * num_partitions keys can exceed half an
        # average partition.
        sampled_counts = dict(frequent_keys.take(1 + 2 * num_partitions))
        rows_per_partition = sampled_counts.pop(None, 0) / num_partitions
        rows_per_bucket = max(
            rows_per_partition * _SALT_BUCKET_FRACTION, _MIN_SAMPLED_ROWS
        )
        bucket_counts = {
            key_digest: 1 << (math.ceil(count / rows_per_bucket) - 1).bit_length()
            for key_digest, count in sampled_counts.items()
            if count > rows_per_partition / 2
        }
        return cls(digest, bucket_counts)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return self.digest.isin(list(self.pieces))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a `SALT` column that splits hot keys into buckets and is 0 for all other keys."""
        salt = deterministic_salt(rows, self._piece_count())
        return rows.withColumn(SALT, F.when(self.is_hot(), salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per `SALT` value that `spread` can assign to its key."""
        return rows.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        """Return the number of salt buckets for each row's key.

        Counts are powers of two, so few set lookups are needed however many keys are hot.
        """
        count_expr = F.lit(1)
        for num_buckets in sorted(set(self.pieces.values())):
            digests = [
                digest
                for digest, key_buckets in self.pieces.items()
                if key_buckets == num_buckets
            ]
            count_expr = F.when(self.digest.isin(digests), num_buckets).otherwise(
                count_expr
            )
        return count_expr


def deterministic_salt(rows: DataFrame, count: Column | int) -> Column:
    """Assign each row to one of `count` salt buckets by hashing its values and input partition ID.

    Unlike a random salt, the hash stays the same when a failed task is retried.
    """
    hash_cols = [named(name) for name, dtype in rows.dtypes if dtype in _EXACT_TYPES]
    return F.pmod(F.hash(F.spark_partition_id(), *hash_cols), count)
