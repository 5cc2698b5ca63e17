"""Pairwise comparison of bucket members in tiles whose size is bounded regardless of skew.

Large buckets are split into blocks, and each tile pairs two blocks. Every member pair belongs to
exactly one tile. Pairs are never materialised as rows: each tile is compared in memory by one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.operators.joins import lookup_join
from orderlake.session import shuffle_partitions


def self_pairs(sizes: DataFrame) -> DataFrame:
    """Pair each bucket that has more than one member with itself."""
    multi_member_buckets = sizes.where(F.col("size") > 1)
    return multi_member_buckets.select("bucket", "size", "bucket", "size").toDF(
        "left_bucket", "left_size", "right_bucket", "right_size"
    )


def assign_tiles(
    members: DataFrame, sizes: DataFrame, pairs: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each member for every `tile` it belongs to, with `is_right` marking its side.

    `members` has `bucket` and `id` columns. `sizes` is a materialised table of `bucket` and `size`.
    `pairs` lists the buckets to compare, with those two columns prefixed by `left_` and `right_`.
    """

    def block_count(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / block_rows)

    large_buckets = sizes.where(F.col("size") > block_rows)
    block = F.pmod(F.xxhash64("id"), F.coalesce(block_count("size"), F.lit(1)))
    member_blocks = lookup_join(members, large_buckets, "bucket", "left").withColumn(
        "block", block
    )

    same_bucket = F.col("left_bucket") == F.col("right_bucket")
    left_blocks = F.sequence(F.lit(0), block_count("left_size") - 1)
    right_blocks = F.sequence(
        F.when(same_bucket, F.col("left_block")).otherwise(0),
        block_count("right_size") - 1,
    )
    block_pairs = pairs.withColumn("left_block", F.explode(left_blocks))
    block_pairs = block_pairs.withColumn("right_block", F.explode(right_blocks))
    same_block = same_bucket & (F.col("left_block") == F.col("right_block"))
    left, right = (
        record(bucket=F.col(f"{side}_bucket"), block=F.col(f"{side}_block"))
        for side in ("left", "right")
    )
    tiles = block_pairs.select(
        record(left=left, right=F.when(~same_block, right)).alias("tile")
    )
    sides = tiles.select("tile", F.posexplode(F.array("tile.left", "tile.right")))
    tile_blocks = sides.select("tile", "col.*", (F.col("pos") == 1).alias("is_right"))
    # Spark's size estimates ignore `explode`, so either side can look small enough to broadcast.
    return member_blocks.join(tile_blocks.hint("merge"), ["bucket", "block"])


def collect_tiles(assignments: DataFrame, member: Column) -> DataFrame:
    """Return one row per tile, collecting `member` into `left` and `right` arrays.

    `right` is null when a block is compared with itself.
    """
    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    num_partitions = shuffle_partitions(assignments.sparkSession)
    partitioned = assignments.select(
        "tile", "is_right", member.alias("member")
    ).repartition(num_partitions, "tile")
    left, right = (
        F.collect_list(F.when(F.col("is_right") == side, F.col("member")))
        for side in (False, True)
    )
    tiles = partitioned.groupBy("tile").agg(
        left.alias("left"), F.when(F.isnotnull("tile.right"), right).alias("right")
    )
    return tiles.where(
        (F.size("left") > 0) & (F.isnull("right") | (F.size("right") > 0))
    )
