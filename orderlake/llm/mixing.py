"""Mixing sources to target weights by Poisson replication, in built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import record
from orderlake.llm.rows import wrap_rows, unwrap_rows
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# One task makes at most this many copies of a document.
_COPIES_PER_BLOCK = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    other_weight: float = 0.0,
    size: Column | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat and drop documents so that each `source` has its share, and shuffle them.

    A source's target share is its entry in `weights`, or else `other_weight`, over the sum for all
    sources that occur. Shares are measured in `size`, such as a token count, or else in documents.
    The result is `epochs` times as large as the input, in expectation.

    A document appears a Poisson-distributed number of times, whose mean is the `source_rates` of
    its source. The draw is a hash of `seed` and `doc_id`, so it is the same in every run and
    retry. Added columns: `copy` counts a document's appearances from 0, and `shuffle_key` is a
    hash by which the rows are dealt to partitions and sorted within them.

    The null source is a source like any other, with the key None. A size that is null or below 1
    counts as 1. A row without an id draws by its content. Repeated rows all count, and draw the
    same number. No rows, or no positive weight, give no rows. No source is gathered in one task.
    """
    rates = source_rates(docs, weights, other_weight, size, epochs).select(
        "source", "rate"
    )
    tables = materialize(
        rates.withColumn("first_chance", _lower_bound_probability(F.col("rate")))
    )
    largest = (
        tables.agg(F.max(F.array_max(_poisson_support(F.col("rate"))))).first()[0] or 0
    )

    unnamed = F.when(F.col("doc_id").isNull(), F.struct("*").cast("string"))
    draw = F.xxhash64(F.lit(seed), "doc_id", unnamed)
    rated = lookup_join(
        wrap_rows(docs, source=F.col("source"), draw=draw), tables, "source"
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    counted = rated.withColumn(
        "copies", _invert_poisson_cdf(uniform, F.col("rate"), F.col("first_chance"))
    )

    keyed = _replicate(counted, largest).withColumn(
        "shuffle_key", F.xxhash64("draw", "copy")
    )
    mixed = unwrap_rows(keyed, "copy", "shuffle_key")
    return mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    other_weight: float = 0.0,
    size: Column | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Each source's `size`, `target_share`, and the mean repetition `rate` that reaches it."""
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, epochs)
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    weight = F.when(F.col("source").isNull(), float(weights.get(None, other_weight)))
    for source in weights.keys() - {None}:
        weight = weight.when(F.col("source") == source, float(weights[source]))
    counted = F.lit(1) if size is None else F.greatest(size, F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(counted).cast("double").alias("size"))
    sources = materialize(
        sizes.withColumn("weight", weight.otherwise(float(other_weight)))
    )
    all_size, all_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (all_weight or 1.0)
    rate = share * (epochs * (all_size or 0.0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(uniform: Column, rate: Column) -> Column:
    """The smallest count whose cumulative probability exceeds `uniform`."""
    return _invert_poisson_cdf(uniform, rate, _lower_bound_probability(rate))


def _poisson_lower_bound(rate: Column) -> Column:
    return F.greatest(F.floor(rate - 9 * F.sqrt(rate)), F.lit(0))


def _poisson_support(rate: Column) -> Column:
    """The counts that hold all of the probability that a double can tell from 1."""
    return F.sequence(_poisson_lower_bound(rate), F.ceil(rate + 9 * F.sqrt(rate)) + 12)


def _lower_bound_probability(rate: Column) -> Column:
    """The probability of the first likely count.

    It follows from the ratios of neighbouring probabilities, since exp(-rate) would underflow.
    """
    return F.aggregate(
        _poisson_support(rate),
        record(term=F.lit(1.0), total=F.lit(0.0)),
        lambda so_far, k: record(
            term=so_far["term"] * rate / (k + 1), total=so_far["total"] + so_far["term"]
        ),
        lambda sums: 1 / sums["total"],
    )


def _invert_poisson_cdf(uniform: Column, rate: Column, first_chance: Column) -> Column:
    def advance(so_far: Column, k: Column) -> Column:
        return record(
            chance=so_far["chance"] * rate / (k + 1),
            below=so_far["below"] + so_far["chance"],
            count=F.when(so_far["below"] <= uniform, k).otherwise(so_far["count"]),
        )

    start = record(
        chance=first_chance, below=F.lit(0.0), count=_poisson_lower_bound(rate)
    )
    return F.aggregate(
        _poisson_support(rate), start, advance, lambda walk: walk["count"]
    )


def _replicate(counted: DataFrame, largest: int) -> DataFrame:
    """One row per `copy`. A document with many copies is first dealt out to several tasks."""

    def numbers(first: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.when(first < stop, F.sequence(first, stop - 1, F.lit(step))))

    zero = F.lit(0).cast("long")
    copies = F.col("copies")
    few = counted.withColumn(
        "copy", numbers(zero, F.when(copies <= _COPIES_PER_BLOCK, copies))
    )
    if largest <= _COPIES_PER_BLOCK:
        return few
    starts = numbers(
        zero, F.when(copies > _COPIES_PER_BLOCK, copies), _COPIES_PER_BLOCK
    )
    blocks = counted.withColumn("block", starts)
    tasks = counted.sparkSession.sparkContext.defaultParallelism
    block_end = F.least(F.col("block") + _COPIES_PER_BLOCK, copies)
    many = blocks.repartition(tasks, "draw", "block").withColumn(
        "copy", numbers(F.col("block"), block_end)
    )
    return few.unionByName(many.drop("block"))
