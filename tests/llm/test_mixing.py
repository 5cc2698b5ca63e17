"""Test source mixing by Poisson replication: sampling, source proportions and output order."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import mix_sources, poisson_quantile
from tests.build import make_df
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which two thirds of the rows are short `web` documents."""
    bucket = F.col("id") % 6
    return spark.range(30_000, numPartitions=3).select(
        F.col("id").alias("doc_id"),
        F.when(bucket < 4, "web").when(bucket == 4, "books").alias("source"),
        F.when(bucket < 4, 10).when(bucket == 4, 40).alias("tokens"),
    )


def test_poisson_quantile_matches_reference_for_extreme_rates(spark):
    def compute_quantile(uniform, rate):
        count, cdf = -1, 0.0
        while cdf <= uniform:
            count += 1
            cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        return count

    cases = [
        (u, rate)
        for u in (1e-9, 0.1, 0.5, 0.9, 0.999999)
        for rate in (1e-4, 1.0, 7.5, 3e3)
    ]
    df = make_df(spark, [*cases, (0.999, 0.0)], "uniform double, rate double")
    actual = df.select(poisson_quantile(F.col("uniform"), F.col("rate"))).collect()
    assert [count for (count,) in actual] == [
        *(compute_quantile(*case) for case in cases),
        0,
    ]


def test_mix_matches_target_proportions_with_poisson_counts_in_random_order(docs):
    mixed_pdf = mix_sources(
        docs, {"web": 1, "books": 2}, other_weight=1, epochs=2
    ).toPandas()
    proportions = mixed_pdf.source.fillna("none").value_counts() / 60_000
    assert proportions.to_dict() == pytest.approx(
        {"web": 0.25, "books": 0.5, "none": 0.25}, abs=0.01
    )

    book_copies = mixed_pdf[mixed_pdf.source == "books"].groupby("doc_id")["copy"]
    assert (book_copies.max() + 1 == book_copies.nunique()).all()
    assert book_copies.size().var() == pytest.approx(6, rel=0.1)
    assert abs(np.corrcoef(mixed_pdf.doc_id[1:], mixed_pdf.doc_id[:-1])[0, 1]) < 0.02


def test_mix_weights_by_token_count_and_drops_unlisted_sources(docs):
    mixed_df = mix_sources(
        docs, {"web": 3, "books": 1, "absent": 9}, size=F.col("tokens")
    )
    tokens_by_source = dict(mixed_df.groupBy("source").sum("tokens").collect())
    assert tokens_by_source == pytest.approx(
        {"web": 303_750, "books": 101_250}, rel=0.05
    )


def test_sampling_depends_on_seed_not_partitioning(docs):
    def mix(df, seed):
        return rows(mix_sources(df, {None: 1}, epochs=0.05, seed=seed))

    assert mix(docs, 1) == mix(docs.repartition(5), 1) != mix(docs, 2)


def test_edge_case_rows_are_upsampled_without_python_udfs(spark, capsys):
    texts = dict(enumerate(EDGE_CASE_TEXTS[:4])) | {None: "no id"}
    mixed_df = mix_sources(
        with_clashing_columns(documents(spark, texts)), {"web": 1}, epochs=300
    )
    result = collect_sorted_by_id(mixed_df)
    for text in texts.values():
        copies = sorted(row["copy"] for row in result if row["text"] == text)
        assert copies == list(range(len(copies))) and 220 < len(copies) < 380
    assert_clashing_columns_preserved(result)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(spark, docs):
    assert mix_sources(documents(spark, []), {"web": 1}).isEmpty()
    assert mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
