"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.components import connected_components
from orderlake.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.build import make_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted_by_id,
    documents,
    prose,
    with_clashing_columns,
)

UINT64_MASK = 2**64 - 1


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int):
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) & UINT64_MASK
        ).bit_count() <= max_distance:
            yield left, right


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(width):
    texts = [*EDGE_CASE_TEXTS[1:], *(prose(n, words=n) for n in range(12))]
    actual = compute_fingerprints(pa.array(texts), width).view(np.uint64).tolist()
    assert actual == [brute_force.fingerprint(text, width) for text in texts]


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_edges_preserve_connectivity_for_any_bit_flips_and_bucket_size(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, UINT64_MASK, 1 << 63}
    for centre in [0, *(rng.getrandbits(64) for _ in range(150))]:
        for _ in range(3 if centre else 150):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, [(value,) for value in signed], "fingerprint long")

    actual = rows(find_fingerprint_edges(fingerprints_df, distance, block_rows=4))
    expected = find_near_duplicate_pairs(dict(zip(signed, signed)), distance)
    assert brute_force.find_connected_components(
        signed, actual
    ) == brute_force.find_connected_components(signed, expected)


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    chain = list(zip(nodes[:120], nodes[1:120]))
    star = [(node, max(nodes[200:])) for node in nodes[200:]]
    edges = random.Random(2).sample(
        [*chain, *star, *chain[:5]], len(chain) + len(star) + 5
    )
    edges_df = make_df(spark, edges, "node long, parent long").repartition(4)

    expected = brute_force.find_connected_components(nodes, edges)
    actual = rows(connected_components(edges_df, links_per_task=120))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_connected_components_does_not_broadcast_edges(spark, broadcast_keys):
    nodes = random.Random(3).sample(range(40), 40)
    edges_df = make_df(
        spark, list(zip(nodes, nodes[1:])), "node long, parent long"
    ).repartition(4)
    assert broadcast_keys(connected_components(edges_df, links_per_task=20)) == []


def test_near_duplicate_groups_match_brute_force(spark):
    edited_texts = [prose(n % 5, words=400) + " edit" * (n // 5) for n in range(30)]
    texts = [*EDGE_CASE_TEXTS, *edited_texts, *[prose(99)] * 20, "TWO words"]
    fingerprints = dict(enumerate(map(brute_force.fingerprint, texts)))
    expected = brute_force.find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )

    actual = rows(find_near_duplicate_groups(documents(spark, texts)))
    assert [(n, value & UINT64_MASK, root) for n, value, root in actual] == [
        (n, fingerprints[n], expected[n]) for n in fingerprints
    ]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    docs = documents(spark, {None: prose(1), 7: prose(1), 8: prose(1), 9: None})
    docs = docs.union(
        documents(spark, {7: prose(1), None: prose(2), 8: prose(3), 10: ""})
    )
    result = collect_sorted_by_id(drop_near_duplicates(with_clashing_columns(docs)))
    expected = [(7, prose(1)), (8, prose(3)), (9, None), (None, prose(2))]
    assert [(row["doc_id"], row["text"]) for row in result] == expected
    assert_clashing_columns_preserved(result)


def test_deduplication_shuffles_full_rows_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(documents(spark, ["a", "b"])).explain()
    plan_above_scan = capsys.readouterr().out.partition("LocalTableScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_near_duplicate_grouping_broadcasts_only_skewed_buckets(spark, broadcast_keys):
    docs = documents(
        spark, [prose(n % 5, words=400) + " edit" * (n // 5) for n in range(30)]
    )
    assert broadcast_keys(find_near_duplicate_groups(docs)) == ["bucket"]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
