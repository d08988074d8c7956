import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from foldwise.llm import simhash
from foldwise.llm.components import connected_components
from foldwise.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from foldwise.runtime import materialize, create_small_dataframe
from tests.builders import get_physical_plan
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def signed(value):
    return value - (value >> 63 << 64)


def test_groups_and_deduplicated_rows_match_reference(spark):
    variants = [
        make_random_text(seed % 3, 600) + f" edit{seed}" * (seed % 5)
        for seed in range(60)
    ]
    rows = [
        *make_document_rows(
            [*variants, make_random_text(0, 600).upper(), make_random_text(7, 2)]
        ),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 2
        ],
    )
    assert max(map(len, components.values())) > 2
    member_ids = [
        [row[0] for row, other in zip(rows, fingerprints) if other in components[fp]]
        for fp in fingerprints
    ]
    min_ids = [
        min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for doc_ids in member_ids
    ]

    df = make_corpus(spark, rows)
    expected = [
        (row[0], signed(fp), min_id)
        for row, fp, min_id in zip(rows, fingerprints, min_ids)
    ]
    assert sort_rows(near_duplicate_groups(df).collect()) == sort_rows(expected)
    deduplicated_rows = {
        (*row, *CONFLICTING_COLUMNS)
        for row, min_id in zip(rows, min_ids)
        if row[0] == min_id
    }
    assert sort_rows(drop_near_duplicates(df).collect()) == sort_rows(deduplicated_rows)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(1, 64), (2, 1000), (2, 2), (5, 12)]
)
def test_finds_all_pairs_with_skewed_segments(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    base = rng.getrandbits(64)
    variable_bits = [0, 1, 2, 3, 9, 17, 31, 32, 33, 50, 62, 63]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(7)))
        for _ in range(250)
    }
    df = create_small_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    actual = find_near_duplicate_pairs(df, max_distance, crowd).distinct().collect()
    assert set(map(frozenset, actual)) == {
        frozenset(map(signed, pair)) for pair in expected
    }


def test_connected_components_of_chain_star_and_pair(spark):
    edges = [
        *((node, node + 1) for node in range(60)),
        *((node, 500) for node in range(100, 300)),
        (-1, -2),
        (-2, -1),
    ]
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    actual = {
        node: frozenset(other for other in labels if labels[other] == labels[node])
        for node in labels
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_near_duplicate_search_does_not_broadcast(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        result_df = materialize(df)
        plans.append(get_physical_plan(df))
        return result_df

    monkeypatch.setattr(simhash, "materialize", materialize_spy)
    materialize_spy(
        near_duplicate_groups(
            make_corpus(
                spark,
                make_document_rows(
                    [make_random_text(1, 600) + " edit" * n for n in range(8)]
                ),
            )
        )
    )
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_connected_components_size_estimate_stays_bounded(spark):
    components_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**30
    )
