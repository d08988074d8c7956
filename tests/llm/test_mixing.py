import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from foldwise.llm import hypergeometric, mixing
from foldwise.llm.hypergeometric import multivariate_hypergeometric
from foldwise.llm.mixing import mix_sources, split_quotas
from foldwise.runtime import create_small_dataframe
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

ROWS = [
    (
        doc_id,
        make_random_text(doc_id, 10 + doc_id % 50),
        "en",
        "aaaaabbbÄZ"[doc_id % 10],
    )
    for doc_id in range(400)
]


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def reference_mixing_targets(rows):
    word_counts = count_words_by_source(rows)
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(word_counts, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        rate = (word_counts.total() - sum(capped.values())) / sum(
            weights[name] for name in word_counts.keys() - capped.keys()
        )
        targets = {source: rate * weight for source, weight in weights.items()} | capped
        if not (
            newly_capped := {
                name: 3 * count
                for name, count in word_counts.items()
                if targets[name] > 3 * count
            }
        ):
            return targets
        capped |= newly_capped


def test_word_targets_are_redistributed_and_met_exactly(spark):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        *make_document_rows([" "], source="blank", first=999),
    ]
    docs_df = make_corpus(spark, rows)
    targets = reference_mixing_targets(rows)
    word_counts = count_words_by_source(rows)
    mixture = mix_sources(
        docs_df, (1, 2, 3), whole_documents=False, block_documents=4, shard_blocks=50
    )
    usage = mixture.usage().collect()
    expected = [
        (
            row[0],
            len(split_words(row[1])),
            word_counts[row[3]],
            round(float(targets[row[3]]), 6),
        )
        for row in rows
    ]
    assert sort_rows((*row[:3], round(row.target, 6)) for row in usage) == sort_rows(
        expected
    )
    assert all(row.taken <= 3 * row.size for row in usage)

    sampled = mixture.rows().collect()
    assert count_words_by_source(sampled) == Counter(
        {source: math.floor(target + 0.5) for source, target in targets.items()}
    )
    assert sum(row.taken for row in usage) == count_words_by_source(sampled).total()
    assert {row[4:] for row in sampled} == {tuple(CONFLICTING_COLUMNS)}


def test_shards_contain_whole_shuffled_documents_regardless_of_partitioning(spark):
    docs_df = make_corpus(spark, ROWS)
    weights = {"a": 1, "b": 2, "Z": 1}
    sampled, sampled_repartitioned = (
        mix_sources(df, weights, block_documents=2, shard_blocks=40)
        .rows("shard")
        .collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert sorted(sampled, key=lambda row: row.shard) == sorted(
        sampled_repartitioned, key=lambda row: row.shard
    )
    assert {row[:4] for row in sampled} <= set(ROWS)
    total_words = count_words_by_source(ROWS).total()
    assert count_words_by_source(sampled) == {
        source: approx(total_words * weight / 4, abs=30)
        for source, weight in weights.items()
    }
    copies = Counter(row.doc_id for row in sampled)
    assert [
        {copies[row[0]] for row in ROWS if row[3] == source} for source in weights
    ] == [{0, 1}, {1, 2}, {2, 3}]
    assert (
        len({(row.shard, row.source) for row in sampled})
        == 3 * len({row.shard for row in sampled})
        >= 12
    )
    assert (
        sum(first.source != second.source for first, second in pairwise(sampled))
        > len(sampled) / 2
    )


def test_broadcast_and_sort_merge_joins_return_same_rows(spark, request):
    def run_mixing():
        mixture = mix_sources(
            make_corpus(spark, [*ROWS, *EDGE_CASE_ROWS]),
            (1, 2, 3),
            whole_documents=False,
            block_documents=4,
        )
        mixed_df = mixture.rows("shard")
        return "SortMergeJoin" in get_physical_plan(mixed_df), sort_rows(
            mixed_df.collect()
        )

    uses_sort_merge_join, expected = run_mixing()
    request.getfixturevalue("no_broadcasts")
    assert not uses_sort_merge_join and run_mixing() == (True, expected)


def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark):
    quotas = {0: 7000, 1: 2000, 2: 999, 3: 1}
    draw_ranges = split_quotas(
        create_small_dataframe(spark, quotas.items(), "source_no int, n_draws long"),
        77,
        seed=0,
    ).collect()
    draws = [
        (row.source_no, row.first_draw + offset)
        for row in draw_ranges
        for offset in range(row.n_draws)
    ]
    assert sorted(draws) == [
        (source, draw) for source, quota in quotas.items() for draw in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in draw_ranges for _ in range(row.n_draws))
    assert sorted(shard_sizes) == list(range(77)) and set(shard_sizes.values()) == {
        129,
        130,
    }


@pytest.mark.parametrize("kinds_per_bundle", [2, 3, 256])
def test_samples_follow_multivariate_hypergeometric_distribution(
    spark, monkeypatch, kinds_per_bundle
):
    monkeypatch.setattr(hypergeometric, "KINDS_PER_BUNDLE", kinds_per_bundle)
    counts, n_trials = [5, 0, 3, 2], 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(4).cast("long"), col("id")
    )
    observed = (
        spark.range(n_trials)
        .select(sample_col.alias("taken"))
        .groupBy("taken")
        .count()
        .collect()
    )
    assert len(observed) == 11
    for sample, frequency in observed:
        assert frequency / n_trials == approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(10, 4), abs=0.01
        )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert mix_sources(make_corpus(spark, []), (1, 2, 3)).usage().collect() == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="more than 3 sources"):
        mix_sources(make_corpus(spark, ROWS), (1,))
