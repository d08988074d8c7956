import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import collocations, phrase_counts
from foldwise.llm.collocations import mine_collocations
from foldwise.runtime import create_small_dataframe
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
)


def reference_collocations(rows, min_count, max_words, top_k):
    counts_by_lang = {}
    for _, text, lang, *_ in rows:
        lang_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts.update(
                tuple(words[i : i + n])
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
    for lang, counts in counts_by_lang.items():
        n_words, scored = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        frequent = [
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        ]
        subphrases = (
            (ngram[start:end], ngram)
            for ngram in frequent
            for end in range(len(ngram) + 1)
            for start in range(end)
        )
        subsumed = {
            part
            for part, words in subphrases
            if part != words and 100 * counts[words] >= 50 * counts[part]
        }
        for words in set(frequent) - subsumed:
            split_counts = [
                (counts[words[:split]], counts[words[split:]])
                for split in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * counts[words] ** 2 // (x * y), i, x, y)
                for i, (x, y) in enumerate(split_counts)
            )
            scored.append((" ".join(words), counts[words], left, right, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def make_text_with_phrases(seed, n_words):
    """Generate synthetic text with a few fixed phrases, common and rare words, and every type of separator."""
    rng = random.Random(seed)
    words = [
        "New York City",
        "new york",
        "la la la",
        "ÉTÉ chaud",
        "\U0001f600 ￿",
        *(f"w{i}" for i in range(25)),
    ]
    separators = [*" " * 30, "\t", "  ", "\xa0", *".,;:!?\n\v\f\r"]
    sampled_words = rng.choices(
        words, [1 / (i + 4) for i in range(len(words))], k=n_words
    )
    return "".join(word + rng.choice(separators) for word in sampled_words)


@pytest.mark.parametrize(
    ("limits", "options"),
    [((4, 3, 60), {}), ((3, 4, 2000), {"n_shards": 2, "table_cells": 200})],
)
def test_collocations_match_reference_despite_hash_collisions(spark, limits, options):
    rows = [
        (
            seed,
            make_text_with_phrases(seed, 60),
            ["en", "en", "und", None, "fr"][seed % 5],
            "web",
        )
        for seed in range(70)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *make_document_rows(["only here once and again. " * 4], lang="de"),
    ]
    result_df = mine_collocations(
        make_corpus(spark, rows).repartition(2), *limits, **options
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_collocations(rows, *limits)
    )


def test_phrase_is_counted_for_one_cycle_once_both_subphrases_are_frequent():
    cycle = phrase_counts._PhraseCountCycle(
        min_count=2, max_words=3, n_shards=3, table_cells=2**20, n_buckets=1
    )
    frequent_since = np.full(2**20, 255, np.uint8)
    hashes, _ = phrase_counts._hash_phrases(
        pa.array([b"a", b"b", b"c", b"a b", b"b c"])
    )
    frequent_since[cycle._cells(phrase_counts._hash_with_lang("en", hashes))] = (
        1,
        1,
        2,
        2,
        4,
    )
    block = phrase_counts._dictionary_encode_words(pa.array([b"A b c d"]))
    scans_by_phrase = {}
    for scan_no in range(9):
        for phrases, *_ in cycle._active(frequent_since, scan_no, "en", *block):
            for phrase in phrases.to_pylist():
                scans_by_phrase.setdefault(phrase.decode(), []).append(scan_no)
    assert scans_by_phrase == dict.fromkeys("abcd", [0, 1, 2]) | {
        "a b": [1, 2, 3],
        "b c": [2, 3, 4],
        "a b c": [4, 5, 6],
    }


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15
    rows = [("en", 1, "x", count), ("en", 1, "y", count + 1), ("en", 2, "x y", count)]
    counts_df = create_small_dataframe(
        spark, rows, "lang string, length int, phrase string, count long"
    )
    assert collocations._score_phrases(counts_df, 50).collect() == [
        ("en", "x y", count, count, count + 1, 999_999)
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert mine_collocations(make_corpus(spark, []), n_shards=1).count() == 0
    for settings in ({"max_words": 1}, {"n_shards": 100}):
        with pytest.raises(ValueError):
            mine_collocations(make_corpus(spark, []), **settings)
