from collections import Counter
from itertools import pairwise

import pytest

from foldwise.llm import substrings
from foldwise.llm.substrings import remove_repeats
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
    split_words,
)


def reference_substring_dedup(rows, min_words):
    def get_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[i : i + min_words])
            for i in range(len(words) - min_words + 1)
        ]

    counts = Counter(
        ngram for _, text in {row[:2] for row in rows} for ngram in get_ngrams(text)
    )
    for doc_id, text, *_ in rows:
        removed = {
            i + j
            for i, ngram in enumerate(get_ngrams(text))
            if counts[ngram] > 1
            for j in range(min_words)
        }
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, len(split_words(text)), len(removed), sorted(removed), kept_words


def assert_matches_reference(spark, rows, min_words, anchor_words):
    results = remove_repeats(
        make_corpus(spark, rows), min_words, anchor_words
    ).collect()
    actual = [
        (
            *row[:3],
            [i for span in row.repeats for i in range(*span)],
            split_words(row.kept_text),
        )
        for row in results
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, min_words))
    assert all(
        first.end < second.start
        for row in results
        for first, second in pairwise(row.repeats)
    )


def test_passages_near_length_threshold_and_edge_cases_match_reference(spark):
    shared = [
        f"{make_random_text(100 + i, 50)} {make_random_text(i % 3, 34 + i % 3)} {make_random_text(200 + i, i)}"
        for i in range(9)
    ]
    texts = [
        *shared,
        make_random_text(5, 90),
        make_random_text(5, 90).replace(" ", "\t "),
        f"{make_random_text(6, 40)} x {make_random_text(6, 40)}",
        "la " * 900,
    ]
    assert_matches_reference(
        spark, [*make_document_rows([*texts, "ho " * 35]), *EDGE_CASE_ROWS], 35, 16
    )


@pytest.mark.parametrize("anchor_words", [1, 4, 12])
def test_finds_repeats_missing_from_pivot(spark, monkeypatch, anchor_words):
    monkeypatch.setattr(substrings, "OCCURRENCES_PER_GROUP", 5)
    assert_matches_reference(
        spark,
        make_document_rows([make_random_text(seed, 50, 2) for seed in range(14)]),
        12,
        anchor_words,
    )


def test_preserves_whitespace_in_kept_text(spark):
    rows = make_document_rows([" head\n\na b c\ttail ", "a  b c"])
    assert dict(
        remove_repeats(make_corpus(spark, rows), 3, 2)
        .select("doc_id", "kept_text")
        .collect()
    ) == {
        0: " head\n\ntail ",
        1: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []
