import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwise.llm.multikey import sorted_ranks
from foldwise.llm.splitters import RangeBuckets
from foldwise.llm.suffix_dedup import remove_earlier_matches
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
)


def reference_suffix_dedup(rows, min_bytes):
    docs = [
        (2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    docs_desc = sorted(docs, reverse=True)
    first_seen = {
        text[i : i + min_bytes]: key
        for key, text in docs_desc
        for i in range(len(text) - min_bytes + 1)
    }
    for (doc_id, *_), (key, text) in zip(rows, docs):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if first_seen[text[i : i + min_bytes]] < key:
                mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), mask.count(b"x"), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def assert_matches_reference(spark, rows, min_bytes, **options):
    result = remove_earlier_matches(
        make_corpus(spark, rows).repartition(3), min_bytes, **options
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_suffix_dedup(rows, min_bytes))


@given(
    st.integers(1, 20).flatmap(
        lambda n: st.lists(
            st.lists(st.sampled_from([0, 97, 255]), min_size=n, max_size=n)
        )
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    strings = [*strings, *strings[::2], *([*string[:-1], 1] for string in strings)]
    ranks = sorted_ranks(
        np.array(strings, np.uint8) if strings else np.zeros((0, 5), np.uint8)
    )
    assert list(ranks) == [sorted(strings).index(string) for string in strings]


def test_multikey_quicksort_handles_multiple_batches():
    strings = np.random.default_rng(0).random((100_000, 50)) < 0.02
    as_bytes = (strings + np.uint8(1)).view("S50")[:, 0]
    assert (
        sorted_ranks(strings.view(np.uint8))
        == np.searchsorted(np.sort(as_bytes), as_bytes)
    ).all()


def test_duplicates_shared_passages_and_edge_cases_match_reference(spark):
    base_text = make_random_text(1, 200)
    long_text = EDGE_CASE_ROWS[5][1]
    texts = [
        base_text,
        base_text,
        base_text[:300] + "é" + base_text[301:],
        f"<{base_text[100:150]}> <{base_text[400:449]}>",
        f"{base_text[:60]}{base_text[500:560]}",
        make_random_text(2, 30) * 2,
        long_text[65_500:65_600] + "|" + long_text[130_000:200_000],
        "é" * 40 + "a",
        "©" + "é" * 25 + "è",
        "\0" * 70,
        "\0" * 51,
        make_random_text(907, 80),
        make_random_text(909, 80),
    ]
    rows = [
        *make_document_rows(texts),
        *EDGE_CASE_ROWS,
        (2, make_random_text(2, 20) + base_text[:70], None, None),
        (1, base_text, "en", "web"),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("length", [3, 20])
def test_handles_identical_suffixes_across_buckets_and_batches(spark, length):
    rng = random.Random(length)
    shared = "one passage that everybody has"
    texts = [
        "".join(rng.choices("ab\xff", k=rng.randrange(20))) + shared + "a" * (i % 30)
        for i in range(60)
    ]
    rows = [(rng.randrange(1000), *row[1:]) for row in make_document_rows(texts)]
    assert_matches_reference(spark, rows, length, bucket_suffixes=64)


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_earlier_matches(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_bytes"):
        remove_earlier_matches(make_corpus(spark, []), min_bytes=0)


@pytest.mark.parametrize("length", [21, 50])
def test_deduplicates_common_phrases_without_shuffling_every_suffix(
    spark, monkeypatch, length
):
    rng = random.Random(length)
    sorted_bytes = []
    original_apply = RangeBuckets.apply
    phrases = [
        "".join(rng.choices("abcdefgh \0", k=length // 3 + n % 4)) for n in range(14)
    ]

    def apply_spy(self, df, *args):
        sorted_bytes.append(df.selectExpr("sum(length(bytes))").first()[0])
        return original_apply(self, df, *args)

    monkeypatch.setattr(RangeBuckets, "apply", apply_spy)
    rows = make_document_rows(["".join(rng.choices(phrases, k=30)) for _ in range(150)])
    assert_matches_reference(spark, rows, length, bucket_suffixes=2000)
    assert sorted_bytes[1] < sorted_bytes[0] / 4
