import json
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foldwise.llm import token_links
from foldwise.llm.alignment import align_tokenizers
from foldwise.llm.perfect_hash import PerfectHash
from foldwise.llm.queries import ALIGNED_FILES, tokenizer_path
from foldwise.llm.token_links import TokenizerPair
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
)

# Synthetic fragments that trigger tokenizer edge cases.
FRAGMENTS = [
    *" \n\t\r.,'-_1é×İ\0\x1f\x85\xa0́ 　中😀",
    "  ",
    "\n\n",
    "'s",
    "ll",
    "The",
    "word",
    "...",
    "<s>",
]
FRAGMENTS += ["<|endoftext|>", "<0x41>"]


def tokenizer_paths():
    return [tokenizer_path(name=name) for name in ALIGNED_FILES]


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(tokenizer_paths()[0])
    byte_level.encode_special_tokens = True
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = iter(sorted({*range(256)} - {*alphabet}))
    char_to_byte = {
        chr(code): code if code < 256 else next(unprintable) for code in alphabet
    }
    return (
        byte_level,
        SentencePieceProcessor(model_file=tokenizer_paths()[1]),
        char_to_byte,
        TokenizerPair.load(*tokenizer_paths()),
    )


def align(text):
    """Return the alignment groups and token links for a full text, based on which token covers each byte."""
    byte_level, sp_model, char_to_byte, _ = tokenizers()
    ids_a = byte_level.encode(f" {text}", add_special_tokens=False).ids
    ids_b = sp_model.encode(text or "")
    bytes_a = [
        bytes(map(char_to_byte.get, byte_level.id_to_token(token_id)))
        for token_id in ids_a
    ]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, map(sp_model.id_to_piece, ids_b))
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], []
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    )
    overlaps = list(dict.fromkeys(zip(*byte_to_token)))
    groups = []
    for index_a, index_b in overlaps:
        if not groups or (
            index_a not in groups[-1][0] and index_b not in groups[-1][1]
        ):
            groups.append(({}, {}))
        groups[-1][0][index_a], groups[-1][1][index_b] = ids_a[index_a], ids_b[index_b]
    return groups, [(ids_a[index_a], ids_b[index_b]) for index_a, index_b in overlaps]


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side.values())) for side in group)
        for group in groups
    )


def reference_alignment(rows):
    alignments = [align(text) for _, text, *_ in rows]
    counts = Counter(link for _, links in alignments for link in set(links))
    max_counts = {
        id_a: count
        for (id_a, _), count in sorted(counts.items(), key=lambda item: item[1])
    }
    for (doc_id, *_), (groups, links) in zip(rows, alignments):
        n_a, n_b = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), serialize_groups(groups)


def align_texts(tokenizer_pair, texts):
    chunks, chunk_indices, offsets = tokenizer_pair.align(pa.array(texts, pa.string()))
    parts = chunks["groups"].take(chunk_indices).to_pylist()
    return [
        b"".join(parts[start:end]).decode()[:-1]
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS * 5, "▁"]), max_size=30).map("".join),
        min_size=1,
    )
)
def test_chunked_alignment_matches_full_text_alignment(texts):
    assert align_texts(tokenizers()[-1], texts) == [
        serialize_groups(align(text)[0]) for text in texts
    ]


def test_full_cache_and_unknown_pre_tokenizer_do_not_affect_alignment(monkeypatch):
    pair = tokenizers()[-1]
    texts = [make_random_text(1, 300), "", "It's  so.\n\nÉté", make_random_text(2, 300)]
    monkeypatch.setattr(token_links, "REMEMBERED_BYTES", 2000)
    config = json.loads(pair.byte_level)
    config["pre_tokenizer"] = {
        "type": "Sequence",
        "pretokenizers": [config["pre_tokenizer"]],
    }
    for variant in (pair, pair, replace(pair, byte_level=json.dumps(config))):
        assert align_texts(variant, texts) == [
            serialize_groups(align(text)[0]) for text in texts
        ]


@pytest.mark.parametrize("pairs_per_table", [2**22, 1500])
def test_counts_match_reference_on_edge_cases(spark, pairs_per_table):
    texts = [
        "".join(FRAGMENTS),
        " ".join(FRAGMENTS),
        "a ▁ b",
        "unbelievable tokenization",
        "unbelievably so",
        " ",
    ]
    rows = [*make_document_rows(texts), *EDGE_CASE_ROWS]
    result_df = align_tokenizers(
        make_corpus(spark, rows).repartition(3), *tokenizer_paths(), pairs_per_table
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_alignment(rows))


def test_handles_empty_input_and_null_text(spark):
    assert align_tokenizers(make_corpus(spark, []), *tokenizer_paths()).count() == 0
    assert align_tokenizers(
        make_corpus(spark, make_document_rows([None])), *tokenizer_paths()
    ).collect() == [(0, 0, 0, 0, 0, 0, 0, "")]


@pytest.mark.parametrize("n_keys", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, n_keys) * 2
    index = PerfectHash.of(np.append(keys, keys[:10]))
    assert sorted(index.slots(keys)) == list(range(n_keys))
    for unknown_key in range(1, 40, 2):
        with pytest.raises(KeyError):
            index.slots(np.array([unknown_key]))
