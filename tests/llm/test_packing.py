import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pytest import approx
from tokenizers import Tokenizer

from foldwise.llm import packing, tokens
from foldwise.llm.packing import ID_TYPE, RoundRobinSchedule, assemble_sequences, pack
from foldwise.llm.queries import tokenizer_path
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_document_rows,
    make_random_text,
)

SOURCES = [
    (doc_id, make_random_text(doc_id, 20 + doc_id), "en", "aaabbc"[doc_id % 6])
    for doc_id in range(90)
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\x85\xa0JIaSÉΣß1'.,!<|\u030c\u0307\u0338",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
# Letters that change length or become non-letters when normalised or lowercased.
EDGE_CASE_FRAGMENTS += [*"İẞŉǅ\u0958\ufb1d\u212a\u0f43"]


def get_token_ids(piece):
    return np.frombuffer(piece.ids, ID_TYPE).tolist()


def validate_and_order_pieces(pieces, sequence_length):
    """Assert that the pieces fill the sequences contiguously, and return them sorted by sequence and offset."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert (
            0
            < piece.length
            == len(get_token_ids(piece))
            <= sequence_length - piece.offset
        )
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *SOURCES[:9],
        *EDGE_CASE_ROWS,
        *make_document_rows(["It's <|endoftext|> e ́ ΟΔΟΣ 12'd"], first=50),
    ]
    pieces = validate_and_order_pieces(
        pack(make_corpus(spark, rows), path, end_id=1, sequence_length=100).collect(),
        100,
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id, piece.source, piece.doc_tokens, piece.copy]
        assert piece.start == len(token_ids)
        token_ids += get_token_ids(piece)
    encodings = Tokenizer.from_file(path).encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    expected = [
        (row[0], row[3], len(encoding.ids) + 1, [*encoding.ids, 1])
        for row, encoding in zip(rows, encodings)
    ]
    assert sort_rows((*key[:3], ids) for key, ids in ids_by_doc.items()) == sort_rows(
        expected
    )


@pytest.fixture(scope="module")
def encoder():
    return tokens._Encoder(tokens.Vocabulary.load(tokenizer_path()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=1,
    )
)
@example(["İ,", "TÜRKİYE CUMHURİYETİ, ANKARA", "\u0958."])
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode == encoder._by_word
    assert encoder.encode(pa.array(texts)) == encoder._whole(pa.array(texts))


def test_encoding_is_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    encoder = tokens._Encoder(tokens.Vocabulary.load(tokenizer_path()))
    for text in [
        "",
        f"one {'long' * 20} two",
        "two three four one",
        "five four Three, one",
    ]:
        (ids,) = encoder.encode(pa.array([text])).to_pylist()
        assert (
            list(np.frombuffer(ids, encoder.id_type))
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(encoder.known) == 3


def test_letters_before_punctuation_match_full_text_encoding(encoder):
    texts = pa.array(
        [f"A{chr(code)}, {chr(code)}." for code in range(0x2200) if chr(code).isalpha()]
    )
    assert encoder.encode(texts) == encoder._whole(texts)


@pytest.mark.parametrize("weights", [None, {"a": 1, "b": 3, "c": 3}])
def test_sequences_match_target_source_proportions(spark, monkeypatch, weights):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 1000)
    docs_df = make_corpus(spark, SOURCES)
    pieces = validate_and_order_pieces(
        pack(docs_df, tokenizer_path(), 1, 128, weights).collect(), 128
    )
    assert pieces == validate_and_order_pieces(
        pack(docs_df.repartition(5), tokenizer_path(), 1, 128, weights).collect(), 128
    )

    token_sources = [piece.source for piece in pieces for _ in range(piece.length)]
    targets = Counter(weights or token_sources)
    first_exhausted_at = min(
        len(token_sources) - token_sources[::-1].index(source) for source in targets
    )
    assert first_exhausted_at > 50 * 128
    for end in range(128, first_exhausted_at - 128, 128):
        for source, weight in targets.items():
            assert token_sources[end - 128 : end].count(source) == approx(
                128 * weight / targets.total(), abs=3
            )
            assert token_sources[:end].count(source) == approx(
                end * weight / targets.total(), abs=3
            )


@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 9)), min_size=1, max_size=5),
    st.integers(1, 40),
)
def test_schedule_is_contiguous_and_covers_every_token_once(queues, tokens_per_round):
    totals, weights = zip(*queues)
    schedule = RoundRobinSchedule.of(totals, weights, tokens_per_round)
    rounds = np.arange(schedule.first_rounds[-1])
    turns = [
        np.stack(schedule.turns(queue, rounds), axis=1) for queue in range(len(queues))
    ]
    consumed = [0] * len(queues)
    for round_no in rounds:
        for queue, (start, end, position) in enumerate(
            queue_turns[round_no] for queue_turns in turns
        ):
            assert (start, position) == (
                consumed[queue],
                sum(consumed),
            ) and end >= start
            consumed[queue] = end
    assert consumed == list(totals)
    for queue, queue_turns in enumerate(turns):
        offsets = np.arange(totals[queue])
        assert (
            abs(
                schedule.round_near(queue, offsets)
                - np.searchsorted(queue_turns[:, 1], offsets, "right")
            )
            <= 1
        ).all()
        if totals[queue]:
            _, active_rounds = schedule.rounds_serving(
                queue, np.array([0]), np.array([totals[queue]])
            )
            assert list(active_rounds) == list(
                np.flatnonzero(queue_turns[:, 1] > queue_turns[:, 0])
            )


@pytest.mark.parametrize(
    "weights", [[19_000] + [1] * 255, [1 / rank**2 for rank in range(1, 1001)]]
)
def test_skewed_weights_are_respected_and_zero_weight_source_is_scheduled_last(weights):
    schedule = RoundRobinSchedule.of([10**9] * (len(weights) + 1), [*weights, 0], 2048)
    rounds = np.arange(40)
    starts, ends, positions = np.stack(
        [schedule.turns(queue, rounds) for queue in range(len(weights) + 1)], axis=1
    )
    deviation = starts[:-1] - np.outer(weights, positions[0]) / sum(weights)
    assert (
        abs(deviation[0]).max() < 15
        and abs(deviation[3:]).max() < 2
        and not ends[-1].any()
    )
    assert schedule.turns(
        len(weights), schedule.round_near(len(weights), np.array([0]))
    )[2] == 10**9 * len(weights)


def test_uses_one_queue_per_source_and_rejects_too_many_sources(spark, monkeypatch):
    rows = [
        (doc_id, make_random_text(doc_id, 8), "en", f"source {doc_id}")
        for doc_id in range(300)
    ]
    pieces = validate_and_order_pieces(
        pack(make_corpus(spark, rows), tokenizer_path(), 1, 128).collect(), 128
    )
    assert len({piece.source for piece in pieces if piece.sequence_id < 4}) == 300
    monkeypatch.setattr(packing, "MAX_SOURCES", 299)
    with pytest.raises(ValueError, match="more than 299 sources"):
        pack(make_corpus(spark, rows), tokenizer_path(), 1)


def test_schedule_matches_sequential_deficit_round_robin():
    quanta = np.array([0.625, 0.25, 0.125]) * 10
    consumed = np.zeros(3, int)
    schedule = RoundRobinSchedule.of([10**13] * 3, quanta, 10)
    deficits = schedule.head_starts.copy()
    for round_no in range(50):
        for queue, quantum in enumerate(quanta):
            n_tokens, deficits[queue] = divmod(deficits[queue] + quantum, 1)
            assert schedule.turns(queue, np.array([round_no])) == (
                consumed[queue],
                consumed[queue] + n_tokens,
                consumed.sum(),
            )
            consumed[queue] += n_tokens


@pytest.mark.parametrize(
    ("n_documents", "last"), [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_documents, last
):
    pieces_df = pack(
        make_corpus(spark, make_document_rows([""] * n_documents)),
        tokenizer_path(),
        1,
        8,
    )
    assert [
        get_token_ids(row)
        for row in sorted(assemble_sequences(pieces_df, 9, 8).collect())
    ] == [[1] * 8, last]


def test_handles_empty_input(spark):
    assert pack(make_corpus(spark, []), tokenizer_path(), 1).collect() == []
