"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B), based on byte offsets.

Texts are split into chunks wherever both tokenizer definitions guarantee a context-independent token boundary. A chunk
therefore has the same alignment in any text, so each worker can cache it. If the definitions give no such guarantee,
the whole text is a single chunk.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from foldwise.llm.documents import (
    from_byte_buffer,
    to_byte_buffer,
    join_binaries,
    run_starts,
    slices,
)

# Maximum size in bytes of each Python worker's chunk alignment cache.
REMEMBERED_BYTES = 2**26
_BYTES_PER_CALL = 2**16
# A link packs two token ids into one integer: (a_id << ID_BITS) | b_id.
ID_BITS = 32
# Delimiters that follow a token in serialized groups: within a side, at the end of side A, and at the end of side B.
_SEPARATORS = b",|;"


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


# UTF-8 lead bytes of all possible whitespace characters: ASCII up to the space, U+0085, U+00A0 and U+1680 to U+3000.
_MAY_BE_SPACE = _byte_set(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_IS_BREAK = _byte_set(b" \n")
_IS_BREAK_OR_MARK = _IS_BREAK | _byte_set(string.punctuation.encode())
_IS_LETTER = _byte_set(string.ascii_letters.encode())
# UTF-8 continuation bytes of the letters from U+00C0 to U+00FF, whose lead byte is 0xC3.
_IS_ACCENTED = _byte_set(
    bytes(chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha())
)


@dataclass(frozen=True)
class TokenizerPair:
    """The file contents of both tokenizers, serialized and sent to executors with each task."""

    byte_level: str
    piece_model: bytes

    @classmethod
    def load(cls, byte_level_path: str, piece_model_path: str) -> TokenizerPair:
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(piece_model_path).read_bytes(),
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align the tokens of each text after prepending a space. Texts must be non-null, valid UTF-8."""
        return _get_aligner(self).align(texts)


class Alignment(NamedTuple):
    """Dictionary-encoded alignments: text i consists of rows ``sequence[offsets[i] : offsets[i + 1]]`` of ``chunks``.

    Each chunk has token counts ``n_a`` and ``n_b``, ``n_groups``, ``links`` and serialized ``groups``. A text has no
    tokens if it is empty or does not round-trip exactly through both tokenizers.
    """

    chunks: pa.RecordBatch
    sequence: np.ndarray
    offsets: np.ndarray

    def totals(self, chunk_values: np.ndarray) -> np.ndarray:
        """Sum per-chunk values for each text."""
        return sums(chunk_values.take(self.sequence), self.offsets)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64)).take(offsets))


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Decode each token to bytes. Printable Latin-1 bytes are stored as themselves, the rest as U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted({*range(256)} - {*printable}), 256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in pieces
    ]


def _splits_by_standard_pattern(config: dict) -> bool:
    """Check that text reaches the byte-level regex, which splits letters, punctuation and whitespace, unmodified."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    changes_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    return (
        is_standard
        and not changes_text
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


class _ByteVocabulary:
    """A vocabulary that maps token ids to their bytes."""

    def __init__(self, token_bytes: Sequence[bytes]):
        self.spellings = pa.array(token_bytes, pa.binary())
        self.sizes = np.diff(to_byte_buffer(self.spellings)[1])

    def read(
        self, encoded: Sequence[Sequence[int]]
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the flattened token ids, the token count per chunk, and the decoded bytes of each chunk."""
        counts = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int64, counts.sum())
        return (
            ids,
            counts,
            join_binaries(self.spellings.take(ids), np.append(0, counts.cumsum())),
        )


class _Aligner:
    def __init__(self, pair: TokenizerPair):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.byte_level = Tokenizer.from_str(pair.byte_level)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = SentencePieceProcessor(model_proto=pair.piece_model)
        self.a, self.b = _ByteVocabulary(
            _byte_level_token_bytes(self.byte_level)
        ), _ByteVocabulary(_sentencepiece_token_bytes(self.pieces))
        n_ids = max(len(self.a.sizes), len(self.b.sizes))
        self.labels = pa.array(
            [
                b"%d%c" % (token_id, sep)
                for token_id in range(n_ids)
                for sep in _SEPARATORS
            ]
        )

        # A piece can only span two adjacent bytes if that byte pair occurs in some vocabulary entry.
        content, offsets = to_byte_buffer(self.b.spellings)
        interior_idx = np.setdiff1d(np.arange(len(content)), offsets)
        self.is_bridged = np.zeros((256, 256), bool)
        self.is_bridged[content[interior_idx - 1], content[interior_idx]] = True
        # SentencePiece prepends a space to its input, so prefix each chunk with a newline that no piece spans.
        self.n_lead_in = len(self.pieces.encode("\n"))
        is_prefix_safe = (
            self.pieces.normalize("\n a") == "▁\n▁a"
            and not self.is_bridged[ord("\n")].any()
        )
        self.can_cut = is_prefix_safe and _splits_by_standard_pattern(
            json.loads(pair.byte_level)
        )
        self.known = self._encode(pa.array([b" "]), are_texts=False)
        self.uses = np.zeros(1, np.int32)

    def align(self, texts: pa.Array) -> Alignment:
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )
        content, offsets = to_byte_buffer(prefixed)
        bounds = self._cuts(content, offsets) if self.can_cut else offsets[:1]
        dict_encoded = from_byte_buffer(content, bounds).dictionary_encode()
        chunks = self._look_up(dict_encoded.dictionary)
        sequence = dict_encoded.indices.to_numpy()
        n_chunks = np.diff(np.searchsorted(bounds[:-1], offsets))

        # If a text's chunks don't round-trip, fall back to encoding the whole text before rejecting it.
        aligned_bytes = np.diff(bounds) * (chunks["n_a"].to_numpy() > 0).take(sequence)
        retry_idx = np.flatnonzero(
            sums(aligned_bytes, np.append(0, n_chunks.cumsum())) < np.diff(offsets)
        )
        if len(retry_idx):
            sequence = sequence[
                ~np.isin(np.arange(len(texts)), retry_idx).repeat(n_chunks)
            ]
            n_chunks[retry_idx] = 0
            sequence = np.insert(
                sequence,
                n_chunks.cumsum()[retry_idx],
                len(chunks) + np.arange(len(retry_idx)),
            )
            n_chunks[retry_idx] = 1
            chunks = pa.concat_batches(
                [chunks, *self._encode_all(prefixed.take(retry_idx), are_texts=True)]
            )
        return Alignment(chunks, sequence, np.append(0, n_chunks.cumsum()))

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text boundaries and the positions that no byte-level regex match or piece can span.

        The regex starts a new match where whitespace follows non-whitespace, where punctuation follows a letter, and
        after an isolated newline.
        """
        pos = np.flatnonzero(_IS_BREAK_OR_MARK.take(content))
        prev1, prev2, prev3 = (
            content.take(pos - lag, mode="clip") for lag in (1, 2, 3)
        )
        lead_byte = np.where(prev1 < 0x80, prev1, np.where(prev2 >= 0xC0, prev2, prev3))
        follows_letter = _IS_LETTER.take(prev1) | (prev2 == 0xC3) & _IS_ACCENTED.take(
            prev1
        )
        pos = pos[
            follows_letter
            | _IS_BREAK.take(content[pos]) & ~_MAY_BE_SPACE.take(lead_byte)
        ]
        line_starts = pos[content[pos] == ord("\n")] + 1
        pos = np.append(
            pos,
            line_starts[~_MAY_BE_SPACE.take(content.take(line_starts, mode="clip"))],
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[pos] = ~self.is_bridged[content[pos - 1], content[pos]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.RecordBatch:
        """Return alignments for distinct chunks, using a cache with least frequently used (LFU) eviction."""
        chunk_idx = pc.index_in(self.known["bytes"], chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks), -1)
        hits = np.flatnonzero(chunk_idx >= 0)
        cache_idx[chunk_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self.known) + np.arange(len(misses))
        cache = pa.concat_batches(
            [self.known, *self._encode_all(chunks.take(misses), are_texts=False)]
        )
        hit_counts = np.append(
            self.uses + (chunk_idx >= 0), np.zeros(len(misses), np.int32)
        )
        alignments = cache.take(cache_idx)
        while cache.nbytes > REMEMBERED_BYTES:
            retained_idx = np.sort(
                np.argsort(-hit_counts, kind="stable")[: len(hit_counts) * 3 // 4]
            )
            cache = cache.take(retained_idx)
            hit_counts = hit_counts[retained_idx]
        self.known, self.uses = cache, hit_counts
        return alignments

    def _encode_all(self, chunks: pa.Array, are_texts: bool) -> list[pa.RecordBatch]:
        return [
            self._encode(chunks[rows], are_texts)
            for rows in slices(chunks, _BYTES_PER_CALL)
        ]

    def _encode(self, chunks: pa.Array, are_texts: bool) -> pa.RecordBatch:
        """Align chunks by running both tokenizers. Chunks that don't round-trip exactly through both get no tokens."""
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded_a = [
            encoding.ids
            for encoding in self.byte_level.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        inputs = (
            [text[1:] for text in texts]
            if are_texts
            else ["\n" + text for text in texts]
        )
        encoded_b = [
            ids[0 if are_texts else self.n_lead_in :]
            for ids in self.pieces.encode(inputs, num_threads=1)
        ]
        (ids_a, n_a, decoded_a), (ids_b, n_b, decoded_b) = self.a.read(
            encoded_a
        ), self.b.read(encoded_b)
        is_exact = pc.and_(
            pc.equal(decoded_a, chunks), pc.equal(decoded_b, chunks)
        ).to_numpy(zero_copy_only=False)
        ids_a = ids_a[is_exact.repeat(n_a)]
        ids_b = ids_b[is_exact.repeat(n_b)]
        n_a = n_a * is_exact
        n_b = n_b * is_exact

        # Each interval between consecutive token ends, from either tokenizer, maps to exactly one overlapping pair.
        ends_a = self.a.sizes[ids_a].cumsum()
        ends_b = self.b.sizes[ids_b].cumsum()
        all_ends = np.sort(np.append(ends_a, ends_b))
        link_ends = all_ends[run_starts(all_ends)]
        group_ends = all_ends[1:][np.diff(all_ends) == 0]
        links = (
            ids_a[np.searchsorted(ends_a, link_ends)] << ID_BITS
            | ids_b[np.searchsorted(ends_b, link_ends)]
        )
        chunk_ends = np.append(0, ends_a)[np.append(0, n_a.cumsum())]

        group_side = np.append(
            2 * np.searchsorted(group_ends, ends_a),
            2 * np.searchsorted(group_ends, ends_b) + 1,
        )
        order = np.argsort(group_side, kind="stable")
        separator_idx = (np.diff(group_side[order], append=-1) != 0) * (
            1 + group_side[order] % 2
        )
        labels = self.labels.take(
            np.append(ids_a, ids_b)[order] * len(_SEPARATORS) + separator_idx
        )
        columns = {
            "bytes": chunks,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(
                np.searchsorted(group_ends, chunk_ends, side="right")
            ).astype(np.int32),
            "links": pa.ListArray.from_arrays(
                np.searchsorted(link_ends, chunk_ends, side="right"), links
            ),
            "groups": join_binaries(labels, np.append(0, (n_a + n_b).cumsum())),
        }
        return pa.record_batch(columns)


@lru_cache(maxsize=1)
def _get_aligner(pair: TokenizerPair) -> _Aligner:
    return _Aligner(pair)
