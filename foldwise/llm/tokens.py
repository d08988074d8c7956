"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, make_valid_utf8
from tokenizers import Tokenizer

from foldwise.llm.documents import (
    from_byte_buffer,
    to_byte_buffer,
    join_binaries,
    map_slices,
)

# Maximum number of words whose token ids are cached per Python worker (about 15 MB).
REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_TEXTS_PER_CALL = 2048
# Normalisers and pre-tokenizers of a lower-casing word BPE tokenizer, as they appear in its JSON definition.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters remain letters after normalisation. Others may not: lower-cased U+0130 ends in a combining mark.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialised with Spark tasks, and the smallest dtype that fits its token ids."""

    definition: str
    id_type: np.dtype
    goes_word_by_word: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        id_type = np.dtype(
            "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 2**16 else "<u4"
        )
        return cls(
            definition, id_type, _supports_per_word_encoding(json.loads(definition))
        )

    def ids(self, text: Column, end_id: int) -> Column:
        """Encode non-null text as token ids followed by ``end_id``, packed as the bytes of an ``id_type`` array."""

        @arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return map_slices(_get_encoder(self).encode, texts, pa.binary())

        return concat(
            encode(make_valid_utf8(text)), lit(np.array(end_id, self.id_type).tobytes())
        )


class _Encoder:
    """Encodes each distinct word once if that yields the same token ids; otherwise encodes whole texts."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = vocabulary.id_type
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        self.encode = self._by_word if vocabulary.goes_word_by_word else self._whole

    def _whole(self, texts: pa.Array) -> pa.Array:
        chunks = [
            self._encode_each(texts[i : i + _TEXTS_PER_CALL])
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        part_ids = self._look_up(parts.dictionary)
        word_ids = join_binaries(
            part_ids.take(parts.indices), np.arange(0, len(parts) + 1, 2)
        )
        return join_binaries(word_ids.take(words.indices), word_lists.offsets)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding any cache misses.

        The hash table is built on ``words`` and probed with the cached words, so no large hash table is retained.
        """
        word_indices = pc.index_in(self.known, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        positions = np.full(len(words), -1)
        positions[word_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(hits) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._whole(new_words)
        self._remember(new_words, new_ids)
        return pa.concat_arrays([self.known_ids.take(hits), new_ids]).take(positions)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(to_cache := cacheable[: REMEMBERED_WORDS - len(self.known)]):
            self.known = pa.concat_arrays([self.known, words.take(to_cache)])
            self.known_ids = pa.concat_arrays([self.known_ids, ids.take(to_cache)])

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = [
            enc.ids
            for enc in self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, ids)]) * self.id_type.itemsize
        return from_byte_buffer(
            np.fromiter(chain.from_iterable(ids), self.id_type), offsets
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer drops whitespace, ignores case and splits punctuation from letters.

    Added tokens are matched before those steps, so they must have a form that ``_split_trailing_punctuation``
    leaves unchanged.
    """
    normalizers = (definition.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (definition.get("pre_tokenizer") or {}).get("pretokenizers")
    all_bracketed = all(
        re.fullmatch(r"<\|[a-z]+\|>", token["content"])
        for token in definition.get("added_tokens", ())
    )
    return (
        normalizers == _WORD_NORMALIZERS
        and pre_tokenizers == _WORD_SPLITTERS
        and all_bracketed
    )


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word into two elements: its Latin-1 letters (ASCII lower-cased) and its trailing punctuation.

    A word of any other form is returned unchanged, followed by an empty string.
    """
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    lengths = pc.binary_length(words).to_numpy()
    is_plain = pc.match_substring_regex(trimmed, f"^[{_PLAIN_LETTERS}]+$")
    prefix_lengths = pc.if_else(is_plain, pc.binary_length(trimmed), lengths).to_numpy()
    buffer, _ = to_byte_buffer(pc.if_else(is_plain, pc.ascii_lower(words), words))
    return from_byte_buffer(
        buffer,
        np.append(
            0, np.column_stack([prefix_lengths, lengths - prefix_lengths]).cumsum()
        ),
    ).view(pa.string())


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
