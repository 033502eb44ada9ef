"""Encode text with a ``tokenizers`` definition, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer
from lakeferry.llm.texts import Words

_MAX_CACHE_BYTES = 64 << 20

# Uncached words are batched into one string for encoding, each followed by a rare separator.
_WORDS_PER_TEXT = 64
_SEPARATOR = "~"

# The tokenizer uses hundreds of bytes per token, so long texts are encoded in chunks.
_CHUNK_CHARS = 1 << 15
_CONTEXT_CHARS = 64
_WORD_BOUNDARY_PATTERN = re.compile(r"(?<=[^\W_])[ ,.;:!?/+、。，]")

# If encoding this text whole and word by word gives the same ids, the tokenizer ignores whitespace.
_PROBE_TEXT = " It's  one\tline,\r\nand 2 more\x0b(or\x0cso) \n"


class Encoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._separator, _ = self._encode_each([_SEPARATOR])
        full_text_ids = self._encode_each([_PROBE_TEXT])[0]
        per_word_ids = self._encode_each(_PROBE_TEXT.split())[0]
        self._works_by_word = len(self._separator) == 1 and np.array_equal(
            full_text_ids, per_word_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._works_by_word:
            ids, lengths = self._encode_each(texts.to_pylist())
            return ids, sizes_to_offsets(lengths)
        words = Words.of(texts)
        dict_encoded = words.values.cast(pa.string()).dictionary_encode()
        data, offsets = to_byte_buffer(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(np.uint32), offsets[sizes_to_offsets(words.counts)] // 4

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and storing any cache misses."""
        while self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = self._learn(words.take(miss_indices))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.binary())
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_TEXT)
        ids, lengths = map(np.concatenate, zip(*map(self._encode_words, batches)))
        new_ids = to_binary_array(ids, sizes_to_offsets(lengths))
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": words, "ids": new_ids})]
        )
        return new_ids

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = self._encode_each([f" {_SEPARATOR} ".join([*words, ""])])
        is_separator = ids == self._separator
        if np.count_nonzero(is_separator) != len(words):
            return self._encode_each(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache, returning concatenated ids and per-text token counts."""
        ids_per_text = [
            np.fromiter(
                chain.from_iterable(map(self._ids, self._stretches(text))), np.uint32
            )
            for text in texts
        ]
        return np.hstack([np.empty(0, np.uint32), *ids_per_text]), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _stretches(self, text: str) -> Iterator[str]:
        """Chunk a long text at tokenizer word boundaries, or yield it whole if none are found."""
        start = pos = 0
        while match := _WORD_BOUNDARY_PATTERN.search(text, pos + _CHUNK_CHARS):
            pos = match.start()
            before = text[max(pos - _CONTEXT_CHARS, start) : pos]
            if self._splits_between(before, text[pos : pos + _CONTEXT_CHARS]):
                yield text[start:pos]
                start = pos
        yield text[start:]

    def _splits_between(self, before: str, after: str) -> bool:
        encoding = self._tokenizer.encode(before + after, add_special_tokens=False)
        prefix_ids = self._ids(before)
        word_ids = encoding.word_ids
        is_word_boundary = set(word_ids[: len(prefix_ids)]).isdisjoint(
            word_ids[len(prefix_ids) :]
        )
        return is_word_boundary and encoding.ids == prefix_ids + self._ids(after)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return the worker's encoder, reusing its word cache across tasks."""
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
