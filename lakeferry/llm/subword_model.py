"""Softmax text classifier over mean-pooled hashed subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import Generator

from lakeferry.llm.arrays import to_binary_array, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_AT_ONCE = 1 << 18
_WORD_SEPARATOR = ord(" ")

# A bag of subwords stores a text's distinct hash buckets and their counts.
_BAG_DTYPE = np.dtype([("bucket", "<u4"), ("count", "<f4")])

# Minimum and maximum number of subwords sampled from a text per training step.
_SUBWORD_SAMPLE_RANGE = (8, 512)


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes each word's character n-grams, with boundary markers, into ``2 ** bits`` buckets.

    A word is a run of letters and combining marks, in any script. Case is ignored.
    """

    longest: int = 4
    bits: int = 16

    def occurrences(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the buckets of all subwords in bounded-size blocks, with each text's offsets."""
        padded = [f" {text.casefold()} " for text in texts.to_pylist()]
        joined = "".join(padded)
        offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64))
        for start in range(0, len(joined), _CHARS_AT_ONCE):
            block = (
                joined[start : start + _CHARS_AT_ONCE + self.longest]
                + " " * self.longest
            )
            code_points = _build_word_char_table().take(
                np.frombuffer(block.encode("utf-32-le"), np.uint32)
            )
            size = min(_CHARS_AT_ONCE, len(joined) - start)
            is_word_char = code_points != _WORD_SEPARATOR
            hashes = np.zeros(size, np.uint64)
            is_subword = is_word_char[:size]
            for last_index in range(self.longest):
                hashes = (
                    hashes + code_points[last_index : last_index + size]
                ) * _HASH_MULTIPLIER
                if last_index == 1:
                    is_subword = is_subword | is_word_char[1 : 1 + size]
                elif last_index > 1:
                    is_subword = (
                        is_subword
                        & is_word_char[last_index - 1 : last_index - 1 + size]
                    )
                positions = np.flatnonzero(is_subword)
                buckets = (hashes.take(positions) >> 64 - self.bits).view(np.int64)
                yield buckets, np.searchsorted(positions, offsets - start)

    def bags(self, texts: pa.Array) -> pa.Array:
        """Encode each text, of any length, as a bag with at most one entry per bucket."""
        keys, counts = np.empty(0, np.int64), np.empty(0)
        for buckets, offsets in self.occurrences(texts):
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            block_keys, block_counts = np.unique(
                text_indices << self.bits | buckets, return_counts=True
            )
            keys, inverse = np.unique(np.append(keys, block_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, block_counts))
        bags = np.empty(len(keys), _BAG_DTYPE)
        bags["bucket"], bags["count"] = keys & (1 << self.bits) - 1, counts
        sizes = np.bincount(keys >> self.bits, minlength=len(texts))
        return to_binary_array(bags.view(np.int64), sizes_to_offsets(sizes))


class Predictions(NamedTuple):
    """Class logits for each text, and the number of subwords used to compute them."""

    logits: np.ndarray
    subwords: np.ndarray


@dataclass(frozen=True)
class SubwordNetwork:
    """Per-bucket embeddings and an ``output`` layer that maps their mean to class logits.

    There is no bias and embeddings are initialized to zero, so subwords unseen in training shift
    predictions towards a uniform distribution.
    """

    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, hasher: SubwordHasher, embedding_dim: int, num_classes: int
    ) -> SubwordNetwork:
        output = np.random.default_rng(0).normal(
            0, embedding_dim**-0.5, (embedding_dim, num_classes)
        )
        embeddings = np.zeros((1 << hasher.bits, embedding_dim), np.float32)
        return cls(hasher, embeddings, output.astype(np.float32))

    @property
    def parameters(self) -> np.ndarray:
        return np.append(self.embeddings, self.output)

    def with_parameters(self, parameters: np.ndarray) -> SubwordNetwork:
        embeddings, output = np.split(parameters, [self.embeddings.size])
        layers = embeddings.reshape(self.embeddings.shape), output.reshape(
            self.output.shape
        )
        return SubwordNetwork(self.subwords, *layers)

    def trained(
        self, steps: Iterable[tuple[bytes, int, float]], rng: Generator
    ) -> SubwordNetwork:
        """Return a copy trained with one gradient descent step per (bag, label, learning rate).

        Each step averages a random number of subwords sampled from the full bag. This acts as
        dropout: without it, the model separates long texts using a few common subwords and never
        learns the rarer ones that short texts depend on.
        """
        network = self.with_parameters(self.parameters)
        for bag_bytes, label, learning_rate in steps:
            bag = np.frombuffer(bag_bytes, _BAG_DTYPE)
            sample_size = int(2 ** rng.uniform(*np.log2(_SUBWORD_SAMPLE_RANGE)))
            cumulative_counts = np.cumsum(bag["count"], dtype=np.float64)
            sample = bag["bucket"][
                np.searchsorted(
                    cumulative_counts,
                    rng.uniform(0, cumulative_counts[-1], sample_size),
                )
            ]
            network.step(*np.unique(sample, return_counts=True), label, learning_rate)
        return network

    def step(
        self, buckets: np.ndarray, counts: np.ndarray, label: int, learning_rate: float
    ) -> None:
        """Apply one in-place gradient descent step on a single example's log loss.

        The step size is scaled so that the update to the mean embedding does not depend on the
        number of embeddings.
        """
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = self.embeddings[buckets]
        mean = weights @ vectors
        errors = softmax(mean @ self.output)
        errors[label] -= 1
        updates = np.outer(
            weights * (learning_rate / (weights @ weights)), self.output @ errors
        )
        self.embeddings[buckets] = vectors - updates
        self.output[:] -= np.outer(
            mean * (learning_rate / len(mean) / (1 + mean @ mean)), errors
        )

    def weigh_texts(self, texts: pa.Array) -> Predictions:
        lookup_table, projection = self._narrowest
        sums = np.zeros((len(lookup_table), len(texts)))
        counts = np.zeros(len(texts), np.int64)
        for buckets, offsets in self.subwords.occurrences(texts):
            counts += np.diff(offsets)
            non_empty = np.flatnonzero(np.diff(offsets))
            for total, row in zip(sums, lookup_table):
                total[non_empty] += np.add.reduceat(
                    row.take(buckets), offsets[non_empty]
                )
        return Predictions((sums / np.maximum(counts, 1)).T @ projection, counts)

    def weigh_bags(self, bags: pa.Array) -> Predictions:
        decoded_bags = [np.frombuffer(bag, _BAG_DTYPE) for bag in bags.to_pylist()]
        sums = np.array(
            [bag["count"] @ self.embeddings[bag["bucket"]] for bag in decoded_bags]
        )
        counts = np.array([bag["count"].sum(dtype=np.float64) for bag in decoded_bags])
        return Predictions(sums / counts[:, None] @ self.output, counts)

    @cached_property
    def _narrowest(self) -> tuple[np.ndarray, np.ndarray]:
        """The two layers, premultiplied when that leaves fewer values to sum per subword."""
        embedding_dim, num_classes = self.output.shape
        if num_classes < embedding_dim:
            return np.ascontiguousarray(
                (self.embeddings @ self.output).T, float
            ), np.eye(num_classes)
        return np.ascontiguousarray(self.embeddings.T, float), self.output


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _build_word_char_table() -> np.ndarray:
    """Map letters and combining marks to themselves, and other code points to the separator."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = map(unicodedata.category, map(chr, range(len(code_points))))
    return np.where(
        np.fromiter((category[0] in "LM" for category in categories), bool),
        code_points,
        _WORD_SEPARATOR,
    )
