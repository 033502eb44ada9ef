"""Compile a SentencePiece BPE model into a deterministic transducer that counts tokens.

Each state represents the *pending* text: the input read since the last finalized token boundary,
meaning one that further input cannot change. A transition consumes one character and emits the
number of tokens it finalizes. Two properties determine which tokens those are. First, merges never
cross a token boundary, so the text before a boundary is tokenized independently. Second, the token
covering the next character must start at an offset where the remaining pending text is a prefix of
a piece. A boundary is therefore final if the tokenizations up to all such offsets share it.

The full transition table would be far too large, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from lakeferry.llm.arrays import sizes_to_offsets, expand_indices

# Symbols below this value represent characters that never merge; the symbol is the token count.
_FIRST_LETTER = 5
_END_OF_TEXT = 0
_START_STATE = 0

# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)

_HASH_TABLE_SIZE = 2_097_143
_MAX_TRANSITIONS = 1_000_000

# Runs from different entry states almost always converge within this many characters.
_CONVERGENCE_CHARS = 24

# Probe for unsupported models: those with normalization, a non-BPE type or no byte fallback.
_PROBE_TEXT = (
    "  Ｕnbelievably\tﬁne  tokenizers counted 12345 thingamajigs \U0010fffd\n "
)


class Transducer:
    """Vectorized token counter that matches the serialized SentencePiece ``model``."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id).replace("▁", " "): processor.get_score(
                piece_id
            )
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._merges = {
            piece: score for piece, score in scores.items() if len(piece) > 1
        }
        self._openings = {
            piece[:end] for piece in self._merges for end in range(1, len(piece))
        }
        self._pairs = {
            piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)
        }
        self._letters = sorted(set("".join(self._merges)))
        self._width = _FIRST_LETTER + len(self._letters)
        self._symbols = np.digitize(
            np.arange(0x110000), _UTF8_LENGTH_BOUNDARIES
        ).astype(np.int32)
        self._symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self._symbols[list(map(ord, self._letters))] = np.arange(
            _FIRST_LETTER, self._width
        )
        self._forget()

        _, _, token_counts = self.state_maps(
            [""], [f" {_PROBE_TEXT}"], np.array([True])
        )
        is_verbatim = (
            processor.normalize(_PROBE_TEXT).replace("▁", " ") == f" {_PROBE_TEXT}"
        )
        if not is_verbatim or token_counts[0] != len(processor.encode(_PROBE_TEXT)):
            raise ValueError(
                "Only BPE models with byte fallback and no normalization compile"
            )

    def state_maps(
        self, contexts: Sequence[str], chunks: Sequence[str], is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run each chunk from every entry state allowed by its context (the preceding text).

        An entry state is a suffix of the context, identified by its length. Returns the number of
        entry states per chunk, followed by the exit state and token count for each entry state in
        order. A chunk flagged ``is_last`` ends its text and also flushes any pending tokens.
        """
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        contexts = [self._undecided(context.replace("▁", " ")) for context in contexts]
        texts = [context + chunk for context, chunk in zip(contexts, chunks)]
        code_points = "".join(texts).replace("▁", " ").encode("utf-32-le")
        symbols = self._symbols[np.frombuffer(code_points, np.uint32)]
        offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        context_lengths = np.array([len(context) for context in contexts])
        starts = offsets[:-1] + context_lengths
        ends = offsets[1:]
        head_ends = np.minimum(starts + _CONVERGENCE_CHARS, ends)

        chunk_ids, pending_lengths = expand_indices(context_lengths + 1)
        states = np.full(len(chunk_ids), _START_STATE)
        states, head_counts = self._run(
            symbols, starts[chunk_ids] - pending_lengths, head_ends[chunk_ids], states
        )
        unique_runs, run_indices = np.unique(
            chunk_ids << 32 | states, return_inverse=True
        )
        chunk_ids, states = unique_runs >> 32, unique_runs & 0xFFFFFFFF
        states, tail_counts = self._run(
            symbols, head_ends[chunk_ids], ends[chunk_ids], states
        )
        needs_flush = is_last[chunk_ids]
        states[needs_flush], flushed_counts = self._step(
            states[needs_flush], _END_OF_TEXT
        )
        tail_counts[needs_flush] += flushed_counts
        exit_states = np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int32
        )
        return (
            context_lengths + 1,
            exit_states[run_indices],
            head_counts + tail_counts[run_indices],
        )

    def _undecided(self, context: str) -> str:
        """Return the suffix after the last character boundary that no piece can span."""
        start = max(len(context) - 1, 0)
        while start and context[start - 1 : start + 1] in self._pairs:
            start -= 1
        return context[start:]

    def _run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process slices of ``symbols`` in lockstep and return their end states and token counts."""
        longest_first = np.argsort(starts - ends)
        lengths = (ends - starts)[longest_first]
        starts = starts[longest_first]
        states = states[longest_first]
        token_counts = np.zeros(len(states), np.int64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            states[:num_active], emitted = self._step(
                states[:num_active], symbols[step:].take(starts[:num_active])
            )
            token_counts[:num_active] += emitted
        original_order = np.argsort(longest_first)
        return states[original_order], token_counts[original_order]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol, checking the hash cache before the transition table."""
        keys = states * self._width + symbols
        entries = self._recent.take(keys % _HASH_TABLE_SIZE, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            keys, transitions = keys[misses], self._transitions
            entries[misses, 0] = keys
            entries[misses, 1] = [
                transitions.get(key) or self._compile(key) for key in keys.tolist()
            ]
            self._recent[keys % _HASH_TABLE_SIZE] = entries[misses]
        return entries[:, 1] >> 32, entries[:, 1] & 0xFFFFFFFF

    def _compile(self, key: int) -> int:
        """Compile a transition, packed as target state (upper 32 bits) and token count (lower 32)."""
        state, symbol = divmod(key, self._width)
        text = self._pending[state]
        if symbol < _FIRST_LETTER:
            pending = ""
            token_count = self._boundaries(text).bit_count() - 1 + symbol
        else:
            text += self._letters[symbol - _FIRST_LETTER]
            final_mask = self._boundaries(text)
            for offset in range(len(text)):
                if text[offset:] in self._openings:
                    final_mask &= self._boundaries(text[:offset])
            pending = text[final_mask.bit_length() - 1 :]
            token_count = final_mask.bit_count() - 1
        next_state = self._states.setdefault(pending, len(self._states))
        if next_state == len(self._pending):
            self._pending.append(pending)
        self._transitions[key] = transition = next_state << 32 | token_count
        return transition

    def _merge(self, text: str) -> int:
        """Apply BPE merges to a short text and return its token boundaries as a bitmask.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        boundaries = list(range(len(text) + 1))
        get_score = self._merges.get
        while len(boundaries) > 2:
            scores = [
                get_score(text[start:end], -math.inf)
                for start, end in zip(boundaries, boundaries[2:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            del boundaries[scores.index(best_score) + 1]
        return sum(1 << boundary for boundary in boundaries)

    def _forget(self) -> None:
        self._pending, self._states, self._transitions = [""], {"": _START_STATE}, {}
        self._recent = np.full((_HASH_TABLE_SIZE, 2), -1, np.int64)
        self._boundaries = lru_cache(1 << 17)(self._merge)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """Return the worker's cached transducer so compiled transitions are reused across tasks."""
    return Transducer(model)
