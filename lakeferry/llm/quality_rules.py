"""Rule-based quality filtering backed by stored metrics and failure bitmasks.

Texts are scanned once. The rule results table stores each document's metrics and one bit per failed
rule. Policies are versioned masks over those bits, so applying a policy or measuring a rule's
impact never rescans the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from lakeferry.llm.arrays import (
    to_binary_array,
    byte_lengths,
    to_byte_buffer,
    compute_histograms,
)
from lakeferry.llm.frames import filter_by_keys, row_key
from lakeferry.llm.texts import Words, apply_text_udf
from lakeferry.runtime import materialize

WINDOW_WORDS = 8

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Failure conditions. A rule's position is its bit in stored results, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "tiny_words": "word_chars < 2 * n_words",
    "huge_words": "word_chars > 20 * n_words",
}

# Byte values counted by each metric. UTF-8 continuation bytes do not count as characters.
_BYTE_VALUES_BY_METRIC = {
    "word_chars": [
        byte for byte in range(256) if byte not in b" \t\n\v\f\r" and byte >> 6 != 2
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_capitals": list(range(ord("A"), ord("Z") + 1)),
    "n_digits": list(b"0123456789"),
}


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules in this policy."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "mostly_digits",
    ),
)
STRICT_POLICY = QualityPolicy(3, (*STANDARD_POLICY.rules, "tiny_words", "huge_words"))


def evaluate_rules(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute metrics, evaluate all rules and persist the results, to a new ``path`` if given.

    Output columns: ``doc_id``, ``key`` (the ID plus a hash of the text), ``failure_bits`` and:

    - ``n_words`` and ``word_chars``, the number of code points in those words;
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals`` (A to Z) and ``n_digits`` (0 to 9);
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    - ``n_repeat_words``, the words covered by 8-word windows that occur more than once in the text.

    Null or empty text gets 0 for every metric and fails ``too_short``. Duplicate rows and null IDs
    each produce a row, empty input produces no rows, and other columns are ignored. A very long
    text is not truncated, and needs about twenty times its size in task memory.
    """
    metrics = apply_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    bits = (
        F.expr(condition).cast("long") * rule_bit(rule)
        for rule, condition in RULES.items()
    )
    rule_results = (
        docs.select("doc_id", row_key().alias("key"), metrics.alias("measured"))
        .select("doc_id", "key", "measured.*")
        .withColumn(
            "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
        )
    )
    if path is None:
        return materialize(rule_results)
    rule_results.write.parquet(path)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(path)


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Drop the rows of ``docs`` whose rule results violate the policy, leaving others unchanged."""
    return filter_by_keys(
        docs, rule_results.where(~policy.keeps()).select("key").distinct(), keep=False
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per rule with the impact of toggling only that rule in the policy.

    ``failed_docs`` counts the documents that fail the rule. ``decided_docs`` counts those that fail
    no other rule in the policy, and ``decided_words`` their words. ``always_with`` and
    ``ever_with`` are the bitwise AND and OR of the failing documents' ``failure_bits``. Empty input
    produces zeros.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def summarize_rule(rule: str) -> Column:
        bit = rule_bit(rule)
        failure_bits = col("failure_bits")
        fails_rule = failure_bits.bitwiseAND(bit) != 0
        is_sole_failure = failure_bits.bitwiseAND(policy.mask | bit) == bit
        aggregates = {
            "failed_docs": F.sum(when(fails_rule, col("docs"))),
            "decided_docs": F.sum(when(is_sole_failure, col("docs"))),
            "decided_words": F.sum(when(is_sole_failure, col("words"))),
            "always_with": bit_and(when(fails_rule, failure_bits)),
            "ever_with": bit_or(when(fails_rule, failure_bits)),
        }
        return struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items()),
        )

    return bitmask_counts.agg(
        array(*map(summarize_rule, RULES)).alias("effects")
    ).select(inline("effects"))


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    byte_counts = compute_histograms(*to_byte_buffer(texts), 256)
    metrics = {
        name: byte_counts[:, values].sum(axis=1)
        for name, values in _BYTE_VALUES_BY_METRIC.items()
    }
    metrics["n_words"] = words.counts
    metrics["n_lines"], metrics["n_dup_lines"] = _count_lines(texts)
    metrics["n_repeat_words"] = np.bincount(
        words.owners[_flag_repeated_words(words)], minlength=len(texts)
    )
    return pa.StructArray.from_arrays([metrics[name] for name in METRICS], METRICS)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    distinct_keys = np.unique(text_indices << 32 | _dictionary_encode(lines)[has_word])
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Flag words in repeated windows. Candidates are found by hash, then compared exactly."""
    is_repeated = np.zeros(len(words.owners), bool)
    if len(is_repeated) <= WINDOW_WORDS:
        return is_repeated
    windows = sliding_window_view(_dictionary_encode(words.values), WINDOW_WORDS)
    text_indices = words.owners[: len(windows)]
    hashes = reduce(
        lambda acc, word_ids: acc * 0x2545F4914F6CDD1D + word_ids,
        windows.T,
        text_indices,
    )
    starts = np.flatnonzero(text_indices == words.owners[WINDOW_WORDS - 1 :])
    starts = starts[_flag_duplicates(pa.array(hashes[starts]))]
    window_keys = np.column_stack(
        [text_indices[starts].astype(np.int32), windows[starts]]
    ).ravel()
    key_offsets = (WINDOW_WORDS + 1) * np.arange(len(starts) + 1)
    starts = starts[_flag_duplicates(to_binary_array(window_keys, key_offsets))]
    for offset in range(WINDOW_WORDS):
        is_repeated[starts + offset] = True
    return is_repeated


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _flag_duplicates(values: pa.Array) -> np.ndarray:
    codes = _dictionary_encode(values)
    return np.bincount(codes)[codes] > 1
