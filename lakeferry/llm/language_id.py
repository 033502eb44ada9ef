"""Language identification from subword embeddings, with rejection of low-confidence predictions.

Training runs on the executors using iterative parameter mixing (McDonald et al., 2010): each shard
runs one epoch of stochastic gradient descent, and the next epoch starts from the averaged
parameters. Probabilities are then calibrated on a holdout set, so the accuracy of predictions
above a confidence threshold is roughly that threshold or better (Chow, 1970).
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm.arrays import to_byte_buffer
from lakeferry.llm.frames import map_batches, flatten_row_struct
from lakeferry.llm.subword_model import (
    Predictions,
    SubwordNetwork,
    SubwordHasher,
    softmax,
)
from lakeferry.llm.texts import UNDETERMINED_LANG, apply_text_udf, sanitized_text
from lakeferry.runtime import materialize
from lakeferry.sources.folder import Folder, Location

MAX_LANGUAGES = 2_000

_MODEL_FILE = "language_identifier.npz"
_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_STRIDE = 5
_MAX_CALIBRATION_LOGITS = 1_000_000

# Small shards repeat their examples until an epoch has about this many steps.
_MIN_STEPS = 1_000


class Calibration(NamedTuple):
    """Length-dependent temperature scaling, since the mean of only a few subwords is noisy.

    The logits are multiplied by ``scale`` for a long text, and by half of it at ``half_length``.
    """

    scale: float = 1.0
    half_length: float = 0.0

    @classmethod
    def fit(cls, predictions: Predictions, labels: np.ndarray) -> Calibration:
        """Grid search for the lowest log loss, with label smoothing based on the sample size."""
        smoothing = 1 / (len(labels) + 2)

        def log_loss(candidate: Calibration) -> float:
            log_probs = np.log(candidate.probabilities(predictions) + 1e-300)
            return (
                -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
                - smoothing * log_probs.mean()
            )

        grid = product(np.geomspace(1 / 16, 16, 33).tolist(), [4.0, 16.0, 64.0, 256.0])
        return min(map(cls._make, grid), key=log_loss)

    def probabilities(self, predictions: Predictions) -> np.ndarray:
        weight = predictions.subwords / np.maximum(
            predictions.subwords + self.half_length, 1
        )
        return softmax(self.scale * weight[:, None] * predictions.logits)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``languages`` is ordered by the network's class index."""

    languages: Sequence[str]
    network: SubwordNetwork
    calibration: Calibration

    def identify(self, docs: DataFrame, min_confidence: float = 0.8) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score`` and ``confident``.

        Predictions scoring below ``min_confidence`` are returned with ``confident`` set to false.
        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language in code point order.

        Predictions depend only on the full text, so identical texts get the same result. A very
        long text needs about ten times its size in task memory. All rows and columns are preserved,
        and no shuffle is required.
        """
        class_names = pa.array([*self.languages, UNDETERMINED_LANG])

        def predict(texts: pa.Array) -> pa.Array:
            probs = self.calibration.probabilities(self.network.weigh_texts(texts))
            is_classifiable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            is_classifiable = is_classifiable & bool(self.languages)
            predicted_langs = class_names.take(
                np.where(is_classifiable, probs.argmax(axis=1), len(class_names) - 1)
            )
            scores = probs.max(axis=1) * is_classifiable
            return pa.StructArray.from_arrays(
                [predicted_langs, scores], ["lang", "score"]
            )

        prediction = apply_text_udf(predict, "lang string, score double").alias("best")
        return flatten_row_struct(
            docs.select(struct("*").alias("row"), prediction),
            lang_pred=col("best.lang"),
            score=col("best.score"),
            confident=col("best.score") >= min_confidence,
        )

    def keep(
        self, docs: DataFrame, languages: Sequence[str], min_confidence: float = 0.8
    ) -> DataFrame:
        """Return the original rows that are confidently classified as one of ``languages``."""
        scored_df = self.identify(
            docs.select("text", struct("*").alias("original")), min_confidence
        )
        is_match = col("confident") & col("lang_pred").isin(list(languages))
        return scored_df.where(is_match).select("original.*")

    def rejection_report(
        self, docs: DataFrame, thresholds: Sequence[float] = (0, 0.5, 0.8, 0.9, 0.99)
    ) -> DataFrame:
        """Evaluate each ``min_confidence`` in ``thresholds``, grouped by the true ``lang``.

        Reports the number of ``documents``, how many are ``accepted``, and how many of those are
        correct (``right``). For a well-calibrated model, ``right`` is close to ``expected_right``,
        the sum of the accepted scores. Use rows that were not in the training set. Rows with a null
        ``lang`` are excluded; duplicates are counted.
        """
        scored_df = self.identify(docs.select("lang", "text").where("lang IS NOT NULL"))
        threshold = explode(lit(sorted(set(map(float, thresholds))))).alias(
            "min_confidence"
        )
        is_accepted = expr("score > 0 AND score >= min_confidence")
        return (
            scored_df.select("lang", "lang_pred", "score", threshold)
            .groupBy("lang", "min_confidence")
            .agg(
                F.count("*").alias("documents"),
                count_if(is_accepted).alias("accepted"),
                count_if(is_accepted & expr("lang_pred = string(lang)")).alias("right"),
                F.sum(when(is_accepted, col("score")).otherwise(0)).alias(
                    "expected_right"
                ),
            )
        )

    def save(self, location: Location) -> None:
        """Atomically write the model to a folder as a single file of plain NumPy arrays."""
        settings = {
            "languages": list(self.languages),
            "subwords": asdict(self.network.subwords),
            "calibration": self.calibration._asdict(),
        }
        layers = {"embeddings": self.network.embeddings, "output": self.network.output}
        np.savez_compressed(
            buffer := io.BytesIO(), settings=json.dumps(settings), **layers
        )
        Folder.of(location).write_atomically(_MODEL_FILE, [buffer.getvalue()])

    @classmethod
    def load(cls, location: Location) -> LanguageIdentifier:
        """Load a saved model from a folder. No code from the file is ever executed."""
        with np.load(
            io.BytesIO(b"".join(Folder.of(location).chunks(_MODEL_FILE)))
        ) as archive:
            settings = json.loads(archive["settings"].item())
            layers = ("embeddings", "output")
            network = SubwordNetwork(
                SubwordHasher(**settings["subwords"]),
                *(archive[name] for name in layers),
            )
        return cls(
            settings["languages"], network, Calibration(**settings["calibration"])
        )


def fit_language_identifier(
    docs: DataFrame,
    max_per_language: int = 2_500,
    subwords: SubwordHasher = SubwordHasher(),
    dimensions: int = 16,
    epochs: int = 4,
    shards: int = 4,
    learning_rate: float = 0.5,
) -> LanguageIdentifier:
    """Train a classifier on the rows that have a ``lang`` and at least one letter in ``text``.

    Each language is hash-sampled to at most ``max_per_language`` distinct full texts, so rare
    languages stay represented and duplicates count once. Every fifth example is held out for
    calibration. Examples stay on the executors as bags of subwords, bounded in size regardless of
    text length. The result does not depend on row order, partitioning or other columns.

    A text labelled with two languages is an example of both. With no examples, the model is left
    untrained. Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values,
    which suggests that the wrong column was used.
    """
    languages, examples = _build_training_examples(docs, max_per_language, subwords)
    network = SubwordNetwork.untrained(subwords, dimensions, max(len(languages), 1))
    if len(languages) < 2:
        return LanguageIdentifier(languages, network, Calibration())

    examples = materialize(examples)
    is_holdout = col("nth") % _CALIBRATION_STRIDE == 0
    train_df = examples.where(~is_holdout)
    # Collects only one row per language. Cap the shards at the rarest language's example count.
    class_counts = [row["count"] for row in train_df.groupBy("label").count().collect()]
    shards = min(shards, *class_counts)
    shard = expr(f"int((nth - nth DIV {_CALIBRATION_STRIDE}) % {shards})")
    sharded_df = train_df.withColumn("shard", shard).repartitionById(shards, "shard")
    repeats = math.ceil(_MIN_STEPS * shards / sum(class_counts))
    for epoch in range(epochs):
        shuffled_df = sharded_df.sortWithinPartitions(
            xxhash64(lit(epoch), "label", "nth")
        )
        train_epoch = partial(
            _train_shard, network, learning_rate * (1 - epoch / epochs), repeats, epoch
        )
        results = map_batches(
            shuffled_df, train_epoch, "shard int, parameters binary"
        ).toArrow()
        shard_params, _ = to_byte_buffer(
            results.sort_by("shard")["parameters"].combine_chunks()
        )
        network = network.with_parameters(
            shard_params.view(np.float32).reshape(len(results), -1).mean(0)
        )
    return LanguageIdentifier(
        languages, network, _fit_calibration(network, examples.where(is_holdout))
    )


def _build_training_examples(
    docs: DataFrame, max_per_language: int, subwords: SubwordHasher
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and their examples: ``label``, ``bag`` and row number ``nth``."""
    lang = make_valid_utf8(col("lang").cast("string")).alias("lang")
    labelled_df = (
        docs.select(lang, sanitized_text().alias("text"))
        .where(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .withColumn("draw", xxhash64("text"))
    )
    counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = dict(sorted(counts_df.orderBy("lang").take(MAX_LANGUAGES + 1)))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Prefilter by a hash threshold so that only about as many texts as needed are shuffled.
    fractions = lit(
        [(1.2 * max_per_language + 50) / count for count in lang_counts.values()]
    )
    label = (
        array_position(lit(list(lang_counts)).cast("array<string>"), col("lang")) - 1
    )
    sampled_df = labelled_df.withColumn("label", label.cast("int")).where(
        col("draw") / 2.0**64 + 0.5 <= get(fractions.cast("array<double>"), "label")
    )
    deduped_df = sampled_df.dropDuplicates(["label", "draw"])
    row_num = (
        row_number().over(Window.partitionBy("label").orderBy("draw")).alias("nth")
    )
    bags = deduped_df.select(
        "label", "draw", apply_text_udf(subwords.bags, "binary").alias("bag")
    )
    return list(lang_counts), bags.select("label", "bag", row_num).where(
        col("nth") <= max_per_language
    )


def _train_shard(
    network: SubwordNetwork,
    rate: float,
    repeats: int,
    done: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    shard = None
    for batch_idx, batch in enumerate(batches):
        shard = batch["shard"][0].as_py()
        rng = np.random.default_rng([done, shard, batch_idx])
        bags, labels = batch["bag"].to_pylist(), batch["label"].to_pylist()
        order = rng.permutation(repeats * len(batch)) % len(batch)
        network = network.trained(
            ((bags[row], labels[row], rate) for row in order), rng
        )
    if shard is not None:
        yield {"shard": [shard], "parameters": [network.parameters.tobytes()]}


def _fit_calibration(network: SubwordNetwork, holdout_df: DataFrame) -> Calibration:
    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            logits, subword_counts = network.weigh_bags(batch["bag"])
            key_columns = {name: batch[name] for name in ("label", "nth")}
            yield key_columns | {"logits": logits.tolist(), "subwords": subword_counts}

    logits_df = map_batches(
        holdout_df,
        compute_logits,
        "label int, nth int, logits array<double>, subwords double",
    )
    num_classes = network.output.shape[1]
    sample = (
        logits_df.orderBy("nth", "label")
        .limit(_MAX_CALIBRATION_LOGITS // num_classes)
        .toArrow()
    )
    if not len(sample):
        return Calibration()
    logits = (
        sample["logits"].combine_chunks().flatten().to_numpy().reshape(-1, num_classes)
    )
    predictions = Predictions(logits, sample["subwords"].to_numpy())
    return Calibration.fit(predictions, sample["label"].to_numpy())
