"""Text quality scoring with a factorisation machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those
vectors. Pairs are never enumerated: their total is half of (square of the sum minus sum of the squares).
Training uses iterative parameter mixing: each task trains on its shard, and the parameters are averaged.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    CsrMatrix,
    from_binary,
    from_lists,
    parent_indices,
    reduce_lists,
    run_offsets,
    sigmoid,
    to_binary,
)
from blotter.llm.tasks import (
    Batches,
    as_text,
    map_batches,
    map_texts,
    sample_texts,
    scratch_tables,
    sum_arrays,
    iter_text_chunks,
)
from blotter.llm.words import ASCII_LOWERCASE_TABLE, Words, tokenize_whitespace

# Character classes whose ratios are used as features, as translation tables that map class members to 1.
CHARACTER_CLASSES = tuple(
    bytes(chr(code) in members for code in range(256))
    for members in (
        string.ascii_uppercase,
        string.digits,
        ".?",
        ",;:",
        "!",
        "#$%&*+<=>@[\\]^_`{|}~",
        "\n",
    )
)

# Feature layout: hashed words, then each statistic as a numeric value and a one-hot bin, then hashed metadata.
WORD_BITS = 16
STATISTICS, BINS = len(CHARACTER_CLASSES) + 6, 16
FIRST_STATISTIC = 1 << WORD_BITS
FIRST_METADATA = FIRST_STATISTIC + STATISTICS * (BINS + 1)
METADATA_FEATURES = 4096
BIAS_INDEX = FIRST_METADATA + METADATA_FEATURES

# Approximate cap on labelled training rows, and the target number of rows per task.
MAX_TRAINING_ROWS = 24_000
SHARD_ROWS = 2_000

# In each round, a task runs STEPS AdaGrad updates on mini-batches of STEP_ROWS rows.
ROUNDS, STEPS, STEP_ROWS = 3, 150, 32
WEIGHT_RATE = 0.3
FACTOR_RATE = 0.03
DECAY = 1e-4
INITIAL_SCALE = 0.02
INITIAL_SQUARES = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Each ``parameters`` row holds a feature's weight and latent vector. ``metadata`` lists extra input columns."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is high quality.

        Null text is treated as empty, and null metadata as a separate category.
        """
        parameters_bc = SparkSession.active().sparkContext.broadcast(self.parameters)

        def score_chunk(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    predict(parameters_bc.value, features(texts, metadata))[0].astype(
                        np.float64
                    )
                )
            )

        return map_texts(score_chunk, "double", text, _metadata_hashes(self.metadata))


def fit_quality(
    examples: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_rounds: int = ROUNDS,
) -> QualityModel:
    """Fit the model on ``text`` and the ``metadata`` columns with logistic loss. Label 0 means low quality.

    Inputs with more than ``max_training_rows`` labelled rows are downsampled to about that size by text hash.
    Duplicates and rows with a null label are dropped, and other columns are ignored.
    With no training rows, the model scores every text 0.5.
    """
    spark = examples.sparkSession
    input_cols = as_text("text").alias("text"), _metadata_hashes(metadata).alias(
        "metadata"
    )
    labelled = examples.select(
        *input_cols, F.col(label_col).cast("boolean").alias("good")
    ).filter("good IS NOT NULL")
    sample = sample_texts(labelled, max_training_rows / max(labelled.count(), 1))
    sample = sample.withColumn("draw", F.xxhash64("good", "metadata", "text"))
    parameters = (
        np.random.default_rng(0)
        .normal(0, INITIAL_SCALE, (BIAS_INDEX + 1, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0

    with scratch_tables(spark) as materialize:
        featurized = materialize(
            map_batches(
                sample,
                _featurize,
                "draw bigint, good boolean, values binary, columns binary",
            )
        )
        num_rows = featurized.count()
        if not num_rows:
            return QualityModel(np.zeros_like(parameters), tuple(metadata))
        num_shards = math.ceil(num_rows / SHARD_ROWS)
        sharded = featurized.repartitionById(
            num_shards, F.pmod("draw", F.lit(num_shards)).cast("int")
        )
        for round_idx in range(num_rounds):
            parameters_bc = spark.sparkContext.broadcast(parameters)
            weighted_sum = sum_arrays(
                sharded,
                partial(_train_shard, start=parameters_bc, seed=round_idx),
                parameters.shape,
            )
            parameters = (weighted_sum / num_rows).astype(np.float32)
            parameters_bc.destroy()
    return QualityModel(parameters, tuple(metadata))


def predict(parameters: np.ndarray, rows: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and weighted sum of latent vectors, in time linear in its number of features."""
    terms = parameters.take(rows.columns, axis=0) * rows.values[:, None]
    sums = reduce_lists(terms, rows.offsets)
    sum_squares = reduce_lists(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
    )
    return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2, sums[:, 1:]


def compute_gradient(
    parameters: np.ndarray, rows: CsrMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the mean logistic loss for their parameters."""
    logits, factor_sums = predict(parameters, rows)
    errors = ((sigmoid(logits) - labels) / len(labels))[:, None]
    active_features, transposed = rows.transposed()
    gradient = transposed.times(np.hstack([errors, errors * factor_sums]))
    gradient[:, 1:] -= (
        transposed.squared().times(errors) * parameters[active_features, 1:]
    )
    return active_features, gradient


def features(texts: pa.Array, metadata: pa.Array) -> CsrMatrix:
    """Build one feature row per text. Word features are L2-normalised so their scale is independent of length."""
    num_texts = len(texts)
    words = tokenize_whitespace(texts, ASCII_LOWERCASE_TABLE)
    keys = np.sort(
        parent_indices(words.offsets).astype(np.uint64) << 40 | words.hashes >> 24
    ).view(np.int64)
    statistics = _compute_text_statistics(texts, words, keys)

    keys >>= 40 - WORD_BITS
    runs = run_offsets(keys)
    rows, columns = np.divmod(keys[runs[:-1]], 1 << WORD_BITS)
    values = np.sqrt(np.diff(runs) / np.diff(words.offsets)[rows])

    numeric_columns = np.broadcast_to(
        FIRST_STATISTIC + np.arange(STATISTICS) * (BINS + 1), statistics.shape
    )
    bin_columns = (
        numeric_columns + 1 + np.minimum(statistics * BINS, BINS - 1).astype(np.int64)
    )
    metadata_columns = (
        FIRST_METADATA
        + from_lists(metadata)[0].reshape(num_texts, -1) % METADATA_FEATURES
    )
    fixed_columns = np.hstack(
        [
            numeric_columns,
            bin_columns,
            metadata_columns,
            np.full((num_texts, 1), BIAS_INDEX),
        ]
    )
    fixed_values = np.hstack(
        [
            statistics,
            np.full((num_texts, fixed_columns.shape[1] - STATISTICS), STATISTICS**-0.5),
        ]
    )

    row_offsets = np.searchsorted(rows, np.arange(num_texts + 1))
    insert_idx = np.repeat(row_offsets[1:], fixed_columns.shape[1])
    return CsrMatrix(
        np.insert(values.astype(np.float32), insert_idx, fixed_values.ravel()),
        np.insert(columns.astype(np.int32), insert_idx, fixed_columns.ravel()),
        row_offsets + np.arange(num_texts + 1) * fixed_columns.shape[1],
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, sorted_keys: np.ndarray
) -> np.ndarray:
    """Compute each text's length, word length, lexical diversity, repetition and character class ratios in [0, 1]."""
    word_counts = np.diff(words.offsets)
    runs = run_offsets(sorted_keys)
    distinct_offsets = np.searchsorted(runs, words.offsets)
    is_repeat = np.append(words.hashes[1:] == words.hashes[:-1], False)[
        : len(words.hashes)
    ]
    is_repeat[words.offsets[1:][word_counts > 0] - 1] = False
    word_stats = [
        reduce_lists(words.lengths, words.offsets) / 16,
        np.diff(distinct_offsets),
        reduce_lists(np.diff(runs), distinct_offsets, np.maximum),
        reduce_lists(is_repeat, words.offsets, dtype=np.int32),
        reduce_lists(words.lengths <= 3, words.offsets, dtype=np.int32),
    ]
    text_bytes, byte_offsets = from_binary(texts, np.uint8)
    data = text_bytes.tobytes()
    class_masks = (
        np.frombuffer(data.translate(char_class), bool)
        for char_class in CHARACTER_CLASSES
    )
    class_counts = [
        reduce_lists(mask, byte_offsets, dtype=np.int32) for mask in class_masks
    ]
    ratios = *(word_stats / np.maximum(word_counts, 1)), *np.sqrt(
        class_counts / np.maximum(np.diff(byte_offsets), 1)
    )
    return np.minimum(np.column_stack([np.log1p(word_counts) / 12, *ratios]), 1)


def _metadata_hashes(column_names: Sequence[str]) -> Column:
    """Hash each column's name and value. Numeric values are first bucketed on a log2 scale."""

    def bucketize(name: str) -> Column:
        number = as_text(name).try_cast("double")
        return F.coalesce(
            as_text(F.signum(number) * F.rint(F.log2(F.abs(number) + 1))), as_text(name)
        )

    return F.array(
        *(F.xxhash64(F.lit(name), bucketize(name)) for name in column_names)
    ).cast("array<bigint>")


def _featurize(batches: Batches) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        values, columns, offsets = features(texts, batch["metadata"])
        serialized = {
            "values": to_binary(values, offsets),
            "columns": to_binary(columns, offsets),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "good": batch["good"], **serialized}
        )


def _train_shard(batches: Batches, start: Broadcast, seed: int) -> np.ndarray:
    """Train on one shard and return the parameters multiplied by its row count, for weighted averaging."""
    parameters = start.value.copy()
    batches = list(batches)
    if not batches:
        return np.zeros_like(parameters)
    shard = pa.Table.from_batches(batches).sort_by("draw")
    rows = CsrMatrix(
        from_binary(shard["values"], np.float32)[0],
        *from_binary(shard["columns"], np.int32),
    )
    labels = shard["good"].to_numpy()
    learning_rates = np.float32(
        [WEIGHT_RATE] + [FACTOR_RATE] * (parameters.shape[1] - 1)
    )
    squared_grad_sum = np.full_like(parameters, INITIAL_SQUARES)
    for minibatch_idx in np.random.default_rng(seed).integers(
        len(labels), size=(STEPS, STEP_ROWS)
    ):
        active_features, gradient = compute_gradient(
            parameters, rows.take(minibatch_idx), labels[minibatch_idx]
        )
        gradient += DECAY * parameters[active_features]
        squared_grad_sum[active_features] += gradient**2
        parameters[active_features] -= (
            learning_rates * gradient / np.sqrt(squared_grad_sum[active_features])
        )
    return parameters.astype(np.float64) * len(labels)
