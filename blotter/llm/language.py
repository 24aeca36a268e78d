"""Language identification by kernel ridge regression with a blended-spectrum presence kernel.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common,
normalised so that self-similarity is 1 (Popescu and Ionescu, 2013). The Nystrom method restricts the
regression to a few landmark texts, so training only needs two small matrices summed across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    CsrMatrix,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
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
from blotter.llm.words import SPACE, in_categories

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4

# Bit width of the multiplicative n-gram hash. The multiplier is the 32-bit golden ratio constant.
NGRAM_HASH_BITS = 16
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Approximate cap on the number of training examples per language.
MAX_ROWS_PER_LANGUAGE = 5_000

# Landmarks are split evenly across languages. Each takes 8 KB when broadcast and 256 KB unpacked in a task.
DEFAULT_NUM_LANDMARKS = 256


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one ``weights`` column per language: landmark n-grams premultiplied by their coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray
    longest_gram: int = MAX_NGRAM_LENGTH

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the highest-scoring ``lang`` for the whole text and its regression ``score``.

        Scores are clipped to [0, 1], and ties go to the first language in sort order. Returns ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: model_bc.value.predict_texts(texts),
            "lang string, score double",
            text,
        )

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        ngrams, has_letter = spectrum_features(texts, self.longest_gram)
        raw_scores = np.column_stack(
            [ngrams.times(self.weights), np.where(has_letter, -np.inf, np.inf)]
        )
        best_idx = raw_scores.argmax(axis=1)
        scores = np.where(
            best_idx < len(self.languages), raw_scores.max(axis=1).clip(0, 1), 0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_languages(
    examples: DataFrame,
    label_col: str = "lang",
    landmarks: int = DEFAULT_NUM_LANDMARKS,
    reg_param: float = 0.1,
    longest_gram: int = MAX_NGRAM_LENGTH,
    max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a one-vs-rest regression per language on the full ``text`` of labelled rows.

    Languages with more than ``max_rows_per_language`` rows are downsampled to about that size by text hash.
    Duplicates and rows with a null label or no letters are dropped, and other columns are ignored.
    There must be at least as many landmarks as languages.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        as_text("text").alias("text"), as_text(label_col).alias("lang")
    ).filter("lang IS NOT NULL")
    counts = dict(labelled.groupBy("lang").count().take(landmarks + 1))
    if len(counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang in counts
            for item in (lang, max_rows_per_language / counts[lang])
        )
    )
    sample = sample_texts(
        labelled.filter(F.col("text").rlike(r"\p{L}")),
        fractions[F.col("lang")] if counts else 0.0,
    )

    with scratch_tables(spark) as materialize:
        sample = materialize(sample)
        languages, landmark_bits = _sample_landmarks(
            sample, landmarks // max(len(counts), 1), longest_gram
        )
        if not languages:
            return LanguageModel(
                (), np.zeros((1 << NGRAM_HASH_BITS, 0), np.float32), longest_gram
            )
        landmarks_bc = spark.sparkContext.broadcast(landmark_bits)
        compute_moments = partial(
            _compute_normal_equations,
            landmarks=landmarks_bc,
            languages=languages,
            longest_gram=longest_gram,
        )
        moments = sum_arrays(
            sample,
            compute_moments,
            (len(landmark_bits), len(landmark_bits) + len(languages)),
        )
        landmarks_bc.destroy()

    # Solve (K'K + reg_param L) a = K'Y, where K is the example-landmark kernel and L the landmark-landmark kernel.
    basis = _unpack_normalized_basis(landmark_bits)
    lhs = moments[:, : len(landmark_bits)] + reg_param * (basis.T @ basis)
    coefficients = np.linalg.lstsq(lhs, moments[:, len(landmark_bits) :], rcond=1e-10)[
        0
    ]
    return LanguageModel(
        languages, basis @ coefficients.astype(np.float32), longest_gram
    )


def spectrum_features(
    texts: pa.Array, longest_gram: int
) -> tuple[CsrMatrix, np.ndarray]:
    """Return L2-normalised n-gram presence vectors and a mask of the texts that contain a letter.

    Dot products of the vectors give the kernel. Text is lowercased, and characters other than letters
    and marks are treated as spaces.
    """
    padding = " " * longest_gram
    padded = [f"{padding}{text}{padding}" for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer(
        "".join(chain(padded, padding)).encode("utf-32-le"), np.uint32
    )
    code_points = np.where(
        in_categories(code_points, "LM"), code_points, np.uint32(SPACE)
    )
    text_offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
    num_chars = text_offsets[-1]
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(text_offsets))

    present = np.zeros(row_prefixes[-1], bool)
    hashes = np.zeros(num_chars, np.uint32)
    for shift in range(longest_gram):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[shift : shift + num_chars]
        ) * NGRAM_HASH_MULTIPLIER
        present[key_prefixes | hashes >> (32 - NGRAM_HASH_BITS)] = True

    keys = np.flatnonzero(present)
    offsets = np.searchsorted(keys, row_prefixes)
    counts = np.diff(offsets)
    ngrams = CsrMatrix(
        np.repeat(counts.astype(np.float32) ** -0.5, counts),
        keys & ((1 << NGRAM_HASH_BITS) - 1),
        offsets,
    )
    return ngrams, reduce_lists(
        in_categories(code_points[:num_chars], "L"), text_offsets, np.logical_or
    )


def _sample_landmarks(
    sample: DataFrame, per_language: int, longest_gram: int
) -> tuple[tuple[str, ...], np.ndarray]:
    """Sample landmarks per language; return the sorted languages and an n-gram presence bitmap per landmark."""

    def encode_bitmaps(batches: Batches) -> Batches:
        for batch, texts in iter_text_chunks(batches):
            ngrams, _ = spectrum_features(texts, longest_gram)
            present = np.zeros((len(texts), 1 << NGRAM_HASH_BITS), bool)
            present[parent_indices(ngrams.offsets), ngrams.columns] = True
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "bits": [row.tobytes() for row in np.packbits(present, 1)],
                }
            )

    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("lang", "text"))
    )
    landmarks = sample.withColumn("place", row_number).filter(
        F.col("place") <= per_language
    )
    rows = sorted(
        map_batches(landmarks, encode_bitmaps, "lang string, bits binary").collect()
    )
    return tuple(sorted({row.lang for row in rows})), np.array(
        [np.frombuffer(row.bits, np.uint8) for row in rows]
    )


def _unpack_normalized_basis(landmark_bits: np.ndarray) -> np.ndarray:
    basis = np.unpackbits(landmark_bits, axis=1).T.astype(np.float32, order="C")
    basis /= np.sqrt(basis.sum(axis=0))
    return basis


def _compute_normal_equations(
    batches: Batches,
    landmarks: Broadcast,
    languages: tuple[str, ...],
    longest_gram: int,
) -> np.ndarray:
    """Return K'K and K'Y stacked horizontally, where Y holds the one-hot language labels."""
    basis = _unpack_normalized_basis(landmarks.value)
    moments = np.zeros((basis.shape[1], basis.shape[1] + len(languages)))
    for batch, texts in iter_text_chunks(batches):
        kernel = (
            spectrum_features(texts, longest_gram)[0].times(basis).astype(np.float64)
        )
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        moments += kernel.T @ np.hstack([kernel, targets])
    return moments
