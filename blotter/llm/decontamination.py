"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

The benchmark and corpus are split into passages, weighted by corpus TF-IDF and projected onto their
top singular vectors. Each corpus passage is scored against the benchmark passages by cosine similarity.
A candidate is a copy if nearly all words of the benchmark passage occur in order, and a paraphrase if
about half of them do and the item's answer is also present. A quote (an exact n-gram match) is found by
hash lookup and counts regardless of its cosine similarity. The corpus is only scanned, never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    concat_ranges,
    run_offsets,
    to_binary,
)
from blotter.llm.passages import (
    PAD_TERM,
    NUM_TERMS,
    Passages,
    TermSpace,
    split_passages,
    compute_idf,
    compute_truncated_svd,
    extract_terms,
)
from blotter.llm.tasks import (
    Batches,
    as_text,
    map_batches,
    scratch_tables,
    sum_arrays,
    iter_text_chunks,
    get_column_type,
)
from blotter.operators.joins import broadcast_if_small
from blotter.storage import cut_lineage, empty_dataframe

# Corpus passages overlap by a full benchmark passage, so a copy is always contained in one of them.
ITEM_WORDS = 32
CORPUS_WORDS = 2 * ITEM_WORDS

# Shorter common subsequences are indistinguishable from chance matches.
MIN_MATCHED_WORDS = 6

# N-gram length of a quote. Benchmark passages overlap by more, so a quote is always contained in one of them.
QUOTE_WORDS = 13

# Benchmark passages are queried by key terms: those whose squared IDF is at least this fraction of the passage mean.
KEY_TERM_FRACTION = 0.5

# Benchmark passages per block (one corpus scan each), and the approximate broadcast size of a passage.
# A passage with a longer answer counts as several.
BLOCK_PASSAGES = 16_384
PASSAGE_BYTES = 1024

# Batch sizes for computing cosine similarities and verifying candidates.
COSINE_BATCH_SIZE = 1 << 20
CANDIDATE_BATCH_SIZE = 4096

EVIDENCE_SCHEMA = "lcs_share double, answer_share double, cosine double, first_word bigint, quoted boolean"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching a corpus passage to a benchmark passage.

    ``cosine`` is relative to the cosine of a verbatim copy surrounded by the corpus passage's other words.
    ``copy`` and ``paraphrase`` are fractions of words in the longest common subsequence (LCS). ``answer``
    is the fraction of the answer's squared IDF weight that a paraphrase needs within ``answer_reach`` words.
    """

    cosine: float = 0.3
    copy: float = 0.9
    paraphrase: float = 0.45
    answer: float = 0.5
    answer_reach: int = 128


@dataclass(frozen=True)
class QuoteIndex:
    """Inverted index from the distinct ``hashes`` of ``QUOTE_WORDS``-grams to the ``passages`` containing them."""

    hashes: np.ndarray
    passages: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray) -> QuoteIndex:
        passages, positions = np.nonzero(terms[:, QUOTE_WORDS - 1 :] != PAD_TERM)
        hashes = _ngram_hashes(terms.ravel())[passages * ITEM_WORDS + positions]
        order = np.argsort(hashes)
        offsets = run_offsets(hashes[order])
        return cls(hashes[order[offsets[:-1]]], passages[order], offsets)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(self, corpus: Passages) -> tuple[np.ndarray, np.ndarray]:
        """For each quote, in corpus order, return a passage that fully contains it and its index in ``hashes``."""
        hash_indices = self._index.get_indexer(_ngram_hashes(corpus.words))
        starts = np.flatnonzero(hash_indices >= 0)
        rows = corpus.start.searchsorted(starts, "right") - 1
        in_one_text = starts + QUOTE_WORDS <= corpus.offsets[corpus.text[rows] + 1]
        return rows[in_one_text], hash_indices[starts[in_one_text]]

    def pairs(
        self, rows: np.ndarray, hash_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Convert ``find`` results to a boolean matrix of which corpus passages quote which benchmark passages."""
        quoted = np.zeros(shape, bool)
        for start in range(0, len(rows), len(quoted)):
            chunk = slice(start, start + len(quoted))
            posting_starts = self.offsets[hash_indices[chunk]]
            lengths = self.offsets[hash_indices[chunk] + 1] - posting_starts
            quoted[
                np.repeat(rows[chunk], lengths),
                self.passages[concat_ranges(posting_starts, lengths)],
            ] = True
        return quoted


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for a block of benchmark passages. Each ``directions`` column has cosine 1 with its own passage."""

    space: TermSpace
    basis: np.ndarray
    item_ids: pa.Array
    terms: np.ndarray
    answers: list[np.ndarray]
    directions: np.ndarray
    norms: np.ndarray
    quotes: QuoteIndex

    @classmethod
    def of(
        cls, space: TermSpace, basis: np.ndarray, passages: pa.Table
    ) -> BenchmarkIndex:
        terms = _unpack_term_rows(passages["terms"])
        answers = [
            np.frombuffer(packed, np.int32) for packed in passages["answer"].to_pylist()
        ]
        vectors, norms = space.vectors(terms)
        queries = space.vectors(_mask_common_terms(terms, space.idf))[0].times(basis)
        directions = queries / np.maximum(
            (queries * vectors.times(basis)).sum(axis=1, keepdims=True), 1e-12
        )
        item_ids = passages["item_id"].combine_chunks()
        return cls(
            space,
            basis,
            item_ids,
            terms,
            answers,
            directions.T.copy(),
            norms,
            QuoteIndex.of(terms),
        )

    def candidates(
        self, passages: np.ndarray, min_cosine: float, quoted: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (corpus, benchmark) passage pairs that are ``quoted`` or similar enough, with their cosines."""
        vectors, norms = self.space.vectors(passages)
        cosines = vectors.times(self.basis) @ self.directions
        may_be_similar = cosines.max(axis=1) >= min_cosine * np.minimum(
            self.norms.min() / norms, 1
        )
        candidate_rows = np.flatnonzero(may_be_similar | quoted.any(axis=1))
        is_similar = cosines[candidate_rows] >= min_cosine * np.minimum(
            self.norms / norms[candidate_rows, None], 1
        )
        rows, items = np.nonzero(is_similar | quoted[candidate_rows])
        return (
            candidate_rows[rows],
            items,
            np.minimum(cosines[candidate_rows[rows], items], 1),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rank: int = 128,
    need: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where a passage of the item occurs anywhere in the document's ``text``.

    ``kind`` is, in order of precedence, ``copy``, ``quote`` (13 consecutive shared words) or ``paraphrase``. A shorter
    quote counts only if it qualifies as a copy or paraphrase. ``lcs_share``, ``answer_share``, ``cosine`` and
    ``first_word`` (the document passage's offset) describe the best match, with ties resolved to the last one.
    ``answer`` optionally names a benchmark column; items without an answer fall back to their IDF-weighted passage words.

    Matching ignores case and punctuation. Null or empty texts and items of fewer than six words never match.
    Duplicate rows produce one result row, and null is a valid id. Other columns are ignored, and either input
    may be empty. The corpus is scanned twice to fit the latent space, then once per benchmark block.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", as_text("text").alias("text"))
    items = benchmark.select(
        "item_id",
        as_text("text").alias("text"),
        as_text(answer or F.lit(None)).alias("answer"),
    )
    item_id_ddl = f"item_id {get_column_type(items, 'item_id')}"
    schema = (
        f"doc_id {get_column_type(texts, 'doc_id')}, {item_id_ddl}, {EVIDENCE_SCHEMA}"
    )

    with scratch_tables(spark) as store:
        passages = store(
            map_batches(
                items,
                _extract_item_passages,
                f"{item_id_ddl}, terms binary, answer binary",
            ).distinct()
        )
        weighted_count = (
            passages.selectExpr(
                f"sum(1 + octet_length(answer) DIV {PASSAGE_BYTES})"
            ).first()[0]
            or 0
        )
        num_blocks = math.ceil(weighted_count / BLOCK_PASSAGES)
        match_dfs = [empty_dataframe(spark, schema)]
        if num_blocks:
            space = _build_term_space(passages, compute_idf(texts))
            basis, _ = compute_truncated_svd(
                [(items, ITEM_WORDS), (texts, CORPUS_WORDS)], space, rank
            )
        for block_id in range(num_blocks):
            block = passages.where(
                F.pmod(F.xxhash64(*passages.columns), F.lit(num_blocks)) == block_id
            ).toArrow()
            if len(block):
                index = spark.sparkContext.broadcast(
                    BenchmarkIndex.of(space, basis, block)
                )
                match_dfs.append(
                    store(
                        map_batches(
                            texts,
                            partial(_search_index, index=index, need=need),
                            schema,
                        )
                    )
                )
                index.destroy()

        best_match = F.max(
            F.struct("lcs_share", "answer_share", "cosine", "first_word")
        ).alias("best")
        kind = F.when(F.col("best.lcs_share") >= need.copy, "copy").when(
            F.col("quoted"), "quote"
        )
        leaks = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc_id", "item_id")
            .agg(best_match, F.max("quoted").alias("quoted"))
        )
        return cut_lineage(
            leaks.select(
                "doc_id",
                "item_id",
                kind.otherwise("paraphrase").alias("kind"),
                "best.*",
            )
        )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in the output of ``find_leaks``, leaving the rest unchanged."""
    leaked_ids = broadcast_if_small(leaks.select(F.col("doc_id").alias("id")))
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["id"]), "left_anti"
    )


def lcs_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return the LCS length of each 32-term pattern and the corresponding row of ``texts``, ignoring padding.

    Uses one bit per pattern term (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    is_equal = (
        texts[:, :, None] == np.where(patterns == PAD_TERM, -1, patterns)[:, None, :]
    )
    unmatched = np.full(len(patterns), 0xFFFFFFFF, np.uint32)
    for match_mask in (
        np.packbits(is_equal, bitorder="little").view("<u4").reshape(texts.shape).T
    ):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched).astype(np.int64)


def _extract_item_passages(batches: Batches) -> Batches:
    for batch, texts in iter_text_chunks(batches):
        passages = split_passages(texts, ITEM_WORDS)
        answer_terms, offsets = extract_terms(batch["answer"].fill_null(""))
        item_answers = (
            answer_terms[offsets[item] : offsets[item + 1]] for item in passages.text
        )
        answers = [
            np.unique(terms if len(terms) else fallback).tobytes()
            for terms, fallback in zip(item_answers, passages.terms)
        ]
        passage_offsets = np.arange(len(answers) + 1) * ITEM_WORDS
        packed = {
            "terms": to_binary(passages.terms, passage_offsets),
            "answer": pa.array(answers, pa.binary()),
        }
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(passages.text), **packed}
        )


def _unpack_term_rows(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(packed, np.int32)[0].reshape(-1, ITEM_WORDS)


def _ngram_hashes(terms: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each full sliding window of ``QUOTE_WORDS`` terms."""
    term_hashes = mix64(terms.astype(np.uint64))
    hashes = np.zeros(max(len(terms) - QUOTE_WORDS + 1, 0), np.uint64)
    for offset in range(QUOTE_WORDS):
        hashes *= GOLDEN_GAMMA
        hashes += term_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _mask_common_terms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Replace common terms with padding, since they mostly add noise from chance matches to the cosine."""
    squared_idf = idf[passages] ** 2
    means = squared_idf.sum(axis=1, keepdims=True) / np.count_nonzero(
        passages, axis=1, keepdims=True
    )
    return np.where(squared_idf >= KEY_TERM_FRACTION * means, passages, PAD_TERM)


def _build_term_space(passages: DataFrame, idf: np.ndarray) -> TermSpace:
    """Build a term space with one column per benchmark key term."""

    def flag_key_terms(batches: Batches) -> np.ndarray:
        is_key = np.zeros(NUM_TERMS, bool)
        for batch in batches:
            is_key[_mask_common_terms(_unpack_term_rows(batch["terms"]), idf)] = True
        return is_key

    return TermSpace.of(
        idf,
        np.flatnonzero(
            sum_arrays(passages.select("terms"), flag_key_terms, (NUM_TERMS,))
        ),
    )


def _search_index(batches: Batches, index: Broadcast, need: LeakThresholds) -> Batches:
    block = index.value
    chunk_size = max(1, COSINE_BATCH_SIZE // len(block.terms))
    for batch, texts in iter_text_chunks(batches):
        passages = split_passages(texts, CORPUS_WORDS)
        quote_rows, hash_indices = block.quotes.find(passages)
        for start in range(0, len(passages.terms), chunk_size):
            terms = passages.terms[start : start + chunk_size]
            quote_slice = slice(*quote_rows.searchsorted([start, start + chunk_size]))
            quoted = block.quotes.pairs(
                quote_rows[quote_slice] - start,
                hash_indices[quote_slice],
                (len(terms), len(block.terms)),
            )
            rows, items, cosines = block.candidates(terms, need.cosine, quoted)
            candidates = start + rows, items, cosines, quoted[rows, items]
            for offset in range(0, len(rows), CANDIDATE_BATCH_SIZE):
                candidate_batch = (
                    values[offset : offset + CANDIDATE_BATCH_SIZE]
                    for values in candidates
                )
                yield _verify_candidates(
                    batch["doc_id"], passages, *candidate_batch, block, need
                )


def _verify_candidates(
    doc_ids: pa.Array,
    passages: Passages,
    rows: np.ndarray,
    items: np.ndarray,
    cosines: np.ndarray,
    quoted: np.ndarray,
    index: BenchmarkIndex,
    need: LeakThresholds,
) -> pa.RecordBatch:
    """Return the candidates that are ``quoted`` or pass the LCS and answer checks."""
    match_lengths = lcs_lengths(index.terms[items], passages.terms[rows])
    lcs_shares = np.where(
        match_lengths >= MIN_MATCHED_WORDS,
        match_lengths / np.count_nonzero(index.terms[items], axis=1),
        0,
    )
    doc_indices = passages.text[rows]
    starts = passages.start[rows]
    answer_shares = np.zeros(len(rows))
    for i in np.flatnonzero(lcs_shares >= need.paraphrase):
        window_start = max(
            passages.offsets[doc_indices[i]], starts[i] - need.answer_reach
        )
        window_end = min(
            passages.offsets[doc_indices[i] + 1],
            starts[i] + CORPUS_WORDS + need.answer_reach,
        )
        answer = index.answers[items[i]]
        weights = index.space.idf[answer].astype(np.float64) ** 2
        answer_shares[i] = (
            weights
            * (answer[:, None] == passages.words[window_start:window_end]).any(axis=1)
        ).sum() / weights.sum()
    evidence = {
        "doc_id": doc_ids.take(doc_indices),
        "item_id": index.item_ids.take(items),
        "lcs_share": lcs_shares,
        "answer_share": answer_shares,
        "cosine": cosines.astype(np.float64).round(3),
        "first_word": starts - passages.offsets[doc_indices],
        "quoted": quoted,
    }
    is_leak = (
        quoted
        | (lcs_shares >= need.copy)
        | (lcs_shares >= need.paraphrase) & (answer_shares >= need.answer)
    )
    return pa.record_batch(evidence).filter(is_leak)
