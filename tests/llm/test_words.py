import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from blotter.llm import words
from blotter.llm.arrays import CsrMatrix, from_binary, lengths_to_offsets, to_binary
from blotter.llm.tasks import sum_arrays
from tests.llm.support import EDGE_CASE_TEXTS

TEXTS = st.lists(st.text("aAb éß\t\n.“東😀\x00 ", max_size=40), max_size=6)


def words_per_text(spans):
    tokens = [
        spans.data[start : start + length].decode()
        for start, length in zip(spans.starts, spans.lengths)
    ]
    assert (
        len(set(zip(tokens, spans.hashes)))
        == len(set(tokens))
        == len(set(spans.hashes))
    )
    return [tokens[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@given(TEXTS)
@example(EDGE_CASE_TEXTS[1:])
@settings(deadline=None, database=None)
def test_tokenizers_match_regex_and_hashes_uniquely_identify_words(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert words_per_text(words.tokenize_whitespace(batch)) == [
        regex.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    lowered = pc.utf8_lower(batch).to_pylist()
    assert words_per_text(words.tokenize_alphanumeric(batch)) == [
        regex.findall(r"[\pL\pM\pN]+", text) for text in lowered
    ]


def test_similar_long_words_have_distinct_hashes():
    long_words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    long_words += ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8]
    assert len(set(words.tokenize_whitespace(pa.array(long_words)).hashes)) == len(
        long_words
    )


def test_chunks_cover_batch_and_respect_row_limit():
    texts = [None] * 2000 + ["long " * words.CHUNK_BYTES, "short"]
    chunks = [chunk.to_pylist() for _, chunk in words.chunks(pa.array(texts))]
    assert (
        sum(chunks, []) == [text or "" for text in texts]
        and max(map(len, chunks)) == words.CHUNK_ROWS
    )


def test_binary_round_trip_handles_sliced_arrays():
    values, offsets = from_binary(
        to_binary(np.arange(5, dtype=np.uint16), lengths_to_offsets([2, 0, 3]))[1:],
        np.uint16,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(30, 9)) * (rng.random((30, 9)) < 0.2)
    sparse = CsrMatrix(
        dense[dense != 0],
        np.nonzero(dense)[1],
        lengths_to_offsets((dense != 0).sum(axis=1)),
    )
    right = rng.normal(size=(9, 4))
    active_columns, transposed = sparse.transposed()
    assert np.allclose(
        transposed.times(sparse.times(right)), (dense.T @ dense @ right)[active_columns]
    )


def test_sum_arrays_aggregates_across_partitions(spark):
    def count_ids(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 50_000, minlength=50_000)
            for batch in batches
        )

    assert (
        sum_arrays(spark.range(150_000, numPartitions=5), count_ids, (250, 200)) == 3
    ).all()
