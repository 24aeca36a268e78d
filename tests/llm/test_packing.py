from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import packing, tokens
from blotter.llm.packing import (
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from blotter.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import rows

END = 1


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("word_bpe_49k.json")


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, database=None)
def test_first_fit_decreasing_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(first_fit_decreasing(lengths, 20))) == expected


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_under_cache_pressure(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 500)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    assert encoder.by_word == by_word
    special_texts = [
        "a ~ b~ <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
        "end. End, 'd. !, 3, é. ,",
    ]
    for texts in (
        [text(0)],
        [text(0), text(1)],
        EDGE_CASE_TEXTS[1:],
        special_texts,
        [""],
        [text(1)],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(resolve_tokenizer_path(name), texts)


def test_pieces_reconstruct_documents_and_fill_sequences_without_gaps(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        text("long", 30_000),
        *(text(seed, 1 + seed % 37) for seed in range(600)),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "group", "ids", "length", "start"
    )
    pieces_df = pack_documents(
        docs, vocabulary, END, sequence_length=128, group_bytes=80_000
    )
    actual = rows(
        pieces_df,
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "sequence_id",
        "offset",
    )

    for (_, doc_pieces), ids in zip(
        groupby(actual, lambda piece: piece[0]),
        reference_token_ids(vocabulary, texts),
        strict=True,
    ):
        reconstructed = []
        for _, start, length, doc_tokens, packed_ids, *_ in doc_pieces:
            assert (start, 4 * length, doc_tokens) == (
                len(reconstructed),
                len(packed_ids),
                len(ids) + 1,
            )
            reconstructed += np.frombuffer(packed_ids, "<u4").tolist()
        assert reconstructed == [*ids, END]
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in actual
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(
        token_counts.values()
    ) == 128 and token_counts.total() > 0.98 * 128 * len(token_counts)
    assert len({sequence_id >> 32 for sequence_id in token_counts}) > 3

    shuffled_df = pack_documents(
        docs.repartition(3), vocabulary, END, sequence_length=128, group_bytes=80_000
    )
    assert (
        rows(
            shuffled_df,
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "ids",
            "sequence_id",
            "offset",
        )
        == actual
    )


def test_duplicate_and_null_id_rows_are_packed_and_padded(spark, vocabulary):
    pieces_df = pack_documents(
        documents(spark, ["a", "a", None], ids=[7, 7, None]), vocabulary, 70_000, 6
    )
    [(_, ids, lengths)], [[token_id]] = rows(
        build_padded_sequences(pieces_df, 9, 6)
    ), reference_token_ids(vocabulary, ["a"])
    assert (np.frombuffer(ids, "<u4").tolist(), lengths) == (
        [token_id, 70_000, token_id, 70_000, 70_000, 9],
        [2, 2, 1],
    )


def test_handles_empty_input_and_rejects_zero_sequence_length(spark, vocabulary):
    assert rows(pack_documents(documents(spark, []), vocabulary, END)) == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), vocabulary, END, sequence_length=0)


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_rows_are_balanced_across_groups(spark, vocabulary, hot_id):
    repeats = 10 * packing.MAX_REPEATS + 1
    texts = [text("hot", 20)] * repeats + [
        None,
        *(text(seed, 20) for seed in range(1000)),
    ]
    doc_ids = [hot_id] * (repeats + 1) + list(range(1000, 2000))
    pieces = pack_documents(
        documents(spark, texts, doc_ids), vocabulary, END, group_bytes=20_000
    ).collect()
    actual = Counter(
        (piece.doc_id, *np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces
    )
    assert actual == Counter(
        (doc_id, *ids, END)
        for doc_id, ids in zip(doc_ids, reference_token_ids(vocabulary, texts))
    )
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(group_sizes) > 10 and max(group_sizes.values()) < 1.5 * len(
        pieces
    ) / len(group_sizes)
