"""Validate the built-in queries on the generated corpus against reference SQL, naive search or held-out labels."""

import hashlib
import re
import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter import llm
from blotter.llm import queries
from blotter.llm.corpus import TABLE_SCHEMAS
from blotter.llm.tokens import resolve_tokenizer_path
from tests.llm.test_credentials import plain_spans
from tests.support import rows


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


def select(corpus, sql):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
        return sorted(conn.sql(sql).fetchall())


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.near_duplicates])
def test_exact_queries_match_reference_sql(spark, corpus, query):
    assert rows(query(spark, corpus)) == select(
        corpus, (files(llm) / f"{query.__name__}.sql").read_text()
    )


def test_piece_checksums_match_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))
    expected = []
    for doc_id, text in select(corpus, "SELECT doc_id, text FROM documents"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    pieces = rows(
        queries.packed_pieces(spark, corpus),
        "doc_id",
        "start",
        "ids_crc32",
        "length",
        "sequence_id",
    )
    assert [piece[:3] for piece in pieces] == expected
    assert sum(piece[3] for piece in pieces) > 0.99 * 2048 * len(
        {piece[4] for piece in pieces}
    )


def test_flags_benchmark_8gram_overlap_as_contamination(spark, corpus):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in select(corpus, "SELECT text FROM benchmark")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in select(corpus, "SELECT doc_id, text FROM documents")
    ]
    assert (
        rows(queries.benchmark_leaks(spark, corpus), "doc_id", "contaminated")
        == expected
    )


def test_secret_counts_and_digests_match_naive_search(spark, corpus):
    texts = dict(select(corpus, "SELECT doc_id, text FROM documents"))
    actual = rows(queries.secret_spans(spark, corpus))
    assert len(actual) == len(texts)
    for doc_id, *counts, digest, _ in actual:
        spans = plain_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            digest
            == hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest()
        )


@pytest.mark.parametrize(
    "query, truth, fold, least",
    [
        (queries.toxicity_scores, "SELECT doc_id, toxic FROM labels", (0, 5), 0.9),
        (queries.quality_scores, "SELECT doc_id, quality FROM labels", (2, 4), 0.97),
        (
            queries.document_languages,
            "SELECT doc_id, lang FROM documents",
            (0, 5),
            0.98,
        ),
    ],
)
def test_held_out_recall_meets_threshold_for_every_class(
    spark, data_dir, query, truth, fold, least
):
    corpus = str(data_dir / "sf0.1")
    truth, results = dict(select(corpus, truth)), rows(
        query(spark, corpus).drop("score")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        for doc_id, held_out, _ in results
    )
    for label in set(truth.values()):
        predictions = [
            predicted
            for doc_id, held_out, predicted in results
            if held_out and truth.get(doc_id) == label
        ]
        assert predictions.count(label) >= least * len(predictions) > 0


def test_every_turn_is_rendered_in_order(spark, corpus):
    transcripts = select(
        corpus,
        "SELECT conv_id, string_agg(text, '' ORDER BY turn) FROM conversations GROUP BY conv_id",
    )
    rendered = rows(queries.formatted_chats(spark, corpus), "conv_id", "text")
    markup_pattern = r"<\|im_start\|>\w+|<\|im_end\|>|\n"
    assert [
        (conv_id, re.sub(markup_pattern, "", text)) for conv_id, text in rendered
    ] == [(c, t.replace("\n", "")) for c, t in transcripts]
