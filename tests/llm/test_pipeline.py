"""Corpus pipeline tests. All documents, insults and credentials are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm.queries import END_OF_DOCUMENT, VOCABULARY
from blotter.llm.tokens import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import rows

BENCHMARK_ITEM = text("item", 30)
CLEAN_TEXTS = [text(seed) for seed in range(200)]
TOXIC_TEXTS = [
    " grumbek ".join(text(f"{seed} {part}", 30) for part in range(4))
    for seed in range(30)
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[1].replace(" ", "\n") + " more"]
CONTAMINATED_TEXT = f"{text('before')} {BENCHMARK_ITEM} {text('after')}"
TEXT_WITH_SECRET = f"{text('secret')} password=madeup123 end"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        TEXT_WITH_SECRET,
        *DUPLICATE_TEXTS,
        CONTAMINATED_TEXT,
        *TOXIC_TEXTS,
    ]
    labelled_ids = [doc_id for doc_id in range(len(texts)) if doc_id % 4]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(texts[doc_id] in TOXIC_TEXTS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_packs_only_clean_documents_and_redacts_secrets(spark, corpus):
    expected_texts = [
        *CLEAN_TEXTS,
        TEXT_WITH_SECRET.replace("password=madeup123", "[REDACTED]"),
    ]
    encodings = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY)).encode_batch(
        expected_texts, add_special_tokens=False
    )
    pieces = rows(corpus_pipeline.run(spark, corpus), "doc_id", "ids")
    actual = [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in pieces]
    assert actual == [
        (doc_id, [*encoding.ids, END_OF_DOCUMENT])
        for doc_id, encoding in enumerate(encodings)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    texts = [*EDGE_CASE_TEXTS, text("long", 50_000), CLEAN_TEXTS[0], CLEAN_TEXTS[0]]
    null_columns = {
        "lang": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
    }
    docs = documents(
        spark, texts, [*range(len(texts) - 3), None, 99, 99], **null_columns
    )
    docs = with_conflicting_columns(docs, "score", "key", "id", "row", "ids")
    result_df = stage(spark, docs, corpus)

    if name == "packing":
        assert rows(result_df.filter("start = 0"), "doc_id") == rows(docs, "doc_id")
    else:
        assert result_df.dtypes == docs.dtypes
        input_rows = rows(docs, "doc_id", "text")
        assert rows(result_df, "doc_id", "text") == (
            input_rows[:-1] if name == "near_duplicates" else input_rows
        )
    assert rows(stage(spark, docs.limit(0), corpus)) == []
