"""Queries that run each operator over a full table in a corpus directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.chat import format_conversations
from blotter.llm.corpus import read_corpus_table, read_labelled_documents
from blotter.llm.credentials import find_secrets
from blotter.llm.decontamination import find_leaks
from blotter.llm.jaccard import find_near_duplicate_groups
from blotter.llm.language import fit_languages
from blotter.llm.packing import pack_documents
from blotter.llm.quality import fit_quality
from blotter.llm.tokens import resolve_tokenizer_path
from blotter.llm.toxicity import fit_toxicity
from blotter.llm.urls import apply_url_rules

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

TOXIC_FROM, GOOD_FROM = 0.5, 0.7


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.max(
        F.struct("lcs_share", "answer_share", "cosine", "kind", "item_id")
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    summary_cols = F.isnotnull("n_items").alias("contaminated"), F.coalesce(
        "n_items", F.lit(0)
    ).alias("n_items")
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select("doc_id", *summary_cols, "best.*")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules allow or block each page, and which rule decides."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["host", "path", "verdict"])
    )
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules).drop(
        "listed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        read_labelled_documents(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_predictions(
        model.score(read_corpus_table(spark, data_dir, "documents")),
        held_out,
        F.col("score"),
        TOXIC_FROM,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels from training."""
    held_out = _in_fold(2, of=4)
    model = fit_quality(
        read_labelled_documents(spark, data_dir, "quality").filter(~held_out),
        metadata=["n_chars"],
    )
    return _with_predictions(
        read_corpus_table(spark, data_dir, "documents"),
        held_out,
        model.score(),
        GOOD_FROM,
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with a valid turn order and report the repairs applied."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's directly detected (unlinked) secrets, plus all secret spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(direct_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    direct_spans = F.filter("spans", lambda span: ~span.linked)
    summary_cols = F.sha2(serialize_spans(direct_spans), 256).alias(
        "base_sha256"
    ), serialize_spans(F.col("spans")).alias("spans")
    secrets = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return secrets.select(
        "doc_id", *map(count_by_kind, ("assign", "access", "hex")), *summary_cols
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    prediction = fit_languages(docs.filter(~held_out)).predict()
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of near duplicates."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _with_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
