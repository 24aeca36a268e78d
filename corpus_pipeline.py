"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the labels and
benchmark. All stages but the last return the columns of ``docs``. See the operator docstrings for handling of
nulls, empty texts and duplicate rows. Extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.corpus import read_corpus_table, read_labelled_documents
from blotter.llm.credentials import PLACEHOLDER, redact_secrets
from blotter.llm.decontamination import drop_leaks, find_leaks
from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.queries import END_OF_DOCUMENT, VOCABULARY
from blotter.llm.tokens import resolve_tokenizer_path
from blotter.llm.toxicity import drop_toxic, fit_toxicity
from blotter.storage import Location, new_work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on the corpus's labelled texts."""
    return drop_toxic(
        docs, fit_toxicity(read_labelled_documents(spark, sf_dir, "toxic"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` to match, without dropping any documents."""
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack chunks of their token ids into sequences of length 2048."""
    return pack_documents(docs, resolve_tokenizer_path(VOCABULARY), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents and return the packed chunks.

    Each stage's output is materialized to shared storage, so executor loss never recomputes an earlier stage.
    It is deleted once the next stage completes. The final output is retained, as it backs the returned DataFrame.
    """
    work_dir = Location(spark, new_work_folder(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    prev_output_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = work_dir / name
        output_dir.write_rows(result_df)
        if prev_output_dir:
            prev_output_dir.discard()
        docs = spark.read.schema(result_df.schema).parquet(output_dir.path)
        prev_output_dir = output_dir
    return docs
