"""Readers for a corpus: a directory of Parquet tables (documents, labels, benchmark, pages and conversations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import broadcast_if_small
from blotter.storage import Location

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A documents file small enough to be a single row group could run on just one core, so it is repartitioned.
SPLIT_BYTES = 2 * 1024 * 1024
ROW_GROUP_SPLITS = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its schema from ``TABLE_SCHEMAS``."""
    location = Location(spark, data_dir) / f"{table}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(location.path)
    num_splits = (
        location.size() // SPLIT_BYTES
        if table == "documents" and location.is_file()
        else 0
    )
    return (
        df.repartition(min(num_splits, parallelism), "doc_id")
        if 1 < num_splits < ROW_GROUP_SPLITS
        else df
    )


def read_labelled_documents(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read documents joined with ``label_col`` (``quality`` or ``toxic``), excluding those without that label."""
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", label_col)
        .filter(F.isnotnull(label_col))
    )
    return read_corpus_table(spark, data_dir, "documents").join(
        broadcast_if_small(labels_df), "doc_id"
    )
