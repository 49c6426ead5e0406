"""Explicit schemas of the input tables and readers for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRUMBS_SCHEMA = T.StructType([
    T.StructField("storeId", T.LongType()),
    T.StructField("storeName", T.StringType()),
    T.StructField("breadCrumbs", T.StringType()),
    T.StructField("noItems", T.LongType()),
    T.StructField("crawledAt", T.TimestampType()),
    T.StructField("ingestedAt", T.TimestampType()),
])

LABELED_CRUMBS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("breadCrumbs", T.StringType()),
    T.StructField("categoryId", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("labeledAt", T.TimestampType()),
])

MODEL_DOCS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("publishedAt", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LEXICON_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "crumbs": CRUMBS_SCHEMA,
    "labeled_crumbs": LABELED_CRUMBS_SCHEMA,
    "model_docs": MODEL_DOCS_SCHEMA,
    "lexicon_lines": LEXICON_LINES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
