"""Prepare a text corpus for training: five stages, each read from what the one before it wrote.

Run it with ``run(spark, folder)`` on a folder with the tables ``documents`` (doc_id, text, lang, source, n_chars)
and ``benchmark`` (item_id, text).  Intermediate tables go below the shared folder in ``spark.checkpoint.dir``, so a
lost executor costs no finished stage.  Every row is judged by its own text: rows without a doc_id like others, and rows that
share one apart.  An empty table of documents gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from crumbwise.llm import byte_bpe, decontamination, language_id, near_duplicates, quality_rules
from crumbwise.session import scratch_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LEAST_LANGUAGE_SCORE = 0.3
LEAST_FAMILIAR = 0.65  # clean documents have 0.93 and more, texts in unlearned languages about 0.45 and less


def pass_quality_rules(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, null and empty texts among them."""
    return quality_rules.passing(docs)


def know_language(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach, and texts without letters."""
    return language_id.in_known_languages(docs, LEAST_LANGUAGE_SCORE, LEAST_FAMILIAR)


def drop_near_duplicates(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, the one with the smallest doc_id.

    Of rows that repeat both doc_id and text, one stays.  Texts without words are no duplicates of each other.
    """
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts contain none."""
    items = decontamination.questions_and_answers(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.without_leaks(docs, items)


def encode_tokens(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, with the offsets that decoding needs; null and empty texts have none."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("language", know_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the surviving documents with their tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
