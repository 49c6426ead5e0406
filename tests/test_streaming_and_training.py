"""Streams over a folder that receives files, and fitting a model from labels."""

import pickle
import random
from datetime import datetime

import numpy as np
from fixtures import GOLDEN_MODEL, model_docs
from pyspark.sql import functions as F

from crumbwise.operators import reports
from crumbwise.operators.scoring import score_column
from crumbwise.plans.inputs import Inputs, release
from crumbwise.sources.lexicon import load_lexicon
from crumbwise.sources.model import validate_models
from crumbwise.sources.tables import CRUMBS_SCHEMA


def _deliver(spark, rows, folder):
    df = spark.createDataFrame([(s, n, t, i, None, None) for s, n, t, i in rows], CRUMBS_SCHEMA)
    df = df.withColumn("ingestedAt", F.current_timestamp()).withColumn("crawledAt", F.current_timestamp())
    df.coalesce(1).write.parquet(folder)


def _canon(rows):
    return sorted((r.storeId, r.breadCrumb, r.categoryId, r.noItems, round(r.probability, 9)) for r in rows)


# Made-up labeled breadcrumbs for three categories.
WORDS = {10164: ["home", "kitchen", "garden"], 20001: ["book", "art", "arts"], 30001: ["show", "case"]}


def _labels(spark, n, offset):
    rows = []
    for i in range(n):
        cid = list(WORDS)[i % 3]
        words = WORDS[cid]
        text = " > ".join(words[(i + j) % len(words)] for j in range(1 + i % 3))
        rows.append((offset + i, text, cid, "curator"))
    return spark.createDataFrame(rows, "label_id bigint, breadCrumbs string, categoryId bigint, source string")


def test_released_inputs_are_read_again(spark, tmp_path):
    folder = str(tmp_path)
    for version in (1, 2):
        model_docs(spark, [(version, GOLDEN_MODEL)]).write.mode("overwrite").parquet(f"{folder}/model_docs.parquet")
        assert Inputs(spark, folder).model().model_id == version
        release(spark, folder)
