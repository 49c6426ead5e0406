"""Model document validation and the tables a document holds."""

import copy
import json

from fixtures import GOLDEN_MODEL, model_docs
from pyspark.sql import functions as F

from crumbwise.sources.model import (ModelError, class_sizes_table, classes_table, load_model,
                                     validate_models, weights_table)


def reasons(spark, docs):
    return {r.model_id: (r.valid, r.reason, r.n_classes, r.n_terms, r.n_weights)
            for r in validate_models(model_docs(spark, docs)).collect()}


def test_published_models(spark):
    from conftest import data_dir

    docs = spark.read.parquet(f"{data_dir('sf0.001')}/model_docs.parquet")
    got = {r.model_id: (r.valid, r.reason) for r in validate_models(docs).collect()}
    assert got[6] == (True, None) and got[7] == (True, None) and got[8][0] is False


def test_broken_documents(spark):
    few_intercepts = copy.deepcopy(GOLDEN_MODEL)
    few_intercepts["intercept"] = [-1.0, -1.5]
    bad_index = copy.deepcopy(GOLDEN_MODEL)
    bad_index["coefficients"]["2"]["class_coefficients"]["10"] = 1.0
    bad_keys = copy.deepcopy(GOLDEN_MODEL)
    bad_keys["classes"] = {"0": 10164, "1": 20001, "3": 30001}
    no_name = copy.deepcopy(GOLDEN_MODEL)
    no_name["classes"]["2"] = 99
    missing = {k: v for k, v in GOLDEN_MODEL.items() if k != "vocabulary"}
    got = reasons(spark, [(1, GOLDEN_MODEL), (2, "not json {"), (3, few_intercepts), (4, bad_index),
                          (5, bad_keys), (6, no_name), (7, missing), (8, "[1, 2]")])
    assert got[1] == (True, None, 3, 10, 11)
    assert got[2] == (False, "not_json", None, None, None)
    assert got[3][:2] == (False, "intercept")
    assert got[4][:2] == (False, "weights")
    assert got[5][:2] == (False, "class_keys")
    assert got[6][:2] == (False, "class_names")
    assert got[7][:2] == (False, "missing_key")
    assert got[8][:2] == (False, "not_json")


def test_strings_are_not_numbers(spark):
    docs = [copy.deepcopy(GOLDEN_MODEL) for _ in range(4)]
    docs[0]["intercept"][1] = "-1.5"
    docs[1]["vocabulary"]["book"] = "2"
    docs[2]["coefficients"]["1"]["class_coefficients"]["2"] = "4.0"
    docs[3]["class_names"]["20001"] = 'Books ":" 5'
    got = reasons(spark, enumerate(docs))
    assert [got[k][1] for k in range(4)] == ["intercept", "vocabulary", "weights", None]


def test_blocks_bind_by_position_and_integers_are_weights(spark):
    doc = copy.deepcopy(GOLDEN_MODEL)
    # Block keys that look like other class indices must not matter.
    doc["coefficients"] = {"2": doc["coefficients"]["0"], "0": doc["coefficients"]["1"],
                           "1": doc["coefficients"]["2"]}
    doc["coefficients"]["2"]["class_coefficients"]["0"] = 2
    doc["intercept"][1] = -2
    docs = model_docs(spark, [(1, json.dumps(doc))])
    w = {(r.class_idx, r.feature_idx): r.weight for r in weights_table(docs, 1).collect()}
    assert w[(0, 0)] == 2.0 and w[(1, 2)] == 4.0 and w[(2, 9)] == 0.5
    assert {r.class_idx: r.intercept for r in classes_table(docs, 1).collect()}[1] == -2.0
    sizes = {r.class_idx: (r.declared_size, r.weight_count) for r in class_sizes_table(docs, 1).collect()}
    assert sizes == {0: (3, 3), 1: (4, 4), 2: (4, 4)}


def test_unusable_model_refuses_to_load(spark):
    docs = model_docs(spark, [(1, "{}")])
    try:
        load_model(docs, 1)
    except ModelError as e:
        assert "missing_key" in str(e)
    else:
        raise AssertionError("loaded a broken model")
    assert docs.where(F.col("model_id") == 1).count() == 1
