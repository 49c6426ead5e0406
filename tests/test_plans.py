"""Physical plans of the reports: no Python evaluation, no cartesian products, one shuffle
of texts before all per-text work."""

import pytest
from conftest import data_dir

from crumbwise.operators import features
from crumbwise.plans import queries as q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["breadcrumb_predictions", "store_probabilities", "store_predictions",
                                  "categorize_documents"])
def test_report_plans(spark, name):
    plan = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_prunes_columns(spark):
    df = q.store_predictions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<storeId:bigint,storeName:string,breadCrumbs:string,noItems:bigint>" in plan


def test_two_models_are_compared_in_one_pass_over_the_texts(spark):
    agreement, one_model = (plan_text(query(spark, data_dir("sf0.001"))) for query in (q.model_version_agreement, q.breadcrumb_predictions))
    assert agreement.count("regexp_extract_all") == one_model.count("regexp_extract_all") > 0


def test_texts_are_dealt_out_by_their_length(spark, monkeypatch):
    """A task unfolds each of its texts into many rows, so more text takes more tasks, however small its bytes."""
    rows = spark.range(400).selectExpr("concat('home > books ', id) AS breadCrumbs")
    monkeypatch.setattr(features, "CHARACTERS_PER_TASK", 200)
    tokens = features.text_tokens(features.distinct_texts(rows), keyed=True)
    counts = tokens.groupBy("text").count()
    assert tokens.rdd.getNumPartitions() == counts.rdd.getNumPartitions() >= 30
    assert counts.count() == 400
