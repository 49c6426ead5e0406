"""Short text keys, frequent texts, exact store counts and UTC days."""

from datetime import date, datetime

from conftest import data_dir
from pyspark.sql import functions as F
from crumbwise.operators.analytics import approx_distinct_texts_per_store
from crumbwise.operators.scoring import score_column
from crumbwise.plans.inputs import Inputs


def test_distinct_texts_are_exact_for_every_store(spark):
    rows = [(r.storeId, r.breadCrumbs) for r in spark.read.parquet(f"{data_dir('sf0.01')}/crumbs.parquet").select("storeId", "breadCrumbs").collect()]
    stores = {s: set() for s, _ in rows if s is not None}
    for store, text in rows:
        if store is not None and text is not None:
            stores[store].add(text)
    found = approx_distinct_texts_per_store(spark.createDataFrame(rows, "storeId long, breadCrumbs string")).collect()
    assert {r.storeId: r.distinct_texts for r in found} == {s: len(t) for s, t in stores.items()}


def test_a_text_on_most_rows_is_split(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    rows = spark.range(0, 60000, 1, 8).select("id", F.when(F.col("id") % 5 > 0, "Home > Books").otherwise(F.concat(F.lit("Toys "), "id")).alias("t"), F.uuid().alias("pad"))
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        scored = score_column(rows, "t", inputs.model(), inputs.lexicon).select("id", "pad", "probability")
        assert len(scored.collect()) == 60000
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
