"""Store and category analytics built on the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbwise.functions.scoring import first_max_index, lookup
from crumbwise.functions.text import path_labels, text_key
from crumbwise.functions.time import utc_day, utc_month
from crumbwise.operators.reports import filter_covered, store_prediction_groups
from crumbwise.sources.model import LinearModel

SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def store_category_mix_long(sums: DataFrame, model: LinearModel) -> DataFrame:
    """One row per store and class: the class's share of the store's item-weighted mix.

    ``sums`` are store weighted sums; a store has exactly K rows, so nothing is unbounded.
    """
    exploded = sums.select("storeId", "noItems", F.posexplode("weighted_sums").alias("class_idx", "s"))
    return exploded.select(
        "storeId",
        lookup(model.category_ids, F.col("class_idx"), "bigint").alias("categoryId"),
        lookup(model.category_names, F.col("class_idx"), "string").alias("category"),
        F.try_divide("s", F.col("noItems").cast("double")).alias("share"),
        F.col("class_idx").cast("int"))


def store_top_categories(mix_long: DataFrame, top: int = 3) -> DataFrame:
    """Each store's ``top`` classes by share (ties by lower class index), ranked from 1."""
    w = Window.partitionBy("storeId").orderBy(F.col("share").desc(), F.col("class_idx"))
    ranked = mix_long.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("storeId", "rank", "categoryId", "category", "share")


def category_item_totals(r1: DataFrame) -> DataFrame:
    """Rows, items and distinct stores per predicted category."""
    return r1.groupBy("categoryId", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("noItems").alias("items"),
        F.countDistinct("storeId").alias("stores"))


def category_store_counts(r3: DataFrame) -> DataFrame:
    """Distinct stores per category among confident store predictions."""
    return r3.groupBy("categoryId", "category").agg(F.countDistinct("storeId").alias("stores"))


def store_category_item_share(r1: DataFrame) -> DataFrame:
    """Each store's share of its kept items per predicted category."""
    per = r1.groupBy("storeId", "categoryId", "category").agg(F.sum("noItems").alias("items"))
    total = F.sum("items").over(Window.partitionBy("storeId"))
    return per.select("storeId", "categoryId", "category", "items",
                      F.try_divide(F.col("items").cast("double"), total.cast("double")).alias("share"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Store-category groups and distinct stores surviving each confidence threshold.

    A store survives a threshold when its best group does, so one aggregation per store and
    one global aggregation answer every threshold at once.
    """
    groups = store_prediction_groups(scored)
    per_store = groups.groupBy("storeId").agg(
        F.max("probability").alias("best"),
        *[F.count_if(F.col("probability") > F.lit(t)).alias(f"g{i}") for i, t in enumerate(thresholds)])
    totals = per_store.agg(
        *[F.sum(f"g{i}").alias(f"g{i}") for i in range(len(thresholds))],
        *[F.count_if(F.col("best") > F.lit(t)).alias(f"s{i}") for i, t in enumerate(thresholds)])
    rows = ", ".join(f"{float(t)}D, coalesce(g{i}, 0L), s{i}" for i, t in enumerate(thresholds))
    return totals.selectExpr(f"stack({len(thresholds)}, {rows}) as (threshold, groups, stores)")


def low_confidence_predictions(r1: DataFrame, threshold: float = 0.4) -> DataFrame:
    """R1 rows whose unweighted winning probability is below ``threshold``."""
    plain = F.try_divide("probability", F.col("noItems").cast("double"))
    return (r1.where(plain < F.lit(threshold))
            .select("storeId", "breadCrumb", "noItems", "categoryId", plain.alias("probability")))


def daily_category_items(scored: DataFrame) -> DataFrame:
    """Kept rows and items per UTC crawl day and predicted category."""
    kept = filter_covered(scored).where(F.col("crawledAt").isNotNull())
    return kept.groupBy(utc_day("crawledAt").alias("day"), "categoryId").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("noItems").alias("items"))


def store_mix_drift(scored: DataFrame, model: LinearModel, early: str, late: str) -> DataFrame:
    """Total absolute change of each store's category mix between two crawl months.

    ``early`` and ``late`` are ``YYYY-MM``.  One aggregation per store sums both months
    side by side, so no join between the months is needed.
    """
    kept = filter_covered(scored).where(F.col("crawledAt").isNotNull())
    month = F.date_format(utc_day("crawledAt"), "yyyy-MM")
    kept = kept.withColumn("_m", month).where(F.col("_m").isin(early, late))
    n = F.col("noItems").cast("double")
    k = model.n_classes
    aggs = [F.sum(F.when(F.col("_m") == early, F.col("noItems"))).alias("items_early"),
            F.sum(F.when(F.col("_m") == late, F.col("noItems"))).alias("items_late")]
    for c in range(k):
        aggs.append(F.sum(F.when(F.col("_m") == early, n * F.get("probabilities", c))).alias(f"e{c}"))
        aggs.append(F.sum(F.when(F.col("_m") == late, n * F.get("probabilities", c))).alias(f"l{c}"))
    per = kept.groupBy("storeId").agg(*aggs).where(
        F.col("items_early").isNotNull() & F.col("items_late").isNotNull())
    shift = sum((F.abs(F.col(f"l{c}") / F.col("items_late") - F.col(f"e{c}") / F.col("items_early"))
                 for c in range(1, k)),
                F.abs(F.col("l0") / F.col("items_late") - F.col("e0") / F.col("items_early")))
    return per.select("storeId", "items_early", "items_late", shift.alias("shift"))


def approx_distinct_texts_per_store(crumbs: DataFrame) -> DataFrame:
    """Distinct non-null texts per store, counted exactly.

    A sketch is off by a whole text in small stores; two aggregations over short text keys are
    exact for every store and shuffle each distinct pair once.
    """
    pairs = crumbs.where("storeId IS NOT NULL").select("storeId", text_key(F.col("breadCrumbs")).alias("key")).distinct()
    return pairs.groupBy("storeId").agg(F.count("key").cast("double").alias("distinct_texts"))


def approx_item_quantiles_by_category(r1: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate 50/90/99th percentiles of noItems per category."""
    q = F.percentile_approx("noItems", [0.5, 0.9, 0.99], accuracy)
    per = r1.groupBy("categoryId").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per.select("categoryId", "rows", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                      F.col("q")[2].alias("q99"))


def store_coverage_summary(tagged: DataFrame) -> DataFrame:
    """Per store: rows, rejected, uncovered (accepted but not kept), kept and kept items.

    ``tagged`` holds every crumbs row with a non-null storeId, its reject ``reason`` and the
    coverage of its text.
    """
    accepted = F.col("reason").isNull()
    kept = accepted & (F.col("noItems") > 0) & (F.col("coverage") > 0)
    return tagged.groupBy("storeId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(accepted & ~kept).alias("uncovered"),
        F.count_if(kept).alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.col("noItems"))), F.lit(0)).cast("bigint").alias("kept_items"))


def store_category_history(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """From which month to which month each store confidently sold each category.

    A store sells a category in a UTC crawl month if the item-weighted mean confidence of that month's kept rows predicted
    as it is above ``threshold``.  Only months in which the store has kept rows count: others neither end a run nor make it
    longer.  ``ongoing`` marks runs that reach the store's latest month.  Rows without a crawl time are left out.
    """
    kept = filter_covered(scored).where(F.col("crawledAt").isNotNull())
    n = F.col("noItems").cast("double")
    groups = kept.groupBy("storeId", utc_month("crawledAt").alias("month"), "categoryId", "category").agg(
        (F.sum(n * F.col("probability")) / F.sum(n)).alias("confidence"))
    # From here on there is at most one row per store, month and category.
    months = Window.partitionBy("storeId").orderBy("month")
    numbered = groups.withColumn("nth", F.dense_rank().over(months))
    numbered = numbered.withColumn("latest", F.max("nth").over(Window.partitionBy("storeId")))
    sold = numbered.where(F.col("confidence") > F.lit(threshold))
    in_order = Window.partitionBy("storeId", "categoryId").orderBy("nth")
    runs = sold.withColumn("run", F.col("nth") - F.row_number().over(in_order))
    return runs.groupBy("storeId", "categoryId", "category", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        (F.max("nth") == F.max("latest")).alias("ongoing")).drop("run")


def store_label_categories(scored: DataFrame, model: LinearModel) -> DataFrame:
    """The category that each of a store's own navigation labels mostly leads to.

    A kept row counts for every label of its path, once each.  Each class's probability is averaged over these rows, weighted
    by items, and the class with the largest mean names the label.
    """
    k = model.n_classes
    n = F.col("noItems").cast("double")
    rows = filter_covered(scored).select("storeId", "noItems", "probabilities", F.explode(F.array_distinct(path_labels(F.col("breadCrumbs")))).alias("label"))
    sums = rows.groupBy("storeId", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("noItems").alias("items"),
        *[F.sum(n * F.get("probabilities", c)).alias(f"_s{c}") for c in range(k)])
    means = sums.select("storeId", "label", "rows", "items", *[(F.col(f"_s{c}") / F.col("items")).alias(f"_m{c}") for c in range(k)])
    values = [F.col(f"_m{c}") for c in range(k)]
    best = first_max_index(values)
    return means.select("storeId", "label", "rows", "items", lookup(model.category_ids, best, "bigint").alias("categoryId"),
                        lookup(model.category_names, best, "string").alias("category"),
                        (F.greatest(*values) if k > 1 else values[0]).alias("probability"))
