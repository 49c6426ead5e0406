"""Measuring models against labeled breadcrumbs.

Evaluation rows are labeled rows with a present, non-empty text and a category; repeated
texts count once per label row.  Each distinct labeled text is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.time import utc_month
from crumbwise.operators.reports import is_kept
from crumbwise.operators.scoring import score_column, score_column_by, score_keys_by
from crumbwise.operators.training import cross_validate
from crumbwise.session import broadcast_if_bounded, stored
from crumbwise.sources.lexicon import Lexicon
from crumbwise.sources.model import LinearModel


def _scored_labels(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """Evaluation rows with the label, the predicted category and whether the label is a
    class of the model."""
    renamed = labels.withColumnRenamed("categoryId", "label")
    scored = score_column(renamed, "breadCrumbs", model, lexicon)
    return scored.select("label_id", "breadCrumbs", "label", "source",
                         F.col("categoryId").alias("predicted"),
                         F.col("label").isin(list(model.category_ids)).alias("in_model"), "coverage", "probability")


def accuracy(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """rows, correct and accuracy of one model over rows labeled with one of its classes."""
    return accuracies(labels, [model], lexicon)


def accuracies(labels: DataFrame, models: Sequence[LinearModel], lexicon: Lexicon | None) -> DataFrame:
    """``accuracy`` of each of several models; texts are stemmed once for all."""
    scored = score_column_by(labels.withColumnRenamed("categoryId", "label"), "breadCrumbs", models, lexicon)
    known = [F.col("label").isin(list(m.category_ids)) for m in models]
    counts = scored.agg(*[F.count_if(k).alias(f"rows_{i}") for i, k in enumerate(known)],
                        *[F.count_if(k & (F.col(f"categoryId_{i}") == F.col("label"))).alias(f"correct_{i}") for i, k in enumerate(known)])
    each = F.explode(F.array(*[F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.col(f"rows_{i}").alias("rows"),
                                        F.col(f"correct_{i}").alias("correct")) for i, m in enumerate(models)]))
    return counts.select(each.alias("m")).select("m.*", F.try_divide(F.col("m.correct").cast("double"), F.col("m.rows").cast("double")).alias("accuracy"))


def confusion_matrix(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """Rows per (labeled category, predicted category), labels outside the model kept."""
    scored = _scored_labels(labels, model, lexicon)
    return scored.groupBy(F.col("label").alias("label_categoryId"),
                          F.col("predicted").alias("predicted_categoryId")).agg(
        F.count(F.lit(1)).alias("rows"))


def precision_recall(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """Support, predictions, hits, precision and recall of every class of the model.

    Each row contributes once as its label and once as its prediction, so one aggregation
    per category gives all three counts.
    """
    scored = _scored_labels(labels, model, lexicon).where("in_model")
    hit = (F.col("predicted") == F.col("label")).cast("int")
    roles = F.explode(F.array(
        F.struct(F.col("label").alias("categoryId"), F.lit(1).alias("s"), F.lit(0).alias("p"), hit.alias("c")),
        F.struct(F.col("predicted").alias("categoryId"), F.lit(0).alias("s"), F.lit(1).alias("p"),
                 F.lit(0).alias("c"))))
    counts = (scored.select(roles.alias("r")).select("r.*")
              .groupBy("categoryId").agg(F.sum("s").alias("support"), F.sum("p").alias("predicted"),
                                         F.sum("c").alias("correct")))
    classes = broadcast_if_bounded(model.classes().select("categoryId"), model.n_classes)
    out = classes.join(counts, "categoryId", "left").select(
        "categoryId", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("support", "predicted", "correct")])
    return out.select("categoryId", "support", "predicted", "correct",
                      F.try_divide(F.col("correct").cast("double"), F.col("predicted").cast("double"))
                      .alias("precision"),
                      F.try_divide(F.col("correct").cast("double"), F.col("support").cast("double"))
                      .alias("recall"))


def label_source_agreement(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """How often each label source agrees with the model."""
    scored = _scored_labels(labels, model, lexicon).where("in_model")
    per = scored.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted") == F.col("label")).alias("agreeing"))
    return per.select("source", "rows", "agreeing",
                      F.try_divide(F.col("agreeing").cast("double"), F.col("rows").cast("double"))
                      .alias("agreement"))


def version_agreement(texts: DataFrame, current: LinearModel, older: LinearModel,
                      lexicon: Lexicon | None) -> DataFrame:
    """Per category of the current model: texts matched by both models and how often the
    older model predicts the same category.  ``texts`` has one column ``text``; they are stemmed and scored once for both."""
    both = score_keys_by(texts, [current, older], lexicon, "drop").where((F.col("coverage_0") > 0) & (F.col("coverage_1") > 0))
    per = both.groupBy(F.col("categoryId_0").alias("categoryId")).agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if(F.col("categoryId_1") == F.col("categoryId_0")).alias("agreeing"))
    return per.select("categoryId", "texts", "agreeing",
                      F.try_divide(F.col("agreeing").cast("double"), F.col("texts").cast("double"))
                      .alias("agreement"))


def switch_report(rows: DataFrame, old: LinearModel, new: LinearModel, lexicon: Lexicon | None, threshold: float = 0.5) -> DataFrame:
    """Categories that stores would gain, lose or keep in the store report if ``new`` took over from ``old``.

    ``rows`` are accepted breadcrumb rows; they are stemmed and scored once for both models.  Each model has its own
    vocabulary, so it keeps its own rows.  One aggregation sums both sides, which makes a join of the two reports
    needless: rows meet by storeId, storeName (null being one name) and categoryId.
    """
    scored = score_column_by(rows, "breadCrumbs", [old, new], lexicon)
    sides = F.explode(F.array(*[
        F.struct(F.lit(i).alias("side"), F.col(f"categoryId_{i}").alias("categoryId"), F.col(f"coverage_{i}").alias("coverage"),
                 F.col(f"probability_{i}").alias("probability")) for i in (0, 1)]))
    n = F.col("noItems").cast("double")
    kept = scored.select("storeId", "storeName", "noItems", sides.alias("s")).select("storeId", "storeName", "noItems", "s.*").where(is_kept())

    def confidence(side):
        mean = F.sum(F.when(F.col("side") == side, n * F.col("probability"))) / F.sum(F.when(F.col("side") == side, n))
        return F.when(mean > F.lit(threshold), mean)

    groups = kept.groupBy("storeId", "storeName", "categoryId").agg(confidence(0).alias("old_probability"), confidence(1).alias("new_probability"))
    before, after = F.col("old_probability").isNotNull(), F.col("new_probability").isNotNull()
    change = F.when(before & after, "kept").when(before, "lost").otherwise("gained")
    return groups.where(before | after).select("storeId", "storeName", "categoryId", change.alias("change"), "old_probability", "new_probability")


def live_model_report(crawl: DataFrame, labels: DataFrame, models: Sequence[tuple[datetime, LinearModel]], lexicon: Lexicon | None) -> DataFrame:
    """How the model that was live at the time served each UTC month: what it matched, how sure it was, how often labels agree.

    ``models`` are the usable ones with their publication times (UTC); the latest published one is live, of equal times the
    one with the larger id.  ``crawl`` are accepted breadcrumb rows with items and a crawledAt, ``labels`` evaluation rows.
    Every row is scored once, by its own model: the rows of each model's time are read apart.  Rows from before the first
    model have a null model_id and no scores.
    """
    rows = crawl.select(F.col("crawledAt").alias("at"), "breadCrumbs", "noItems", F.lit(None).cast("bigint").alias("label")).unionByName(
        labels.select(F.col("labeledAt").alias("at"), "breadCrumbs", F.lit(None).cast("bigint").alias("noItems"), F.col("categoryId").alias("label")))
    rows = rows.where("at IS NOT NULL").withColumn("month", utc_month("at"))
    order = sorted(models, key=lambda m: (m[0], m[1].model_id))
    micros = F.unix_micros("at")
    times = [(published - datetime(1970, 1, 1)) // timedelta(microseconds=1) for published, _ in order]
    empty = {"model_id": "bigint", "coverage": "double", "probability": "double", "categoryId": "bigint", "known": "boolean"}
    parts = [(rows.where(micros < times[0]) if times else rows).select("*", *[F.lit(None).cast(t).alias(c) for c, t in empty.items()])]
    for (_, model), begin, end in zip(order, times, [*times[1:], None][:len(times)], strict=True):
        if begin == end:
            continue
        own = rows.where((micros >= begin) & (micros < end) if end is not None else micros >= begin)
        parts.append(score_column(own, "breadCrumbs", model, lexicon).select(
            *rows.columns, F.lit(model.model_id).cast("bigint").alias("model_id"), "coverage", "probability", "categoryId",
            F.col("label").isin(list(model.category_ids)).alias("known")))
    crawled, labeled = F.col("noItems").isNotNull(), F.col("label").isNotNull()
    matched = crawled & (F.col("coverage") > 0)
    n = F.col("noItems").cast("double")

    def number(column):
        return F.coalesce(column, F.lit(0)).cast("bigint")

    report = reduce(DataFrame.unionByName, parts).groupBy("month", "model_id").agg(
        F.count_if(crawled).alias("crawl_rows"), F.count_if(labeled).alias("label_rows"), number(F.sum("noItems")).alias("items"),
        number(F.sum(F.when(matched, F.col("noItems")))).alias("matched_items"),
        (F.sum(F.when(matched, n * F.col("probability"))) / F.sum(F.when(matched, n))).alias("confidence"),
        F.count_if(labeled & F.col("known")).alias("known_labels"), F.count_if(labeled & F.col("known") & (F.col("label") == F.col("categoryId"))).alias("correct"))
    report = report.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("known_labels").cast("double")))
    scores = ["matched_items", "confidence", "known_labels", "correct", "accuracy"]
    return report.select("month", "model_id", "crawl_rows", "label_rows", "items", *[F.when(F.col("model_id").isNotNull(), F.col(c)).alias(c) for c in scores])


def doubtful_labels(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """Labeled rows whose category is probably wrong, with a better one: label_id, categoryId, suggested_categoryId.

    Two witnesses judge a label: the published model, and a model trained on the other labels without the row's text.  A label is
    doubted if neither agrees with it.  The suggestion is what the newly trained model says, which has seen how
    labels are given today.
    """
    trained = cross_validate(labels, model, lexicon).select("label_id", "predicted_categoryId")
    # Written first: a filter on the predicted class would be pushed into the scoring, with a copy of all its steps for each class.
    published = stored(_scored_labels(labels, model, lexicon).where("in_model").select("label_id", "label", "predicted"), "label-predictions")
    both = published.join(trained, "label_id")
    return both.where((F.col("predicted") != F.col("label")) & (F.col("predicted_categoryId") != F.col("label"))).select(
        "label_id", F.col("label").alias("categoryId"), F.col("predicted_categoryId").alias("suggested_categoryId"))


def calibration_curve(labels: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """How often predictions of each confidence are right, as a curve that never falls.

    Rows labeled with a class of the model and matched by its vocabulary are counted by their winning probability,
    rounded half up to four decimals.  That leaves 10,001 rows at most, to which one task fits the curve.
    """
    scored = _scored_labels(labels, model, lexicon).where(F.col("in_model") & (F.col("coverage") > 0))
    counts = scored.groupBy(F.round("probability", 4).cast("decimal(5,4)").alias("confidence")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == F.col("label")).alias("correct"))
    return counts.repartition(1).mapInPandas(_fit_curve, "confidence decimal(5,4), rows bigint, correct bigint, calibrated double")


def _fit_curve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Isotonic regression by pooling adjacent violators, in whole numbers."""
    frames = list(frames)
    if frames:
        points = pd.concat(frames).sort_values("confidence", ignore_index=True)
        yield points.assign(calibrated=isotonic(points["rows"].tolist(), points["correct"].tolist()))


def isotonic(rows: Sequence[int], correct: Sequence[int]) -> list[float]:
    """The never-falling shares of ``correct`` in ``rows`` with the least squared error over all rows."""
    pools = []  # rows, correct, points
    for n, hits in zip(rows, correct, strict=True):
        points = 1
        while pools and pools[-1][1] * n >= hits * pools[-1][0]:
            more, more_hits, more_points = pools.pop()
            n, hits, points = n + more, hits + more_hits, points + more_points
        pools.append((n, hits, points))
    return [hits / n for n, hits, points in pools for _ in range(points)]
