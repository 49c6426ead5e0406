"""What each vocabulary term decides: rows that would lose their last term, or change category, without it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.scoring import first_max_index, sigmoid
from crumbwise.functions.text import text_key
from crumbwise.operators.features import TEXT, distinct_texts, term_count_rows
from crumbwise.operators.scoring import feature_weights
from crumbwise.session import broadcast_if_bounded, stored
from crumbwise.sources.lexicon import Lexicon
from crumbwise.sources.model import LinearModel


def _with_winner(df: DataFrame, scores: list[Column], name: str) -> DataFrame:
    """Add the most probable class of linear scores, as in scoring.  Each step has columns of its own, or Spark would copy
    all steps before it into every class."""
    df = df.select("*", *[sigmoid(z).alias(f"_s{c}") for c, z in enumerate(scores)])
    odds = [F.col(f"_s{c}") for c in range(len(scores))]
    df = df.withColumn("_total", sum(odds[1:], odds[0]))
    df = df.select("*", *[F.try_divide(x, F.col("_total")).alias(f"_p{c}") for c, x in enumerate(odds)])
    shares = [f"_p{c}" for c in range(len(scores))]
    return df.withColumn(name, first_max_index([F.col(p) for p in shares])).drop("_total", *shares, *(f"_s{c}" for c in range(len(scores))))


def vocabulary_term_impact(rows: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """One row per vocabulary term, each judged as if only it were missing: term, feature_idx, rows that have it, and of those
    the rows (and items) left without any term, and those that would change category.

    ``rows`` are accepted breadcrumb rows; those without items don't count.  Texts with the same terms, each equally often, fare
    alike (case, order and unknown words don't matter), so they are judged together; these groups are written before they are judged,
    as two steps read them.  A group's class sums are taken once.  Taking a term away subtracts its part from them and scales the
    rest to unit length anew, so a group costs one step per term it has, not one scoring per term.
    """
    k = model.n_classes
    rows = rows.where(F.col("noItems") > 0)
    texts = rows.groupBy(text_key(F.col("breadCrumbs")).alias(TEXT)).agg(F.count(F.lit(1)).alias("rows"), F.sum("noItems").alias("items"))
    weights = broadcast_if_bounded(feature_weights(model), model.n_terms)
    count = F.col("count").cast("double")
    terms = term_count_rows(distinct_texts(rows), model, lexicon).where(F.col("count") > 0).groupBy(TEXT).agg(
        F.array_sort(F.collect_list(F.struct("feature_idx", "count"))).alias("terms"))
    alike = terms.join(texts, TEXT).groupBy("terms").agg(F.sum("rows").alias("rows"), F.sum("items").alias("items"))
    texts = stored(alike.withColumn(TEXT, text_key(F.col("terms").cast("string"))), "texts-by-terms")
    found = texts.select(TEXT, F.inline("terms")).join(weights, "feature_idx", "left")
    parts = found.select(TEXT, "feature_idx", count.alias("count"), *[(count * F.coalesce(F.get("w", c), F.lit(0.0))).alias(f"_w{c}") for c in range(k)])
    sums = parts.groupBy(TEXT).agg(F.count(F.lit(1)).alias("n_terms"), F.sum(F.col("count") * F.col("count")).alias("squares"),
                                   *[F.sum(f"_w{c}").alias(f"_d{c}") for c in range(k)])
    sums = _with_winner(sums, [F.lit(b) + F.col(f"_d{c}") / F.sqrt("squares") for c, b in enumerate(model.intercepts)], "now")
    rest = F.sqrt(F.col("squares") - F.col("count") * F.col("count"))  # whole numbers, so exact
    without = [F.lit(b) + F.try_divide(F.col(f"_d{c}") - F.col(f"_w{c}"), rest) for c, b in enumerate(model.intercepts)]
    judged = _with_winner(parts.join(sums, TEXT), without, "then").select(TEXT, "feature_idx", (F.col("n_terms") == 1).alias("lost"), "now", "then")
    changed = ~F.col("lost") & (F.col("then") != F.col("now"))
    impact = judged.withColumn("changed", changed).join(texts.drop("terms"), TEXT).groupBy("feature_idx").agg(
        F.sum("rows").alias("rows"), *[F.sum(F.when(F.col(kind), F.col(c))).alias(f"{kind}_{c}") for kind in ("lost", "changed") for c in ("rows", "items")])
    numbers = ["rows", "lost_rows", "lost_items", "changed_rows", "changed_items"]
    return model.vocabulary.join(impact, "feature_idx", "left").select(
        "term", "feature_idx", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
