"""Scoring texts with a one-vs-rest linear model.

For a text with feature counts c_f the model computes, per class k,

    z_k = b_k + sum_f w_kf * c_f / sqrt(sum_g c_g^2)
    p_k = sigmoid(z_k) / sum_j sigmoid(z_j)

One aggregation per text collects ``sum c_f * w_kf`` for all K classes at once (the weights
of a feature are a dense K-array, joined by broadcast when the model is small enough), so
no text is ever expanded into K rows; as K is fixed by the model, the per-class steps are
plain column expressions.  A text without terms scores its intercepts alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.scoring import first_max_index, lookup, sigmoid
from crumbwise.functions.text import text_key
from crumbwise.operators.features import TEXT, distinct_texts, term_count_rows, with_texts
from crumbwise.session import broadcast_if_bounded
from crumbwise.sources.lexicon import Lexicon
from crumbwise.sources.model import LinearModel

OOV_MODES = ("drop", "prior")
SCORE_COLUMNS = ("n_terms", "coverage", "scores", "probabilities", "class_idx", "categoryId", "category", "probability")


def feature_weights(model: LinearModel) -> DataFrame:
    """(feature_idx, w): the K class weights of every feature that has one, as an array."""
    k = model.n_classes
    by_feature = model.weights.groupBy("feature_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("class_idx", "weight"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                        lambda c: F.coalesce(F.try_element_at("m", c), F.lit(0.0)))
    return by_feature.select("feature_idx", dense.alias("w"))


def score_texts(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None,
                oov: str = "drop") -> DataFrame:
    """Score distinct texts (one column ``text``).

    Returns one row per text with n_terms (distinct vocabulary terms matched), coverage
    (n_terms / V; for a text without terms 0 in oov mode ``drop`` and 1/V in ``prior``),
    scores (z, by class index), probabilities, and the winning class_idx, categoryId,
    category and probability (lowest class index on ties, null when the probabilities are).
    """
    return with_texts(score_keys(texts, model, lexicon, oov), texts)


def score_keys(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None, oov: str = "drop") -> DataFrame:
    """``score_texts`` with the texts' short keys in the column ``text``."""
    return score_keys_by(texts, [model], lexicon, oov).select(TEXT, *(F.col(f"{c}_0").alias(c) for c in SCORE_COLUMNS))


def _side_by_side(models: Sequence[LinearModel]) -> LinearModel:
    """Several models as one: each has its own range of feature indices and of class indices."""
    if len(models) == 1:
        return models[0]
    vocabularies, weights, features, classes = [], [], 0, 0
    for m in models:
        vocabularies.append(m.vocabulary.select("term", (F.col("feature_idx") + features).alias("feature_idx")))
        weights.append(m.weights.select((F.col("class_idx") + classes).alias("class_idx"), (F.col("feature_idx") + features).alias("feature_idx"), "weight"))
        features, classes = features + m.n_terms, classes + m.n_classes
    return LinearModel(
        model_id=-1, category_ids=sum((m.category_ids for m in models), ()), category_names=sum((m.category_names for m in models), ()),
        intercepts=sum((m.intercepts for m in models), ()), n_terms=features, n_weights=sum(m.n_weights for m in models),
        vocabulary=reduce(DataFrame.unionAll, vocabularies), weights=reduce(DataFrame.unionAll, weights),
        n_underscores=sum(m.n_underscores for m in models))


def score_keys_by(texts: DataFrame, models: Sequence[LinearModel], lexicon: Lexicon | None, oov: str) -> DataFrame:
    """One row per text (its short key in the column ``text``) with the score columns of every model, numbered by its
    place in ``models``: texts are stemmed and their terms counted once for all models."""
    if oov not in OOV_MODES:
        raise ValueError(f"oov must be one of {OOV_MODES}")
    together = _side_by_side(models)
    # A row of weights takes as much memory as one of text for every eight classes or so.
    weights = broadcast_if_bounded(feature_weights(together), together.n_terms * (1 + together.n_classes // 8))
    rows = term_count_rows(texts, together, lexicon).join(weights, "feature_idx", "left")
    count = F.col("count").cast("double")
    dots = [F.sum(count * F.coalesce(F.get("w", c), F.lit(0.0))).alias(f"_d{c}") for c in range(together.n_classes)]
    sizes, first = [], 0
    for i, m in enumerate(models):
        own = F.lit(True) if len(models) == 1 else F.col("feature_idx").between(first, first + m.n_terms - 1)
        sizes += [F.count_if(own & (F.col("count") > 0)).alias(f"n_terms_{i}"), F.sum(F.when(own, count * count)).alias(f"_sumsq_{i}")]
        first += m.n_terms
    scored, first = rows.groupBy(TEXT).agg(*sizes, *dots), 0
    for i, m in enumerate(models):
        scored = _with_scores(scored, m, i, first, oov)
        first += m.n_classes
    return scored


def _with_scores(per_text: DataFrame, model: LinearModel, i: int, first: int, oov: str) -> DataFrame:
    """Turn the sums of model ``i``, whose classes begin at number ``first``, into its score columns."""
    k, v = model.n_classes, model.n_terms
    others = [c for c in per_text.columns if c not in {f"n_terms_{i}", f"_sumsq_{i}", *(f"_d{first + c}" for c in range(k))}]
    norm = F.sqrt(f"_sumsq_{i}")
    # K is fixed by the model, so every per-class step is a plain column expression that
    # whole-stage codegen compiles; arrays are only assembled for the output.
    z = [F.lit(model.intercepts[c]) + F.when(norm > 0, F.col(f"_d{first + c}") / norm).otherwise(F.lit(0.0))
         for c in range(k)]
    empty_coverage = 0.0 if oov == "drop" else 1.0 / v
    coverage = F.when(F.col(f"n_terms_{i}") > 0, F.col(f"n_terms_{i}") / F.lit(float(v))) \
        .otherwise(F.lit(empty_coverage))
    staged = per_text.select(*others, F.col(f"n_terms_{i}").cast("int").alias(f"n_terms_{i}"),
                             coverage.alias(f"coverage_{i}"), *[z[c].alias(f"_z{c}") for c in range(k)])
    staged = staged.select("*", *[sigmoid(F.col(f"_z{c}")).alias(f"_s{c}") for c in range(k)])
    total = sum((F.col(f"_s{c}") for c in range(1, k)), F.col("_s0"))
    staged = staged.select("*", *[F.try_divide(F.col(f"_s{c}"), total).alias(f"_p{c}") for c in range(k)])
    probs = [F.col(f"_p{c}") for c in range(k)]
    best = first_max_index(probs)
    return staged.select(
        *others, f"n_terms_{i}", f"coverage_{i}",
        F.array(*[F.col(f"_z{c}") for c in range(k)]).alias(f"scores_{i}"),
        F.array(*probs).alias(f"probabilities_{i}"),
        best.alias(f"class_idx_{i}"),
        lookup(model.category_ids, best, "bigint").alias(f"categoryId_{i}"),
        lookup(model.category_names, best, "string").alias(f"category_{i}"),
        (F.greatest(*probs) if k > 1 else probs[0]).alias(f"probability_{i}"))


def score_column(df: DataFrame, text_col: str, model: LinearModel, lexicon: Lexicon | None,
                 oov: str = "drop", null_as_empty: bool = False) -> DataFrame:
    """Attach the score columns of ``text_col`` to every row of ``df``.

    Each distinct text is scored once; rows then join the scores on the text's short key.  The join
    compares its hex form: that makes Spark shuffle both sides for this join alone, and only then does it
    split the partition of a text that carries a large share of the rows.  Rows with a null text get
    no scores unless ``null_as_empty``.
    """
    scored = score_keys(distinct_texts(df, text_col, null_as_empty=null_as_empty), model, lexicon, oov)
    return _on_rows(df, text_col, scored, null_as_empty)


def score_column_by(df: DataFrame, text_col: str, models: Sequence[LinearModel], lexicon: Lexicon | None,
                    oov: str = "drop") -> DataFrame:
    """Like ``score_column`` under several models at once; the score columns of the first end in ``_0``, and so on."""
    return _on_rows(df, text_col, score_keys_by(distinct_texts(df, text_col), models, lexicon, oov))


def _on_rows(df: DataFrame, text_col: str, scored: DataFrame, null_as_empty: bool = False) -> DataFrame:
    scored = scored.withColumn("_score_key", F.hex(TEXT)).drop(TEXT)
    key = F.col(text_col)
    if null_as_empty:
        key = F.coalesce(key, F.lit(""))
    how = "left" if null_as_empty else "inner"
    return df.join(scored, F.hex(text_key(key)) == F.col("_score_key"), how).drop("_score_key")


def class_rows(scored: DataFrame, model: LinearModel, value: str, alias: str) -> DataFrame:
    """Explode one K-array column of scored texts into (text, class_idx, categoryId, alias)."""
    exploded = scored.select(TEXT, F.posexplode(value).alias("class_idx", alias))
    return exploded.select(
        TEXT, F.col("class_idx").cast("int"),
        lookup(model.category_ids, F.col("class_idx"), "bigint").alias("categoryId"), alias)
