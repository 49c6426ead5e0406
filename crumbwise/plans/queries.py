"""Ready-made queries over a folder of Parquet tables.

Every function takes a session and the folder holding ``crumbs``, ``labeled_crumbs``,
``model_docs``, ``lexicon_lines`` (and ``documents``) and returns a DataFrame.  Scoring
uses the most recently published usable model, the lexicon of ``lexicon_lines`` and oov
mode ``drop`` unless stated otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.functions.text import text_key, tokens, tokens_or_empty
from crumbwise.operators import analytics, evaluation, impact, navigation, neighbours, reports, segments
from crumbwise.operators import features as feat
from crumbwise.operators.scoring import class_rows, score_column, score_texts
from crumbwise.plans.inputs import Inputs
from crumbwise.session import broadcast_if_bounded, scratch_dir
from crumbwise.sources import model as models
from crumbwise.sources.crumbs import reject_reason, rejection_counts, split_valid, write_quarantine
from crumbwise.sources.lexicon import lexicon_exceptions as parse_exceptions
from crumbwise.sources.lexicon import lexicon_lemmas as parse_lemmas

TEXT = feat.TEXT

log = logging.getLogger(__name__)


def _as_breadcrumbs(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(TEXT, "breadCrumbs")


def _text_weights(rows: DataFrame) -> DataFrame:
    """Distinct texts with the number of rows carrying them and their positive items."""
    pos_items = F.when(F.col("noItems") > 0, F.col("noItems"))
    agg = [F.count(F.lit(1)).alias("w")]
    if "noItems" in rows.columns:
        agg.append(F.sum(pos_items).alias("w_items"))
    weights = rows.where(F.col("breadCrumbs").isNotNull()).groupBy(F.col("breadCrumbs").alias(TEXT)).agg(*agg)
    return feat.by_key(weights, rows, "breadCrumbs")


def _keyed(weights: DataFrame) -> DataFrame:
    """Text weights with the texts' short keys in place of the texts."""
    return weights.withColumn(TEXT, text_key(F.col(TEXT)))


# ---------------------------------------------------------------- text features

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct non-null breadcrumb text."""
    texts = feat.distinct_texts(Inputs(spark, tables_dir).crumbs)
    return texts.select(F.col(TEXT).alias("breadCrumbs"), tokens(F.col(TEXT)).alias("tokens"))


def tokenize_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every distinct breadcrumb value, null included, never null themselves."""
    texts = Inputs(spark, tables_dir).crumbs.select("breadCrumbs").distinct()
    return texts.select("breadCrumbs", tokens_or_empty(F.col("breadCrumbs")).alias("tokens"))


def stem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lexicon stems of every distinct non-null text, sorted by code point."""
    inp = Inputs(spark, tables_dir)
    texts = feat.distinct_texts(inp.crumbs)
    stems = feat.text_stems(texts, inp.lexicon, keyed=True).groupBy(TEXT).agg(
        F.array_sort(F.collect_list("stem")).alias("stems"))
    return _as_breadcrumbs(feat.with_texts(stems, texts))


def unstemmed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens the lexicon cannot stem, with occurrences and rows over all crumbs rows."""
    inp = Inputs(spark, tables_dir)
    weights = _text_weights(inp.crumbs)
    toks = feat.text_tokens(weights.select(TEXT), keyed=True).where(F.col("token").isNotNull())
    forms = broadcast_if_bounded(inp.lexicon.stems.select(F.col("form").alias("token")),
                                 inp.lexicon.n_forms)
    lost = (toks.join(forms, "token", "left_anti")
            .groupBy(TEXT, "token").agg(F.count(F.lit(1)).alias("c")))
    return (lost.join(_keyed(weights), TEXT)
            .groupBy("token").agg(F.sum(F.col("c") * F.col("w")).alias("occurrences"),
                                  F.sum("w").alias("rows")))


def cooccurrence_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stem pair term with its occurrences and rows over all crumbs rows.

    The result is, by definition, every pair of stems found together in a text.  Pairs are
    formed between each text's *distinct* stems with their counts (``c_a * c_b`` occurrences,
    ``c(c-1)/2`` for a repeated stem), so a text costs d(d+1)/2 rows for d distinct stems,
    however long it is; stems come from the lexicon, which bounds d.  The self-join is on
    the text's short key, by which both sides are already partitioned.

    Stems may hold underscores, so two pairs of a text can make one term; it counts the text's rows once.
    """
    inp = Inputs(spark, tables_dir)
    weights = _text_weights(inp.crumbs)
    counts = (feat.stem_counts(weights.select(TEXT), inp.lexicon, keyed=True).where(F.col("c") > 0)
              .join(_keyed(weights).drop("w_items"), TEXT))
    pairs = feat.stem_pairs(counts, carry=("w",))
    per_text = pairs.groupBy(TEXT, F.concat("a", F.lit("_"), "b").alias("pair"), "w").agg(F.sum("n").alias("n"))
    return per_text.groupBy("pair").agg(F.sum(F.col("n") * F.col("w")).alias("occurrences"), F.sum("w").alias("rows"))


def vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary terms (stems and stem pairs) of each distinct text with their counts."""
    inp = Inputs(spark, tables_dir)
    return _as_breadcrumbs(feat.vocabulary_terms(feat.distinct_texts(inp.crumbs), inp.model(), inp.lexicon))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature indices and counts of each distinct text."""
    inp = Inputs(spark, tables_dir)
    return _as_breadcrumbs(feat.term_counts(feat.distinct_texts(inp.crumbs), inp.model(), inp.lexicon))


def vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length feature vector of each distinct text, one row per feature."""
    inp = Inputs(spark, tables_dir)
    return _as_breadcrumbs(feat.vectorize(feat.distinct_texts(inp.crumbs), inp.model(), inp.lexicon))


def _scored_texts(spark: SparkSession, tables_dir: str, oov: str = "drop") -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return score_texts(feat.distinct_texts(inp.crumbs), inp.model(), inp.lexicon, oov)


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the vocabulary each distinct text matches."""
    return _as_breadcrumbs(_scored_texts(spark, tables_dir).select(TEXT, "coverage"))


def oov_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems missing from the vocabulary, by occurrences, rows and items of accepted rows."""
    inp = Inputs(spark, tables_dir)
    weights = _text_weights(inp.accepted())
    model = inp.model()
    counts = feat.stem_counts(weights.select(TEXT), inp.lexicon, keyed=True).where(F.col("c") > 0)
    vocab = broadcast_if_bounded(model.vocabulary.select(F.col("term").alias("stem")), model.n_terms)
    oov = counts.join(vocab, "stem", "left_anti")
    return (oov.join(_keyed(weights), TEXT)
            .groupBy("stem").agg(F.sum(F.col("c") * F.col("w")).alias("occurrences"),
                                 F.sum("w").alias("rows"),
                                 F.coalesce(F.sum("w_items"), F.lit(0)).cast("bigint").alias("items")))


# ---------------------------------------------------------------- model and lexicon tables

def model_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each model document is usable, with its sizes and the first broken rule."""
    return models.validate_models(Inputs(spark, tables_dir).model_docs)


def _checked_model_id(inp: Inputs, model_id: int | None) -> int:
    return inp.model(model_id).model_id


def model_classes(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Classes of one model: index, category id, name, intercept."""
    inp = Inputs(spark, tables_dir)
    return models.classes_table(inp.model_docs, _checked_model_id(inp, model_id))


def model_vocabulary(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Vocabulary of one model: term and feature index."""
    inp = Inputs(spark, tables_dir)
    return models.vocabulary_table(inp.model_docs, _checked_model_id(inp, model_id))


def model_weights(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Sparse class weights of one model."""
    inp = Inputs(spark, tables_dir)
    return models.weights_table(inp.model_docs, _checked_model_id(inp, model_id))


def model_class_sizes(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Declared coefficient count beside the real number of weights, per class."""
    inp = Inputs(spark, tables_dir)
    return models.class_sizes_table(inp.model_docs, _checked_model_id(inp, model_id))


def model_version_diff(spark: SparkSession, tables_dir: str, old_id: int | None = None,
                       new_id: int | None = None) -> DataFrame:
    """Terms the current model added to or removed from the previous one's vocabulary."""
    inp = Inputs(spark, tables_dir)
    old = inp.previous_model_id if old_id is None else old_id
    new = inp.current_model_id if new_id is None else new_id
    return models.vocabulary_diff(inp.model_docs, old, new)


def lexicon_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (lemma, pos) pairs of the lexicon's index files."""
    return parse_lemmas(Inputs(spark, tables_dir).table("lexicon_lines"))


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stem dictionary: every token the lexicon can stem, with all its stems."""
    return Inputs(spark, tables_dir).lexicon.stems


def lexicon_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (form, pos, lemma) triples of the lexicon's exception files."""
    return parse_exceptions(Inputs(spark, tables_dir).table("lexicon_lines"))


# ---------------------------------------------------------------- reading and reports

def read_breadcrumbs(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Accepted breadcrumb rows; rejected rows are written with their reason to a quarantine
    and counted by reason (from the written quarantine, which is small)."""
    parts = split_valid(Inputs(spark, tables_dir).crumbs)
    quarantine = quarantine_path or scratch_dir(spark, "quarantine")
    write_quarantine(parts.rejected, quarantine)
    counts = {r.reason: r.rows for r in rejection_counts(spark.read.parquet(quarantine)).collect()}
    log.info("breadcrumb rows rejected by reason: %s", counts)
    return parts.accepted


def filter_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """crumbs rows whose text is present and not empty."""
    return reports.filter_nonempty(Inputs(spark, tables_dir).crumbs)


def weight_by_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows with item-weighted class distribution and coverage."""
    return reports.weight_by_items(Inputs(spark, tables_dir).scored())


def filter_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows kept for the reports (items and vocabulary terms)."""
    kept = reports.filter_covered(Inputs(spark, tables_dir).scored())
    return kept.select("storeId", "storeName", "breadCrumbs", "noItems")


def breadcrumb_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R1: kept rows with category and item-weighted probability and coverage."""
    return reports.breadcrumb_predictions(Inputs(spark, tables_dir).scored())


def breadcrumb_predictions_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R1 in oov mode prior: texts without terms count with intercept-only odds."""
    return reports.breadcrumb_predictions(Inputs(spark, tables_dir).scored(oov="prior"))


def breadcrumb_predictions_no_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R1 without a stemming lexicon: every token is its own stem."""
    return reports.breadcrumb_predictions(Inputs(spark, tables_dir).scored(use_lexicon=False))


def unweighted_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R1 rows with the plain winning probability."""
    return reports.unweighted_probability(breadcrumb_predictions(spark, tables_dir))


def store_weighted_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: items, item-weighted class sums and coverage sum over kept rows."""
    inp = Inputs(spark, tables_dir)
    return reports.store_weighted_sums(inp.scored(), inp.model())


def store_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R2: each store's item-weighted category mix."""
    inp = Inputs(spark, tables_dir)
    return reports.store_probabilities(inp.scored(), inp.model())


def store_probabilities_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R2 in oov mode prior."""
    inp = Inputs(spark, tables_dir)
    return reports.store_probabilities(inp.scored(oov="prior"), inp.model())


def store_predictions(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """R3: categories a store confidently sells, by item-weighted mean confidence."""
    return reports.store_predictions(Inputs(spark, tables_dir).scored(), threshold)


def store_predictions_prior(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """R3 in oov mode prior."""
    return reports.store_predictions(Inputs(spark, tables_dir).scored(oov="prior"), threshold)


# ---------------------------------------------------------------- scoring per text

def decision_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear score of every class for every distinct text."""
    inp = Inputs(spark, tables_dir)
    scored = _scored_texts(spark, tables_dir)
    return _as_breadcrumbs(class_rows(scored, inp.model(), "scores", "score"))


def ovr_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest probability of every class for every distinct text."""
    inp = Inputs(spark, tables_dir)
    scored = _scored_texts(spark, tables_dir)
    return _as_breadcrumbs(class_rows(scored, inp.model(), "probabilities", "probability"))


def predict_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable class of every distinct text."""
    scored = _scored_texts(spark, tables_dir)
    return _as_breadcrumbs(scored.select(TEXT, "class_idx", "categoryId", "category", "probability"))


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and full class distribution of every distinct text."""
    scored = _scored_texts(spark, tables_dir)
    return _as_breadcrumbs(scored.select(TEXT, "coverage", "probabilities"))


def categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, probability and coverage of every distinct text, null read as empty."""
    inp = Inputs(spark, tables_dir)
    texts = inp.crumbs.select("breadCrumbs").distinct()
    scored = score_column(texts, "breadCrumbs", inp.model(), inp.lexicon, null_as_empty=True)
    return scored.select("breadCrumbs", "categoryId", "category", "probability", "coverage")


def crumb_row_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crumbs row with the unweighted prediction of its text."""
    inp = Inputs(spark, tables_dir)
    scored = score_column(inp.crumbs, "breadCrumbs", inp.model(), inp.lexicon, null_as_empty=True)
    return scored.select("storeId", "breadCrumbs", "noItems", "categoryId", "category",
                         "probability", "coverage")


def categorize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document classified with the breadcrumb model over its whole text."""
    inp = Inputs(spark, tables_dir)
    docs = inp.table("documents").select("doc_id", "text")
    scored = score_column(docs, "text", inp.model(), inp.lexicon, null_as_empty=True)
    return scored.select("doc_id", "categoryId", "category", "probability", "coverage")


# ---------------------------------------------------------------- input quality


def unmatched_breadcrumbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted texts the reports drop: no vocabulary term, or no items."""
    scored = Inputs(spark, tables_dir).scored()
    dropped = scored.where(~reports.is_kept())
    reason = F.when(F.col("n_terms") == 0, F.lit("no_terms")).otherwise(F.lit("no_items"))
    return dropped.groupBy("breadCrumbs", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("noItems") > 0, F.col("noItems"))), F.lit(0)).cast("bigint")
        .alias("items"))


def store_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, every crumbs row accounted for as rejected, unmatched or kept."""
    inp = Inputs(spark, tables_dir)
    rows = inp.crumbs.where(F.col("storeId").isNotNull()).withColumn("reason", reject_reason())
    tagged = score_column(rows, "breadCrumbs", inp.model(), inp.lexicon, null_as_empty=True)
    return analytics.store_coverage_summary(tagged)


# ---------------------------------------------------------------- store and category analytics

def _r1(inp: Inputs) -> DataFrame:
    return reports.breadcrumb_predictions(inp.scored())


def store_category_mix_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's category mix, one row per store and class."""
    inp = Inputs(spark, tables_dir)
    mix = analytics.store_category_mix_long(reports.store_weighted_sums(inp.scored(), inp.model()), inp.model())
    return mix.drop("class_idx")


def store_top_categories(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Each store's largest categories by item-weighted share."""
    inp = Inputs(spark, tables_dir)
    mix = analytics.store_category_mix_long(reports.store_weighted_sums(inp.scored(), inp.model()), inp.model())
    return analytics.store_top_categories(mix, top)


def category_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows, items and stores per predicted category."""
    return analytics.category_item_totals(_r1(Inputs(spark, tables_dir)))


def category_store_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the model confidently says sell each category."""
    return analytics.category_store_counts(store_predictions(spark, tables_dir))


def store_category_item_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's share of kept items per predicted category."""
    return analytics.store_category_item_share(_r1(Inputs(spark, tables_dir)))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-category predictions and stores surviving several confidence thresholds."""
    return analytics.threshold_sweep(Inputs(spark, tables_dir).scored())


def low_confidence_predictions(spark: SparkSession, tables_dir: str, threshold: float = 0.4) -> DataFrame:
    """Kept rows whose plain winning probability is below ``threshold``."""
    return analytics.low_confidence_predictions(_r1(Inputs(spark, tables_dir)), threshold)


def daily_category_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows and items per crawl day and predicted category."""
    inp = Inputs(spark, tables_dir)
    return analytics.daily_category_items(inp.scored(inp.accepted(keep_columns=True)))


def store_mix_drift(spark: SparkSession, tables_dir: str, early: str = "2026-02",
                    late: str = "2026-06") -> DataFrame:
    """How far each store's category mix moved between two crawl months."""
    inp = Inputs(spark, tables_dir)
    return analytics.store_mix_drift(inp.scored(inp.accepted(keep_columns=True)), inp.model(), early, late)


def store_category_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which month to which month each store confidently sold each category."""
    inp = Inputs(spark, tables_dir)
    return analytics.store_category_history(inp.scored(inp.accepted(keep_columns=True)))


def store_label_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category that each of a store's own navigation labels mostly leads to."""
    inp = Inputs(spark, tables_dir)
    return analytics.store_label_categories(inp.scored(), inp.model())


def store_navigation_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's navigation tree mapped to categories by its highest nodes that hold practically one."""
    return navigation.store_navigation_map(Inputs(spark, tables_dir).scored())


def store_similar_stores(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The stores whose category mix is most similar to each store's."""
    inp = Inputs(spark, tables_dir)
    mixes = reports.store_probabilities(inp.scored(), inp.model())
    vectors = mixes.select(F.col("storeId").alias("id"), F.array(*reports.probability_columns(inp.model())).alias("v"))
    return neighbours.most_similar(vectors, top).toDF("storeId", "rank", "other_storeId", "similarity")


def approx_distinct_texts_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct texts per store."""
    return analytics.approx_distinct_texts_per_store(Inputs(spark, tables_dir).crumbs)


def approx_item_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item counts per predicted category."""
    return analytics.approx_item_quantiles_by_category(_r1(Inputs(spark, tables_dir)))


def approx_top_oov_tokens(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The out-of-vocabulary stems found in the most accepted rows (a top-k report)."""
    counts = oov_token_frequency(spark, tables_dir)
    return (counts.orderBy(F.col("rows").desc(), F.col("stem")).limit(top)
            .select("stem", F.col("rows").cast("double").alias("rows_estimate")))


def model_vocabulary_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each vocabulary term matches accepted rows; unmatched terms show zeros."""
    inp = Inputs(spark, tables_dir)
    model = inp.model()
    weights = _text_weights(inp.accepted())
    terms = feat.term_count_rows(weights.select(TEXT), model, inp.lexicon).where(F.col("count") > 0)
    usage = (terms.join(_keyed(weights), TEXT)
             .groupBy("feature_idx").agg(F.sum("w").alias("rows"),
                                         F.sum(F.col("count") * F.col("w")).alias("occurrences"),
                                         F.sum("w_items").alias("items")))
    return (model.vocabulary.join(usage, "feature_idx", "left")
            .select("term", "feature_idx",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "occurrences", "items")]))


def vocabulary_term_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many kept rows and items would drop out or change category without each vocabulary term."""
    inp = Inputs(spark, tables_dir)
    return impact.vocabulary_term_impact(inp.accepted(), inp.model(), inp.lexicon)


def store_segments(spark: SparkSession, tables_dir: str, count: int = 20, output: str | None = None) -> DataFrame:
    """Every store's segment among ``count`` by category mix, and its distance from the segment's mean mix.

    The table of segments, with their store counts and mean mixes, is written to ``output``.
    """
    inp = Inputs(spark, tables_dir)
    mixes = reports.store_probabilities(inp.scored(), inp.model())
    names = reports.probability_columns(inp.model())
    members, found = segments.segment(mixes.select(F.col("storeId").alias("id"), F.array(*names).alias("v")), count)
    table = found.select("segment", F.col("members").alias("stores"), *[F.get("centre", c).alias(name) for c, name in enumerate(names)])
    table.write.parquet(output or scratch_dir(spark, "store-segments"))
    return members.withColumnRenamed("id", "storeId")


# ---------------------------------------------------------------- model evaluation

def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every usable model on labeled breadcrumbs."""
    inp = Inputs(spark, tables_dir)
    usable = [inp.model(i) for i in models.valid_model_ids(inp.model_docs)]
    return evaluation.accuracies(inp.evaluation_rows(), usable, inp.lexicon)


def model_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled category against predicted category."""
    inp = Inputs(spark, tables_dir)
    return evaluation.confusion_matrix(inp.evaluation_rows(), inp.model(), inp.lexicon)


def per_class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category precision and recall on labeled breadcrumbs."""
    inp = Inputs(spark, tables_dir)
    return evaluation.precision_recall(inp.evaluation_rows(), inp.model(), inp.lexicon)


def label_source_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each label source agrees with the model."""
    inp = Inputs(spark, tables_dir)
    return evaluation.label_source_agreement(inp.evaluation_rows(), inp.model(), inp.lexicon)


def model_version_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of the current model, how often the previous model agrees."""
    inp = Inputs(spark, tables_dir)
    texts = feat.distinct_texts(reports.filter_nonempty(inp.crumbs))
    return evaluation.version_agreement(texts, inp.model(), inp.model(inp.previous_model_id), inp.lexicon)


def calibrate_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often predictions of each confidence are right on labeled breadcrumbs, as a curve that never falls."""
    inp = Inputs(spark, tables_dir)
    return evaluation.calibration_curve(inp.evaluation_rows(), inp.model(), inp.lexicon)


def model_switch_report(spark: SparkSession, tables_dir: str, old_id: int | None = None, new_id: int | None = None) -> DataFrame:
    """Store categories that a switch from the previous to the current model would gain, lose or keep.

    Raises :class:`crumbwise.sources.model.ModelError` before anything is scored if a model isn't usable.
    """
    inp = Inputs(spark, tables_dir)
    old, new = inp.model(inp.previous_model_id if old_id is None else old_id), inp.model(new_id)
    return evaluation.switch_report(inp.accepted(), old, new, inp.lexicon)


def live_model_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, confidence and accuracy of the model that was live in each month."""
    inp = Inputs(spark, tables_dir)
    published = models.publication_times(inp.model_docs)
    crawl = inp.accepted(keep_columns=True).where((F.col("noItems") > 0) & F.col("crawledAt").isNotNull())
    return evaluation.live_model_report(crawl, inp.evaluation_rows(), [(t, inp.model(i)) for i, t in published.items() if t], inp.lexicon)


def audit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows whose category is probably wrong, with a better suggestion."""
    inp = Inputs(spark, tables_dir)
    return evaluation.doubtful_labels(inp.evaluation_rows(), inp.model(), inp.lexicon)


# ---------------------------------------------------------------- job, sinks, upserts, training


def report_folders(root: str) -> dict[str, str]:
    """The three report folders of a job run below ``root``."""
    return {"store_probabilities_path": f"{root}/store_probabilities",
            "store_predictions_path": f"{root}/store_predictions",
            "breadcrumb_predictions_path": f"{root}/breadcrumb_predictions"}
