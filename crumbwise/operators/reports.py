"""The three reports: breadcrumb predictions (R1), store category mixes (R2) and the
categories a store confidently sells (R3), plus the steps between them.

Inputs are *scored rows*: breadcrumb rows carrying the score columns of their text
(:func:`crumbwise.operators.scoring.score_column`).  A row is *kept* when
``noItems * coverage > 0``: it has items and matches the vocabulary (or, in oov mode
``prior``, has items at all).  Repeated rows count each time.

Store aggregates sum per class with one aggregate expression per class, so a row is never
expanded into K rows; partial aggregation before the shuffle absorbs very large stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.scoring import weighted
from crumbwise.sources.model import USABLE_MODELS_SQL, LinearModel


def filter_nonempty(df: DataFrame, text: str = "breadCrumbs") -> DataFrame:
    """Rows whose text is present and not empty; white space is not trimmed."""
    return df.where(F.col(text).isNotNull() & (F.length(text) > 0))


def is_kept():
    """A scored row counts in the reports: it has items and its coverage is positive."""
    return (F.col("noItems") > 0) & (F.col("coverage") > 0)


def filter_covered(scored: DataFrame) -> DataFrame:
    """Scored rows with positive item-weighted coverage."""
    return scored.where(is_kept())


def weight_by_items(scored: DataFrame) -> DataFrame:
    """Each row's class distribution and coverage multiplied by its item count."""
    n = F.col("noItems").cast("double")
    return scored.select("storeId", "storeName", "breadCrumbs", "noItems",
                         weighted(F.col("probabilities"), n).alias("weighted_probs"),
                         (n * F.col("coverage")).alias("weighted_coverage"))


def breadcrumb_predictions(scored: DataFrame) -> DataFrame:
    """R1: each kept row with its category and item-weighted probability and coverage.

    Both weighted values can exceed 1; divide by noItems for the plain probability.
    """
    n = F.col("noItems").cast("double")
    return filter_covered(scored).select(
        "storeId", F.col("breadCrumbs").alias("breadCrumb"), "categoryId", "category", "noItems",
        (n * F.col("probability")).alias("probability"),
        (n * F.col("coverage")).alias("sparsity"))


def unweighted_probability(r1: DataFrame) -> DataFrame:
    """R1 rows with the item count divided out of the probability."""
    return r1.select("storeId", "breadCrumb", "categoryId", "noItems",
                     F.try_divide("probability", "noItems").alias("probability"))


def store_weighted_sums(scored: DataFrame, model: LinearModel, *keys: str) -> DataFrame:
    """Per store (and ``keys``) over kept rows: smallest non-null name, items, item-weighted class
    sums (by class index) and item-weighted coverage sum.

    Rows are first summed per name, since Spark sorts its input to find the least string; that way it
    sorts one row per store and name.
    """
    n = F.col("noItems").cast("double")
    k = model.n_classes
    sums = [f"_s{c}" for c in range(k)]
    per_name = filter_covered(scored).groupBy(*keys, "storeId", "storeName").agg(
        F.sum("noItems").alias("noItems"),
        *[F.sum(n * F.get("probabilities", c)).alias(name) for c, name in enumerate(sums)],
        F.sum(n * F.col("coverage")).alias("coverage_sum"))
    agg = per_name.groupBy(*keys, "storeId").agg(
        F.min("storeName").alias("storeName"), *[F.sum(c).alias(c) for c in ("noItems", *sums, "coverage_sum")])
    return agg.select(*keys, "storeId", "storeName", "noItems", F.array(*sums).alias("weighted_sums"), "coverage_sum")


def probability_columns(model: LinearModel) -> list[str]:
    return [f"p_{cid}" for cid in model.category_ids]


def store_probabilities_from_sums(sums: DataFrame, model: LinearModel) -> DataFrame:
    """R2 from store sums: one ``p_<categoryId>`` column per class, in class order."""
    cols = [F.try_divide(F.get("weighted_sums", c), F.col("noItems").cast("double")).alias(name)
            for c, name in enumerate(probability_columns(model))]
    return sums.select("storeId", "storeName", "noItems", *cols)


def store_probabilities(scored: DataFrame, model: LinearModel) -> DataFrame:
    """R2: each store's item-weighted category mix over its kept rows."""
    return store_probabilities_from_sums(store_weighted_sums(scored, model), model)


def store_prediction_groups(scored: DataFrame) -> DataFrame:
    """Item-weighted mean winning probability and coverage per store, name and category,
    before any threshold."""
    kept = filter_covered(scored)
    n = F.col("noItems").cast("double")
    return kept.groupBy("storeId", "storeName", "categoryId", "category").agg(
        (F.sum(n * F.col("probability")) / F.sum(n)).alias("probability"),
        (F.sum(n * F.col("coverage")) / F.sum(n)).alias("sparsity"))


def store_predictions(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """R3: groups whose mean confidence is strictly above ``threshold``, ordered by store
    then category."""
    groups = store_prediction_groups(scored)
    return (groups.where(F.col("probability") > F.lit(threshold))
            .orderBy("storeId", "categoryId"))


# DuckDB statement of the whole scoring rule over tables named crumbs, model_docs and
# lexicon_lines, used to test the Spark reports.  It is written independently of the Spark
# plan: each data token is stemmed directly by the suffix rules, pair terms are listed with a
# self-join of each text's stems, and every text is scored against every class.
SCORED_TEXTS_SQL = f"""
WITH {USABLE_MODELS_SQL},
lex AS (SELECT file_name, line, rtrim(line, E' \\t\\r\\n') AS t FROM lexicon_lines),
lemmas AS (
  SELECT DISTINCT f[1] AS lemma, CASE WHEN f[2] = 's' THEN 'a' ELSE f[2] END AS pos
  FROM (SELECT string_split_regex(t, ' +') AS f, line, t FROM lex
        WHERE file_name IN ('index.noun', 'index.verb', 'index.adj', 'index.adv'))
  WHERE NOT starts_with(line, '  ') AND length(t) > 0 AND f[2] IS NOT NULL),
exc AS (
  SELECT DISTINCT f[1] AS form, pos, unnest(f[2:]) AS lemma
  FROM (SELECT string_split_regex(t, ' +') AS f,
               CASE file_name WHEN 'noun.exc' THEN 'n' WHEN 'verb.exc' THEN 'v'
                              WHEN 'adj.exc' THEN 'a' ELSE 'r' END AS pos
        FROM lex WHERE file_name IN ('noun.exc', 'verb.exc', 'adj.exc', 'adv.exc') AND length(t) > 0)),
rules(pos, suffix, repl) AS (VALUES
  ('n', 's', ''), ('n', 'ses', 's'), ('n', 'xes', 'x'), ('n', 'zes', 'z'), ('n', 'ches', 'ch'),
  ('n', 'shes', 'sh'), ('n', 'men', 'man'), ('n', 'ies', 'y'),
  ('v', 's', ''), ('v', 'ies', 'y'), ('v', 'es', 'e'), ('v', 'es', ''), ('v', 'ed', 'e'), ('v', 'ed', ''),
  ('v', 'ing', 'e'), ('v', 'ing', ''),
  ('a', 'er', ''), ('a', 'est', ''), ('a', 'er', 'e'), ('a', 'est', 'e')),
texts AS (SELECT DISTINCT breadCrumbs AS text FROM crumbs WHERE breadCrumbs IS NOT NULL),
toks AS (
  SELECT text, unnest(list_filter(string_split_regex(lower(text), '[^\\p{{L}}\\p{{Nd}}\\p{{Mn}}_]+'),
                                  lambda x: regexp_full_match(x, '[a-z0-9]{{2,}}'))) AS token
  FROM texts),
words AS (SELECT DISTINCT token FROM toks),
token_stems AS (
  SELECT DISTINCT token, stem FROM (
    SELECT w.token, l.lemma AS stem FROM words w JOIN lemmas l ON l.lemma = w.token
    UNION ALL
    SELECT w.token, e.lemma FROM words w JOIN exc e ON e.form = w.token
    UNION ALL
    SELECT w.token, l.lemma FROM words w, rules r, lemmas l
    WHERE l.pos = r.pos AND ends_with(w.token, r.suffix)
      AND l.lemma = left(w.token, length(w.token) - length(r.suffix)) || r.repl
      AND NOT EXISTS (SELECT 1 FROM exc e WHERE e.form = w.token AND e.pos = r.pos))),
stem_counts AS (
  SELECT t.text, s.stem, count(*) AS c FROM toks t JOIN token_stems s ON s.token = t.token
  GROUP BY t.text, s.stem),
vocab AS (SELECT e.key AS term, CAST(e.value AS INTEGER) AS idx FROM current_doc, json_each(current_doc.body, '$.vocabulary') e),
n_vocab AS (SELECT count(*) AS v FROM vocab),
term_counts AS (
  SELECT text, idx, sum(n) AS c FROM (
    SELECT sc.text, v.idx, sc.c AS n FROM stem_counts sc JOIN vocab v ON v.term = sc.stem
    UNION ALL
    SELECT a.text, v.idx,
           CASE WHEN a.stem = b.stem THEN a.c * (a.c - 1) // 2 ELSE a.c * b.c END AS n
    FROM stem_counts a JOIN stem_counts b ON a.text = b.text AND a.stem <= b.stem
    JOIN vocab v ON v.term = a.stem || '_' || b.stem)
  WHERE n > 0 GROUP BY text, idx),
classes AS (
  SELECT CAST(c.key AS INTEGER) AS k, CAST(c.value AS BIGINT) AS categoryId,
         json_extract_string(current_doc.body, '$.class_names."' || CAST(c.value AS VARCHAR) || '"') AS category,
         CAST(json_extract(current_doc.body, '$.intercept[' || c.key || ']') AS DOUBLE) AS b
  FROM current_doc, json_each(current_doc.body, '$.classes') c),
weights AS (
  SELECT CAST(row_number() OVER (ORDER BY blk.id) - 1 AS INTEGER) AS k, blk.value AS block
  FROM current_doc, json_each(current_doc.body, '$.coefficients') blk),
weight_rows AS (
  SELECT k, CAST(w.key AS INTEGER) AS idx, CAST(w.value AS DOUBLE) AS w
  FROM weights, json_each(weights.block, '$.class_coefficients') w),
norms AS (SELECT text, sqrt(sum(c * c)) AS norm, count(*) AS n_terms FROM term_counts GROUP BY text),
dots AS (
  SELECT tc.text, wr.k, sum(wr.w * tc.c) AS dot FROM term_counts tc JOIN weight_rows wr ON wr.idx = tc.idx
  GROUP BY tc.text, wr.k),
scores AS (
  SELECT t.text, cl.k, cl.categoryId, cl.category,
         cl.b + coalesce(d.dot / n.norm, 0) AS z,
         coalesce(n.n_terms, 0) / (SELECT v FROM n_vocab) AS coverage
  FROM texts t CROSS JOIN classes cl
  LEFT JOIN dots d ON d.text = t.text AND d.k = cl.k
  LEFT JOIN norms n ON n.text = t.text),
probs AS (
  SELECT *, (1 / (1 + exp(-z))) / sum(1 / (1 + exp(-z))) OVER (PARTITION BY text) AS p FROM scores),
scored_texts AS (
  SELECT text, k AS class_idx, categoryId, category, p AS probability, coverage
  FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY p DESC, k) AS rn FROM probs) WHERE rn = 1)
"""

BREADCRUMB_PREDICTIONS_SQL = SCORED_TEXTS_SQL + """
SELECT c.storeId, c.breadCrumbs AS breadCrumb, s.categoryId, s.category, c.noItems,
       c.noItems * s.probability AS probability, c.noItems * s.coverage AS sparsity
FROM crumbs c JOIN scored_texts s ON s.text = c.breadCrumbs
WHERE c.storeId IS NOT NULL AND length(c.breadCrumbs) > 0 AND c.noItems IS NOT NULL
  AND c.noItems * s.coverage > 0
"""

STORE_PREDICTIONS_SQL = SCORED_TEXTS_SQL + """
SELECT c.storeId, c.storeName, s.categoryId, s.category,
       sum(c.noItems * s.probability) / sum(c.noItems) AS probability,
       sum(c.noItems * s.coverage) / sum(c.noItems) AS sparsity
FROM crumbs c JOIN scored_texts s ON s.text = c.breadCrumbs
WHERE c.storeId IS NOT NULL AND length(c.breadCrumbs) > 0 AND c.noItems IS NOT NULL
  AND c.noItems * s.coverage > 0
GROUP BY c.storeId, c.storeName, s.categoryId, s.category
HAVING sum(c.noItems * s.probability) / sum(c.noItems) > 0.5
ORDER BY c.storeId, s.categoryId
"""

PREDICT_CATEGORY_SQL = SCORED_TEXTS_SQL + """
SELECT text AS breadCrumbs, CAST(class_idx AS INTEGER) AS class_idx, categoryId, category, probability
FROM scored_texts
"""

VOCABULARY_COVERAGE_SQL = SCORED_TEXTS_SQL + """
SELECT text AS breadCrumbs, coverage FROM scored_texts
"""

DECISION_SCORES_SQL = SCORED_TEXTS_SQL + """
SELECT text AS breadCrumbs, CAST(k AS INTEGER) AS class_idx, categoryId, z AS score FROM probs
"""

OVR_PROBABILITIES_SQL = SCORED_TEXTS_SQL + """
SELECT text AS breadCrumbs, CAST(k AS INTEGER) AS class_idx, categoryId, p AS probability FROM probs
"""

TERM_COUNTS_SQL = SCORED_TEXTS_SQL + """
SELECT text AS breadCrumbs, CAST(idx AS INTEGER) AS feature_idx, CAST(c AS BIGINT) AS count FROM term_counts
"""

VOCABULARY_TERMS_SQL = SCORED_TEXTS_SQL + """
SELECT tc.text AS breadCrumbs, v.term, CAST(tc.c AS BIGINT) AS n
FROM term_counts tc JOIN vocab v ON v.idx = tc.idx
"""

VECTORIZE_SQL = SCORED_TEXTS_SQL + """
SELECT tc.text AS breadCrumbs, CAST(tc.idx AS INTEGER) AS feature_idx, tc.c / n.norm AS value
FROM term_counts tc JOIN norms n ON n.text = tc.text
"""

# Kept rows with their prediction, the base of the statements derived from R1.
KEPT_ROWS_SQL = SCORED_TEXTS_SQL + """,
kept AS (
  SELECT c.storeId, c.storeName, c.breadCrumbs, c.noItems, c.crawledAt, s.categoryId, s.category,
         s.probability, s.coverage
  FROM crumbs c JOIN scored_texts s ON s.text = c.breadCrumbs
  WHERE c.storeId IS NOT NULL AND length(c.breadCrumbs) > 0 AND c.noItems IS NOT NULL
    AND c.noItems * s.coverage > 0)
"""

UNWEIGHTED_PROBABILITY_SQL = KEPT_ROWS_SQL + """
SELECT storeId, breadCrumbs AS breadCrumb, categoryId, noItems, probability FROM kept
"""

LOW_CONFIDENCE_PREDICTIONS_SQL = KEPT_ROWS_SQL + """
SELECT storeId, breadCrumbs AS breadCrumb, noItems, categoryId, probability FROM kept
WHERE probability < 0.4
"""

CATEGORY_ITEM_TOTALS_SQL = KEPT_ROWS_SQL + """
SELECT categoryId, category, count(*) AS rows, sum(noItems) AS items, count(DISTINCT storeId) AS stores
FROM kept GROUP BY categoryId, category
"""

DAILY_CATEGORY_ITEMS_SQL = KEPT_ROWS_SQL + """
SELECT CAST(crawledAt AS DATE) AS day, categoryId, count(*) AS rows, sum(noItems) AS items
FROM kept WHERE crawledAt IS NOT NULL GROUP BY 1, 2
"""

STORE_CATEGORY_ITEM_SHARE_SQL = KEPT_ROWS_SQL + """
SELECT storeId, categoryId, category, sum(noItems) AS items,
       sum(noItems) / sum(sum(noItems)) OVER (PARTITION BY storeId) AS share
FROM kept GROUP BY storeId, categoryId, category
"""
