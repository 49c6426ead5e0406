"""Published model documents: validation, the tables they hold, and the loaded model.

A model document is one JSON object with five keys:

* ``class_names``  {"<categoryId>": "<name>"}
* ``classes``      {"<class index 0..K-1>": <categoryId>}
* ``intercept``    [K numbers, by class index]
* ``vocabulary``   {"<term>": <feature index 0..V-1>}; a term is a stem or ``stemA_stemB``
* ``coefficients`` K blocks {"size": n, "class_coefficients": {"<feature index>": weight}};
  the block at position k in document order belongs to class k, its key is ignored.

Documents are parsed with ``from_json`` into string-valued maps so that every value can be
checked before it is cast; integer literals are accepted wherever numbers are, strings are not.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BODY_DDL = (
    "struct<class_names: map<string,string>, classes: map<string,string>, "
    "intercept: array<string>, vocabulary: map<string,string>, "
    "coefficients: map<string, struct<size: string, class_coefficients: map<string,string>>>>"
)

REQUIRED_KEYS = ("class_names", "classes", "intercept", "vocabulary", "coefficients")

_INT = "'^-?[0-9]+$'"


def _has_text(key: str, names: str = "") -> str:
    """SQL: below this key, a value is a JSON string whose name ends in ``names``.  A quote within a name would be escaped."""
    return f"""coalesce(get_json_object(body, '$.{key}') rlike '{names}":"', false)"""


# The first rule a document breaks, or null when it is usable.
_REASON_SQL = f"""
CASE
  WHEN top_keys IS NULL THEN 'not_json'
  WHEN NOT ({' AND '.join(f"array_contains(top_keys, '{k}')" for k in REQUIRED_KEYS)}) THEN 'missing_key'
  WHEN {' OR '.join(f"m.{k} IS NULL" for k in REQUIRED_KEYS)} THEN 'wrong_type'
  WHEN size(m.classes) = 0
    OR NOT coalesce(forall(map_keys(m.classes), k -> k rlike '^(0|[1-9][0-9]*)$'), false)
    OR NOT coalesce(array_sort(transform(map_keys(m.classes), k -> try_cast(k AS INT)))
                    = sequence(0, size(m.classes) - 1), false) THEN 'class_keys'
  WHEN NOT coalesce(forall(map_values(m.classes),
                           v -> v rlike {_INT} AND map_contains_key(m.class_names, v)), false)
    THEN 'class_names'
  WHEN size(m.intercept) != size(m.classes)
    OR NOT coalesce(forall(m.intercept, x -> try_cast(x AS DOUBLE) IS NOT NULL), false)
    OR contains(get_json_object(body, '$.intercept'), '"')
    THEN 'intercept'
  WHEN size(m.coefficients) != size(m.classes) THEN 'coefficients'
  WHEN NOT coalesce(forall(map_values(m.vocabulary),
                           v -> v rlike {_INT}
                                AND try_cast(v AS BIGINT) BETWEEN 0 AND size(m.vocabulary) - 1),
                    true) OR {_has_text('vocabulary')} THEN 'vocabulary'
  WHEN NOT coalesce(forall(map_values(m.coefficients),
                           b -> b.class_coefficients IS NOT NULL AND forall(
                                  map_entries(b.class_coefficients),
                                  e -> e.key rlike {_INT}
                                       AND try_cast(e.key AS BIGINT) BETWEEN 0 AND size(m.vocabulary) - 1
                                       AND try_cast(e.value AS DOUBLE) IS NOT NULL)),
                    false) OR {_has_text('coefficients', '[0-9]')} THEN 'weights'
END
"""


class ModelError(ValueError):
    """A model document that cannot be used for scoring."""


def parse_docs(model_docs: DataFrame) -> DataFrame:
    """Add ``m`` (the parsed body) and ``top_keys`` (null unless the body is a JSON object)."""
    return model_docs.select(
        "*",
        F.from_json("body", BODY_DDL).alias("m"),
        F.json_object_keys("body").alias("top_keys"),
    )


def validate_models(model_docs: DataFrame, *extra: str) -> DataFrame:
    """One row per document: whether it can be used, its sizes, and the first broken rule.

    ``extra`` names further columns of ``model_docs`` to carry along.
    """
    parsed = parse_docs(model_docs).withColumn("reason", F.expr(_REASON_SQL))
    not_json = F.col("top_keys").isNull()

    def sized(c):
        return F.when(~not_json & F.col(c).isNotNull(), F.size(c))

    n_weights = F.aggregate(
        F.map_values("m.coefficients"), F.lit(0).cast("bigint"),
        lambda acc, b: acc + F.coalesce(F.size(b["class_coefficients"]), F.lit(0)).cast("bigint"))
    return parsed.select(
        "model_id",
        F.col("reason").isNull().alias("valid"),
        sized("m.classes").cast("int").alias("n_classes"),
        sized("m.vocabulary").cast("int").alias("n_terms"),
        F.when(~not_json & F.col("m.coefficients").isNotNull(), n_weights).alias("n_weights"),
        "reason",
        *extra,
    )


def _one(model_docs: DataFrame, model_id: int) -> DataFrame:
    return parse_docs(model_docs.where(F.col("model_id") == F.lit(model_id)))


def classes_table(model_docs: DataFrame, model_id: int) -> DataFrame:
    """class_idx, categoryId, category and intercept of each class of one model."""
    doc = _one(model_docs, model_id)
    entries = doc.select("m", F.explode("m.classes").alias("k", "id"))
    idx = F.col("k").cast("int")
    return entries.select(
        idx.alias("class_idx"),
        F.col("id").cast("bigint").alias("categoryId"),
        F.try_element_at("m.class_names", F.col("id")).alias("category"),
        F.get("m.intercept", idx).cast("double").alias("intercept"),
    )


def vocabulary_table(model_docs: DataFrame, model_id: int) -> DataFrame:
    """term (exactly as written) and feature_idx of each vocabulary entry of one model."""
    doc = _one(model_docs, model_id)
    return (doc.select(F.explode("m.vocabulary").alias("term", "idx"))
            .select("term", F.col("idx").cast("int").alias("feature_idx")))


def _blocks(model_docs: DataFrame, model_id: int) -> DataFrame:
    """Coefficient blocks with their position in document order as the class index."""
    doc = _one(model_docs, model_id)
    return doc.select(F.posexplode(F.map_values("m.coefficients")).alias("class_idx", "block"))


def weights_table(model_docs: DataFrame, model_id: int) -> DataFrame:
    """Sparse weights (class_idx, feature_idx, weight); absent features weigh 0."""
    return (_blocks(model_docs, model_id)
            .select("class_idx", F.explode("block.class_coefficients").alias("f", "w"))
            .select(F.col("class_idx").cast("int"),
                    F.col("f").cast("int").alias("feature_idx"),
                    F.col("w").cast("double").alias("weight")))


def class_sizes_table(model_docs: DataFrame, model_id: int) -> DataFrame:
    """Each class's declared coefficient count beside the count its block really holds."""
    blocks = _blocks(model_docs, model_id).select(
        F.col("class_idx").cast("int"),
        F.col("block.size").cast("int").alias("declared_size"),
        F.size("block.class_coefficients").cast("int").alias("weight_count"))
    return (blocks.join(classes_table(model_docs, model_id).select("class_idx", "categoryId"),
                        "class_idx", "left")
            .select("class_idx", "categoryId", "declared_size", "weight_count"))


def vocabulary_diff(model_docs: DataFrame, old_id: int, new_id: int) -> DataFrame:
    """Terms only the new model has ('added') or only the old one has ('removed')."""
    old = vocabulary_table(model_docs, old_id).select("term").distinct()
    new = vocabulary_table(model_docs, new_id).select("term").distinct()
    added = new.join(old, "term", "left_anti").withColumn("status", F.lit("added"))
    removed = old.join(new, "term", "left_anti").withColumn("status", F.lit("removed"))
    return added.unionByName(removed)


def valid_model_ids(model_docs: DataFrame) -> list[int]:
    """Ids of usable models, newest publication first."""
    return list(publication_times(model_docs))


def publication_times(model_docs: DataFrame) -> dict[int, datetime | None]:
    """Ids of usable models with their publication times in UTC, newest first.

    One row per model document reaches the driver; ordering them there keeps the large
    validation expression out of any join or sort.
    """
    times = model_docs.withColumn("_micros", F.unix_micros("publishedAt"))
    usable = [r for r in validate_models(times, "_micros").collect() if r.valid]
    usable.sort(key=lambda r: (r["_micros"] is not None, r["_micros"], r.model_id), reverse=True)
    return {int(r.model_id): None if r["_micros"] is None else datetime(1970, 1, 1) + timedelta(microseconds=r["_micros"]) for r in usable}


def current_model_id(model_docs: DataFrame) -> int:
    """The most recently published usable model."""
    ids = valid_model_ids(model_docs)
    if not ids:
        raise ModelError("no usable model document")
    return ids[0]


def previous_model_id(model_docs: DataFrame) -> int:
    """The usable model published just before the current one."""
    ids = valid_model_ids(model_docs)
    if len(ids) < 2:
        raise ModelError("no earlier usable model document")
    return ids[1]


@dataclass(frozen=True)
class LinearModel:
    """A validated one-vs-rest linear model.

    The K class ids, names and intercepts are held on the driver (K is small and fixed by
    the model); the vocabulary and weights stay DataFrames.  ``n_terms`` (V) and
    ``n_weights`` are exact counts used to decide whether model tables may be broadcast.
    """

    model_id: int
    category_ids: tuple[int, ...]
    category_names: tuple[str, ...]
    intercepts: tuple[float, ...]
    n_terms: int
    n_weights: int
    vocabulary: DataFrame
    weights: DataFrame
    n_underscores: int = 0

    @property
    def n_classes(self) -> int:
        return len(self.category_ids)

    def classes(self) -> DataFrame:
        spark = self.vocabulary.sparkSession
        rows = [(k, cid, name, b) for k, (cid, name, b) in
                enumerate(zip(self.category_ids, self.category_names, self.intercepts))]
        return spark.createDataFrame(
            rows, "class_idx int, categoryId bigint, category string, intercept double")


def load_model(model_docs: DataFrame, model_id: int | None = None) -> LinearModel:
    """Validate and load one model; ``None`` loads the current model.

    Raises :class:`ModelError` when the document is missing or breaks a rule, so nothing
    is scored with a broken model.
    """
    if model_id is None:
        model_id = current_model_id(model_docs)
    check = validate_models(model_docs.where(F.col("model_id") == F.lit(model_id))).collect()
    if not check:
        raise ModelError(f"model {model_id} not found")
    if not check[0].valid:
        raise ModelError(f"model {model_id} is not usable: {check[0].reason}")
    rows = classes_table(model_docs, model_id).orderBy("class_idx").collect()
    # Vocabulary and weights are bounded by the model and read by every scoring job, so
    # they are kept in memory (recomputed from the document if an executor is lost).
    vocabulary = vocabulary_table(model_docs, model_id).persist()
    underscores = vocabulary.select(
        F.sum(F.length("term") - F.length(F.regexp_replace("term", "_", "")))).first()[0]
    return LinearModel(
        model_id=int(model_id),
        category_ids=tuple(int(r.categoryId) for r in rows),
        category_names=tuple(r.category for r in rows),
        intercepts=tuple(float(r.intercept) for r in rows),
        n_terms=int(check[0].n_terms),
        n_weights=int(check[0].n_weights),
        vocabulary=vocabulary,
        weights=weights_table(model_docs, model_id).persist(),
        n_underscores=int(underscores or 0),
    )



# DuckDB statements of the model tables over a table named model_docs, used to test the
# Spark versions.  ``usable`` applies the structural rules (sizes agree, indices in range);
# the current model is the newest usable one and the previous model the one before it.
USABLE_MODELS_SQL = """
usable AS (
  SELECT model_id, publishedAt, body,
         row_number() OVER (ORDER BY publishedAt DESC, model_id DESC) AS age
  FROM model_docs d
  WHERE json_valid(body)
    AND len(json_keys(body, '$.classes')) = json_array_length(body, '$.intercept')
    AND len(json_keys(body, '$.classes')) = len(json_keys(body, '$.coefficients'))
    AND NOT EXISTS (
      SELECT 1 FROM json_each(d.body, '$.coefficients') b, json_each(b.value, '$.class_coefficients') w
      WHERE TRY_CAST(w.key AS BIGINT) IS NULL OR CAST(w.key AS BIGINT) < 0
         OR CAST(w.key AS BIGINT) >= len(json_keys(d.body, '$.vocabulary')))
    AND NOT EXISTS (
      SELECT 1 FROM json_each(d.body, '$.vocabulary') v
      WHERE TRY_CAST(v.value AS BIGINT) IS NULL OR CAST(v.value AS BIGINT) < 0
         OR CAST(v.value AS BIGINT) >= len(json_keys(d.body, '$.vocabulary')))),
current_doc AS (SELECT * FROM usable WHERE age = 1),
previous_doc AS (SELECT * FROM usable WHERE age = 2)
"""

MODEL_VOCABULARY_SQL = f"""
WITH {USABLE_MODELS_SQL}
SELECT e.key AS term, CAST(e.value AS INTEGER) AS feature_idx
FROM current_doc, json_each(current_doc.body, '$.vocabulary') e
"""

MODEL_CLASSES_SQL = f"""
WITH {USABLE_MODELS_SQL}
SELECT CAST(c.key AS INTEGER) AS class_idx, CAST(c.value AS BIGINT) AS categoryId,
       json_extract_string(current_doc.body, '$.class_names."' || CAST(c.value AS VARCHAR) || '"') AS category,
       CAST(json_extract(current_doc.body, '$.intercept[' || c.key || ']') AS DOUBLE) AS intercept
FROM current_doc, json_each(current_doc.body, '$.classes') c
"""

MODEL_WEIGHTS_SQL = f"""
WITH {USABLE_MODELS_SQL},
blocks AS (
  SELECT CAST(row_number() OVER (ORDER BY b.id) - 1 AS INTEGER) AS class_idx, b.value AS block
  FROM current_doc, json_each(current_doc.body, '$.coefficients') b)
SELECT class_idx, CAST(w.key AS INTEGER) AS feature_idx, CAST(w.value AS DOUBLE) AS weight
FROM blocks, json_each(blocks.block, '$.class_coefficients') w
"""

MODEL_CLASS_SIZES_SQL = f"""
WITH {USABLE_MODELS_SQL},
blocks AS (
  SELECT CAST(row_number() OVER (ORDER BY b.id) - 1 AS INTEGER) AS class_idx, b.value AS block,
         current_doc.body AS body
  FROM current_doc, json_each(current_doc.body, '$.coefficients') b)
SELECT class_idx,
       CAST(json_extract(body, '$.classes."' || CAST(class_idx AS VARCHAR) || '"') AS BIGINT) AS categoryId,
       CAST(json_extract(block, '$.size') AS INTEGER) AS declared_size,
       CAST(len(json_keys(block, '$.class_coefficients')) AS INTEGER) AS weight_count
FROM blocks
"""

MODEL_VERSION_DIFF_SQL = f"""
WITH {USABLE_MODELS_SQL},
new_terms AS (SELECT DISTINCT e.key AS term FROM current_doc, json_each(current_doc.body, '$.vocabulary') e),
old_terms AS (SELECT DISTINCT e.key AS term FROM previous_doc, json_each(previous_doc.body, '$.vocabulary') e)
SELECT term, 'added' AS status FROM new_terms WHERE term NOT IN (SELECT term FROM old_terms)
UNION ALL
SELECT term, 'removed' AS status FROM old_terms WHERE term NOT IN (SELECT term FROM new_terms)
"""
