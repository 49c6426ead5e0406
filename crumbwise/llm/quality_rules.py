"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is that it for was with as on be at by this are from or an
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
le la les de des du et en un une que qui dans pour par sur au aux est pas plus il elle ce
el los las de del y en un una que por para con se es su al lo como más no
""".split()

# measure, least and greatest value allowed (None: no bound)
THRESHOLDS = [
    ("chars_per_word", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("shouts_per_word", None, 0.1),
    ("stop_word_ratio", 0.05, None),
    ("dup_line_ratio", None, 0.3),
]


def _words(text: Column) -> Column:
    text = F.btrim(text, F.lit(SPACE))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[\x20\x09-\x0D]+"))


def _repeated(windows: Column, n: Column) -> Column:
    """Positions of the three-word windows that occur twice or more.

    ``windows`` is sorted and holds a hash and a position in each number: a multiple of ``n`` plus the
    position below ``n``.  Equal windows are neighbours, and plain numbers sort fast.
    """
    def twice(w, i):
        start = w - w % n
        return (F.get(windows, i - 1) >= start) | (F.get(windows, i + 1) < start + n)

    return F.sort_array(F.transform(F.filter(windows, lambda w, i: F.coalesce(twice(w, i), F.lit(False))),
                                    lambda w: F.coalesce(w % n, F.lit(0))))


def measure(documents: DataFrame) -> DataFrame:
    """Each document as a struct ``row``, with the counts that the rules use, from whole texts; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    d = documents.select(F.struct("*").alias("row"), text.alias("text")).withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    d = d.select(
        "row", "words", lines.alias("lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).cast("long").alias("n_shouts"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform(F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)),
                    lambda i: F.shiftrightunsigned(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), 2)
                    ).alias("hashes"))
    d = d.withColumn("windows", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.coalesce(h - h % F.col("n_words") + i, F.lit(0))))))
    d = d.withColumn("at", _repeated(F.col("windows"), F.col("n_words")))
    repeated = F.aggregate(F.transform("at", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))),
                           F.lit(0).cast("long"), lambda a, b: a + b)
    # A filter on these counts must not be pushed below: Spark would copy all of the above into it, many times over.
    # It stops at a projection with a value that depends on the partition, even if that is multiplied by nothing.
    repeated = F.coalesce(repeated, F.lit(0).cast("long")) + F.lit(0) * F.spark_partition_id()
    return d.select("row", "n_words", "word_chars", "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    repeated.alias("n_repeat_words"),
                    "n_shouts", "n_stop_words", F.size("lines").cast("long").alias("n_lines"))


def verdicts(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """``measure`` with the verdicts ``base_failed`` and ``kept``; see ``apply_rules``."""
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "shouts_per_word": F.col("n_shouts") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    within = [measures[m] >= low for m, low, _ in thresholds if low is not None]
    within += [measures[m] <= high for m, _, high in thresholds if high is not None]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measure(documents).withColumns({
        "base_failed": failed, "kept": ~failed & reduce(Column.__and__, within, F.lit(True))})


def apply_rules(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Judge every document (doc_id, text) by its length, repetition, symbols, stop words and lines.

    Returns one row a document, with its counts, ``base_failed`` (fewer than 50 words, or over half of
    them in repeated three-word windows) and ``kept`` (not base_failed, and every measure
    within its thresholds).  Null, empty and blank texts fail the base rule.  Repeated rows stay, an
    empty table gives an empty result, and other columns are ignored.
    """
    return verdicts(documents.select("doc_id", "text"), thresholds).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def passing(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """The documents that ``apply_rules`` keeps, with all their columns and without a shuffle."""
    return verdicts(documents, thresholds).where("kept").select("row.*")


def document_quality(spark, tables: str) -> DataFrame:
    """Quality verdicts for all documents of a folder of tables."""
    return apply_rules(spark.read.parquet(f"{tables}/documents.parquet"))
