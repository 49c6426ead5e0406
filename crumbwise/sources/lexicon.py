"""The stemming lexicon, read from its raw text lines.

The lexicon arrives as one row per line of eight files: ``index.noun``, ``index.verb``,
``index.adj`` and ``index.adv`` list lemmas; ``noun.exc``, ``verb.exc``, ``adj.exc`` and
``adv.exc`` list irregular forms with their base forms.

Stemming follows the dictionary-validated suffix-stripping procedure.  For each part of
speech a token yields: itself, if it is a lemma of that part; and either the base forms of
its exception entry (when it has one, suffix rules are then skipped) or every suffix-rule
result that is a lemma of that part.  A token's stems are the distinct results over all
parts of speech; a token with none vanishes.

Rather than stemming each token of the data, :func:`stem_dictionary` inverts the rules
over the lexicon: every lemma and rule gives the one form that rule maps onto it.  The
result is a finite ``form -> stems`` table whose size depends only on the lexicon, so it can
be broadcast and looked up with an equi-join, whatever the size of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.text import TOKEN_SHAPE

# Index and exception file names with the part of speech each one lists.
INDEX_FILES = {"index.noun": "n", "index.verb": "v", "index.adj": "a", "index.adv": "r"}
EXCEPTION_FILES = {"noun.exc": "n", "verb.exc": "v", "adj.exc": "a", "adv.exc": "r"}

# Suffix rules per part of speech as (suffix, replacement); adverbs have none.
SUFFIX_RULES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
          ("shes", "sh"), ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
    "r": [],
}


def _clean_fields(lines: DataFrame, files: dict[str, str]) -> DataFrame:
    """Lines of the given files with their part of speech, right-trimmed and split on spaces."""
    mapping = F.create_map(*[F.lit(x) for kv in files.items() for x in kv])
    text = F.regexp_replace("line", r"\s+$", "")
    return (lines.where(F.col("file_name").isin(list(files)))
            .select(F.try_element_at(mapping, F.col("file_name")).alias("file_pos"),
                    F.col("line").alias("raw"), text.alias("text")))


def lexicon_lemmas(lines: DataFrame) -> DataFrame:
    """Distinct (lemma, pos) pairs of the index files.

    Commentary lines (two leading spaces) and blank lines are skipped; a pos of ``s``
    (satellite adjective) counts as ``a``.
    """
    rows = _clean_fields(lines, INDEX_FILES)
    fields = F.split(F.col("text"), " +")
    pos = F.get(fields, 1)
    return (rows.where(~F.col("raw").startswith("  ") & (F.length("text") > 0))
            .select(F.get(fields, 0).alias("lemma"),
                    F.when(pos == "s", F.lit("a")).otherwise(pos).alias("pos"))
            .where(F.col("lemma").isNotNull() & F.col("pos").isNotNull())
            .distinct())


def lexicon_exceptions(lines: DataFrame) -> DataFrame:
    """Distinct (form, pos, lemma) triples of the exception files, one per base form."""
    rows = _clean_fields(lines, EXCEPTION_FILES).where(F.length("text") > 0)
    fields = F.split(F.col("text"), " +")
    return (rows.select(F.get(fields, 0).alias("form"), F.col("file_pos").alias("pos"),
                        F.explode(F.slice(fields, 2, F.size(fields))).alias("lemma"))
            .where(F.length("lemma") > 0)
            .distinct())


def _rules(spark) -> DataFrame:
    rows = [(pos, suffix, repl) for pos, rules in SUFFIX_RULES.items() for suffix, repl in rules]
    return spark.createDataFrame(rows, "pos string, suffix string, repl string")


def stem_dictionary(lemmas: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``form -> stems`` for every token the lexicon can stem.

    Only forms that can be tokens (two or more ASCII letters or digits) are kept, as no
    other string is ever looked up.
    """
    spark = lemmas.sparkSession
    rules = F.broadcast(_rules(spark))
    base_len = F.length("lemma") - F.length("repl")
    inverted = (lemmas.join(rules, "pos")
                .where(F.col("lemma").endswith(F.col("repl")) & (base_len >= 0))
                .select(F.concat(F.substring("lemma", F.lit(1), base_len), F.col("suffix")).alias("form"),
                        "pos", F.col("lemma").alias("stem")))
    # A form with exception entries in a part of speech skips that part's rules.
    by_rule = inverted.join(exceptions.select("form", "pos").distinct(), ["form", "pos"], "left_anti")
    itself = lemmas.select(F.col("lemma").alias("form"), "pos", F.col("lemma").alias("stem"))
    irregular = exceptions.select("form", "pos", F.col("lemma").alias("stem"))
    candidates = itself.unionByName(irregular).unionByName(by_rule)
    return (candidates.where(F.col("form").rlike(TOKEN_SHAPE))
            .groupBy("form")
            .agg(F.array_sort(F.collect_set("stem")).alias("stems")))


@dataclass(frozen=True)
class Lexicon:
    """A stemming lexicon ready for lookups: the form table and its exact row count."""

    stems: DataFrame
    n_forms: int


def load_lexicon(lines: DataFrame) -> Lexicon:
    """Build the stem dictionary from lexicon lines and count it for the broadcast check.

    The dictionary is small and read by every scoring job, so it is kept in memory (and
    recomputed from the lines if an executor holding it is lost).
    """
    stems = stem_dictionary(lexicon_lemmas(lines), lexicon_exceptions(lines)).persist()
    return Lexicon(stems=stems, n_forms=stems.count())


# DuckDB statements of the lexicon parsing over a table named lexicon_lines, used to test
# the Spark versions.
LEXICON_LEMMAS_SQL = """
SELECT DISTINCT f[1] AS lemma, CASE WHEN f[2] = 's' THEN 'a' ELSE f[2] END AS pos
FROM (SELECT string_split_regex(rtrim(line, E' \\t\\r\\n'), ' +') AS f, line
      FROM lexicon_lines
      WHERE file_name IN ('index.noun', 'index.verb', 'index.adj', 'index.adv'))
WHERE NOT starts_with(line, '  ') AND length(rtrim(line, E' \\t\\r\\n')) > 0 AND f[2] IS NOT NULL
"""

LEXICON_EXCEPTIONS_SQL = """
SELECT DISTINCT f[1] AS form, pos, unnest(f[2:]) AS lemma
FROM (SELECT string_split_regex(rtrim(line, E' \\t\\r\\n'), ' +') AS f,
             CASE file_name WHEN 'noun.exc' THEN 'n' WHEN 'verb.exc' THEN 'v'
                            WHEN 'adj.exc' THEN 'a' ELSE 'r' END AS pos
      FROM lexicon_lines
      WHERE file_name IN ('noun.exc', 'verb.exc', 'adj.exc', 'adv.exc')
        AND length(rtrim(line, E' \\t\\r\\n')) > 0)
"""
