"""Text features: tokens, stems, stem pairs and vocabulary term counts.

A text's candidate terms are its stems plus one pair term ``min(a,b)_max(a,b)`` for every
pair of stem positions, at any distance, built before the vocabulary filter.  Listing the
pairs is quadratic in text length, so term counts are computed from stem counts instead:
within a text, the pair term of two different stems a and b occurs ``c_a * c_b`` times and
the self pair ``a_a`` occurs ``c_a * (c_a - 1) / 2`` times.

The vocabulary is compiled into *term parts* (:func:`term_parts`): each term matches as a
whole stem, and each pair term also splits at every underscore into a left and a right stem.
A text's stem counts join the parts by broadcast, and one aggregation per (text, feature, split)
brings the two counts of a pair together.  Work is proportional to the text's distinct stems
times the parts per stem, never to its pairs.

In counting terms, a 16-byte key stands for the text from the first exploded row on, so the rows of
a long text cost no more than those of a short one.  One exchange deals the texts out by that key, and
all later per-text steps run without another.  These steps hold many rows for each text, so the number of
tasks follows the length of the texts (:func:`by_key`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.text import text_key, tokens
from crumbwise.session import broadcast_if_bounded
from crumbwise.sources.lexicon import Lexicon
from crumbwise.sources.model import LinearModel

TEXT = "text"
# What one task unfolds into tokens, stems and term parts takes some hundred times this in memory.
CHARACTERS_PER_TASK = 2_000_000


def by_key(texts: DataFrame, rows: DataFrame, text: str | Column) -> DataFrame:
    """Distinct texts dealt out by their short keys to as many tasks as the texts of ``rows``, which hold them, need.

    Spark would merge small partitions up to a size in bytes, which says little of the rows that they unfold to; it leaves
    a given number of partitions alone.
    """
    characters = rows.agg(F.sum(F.length(text))).first()[0] or 0
    least = min(texts.sparkSession.sparkContext.defaultParallelism, 1 + characters // 50_000)
    return texts.repartition(max(least, -(-characters // CHARACTERS_PER_TASK)), text_key(F.col(TEXT)))


def distinct_texts(df: DataFrame, text: str | Column = "breadCrumbs", null_as_empty: bool = False) -> DataFrame:
    """Distinct texts of ``df`` as one column ``text``, hash-partitioned by their short keys.

    Null texts are dropped, or read as the empty text with ``null_as_empty``.  The partial
    aggregation before the shuffle collapses repeated texts, so a text carried by a large
    share of rows costs one row per input partition.
    """
    col = F.col(text) if isinstance(text, str) else text
    if null_as_empty:
        col = F.coalesce(col, F.lit(""))
    return by_key(df.select(col.alias(TEXT)).where(F.col(TEXT).isNotNull()).distinct(), df, col)


def text_tokens(texts: DataFrame, keyed: bool = False) -> DataFrame:
    """(text, token) with one row per token occurrence; a text without tokens keeps one
    row with a null token.

    With ``keyed``, the short key of the text stands in its column; texts from ``by_key`` stay partitioned by it.
    """
    name = text_key(F.col(TEXT)).alias(TEXT) if keyed else TEXT
    lists = texts.select(name, tokens(F.col(TEXT)).alias("tokens"))
    return lists.select(TEXT, F.explode_outer("tokens").alias("token"))


def with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Put the texts back in place of their keys."""
    named = texts.select(text_key(F.col(TEXT)).alias("_key"), TEXT)
    return rows.withColumnRenamed(TEXT, "_key").join(named, "_key").select(TEXT, *(c for c in rows.columns if c != TEXT))


def text_stems(texts: DataFrame, lexicon: Lexicon | None, keyed: bool = False) -> DataFrame:
    """(text, stem) with one row per stem occurrence; a text without stems keeps one row
    with a null stem.

    With a lexicon every token is replaced by all its stems (a broadcast lookup in the
    lexicon's form table); without one each token is its own stem.
    """
    toks = text_tokens(texts, keyed)
    if lexicon is None:
        return toks.select(TEXT, F.col("token").alias("stem"))
    forms = broadcast_if_bounded(lexicon.stems, lexicon.n_forms)
    looked_up = toks.join(forms, toks["token"] == forms["form"], "left")
    return looked_up.select(TEXT, F.explode_outer("stems").alias("stem"))


def stem_counts(texts: DataFrame, lexicon: Lexicon | None, keyed: bool = False) -> DataFrame:
    """(text, stem, c): occurrences of each stem in each text (c = 0 for the null stem)."""
    return (text_stems(texts, lexicon, keyed).groupBy(TEXT, "stem")
            .agg(F.count("stem").alias("c")))


def stem_pairs(counts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(text, a, b, n, *carry): every stem pair of each text with its occurrences, no
    vocabulary filter.

    ``counts`` are (text, stem, c, *carry) rows partitioned by text, c > 0.  Pairs join a
    text's distinct stems with each other (a <= b), so a text costs d(d+1)/2 rows for d
    distinct stems however long it is.
    """
    left = counts.select(TEXT, F.col("stem").alias("a"), F.col("c").alias("ca"), *carry)
    right = counts.select(F.col(TEXT).alias("_t"), F.col("stem").alias("b"), F.col("c").alias("cb"))
    joined = left.join(right, (F.col(TEXT) == F.col("_t")) & (F.col("a") <= F.col("b")))
    n = F.when(F.col("a") == F.col("b"), (F.col("ca") * (F.col("ca") - 1) / 2).cast("bigint")) \
        .otherwise(F.col("ca") * F.col("cb"))
    return joined.select(TEXT, "a", "b", n.alias("n"), *carry).where(F.col("n") > 0)


def term_parts(model: LinearModel) -> DataFrame:
    """How each vocabulary term is matched: (stem, feature_idx, split, role).

    ``role`` is ``whole`` when the term equals one stem (split 0), or, for each underscore that
    splits the term into left <= right, ``self`` where both are one stem, else ``left`` and ``right``.
    """
    voc = model.vocabulary
    whole = voc.select(F.col("term").alias("stem"), "feature_idx", F.lit(0).alias("split"), F.lit("whole").alias("role"))
    parts = F.split("term", "_")
    splits = (voc.where(F.size(parts) >= 2)
              .select("feature_idx", parts.alias("parts"))
              .select("feature_idx", "parts",
                      F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("split"))
              .select("feature_idx", "split",
                      F.array_join(F.slice("parts", 1, F.col("split")), "_").alias("left"),
                      F.array_join(F.slice("parts", F.col("split") + 1, F.size("parts")), "_")
                      .alias("right"))
              .where((F.length("left") > 0) & (F.length("right") > 0)
                     & (F.col("left") <= F.col("right"))))
    same = F.col("left") == F.col("right")
    left = splits.select(F.col("left").alias("stem"), "feature_idx", "split",
                         F.when(same, F.lit("self")).otherwise(F.lit("left")).alias("role"))
    right = splits.where(~same).select(F.col("right").alias("stem"), "feature_idx", "split", F.lit("right").alias("role"))
    return whole.unionByName(left).unionByName(right)


def _term_part_rows(model: LinearModel) -> int:
    # Each term gives one whole part plus at most two parts per underscore.
    return model.n_terms + 2 * model.n_underscores


def term_count_rows(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """(text, feature_idx, count) for every text; count may be 0.

    The column ``text`` holds the text's short key, so that rows cost the same for texts of
    any length; ``with_texts`` puts the texts back.

    Every text keeps at least one row (with null feature_idx when it matches nothing), so
    scoring needs no join back to the texts.
    """
    counts = stem_counts(texts, lexicon, keyed=True)
    parts = broadcast_if_bounded(term_parts(model), _term_part_rows(model))
    c, role = F.col("c"), F.col("role")
    alone = F.when(role == "whole", c).when(role == "self", (c * (c - 1) / 2).cast("bigint"))
    # A stem fills a part of a split once per text, so each maximum is over one value.
    found = counts.join(parts, "stem", "left").groupBy(TEXT, "feature_idx", "split").agg(
        F.max(alone).alias("alone"),
        F.max(F.when(role == "left", c)).alias("left"),
        F.max(F.when(role == "right", c)).alias("right"))
    n = F.coalesce("alone", F.col("left") * F.col("right"), F.lit(0))
    rows = found.select(TEXT, F.when(n > 0, F.col("feature_idx")).alias("feature_idx"), n.alias("n"))
    return rows.groupBy(TEXT, "feature_idx").agg(F.sum("n").alias("count"))


def vocabulary_terms(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """(text, term, n): vocabulary terms found in each text with their occurrences."""
    rows = term_count_rows(texts, model, lexicon).where(F.col("count") > 0)
    vocab = broadcast_if_bounded(model.vocabulary, model.n_terms)
    return with_texts(rows.join(vocab, "feature_idx").select(TEXT, "term", F.col("count").alias("n")), texts)


def term_counts(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """(text, feature_idx, count): vocabulary feature counts per text."""
    rows = term_count_rows(texts, model, lexicon)
    return with_texts(rows.where(F.col("count") > 0).select(TEXT, "feature_idx", "count"), texts)


def vectorize(texts: DataFrame, model: LinearModel, lexicon: Lexicon | None) -> DataFrame:
    """(text, feature_idx, value): counts scaled to unit Euclidean length per text."""
    counts = term_count_rows(texts, model, lexicon).where(F.col("count") > 0)
    norms = counts.groupBy(TEXT).agg(
        F.sqrt(F.sum(F.col("count").cast("double") * F.col("count"))).alias("norm"))
    return with_texts(counts.join(norms, TEXT).select(
        TEXT, "feature_idx", (F.col("count") / F.col("norm")).alias("value")), texts)
