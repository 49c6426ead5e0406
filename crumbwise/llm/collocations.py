"""Frequent phrases of neighbouring words, mined set by set as relations of their occurrences.

The occurrences of phrases of some length are a relation ``(lang, text)``, stored in text order: of each document only the
stretches remain in which a frequent phrase begins at every word but the last ones, one stretch a line.  In such a
relation, two phrases at adjacent places of a piece are two neighbouring windows of a line, so the merge join that makes
phrases one word longer is one pass over each line.  Their occurrences are grouped and counted, and the relation is
reduced to the frequent ones (a semi-join) before the next length.

Counting happens twice.  First, hashes of all phrases are counted in one shuffle of short rows; the frequent ones set bits
in a bitmap of fixed size, whatever the size of the data.  The semi-join reads that bitmap.  Phrases that share a bit with a
frequent one may stay, until the second count, by full text, of what the relation still holds; it decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.llm.graph import durable
from crumbwise.llm.words import LOWER, Texts, mix, rows_of, runs, slice_hashes, texts, word_bounds
from crumbwise.session import scratch_dir

BITS = 27
PARTS = 64
HELD = 1_000_000  # counts that a task holds at once

# Lower-cased bytes, with a new line for every character that ends a piece.
FORM = LOWER.copy()
FORM[list(b"\t")] = 32
FORM[list(b".,;:!?\n\x0b\x0c\r")] = 10

COUNT = "lang string, phrase string, a long"


@dataclass
class Phrases:
    """The phrases of one length in some rows: the bytes and words they lie in; each one's first word, row, piece and hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray


def phrases(t: Texts, langs: np.ndarray, size: int) -> Phrases:
    """All phrases of ``size`` words that lie within a piece; ``langs`` holds a hash of each row's language."""
    t = Texts(t.first, FORM[t.data], t.offsets)
    starts, ends = word_bounds(t)
    row = np.repeat(np.arange(len(t)), np.diff(rows_of(t, starts)))
    piece = np.cumsum(t.data == 10)[starts] + row
    n = max(len(starts) - size + 1, 0)
    at = np.flatnonzero(piece[:n] == piece[len(piece) - n:])
    hashes = mix(runs(slice_hashes(t.data, starts, ends), size)[at] + langs[t.first + row[at]])
    return Phrases(t.data, starts, ends, at, row[at] + t.first, piece[at], hashes)


def _scanned(batch: pa.RecordBatch, size: int) -> Iterator[Phrases]:
    names = batch.column(0).dictionary_encode()
    hashes = np.array([int.from_bytes(hashlib.md5(x.encode()).digest()[:8], "little") for x in names.dictionary.to_pylist()], np.uint64)
    for t in texts(batch.column(1)):
        yield phrases(t, hashes[names.indices.to_numpy()], size)


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of slices one after another, and where each begins, with one more place for the end."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def word_totals(documents: DataFrame) -> DataFrame:
    """(lang, n): the words of each language."""
    def run(batches):
        for batch in batches:
            counts = [np.bincount(p.row, minlength=len(batch)) for p in _scanned(batch, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.sum([np.zeros(len(batch), np.int64), *counts], 0))], ["lang", "n"])

    return documents.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def frequent_bits(relation: DataFrame, size: int, least: int) -> np.ndarray:
    """A bitmap of ``BITS`` address bits with the hashes of all phrases found ``least`` times or more."""
    def run(batches):
        for batch in batches:
            for p in _scanned(batch, size):
                found, n = np.unique(p.hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["phrase", "a"])

    counts = relation.mapInArrow(run, "phrase long, a long").groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    slot = F.shiftrightunsigned("phrase", 64 - BITS)
    words = counts.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - BITS}) & 63 AS INT))")).alias("bits"))
    found = words.toArrow()  # 2 ** (BITS - 6) rows of two numbers at most
    bitmap = np.zeros(1 << (BITS - 6), np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def reduced(relation: DataFrame, size: int, bitmap: np.ndarray) -> DataFrame:
    """The occurrences of phrases in the bitmap: of each row, the stretches in which one begins at each place."""
    shared = relation.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in batches:
            for p in _scanned(batch, size):
                slot = p.hashes >> np.uint64(64 - BITS)
                stays = (shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                at, row, piece = p.at[stays], p.row[stays], p.piece[stays]
                if not len(at):
                    continue
                first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(piece) != 0)])
                n = at[np.r_[first[1:], len(at)] - 1] - at[first] + size  # words of each stretch
                ends = np.cumsum(n)
                word = np.repeat(at[first] - ends + n, n) + np.arange(ends[-1])
                data, offsets = gathered(np.append(p.data, np.uint8(10)), p.starts[word], p.ends[word] + 1)
                data[offsets[1:] - 1] = 32
                data[offsets[ends] - 1] = 10
                rows, begin = np.unique(row[first], return_index=True)
                cuts = np.r_[offsets[(ends - n)[begin]], offsets[-1]]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), as_strings(data, cuts).cast(pa.string())], ["lang", "text"])

    return relation.mapInArrow(run, "lang string, text string")


def counted(relation: DataFrame, size: int) -> DataFrame:
    """(lang, phrase, a): how often each phrase of the relation occurs.  Tasks add up what they find before they pass it on."""
    def run(batches):
        held = []
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            for p in _scanned(batch, size):
                found = as_strings(*gathered(p.data, p.starts[p.at], p.ends[p.at + size - 1])).dictionary_encode()
                lang = names.indices.to_numpy()[p.row].astype(np.int64)
                keys, n = np.unique(found.indices.to_numpy().astype(np.int64) * len(names.dictionary) + lang, return_counts=True)
                held.append(pa.table({"lang": names.dictionary.take(pa.array(keys % len(names.dictionary))),
                                      "phrase": found.dictionary.take(pa.array(keys // len(names.dictionary))).cast(pa.string()), "a": n}))
                if sum(map(len, held)) > HELD:
                    held = [_added_up(held)]
                    if len(held[0]) > HELD // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _added_up(held).to_batches()

    return relation.mapInArrow(run, COUNT).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _added_up(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("a", "sum")])
    return pa.table({"lang": sums["lang"], "phrase": sums["phrase"], "a": sums["a_sum"]})


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, a, size): all phrases of one to ``longest`` words found ``least`` times or more in a language."""
    spark = documents.sparkSession
    relation, folder, found = documents, scratch_dir(spark, "phrases"), None
    for size in range(1, longest + 1):
        reduced(relation, size, frequent_bits(relation, size, least)).write.option("compression", "zstd").parquet(f"{folder}/{size}")
        relation = spark.read.parquet(f"{folder}/{size}")
        groups = counted(relation, size).where(F.col("a") >= least).withColumn("size", F.lit(size))
        found = groups if found is None else found.unionByName(groups)
    return durable(found)


def best_cuts(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two words or more with the counts of the two parts that bind it least, and its score."""
    words = F.split("phrase", " ")
    parts = found.where("size > 1").select("lang", "phrase", "a", "size", words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = parts.select("lang", "phrase", "a", "size", "cut", F.array_join(F.slice("w", 1, F.col("cut")), " ").alias("left"),
                         F.array_join(F.slice("w", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r"))
    parts = parts.join(totals, "lang").withColumns({"up": F.lit(1000).cast("decimal(4,0)") * a * n, "down": left * right})
    least = F.min(F.struct(F.expr("up div down").alias("score"), "cut", "l", "r")).alias("best")
    return parts.groupBy("lang", "phrase", "a", "size", "n").agg(least).select("lang", "phrase", "a", "size", "n", "best.*")


def within_longer(found: DataFrame) -> DataFrame:
    """(lang, phrase, longer): how often the most frequent longer phrase occurs that holds this one."""
    whole = found.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("w"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    parts = whole.select("lang", "a", "w", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
    return parts.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("part")), " ").alias("phrase")).agg(F.max("a").alias("longer"))


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together much more often than by chance.

    Documents (lang, text) are lower-cased (A-Z), and split into pieces at ``. , ; : ! ?`` and line ends, and these into
    words at spaces and tabs.  Candidates have 2 to ``longest`` words and ``least`` occurrences.  A phrase of ``a``
    occurrences, cut into two parts of ``l`` and ``r``, scores floor(1000 * a * n / (l * r)) in a language of ``n`` words; its
    lowest-scoring cut counts, of equal ones the first.  Phrases within a longer candidate that occurs at least ``covered``
    percent as often are left out.  Returns the ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A null lang counts as ``und``.  Null and empty texts have no words, repeated rows count each time, an empty table
    gives an empty result, and other columns are ignored.
    """
    documents = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    found = frequent_phrases(documents, longest, least)
    scored = best_cuts(found, word_totals(documents)).join(within_longer(found), ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Parts of a language first give up all but their own best phrases, so that no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, tables: str) -> DataFrame:
    """The strongest collocations of each language in all documents of a folder of tables."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
