"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

1. Each text becomes the set of its distinct word shingles.  One hash orders the shingles of a set
   and deals them to bins; each bin keeps its least one, and an empty bin borrows from
   a full one that a fixed random order picks (optimal densification).  Some bins make a band.
2. Texts with equal sets are one text from here on.  Texts with an equal band share a bucket.
   Every bucket links its members only to its centre, the member whose buckets are fullest, which is
   as a rule the text that the others were copied from.  Full sets confirm each link.
3. Members of a bucket that still lie in different components are compared with each other, in
   blocks of bounded size and again on full sets, so that no link between texts that share a
   bucket is lost.  Only pairs of components leave a block, never pairs of texts.

The number of bands follows from the threshold: a pair at the threshold shares no bucket with
a probability of at most ``MISS``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.graph import components, durable
from crumbwise.llm.words import mix, rows_of, slice_hashes, texts, word_bounds

ROWS = 5
MISS = 1e-6
SIDE = 500


def bands_for(percent: int) -> int:
    """Bands needed so that a pair of this similarity is missed with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1


def shingle_sets(column: pa.Array, words: int):
    """For each text its distinct shingles as sorted 64-bit hashes; a shorter text is one shingle, no word none."""
    weights = mix(np.arange(words, dtype=np.uint64)) | np.uint64(1)
    for t in texts(column):
        starts, ends = word_bounds(t)
        hashes, rows = slice_hashes(t.data, starts, ends), rows_of(t, starts)
        n = max(len(hashes) - words + 1, 0)
        runs = mix(sum(hashes[k:k + n] * weights[k] for k in range(words)))
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:
                yield mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))[:b - a]


class Signer:
    """Band keys of shingle sets."""

    def __init__(self, bands: int):
        self.bins, self.bands = bands * ROWS, bands
        self.edges = np.array([(k << 64) // self.bins for k in range(self.bins)], np.uint64)
        rng = np.random.default_rng(1)
        self.borrow = np.stack([rng.permutation(self.bins) for _ in range(self.bins)])
        self.weights = mix(np.arange(self.bins, dtype=np.uint64)).reshape(bands, ROWS) | np.uint64(1)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key a band, different between bands."""
        at = np.searchsorted(shingles, self.edges)
        full = np.append(at[1:], len(shingles)) > at
        least = shingles[np.minimum(at, len(shingles) - 1)]
        empty = np.flatnonzero(~full)
        if len(empty):
            order = self.borrow[empty]
            least[empty] = least[order[np.arange(len(empty)), full[order].argmax(1)]]
        return mix((mix(least).reshape(self.bands, ROWS) * self.weights).sum(1, dtype=np.uint64))


def _profiles(documents: DataFrame, words: int, bands: int) -> DataFrame:
    """doc_id and text_id, set size, two sums that identify the set, and the band keys."""
    def run(batches):
        signer = Signer(bands)
        for batch in batches:
            sizes, sums, keys = [], [], []
            for s in shingle_sets(batch.column(2), words):
                sizes.append(len(s))
                sums.append((s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)))
                keys.append(signer.keys(s).view(np.int64) if len(s) else np.empty(0, np.int64))
            one, two = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.empty(0, np.int64), *keys]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(one), pa.array(two),
                 pa.ListArray.from_arrays(pa.array(offsets), flat)],
                ["doc_id", "text_id", "n_shingles", "set1", "set2", "bands"])

    return documents.mapInArrow(run, "doc_id long, text_id long, n_shingles long, set1 long, set2 long, bands array<long>")


def _sets(documents: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc", "shingles"])

    return documents.select("text_id", "text").mapInArrow(run, "doc long, shingles binary")


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """Of rows ``(a, b, set_a, set_b)``, the pairs whose sets are similar enough."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                few = min(len(x), len(y)) * 100 < percent * max(len(x), len(y))
                both = 0 if few else len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _linked_components(percent: int):
    """Compares the probes of a block with its members; gives pairs of components that a link joins."""
    def run(block: pa.Table) -> pa.Table:
        probe = block["probe"].to_numpy()
        home = block["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
        members, found = np.flatnonzero(~probe), set()
        if len(members):
            sizes = np.array([len(sets[i]) for i in members])
            values = np.concatenate([sets[i] for i in members])
            order = np.argsort(values, kind="stable")
            values, owner = values[order], np.repeat(np.arange(len(members)), sizes)[order]
            for i in np.flatnonzero(probe):
                low = np.searchsorted(values, sets[i], "left")
                n = np.searchsorted(values, sets[i], "right") - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(owner[at], minlength=len(members))
                near = 100 * both >= percent * (len(sets[i]) + sizes - both)
                found |= {(home[i], x) for x in home[members[near]] if x != home[i]}
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked by similarity.

    Two documents are linked when 100 * intersection >= ``percent`` * union.  Returns one row a
    row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id that links
    reach), kept (doc_id = component_id).

    A null or wordless text has no shingles and is linked with nothing.  Rows that repeat a doc_id
    get a row each.  A row without doc_id links nothing; its component_id is null and it is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    found = _grouped(documents, words, percent)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates among ``documents`` (doc_id, text), with all its columns.

    The row with the smallest doc_id stays, those without one coming last; rows that share an id are judged by their own
    texts.  Rows without words are no duplicates, but of rows with equal ids and texts one stays.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    last = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text), 2)  # stands for a missing id
    rows = documents.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), last), "_text": F.xxhash64(text)})
    found = _grouped(rows.select(F.col("_doc").alias("doc_id"), "text"), words, percent)
    stays = found.where(F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "text_id"))).select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
    return rows.join(stays, ["_doc", "_text"], "left_semi").dropDuplicates(["_doc", "_text"]).select(documents.columns)


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_id, n_shingles and ``first`` for each row: the doc_id and text_id of the first text of its group.

    A hash of the text is what links lead to, so rows that share a doc_id but not a text have links of their own.  Rows
    without words or doc_id are in no group.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    documents = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    profiles = durable(_profiles(documents, words, bands_for(percent)))
    same = ["n_shingles", "set1", "set2"]
    firsts = (profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same)
              .agg(F.min("text_id").alias("doc"), F.min(F.struct("doc_id", "text_id")).alias("first"), F.first("bands").alias("bands")))

    seats = firsts.select("doc", F.explode("bands").alias("bucket"))
    seats = durable(seats.join(seats.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    seats = seats.join(seats.groupBy("doc").agg(F.sum("n").alias("weight")), "doc")
    centres = seats.groupBy("bucket").agg(F.max(F.struct("weight", "doc"))["doc"].alias("centre"))
    seats = durable(seats.join(centres, "bucket").select("bucket", "doc", "centre"))

    wanted = documents.join(seats.select(F.col("doc").alias("text_id")).distinct(), "text_id", "left_semi")
    sets = durable(_sets(wanted.dropDuplicates(["text_id"]), words))
    stars = seats.where("doc <> centre").select("doc", "centre").distinct()
    stars = (stars.join(sets.toDF("doc", "set_a"), "doc").join(sets.toDF("centre", "set_b"), "centre")
             .select(F.col("doc").alias("a"), F.col("centre").alias("b"), "set_a", "set_b"))
    joined = components(_confirmed(stars, percent))

    seats = durable(seats.join(joined.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("component", F.coalesce("component", "doc")))
    more = components(_rest(seats, sets, percent)).toDF("component", "merged")
    joined = (joined.join(more, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
              .union(more.toDF("node", "component").join(joined, "node", "left_anti")))

    groups = firsts.select(*same, "first", F.col("doc").alias("node")).join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = groups.drop("first").join(groups.groupBy("component").agg(F.min("first").alias("first")), "component")
    groups = groups.select(*(F.col(c).alias(f"_{c}") for c in same), "first")
    found = profiles.drop("bands").join(groups, [F.col(c) == F.col(f"_{c}") for c in same], "left")
    return found.select("doc_id", "text_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first"))


def _rest(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket, beyond those through its centre.

    Members outside the centre's component (probes) meet all other members.  Both sides are
    dealt into blocks of about ``SIDE`` texts; buckets with equal members count once.
    """
    other = F.col("doc") != F.col("centre")
    stray = F.col("component") != F.col("home")
    home = seats.groupBy("bucket").agg(F.max(F.when(~other, F.col("component"))).alias("home"))
    seats = seats.join(home, "bucket").where(other)
    buckets = seats.groupBy("bucket").agg(
        F.count("*").alias("n"), F.count_if(stray).alias("n_stray"), F.bit_xor(F.xxhash64("doc")).alias("members"),
        F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    buckets = buckets.groupBy("members", "n").agg(F.min(F.struct("bucket", "n_stray")).alias("b")).select(
        "b.bucket", F.ceil(F.col("n") / SIDE).alias("rows"), F.ceil(F.col("b.n_stray") / SIDE).alias("columns"))
    seats = seats.join(buckets, "bucket")
    place = F.xxhash64("doc")
    members = seats.select("bucket", "doc", "component", F.lit(False).alias("probe"), F.pmod(place, "rows").alias("i"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("j"))
    probes = seats.where(stray).select("bucket", "doc", "component", F.lit(True).alias("probe"),
                                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("i"),
                                       F.pmod(place, "columns").alias("j"))
    blocks = members.union(probes).join(sets, "doc")
    return blocks.groupBy("bucket", "i", "j").applyInArrow(_linked_components(percent), "a long, b long")


def duplicate_groups(spark, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, over a folder of tables."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
