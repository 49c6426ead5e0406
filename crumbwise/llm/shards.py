"""Deal documents to shards of nearly equal bytes by longest-processing-time scheduling.

Documents with equal texts form a group that stays together.  Groups are taken from the largest to the
smallest, each to the shard that is the least loaded so far, which a heap finds.  The schedule
needs only sizes, and few of them: a group above 1/``PARTS`` of a shard's fair share is taken alone (there
are at most shards * PARTS of those), and the small ones are tied by hash into shards * PARTS bundles.  So
the driver sees a bounded number of sizes, whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.graph import durable

PARTS = 512
SLOT_BLOCKS = 1024


def schedule(sizes: dict, shards: int) -> dict:
    """Longest-processing-time schedule: the shard of each key, given the size of each."""
    heap = [(0, k) for k in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def deal(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text) a shard and a slot, a gapless number within the shard.

    A row's size is the UTF-8 bytes of its text (null: none) plus 1.  Null and empty texts are one group.
    Repeated rows get a slot each.  Shards differ by the smallest bundles at most, unless one
    group is larger than a fair share by itself.  An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = durable(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("group")))
    groups = durable(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    share = (groups.agg(F.sum("bytes")).first()[0] or 0) / (shards * PARTS)
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * PARTS))
    large = {bytes(r.group): r.bytes for r in groups.where(F.col("bytes") > share).collect()}  # shards * PARTS rows at most, as are bundles
    small = {b"%d" % r.bundle: r.bytes for r in groups.where(F.col("bytes") <= share).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()}
    placed = schedule(large | small, shards)
    spark = documents.sparkSession
    alone = spark.createDataFrame([(bytearray(k), placed[k]) for k in large], "group binary, alone int")
    tied = spark.createDataFrame([(int(k), placed[k]) for k in small], "bundle long, tied int")
    # A row finds its shard by its own hash, so the copies of one text needn't meet.
    rows = rows.join(F.broadcast(alone), "group", "left").withColumn("bundle", bundle).join(F.broadcast(tied), "bundle", "left")
    rows = durable(rows.select("doc_id", "size", "text_crc32", F.coalesce("alone", "tied").alias("shard"),
                               F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BLOCKS)).alias("block")))
    counts = {(r.shard, r.block): r["count"] for r in rows.groupBy("shard", "block").count().collect()}  # shards * SLOT_BLOCKS rows at most
    first, base = {}, [0] * shards
    for (shard, block), n in sorted(counts.items()):
        first[shard, block] = base[shard]
        base[shard] += n
    first = spark.createDataFrame([(*k, v) for k, v in first.items()], "shard int, block long, first long")
    return _slots(rows.join(F.broadcast(first), ["shard", "block"]))


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each block from its first slot."""
    from pyspark.sql import Window

    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                       (F.col("first") + F.row_number().over(within) - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark, tables: str) -> DataFrame:
    """All documents of a folder of tables dealt to eight shards."""
    return deal(spark.read.parquet(f"{tables}/documents.parquet"))
