"""Exact nearest neighbours by cosine similarity, without comparing every pair.

Vectors are scaled to length 1, where a greater cosine means a smaller distance.  Some of them serve as pivots, and every vector
belongs to the cell of its nearest pivot.  The triangle inequality bounds from below how near a vector can be to anything in
a cell, given its distance to the pivot and the cell's least and greatest radius.  A first look at the pivots and at a part
of its own cell tells each vector how near its neighbours are at least; only cells that can hold something nearer
are searched.  Cells are searched in blocks of bounded size.

Equal vectors are one vector with its smallest ids, so a group of many equal ones costs no more than one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.session import stored

DIGITS = 12  # similarities that differ less than this are equal; sums in another order would differ as much
SLACK = 1e-6  # distances are no more exact than the square root of that
BLOCK = 2_000
MAX_PIVOTS = 2_000

CANDIDATES = "key binary, id long, similarity double"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _distances(similarity: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarity, 0))


def _nearest(queries: pa.Table, members: pa.Table, top: int) -> pa.Table:
    """The ``top`` members most similar to each query, ties by smaller id; members may lie in one row per equal vector."""
    similarity = np.round(_matrix(queries["v"]) @ _matrix(members["v"]).T, DIGITS)
    ids = members["ids"].combine_chunks()
    owner = np.repeat(np.arange(len(members)), ids.value_lengths().to_numpy())
    ids = ids.flatten().to_numpy()
    order = np.argsort(ids)
    best = np.argsort(-similarity[:, owner[order]], axis=1, kind="stable")[:, :top]
    rows = np.repeat(np.arange(len(queries)), best.shape[1])
    best = order[best.ravel()]
    return pa.table({"key": queries["key"].combine_chunks().take(pa.array(rows)), "id": pa.array(ids[best], pa.int64()),
                     "similarity": similarity[rows, owner[best]]})


def _place(groups: DataFrame, pivots: np.ndarray, top: int) -> DataFrame:
    """Add each vector's cell, its distance to the cell's pivot, and a reach within which ``top`` vectors lie."""
    def run(batches):
        for batch in batches:
            distance = _distances(_matrix(batch.column("v")) @ pivots.T)
            cell = distance.argmin(1)
            reach = np.partition(distance, top - 1, axis=1)[:, top - 1] if len(pivots) >= top else np.full(len(batch), 2.0)
            for name, values in (("cell", cell), ("radius", distance[np.arange(len(batch)), cell]), ("reach", reach)):
                batch = batch.append_column(name, pa.array(values))
            yield batch

    return groups.mapInArrow(run, "key binary, v array<double>, ids array<long>, cell long, radius double, reach double")


def _shorten_reach(top: int):
    """Look for neighbours within one part of a cell; they bound how far the nearest ones can be."""
    def run(part: pa.Table) -> pa.Table:
        reach = part["reach"].to_numpy()
        if len(part) >= top:
            v = _matrix(part["v"])
            reach = np.minimum(reach, np.partition(_distances(v @ v.T), top - 1, axis=1)[:, top - 1])
        return part.select(["key", "v"]).append_column("reach", pa.array(reach))

    return run


def _visits(queries: DataFrame, pivots: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> DataFrame:
    """(key, v, cell): the cells that can hold a vector within each query's reach."""
    def run(batches):
        for batch in batches:
            distance = _distances(_matrix(batch.column("v")) @ pivots.T)
            # A vector of a cell is as near to the cell's pivot as to any other, and between its inner and outer radius.
            least = np.maximum.reduce([distance - outer, inner - distance, (distance - distance.min(1, keepdims=True)) / 2])
            query, cell = np.nonzero(least <= batch.column("reach").to_numpy()[:, None] + SLACK)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(query)) for c in ("key", "v")), pa.array(cell)], ["key", "v", "cell"])

    return queries.mapInArrow(run, "key binary, v array<double>, cell long")


def most_similar(vectors: DataFrame, top: int = 5, block: int = BLOCK, max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """(id, rank, other, similarity): for each row of ``vectors`` (id, v) the ``top`` other ids of greatest cosine similarity.

    Equal similarities, to twelve decimals, go by the smaller id.  Ids are unique; vectors have equal lengths, and rows with a
    null or zero vector take no part.  With fewer other rows there are fewer neighbours.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = vectors.select("id", "v", norm.alias("norm")).where("norm > 0").select("id", F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    # Two digits more than similarities keep: vectors that only differ by the order of their sums become one.
    rounded = F.transform("v", lambda x: F.round(x, DIGITS + 2) + F.lit(0.0))
    unit = stored(unit.select("id", F.unhex(F.md5(F.array_join(rounded.cast("array<string>"), " ").cast("binary"))).alias("key"), "v"), "unit-vectors")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    groups = unit.withColumn("nth", nth).where(F.col("nth") <= top + 1).groupBy("key").agg(
        F.min_by("v", "id").alias("v"), F.array_sort(F.collect_list("id")).alias("ids"))  # a vector's own id is one of its neighbours

    n = unit.select("key").distinct().count()
    if not n:
        return spark.createDataFrame([], "id long, rank int, other long, similarity double")
    pivots = _matrix(groups.orderBy("key").limit(min(max(math.isqrt(n), top + 1), max_pivots)).select("v").toArrow()["v"])
    placed = stored(_place(groups, pivots, top + 1), "cells")

    # One row a pivot: the cell's radii, and how many parts of about ``block`` vectors it has.
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("parts"), F.min("radius").alias("inner"), F.max("radius").alias("outer")).toArrow()
    inner, outer = np.full(len(pivots), np.inf), np.zeros(len(pivots))
    inner[cells["cell"].to_numpy()], outer[cells["cell"].to_numpy()] = cells["inner"].to_numpy(), cells["outer"].to_numpy()
    parts = F.broadcast(spark.createDataFrame(cells.select(["cell", "parts"])))
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))

    queries = placed.groupBy("cell", "part").applyInArrow(_shorten_reach(top + 1), "key binary, v array<double>, reach double")
    visits = stored(_visits(queries, pivots, inner, outer), "visits")
    # Every part of a cell meets all of the cell's visitors, in groups of about ``block``.
    crowds = F.broadcast(visits.groupBy("cell").agg(F.ceil(F.count("*") / block).alias("crowds")))  # one row a pivot
    members = placed.join(crowds, "cell").select("cell", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("crowds") - 1)).alias("crowd"), "v", "ids")
    visits = visits.join(crowds, "cell").join(parts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("key"), "crowds").alias("crowd"), "key", "v")
    place = ["cell", "part", "crowd"]
    found = visits.groupBy(*place).cogroup(members.groupBy(*place)).applyInArrow(lambda q, m: _nearest(q, m, top + 1), CANDIDATES)

    order = [F.col("similarity").desc(), F.col("other")]
    found = found.withColumnRenamed("id", "other").withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    pairs = unit.select("id", "key").join(found.where(F.col("rank") <= top + 1).drop("rank"), "key").where("id <> other")
    ranked = pairs.select("id", F.row_number().over(Window.partitionBy("id").orderBy(*order)).alias("rank"), "other", "similarity")
    return ranked.where(F.col("rank") <= top)
