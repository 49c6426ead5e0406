"""Each store's navigation tree mapped to categories by the highest nodes that hold practically one category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.text import path_labels
from crumbwise.operators.reports import filter_covered
from crumbwise.session import stored


def _prefix_keys(path: Column) -> Column:
    """A hash for every prefix of a path, from its first label on; each follows from the one before."""
    def longer(keys: Column, label: Column) -> Column:
        return F.concat(keys, F.array(F.xxhash64(F.coalesce(F.try_element_at(keys, F.lit(-1)), F.lit(0)), label)))

    return F.aggregate(path, F.array().cast("array<bigint>"), longer)


def _prevailing(groups: DataFrame, *keys: str) -> DataFrame:
    """Sum rows and items per ``keys`` and add ``best``, the category with most items (ties: the smaller id)."""
    per = groups.groupBy(*keys, "categoryId", "category").agg(F.sum("rows").alias("rows"), F.sum("items").alias("items"))
    return per.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("items").alias("items"),
                                  F.max(F.struct("items", -F.col("categoryId"), "categoryId", "category")).alias("best"))


def store_navigation_map(scored: DataFrame, percent: int = 90) -> DataFrame:
    """Rules that map each store's paths to categories, as few as the tree allows.

    A node is a prefix of a store's paths.  It is settled if one predicted category holds ``percent`` of the items below it.
    Settled nodes without a settled one above them stand for all rows below (``exact`` false).  Paths without any settled node
    stand for themselves (``exact`` true).  So every kept row is covered once.

    Paths are summed up before they are cut into prefixes, and prefixes travel as hashes, so a long path costs in
    proportion to its labels.
    """
    kept = filter_covered(scored).select("storeId", path_labels(F.col("breadCrumbs")).alias("path"), "noItems", "categoryId", "category")
    sums = kept.groupBy("storeId", "path", "categoryId", "category").agg(F.count(F.lit(1)).alias("rows"), F.sum("noItems").alias("items"))
    paths = stored(sums, "navigation-paths")  # read three times below, so texts are scored once
    paths = paths.withColumn("keys", _prefix_keys(F.col("path"))).withColumn("key", F.try_element_at("keys", F.lit(-1)))

    nodes = paths.select("storeId", F.posexplode("keys").alias("depth", "node"), "categoryId", "category", "rows", "items")
    settled = _prevailing(nodes, "storeId", "depth", "node").where(100 * F.col("best.items") >= percent * F.col("items")).select("storeId", "depth", "node")
    steps = paths.select("storeId", "key", "keys").dropDuplicates(["storeId", "key"]).select("storeId", "key", F.posexplode("keys").alias("depth", "node"))
    highest = steps.join(settled, ["storeId", "depth", "node"]).groupBy("storeId", "key").agg((F.min("depth") + 1).alias("labels"))

    covered = paths.join(highest, ["storeId", "key"], "left").withColumns({
        "exact": F.col("labels").isNull(), "path": F.slice("path", F.lit(1), F.coalesce("labels", F.size("path")))})
    return _prevailing(covered, "storeId", "path", "exact").select(
        "storeId", "path", "exact", "best.categoryId", "best.category", "rows", "items", (F.col("best.items") / F.col("items")).alias("share"))
