"""Stores grouped into segments by what they sell."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbwise.session import stored

STARTS = 5


def segment(vectors: DataFrame, segments: int = 20, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """Group the rows of ``vectors`` (id, v) into ``segments`` by k-means, or into as many as there are distinct vectors.

    Returns the members (id, segment, distance from the segment's centre) and the segments (segment, members, centre), which are
    numbered from the largest on.  Of ``starts`` runs from different starting centres, the one with the least sum of squared
    distances counts.  Centres are the exact means of their members.
    """
    spark = vectors.sparkSession
    points = stored(vectors.select("id", "v"), "segment-vectors")
    distinct = points.select("v").distinct().limit(segments + 1).count()
    if not distinct:
        return (spark.createDataFrame([], "id long, segment int, distance double"),
                spark.createDataFrame([], "segment int, members long, centre array<double>"))
    if distinct <= segments:
        numbered = points.select("v").distinct().withColumn("cluster", F.row_number().over(Window.orderBy("v")))  # ``segments`` rows at most
        found = points.join(F.broadcast(numbered), "v")
    else:
        data = points.withColumn("features", array_to_vector("v")).persist()
        try:
            fits = [KMeans(k=segments, seed=seed, maxIter=300, tol=1e-9).fit(data) for seed in range(starts)]
            best = min(fits, key=lambda fit: (segments - sum(n > 0 for n in fit.summary.clusterSizes), fit.summary.trainingCost))
            found = stored(best.transform(data).select("id", "v", F.col("prediction").alias("cluster")), "segment-members")
        finally:
            data.unpersist()
    width = len(points.first()["v"])
    centres = found.groupBy("cluster").agg(F.count("*").alias("members"), *[F.avg(F.get("v", c)).alias(f"_{c}") for c in range(width)])
    centres = centres.select("cluster", "members", F.array(*[f"_{c}" for c in range(width)]).alias("centre"))
    numbers = Window.orderBy(F.col("members").desc(), "cluster")  # one row a segment
    centres = centres.withColumn("segment", F.row_number().over(numbers))
    square = F.aggregate(F.zip_with("v", "centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x)
    members = found.join(F.broadcast(centres), "cluster").select("id", "segment", F.sqrt(square).alias("distance"))
    return members, centres.select("segment", "members", "centre")
