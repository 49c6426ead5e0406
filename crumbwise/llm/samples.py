"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int, doc_id: str = "doc_id") -> Column:
    """True for the documents kept from training: crc32 of the id's text has this remainder.  A null id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def evenly(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of ``labels`` (doc_id, label) at most, with as many of each label as there are, up to an equal share.

    So rare labels are in the sample too.  A hash of the id picks the rows.
    """
    counts = labels.where("label IS NOT NULL").groupBy("label").agg(F.count("*").alias("n"))
    share = rows / max(counts.count(), 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return labels.join(counts, "label").where(place * F.col("n") <= share).select("doc_id", "label")


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, *more: str) -> pa.Table:
    """Texts of at most ``rows`` labelled documents, brought to the driver: text, label and the columns ``more``.

    ``labels`` is (doc_id, label).  The hash of the id picks the rows, the same ones on every run.
    """
    picked = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    texts = documents.join(F.broadcast(picked), "doc_id")  # bounded by ``rows``
    return texts.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "label", *more).limit(rows).toArrow().sort_by("doc_id")
