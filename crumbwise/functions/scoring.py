"""Column expressions for one-vs-rest probabilities and class choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def first_max_index(values: Sequence[Column]) -> Column:
    """0-based position of the largest of several columns, the lowest on ties; null when
    all are null."""
    top = F.greatest(*values) if len(values) > 1 else values[0]
    pick = F.when(top.isNull(), F.lit(None))
    for i, v in enumerate(values):
        pick = pick.when(v == top, F.lit(i))
    return pick.cast("int")


def lookup(values: Sequence, index: Column, data_type: str) -> Column:
    """The entry of a short driver-side list at a 0-based index column, null outside."""
    array = F.array(*[F.lit(v) for v in values]).cast(f"array<{data_type}>")
    return F.get(array, index)


def weighted(values: Column, weight: Column) -> Column:
    """Multiply every element of an array of doubles by ``weight``."""
    return F.transform(values, lambda v: v * weight)
