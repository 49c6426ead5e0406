"""Reading raw breadcrumb rows: explicit schema, validation and quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crumbwise.sources.tables import CRUMBS_SCHEMA

# Reasons a breadcrumb row is rejected, in the order they are checked.
REJECT_REASONS = ("null_store", "null_text", "empty_text", "null_items")

INPUT_COLUMNS = ("storeId", "storeName", "breadCrumbs", "noItems")


def reject_reason(store: Column | None = None, text: Column | None = None,
                  items: Column | None = None) -> Column:
    """First failing check of a row, or null when the row is accepted.

    Text is not trimmed: a blank text of spaces is accepted.
    """
    store = F.col("storeId") if store is None else store
    text = F.col("breadCrumbs") if text is None else text
    items = F.col("noItems") if items is None else items
    return (F.when(store.isNull(), F.lit("null_store"))
            .when(text.isNull(), F.lit("null_text"))
            .when(F.length(text) == 0, F.lit("empty_text"))
            .when(items.isNull(), F.lit("null_items")))


def is_accepted() -> Column:
    """The rows :func:`reject_reason` accepts, as a conjunction a Parquet scan can push down."""
    return (F.col("storeId").isNotNull() & F.col("breadCrumbs").isNotNull()
            & (F.length("breadCrumbs") > 0) & F.col("noItems").isNotNull())


@dataclass(frozen=True)
class BreadcrumbInput:
    """Accepted rows, rejected rows with their reason, and the count observation."""

    accepted: DataFrame
    rejected: DataFrame
    observation: Observation | None = None

    def rejected_counts(self) -> dict[str, int]:
        """Rejected rows by reason; available once an action on ``accepted`` has run.

        Requires the input to have been split with ``observe=True``.
        """
        if self.observation is None:
            raise ValueError("rows were split without observing rejected counts")
        got = self.observation.get
        return {reason: int(got.get(reason, 0) or 0) for reason in REJECT_REASONS}


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read breadcrumb rows from Parquet or JSON lines with the fixed schema."""
    reader = spark.read.schema(CRUMBS_SCHEMA)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def split_valid(raw: DataFrame, keep_columns: bool = False, observe: bool = False) -> BreadcrumbInput:
    """Split rows into accepted and rejected ones; count rejects by reason as a side metric.

    ``accepted`` keeps the four input columns (all columns if ``keep_columns``), values
    unchanged and repeated rows kept.  With ``observe`` the counts by reason come from an
    ``Observation`` filled by the first action over ``accepted``, so counting costs no
    extra pass.
    """
    tagged = raw.withColumn("reason", reject_reason())
    observation = None
    observed = tagged
    if observe:
        observation = Observation("rejected_rows")
        observed = tagged.observe(
            observation, *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS])
    columns = raw.columns if keep_columns else list(INPUT_COLUMNS)
    accepted = (observed.where(F.col("reason").isNull()) if observe else raw.where(is_accepted()))
    accepted = accepted.select(*columns)
    rejected = tagged.where(F.col("reason").isNotNull())
    return BreadcrumbInput(accepted, rejected, observation)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected rows with their reason as Parquet, replacing the folder."""
    rejected.write.mode("overwrite").parquet(path)


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """One row per reason (all reasons present) with the number of rejected rows."""
    spark = rejected.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REJECT_REASONS)],
                                    "reason string, ord int")
    counts = rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return (reasons.join(counts, "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "ord")
            .orderBy("ord").drop("ord"))


# DuckDB statements over a table named crumbs, used to test the Spark versions.
READ_BREADCRUMBS_SQL = """
SELECT storeId, storeName, breadCrumbs, noItems FROM crumbs
WHERE storeId IS NOT NULL AND breadCrumbs IS NOT NULL AND length(breadCrumbs) > 0
  AND noItems IS NOT NULL
"""

FILTER_NONEMPTY_SQL = """
SELECT * FROM crumbs WHERE breadCrumbs IS NOT NULL AND length(breadCrumbs) > 0
"""
