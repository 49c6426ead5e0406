"""Loading the inputs of a query from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.operators.scoring import score_column
from crumbwise.sources.crumbs import split_valid
from crumbwise.sources.lexicon import Lexicon, load_lexicon
from crumbwise.sources.model import LinearModel, current_model_id, load_model, previous_model_id
from crumbwise.sources.tables import read_table


# Loaded models and lexicons per (application, folder).  Published model documents and the lexicon
# are taken as unchanging until ``release`` is called.
_LOADED: dict[tuple[str, str], dict] = {}


def release(spark: SparkSession, tables_dir: str) -> None:
    """Forget the models and the lexicon loaded from a folder and free their memory.

    Call it when a session is done with a folder, or after its model documents or lexicon were rewritten:
    the next query loads them again.
    """
    loaded = _LOADED.pop((spark.sparkContext.applicationId, tables_dir), {})
    for model in loaded.get("models", {}).values():
        model.vocabulary.unpersist()
        model.weights.unpersist()
    if "lexicon" in loaded:
        loaded["lexicon"].stems.unpersist()


class Inputs:
    """The tables of one folder, with each model and the lexicon loaded once until released.

    ``model_id=None`` means the most recently published usable model.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        shared = _LOADED.setdefault((spark.sparkContext.applicationId, tables_dir), {})
        self._models: dict[int, LinearModel] = shared.setdefault("models", {})
        self._shared = shared

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def crumbs(self) -> DataFrame:
        return self.table("crumbs")

    @cached_property
    def model_docs(self) -> DataFrame:
        return self.table("model_docs")

    @property
    def current_model_id(self) -> int:
        if "current" not in self._shared:
            self._shared["current"] = current_model_id(self.model_docs)
        return self._shared["current"]

    @property
    def previous_model_id(self) -> int:
        if "previous" not in self._shared:
            self._shared["previous"] = previous_model_id(self.model_docs)
        return self._shared["previous"]

    def model(self, model_id: int | None = None) -> LinearModel:
        mid = self.current_model_id if model_id is None else model_id
        if mid not in self._models:
            self._models[mid] = load_model(self.model_docs, mid)
        return self._models[mid]

    @property
    def lexicon(self) -> Lexicon:
        if "lexicon" not in self._shared:
            self._shared["lexicon"] = load_lexicon(self.table("lexicon_lines"))
        return self._shared["lexicon"]

    def accepted(self, keep_columns: bool = False) -> DataFrame:
        """Breadcrumb rows that pass validation."""
        return split_valid(self.crumbs, keep_columns=keep_columns).accepted

    def scored(self, rows: DataFrame | None = None, model_id: int | None = None,
               oov: str = "drop", use_lexicon: bool = True) -> DataFrame:
        """Accepted rows (or ``rows``) with the score columns of their text."""
        rows = self.accepted() if rows is None else rows
        lexicon = self.lexicon if use_lexicon else None
        return score_column(rows, "breadCrumbs", self.model(model_id), lexicon, oov)

    def evaluation_rows(self) -> DataFrame:
        """Labeled rows usable for evaluation: text present and non-empty, category present."""
        labels = self.table("labeled_crumbs")
        return labels.where(F.col("breadCrumbs").isNotNull() & (F.length("breadCrumbs") > 0)
                            & F.col("categoryId").isNotNull())
