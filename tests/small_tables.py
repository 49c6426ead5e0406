"""A folder of small tables, and what plain Python makes of their rows."""

import copy
import json
from collections import Counter, defaultdict

from brute import Model, parse_lexicon
from fixtures import GOLDEN_MODEL, GOLDEN_ROWS, lexicon_lines, model_docs
from pyspark.sql import functions as F

from crumbwise.session import scratch_dir

# Rows that validation rejects, and an earlier crawl of a breadcrumb with another count.
ROWS = GOLDEN_ROWS + [(None, "X", "Home", 1), (4, "D", None, 2), (5, "E", "Home", None), (1, "a", "Kitchens", 8)]
MONTHS = ["2026-02", "2026-06"]
# label_id, text, category, source; 99 is no class of the models
LABELS = [(1, "Home > Kitchen", 10164, "curator"), (2, "Books > Arts", 20001, "rule"), (3, "Books > Arts", 10164, "rule"),
          (4, "show-case", 30001, "curator"), (5, "Books", 99, "curator"), (6, "", 20001, "rule"), (7, "Home", None, "rule")]


class World:
    """The folder of tables, and what plain Python makes of each row."""

    def __init__(self, spark):
        self.folder = scratch_dir(spark, "small-tables")
        older = copy.deepcopy(GOLDEN_MODEL)
        older["intercept"][0] = 4.0
        lines = lexicon_lines(spark)
        crumbs = [(*r, f"{MONTHS[i % 2]}-03 10:00:00") for i, r in enumerate(ROWS)]
        tables = {
            "crumbs": spark.createDataFrame(crumbs, "storeId bigint, storeName string, breadCrumbs string, noItems bigint, t string")
            .withColumn("crawledAt", F.col("t").cast("timestamp"))
            .withColumn("ingestedAt", F.col("crawledAt") + F.expr("INTERVAL 1 HOUR")).drop("t"),
            "labeled_crumbs": spark.createDataFrame(LABELS, "label_id bigint, breadCrumbs string, categoryId bigint, source string")
            .withColumn("labeledAt", F.current_timestamp()),
            "model_docs": model_docs(spark, [(1, older), (2, GOLDEN_MODEL)]),
            "lexicon_lines": lines,
        }
        for name, table in tables.items():
            table.write.parquet(f"{self.folder}/{name}.parquet")
        self.lexicon = parse_lexicon([(r.file_name, r.line) for r in lines.collect()])
        self.model, self.older = Model(json.dumps(GOLDEN_MODEL)), Model(json.dumps(older))
        self.accepted = [(s, name, t, n, MONTHS[i % 2]) for i, (s, name, t, n) in enumerate(ROWS)
                         if s is not None and t and n is not None]
        self.kept = [r for r in self.accepted if r[3] * self.of(r[2])["coverage"] > 0]

    def of(self, text, model=None):
        return (model or self.model).predict(text, self.lexicon)

    def mix(self, rows):
        """Store -> (items, item-weighted class sums)."""
        items, sums = Counter(), defaultdict(lambda: [0.0] * self.model.k)
        for s, _, t, n, _ in rows:
            items[s] += n
            sums[s] = [a + n * p for a, p in zip(sums[s], self.of(t)["probabilities"], strict=True)]
        return {s: (items[s], sums[s]) for s in items}
