"""Small hand-built inputs: a 3-class model, a tiny lexicon and nine breadcrumb rows."""

import json

from pyspark.sql import functions as F

from crumbwise.sources.lexicon import load_lexicon
from crumbwise.sources.model import load_model

GOLDEN_MODEL = {
    "classes": {"0": 10164, "1": 20001, "2": 30001},
    "class_names": {"10164": "Home & Kitchen", "20001": "Books", "30001": "Displays"},
    "intercept": [-1.0, -1.5, -2.0],
    "vocabulary": {"home": 0, "kitchen": 1, "book": 2, "art": 3, "show": 4, "case": 5,
                   "home_kitchen": 6, "art_book": 7, "book_book": 8, "case_show": 9},
    "coefficients": {
        "0": {"size": 3, "class_coefficients": {"0": 2.0, "1": 2.5, "6": 3.0}},
        "1": {"size": 4, "class_coefficients": {"2": 4.0, "3": 1.0, "7": 1.5, "8": 0.5}},
        "2": {"size": 4, "class_coefficients": {"3": 0.5, "4": 1.0, "5": 1.0, "9": 0.5}},
    },
}

# Lexicon index lines: nouns only, no exceptions.
GOLDEN_NOUNS = ["home", "kitchen", "book", "art", "arts", "show", "case", "garden"]

# (storeId, storeName, breadCrumbs, noItems); the empty text and the unknown words are
# deliberate odd rows.
GOLDEN_ROWS = [
    (1, "A", "Home > Kitchen", 10),
    (1, "A", "Kitchens", 5),
    (1, "A", "Books > Arts", 1),
    (2, "B", "Books > Books", 4),
    (2, "B", "show-case", 6),
    (2, "B", "Garden", 7),
    (2, "B", "", 3),
    (2, "B", "Home", 0),
    (3, "C", "zzz", 9),
]


def model_docs(spark, docs):
    rows = [(mid, f"m{mid}", body if isinstance(body, str) else json.dumps(body)) for mid, body in docs]
    return (spark.createDataFrame(rows, "model_id bigint, model_name string, body string")
            .withColumn("publishedAt", F.current_timestamp()))


def lexicon_lines(spark, nouns=GOLDEN_NOUNS, extra=()):
    lines = [("index.noun", 1, "  1 made-up commentary line")]
    lines += [("index.noun", i + 2, f"{w} n 1 0 1 0 00000000  ") for i, w in enumerate(nouns)]
    lines += list(extra)
    return spark.createDataFrame(lines, "file_name string, line_no int, line string")


def golden(spark):
    docs = model_docs(spark, [(1, GOLDEN_MODEL)])
    model = load_model(docs, 1)
    lexicon = load_lexicon(lexicon_lines(spark))
    rows = spark.createDataFrame(GOLDEN_ROWS, "storeId bigint, storeName string, breadCrumbs string, noItems bigint")
    return docs, model, lexicon, rows
