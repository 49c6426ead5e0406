"""Small tables of invented words for tests, with odd rows."""

import random

ODD_TEXTS = [None, "", " \n\t ", "!!! ... 123", "one", "x" * 20000, "word " * 30000, "日本語 テキスト"]


def words(rng: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n))


def documents(spark, rows):
    """A documents table with a column that clashes with names that operators add."""
    return spark.createDataFrame([(i, t, "clash", 5, "s") for i, t in rows], "doc_id long, text string, score string, n_chars long, component string")
