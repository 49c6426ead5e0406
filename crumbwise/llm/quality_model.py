"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

score = sigmoid(b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j).  The pairs are never listed: their sum is half of
|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2, which takes time linear in the features of a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.samples import held_out, labelled_sample
from crumbwise.llm.words import Texts, rows_of, slice_hashes, texts, word_bounds

WORDS = 1 << 15
BINS = 12
RANK = 8
SAMPLE = 8000  # labelled documents to fit on, at most
EPOCHS = 12

STATISTICS = ["words", "word length", "distinct words", "symbols", "punctuation", "capitals", "digits", "lines", "repeated lines", "metadata length"]
FEATURES = WORDS + len(STATISTICS) * BINS

KIND = np.zeros((256, 4), bool)
KIND[[ord(c) for c in "#*$%&|<>"], 0] = True
KIND[[ord(c) for c in "!?.,;:-()[]{}\"'/_=+@~^`\\"], 1] = True
KIND[65:91, 2] = True
KIND[48:58, 3] = True


@dataclass
class Rows:
    """Sparse features: ``index`` and ``value`` of row i lie between ``at[i]`` and ``at[i + 1]``."""

    at: np.ndarray
    index: np.ndarray
    value: np.ndarray


def _statistics(t: Texts, starts, ends, hashes, rows, distinct, n_chars) -> np.ndarray:
    """One column a statistic, each between 0 and 1."""
    n, size = np.diff(rows), np.maximum(np.diff(t.offsets), 1)
    kinds = [np.diff(np.r_[0, np.cumsum(KIND[t.data, k])][t.offsets]) / size for k in range(4)]
    breaks = np.flatnonzero(t.data == 10)
    lines = np.diff(np.searchsorted(breaks, t.offsets)) + 1
    # A line is repeated if the words in it have a sum of hashes seen before in the text.
    cuts = np.unique(np.r_[rows[:-1][n > 0], np.searchsorted(starts, breaks)])
    cuts = cuts[cuts < len(hashes)]
    sums = np.add.reduceat(hashes, cuts) if len(cuts) else hashes[:0]
    owner = np.searchsorted(rows, cuts, "right") - 1
    filled = np.bincount(owner, minlength=len(t))
    unlike = np.bincount(np.unique(np.stack([owner.astype(np.uint64), sums]), axis=1)[0].astype(np.int64), minlength=len(t))
    span = np.r_[0, np.cumsum(ends - starts)][rows]
    columns = [np.log1p(n) / 14, np.diff(span) / np.maximum(n, 1) / 24, distinct / np.maximum(n, 1), *(np.sqrt(k) for k in kinds),
               np.log1p(lines) / 10, 1 - unlike / np.maximum(filled, 1), np.log1p(np.maximum(n_chars, 0)) / 16]
    return np.clip(np.stack(columns, 1), 0, 1)


def features(column: pa.Array, n_chars: np.ndarray):
    """Sparse features of texts, a chunk at a time: words by their share, and a bin for each statistic."""
    for t in texts(column):
        starts, ends = word_bounds(t)
        hashes, rows = slice_hashes(t.data, starts, ends), rows_of(t, starts)
        n = np.diff(rows)
        keys, counts = np.unique(np.repeat(np.arange(len(t)) * WORDS, n) + (hashes % np.uint64(WORDS)).astype(np.int64), return_counts=True)
        owner = keys // WORDS
        distinct = np.bincount(owner, minlength=len(t))
        length = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, minlength=len(t)))
        stats = _statistics(t, starts, ends, hashes, rows, distinct, n_chars[t.first:t.first + len(t)])
        bins = WORDS + np.arange(stats.shape[1]) * BINS + np.minimum(stats * BINS, BINS - 1).astype(np.int64)
        order = np.argsort(np.r_[owner, np.repeat(np.arange(len(t)), stats.shape[1])], kind="stable")
        yield Rows(np.r_[0, np.cumsum(distinct + stats.shape[1])],
                   np.r_[keys % WORDS, bins.ravel()][order],
                   np.r_[counts / length[owner], np.full(bins.size, 0.5)][order].astype(np.float32))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # FEATURES x (1 + RANK): the linear weight, then the factors

    def sums(self, r: Rows):
        """Linear part, summed factors and summed squares of each row."""
        v = self.weights[r.index] * r.value[:, None]
        total = np.add.reduceat(v, r.at[:-1], axis=0)
        return v, total, np.add.reduceat((v[:, 1:] ** 2).sum(1), r.at[:-1])

    def scores(self, r: Rows) -> np.ndarray:
        _, total, squares = self.sums(r)
        margin = self.bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - squares)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30).astype(float)))


def fit(column: pa.Array, n_chars: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; without rows of both labels, the score is their smoothed rate."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(5)
    weights = np.zeros((FEATURES, 1 + RANK), np.float32)
    model = FactorisationMachine(float(np.log(rate / (1 - rate))), weights)
    if len(np.unique(labels)) < 2:
        return model
    weights[:, 1:] = rng.normal(0, 0.05, (FEATURES, RANK))
    parts = list(features(column, n_chars))
    at = np.cumsum([0, *(n for p in parts for n in np.diff(p.at))])
    index, value = np.concatenate([p.index for p in parts]), np.concatenate([p.value for p in parts])
    speed = np.full_like(weights, 1e-4)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(len(order) // 64, 1)):
            n = at[batch + 1] - at[batch]
            ends = np.cumsum(n)
            take = np.repeat(at[batch] - ends + n, n) + np.arange(ends[-1])
            rows = Rows(np.r_[0, ends], index[take], value[take])
            v, total, _ = model.sums(rows)
            error = np.repeat((model.scores(rows) - labels[batch]).astype(np.float32) / len(batch), n)[:, None]
            slope = np.repeat(total, n, axis=0) - v
            slope[:, 0] = 1
            slope *= error * rows.value[:, None]
            ids, inverse = np.unique(rows.index, return_inverse=True)
            step = np.stack([np.bincount(inverse, slope[:, k]) for k in range(1 + RANK)], 1) + 1e-5 * weights[ids]
            speed[ids] += step ** 2
            weights[ids] -= 0.1 * step / np.sqrt(speed[ids])
            model.bias -= 0.1 * float(error[rows.at[:-1]].sum())
    return model


def score(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """Score every document (doc_id, text, n_chars) for quality, learning from ``labels`` (doc_id, label 0 or 1).

    A fifth of the ids is held out from training; at most ``sample`` labelled documents of the rest are
    used.  Returns doc_id, held_out, score and predicted (1 from ``threshold``) for each row.  Null and empty texts are scored
    by their statistics alone, and a null n_chars counts as 0.  Repeated rows stay, an empty table gives an empty
    result, and other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            F.coalesce(F.col("n_chars").cast("long"), F.lit(0)).alias("n_chars"))
    known = labelled_sample(rows, labels.select("doc_id", "label").where(~held_out(5, 0)), sample, "n_chars")
    model = fit(known["text"].combine_chunks(), known["n_chars"].to_numpy(), known["label"].to_numpy().astype(float))

    def run(batches):
        for batch in batches:
            found = np.concatenate([np.empty(0), *(model.scores(r) for r in features(batch.column(1), batch.column(2).to_numpy()))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality_scores(spark, tables: str) -> DataFrame:
    """Quality scores of all documents of a folder of tables."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score(spark.read.parquet(f"{tables}/documents.parquet"), labels)
