"""Toxicity by a bidirectional gated recurrent network with attention pooling, written and trained in numpy.

Each word enters as two vectors: one of the word itself and the mean of those of its letter trigrams and
fourgrams, so that unseen spellings are still known by their parts.  The network reads windows of ``WINDOW`` words that
overlap by half and cover the whole text; attention weighs the positions of a window.  A document scores
as its most toxic window.  Labels are of documents, so training picks, for each toxic one, the window that
the words most typical of toxic documents, and later the network itself, point to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.language_id import edge_grams, letter_words
from crumbwise.llm.samples import held_out, labelled_sample
from crumbwise.llm.words import rows_of, slice_hashes, texts

TABLE = 1 << 15
INPUT, HIDDEN = 8, 8
WINDOW = 24
SAMPLE = 6000  # labelled documents to fit on, at most
ROUNDS, EPOCHS = 3, 4
KNOWN = np.float32(0.3)  # share of the words that keep their own vector in a training step
CHUNK = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the text it is in; the windows of a text overlap by half and reach its end."""
    n, half = np.diff(rows), WINDOW // 2
    count = np.where(n > 0, np.maximum(-(-(n - WINDOW) // half), 0) + 1, 0)
    owner = np.repeat(np.arange(len(n)), count)
    return rows[:-1][owner] + half * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)), owner


class Network:
    """Parameters by name; gates are laid out as update, reset, candidate."""

    def __init__(self, rng: np.random.Generator):
        def start(*shape, size):
            return rng.normal(0, size, shape).astype(np.float32)

        self.p = {"word": start(TABLE, INPUT, size=0.1), "part": start(TABLE, INPUT, size=0.1),
                  "in": start(2 * INPUT, 6 * HIDDEN, size=0.3), "shift": np.zeros(6 * HIDDEN, np.float32),
                  "gate": start(2, HIDDEN, 2 * HIDDEN, size=0.3), "next": start(2, HIDDEN, HIDDEN, size=0.3),
                  "attend": start(2 * HIDDEN, size=0.3), "out": start(2 * HIDDEN, size=0.3), "bias": np.full(1, -2, np.float32)}

    def inputs(self, ids: np.ndarray, parts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Vectors of words, given their places in the tables and those of their parts, which come in pairs."""
        if not len(ids):
            return np.empty((0, 2 * INPUT), np.float32)
        n = np.diff(np.r_[first, len(parts)]).astype(np.float32)
        pairs = self.p["part"].take(parts[::2], axis=0)
        pairs += self.p["part"].take(parts[1::2], axis=0)
        chars = np.add.reduceat(pairs, first // 2, axis=0) / n[:, None]
        return np.concatenate([self.p["word"].take(ids, axis=0), chars], 1)

    def run(self, driven: np.ndarray, real: np.ndarray, keep: bool = False):
        """Logits of windows.  ``driven`` (time, window, 6 * HIDDEN) is what the words send to the gates of both directions."""
        steps, n, _ = driven.shape
        hidden, saved = np.empty((steps, n, 2 * HIDDEN), np.float32), [[None] * steps, [None] * steps]
        for d in (0, 1):
            h = np.zeros((n, HIDDEN), np.float32)
            gate, nxt, at = self.p["gate"][d], self.p["next"][d], 3 * HIDDEN * d
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x = driven[t, :, at:at + 3 * HIDDEN]
                zr = sigmoid(x[:, :2 * HIDDEN] + h @ gate)
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                c = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ nxt)
                if keep:
                    saved[d][t] = (h, z, r, c)
                h = h + z * (c - h)
                hidden[t, :, HIDDEN * d:HIDDEN * (d + 1)] = h
        weight = np.where(real, hidden @ self.p["attend"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        votes = hidden @ self.p["out"]
        logits = (weight * votes).sum(0) + self.p["bias"]
        return (logits, hidden, saved, weight, votes) if keep else logits

    def slopes(self, driven: np.ndarray, real: np.ndarray, labels: np.ndarray):
        """Gradients of the mean logistic loss: of the parameters behind ``driven``, and of ``driven`` itself."""
        logits, hidden, saved, weight, votes = self.run(driven, real, keep=True)
        error = (sigmoid(logits) - labels) / len(labels)
        g = {k: np.zeros_like(self.p[k]) for k in ("gate", "next")}
        to_attend = weight * (votes - (weight * votes).sum(0)) * error
        g["bias"], g["out"] = error.sum(keepdims=True), np.einsum("tn,tnh->h", weight * error, hidden)
        g["attend"] = np.einsum("tn,tnh->h", to_attend, hidden)
        to_hidden = (weight * error)[..., None] * self.p["out"] + to_attend[..., None] * self.p["attend"]
        to_driven = np.empty_like(driven)
        for d in (0, 1):
            gate, nxt, at = self.p["gate"][d], self.p["next"][d], 3 * HIDDEN * d
            back = np.zeros((driven.shape[1], HIDDEN), np.float32)
            for t in range(len(driven) - 1, -1, -1) if d == 0 else range(len(driven)):
                h, z, r, c = saved[d][t]
                back = back + to_hidden[t, :, HIDDEN * d:HIDDEN * (d + 1)]
                to_c = back * z * (1 - c * c)
                to_rh = to_c @ nxt.T
                to_zr = np.concatenate([back * (c - h) * z * (1 - z), to_rh * h * r * (1 - r)], 1)
                g["gate"][d] += h.T @ to_zr
                g["next"][d] += (r * h).T @ to_c
                to_driven[t, :, at:at + 3 * HIDDEN] = np.concatenate([to_zr, to_c], 1)
                back = back * (1 - z) + to_rh * r + to_zr @ gate.T
        return g, to_driven

    def scores(self, x: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Probability of each window of words ``begin`` up to ``end`` at most, given the vectors ``x`` of all words."""
        driven = np.concatenate([x @ self.p["in"], np.zeros((1, 6 * HIDDEN), np.float32)]) + self.p["shift"]
        at = begin + np.arange(WINDOW)[:, None]
        real = at < end
        return sigmoid(self.run(driven.take(np.where(real, at, len(x)), axis=0), real))


def _words(column: pa.Array):
    """For each chunk of texts: row bounds, places of the words and of their parts, and each word's first part."""
    for t in texts(column, CHUNK):
        t, starts, ends = letter_words(t)
        three, four, first = edge_grams(t.data, starts, ends)
        ids = (slice_hashes(t.data, starts, ends) % np.uint64(TABLE)).astype(np.intp)
        # Trigrams and fourgrams alternate, so both count in a word's mean.
        yield rows_of(t, starts), ids, np.stack([three, four], 1).ravel(), 2 * first


def fit(column: pa.Array, labels: np.ndarray) -> Network | None:
    """Fit on labelled texts; None unless there are both toxic and other texts."""
    rows, ids, parts, first, words, n_parts = [np.zeros(1, np.int64)], [], [], [], 0, 0
    for r, i, p, f in _words(column):
        rows.append(r[1:] + words)
        ids.append(i.astype(np.uint16))  # places in tables of ``TABLE`` rows; the sample is held whole
        parts.append(p.astype(np.uint16))
        first.append(f + n_parts)
        words, n_parts = words + len(i), n_parts + len(p)
    if not words or labels.min() == labels.max():
        return None
    rows, ids, parts, first = map(np.concatenate, (rows, ids, parts, first))
    first = np.append(first, len(parts))
    begin, owner = windows(rows)
    end = rows[1:][owner]
    toxic = labels[owner] == 1

    # Start from the words that are in many toxic texts and few others.
    text = np.repeat(np.arange(len(labels)), np.diff(rows))
    pairs = np.unique(text * TABLE + ids)
    seen = [np.bincount(pairs[labels[pairs // TABLE] == y] % TABLE, minlength=TABLE) for y in (0, 1)]
    typical = np.log((seen[1] + 0.1) / (labels.sum() + 1)) - np.log((seen[0] + 1) / ((1 - labels).sum() + 1))
    telling = np.where(seen[1] > 1, np.maximum(typical, 0), 0)[ids]
    at = begin + np.arange(WINDOW)[:, None]
    score = np.where(at < end, telling.take(np.minimum(at, words - 1)), 0).max(0)

    rng = np.random.default_rng(13)
    net = Network(rng)
    speed = {k: np.full_like(v, 1e-6) for k, v in net.p.items()}
    for turn in range(ROUNDS):
        order = np.lexsort([-score, owner])
        best = order[np.r_[True, np.diff(owner[order]) > 0]]
        clean = np.flatnonzero(~toxic)
        picked = np.concatenate([best[toxic[best]]] * 2 + [best[~toxic[best]], rng.choice(clean, min(len(clean), 2 * len(labels)), replace=False)])
        for _ in range(EPOCHS if len(picked) > 2000 else 4 * EPOCHS):
            order = rng.permutation(picked)
            for batch in np.array_split(order, max(len(order) // 128, 1)):
                at = begin[batch] + np.arange(WINDOW)[:, None]
                real = at < end[batch]
                used, place = np.unique(at[real], return_inverse=True)
                n = first[used + 1] - first[used]
                begins = np.cumsum(n) - n
                own = parts[np.repeat(first[used] - begins, n) + np.arange(n.sum())]
                x = net.inputs(ids[used], own, begins)
                known = (rng.random((len(used), 1)) < KNOWN) / KNOWN  # the other words must do with their parts
                x[:, :INPUT] *= known
                spots = np.full(at.shape, len(used))
                spots[real] = place
                driven = np.concatenate([x @ net.p["in"], np.zeros((1, 6 * HIDDEN), np.float32)]) + net.p["shift"]
                g, to_driven = net.slopes(driven[spots], real, toxic[batch].astype(np.float32))
                g["shift"] = to_driven.sum((0, 1))
                flat = np.zeros((len(used) + 1, 6 * HIDDEN), np.float32)
                np.add.at(flat, spots.ravel(), to_driven.reshape(-1, 6 * HIDDEN))
                g["in"] = x.T @ flat[:-1]
                to_x = flat[:-1] @ net.p["in"].T
                spread = np.repeat(to_x[:, INPUT:] / n[:, None], n, axis=0)
                for name, where, by in (("word", ids[used], to_x[:, :INPUT] * known), ("part", own, spread)):
                    some, inverse = np.unique(where, return_inverse=True)
                    step = np.stack([np.bincount(inverse, by[:, k]) for k in range(INPUT)], 1)
                    speed[name][some] += step ** 2
                    net.p[name][some] -= 0.05 * step / np.sqrt(speed[name][some])
                for name, step in g.items():
                    speed[name] += step ** 2
                    net.p[name] -= 0.05 * step / np.sqrt(speed[name])
        if turn < ROUNDS - 1:
            score = _all_windows(net, ids, parts, first, begin, end)
    return net


def _all_windows(net: Network, ids, parts, first, begin, end) -> np.ndarray:
    """Score the windows of the sample, some texts at a time."""
    out = np.empty(len(begin), np.float32)
    for some in np.array_split(np.arange(len(begin)), len(begin) // 4096 + 1):
        a, b = begin[some[0]], min(begin[some].max() + WINDOW, len(ids))
        x = net.inputs(ids[a:b], parts[first[a]:first[b]], first[a:b] - first[a])
        out[some] = net.scores(x, begin[some] - a, end[some] - a)
    return out


def score(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Score every document (doc_id, text) for toxicity, learning from ``labels`` (doc_id, label 0 or 1).

    A fifth of the ids is held out from training; at most ``sample`` labelled documents of the rest are
    used.  Returns doc_id, held_out, score and predicted (1 from ``threshold``) for each row.  A text without
    letters, null or empty, scores 0, and so does all if the sample lacks toxic or other texts.  Repeated
    rows stay, an empty table gives an empty result, and other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labelled_sample(rows, labels.select("doc_id", "label").where(~held_out(5, 0)), sample)
    net = fit(known["text"].combine_chunks(), known["label"].to_numpy().astype(np.int64))

    def run(batches):
        for batch in batches:
            found = [np.empty(0)]
            for at, ids, parts, first in _words(batch.column(1)):
                most = np.zeros(len(at) - 1)
                if net is not None and len(ids):
                    begin, owner = windows(at)
                    np.maximum.at(most, owner, net.scores(net.inputs(ids, parts, first), begin, at[1:][owner]))
                found.append(most)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark, tables: str) -> DataFrame:
    """Toxicity scores of all documents of a folder of tables."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return score(spark.read.parquet(f"{tables}/documents.parquet"), labels)
