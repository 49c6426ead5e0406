"""Language of every word in code-switched text, by a linear-chain conditional random field.

A word's features are its letter trigrams and fourgrams, those at its edges (affixes) marked by the space beside
them, and the word itself (lexicon).  Learned transitions tie neighbours together.  Forward-backward gives each word's
probability for each language, with the whole text as one chain; a document's score is their mean.
Letters are ASCII letters and all characters beyond ASCII; anything else ends a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from crumbwise.llm.samples import evenly, held_out, labelled_sample
from crumbwise.llm.words import BLOCK, LETTERS, Texts, rows_of, slice_hashes, texts, word_bounds

TABLE = 1 << 15
SAMPLE = 1200  # labelled documents to fit on, at most
SEEN_BITS = 20
CHAIN = 64
EPOCHS = 6
CHUNK = 1 << 22
RESCALE = 4  # words after which messages are scaled back to a sum of 1


def letter_words(t: Texts):
    """The texts with all but letters blanked, and the bounds of their words."""
    t = Texts(t.first, LETTERS[t.data], t.offsets)
    return t, *word_bounds(t)


def edge_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int = 15):
    """For each byte of the words, where the trigram and the fourgram around it are in a table of 2**bits; and each word's first byte there."""
    n = ends - starts
    first = np.cumsum(n) - n
    at = np.repeat(starts - first, n) + np.arange(n.sum())
    here = data[at].astype(np.uint32)
    before = np.r_[np.uint32(32), here[:-1]]
    before[first] = 32
    after = np.r_[here[1:], np.uint32(32)]
    after[first + n - 1] = 32
    beyond = np.r_[after[1:], np.uint32(32)]
    beyond[first + n - 1] = 32
    three = before * np.uint32(0x01000193) ^ here * np.uint32(0x9E3779B1) ^ after * np.uint32(0x85EBCA6B)
    four = three * np.uint32(0xC2B2AE35) ^ (beyond + np.uint32(7)) * np.uint32(0x27D4EB2F)
    three, four = ((x * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)).astype(np.intp) for x in (three, four))
    return three, four, first


@dataclass
class Chain:
    """Languages, feature weights (trigrams, fourgrams, words) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def _of(self, kind: int, at: np.ndarray) -> np.ndarray:
        return self.weights[kind].take(at, axis=0)

    def emissions(self, data, starts, ends) -> np.ndarray:
        """exp(score) of each word and language, the best of a word being 1."""
        out = np.empty((len(starts), len(self.languages)), np.float32)
        at = 0
        while at < len(starts):
            upto = max(int(np.searchsorted(ends, starts[at] + BLOCK, "right")), at + 1)
            three, four, first = edge_grams(data, starts[at:upto], ends[at:upto])
            words = (slice_hashes(data, starts[at:upto], ends[at:upto]) % np.uint64(TABLE)).astype(np.intp)
            out[at:upto] = np.add.reduceat(self._of(0, three) + self._of(1, four), first, axis=0) + self._of(2, words)
            at = upto
        out -= out.max(1, keepdims=True)
        return np.exp(out, out=out)

    def messages(self, emit: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages of each word; ``rows`` has the first word of each text, and the end."""
        n = np.diff(rows)
        order = np.argsort(-n, kind="stable")
        n, begin = n[order], rows[:-1][order]
        active = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), "left")  # texts longer than t
        move = np.exp(np.clip(self.moves - self.moves.max(), -8, 0)).astype(np.float32)
        ones = np.ones((emit.shape[1], 1), np.float32)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        for t, k in enumerate(active):
            at = begin[:k] + t
            here = emit.take(at, axis=0)
            a = here if t == 0 else (a[:k] @ move) * here
            if t % RESCALE == 0:
                a /= a @ ones
            ahead[at] = a
        back = np.ones((len(n), emit.shape[1]), np.float32)
        for t in range(len(active) - 2, -1, -1):
            k = active[t + 1]
            at = begin[:k] + t
            b = (back[:k] * emit.take(at + 1, axis=0)) @ move.T
            if t % RESCALE == 0:
                b /= b @ ones
            back[:k] = b
            behind[at] = b
        return ahead, behind

    def marginals(self, emit: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each word's probability for each language."""
        ahead, behind = self.messages(emit, rows)
        ahead *= behind
        ahead /= ahead @ np.ones((len(self.languages), 1), np.float32)
        return ahead


def fit(column: pa.Array, labels: list[str]) -> Chain:
    """Fit on chains of alternating pieces of different documents, which hold all their words, so that switches occur in training."""
    languages = sorted(set(labels))
    model = Chain(languages, np.zeros((3, TABLE, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(11)
    pieces, truth = [], []
    for t in texts(column):
        t, starts, ends = letter_words(t)
        rows = rows_of(t, starts)
        for i, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
            while a < b:
                stop = min(b, a + int(rng.integers(4, 40)))
                pieces.append(b" ".join(t.data[x:y].tobytes() for x, y in zip(starts[a:stop], ends[a:stop], strict=True)))
                truth.append(np.full(stop - a, languages.index(labels[t.first + i])))
                a = stop
    order = rng.permutation(len(pieces))
    data = np.frombuffer(b" ".join(pieces[i] for i in order), np.uint8)
    truth = np.concatenate([truth[i] for i in order])
    starts, ends = word_bounds(Texts(0, data, np.array([0, len(data)])))
    speed, move_speed = np.full_like(model.weights, 1e-3), np.full_like(model.moves, 1e-3)
    for _ in range(EPOCHS):
        for a in range(0, len(starts), CHAIN * 16):
            s, e, y = starts[a:a + CHAIN * 16], ends[a:a + CHAIN * 16], truth[a:a + CHAIN * 16]
            three, four, first = edge_grams(data, s, e)
            words = (slice_hashes(data, s, e) % np.uint64(TABLE)).astype(np.intp)
            emit = model.emissions(data, s, e)
            ahead, behind = model.messages(emit, np.unique(np.r_[np.arange(0, len(s), CHAIN), len(s)]))
            found = ahead * behind
            found /= found.sum(1, keepdims=True)
            error = found - np.eye(len(languages), dtype=np.float32)[y]
            each = np.repeat(error, np.diff(np.r_[first, len(three)]), axis=0)
            for k, (ids, by) in enumerate(((three, each), (four, each), (words, error))):
                used, inverse = np.unique(ids, return_inverse=True)
                step = np.stack([np.bincount(inverse, by[:, c]) for c in range(len(languages))], 1) + 1e-3 * model.weights[k, used]
                speed[k, used] += step ** 2
                model.weights[k, used] -= 0.2 * step / np.sqrt(speed[k, used])
            same = np.arange(1, len(y)) % CHAIN > 0
            pairs = ahead[:-1, :, None] * np.exp(model.moves) * (emit * behind)[1:, None, :]
            pairs = (pairs / pairs.sum((1, 2), keepdims=True))[same].sum(0)
            seen = np.bincount((y[:-1] * len(languages) + y[1:])[same], minlength=len(languages) ** 2).reshape(pairs.shape)
            step = pairs - seen + 0.1 * model.moves
            move_speed += step ** 2
            model.moves -= 0.2 * step / np.sqrt(move_speed)
    return model


@dataclass
class Familiar:
    """Fourgrams that two or more labelled texts have, and for each language the share of them in a usual text."""

    seen: np.ndarray
    usual: np.ndarray

    @classmethod
    def build(cls, column: pa.Array, labels: list[str]) -> Familiar:
        """A text's own fourgrams count only if another one has them too, so the usual share is that of unseen texts."""
        count = np.zeros(1 << SEEN_BITS, np.int32)
        for t in texts(column):
            t, starts, ends = letter_words(t)
            rows = rows_of(t, starts)
            for a, b in zip(rows[:-1], rows[1:], strict=True):
                if a < b:
                    count[np.unique(edge_grams(t.data, starts[a:b], ends[a:b], SEEN_BITS)[1])] += 1
        found = cls(count > 1, np.ones(0))
        shares = np.concatenate([found.shares(*letter_words(t)) for t in texts(column)] or [np.zeros(0)])
        labels = np.array(labels, object)
        found.usual = np.array([np.median(shares[labels == lang]) for lang in sorted(set(labels))])
        return found

    def shares(self, t: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The share of each text's fourgrams that are known."""
        known = np.zeros(len(starts) + 1, np.int64)
        at = 0
        while at < len(starts):
            upto = max(int(np.searchsorted(ends, starts[at] + BLOCK, "right")), at + 1)
            _, four, first = edge_grams(t.data, starts[at:upto], ends[at:upto], SEEN_BITS)
            known[at + 1:upto + 1] = np.add.reduceat(self.seen[four], first, dtype=np.int64)
            at = upto
        rows = rows_of(t, starts)
        letters = np.r_[0, np.cumsum(ends - starts)]
        return np.diff(np.cumsum(known)[rows]) / np.maximum(np.diff(letters[rows]), 1)


def label_words(model: Chain, text: str) -> list[tuple[str, str, float]]:
    """Each word of a text with its language and probability."""
    t, starts, ends = letter_words(next(texts(pa.array([text]))))
    found = model.marginals(model.emissions(t.data, starts, ends), rows_of(t, starts))
    raw = text.encode()
    return [(raw[a:b].decode(), model.languages[p.argmax()], float(p.max())) for a, b, p in zip(starts, ends, found, strict=True)]


def judged(documents: DataFrame, keep: Column, sample: int = SAMPLE) -> DataFrame:
    """One row for each of ``documents`` (doc_id, text, lang): ``keep`` as ``row``, and lang_pred, score and familiar as ``predict`` gives them."""
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    labels = documents.select("doc_id", F.col("lang").alias("label")).where(~held_out(4, 2))
    known = labelled_sample(rows, evenly(labels, sample), sample)
    model = fit(known["text"].combine_chunks(), known["label"].to_pylist())
    grams = Familiar.build(known["text"].combine_chunks(), known["label"].to_pylist())

    def run(batches):
        for batch in batches:
            best, score, familiar = [], [], []
            for t in texts(batch.column(1), CHUNK):
                t, starts, ends = letter_words(t)
                at, n = rows_of(t, starts), len(model.languages)
                if not n or not len(starts):
                    mean = np.zeros((len(t), max(n, 1)))
                else:
                    found = model.marginals(model.emissions(t.data, starts, ends), at)
                    sums = np.concatenate([np.zeros((1, n)), np.cumsum(found, axis=0, dtype=float)])
                    mean = np.diff(sums[at], axis=0) / np.maximum(np.diff(at), 1)[:, None]
                best += [model.languages[k] if n and p else None for k, p in zip(mean.argmax(1), mean.max(1), strict=True)]
                score += mean.max(1).clip(0, 1).tolist()
                usual = grams.usual[mean.argmax(1)] if n else np.zeros(len(t))
                familiar += np.where(usual > 0, grams.shares(t, starts, ends) / np.where(usual > 0, usual, 1), 1).clip(0, 1).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(best, pa.string()),
                                              pa.array(score, pa.float64()), pa.array(familiar, pa.float64())],
                                             ["row", "has_letter", "lang_pred", "score", "familiar"])

    rows = documents.select(keep.alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = StructType([rows.schema["row"], *(StructField(c, t) for c, t in (
        ("has_letter", BooleanType()), ("lang_pred", StringType()), ("score", DoubleType()), ("familiar", DoubleType())))])
    found = rows.mapInArrow(run, schema)
    sure = F.col("has_letter") & F.col("lang_pred").isNotNull()
    return found.select("row", F.when(sure, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        *(F.when(sure, F.col(c)).otherwise(0.0).alias(c) for c in ("score", "familiar")))


def predict(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of every document, learning from ``documents`` (doc_id, text, lang).

    A quarter of the ids is held out from training; at most ``sample`` of the others with a lang are used, with their whole
    texts and as evenly from all languages as there are texts.
    Returns doc_id, held_out, lang_pred, score, the mean probability of that language over the words, and familiar, for each row.
    As some language is always the likeliest, ``familiar`` tells whether the text is in a learned one at all: the share of its
    fourgrams that labelled texts have, 1 being that of a usual text in the language.  A text
    that is null or has no letter gets ``und``, 0 and 0, and so does all if no row has a lang.  Ties go to the first language in order.
    Repeated rows stay, an empty table gives an empty result, and other columns are ignored.
    """
    found = judged(documents, F.col("doc_id").cast("long"), sample).withColumnRenamed("row", "doc_id")
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "familiar")


def in_known_languages(documents: DataFrame, least_score: float, least_familiar: float) -> DataFrame:
    """The rows of ``documents`` in a language that labelled ones teach, with all their columns and without a shuffle."""
    found = judged(documents, F.struct("*"))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= least_score) & (F.col("familiar") >= least_familiar)).select("row.*")


def document_languages(spark, tables: str) -> DataFrame:
    """Languages of all documents of a folder of tables."""
    return predict(spark.read.parquet(f"{tables}/documents.parquet")).drop("familiar")
