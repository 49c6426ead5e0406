"""Find benchmark items in training documents: BM25 retrieval with block-max pruning, then a check of the overlap.

The test items are the indexed collection, and every passage of every document is a query.  Impacts are divided by the item's
score against itself, so one threshold suits items of any length.  As in block-max WAND, a passage is scored only where an upper bound
reaches the threshold: first the sum of each term's greatest impact anywhere, then in each block of items.
Both bounds are computed for all passages of a chunk at once.  All items above the threshold are retrieved, and a
pair counts as a leak when the document holds enough of the question's and of the answer's word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.graph import durable
from crumbwise.llm.words import Texts, plain_words, runs, texts

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
PASS_ITEMS = 100_000  # items whose index tasks hold at once, some 100 MB; documents are read once for so many
RETRIEVE = 0.5  # of an item's score against itself
OVERLAP = 0.6  # of the runs of question and answer
RUN = 3
SCORES_AT_ONCE = 1 << 20


def _hashes(column: pa.Array) -> list[np.ndarray]:
    found = []
    for t in texts(column):
        hashes, _, _, rows = plain_words(t)
        found += [hashes[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
    return found


def _run_set(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """Length and hashes of the word runs to look for; a text of fewer than ``RUN`` words is one run."""
    n = min(RUN, len(hashes))
    return n, np.unique(runs(hashes, n)) if n else hashes


def _spans(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each begin up to its end."""
    n = ends - begins
    return np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())


@dataclass
class Statistics:
    """What BM25 knows of all items: how many there are, their mean length, and how many have each term."""

    items: int
    length: float
    terms: np.ndarray
    having: np.ndarray


@dataclass
class Index:
    """Inverted index of items.  A term's postings lie in blocks of items, each with its greatest impact."""

    ids: list
    terms: np.ndarray
    at: np.ndarray  # for each term, its first block entry
    block: np.ndarray
    most: np.ndarray
    begin: np.ndarray  # for each block entry, its first posting
    item: np.ndarray
    impact: np.ndarray
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    width: int  # words of a passage; half of it covers any item

    @classmethod
    def build(cls, ids: list, questions: pa.Array, answers: pa.Array, known: Statistics) -> Index | None:
        q, a = _hashes(questions), _hashes(answers)
        words = [np.concatenate(x) for x in zip(q, a, strict=True)]
        order = sorted((i for i, w in enumerate(words) if len(w)), key=lambda i: len(words[i]))  # alike in length, so block maxima are tight
        if not order:
            return None
        ids, q, a, words = ([x[i] for i in order] for x in (ids, q, a, words))
        size = np.array([len(w) for w in words])
        terms, place = np.unique(np.concatenate(words), return_inverse=True)
        pairs, tf = np.unique(place * len(ids) + np.repeat(np.arange(len(ids)), size), return_counts=True)
        term, item = pairs // len(ids), pairs % len(ids)
        having = known.having[np.searchsorted(known.terms, terms)]
        idf = np.log1p((known.items - having + 0.5) / (having + 0.5))
        impact = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[item] / known.length))
        impact /= np.bincount(item, impact)[item]
        block = item // BLOCK_ITEMS
        begin = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)])
        return cls(ids, terms, np.searchsorted(term[begin], np.arange(len(terms) + 1)), block[begin], np.maximum.reduceat(impact, begin),
                   np.r_[begin, len(item)], item, impact, [_run_set(x) for x in q], [_run_set(x) for x in a], 2 * max(int(size.max()), 16))

    def search(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item, score, first and last word) of the best passage of each row that retrieves the item."""
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[term] == hashes)
        term, half = term[known], self.width // 2
        count = np.maximum(-(-np.diff(rows) // half) - 1, 1)
        row = np.repeat(np.arange(len(count)), count)
        begin = rows[:-1][row] + half * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
        end = np.minimum(begin + self.width, rows[1:][row])
        low, high = np.searchsorted(known, begin), np.searchsorted(known, end)
        most = np.maximum.reduceat(self.most, self.at[:-1])
        bound = np.r_[0, np.cumsum(most[term])]
        maybe = np.flatnonzero(bound[high] - bound[low] >= RETRIEVE - 1e-6)
        best = {}
        for some in np.array_split(maybe, len(maybe) * max(len(self.ids), self.width) // SCORES_AT_ONCE + 1):
            for p, item, score in zip(*self._scores(term, low[some], high[some]), strict=True):
                key = row[some[p]], item
                if score > best.get(key, (0,))[0]:
                    best[key] = score, begin[some[p]], end[some[p]]
        for (r, i), (score, a, b) in best.items():
            yield r, i, float(score), max(a - half, rows[r]), min(b + half, rows[r + 1])

    def _scores(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and score of all items above the threshold, for passages that hold the terms from ``low`` to ``high``.

        Postings are read only in blocks whose greatest impacts reach the threshold.
        """
        passage = np.repeat(np.arange(len(low)), high - low)
        passage, query = np.divmod(np.unique(passage * len(self.terms) + term[_spans(low, high)]), len(self.terms))
        entries = _spans(self.at[query], self.at[query + 1])
        passage = np.repeat(passage, self.at[query + 1] - self.at[query])
        place = passage * (len(self.ids) // BLOCK_ITEMS + 1) + self.block[entries]
        stays = np.bincount(place, self.most[entries])[place] >= RETRIEVE - 1e-6
        entries, passage = entries[stays], passage[stays]
        postings = _spans(self.begin[entries], self.begin[entries + 1])
        place = np.repeat(passage, self.begin[entries + 1] - self.begin[entries]) * len(self.ids) + self.item[postings]
        scores = np.bincount(place, self.impact[postings])
        found = np.flatnonzero(scores >= RETRIEVE)
        return found // len(self.ids), found % len(self.ids), scores[found]

    def leaks(self, t: Texts) -> Iterator[tuple]:
        """(row, item_id, score, question's and answer's overlap) of each item that some passage and its neighbours hold."""
        hashes, _, _, rows = plain_words(t)
        for row, item, score, a, b in self.search(hashes, rows) if len(hashes) else ():
            question, answer = (_share(x[item], hashes[a:b]) for x in (self.questions, self.answers))
            if min(question, answer) >= OVERLAP:
                yield t.first + int(row), self.ids[item], score, question, answer


def _share(wanted: tuple[int, np.ndarray], words: np.ndarray) -> float:
    """How many of the wanted runs are among these words; 1 if none is wanted."""
    n, hashes = wanted
    return float(np.isin(hashes, runs(words, n)).mean()) if n else 1.0


def _terms(items: DataFrame) -> DataFrame:
    """(term, n): the distinct terms of each item, and its length in words beside the first of them."""
    def run(batches):
        for batch in batches:
            words = [np.concatenate(x) for x in zip(*(_hashes(batch.column(c)) for c in ("question", "answer")), strict=True)]
            distinct = [np.unique(w) for w in words]
            length = [np.r_[len(w), np.zeros(len(d) - 1, np.int64)] for w, d in zip(words, distinct, strict=True) if len(w)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *distinct]).view(np.int64)),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *length]))], ["term", "n"])

    return items.mapInArrow(run, "term long, n long")


def indexes(items: DataFrame, items_a_pass: int = PASS_ITEMS) -> Iterator[Index]:
    """Indexes of test items (item_id, question, answer), each over ``items_a_pass`` of them or so.

    Scores don't depend on how items are dealt to indexes: document frequencies, the number of items and their mean length
    are those of the whole collection.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("question", "answer")))
    having = durable(_terms(items).groupBy("term").agg(F.count("*").alias("having"), F.sum("n").alias("words"), F.count_if(F.col("n") > 0).alias("items")))
    whole = having.agg(F.sum("items").alias("items"), F.sum("words").alias("words")).first()
    parts = -(-(whole["items"] or 0) // items_a_pass)
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == k)
        terms = having.join(_terms(part).select("term").distinct(), "term").select("term", "having").toArrow()
        order = np.argsort(terms["term"].to_numpy().view(np.uint64))
        known = Statistics(whole["items"], whole["words"] / whole["items"], terms["term"].to_numpy().view(np.uint64)[order], terms["having"].to_numpy()[order])
        part = part.toArrow()
        index = Index.build(part["item_id"].to_pylist(), part["question"].combine_chunks(), part["answer"].combine_chunks(), known)
        if index is not None:
            yield index


NAMES = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
TYPES = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]


def leaks(documents: DataFrame, items: DataFrame, items_a_pass: int = PASS_ITEMS) -> DataFrame:
    """Documents (doc_id, text) that contain test items (item_id, question, answer).

    Returns a row for each pair: doc_id, item_id, score (BM25 as a share of the item's own), question_overlap and
    answer_overlap.  Case and punctuation don't count.  Null or wordless texts and items match nothing; an
    item without answer is judged by its question, and the other way round.  Repeated rows are each reported, empty tables give
    an empty result, and other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = documents.sparkSession.createDataFrame([], schema)

    def searcher(index):
        def run(batches):
            for batch in batches:
                pairs = [(batch.column(0)[row].as_py(), *rest) for t in texts(batch.column(1)) for row, *rest in index.leaks(t)]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c, x) for c, x in zip(zip(*pairs, strict=True), TYPES, strict=True)], NAMES)

        return run

    for index in indexes(items, items_a_pass):
        found = found.union(documents.mapInArrow(searcher(index), schema))
    return found


def without_leaks(documents: DataFrame, items: DataFrame, items_a_pass: int = PASS_ITEMS) -> DataFrame:
    """The rows of ``documents`` in which ``leaks`` finds no test item, with all their columns and without a shuffle."""
    def keeper(index):
        def run(batches):
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for t in texts(batch.column(0).field("text")) for row, *_ in index.leaks(t)]] = False
                yield batch.filter(pa.array(clean))

        return run

    rows = documents.select(F.struct("*").alias("row"))
    for index in indexes(items, items_a_pass):
        rows = rows.mapInArrow(keeper(index), rows.schema)
    return rows.select("row.*")


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Cut items (item_id, text) before their last sentence, which is taken as the answer; a single sentence is all question."""
    text = F.btrim(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(" \t\r\n"))
    answer = F.regexp_extract(text, r"(?s)^.*[.?!]\s+(.+)$", 1)
    return benchmark.select("item_id", F.substring(text, F.lit(1), F.length(text) - F.length(answer)).alias("question"), answer.alias("answer"))


def benchmark_leaks(spark, tables: str) -> DataFrame:
    """Benchmark items found in the documents of a folder of tables."""
    return leaks(spark.read.parquet(f"{tables}/documents.parquet"), questions_and_answers(spark.read.parquet(f"{tables}/benchmark.parquet")))
