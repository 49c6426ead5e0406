"""Scoring against the brute-force statement on real and made-up texts."""

import random

import duckdb
import pytest
from brute import Model, parse_lexicon
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crumbwise.operators import features as feat
from crumbwise.operators.scoring import score_texts
from crumbwise.plans import queries as q
from crumbwise.sources.lexicon import load_lexicon
from crumbwise.sources.model import load_model


@pytest.fixture(scope="module")
def small(spark):
    d = data_dir("sf0.001")
    con = duckdb.connect()
    body = con.execute(f"select body from '{d}/model_docs.parquet' where model_id = 7").fetchall()[0][0]
    lines = con.execute(f"select file_name, line from '{d}/lexicon_lines.parquet'").fetchall()
    model = load_model(spark.read.parquet(f"{d}/model_docs.parquet"), 7)
    lexicon = load_lexicon(spark.read.parquet(f"{d}/lexicon_lines.parquet"))
    return d, Model(body), parse_lexicon(lines), model, lexicon


def test_scores_match_brute_force_for_every_text(spark, small):
    d, bm, blex, model, lexicon = small
    texts = feat.distinct_texts(spark.read.parquet(f"{d}/crumbs.parquet"))
    for r in score_texts(texts, model, lexicon).collect():
        exp = bm.predict(r.text, blex)
        assert r.class_idx == exp["class_idx"], r.text
        assert r.coverage == pytest.approx(exp["coverage"])
        assert r.scores == pytest.approx(exp["scores"], rel=1e-9, abs=1e-9)
        assert r.probabilities == pytest.approx(exp["probabilities"], rel=1e-9, abs=1e-12)


def test_r1_matches_brute_force(spark, small):
    d, bm, blex, _, _ = small
    got = sorted((r.storeId, r.breadCrumb, r.categoryId, r.noItems, round(r.probability, 9), round(r.sparsity, 9))
                 for r in q.breadcrumb_predictions(spark, d).collect())
    crumbs = duckdb.connect().execute(
        f"select storeId, breadCrumbs, noItems from '{d}/crumbs.parquet'").fetchall()
    exp = []
    for sid, text, n in crumbs:
        if sid is None or text is None or text == "" or n is None:
            continue
        p = bm.predict(text, blex)
        if n * p["coverage"] > 0:
            exp.append((sid, text, p["categoryId"], n, round(n * p["probability"], 9), round(n * p["coverage"], 9)))
    assert got == sorted(exp)


def _term_counts(spark, model, lexicon, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = feat.vocabulary_terms(feat.distinct_texts(df, "text"), model, lexicon).collect()
    out = {}
    for r in rows:
        out.setdefault(r.text, {})[r.term] = r.n
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    ["home", "kitchens", "books", "book", "art", "arts", "show", "case", "garden", "tv", "zzz", "poetry",
     "dishes", "mugs", "toys", "games"]), min_size=0, max_size=40), min_size=1, max_size=4))
def test_counted_pairs_equal_listed_pairs(spark, small, word_lists):
    _, bm, blex, model, lexicon = small
    texts = [" > ".join(words) for words in word_lists]
    got = _term_counts(spark, model, lexicon, texts)
    for t in texts:
        assert got.get(t, {}) == dict(bm.term_counts(t, blex)), t


def test_long_text_counts_whole_text(spark, small):
    _, bm, blex, model, lexicon = small
    rnd = random.Random(7)
    vocab_words = ["home", "kitchen", "book", "poetry", "tv", "drone", "mug", "dish", "toy", "game",
                   "lamp", "pet", "bed", "candle", "tea"]
    text = " ".join(rnd.choice(vocab_words) for _ in range(3000))  # made-up long text
    got = _term_counts(spark, model, lexicon, [text])[text]
    assert got == dict(bm.term_counts(text, blex))
    assert max(got.values()) > 10_000


def test_order_and_separators_do_not_matter(spark, small):
    _, _, _, model, lexicon = small
    df = spark.createDataFrame([("Home > Kitchen > Mugs",), ("mugs | KITCHEN :: home",), ("  home\tkitchen»mugs ",)],
                               "text string")
    rows = score_texts(feat.distinct_texts(df, "text"), model, lexicon).select("scores", "class_idx").collect()
    assert len({(tuple(round(x, 12) for x in r.scores), r.class_idx) for r in rows}) == 1


def test_categorize_keeps_null_and_empty(spark):
    d = data_dir("sf0.001")
    rows = q.categorize(spark, d).collect()
    by_text = {r.breadCrumbs: r for r in rows}
    assert None in by_text
    assert by_text[None].coverage == 0.0 and by_text[None].categoryId is not None
    total = spark.read.parquet(f"{d}/crumbs.parquet").select("breadCrumbs").distinct().count()
    assert len(rows) == total


def test_probabilities_sum_to_one(spark):
    d = data_dir("sf0.001")
    sums = q.predict_proba(spark, d).select(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums.collect())


def test_cooccurrence_pairs_match_listed_pairs(spark, small):
    from collections import Counter

    from brute import pair_terms, stems

    d, _, blex, _, _ = small
    texts = duckdb.connect().execute(
        f"select breadCrumbs from '{d}/crumbs.parquet' where breadCrumbs is not null").fetchall()
    occ, rows, cache = Counter(), Counter(), {}
    for (text,) in texts:
        if text not in cache:
            cache[text] = Counter(pair_terms(stems(text, blex)))
        for pair, n in cache[text].items():
            occ[pair] += n
            rows[pair] += 1
    got = {r.pair: (r.occurrences, r.rows) for r in q.cooccurrence_pairs(spark, d).collect()}
    assert got == {p: (occ[p], rows[p]) for p in occ}
