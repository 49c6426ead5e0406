"""The three reports on a nine-row input with a hand-computed model."""

import json

import pytest
from fixtures import golden

from crumbwise.operators import reports
from crumbwise.operators.scoring import score_column
from crumbwise.sources.crumbs import split_valid


@pytest.fixture(scope="module")
def setup(spark):
    return golden(spark)


def scored(setup, oov):
    _, model, lexicon, rows = setup
    return score_column(split_valid(rows).accepted, "breadCrumbs", model, lexicon, oov)


def r1_map(df):
    return {(r.storeId, r.breadCrumb): (r.categoryId, round(r.probability, 6), round(r.sparsity, 6))
            for r in df.collect()}


def test_r1_drop(setup):
    got = r1_map(reports.breadcrumb_predictions(scored(setup, "drop")))
    assert got == {
        (1, "Home > Kitchen"): (10164, 7.619493, 3.0),
        (1, "Kitchens"): (10164, 3.652485, 0.5),
        (1, "Books > Arts"): (20001, 0.681997, 0.3),
        (2, "Books > Books"): (20001, 2.803068, 0.8),
        (2, "show-case"): (30001, 2.679888, 1.8),
    }


def test_r1_prior_adds_unmatched_rows(setup):
    got = r1_map(reports.breadcrumb_predictions(scored(setup, "prior")))
    assert got[(2, "Garden")] == (10164, 3.299491, 0.7)
    assert got[(3, "zzz")] == (10164, 4.242202, 0.9)
    assert (2, "Home") not in got and (2, "") not in got
    assert len(got) == 7


@pytest.mark.parametrize("oov,expected", [
    ("drop", {1: (16, 0.717167, 0.183545, 0.099288), 2: (10, 0.280759, 0.414493, 0.304748)}),
    ("prior", {1: (16, 0.717167, 0.183545, 0.099288), 2: (17, 0.359240, 0.375471, 0.265289),
               3: (9, 0.471356, 0.319725, 0.208919)}),
])
def test_r2(setup, oov, expected):
    _, model, _, _ = setup
    r2 = reports.store_probabilities(scored(setup, oov), model)
    assert r2.columns == ["storeId", "storeName", "noItems", "p_10164", "p_20001", "p_30001"]
    got = {r.storeId: (r.noItems, round(r.p_10164, 6), round(r.p_20001, 6), round(r.p_30001, 6))
           for r in r2.collect()}
    assert got == expected


@pytest.mark.parametrize("oov", ["drop", "prior"])
def test_r3(setup, oov):
    rows = reports.store_predictions(scored(setup, oov)).collect()
    got = [(r.storeId, r.categoryId, round(r.probability, 6), round(r.sparsity, 6)) for r in rows]
    assert got == [(1, 10164, 0.751465, 0.233333), (1, 20001, 0.681997, 0.3), (2, 20001, 0.700767, 0.2)]


def test_threshold_is_strict_and_groups_below_it_drop(setup):
    groups = reports.store_prediction_groups(scored(setup, "drop")).collect()
    below = [g for g in groups if (g.storeId, g.categoryId) == (2, 30001)]
    assert round(below[0].probability, 6) == 0.446648
    exact = [g.probability for g in groups if (g.storeId, g.categoryId) == (1, 20001)][0]
    r3 = reports.store_predictions(scored(setup, "drop"), threshold=exact).collect()
    assert [(r.storeId, r.categoryId) for r in r3] == [(1, 10164), (2, 20001)]


def test_splitting_items_and_repartitioning_leave_reports_unchanged(setup, spark):
    _, model, lexicon, rows = setup
    split = rows.where("breadCrumbs != 'Home > Kitchen'").unionByName(spark.createDataFrame(
        [(1, "A", "Home > Kitchen", 4), (1, "A", "Home > Kitchen", 6)],
        "storeId bigint, storeName string, breadCrumbs string, noItems bigint"))

    def reports_of(df):
        sc = score_column(split_valid(df).accepted, "breadCrumbs", model, lexicon)
        r2 = sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                    for r in reports.store_probabilities(sc, model).collect())
        r3 = [tuple(round(x, 9) if isinstance(x, float) else x for x in r)
              for r in reports.store_predictions(sc).collect()]
        return r2, r3

    base = reports_of(rows)
    assert reports_of(split) == base
    assert reports_of(rows.repartition(7)) == base
    assert reports_of(rows.coalesce(1)) == base
