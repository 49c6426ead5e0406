"""Histories, label maps, similar stores, explanations, calibration, model switches and cross-validation."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from small_tables import World

from crumbwise.operators import analytics, evaluation
from crumbwise.operators.navigation import store_navigation_map
from crumbwise.operators.neighbours import most_similar
from crumbwise.plans import queries as q
from crumbwise.plans.inputs import Inputs


@pytest.fixture(scope="module")
def world(spark):
    return World(spark)


def test_history_equals_a_walk_through_each_stores_months(spark):
    rng = random.Random(2)
    months = [datetime.date(2025 + m // 12, m % 12 + 1, 1) for m in range(10, 19)]
    rows = []
    for _ in range(900):
        month = rng.choice(months)
        last = (month + datetime.timedelta(days=32)).replace(day=1)
        time = rng.choice([f"{month} 00:00:00", f"{last - datetime.timedelta(days=1)} 23:59:59"]) if rng.random() < 0.98 else None
        store, category = rng.randrange(25), rng.randrange(3)
        rows.append((store, f"n{rng.randrange(2)}", rng.choice([0, 1, 5]), 0.1 * rng.randrange(2), category, f"c{category}", rng.choice([0.3, 0.5, 0.8]), time))
    by_month, active = defaultdict(lambda: [0, 0.0]), defaultdict(set)
    for store, _, n, coverage, category, _, p, time in rows:
        if n * coverage > 0 and time:
            month = datetime.date.fromisoformat(time[:10]).replace(day=1)
            active[store].add(month)
            sums = by_month[store, category, month]
            sums[0], sums[1] = sums[0] + n, sums[1] + n * p
    expected = set()
    for store, seen in active.items():
        seen = sorted(seen)
        for category in range(3):
            run = []
            for month in [*seen, None]:
                n, s = by_month.get((store, category, month), (1, 0.0))
                if s / n > 0.5:
                    run.append(month)
                elif run:
                    expected.add((store, category, f"c{category}", run[0], run[-1], len(run), run[-1] == seen[-1]))
                    run = []
    zone = spark.conf.get("spark.sql.session.timeZone")
    table = spark.createDataFrame(rows, "storeId long, storeName string, noItems long, coverage double, categoryId long, category string, probability double, t string")
    table = table.selectExpr("*", "timestamp(t || ' UTC') AS crawledAt")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        found = [tuple(r) for r in analytics.store_category_history(table).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == len(expected) and set(found) == expected


def test_labels_of_a_navigation_path(spark, world):
    inputs = Inputs(spark, world.folder)
    paths = [(1, "Home > Books / Kids > > 1/2 in", 2), (1, "HOME » Kitchen | home ::Show", 3), (1, " Home\t/\nBooks ", 4), (1, "Home/Books", 5), (2, "> |", 6)]
    rows = spark.createDataFrame([(s, "n", t, n) for s, t, n in paths], "storeId long, storeName string, breadCrumbs string, noItems long")
    found = {(r.storeId, r.label): r for r in analytics.store_label_categories(inputs.scored(rows), inputs.model()).collect()}
    labels = {0: ["home", "books", "kids", "1/2 in"], 1: ["home", "kitchen", "show"], 2: ["home", "books"], 3: ["home/books"]}
    carried = defaultdict(list)
    for i, names in labels.items():
        for name in names:
            carried[1, name].append(paths[i])
    assert found.keys() == carried.keys()
    for key, own in carried.items():
        items = sum(n for _, _, n in own)
        means = [sum(n * world.of(t)["probabilities"][k] for _, t, n in own) / items for k in range(world.model.k)]
        best = max(range(world.model.k), key=lambda k: (means[k], -k))
        r = found[key]
        assert (r.rows, r.items, r.categoryId) == (len(own), items, world.model.ids[best])
        assert math.isclose(r.probability, means[best])


def test_navigation_rules_equal_a_search_from_the_root(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(700):
        path = [rng.choice(["Home", "home "]), *rng.choices("abc", k=rng.randint(0, 3))]
        category = 1 if path[1:2] == ["a"] and rng.random() < 0.97 else rng.randrange(4)
        rows.append((rng.randrange(4), rng.choice([" > ", " / ", "|", "::"]).join(path), rng.choice([0, 1, 3, 20]), 0.1, category, f"c{category}"))
    rows += [(9, "home > " * 800 + "x", 2, 0.1, 1, "c1"), (9, "home", 2, 0.1, 2, "c2"), (9, "home > home", 1, 0.1, 3, "c3")]
    below = defaultdict(Counter)
    kept = []
    for store, text, n, _, category, _ in rows:
        if n:
            path = tuple(x.strip().lower() for x in text.replace("::", ">").replace("|", ">").replace(" / ", ">").split(">"))
            kept.append((store, path, n, category))
            for depth in range(1, len(path) + 1):
                below[store, path[:depth]][category] += n
    stood = defaultdict(list)
    for store, path, n, category in kept:
        settled = [d for d in range(1, len(path) + 1) for c in [below[store, path[:d]]] if 10 * max(c.values()) >= 9 * sum(c.values())]
        stood[store, path[:settled[0]] if settled else path, not settled].append((n, category))
    table = spark.createDataFrame(rows, "storeId long, breadCrumbs string, noItems long, coverage double, categoryId long, category string")
    found = {(r.storeId, tuple(r.path), r.exact): r for r in store_navigation_map(table).collect()}
    assert found.keys() == stood.keys() and len({exact for _, _, exact in found}) == 2
    for key, own in stood.items():
        items = Counter()
        for n, category in own:
            items[category] += n
        r = found[key]
        assert (r.rows, r["items"]) == (len(own), sum(items.values()))
        assert items[r.categoryId] == max(items.values()) and r.share == pytest.approx(max(items.values()) / r["items"])


def _store_report(world, model):
    sums = defaultdict(lambda: [0, 0.0])
    for store, name, text, n, _ in world.accepted:
        p = world.of(text, model)
        if n * p["coverage"] > 0:
            s = sums[store, name, p["categoryId"]]
            s[0], s[1] = s[0] + n, s[1] + n * p["probability"]
    return {k: s / n for k, (n, s) in sums.items() if s / n > 0.5}


def test_switching_models_back_swaps_the_report(spark, world):
    old, new = _store_report(world, world.older), _store_report(world, world.model)
    expected = {k: ("kept" if k in old and k in new else "lost" if k in old else "gained", old.get(k), new.get(k)) for k in old | new}
    found = {(r.storeId, r.storeName, r.categoryId): r[3:] for r in q.model_switch_report(spark, world.folder).collect()}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()} and len({v[0] for v in found.values()}) > 1
    for k, (_, before, after) in expected.items():
        assert found[k][1:] == (pytest.approx(before), pytest.approx(after))
    swapped = {"gained": "lost", "lost": "gained", "kept": "kept"}
    back = {(r.storeId, r.storeName, r.categoryId): r[3:] for r in q.model_switch_report(spark, world.folder, old_id=2, new_id=1).collect()}
    assert back == {k: (swapped[c], after, before) for k, (c, before, after) in found.items()}


def test_switch_report_equals_both_store_reports(spark):
    folder = data_dir("odd")
    inputs = Inputs(spark, folder)
    sides = [{(r.storeId, r.storeName, r.categoryId): r.probability for r in rows.collect()} for rows in (
        q.reports.store_predictions(inputs.scored(model_id=inputs.previous_model_id)), q.store_predictions(spark, folder))]
    found = {(r.storeId, r.storeName, r.categoryId): (r.old_probability, r.new_probability) for r in q.model_switch_report(spark, folder).collect()}
    assert found == {k: (pytest.approx(sides[0].get(k)), pytest.approx(sides[1].get(k))) for k in sides[0] | sides[1]}
    assert any(name is None for _, name, _ in found)


def test_isotonic_curve_is_the_best_one():
    rng = random.Random(8)
    for _ in range(200):
        rows = [rng.randint(1, 6) for _ in range(rng.randint(1, 9))]
        hits = [rng.randint(0, n) for n in rows]
        # The best curve at a point is the largest least mean of the stretches around it.
        means = [max(min(sum(hits[a:b]) / sum(rows[a:b]) for b in range(i + 1, len(rows) + 1)) for a in range(i + 1)) for i in range(len(rows))]
        assert evaluation.isotonic(rows, hits) == pytest.approx(means)


def test_calibration_keeps_the_number_of_correct_rows(spark):
    folder = data_dir("sf0.001")
    curve = sorted(q.calibrate_confidence(spark, folder).collect())
    inputs = Inputs(spark, folder)
    scored = evaluation.score_column(inputs.evaluation_rows().withColumnRenamed("categoryId", "label"), "breadCrumbs", inputs.model(), inputs.lexicon)
    counts = defaultdict(lambda: [0, 0])
    for r in scored.where("coverage > 0").collect():
        if r.label in inputs.model().category_ids:
            point = counts[round(r.probability, 4)]
            point[0], point[1] = point[0] + 1, point[1] + (r.label == r.categoryId)
    assert {float(r.confidence): [r.rows, r.correct] for r in curve} == counts
    values = [r.calibrated for r in curve]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert sum(r.rows * r.calibrated for r in curve) == pytest.approx(sum(r.correct for r in curve))


def _cosines(vectors, top):
    expected = []
    for a, v in vectors:
        near = []
        for b, w in vectors:
            if a != b and any(v) and any(w):
                near.append((-round(sum(x * y for x, y in zip(v, w)) / math.sqrt(sum(x * x for x in v) * sum(x * x for x in w)), 9), b))
        expected += [(a, rank + 1, b, -s) for rank, (s, b) in enumerate(sorted(near)[:top])]
    return sorted(expected)


@pytest.mark.parametrize("block", [7, 2000])
def test_neighbours_equal_a_comparison_of_all_pairs(spark, block):
    rng = random.Random(block)
    vectors = [(i, [float(rng.choice([0, 0, 0, 1, 2])) for _ in range(4)]) for i in range(150)]
    vectors += [(200 + i, [0.1 * rng.randint(1, 9), 5.0, 0.0, 0.3]) for i in range(60)] + [(300 + i, [3.0, 1.0, 1.0, 7.0]) for i in range(40)]
    rng.shuffle(vectors)
    table = spark.createDataFrame(vectors, "id long, v array<double>")
    found = sorted((r.id, r.rank, r.other, round(r.similarity, 9)) for r in most_similar(table, block=block).collect())
    assert found == _cosines(vectors, 5)


def test_few_and_no_neighbours(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 0.0]), (4, None)], "id long, v array<double>")
    assert sorted((r.id, r.rank, r.other) for r in most_similar(table).collect()) == [(1, 1, 2), (2, 1, 1)]
    assert most_similar(table.limit(0)).count() == 0


def test_similar_stores_of_the_given_tables(spark):
    folder = data_dir("sf0.001")
    mixes = [(r.storeId, list(r)[3:]) for r in q.store_probabilities(spark, folder).collect()]
    found = sorted((r.storeId, r.rank, r.other_storeId, round(r.similarity, 9)) for r in q.store_similar_stores(spark, folder).collect())
    expected = _cosines(mixes, 5)
    assert [(a, rank, s) for a, rank, _, s in found] == [(a, rank, s) for a, rank, _, s in expected]
