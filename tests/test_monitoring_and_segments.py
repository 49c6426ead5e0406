"""Live model monitoring, label audits, term impact and store segments."""

import copy
import datetime
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from brute import Model
from conftest import data_dir
from fixtures import GOLDEN_MODEL
from small_tables import World

from crumbwise.operators import evaluation
from crumbwise.operators.impact import vocabulary_term_impact
from crumbwise.operators.segments import segment
from crumbwise.plans.inputs import Inputs


@pytest.fixture(scope="module")
def world(spark):
    return World(spark)


def test_each_month_is_reported_for_the_models_live_in_it(spark, world):
    inputs = Inputs(spark, world.folder)
    old, new = inputs.model(1), inputs.model(2)
    day = datetime.datetime
    published = [(day(2026, 3, 10, 12), new), (day(2026, 2, 1), old), (day(2026, 2, 1), new)]  # of equal times, the larger id
    rng = random.Random(3)
    texts = ["Home > Kitchen", "Books > Arts", "show-case", "zzz", "Books > Books"]
    crawl = [(rng.choice(texts), rng.randint(1, 9), day(2026, rng.randint(1, 4), rng.randint(1, 28), 23, 59)) for _ in range(150)]
    labels = [(rng.choice(texts), rng.choice([10164, 20001, 99]), day(2026, rng.randint(1, 4), rng.randint(1, 28))) for _ in range(80)]
    crawl += [("Home", 2, day(2026, 3, 10, 12)), ("Home", 3, day(2026, 3, 10, 11, 59))]

    def live(at):
        found = [(t, m.model_id) for t, m in published if t <= at]
        return max(found)[1] if found else None

    expected = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0, 0])
    for text, n, at in crawl:
        e, p = expected[at.date().replace(day=1), live(at)], world.of(text, world.older if live(at) == 1 else world.model)
        e[0], e[2] = e[0] + 1, e[2] + n
        if p["coverage"] > 0:
            e[3], e[4] = e[3] + n, e[4] + n * p["probability"]
    for text, label, at in labels:
        e, p = expected[at.date().replace(day=1), live(at)], world.of(text, world.older if live(at) == 1 else world.model)
        e[1], e[5], e[6] = e[1] + 1, e[5] + (label != 99), e[6] + (label == p["categoryId"])
    found = evaluation.live_model_report(
        spark.createDataFrame(crawl, "breadCrumbs string, noItems long, crawledAt timestamp"),
        spark.createDataFrame(labels, "breadCrumbs string, categoryId long, labeledAt timestamp"), published, inputs.lexicon).collect()
    assert len(found) == len(expected) and {r.model_id for r in found} == {None, 2}
    for r in found:
        rows, own, items, matched, weight, known, correct = expected[r.month, r.model_id]
        assert (r.crawl_rows, r.label_rows, r["items"]) == (rows, own, items)
        if r.model_id is None:
            assert list(r)[5:] == [None] * 5
        else:
            assert (r.matched_items, r.known_labels, r.correct) == (matched, known, correct)
            assert r.confidence == pytest.approx(weight / matched) and r.accuracy == pytest.approx(correct / known)


def test_without_any_model_only_rows_are_counted(spark, world):
    crawl = spark.createDataFrame([("Home", 2, datetime.datetime(2026, 3, 1))], "breadCrumbs string, noItems long, crawledAt timestamp")
    labels = spark.createDataFrame([], "breadCrumbs string, categoryId long, labeledAt timestamp")
    assert [tuple(r)[1:5] for r in evaluation.live_model_report(crawl, labels, [], None).collect()] == [(None, 1, 0, 2)]


def test_impact_counts_terms_once(spark, world):
    """What judges the terms reads counted terms; it doesn't split texts into words again."""
    inputs = Inputs(spark, world.folder)
    plan = vocabulary_term_impact(inputs.accepted(), inputs.model(), inputs.lexicon)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan


def test_impact_equals_scoring_with_a_smaller_vocabulary(spark, world):
    inputs = Inputs(spark, world.folder)
    found = {r.term: r for r in vocabulary_term_impact(inputs.accepted(), inputs.model(), inputs.lexicon).collect()}
    assert found.keys() == GOLDEN_MODEL["vocabulary"].keys()
    for term, feature in GOLDEN_MODEL["vocabulary"].items():
        smaller = copy.deepcopy(GOLDEN_MODEL)
        del smaller["vocabulary"][term]
        for block in smaller["coefficients"].values():
            block["class_coefficients"].pop(str(feature), None)
        smaller = Model(json.dumps(smaller))
        expected = Counter()
        for _, _, text, n, _ in world.kept:
            if term in world.model.term_counts(text, world.lexicon):
                after = world.of(text, smaller)
                kind = "lost" if not after["coverage"] else "changed" if after["categoryId"] != world.of(text)["categoryId"] else "same"
                expected["rows"] += 1
                expected[f"{kind}_rows"] += 1
                expected[f"{kind}_items"] += n
        r = found[term]
        assert r.feature_idx == feature
        assert [r[c] for c in ("rows", "lost_rows", "lost_items", "changed_rows", "changed_items")] == [
            expected[c] for c in ("rows", "lost_rows", "lost_items", "changed_rows", "changed_items")], term


def test_segments_are_found_and_numbered_by_size(spark):
    rng = random.Random(4)
    centres = [[10.0 * (i == k) for i in range(6)] for k in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in centres[k]]) for i, k in enumerate(sum(([k] * (10 + 7 * k) for k in range(6)), []))]
    members, segments = segment(spark.createDataFrame(rows, "id long, v array<double>"), 6)
    members = {r.id: r for r in members.collect()}
    assert [(r.segment, r.members) for r in sorted(segments.collect())] == [(k + 1, 45 - 7 * k) for k in range(6)]
    for i, v in rows:
        own = [w for j, w in rows if members[j].segment == members[i].segment]
        mean = [sum(x) / len(own) for x in zip(*own, strict=True)]
        assert math.isclose(members[i].distance, math.dist(v, mean), abs_tol=1e-9) and members[i].distance < 1


def test_few_distinct_vectors_are_a_segment_each(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])], "id long, v array<double>")
    assert sorted(tuple(r) for r in segment(table, 20)[0].collect()) == [(1, 1, 0.0), (2, 2, 0.0), (3, 1, 0.0)]
    assert segment(table.limit(0), 20)[0].count() == 0


def test_wrong_labels_are_found_and_corrected(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    model, ids = inputs.model(), list(inputs.model().category_ids)
    rows = inputs.evaluation_rows().collect()
    rng = random.Random(5)
    wrong, table = {}, []
    for r in rows:
        category = r.categoryId
        if category in ids and rng.random() < 0.05:  # made-up mistakes
            wrong[r.label_id] = category
            category = rng.choice([c for c in ids if c != category])
        table.append((r.label_id, r.breadCrumbs, category, r.source))
    labels = spark.createDataFrame(table, "label_id long, breadCrumbs string, categoryId long, source string")
    found = {r.label_id: r for r in evaluation.doubtful_labels(labels, model, inputs.lexicon).collect()}
    assert all(r.suggested_categoryId != r.categoryId for r in found.values())
    assert sum(i in found for i in wrong) >= 0.95 * len(wrong)
    assert sum(i in found and found[i].suggested_categoryId == c for i, c in wrong.items()) >= 0.8 * len(wrong)
    accuracy = evaluation.accuracy(labels, model, inputs.lexicon).first()
    assert len(found) < accuracy.rows - accuracy.correct
