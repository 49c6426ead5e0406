"""Results of the analytics, vocabulary and evaluation queries over small tables, against plain Python."""

from collections import Counter, defaultdict

import pytest
from brute import stems, stems_of_token, tokenize
from small_tables import LABELS, MONTHS, ROWS, World

from crumbwise.plans import queries as q

@pytest.fixture(scope="module")
def world(spark):
    return World(spark)


@pytest.fixture
def rows(spark, world):
    return lambda query: query(spark, world.folder).collect()


def test_item_weights_and_row_categories(world, rows):
    got = sorted((r.storeId, r.breadCrumbs, r.noItems, *(round(p, 9) for p in r.weighted_probs)) for r in rows(q.weight_by_items))
    assert got == sorted((s, t, n, *(round(n * p, 9) for p in world.of(t)["probabilities"])) for s, _, t, n, _ in world.accepted)
    got = Counter((r.storeId, r.breadCrumbs, r.noItems, r.categoryId, round(r.coverage, 9)) for r in rows(q.crumb_row_categories))
    assert got == Counter((s, t, n, world.of(t)["categoryId"], round(world.of(t)["coverage"], 9)) for s, _, t, n in ROWS)


def test_predictions_without_lexicon(world, rows):
    got = sorted((r.storeId, r.breadCrumb, r.noItems, r.categoryId) for r in rows(q.breadcrumb_predictions_no_lexicon))
    found = [(s, t, n, world.model.predict(t, None)) for s, _, t, n, _ in world.accepted]
    assert got == sorted((s, t, n, p["categoryId"]) for s, t, n, p in found if n * p["coverage"] > 0)


def test_dropped_rows_are_accounted_for(world, rows):
    dropped = defaultdict(lambda: [0, 0])
    for r in world.accepted:
        if r not in world.kept:
            entry = dropped[r[2], "no_items" if world.of(r[2])["coverage"] else "no_terms"]
            entry[0] += 1
            entry[1] += r[3]
    assert {(r.breadCrumbs, r.reason): [r.rows, r["items"]] for r in rows(q.unmatched_breadcrumbs)} == dropped
    got = {r.storeId: (r.rows, r.rejected, r.uncovered, r.kept, r.kept_items) for r in rows(q.store_coverage_summary)}
    for store in {r[0] for r in ROWS if r[0] is not None}:
        n = sum(r[0] == store for r in ROWS)
        fine, kept = (sum(r[0] == store for r in some) for some in (world.accepted, world.kept))
        assert got.pop(store) == (n, n - fine, fine - kept, kept, sum(r[3] for r in world.kept if r[0] == store))
    assert not got


def test_drift_between_months(world, rows):
    early, late = (world.mix([r for r in world.kept if r[4] == m]) for m in MONTHS)
    want = {s: (early[s][0], late[s][0], round(sum(abs(b / late[s][0] - a / early[s][0]) for a, b in zip(early[s][1], late[s][1], strict=True)), 9))
            for s in early.keys() & late.keys()}
    assert want and {r.storeId: (r.items_early, r.items_late, round(r["shift"], 9)) for r in rows(q.store_mix_drift)} == want


def test_confident_stores_and_thresholds(world, rows):
    groups = defaultdict(list)
    for s, name, t, n, _ in world.kept:
        groups[s, name, world.of(t)["categoryId"]].append((n, n * world.of(t)["probability"]))
    mean = {k: sum(p for _, p in v) / sum(n for n, _ in v) for k, v in groups.items()}
    sure = {(c, s) for (s, _, c), p in mean.items() if p > 0.5}
    assert {r.categoryId: r.stores for r in rows(q.category_store_counts)} == Counter(c for c, _ in sure)
    for r in rows(q.threshold_sweep):
        over = [k for k, p in mean.items() if p > r.threshold]
        assert (r.groups, r.stores) == (len(over), len({s for s, _, _ in over}))


def test_words_that_lexicon_or_vocabulary_lack(world, rows):
    lost, lost_rows = Counter(), Counter()
    for _, _, t, _ in ROWS:
        found = [w for w in tokenize(t) or [] if not stems_of_token(w, *world.lexicon)]
        lost.update(found)
        lost_rows.update(set(found))
    assert lost and {r.token: (r.occurrences, r.rows) for r in rows(q.unstemmed_tokens)} == {w: (n, lost_rows[w]) for w, n in lost.items()}
    oov = defaultdict(lambda: [0, 0, 0])
    for _, _, t, n, _ in world.accepted:
        for w, c in Counter(x for x in stems(t, world.lexicon) if x not in world.model.vocab).items():
            oov[w] = [a + b for a, b in zip(oov[w], (c, 1, n), strict=True)]
    assert oov and {r.stem: [r.occurrences, r.rows, r["items"]] for r in rows(q.oov_token_frequency)} == oov
    assert {r.stem: r.rows_estimate for r in rows(q.approx_top_oov_tokens)} == {w: n for w, (_, n, _) in oov.items()}


def test_vocabulary_usage(world, rows):
    used = {t: [0, 0, 0] for t in world.model.vocab}
    for _, _, t, n, _ in world.accepted:
        for term, c in world.model.term_counts(t, world.lexicon).items():
            used[term] = [a + b for a, b in zip(used[term], (1, c, n), strict=True)]
    assert {r.term: [r.rows, r.occurrences, r["items"]] for r in rows(q.model_vocabulary_usage)} == used


def test_item_quantiles(world, rows):
    items = defaultdict(list)
    for _, _, t, n, _ in world.kept:
        items[world.of(t)["categoryId"]].append(n)
    got = {r.categoryId: (r.rows, r.q50, r.q99) for r in rows(q.approx_item_quantiles_by_category)}
    assert got == {c: (len(n), sorted(n)[(len(n) - 1) // 2], max(n)) for c, n in items.items()}


def test_evaluation_on_labels(world, rows):
    usable = [(label, world.of(t)["categoryId"], source) for _, t, label, source in LABELS if t and label is not None]
    got = {(r.label_categoryId, r.predicted_categoryId): r.rows for r in rows(q.model_confusion_matrix)}
    assert got == Counter((a, b) for a, b, _ in usable)
    known = [r for r in usable if r[0] in world.model.ids]
    for r in rows(q.per_class_precision_recall):
        counts = (sum(a == r.categoryId for a, _, _ in known), sum(b == r.categoryId for _, b, _ in known),
                  sum(a == b == r.categoryId for a, b, _ in known))
        assert (r.support, r.predicted, r.correct) == counts
    got = {r.source: (r.rows, r.agreeing) for r in rows(q.label_source_accuracy)}
    assert got == {s: (sum(x == s for _, _, x in known), sum(x == s and a == b for a, b, x in known)) for s in ("curator", "rule")}


def test_agreement_of_two_models(world, rows):
    texts = {t for _, _, t, _ in ROWS if t and world.of(t)["coverage"] > 0}
    pairs = [(world.of(t)["categoryId"], world.of(t, world.older)["categoryId"]) for t in texts]
    got = {r.categoryId: (r.texts, r.agreeing) for r in rows(q.model_version_agreement)}
    assert got == {c: (sum(a == c for a, _ in pairs), sum(a == b == c for a, b in pairs)) for c, _ in pairs}
