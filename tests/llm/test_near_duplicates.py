"""Groups of near-duplicates against all pairs compared by brute force."""

import random
import re

from crumbwise.llm.near_duplicates import near_duplicates, one_of_each

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute(rows, n, percent):
    sets = {i: shingles(t, n) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_up_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 12, 60, 200]))
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((rng.choice([" ", "\n", "  "])).join(w.upper() if rng.random() < 0.1 else w for w in copy))
    rng.shuffle(rows)
    odd = [None, "", " \n\t", "one", "One", "one two", "two one", "é x y", "É x y", "long " * 30000]
    return [(i, t, "x") for i, t in enumerate(rows + odd)]


def test_groups_equal_brute_force(spark):
    for words, percent in ((3, 85), (5, 80)):
        rows = made_up_texts(words)
        got = near_duplicates(spark.createDataFrame(rows + [rows[0], (None, rows[0][1], "x")], SCHEMA), words, percent)
        found = got.collect()
        assert len(found) == len(rows) + 2
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == brute(rows, words, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
        assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_that_share_an_id_have_links_of_their_own(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(80)) for x in "ab")
    rows = [(1, one, "x"), (1, two, "x"), (2, f"{one} c", "x"), (3, f"{two} c", "x"), (4, "other words", "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(5, one, "a"), (2, f"{one} c", "b"), (None, one, "c"), (2, two, "d"), (2, two, "d"), (None, f"{three} c", "e"), (None, three, "f"),
            (7, None, "g"), (8, "", "h"), (None, None, "i")]
    found = sorted(r.component_id for r in one_of_each(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found in (["b", "d", "e", "g", "h", "i"], ["b", "d", "f", "g", "h", "i"])
