"""Benchmark leaks and licence notices, planted in invented texts."""

import math
import random
import re
from collections import Counter

from made_up import ODD_TEXTS, documents, words

from crumbwise.llm.decontamination import OVERLAP, RETRIEVE, leaks, without_leaks
from crumbwise.llm.licences import TEMPLATES, licence_notices

SYLLABLES = "ba ke lo mi nu ra se ti vo zu"


def test_leaks_are_found_and_others_are_not(spark):
    rng = random.Random(1)
    items = [(i, words(rng, SYLLABLES, rng.choice([4, 15, 60])) + "?", words(rng, SYLLABLES, rng.choice([1, 2, 6]))) for i in range(40)]
    rows, planted = [], set()
    for i in range(120):
        text = [words(rng, SYLLABLES, rng.choice([0, 30, 800])), words(rng, SYLLABLES, 50)]
        if i % 3 == 0:
            _, question, answer = items[i // 3]
            text.insert(1, f"{question.upper() if i % 2 else question}\n{answer}.")
            planted.add((i, i // 3))
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), rows[0]]
    tests = spark.createDataFrame([*items, (90, None, None), (91, "", "")], "item_id long, question string, answer string")
    found = [(r.doc_id, r.item_id) for r in leaks(documents(spark, rows), tests).collect()]
    assert set(found) == planted and len(found) == len(planted) + 1
    assert leaks(documents(spark, rows), tests.limit(0)).count() == 0
    assert leaks(documents(spark, []), tests).count() == 0


def _plain_words(text):
    return re.findall("[a-z0-9]+", (text or "").lower())


def _bm25(items, passage):
    """Each item's score for a passage as a share of its score for itself, from the usual formula."""
    words = {i: Counter(_plain_words(f"{q} {a}")) for i, q, a in items}
    having = Counter(w for found in words.values() for w in found)
    mean = sum(sum(found.values()) for found in words.values()) / len(words)
    passage = set(_plain_words(passage))
    out = {}
    for i, found in words.items():
        parts = {w: math.log(1 + (len(words) - having[w] + 0.5) / (having[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * sum(found.values()) / mean))
                 for w, n in found.items()}
        out[i] = sum(v for w, v in parts.items() if w in passage) / sum(parts.values())
    return out


def test_scores_equal_plain_bm25_however_items_are_split(spark):
    rng = random.Random(6)
    items = [(i, words(rng, "ba ke lo", rng.choice([6, 12, 20])), words(rng, "ba ke lo mi", 3)) for i in range(60)]
    rows = []
    for i in range(90):  # short documents, each one passage, with a part of an item
        _, question, answer = items[i % 60]
        kept = [w for w in question.split() if rng.random() < 0.93]
        rows.append((i, " ".join([words(rng, "ra se", 4), *kept, answer])))
    expected = {}
    for doc_id, text in rows:
        own = [tuple(x) for x in zip(*(_plain_words(text)[k:] for k in range(3)), strict=False)]
        for i, score in _bm25(items, text).items():
            shares = []
            for part in items[i][1:]:
                found = _plain_words(part)
                wanted = {tuple(found[k:k + 3]) for k in range(len(found) - 2)}
                shares.append(sum(x in own for x in wanted) / len(wanted))
            if score >= RETRIEVE and min(shares) >= OVERLAP:
                expected[doc_id, i] = round(score, 9)
    tests = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert len(expected) > 50
    for items_a_pass in (100_000, 9):
        found = leaks(documents(spark, rows), tests, items_a_pass).collect()
        assert {(r.doc_id, r.item_id): round(r.score, 9) for r in found} == expected
        clean = without_leaks(documents(spark, [*rows, (None, rows[0][1]), (None, None)]), tests, items_a_pass)
        assert sorted(map(str, (r.doc_id for r in clean.collect()))) == sorted(map(str, {i for i, _ in rows} - {i for i, _ in expected} | {None}))


def test_scattered_words_of_a_long_text_are_no_leak(spark):
    rng = random.Random(7)
    question, answer = words(rng, SYLLABLES, 30), "ba ke lo"
    far = " ".join([question, words(rng, "xa xe xi", 3000), answer])
    tests = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    assert [r.doc_id for r in leaks(documents(spark, [(1, far), (2, f"{question} {answer}")]), tests).collect()] == [2]


def test_notices_with_edits_and_spans(spark):
    rng = random.Random(2)
    rows, planted = [], {}
    for i, (name, notice) in enumerate(TEMPLATES):
        edited = notice.split()
        if len(edited) > 10:
            edited[4] = "some"
            del edited[7]
        before = words(rng, SYLLABLES, 40) + "é\n"
        rows.append((i, before + " ".join(edited).upper() + "\n" + words(rng, SYLLABLES, 40)))
        planted[i] = (name, len(before.encode()))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), rows[0]]
    found = licence_notices(documents(spark, rows)).collect()
    assert {r.doc_id: (r.licence, r.start) for r in found} == planted
    assert len(found) == len(planted) + 1
    assert all(0.8 <= r.coverage <= 1 for r in found)
    assert licence_notices(documents(spark, [])).count() == 0


def test_similar_licences_are_told_apart(spark):
    work = "This work is licensed under"
    notices = [
        (f"{work} the GNU General Public License, version 2.", ["GPL-2.0"]),
        (f"{work} the GNU General Public License, version 3.", ["GPL-3.0"]),
        (f"{work} the GNU General Public License.", ["GPL"]),
        (f"{work} the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        (f"{work} the GNU Affero General Public License v3.", ["AGPL-3.0"]),
        (f"{work} a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        (f"{work} a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
        (f"{work} a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        (f"{work} the MIT License and the GNU General Public License, version 3.", ["MIT", "GPL-3.0"]),
        ("Released under the Sample License.", []),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("SPDX-License-Identifier: CC-BY-NC-SA-4.0", ["CC-BY-NC-SA-4.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["BSD"]),
        ("Licensed under GPLv3.", ["GPL-3.0"]),
        ("It is released under the LGPL version 2.1.", ["LGPL-2.1"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("It is not released under the MIT License.", []),
        ("This isn't licensed under the Apache License, Version 2.0.", []),
    ]
    found = licence_notices(documents(spark, [(i, f"ba ke lo. {text} Mi nu ra.") for i, (text, _) in enumerate(notices)])).collect()
    for i, (text, names) in enumerate(notices):
        assert sorted(r.licence for r in found if r.doc_id == i) == sorted(names), text


def test_reserved_rights_are_found_between_any_words(spark):
    rng = random.Random(3)
    rows = [(i, f"{words(rng, SYLLABLES, 9)}. All rights reserved. {words(rng, SYLLABLES, 9)}") for i in range(60)]
    rows += [(100, "Some rights reserved."), (101, "All rights reserved.")]
    found = licence_notices(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, "All rights reserved") for i in [*range(60), 101]]
