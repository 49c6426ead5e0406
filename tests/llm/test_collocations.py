"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

from made_up import ODD_TEXTS

from crumbwise.llm.collocations import best_cuts, collocations


def expected(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i:i + size]] = max(a, inner.get(p[i:i + size], 0))
        scored = []
        for p, a in candidates.items():
            if inner.get(p, 0) < a:
                score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_plain_python(spark):
    rng = random.Random(5)
    sayings = ["zu guter Letzt", "by and large", "in der Tat", "à la carte", "of the", "THE of the of"]
    rows = []
    for _ in range(300):
        parts = [rng.choice([rng.choice(sayings), rng.choice("ab cd ef gh é the of".split())]) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["de", "en", None]), "".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r", " ; "]) for x in parts)))
    rows += [("en", t) for t in ODD_TEXTS if t is None or len(t) < 30000] + [(None, None), rows[0], rows[0], ("odd\n", "a b " * 30)]
    table = spark.createDataFrame([(lang, t, 1, "clash") for lang, t in rows], "lang string, text string, n long, phrase string")
    for longest, least, top in ((5, 10, 2000), (3, 25, 7)):
        found = collocations(table.repartition(5), longest, least, top=top).collect()
        assert sorted(tuple(r) for r in found) == expected(rows, longest, least, top)
    assert collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 4_000_000_000_019, 4_000_000_000_021, 4_100_000_000_003, 9_000_000_000_000_017
    found = spark.createDataFrame([("x", "a", left, 1), ("x", "b", right, 1), ("x", "a b", a, 2)], "lang string, phrase string, a long, size int")
    totals = spark.createDataFrame([("x", n)], "lang string, n long")
    assert best_cuts(found, totals).first().score == 1000 * a * n // (left * right)
