"""Quality rules, URL verdicts and shards against plain Python."""

import random
import re
from collections import Counter, defaultdict

from made_up import ODD_TEXTS, documents, words

from crumbwise.llm.quality_rules import apply_rules
from crumbwise.llm.shards import deal, schedule
from crumbwise.llm.url_reputation import judge_urls, page_verdicts

SYLLABLES = "the of ba ke lo mi nu"


def counts(text):
    text = text or ""
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(found, found[1:], found[2:], strict=False))
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    n = len(found)
    return (n, sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_counts_equal_plain_python(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["\n", " ", " # ", "\r\n\f"]).join(words(rng, SYLLABLES, rng.choice([1, 5, 30])) for _ in range(rng.choice([1, 6])))) for i in range(150)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), rows[0]]
    found = apply_rules(documents(spark, rows)).collect()
    assert sorted(map(str, ((r.doc_id, *r[1:7]) for r in found))) == sorted(str((i, *counts(t))) for i, t in rows)
    assert not any(r.kept and r.base_failed for r in found)
    assert apply_rules(documents(spark, [])).count() == 0


def test_rules_come_before_reputation(spark):
    bad = "\nspam.example.net"
    urls = {1: ("http://A.Example.ORG/es/x?y", "a.example.org", "/es/x", "example.org/es/", "block"),
            2: ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            3: ("http://example.org/fr/1#t", "example.org", "/fr/1", "org/", "allow"),
            4: ("https://x.com/de/http://y.org/", "x.com", "/de/http://y.org/", "com/de/", "block"),
            5: ("https://xorg?a", "xorg", "", None, "allow"), 6: (None, "", "", None, "allow"), 7: ("no scheme", "", "", None, "allow")}
    rows = [(i, u[0]) for i, u in urls.items()]
    rows += [(100 + i, f"http://{bad.strip()}/{i}") for i in range(40)] + [(200 + i, f"http://fine{i % 5}.example.net/{i}") for i in range(80)] + [(100, f"http://{bad.strip()}/0")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(100 + i, True) for i in range(30)] + [(200 + i, i % 10 == 0) for i in range(80)] + [(None, True), (201, None)], "page_id long, bad boolean")
    found = judge_urls(pages, outcomes).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r[1:5] for r in found if r.page_id < 100} == {i: u[1:] for i, u in urls.items()}
    assert {r.verdict for r in found if 100 <= r.page_id < 200} == {"block"}
    assert {r.verdict for r in found if r.page_id >= 200} == {"allow"}
    assert judge_urls(pages.limit(0), outcomes).count() == 0
    assert {r.verdict for r in judge_urls(pages.where("page_id >= 100"), outcomes.limit(0)).collect()} == {"allow"}


def test_reputation_comes_from_the_documents_shown(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    rows = [(i, f"http://{host}.example.net/en/{500 + i}{ends[i % 5]}") for i in range(80) for host in ["bad" if i < 40 else "fine"]]
    rows += [(80, "http://fine.example.net/en/about"), (81, f"http://fine.example.net/{'9' * 30}"), (82, None)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(500 + i, int(i >= 40), 0) for i in range(80)] + [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = page_verdicts(spark, str(tmp_path)).collect()
    assert {r.page_id: r.verdict for r in found} == {i: "block" if i < 40 else "allow" for i in range(83)} and len(found) == 83


def test_schedule_takes_the_largest_first():
    assert schedule({"a": 5, "b": 4, "c": 3, "d": 3, "e": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards(spark):
    rng = random.Random(8)
    texts = [words(rng, SYLLABLES, rng.choice([3, 40, 200])) for _ in range(300)]
    rows = [(i, rng.choice(texts[:20]) if rng.random() < 0.3 else t) for i, t in enumerate(texts * 2)]
    rows += [(1000, None), (1001, ""), (None, None), rows[0]]
    found = deal(documents(spark, rows), 4).collect()
    slots, load, shard_of = defaultdict(list), Counter(), {}
    texts = dict(rows)
    for r in found:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    assert deal(documents(spark, [])).count() == 0
