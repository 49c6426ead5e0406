"""Plain-Python statement of the scoring rules, used as the expected side in tests.

Everything here lists pairs and loops over rows directly; it is only meant for the small
inputs the tests build or read.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import regex

WORD = r"[\p{L}\p{Nd}\p{M}_]"
PIECE_SPLIT = regex.compile(r"[^\p{L}\p{Nd}\p{M}_]+")
TOKEN = regex.compile(r"[a-z0-9]{2,}")

RULES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
          ("shes", "sh"), ("men", "man"), ("ies", "y")],
    "v": [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""),
          ("ing", "e"), ("ing", "")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
    "r": [],
}


def tokenize(text):
    if text is None:
        return None
    return [p for p in PIECE_SPLIT.split(text.lower()) if TOKEN.fullmatch(p)]


def parse_lexicon(lines):
    """lines: iterable of (file_name, line) -> (lemmas {pos: set}, exceptions {pos: {form: [lemmas]}})."""
    index = {"index.noun": "n", "index.verb": "v", "index.adj": "a", "index.adv": "r"}
    exc = {"noun.exc": "n", "verb.exc": "v", "adj.exc": "a", "adv.exc": "r"}
    lemmas = defaultdict(set)
    exceptions = defaultdict(lambda: defaultdict(set))
    for file_name, line in lines:
        text = line.rstrip()
        if file_name in index:
            if line.startswith("  ") or not text:
                continue
            f = [x for x in text.split(" ") if x]
            if len(f) < 2:
                continue
            pos = "a" if f[1] == "s" else f[1]
            lemmas[pos].add(f[0])
        elif file_name in exc:
            if not text:
                continue
            f = [x for x in text.split(" ") if x]
            for base in f[1:]:
                exceptions[exc[file_name]][f[0]].add(base)
    return lemmas, exceptions


def stems_of_token(token, lemmas, exceptions):
    out = set()
    for pos in "nvar":
        if token in lemmas.get(pos, ()):
            out.add(token)
        if token in exceptions.get(pos, {}):
            out.update(exceptions[pos][token])
            continue
        for suf, rep in RULES[pos]:
            if token.endswith(suf):
                cand = token[: len(token) - len(suf)] + rep
                if cand in lemmas.get(pos, ()):
                    out.add(cand)
    return sorted(out)


def stems(text, lexicon):
    toks = tokenize(text) or []
    if lexicon is None:
        return list(toks)
    lemmas, exceptions = lexicon
    return [s for t in toks for s in stems_of_token(t, lemmas, exceptions)]


def pair_terms(st):
    out = []
    for i in range(len(st)):
        for j in range(i + 1, len(st)):
            a, b = st[i], st[j]
            out.append(f"{min(a, b)}_{max(a, b)}")
    return out


class Model:
    def __init__(self, body: str):
        d = json.loads(body)
        k = len(d["classes"])
        self.ids = [int(d["classes"][str(i)]) for i in range(k)]
        self.names = [d["class_names"][str(c)] for c in self.ids]
        self.intercept = [float(x) for x in d["intercept"]]
        self.vocab = {t: int(i) for t, i in d["vocabulary"].items()}
        self.weights = [dict() for _ in range(k)]
        for c, block in enumerate(d["coefficients"].values()):
            for f, w in block["class_coefficients"].items():
                self.weights[c][int(f)] = float(w)

    @property
    def k(self):
        return len(self.ids)

    def term_counts(self, text, lexicon):
        st = stems(text, lexicon)
        cands = st + pair_terms(st)
        return Counter(t for t in cands if t in self.vocab)

    def predict(self, text, lexicon, oov="drop"):
        counts = self.term_counts(text or "", lexicon)
        v = len(self.vocab)
        norm = math.sqrt(sum(c * c for c in counts.values()))
        z = []
        for c in range(self.k):
            dot = sum(self.weights[c].get(self.vocab[t], 0.0) * n for t, n in counts.items())
            z.append(self.intercept[c] + (dot / norm if norm else 0.0))
        s = [1.0 / (1.0 + math.exp(-x)) for x in z]
        tot = sum(s)
        p = [x / tot for x in s] if tot else [None] * self.k
        cov = len(counts) / v if counts else (0.0 if oov == "drop" else 1.0 / v)
        best = max(range(self.k), key=lambda i: (p[i], -i)) if tot else None
        return {
            "scores": z, "probabilities": p, "coverage": cov, "class_idx": best,
            "categoryId": self.ids[best] if best is not None else None,
            "category": self.names[best] if best is not None else None,
            "probability": p[best] if best is not None else None,
        }
