"""Find licence notices in texts: winnowed fingerprints pick candidates, banded alignment measures them.

Each run of ``RUN`` words has a hash; of every ``PICK`` neighbouring ones the least is a fingerprint, so any stretch of
RUN + PICK - 1 words that a text shares with a template shares a fingerprint; templates shorter than that are looked up by all
their runs.  An inverted index gives the templates and
the offset between text and template, and words near that offset are aligned, which allows for edits.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.llm.words import plain_words, runs, texts

RUN, PICK, BAND = 2, 3, 6
COVERAGE = 0.8

GNU_LICENCES = [("GPL", "General", ("2.0", "3.0")), ("LGPL", "Library General", ("2.0",)), ("LGPL", "Lesser General", ("2.1", "3.0")),
                ("AGPL", "Affero General", ("3.0",))]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]


def _gnu_notices(name: str, kind: str, versions: tuple[str, ...]) -> list[tuple[str, str]]:
    """Notices of a GNU licence: without a version, and for each version."""
    short = f"Licensed under the [GNU] {kind} Public License"
    long = f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU] {kind} Public License"
    found = [(name, short), (name, long)]
    for version in versions:
        v = version.removesuffix(".0")
        found += [(f"{name}-{version}", text) for text in (
            f"{short}, [version {v}].", f"{short} [v{v}].", f"{long} [version {v}]",
            f"{long} as published by the Free Software Foundation, either [version {v}] of the License")]
    return found


def _short_forms() -> list[tuple[str, str]]:
    """Identifier lines as source files carry them, and abbreviated names of GNU licences."""
    gnu = [(name, version) for name, _, versions in GNU_LICENCES for version in versions]
    known = ["MIT", "Apache-2.0", "MPL-2.0", "ISC", "CC0-1.0", "Unlicense", "EPL-2.0", "BSL-1.0", *(f"{name}-{version}" for name, version in gnu),
             *(f"CC-{code}-{version}" for code, _ in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0"))]
    found = [(name, f"SPDX-License-Identifier: [{name}]") for name in known]
    found += [("BSD", f"SPDX-License-Identifier: [BSD-{clauses}-Clause]") for clauses in (2, 3)]
    for name, version in gnu:
        v = version.removesuffix(".0")
        found += [(f"{name}-{version}", f"{verb} under {form}") for verb in ("Licensed", "Released", "Distributed") for form in (
            f"[{name}v{v}]", f"the [{name}v{v}]", f"[{name} v{v}]", f"the [{name}] [version {v}]")]
    return found


# Licence and a notice that grants it.  Words in brackets must stand in the text as they are here.
TEMPLATES = [
    ("MIT", "Released under the [MIT] License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2.0]."),
    ("GPL-3.0", "This work is licensed under the [GNU] General Public License, [version 3]."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Released under the [BSD] License."),
    ("ISC", "Released under the [ISC] License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("CC0-1.0", "Licensed under [CC0] 1.0."),
    ("CC0-1.0", "This work is marked with [CC0] 1.0 Universal."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the [Eclipse] Public License [2.0]"),
    ("BSL-1.0", "Distributed under the [Boost] Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or [organization] obtaining a copy of the software and accompanying documentation covered by this license"),
    ("All rights reserved", "All rights reserved."),
    *_short_forms(),
    *(notice for licence in GNU_LICENCES for notice in _gnu_notices(*licence)),
    *((f"CC-{code}", text) for code, kind in CREATIVE_COMMONS for text in (
        f"Licensed under [CC] {code}.", f"This work is licensed under a [Creative] Commons {kind} License.")),
    *((f"CC-{code}-{v}", text) for code, kind in CREATIVE_COMMONS for v in ("2.0", "2.5", "3.0", "4.0") for text in (
        f"Licensed under [CC] {code} [{v}].", f"This work is licensed under a [Creative] Commons {kind} [{v}] International License.")),
]

# Words that turn a licence into another one, and what they stand for: a notice has the same ones as its template.
TERMS = {"lesser": "lesser", "affero": "affero", "nc": "nc", "noncommercial": "nc", "commercial": "nc", "sa": "sa", "sharealike": "sa", "alike": "sa",
         "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd"}
DENIALS = "not never isn aren"  # a notice right after one of these words (``isn't`` counts as two) grants nothing


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the fingerprints: the least hash of every ``PICK`` neighbours."""
    n = len(hashes) - PICK + 1
    if n < 1:
        return np.arange(len(hashes))
    near = np.stack([hashes[k:k + n] for k in range(PICK)])
    return np.unique(near.argmin(0) + np.arange(n))


def align(template: list[int], words: list[int], shift: int) -> tuple[int, int, int, int]:
    """Best local alignment within ``BAND`` of an offset: its score, words matched, and the span of ``words`` they cover.

    A match counts 2; a word changed, added or left out costs 1.
    """
    best, above = (0, 0, 0, 0), {}
    for i, word in enumerate(template):
        row = {}
        for j in range(max(i + shift - BAND, 0), min(i + shift + BAND + 1, len(words))):
            score, n, begin = above.get(j - 1, (0, 0, j))
            same = word == words[j]
            choice = max((score + 2, n + 1, begin if score else j) if same else (score - 1, n, begin),
                         *((s - 1, m, b) for s, m, b in (above.get(j, (0, 0, j)), row.get(j - 1, (0, 0, j)))))
            if choice[0] > 0:
                row[j] = choice
                if choice[0] > best[0]:
                    best = (*choice, j + 1)
        above = row
    return best


def _words(text: str) -> list[int]:
    return plain_words(next(texts(pa.array([text]))))[0].tolist()


@dataclass
class Notice:
    """A found notice: the words it spans, and those from its first to its last marked word, which name the licence."""

    template: int
    score: int
    coverage: float
    begin: int
    end: int
    name_begin: int
    name_end: int


def best_of_rivals(found: list[Notice]) -> list[Notice]:
    """Of notices whose naming words overlap, the best aligned ones, in order."""
    kept, begins = [], []
    for notice in sorted(found, key=lambda x: (-x.score, x.name_begin, x.template)):
        at = bisect(begins, notice.name_begin)
        if (at == 0 or kept[at - 1].name_end <= notice.name_begin) and (at == len(kept) or notice.name_end <= begins[at]):
            kept.insert(at, notice)
            begins.insert(at, notice.name_begin)
    return kept


class Templates:
    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [_words(text) for _, text in templates]
        self.distinct = [set(words) for words in self.words]
        self.marked = [[_words(run) for run in re.findall(r"\[(.*?)\]", text)] for _, text in templates]
        self.terms = {_words(word)[0]: term for word, term in TERMS.items()}
        self.denials = set(_words(DENIALS))
        self.index = defaultdict(list)
        for k, words in enumerate(self.words):
            for at, print_ in enumerate(runs(np.array(words, np.uint64), RUN).tolist()):  # all runs, as a text's choice depends on its neighbours
                self.index[print_].append((k, at))
        self.prints = np.array(sorted(self.index), np.uint64)
        short = [runs(np.array(words, np.uint64), RUN) for words in self.words if len(words) < RUN + PICK - 1]
        self.short = np.unique(np.concatenate(short)) if short else self.prints[:0]

    def _terms(self, words: list[int]) -> set[str]:
        return {self.terms[w] for w in words if w in self.terms}

    def _name(self, k: int, words: list[int]) -> tuple[int, int] | None:
        """From the first to the last marked word of a template in these words, or None if they name another licence."""
        if self._terms(words) != self._terms(self.words[k]):
            return None
        spans = []
        for run in self.marked[k]:
            at = next((i for i in range(len(words)) if words[i:i + len(run)] == run), None)
            if at is None:
                return None
            spans.append((at, at + len(run)))
        return (min(a for a, _ in spans), max(b for _, b in spans)) if spans else (0, len(words))

    def find(self, words: np.ndarray, hits: list[tuple[int, int]]) -> list[Notice]:
        """Every notice, given (position, fingerprint) of the shared ones."""
        found, done = [], defaultdict(int)
        for at, print_ in hits:
            for k, place in self.index[print_]:
                if at < done[k]:
                    continue
                template = self.words[k]
                origin = max(at - place - BAND, 0)
                near = words[origin:at - place + len(template) + BAND].tolist()
                if len(template) - len(self.distinct[k].difference(near)) < COVERAGE * len(template):
                    continue  # too many words are missing for any alignment
                if any(w not in near for run in self.marked[k] for w in run):
                    continue
                score, n, begin, end = align(template, near, at - place - origin)
                name = self._name(k, near[begin:end]) if n >= COVERAGE * len(template) else None
                if name:
                    first = origin + begin
                    if self.denials.isdisjoint(words[max(first - 2, 0):first].tolist()):
                        found.append(Notice(k, score, n / len(template), first, origin + end, first + name[0], first + name[1]))
                    done[k] = origin + end
        return best_of_rivals(found)


def licence_notices(documents: DataFrame, templates=TEMPLATES) -> DataFrame:
    """Every licence notice in ``documents`` (doc_id, text), found anywhere in the whole text.

    Returns doc_id, licence, template (its number in ``templates``), coverage (the share of the template's words matched, at least
    ``COVERAGE``), and start and stop, the bytes of the text it spans.  Where several templates fit the same words, the best
    aligned one counts; a licence without a known version is named without one.  Case and punctuation don't count, and a notice
    right after a denial ("not released under ...") is none.  Whole licence texts can be given as ``templates`` too.  A null or empty
    text has none; repeated rows are each reported, an empty table gives an empty result, and other columns are ignored.
    """
    def run(batches):
        known = Templates(templates)
        for batch in batches:
            out = []
            for t in texts(batch.column(1)):
                hashes, starts, ends, rows = plain_words(t)
                prints = runs(hashes, RUN)
                picked = np.union1d(winnow(prints), np.flatnonzero(np.isin(prints, known.short)))
                place = np.minimum(np.searchsorted(known.prints, prints[picked]), len(known.prints) - 1)
                picked = picked[known.prints[place] == prints[picked]]
                owner = np.searchsorted(rows, picked, "right") - 1
                for row in np.unique(owner):
                    a, b = rows[row], rows[row + 1]
                    hits = [(int(p - a), int(prints[p])) for p in picked[owner == row]]
                    for x in known.find(hashes[a:b], hits):
                        out.append((batch.column(0)[t.first + int(row)].as_py(), known.names[x.template], x.template, x.coverage,
                                    int(starts[a + x.begin] - t.offsets[row]), int(ends[a + x.end - 1] - t.offsets[row])))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "licence", "template", "coverage", "start", "stop"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, licence string, template int, coverage double, start long, stop long")


def document_licences(spark, tables: str) -> DataFrame:
    """Licence notices in all documents of a folder of tables."""
    return licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
