"""Licence notices: a paragraph classifier confirmed by templates.

A logistic regression over the words and word pairs of the templates names the
licence family of a paragraph, or tells that it is ordinary prose.  Its
confidence is calibrated on held-out paragraphs: below the bound, a paragraph
that speaks of a licence is of an unknown one.  A named family counts only if
the paragraph also shares enough word pairs with one of its templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.llm.words import shingle_hashes, word_hashes

PROSE = "prose"
UNKNOWN = "unknown"

# Notices and opening paragraphs of common licences, by family.
TEMPLATES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "SPDX-License-Identifier: Apache-2.0"),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
        "SPDX-License-Identifier: MIT"),
    "bsd": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0."),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under "
        "CC0 1.0 Universal."),
}
# Paragraphs that speak of licences without naming a known one.
OTHER_NOTICES = (
    "All rights reserved.",
    "All rights reserved. No part of this publication may be reproduced without prior written permission.",
    "This software is provided under the terms of a commercial license agreement.",
    "See the license file for the terms of use of this product.",
    "Use of this site is subject to its terms of service and privacy policy.",
    "You must hold a valid driving license to rent a car.",
    "The restaurant lost its license to sell wine last year.",
    "Licensed under the terms agreed between the parties.",
)


# Words of the stretches in which a longer paragraph is examined.  The last is
# longer than any template; the first suits a licence identifier.
WINDOWS = (5, 10, 25, 90)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def grams(words: np.ndarray) -> np.ndarray:
    """Hashes of the words and word pairs of a paragraph."""
    return np.concatenate([words, shingle_hashes(words, 2)]) if len(words) > 1 else words


@dataclass(frozen=True)
class LicenceModel:
    """``known`` holds the ascending hashes of the templates' words and pairs;
    ``telling`` marks those that ordinary prose lacks."""

    families: tuple[str, ...]
    known: np.ndarray
    telling: np.ndarray
    weights: np.ndarray
    least: float
    least_notice: float
    pairs: dict[str, tuple[np.ndarray, ...]]

    def find(self, found: np.ndarray) -> np.ndarray:
        """Place of each hash among the known ones, -1 for others."""
        at = np.searchsorted(self.known, found)
        at[at == len(self.known)] = 0
        return np.where(self.known[at] == found, at, -1)

    def features(self, at: np.ndarray) -> np.ndarray | None:
        """Share of the paragraph per known word or pair, then the share of
        all others and a constant; None if it has no known one."""
        hits = at[at >= 0]
        if not len(hits):
            return None
        row = np.bincount(hits, minlength=len(self.known) + 2).astype(np.float64)
        row[-2] = len(at) - len(hits)
        row[:-1] /= np.sqrt((row[:-1] ** 2).sum())
        row[-1] = 1
        return row

    def classify(self, words: np.ndarray, at: np.ndarray,
                 overlap: float = 0.6) -> tuple[str, float] | None:
        """Family and probability of a stretch of words; None for ordinary prose."""
        row = self.features(at)
        if row is None:
            return None
        chances = softmax(row @ self.weights)
        best = int(chances.argmax())
        if self.families[best] == PROSE or 1 - chances[self.families.index(PROSE)] < self.least_notice:
            return None
        family, chance = self.families[best], float(chances[best])
        if family != UNKNOWN and (chance < self.least or self.likeness(family, words) < overlap):
            family = UNKNOWN
        return family, chance

    def notices(self, line: str) -> list[tuple[str, float, int, int]]:
        """Family, probability, start and end (characters) of the notices in a
        paragraph of any length.

        A short paragraph is judged as a whole, a longer one in overlapping
        windows of several lengths.  Where windows with a notice overlap, the
        one that shares most with a template counts, then the more probable;
        windows of the same family join.
        """
        words = word_hashes(line)
        singles = self.find(words)
        pairs = self.find(shingle_hashes(words, 2) if len(words) > 1 else words[:0])
        telling = np.union1d(*(np.flatnonzero((at >= 0) & self.telling[at]) for at in (singles, pairs)))
        if not len(telling):
            return []

        def judge(start: int, end: int) -> tuple[str, float] | None:
            return self.classify(words[start:end], np.concatenate([singles[start:end], pairs[start:end - 1]]))

        if len(words) <= WINDOWS[-1]:
            verdict = judge(0, len(words))
            if verdict and (verdict[0] != UNKNOWN or len(words) <= WINDOWS[0]):
                return [(*verdict, 0, len(line))]
        found = []
        for size in WINDOWS:
            step = size // 2
            # Only windows that hold a telling word or pair.
            firsts = np.unique(np.maximum(telling // step - np.arange(2)[:, None], 0)) * step
            for start in np.unique(np.minimum(firsts, max(0, len(words) - size))).tolist():
                end = min(start + size, len(words))
                verdict = judge(start, end)
                if verdict:
                    shared, start, end = self.extent(verdict[0], words, start, end)
                    found.append((-shared, -verdict[1], start, end, verdict[0]))
        kept: list[list] = []
        for _, chance, start, end, family in sorted(found):
            over = [k for k in kept if start < k[3] and k[2] < end]
            if not over:
                kept.append([family, -chance, start, end])
            elif len(over) == 1 and over[0][0] == family:
                over[0][2:] = min(start, over[0][2]), max(end, over[0][3])
        if not kept:
            return []
        places = [match.span() for match in _WORD.finditer(line)]
        return [(family, chance, places[start][0], places[end - 1][1])
                for family, chance, start, end in sorted(kept, key=lambda k: k[2])]

    def likeness(self, family: str, words: np.ndarray) -> float:
        """Greatest share of word pairs that a stretch of words and a template
        of the family have in common, counted in the shorter of the two."""
        own = np.unique(shingle_hashes(words, 2))
        return max((len(np.intersect1d(own, pairs, assume_unique=True)) / max(1, min(len(own), len(pairs)))
                    for pairs in self.pairs[family]), default=0.0)

    def extent(self, family: str, words: np.ndarray, start: int, end: int) -> tuple[int, int, int]:
        """How many word pairs a notice shares with its template, and where it
        begins and ends, given a window that holds some of it."""
        first = max(0, start - WINDOWS[-1])
        own = shingle_hashes(words[first:end + WINDOWS[-1]], 2)
        best = 0, start, end
        for pairs in self.pairs.get(family, ()):
            shared = np.flatnonzero(np.isin(own, pairs)) + first
            for block in np.split(shared, np.flatnonzero(np.diff(shared) > 4) + 1):
                if len(block) > best[0] and block[0] < end and block[-1] + 2 > start:
                    best = len(block), int(block[0]), int(block[-1]) + 2
        return best


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(prose: list[str], variants: int = 40, steps: int = 300, seed: int = 7) -> LicenceModel:
    """Fit the classifier on altered copies of the templates and on ``prose``.

    Every template is cut, thinned out and set into prose ``variants`` times.
    A fifth of the paragraphs is held out to set two bounds: the probability
    that 98 % of the right answers reach, below which a licence is unknown, and
    the probability of any notice that 99.9 % of the prose stays below.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    families = (*TEMPLATES, UNKNOWN, PROSE)
    texts = {**TEMPLATES, UNKNOWN: OTHER_NOTICES}
    known = np.unique(np.concatenate([grams(word_hashes(t)) for group in texts.values() for t in group]))
    pairs = {f: tuple(np.unique(shingle_hashes(word_hashes(t), 2)) for t in group) for f, group in TEMPLATES.items()}
    prose = prose or ["A day of rain, then sun over the hills and the river."]
    telling = ~np.isin(known, np.concatenate([grams(word_hashes(t)) for t in prose]))
    model = LicenceModel(families, known, telling, np.zeros((len(known) + 2, len(families))), 0.0, 0.0, pairs)

    rows, labels = [], []
    for label, family in enumerate(families):
        for text in prose if family == PROSE else texts[family]:
            for turn in range(2 if family == PROSE else variants):
                words = text.split()
                if turn and family == PROSE:  # a window of it
                    first = rng.integers(len(words) or 1)
                    words = words[first:first + rng.integers(WINDOWS[0], WINDOWS[2])]
                elif turn:
                    keep = rng.random(len(words)) > 0.3 * rng.random()
                    words = [w for w, k in zip(words, keep) if k] or words
                    around = prose[rng.integers(len(prose))].split()[:rng.integers(0, 12)]
                    words = around + words if rng.random() < 0.5 else words + around
                row = model.features(model.find(grams(word_hashes(" ".join(words)))))
                if row is not None:
                    rows.append(row)
                    labels.append(label)
    x, y = np.array(rows), np.array(labels)
    out = rng.random(len(y)) < 0.2
    fit, aim = x[~out], np.eye(len(families))[y[~out]]
    balance = (1 / np.maximum(aim.sum(axis=0), 1))[y[~out]][:, None] / len(families)
    speed = np.zeros_like(model.weights)
    for _ in range(steps):
        slope = fit.T @ ((softmax(fit @ model.weights) - aim) * balance) + 1e-5 * model.weights
        speed = 0.9 * speed - 20 * slope
        model.weights[:] += speed
    chances = softmax(x[out] @ model.weights)
    right = chances[np.arange(out.sum()), y[out]][chances.argmax(axis=1) == y[out]]
    notice = 1 - chances[y[out] == len(families) - 1, -1]
    return LicenceModel(families, known, telling, model.weights, float(np.quantile(right, 0.02)) if len(right) else 0.0,
                        float(np.quantile(notice, 0.999)) if len(notice) else 0.5, pairs)


def sample_prose(docs: DataFrame, documents: int = 800, lines: int = 5, chars: int = 1000) -> list[str]:
    """Paragraphs without licence words from a bounded sample of documents,
    chosen by a hash of their id: the first ``lines`` of each, up to ``chars``
    characters."""
    # The ids are chosen first, so that no task sends more than numbers.
    chosen = docs.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    prose = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(
        "(?i)licen|copyright|rights|spdx|public domain") & (F.length(line) > 0))
    picked = (docs.filter(F.col("doc_id").isin([row["doc_id"] for row in chosen.collect()]) & F.col("text").isNotNull())
              .select("doc_id", F.slice(prose, 1, lines).alias("lines")).orderBy("doc_id").collect())
    return [line[:chars] for row in picked for line in row["lines"]]


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in every whole text, paragraph (line) by paragraph.

    Returns one row per input row: ``doc_id``, ``licences`` (distinct families,
    sorted; ``unknown`` for notices of no known family) and ``notices`` (family,
    probability, start and end in code points).  Both are empty for a text that
    is null or has no notice.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    notice = pa.struct([("family", pa.string()), ("chance", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            notices = []
            for text in batch.column("text"):
                found, start = [], 0
                for line in (text.as_py() or "").split("\n"):
                    found += [{"family": family, "chance": chance, "start": start + first, "end": start + last}
                              for family, chance, first, last in model.notices(line)]
                    start += len(line) + 1
                notices.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([sorted({n["family"] for n in found}) for found in notices],
                                                  pa.list_(pa.string())),
                 pa.array(notices, pa.list_(notice))], ["doc_id", "licences", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, licences array<string>, "
             "notices array<struct<family: string, chance: double, start: long, end: long>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licences(docs, train(sample_prose(docs)))
