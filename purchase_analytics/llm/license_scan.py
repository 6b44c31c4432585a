"""Licence statements in documents, by family.

A logistic regression over word n-grams tells the family of a paragraph. It is trained
on the names of each family set into the phrases that grant a licence and on pieces of
the licences' own wording. Two more classes keep the rest apart: ``unknown`` for
licences that aren't listed here, trained on the same phrases with made-up names, and
ordinary text, trained on passages of the corpus, which gives no result. A temperature
fitted on pieces kept back makes the probabilities honest. A prediction counts once the
paragraph also matches a template of its class.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_analytics.llm.common import identified, original_id, read_table
from purchase_analytics.llm.words import word_array

# What each family is called in notices and licence identifiers. Version numbers don't matter.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3", "AGPL-3.0-or-later", "AGPL-3.0-only"],
    "apache-2.0": ["Apache License", "Apache-2.0", "Apache License, Version 2.0", "Apache Software License"],
    "boost": ["Boost Software License", "BSL-1.0"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD 3-Clause License", "BSD 2-Clause License"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nc-nd": ["CC BY-NC-ND 4.0",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa": ["CC BY-NC-SA 4.0",
                    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nd": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["CC0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 License"],
    "epl": ["Eclipse Public License", "EPL-2.0"],
    "gpl": ["GNU General Public License", "GPL", "GPLv2", "GPLv3", "GPL-3.0-or-later", "GPL-2.0-only", "GNU GPL"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "LGPLv3",
             "LGPL-2.1-only", "LGPL-3.0-or-later", "GNU LGPL"],
    "mit": ["MIT License", "MIT"],
    "mpl-2.0": ["Mozilla Public License", "MPL-2.0"],
    "unlicense": ["Unlicense"],
    "zlib": ["zlib License", "Zlib"],
}

# Wording by which a licence is known without its name.
WORDINGS = {
    "apache-2.0": ["you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "lgpl": ["This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "proprietary": ["All rights reserved.",
                    "Copyright. All rights reserved. No part of this work may be reproduced without permission."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software."],
}

# Phrases that grant a licence; the name stands in the braces.
PHRASES = ["Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Distributed under the {}.",
           "This work is licensed under the {}.", "This work is licensed under a {}.",
           "Made available under the terms of the {}.", "Covered by the {}.",
           "SPDX-License-Identifier: {}", "License: {}"]

UNKNOWN, ORDINARY = "unknown", "ordinary"

# The ordinary class is trained on passages from about this many documents.
SAMPLED_DOCUMENTS = 2_000
PASSAGE_WORDS = 40

# Lines of this length may have been wrapped, so that their sentence goes on in the next one.
WRAPPED = range(50, 121)

TOKEN = re.compile(r"[^\W\d_][^\W_]*")


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def ngrams(words: list[str]) -> set[str]:
    """Single words and neighbouring pairs."""
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def overlap(grams: set[str], template: set[str]) -> float:
    """The share of the smaller set that the larger one has too."""
    return len(grams & template) / max(1, min(len(grams), len(template)))


class ParagraphClassifier:
    """Multinomial logistic regression over the n-grams of licence notices."""

    def __init__(self, corpus: list[str], min_overlap: float = 0.6, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.families = [*sorted({*NAMES, *WORDINGS}), UNKNOWN, ORDINARY]
        self.min_overlap = min_overlap
        wordings = [(f, tokens(text)) for f, group in WORDINGS.items() for text in group]
        named = [(f, tokens(phrase.format(name))) for f, group in NAMES.items() for name in group
                 for phrase in PHRASES]
        bare = [(UNKNOWN, tokens(phrase.format("License"))) for phrase in PHRASES]
        self.templates = {f: [] for f in self.families}
        for family, words in [*wordings, *bare, *((f, tokens(n)) for f, group in NAMES.items() for n in group)]:
            self.templates[family].append(ngrams(words))
        self.columns = {g: i for i, g in enumerate(sorted(
            {g for _, words in [*wordings, *named, *bare] for g in ngrams(words)}))}

        # Passages that state a licence aren't ordinary text.
        stated = [t for f, group in self.templates.items() for t in group if len(t) > 1]
        others = [words for words in map(tokens, corpus)
                  if all(overlap(ngrams(words), t) < min_overlap for t in stated)]
        common = Counter(w for words in others for w in set(words))
        # A paragraph without any of these words isn't looked at further.
        self.cues = {w for _, words in [*wordings, *named, *bare]
                     for w in sorted(set(words), key=lambda w: (common[w], -len(w), w))[:3]}

        x, y = self.examples(rng, wordings, named, others)
        held = rng.random(len(y)) < 0.2
        self.weights = self.fit(x[~held], y[~held])
        scores = x[held] @ self.weights
        losses = {t: -np.log(softmax(scores / t)[np.arange(held.sum()), y[held]] + 1e-12).mean()
                  for t in np.linspace(0.3, 3, 28)}
        self.temperature = min(losses, key=losses.get)

    def examples(self, rng, wordings, named, others) -> tuple[np.ndarray, np.ndarray]:
        """Features and classes of the paragraphs to learn from."""
        vocabulary = sorted({w for _, words in [*wordings, *named] for w in words})
        made_up = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(500)]
        prose = sorted({w for words in others for w in words if w not in self.columns}) or made_up

        def some(words, low, high):
            return [str(w) for w in rng.choice(words, int(rng.integers(low, high)))]

        pairs = [pair for pair in named for _ in range(3)]
        # A name of several words says enough in any sentence; an abbreviation such as MIT needs a phrase.
        pairs += [(f, [*some(prose, 1, 9), *tokens(name), *some(prose, 1, 9)]) for f, group in NAMES.items()
                  for name in group if len(tokens(name)) > 1 for _ in range(15)]
        for family, words in wordings:
            for _ in range(60):
                size = int(rng.integers((len(words) + 1) // 2, len(words) + 1))
                at = int(rng.integers(0, len(words) - size + 1))
                pairs.append((family, words[at:at + size]))
        for _ in range(1_000):
            name = " ".join(some(prose if rng.random() < 0.5 else made_up, 1, 4))
            name += str(rng.choice(["", " License", " Public License", " Software License"]))
            pairs.append((UNKNOWN, tokens(str(rng.choice(PHRASES)).format(name))))
        pairs += [(ORDINARY, words) for words in others[:2_000]]
        # Licence words scattered over a text, without the phrases, state nothing.
        pairs += [(ORDINARY, [w for word in some(vocabulary, 1, 9) for w in (word, "")]) for _ in range(1_000)]
        return (np.array([self.features(words) for _, words in pairs]),
                np.array([self.families.index(family) for family, _ in pairs]))

    def present(self, grams: set[str]) -> list[int]:
        """The columns of a paragraph's n-grams; the last column is always set."""
        return [*(self.columns[g] for g in grams if g in self.columns), len(self.columns)]

    def features(self, words: list[str]) -> np.ndarray:
        row = np.zeros(len(self.columns) + 1, np.float32)
        row[self.present(ngrams(words))] = 1
        return row

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 2.0,
            penalty: float = 1e-4) -> np.ndarray:
        """Gradient descent with momentum on the mean log loss."""
        weights = np.zeros((x.shape[1], len(self.families)), np.float32)
        speed, target = np.zeros_like(weights), np.eye(len(self.families), dtype=np.float32)[y]
        for _ in range(steps):
            slope = x.T @ (softmax(x @ weights) - target) / len(y) + penalty * weights
            speed = 0.9 * speed - rate * slope
            weights = weights + speed
        return weights

    def classify(self, text: str) -> tuple[str, float, float] | None:
        """Family, probability and overlap with its closest template; None for ordinary text.

        A single word, such as the heading "License", states nothing.
        """
        words = tokens(text)
        if len(words) < 2 or self.cues.isdisjoint(words):
            return None
        grams = ngrams(words)
        chances = softmax(self.weights[self.present(grams)].sum(0)[None] / self.temperature)[0]
        family = self.families[int(chances.argmax())]
        if family == ORDINARY:
            return None
        closest = max(overlap(grams, t) for t in self.templates[family])
        if closest < self.min_overlap and family != UNKNOWN:
            family = UNKNOWN
            closest = max(overlap(grams, t) for t in self.templates[family])
        if closest < self.min_overlap:
            return None
        return family, float(chances[self.families.index(family)]), closest

    def statements(self, text: str) -> list[tuple[int, str, float, float, str]]:
        """First line, family, probability, overlap and text of each paragraph that states a licence."""
        found, last_line = [], None
        for at, lines in paragraphs(text.split("\n")):
            while len(lines) > 1 and self.cues.isdisjoint(tokens(lines[0])):  # text before the notice
                at, lines = at + 1, lines[1:]
            if result := self.classify(" ".join(lines)):
                family, chance, closest = result
                before = found[-1] if found and last_line == at - 1 else None
                # The next sentence of a wrapped notice belongs to it.
                if (before and len(before[4].rsplit("\n", 1)[-1]) in WRAPPED
                        and (family in (before[1], UNKNOWN) or before[1] == UNKNOWN)):
                    named = before[1] if family == UNKNOWN else family
                    found[-1] = (before[0], named, max(before[2], chance), max(before[3], closest),
                                 "\n".join([before[4], *lines]))
                else:
                    found.append((at, family, chance, closest, "\n".join(lines)))
                last_line = at + len(lines) - 1
        return found


def paragraphs(lines: list[str]):
    """The number of the first line and the lines of each paragraph, with wrapped lines joined."""
    start = 0
    for i, line in enumerate(lines):
        runs_on = (len(line) in WRAPPED and not line.rstrip(" */\r").endswith((".", "!", "?", ":", ";"))
                   and i + 1 < len(lines) and lines[i + 1].strip())
        if not runs_on:
            yield start, lines[start:i + 1]
            start = i + 1


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_classifier(docs: DataFrame, documents: int = SAMPLED_DOCUMENTS) -> ParagraphClassifier:
    """Train on the notices and on passages of about ``documents`` documents, three from anywhere in each.

    Copies of a text count once.
    """
    share = min(1.0, documents / max(1, docs.count()))
    code = F.xxhash64("text")
    sample = docs.where(F.pmod(code, F.lit(1 << 30)) < int(share * (1 << 30))).select(
        code.alias("code"), word_array(F.col("text")).alias("words"))
    place = F.pmod(F.xxhash64("code", "draw"), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)) + 1)
    passages = sample.withColumn("draw", F.explode(F.array(*map(F.lit, range(3))))).select(
        F.substring(F.array_join(F.slice("words", place.cast("int") + 1, PASSAGE_WORDS), " "), 1, 1_000)
        .alias("passage")).where("passage != ''").distinct()
    return ParagraphClassifier(sorted((r["passage"] for r in passages.collect()), key=hash_order))


def hash_order(text: str) -> int:
    """An order that has nothing to do with the alphabet and is the same in every run."""
    return xxhash.xxh64_intdigest(text)


def find_licences(docs: DataFrame, classifier: ParagraphClassifier) -> DataFrame:
    """One row for each paragraph that states a licence.

    A paragraph is a line, or several where a notice was wrapped. Returns doc, line (the
    first, from 0), family, probability, overlap (with the closest template) and
    paragraph. Licences of no listed family are ``unknown``. Null and empty texts and
    empty tables give no rows; repeated rows give repeated results.
    """
    names = ["doc", "line", "family", "probability", "overlap", "paragraph"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()]

    def scan(batches):
        for batch in batches:
            found = [(doc, *statement)
                     for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                     for statement in classifier.statements(text)]
            yield pa.record_batch([pa.array([r[i] for r in found], t) for i, t in enumerate(types)], names=names)

    return identified(docs).where("body is not null").select("doc", F.col("body").cast("string")).mapInArrow(
        scan, "doc bigint, line int, family string, probability double, overlap double, paragraph string")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements with document, line, family and the evidence."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_licences(docs, train_classifier(docs))
    return found.select(original_id(F.col("doc")).alias("doc_id"), "line", "family", "probability", "overlap",
                        "paragraph")
