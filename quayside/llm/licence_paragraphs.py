"""Licence statements in documents, found by a trained paragraph classifier.

Sparse counts of words and word pairs feed a multinomial logistic regression over
licence families and the class "none of these". It is trained on varied copies of the
statements below and on a bounded sample of the corpus's own paragraphs. Half of the
examples set the temperature that calibrates its probabilities. A prediction counts
only if the paragraph also holds most of a known statement of that family. Versions and
variants (Lesser, Affero, NonCommercial and so on) are read from the words themselves, so
close relatives are told apart; a licence named without its version is reported without one.

Paragraphs are lines; a line of over ``LONGEST`` words is read sentence by sentence.
Sentences that run over several lines, also in comments of source code, are read as well.
Defined cases: null and empty texts have no paragraphs; a document with a statement
twice gives two rows; an empty table gives none; extra columns are ignored.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import WordHashes, documents, mix, text_bytes

BUCKETS = 1 << 15
LONGEST = 60
#: At most so many corpus paragraphs are examples of "none of these".
OTHERS = 4_000
VARIANTS = 40
LEAST_PROBABILITY = 0.5
LEAST_MATCH = 0.7

#: Short statements by which works name their licence, per family.
STATEMENTS = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "SPDX-License-Identifier: MIT"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GPL version 2.", "Released under the GPLv3.", "Released under the LGPL version 3.", "Released under the AGPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later", "SPDX-License-Identifier: AGPL-3.0-only"],
    "bsd": [
        "Released under the BSD 3-Clause License.", "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "cc0": [
        "Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC"],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0"],
    "unlicense": [
        "Released under the Unlicense.", "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense"],
    "bsl": [
        "Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: BSL-1.0"],
    "zlib": [
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions.",
        "SPDX-License-Identifier: Zlib"],
    "artistic": [
        "Licensed under the Artistic License 2.0.", "SPDX-License-Identifier: Artistic-2.0"],
    "ofl": [
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.", "SPDX-License-Identifier: OFL-1.1"],
    "eupl": [
        "Licensed under the European Union Public Licence, version 1.2.", "Licensed under the EUPL, version 1.2.",
        "SPDX-License-Identifier: EUPL-1.2"],
}
#: The words that name a family. A statement that has such words in it counts only with one of them.
NAMES = {
    "apache": "apache", "gpl": "gnu|[al]?gpl(?=v?[1-3]?\\b)", "mpl": "mozilla|mpl", "cc": "creative commons|cc(?= by)",
    "cc0": "cc0|waived", "epl": "eclipse|epl", "bsl": "boost|bsl", "artistic": "artistic", "ofl": "open font|ofl",
    "eupl": "european union|eupl", "mit": "mit|hereby granted free of charge|obtaining a copy", "bsd": "bsd|redistribution",
    "isc": "isc|with or without fee", "unlicense": "unlicense|unencumbered", "zlib": "zlib|granted to anyone"}
#: A word of every name above; text without any of them names no licence and needs no classifier.
CUES = re.compile(
    rb"(?<![a-z0-9])(?:apache|gnu|[al]?gpl|mozilla|mpl|creative|cc|waived|eclipse|epl|boost|bsl|artistic|font|ofl|european|"
    rb"eupl|mit|hereby|obtaining|bsd|redistribution|isc|fee|unlicense|unencumbered|zlib|granted)", re.I)
VERSIONED = frozenset("apache gpl mpl cc epl bsl artistic ofl eupl".split())
VERSION = re.compile(r"\b(?:version|v) ?(\d)(?: (\d))?\b|(?:gpl|[a-z]) ?v?(\d)(?: (\d))?\b")
#: Sentences that speak of licences without granting one.
MENTIONS = [
    "The driver lost his licence after the accident.", "A fishing license is required in this county.",
    "The software license agreement was signed by both parties last year.", "She studied at MIT before moving.",
    "The Apache helicopter was released under new command.", "Version 3 of the report is under review.",
    "General public opinion is that the terms are unfair.", "All rights reserved.",
    "The museum works under a licence from the city.", "You may not use this road without permission."]
FAMILIES = [*STATEMENTS, None]
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
SENTENCE_END = re.compile(rb"(?<=[.!?])(?<! v\.) +")
#: What begins or ends a line of a comment or a quotation.
COMMENT_MARKS = re.compile(
    rb"^\s*(?:(?:/\*+|\*+/?|//+[/!]?|#+|--+|;+|%+|<!--+|>+|\"\"\"|'''|dnl\b|rem\b)\s*)?|\s*(?:\*+/|--+>|\*+)?\s*$", re.I)


def paragraphs(text: bytes) -> Iterator[bytes]:
    for line in text.split(b"\n"):
        if line.count(b" ") < LONGEST:
            if line.strip():
                yield line
        else:
            yield from filter(bytes.strip, SENTENCE_END.split(line))


def wrapped_sentences(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Sentences that run over several paragraphs, with the numbers of the first and last one.

    Blank lines and lines with a comment mark only end a sentence."""
    number, size, starts, pieces = 0, 0, [], []
    for line in [*text.split(b"\n"), b""]:
        own = list(paragraphs(line))
        if COMMENT_MARKS.sub(b"", line):
            for piece in own:
                starts.append(size)
                pieces.append(b" ".join(COMMENT_MARKS.sub(b"", piece).split()) + b" ")
                size += len(pieces[-1])
        else:
            at, joined = 0, b"".join(pieces)
            for end in [*(found.end() for found in SENTENCE_END.finditer(joined)), len(joined)]:
                first, last = bisect_right(starts, at) - 1, bisect_left(starts, end) - 1
                if last > first >= 0:
                    yield number - len(starts) + first, number - len(starts) + last, joined[at:end].strip()
                at = end
            size, starts, pieces = 0, [], []
        number += len(own)


def features(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all texts in a row, and where each text starts.

    Every text begins with a mark of its own, so that none is empty.
    """
    split = [[b"\n", *WORD.findall(text.lower())] for text in texts]
    lengths = np.array([len(own) for own in split])
    values = hashes.of([word for own in split for word in own])
    pairs = mix(values * np.uint64(0x9E3779B97F4A7C15) + np.roll(values, -1))
    ends = np.cumsum(lengths)
    pairs[ends - 1] = values[ends - 1]  # no pair reaches into the next text
    buckets = np.stack([values, pairs], 1).ravel() % np.uint64(BUCKETS)
    return buckets.astype(np.int64), 2 * (ends - lengths)


@dataclass
class ParagraphModel:
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        size = np.diff(np.r_[starts, len(buckets)])[:, None]
        return np.add.reduceat(self.weights[buckets], starts) / np.sqrt(size)

    def probabilities(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        scaled = self.logits(buckets, starts) / self.temperature
        scaled = np.exp(scaled - scaled.max(1, keepdims=True))
        return scaled / scaled.sum(1, keepdims=True)


def fit(texts: list[bytes], labels: np.ndarray, steps: int = 150) -> ParagraphModel:
    """Logistic regression by gradient steps on every other text, calibrated on the rest."""
    hashes = WordHashes()
    model = ParagraphModel(np.zeros((BUCKETS, len(FAMILIES)), np.float32))
    buckets, starts = features(texts[::2], hashes)
    size = np.diff(np.r_[starts, len(buckets)])
    truth = np.eye(len(FAMILIES))[labels[::2]]
    share = truth / truth.sum(0).clip(1)  # every family weighs the same
    used, place = np.unique(buckets, return_inverse=True)
    for _ in range(steps):
        error = share.sum(1, keepdims=True) * (truth - model.probabilities(buckets, starts))
        each = np.repeat(error / np.sqrt(size)[:, None], size, axis=0)
        step = np.stack([np.bincount(place, each[:, k], len(used)) for k in range(len(FAMILIES))], 1)
        model.weights[used] += 5 * step - 1e-4 * model.weights[used]
    held_out, truth = features(texts[1::2], hashes), labels[1::2]

    def loss(temperature: float) -> float:
        scores = ParagraphModel(model.weights, temperature).probabilities(*held_out)
        return -np.log(scores[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = min((0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0), key=loss)
    return model


def examples(others: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Varied copies of the statements with their family, and paragraphs of none, shuffled."""
    rng, rows = random.Random(1), []
    for label, family in enumerate(FAMILIES):
        for statement in STATEMENTS.get(family, MENTIONS):
            for _ in range(VARIANTS):
                words = statement.split()
                kept = [w for w in words if len(words) < 6 or rng.random() > 0.08]
                lead = rng.choice(["", "", "", "Note: ", "(c) 2020 The authors. ", "* ", "This text is "])
                rows.append(((lead + " ".join(kept)).encode(), label))
    rows += [(text, len(FAMILIES) - 1) for text in others]
    rng.shuffle(rows)
    return [text for text, _ in rows], np.array([label for _, label in rows])


def statement_match(text: bytes, family: str) -> float:
    """The greatest share of a statement's words and word pairs that the paragraph holds."""
    def parts(words: list[bytes]) -> set:
        return {*words, *zip(words, words[1:], strict=False)}

    own = parts(WORD.findall(text.lower()))
    known = (parts(WORD.findall(s.lower().encode())) for s in STATEMENTS[family])
    return max(len(statement & own) / len(statement) for statement in known)


def licence_name(text: bytes, family: str) -> str | None:
    """The licence with its variant and version as the text words them; none if it names another."""
    words = b" ".join(WORD.findall(text.lower())).decode(errors="replace")
    named = re.search(rf"\b(?:{NAMES[family]})", words)
    if not named:
        return None
    after, name = words[named.start():], family
    if family == "gpl":
        near = after[:60]
        name = ("agpl" if re.match(r"agpl|gnu (?:affero|agpl)", near) else
                "lgpl" if re.match(r"lgpl|gnu (?:lesser|library|lgpl)", near) else "gpl")
    elif family == "cc":
        terms = re.match(r"(?:creative commons|cc)(?: (?:by|attribution|non ?commercial|share ?alike|no ?deriv\w*|nc|sa|nd))*", after)[0]
        name = "cc-by" + "".join(short for short, long in (
            ("-nc", r" (?:nc\b|non)"), ("-sa", r" (?:sa\b|share)"), ("-nd", r" (?:nd\b|no ?deriv)")) if re.search(long, terms))
    elif family == "cc0":
        return "cc0-1.0"
    if family in VERSIONED and (found := VERSION.search(after) or VERSION.search(words)):
        name += f"-{found[1] or found[3]}.{found[2] or found[4] or 0}"
    return name


def corpus_paragraphs(docs: DataFrame) -> list[bytes]:
    """A sample of at most ``OTHERS`` lines that match no statement."""
    lines = (docs.select(F.explode(F.split("text", "\n")).alias("line")).filter("trim(line) != ''")
             .orderBy(F.xxhash64("line"), "line").limit(OTHERS))
    found = [row.line.encode() for row in lines.collect()]
    return [text for text in found
            if max(statement_match(text, family) for family in STATEMENTS) < LEAST_MATCH]


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per licence statement: ``doc_id``, ``paragraph`` (its number in the text),
    ``licence``, calibrated ``probability``, ``match`` with a known statement and ``text``."""
    model = docs.sparkSession.sparkContext.broadcast(fit(*examples(corpus_paragraphs(docs))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc, text in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                own = list(paragraphs(text))
                if not own:
                    continue
                spans = [(number, number) for number in range(len(own))]
                for first, last, sentence in wrapped_sentences(text):
                    spans.append((first, last))
                    own.append(sentence)
                named = [number for number, piece in enumerate(own) if CUES.search(piece)]
                if not named:
                    continue
                spans, own = [spans[number] for number in named], [own[number] for number in named]
                found: list[tuple[int, int, str]] = []
                scores = model.value.probabilities(*features(own, hashes))
                best = scores[:, :-1].argmax(1)
                for number in np.flatnonzero(scores[np.arange(len(own)), best] >= LEAST_PROBABILITY):
                    family = FAMILIES[best[number]]
                    match = statement_match(own[number], family)
                    family = licence_name(own[number], family)
                    first, last = spans[number]
                    # A sentence over several lines tells nothing new if one of them says it all.
                    if family and match >= LEAST_MATCH and not any(
                            first <= b and a <= last and name == family for a, b, name in found if first < last):
                        found.append((first, last, family))
                        rows.append((doc, first, family, float(scores[number, best[number]]), match,
                                     own[number].decode(errors="replace").strip()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()])],
                names=["doc_id", "paragraph", "licence", "probability", "match", "text"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        scan, "doc_id long, paragraph long, licence string, probability double, match double, text string")


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence statements of all documents."""
    return find_licences(documents(spark, sf_dir))
