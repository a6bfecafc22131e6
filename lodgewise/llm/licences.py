"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams tells the
licence families and an unknown class apart.  It is trained on pieces of the
families' standard notices and, for the unknown class, on paragraphs of
``SAMPLED_DOCS`` documents.  Half of those paragraphs are held back to calibrate
the probability that a family must reach.  What is judged is the stretch of a
paragraph that matches the notices best, so a notice may stand among other words.
A prediction counts when the word pairs of the stretch are also found in a family's notices.
The family that has most of them is the answer, so words such as "Lesser" or a version decide
between families with nearly the same notice.  When they leave several families of
one group, the group is the answer: a line that all BSD licences share is ``bsd``.

Paragraphs are the lines of a text.  Null and empty texts have none, and an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.sources.tables import read_table

UNKNOWN = "unknown"
SAMPLED_DOCS = 300
SAMPLED_LINES = 2_000
PIECES_PER_FAMILY = 250
CONFIRMED = 0.6
SHORTEST = 4
STRIPPED = ".,;:!?()[]{}<>\"'*#/-"

# Standard notices of each family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "lgpl-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "gpl-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "bsd-2-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "bsl-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
        "SPDX-License-Identifier: BSL-1.0",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "cc-by-3.0": [
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    ],
    "cc-by-sa-3.0": [
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ],
}


def group_of(family: str) -> str:
    """Families of one group differ by version or by a clause: ``gpl-2.0`` and ``gpl-3.0`` are ``gpl``."""
    return family.split("-")[0]


def _words(line: str) -> list[str]:
    return [w for w in (x.strip(STRIPPED) for x in line.lower().split()) if w]


class LicenceModel:
    """Classifier weights, the families' word pairs and the calibrated threshold."""

    def __init__(self, other_lines: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.families = [*NOTICES, UNKNOWN]
        notices = {f: [_words(n) for n in found] for f, found in NOTICES.items()}
        self.ids = {w: i for i, w in enumerate(sorted({w for found in notices.values() for n in found for w in n}))}
        pairs = {f: {self.ids[a] * len(self.ids) + self.ids[b] for n in found for a, b in zip(n, n[1:])} for f, found in notices.items()}
        # Pairs such as "of the" that other text has too prove nothing.
        template = set().union(*pairs.values())
        self.pairs = self.template = np.array(sorted(template))
        others = [_words(x) for x in other_lines]
        # A notice in the sample must not count as other text.
        others = [x for x in others if self.stretch(self.coded([x])[0]) is None]
        plain = {self.ids[a] * len(self.ids) + self.ids[b] for x in others for a, b in zip(x, x[1:]) if a in self.ids and b in self.ids}
        self.pairs = np.array(sorted(template - plain))
        self.in_family = np.array([[p in pairs[f] for f in NOTICES] for p in self.pairs.tolist()])
        # Training pieces: a notice as a whole, or a stretch of at least six of its words.
        lines, labels = [], []
        for k, found in enumerate(notices.values()):
            for _ in range(PIECES_PER_FAMILY):
                n = found[rng.integers(len(found))]
                size = len(n) if len(n) <= 6 or rng.random() < 0.5 else int(rng.integers(6, len(n) + 1))
                at = int(rng.integers(len(n) - size + 1))
                lines.append(n[at:at + size])
                labels.append(k)
        lines += others[::2]
        labels += [len(NOTICES)] * len(others[::2])
        x, y = self.features(*self.coded(lines)), np.eye(len(self.families))[labels]
        weights = np.zeros((x.shape[1], len(self.families)))
        for _ in range(300):  # gradient descent with a small penalty
            weights += 3.0 * (x.T @ (y - self._softmax(x @ weights)) / len(x) * 10 - 1e-4 * weights)
        self.weights = weights
        held_back = 1 - self.probabilities(*self.coded(others[1::2]))[:, -1] if len(others) > 1 else np.zeros(1)
        self.threshold = float(np.clip(np.quantile(held_back, 0.999), 0.5, 0.9))

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def coded(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Word ids (-1: not in any notice) of all lines, and the number of words of each."""
        return np.array([self.ids.get(w, -1) for line in lines for w in line], np.int64), np.array([len(x) for x in lines], np.int64)

    def _found_pairs(self, words: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lines and table places of the word pairs that occur in notices."""
        both = np.flatnonzero((words[1:] >= 0) & (words[:-1] >= 0) & (line[1:] == line[:-1])) if len(words) > 1 else np.zeros(0, np.int64)
        key = words[both] * len(self.ids) + words[both + 1]
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        hit = self.pairs[at] == key
        return line[both[hit]], at[hit]

    def features(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per line: shares of its words and word pairs, of unknown words, and a constant."""
        line = np.repeat(np.arange(len(counts)), counts)
        x = np.zeros((len(counts), len(self.ids) + len(self.pairs) + 2))
        share = 1.0 / np.maximum(counts, 1)
        known = words >= 0
        np.add.at(x, (line[known], words[known]), share[line[known]])
        of, pair = self._found_pairs(words, line)
        np.add.at(x, (of, len(self.ids) + pair), share[of])
        x[:, -2] = np.bincount(line[~known], minlength=len(counts)) * share
        x[:, -1] = 1.0
        return x

    def probabilities(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._softmax(self.features(words, counts) @ self.weights)

    def stretch(self, words: np.ndarray) -> tuple[int, int] | None:
        """The words of a line that match the notices best, or None if too few do.

        Pairs that other text has too count neither for nor against.
        """
        both = (words[1:] >= 0) & (words[:-1] >= 0)
        key = np.where(both, words[:-1] * len(self.ids) + words[1:], -1)
        worth = np.where(np.isin(key, self.pairs), 1 - CONFIRMED, np.where(np.isin(key, self.template), 0.0, -CONFIRMED))
        sums = np.append(0.0, np.cumsum(worth))
        gain = sums - np.minimum.accumulate(sums)
        end = len(worth) - int(np.argmax(gain[::-1]))
        begin = int(np.argmin(sums[:end + 1]))
        if gain[end] <= 0 or end - begin < min(SHORTEST, len(worth)):
            return None
        return begin, end + 1

    def confirmation(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Share of each line's telling word pairs that each family's notices have."""
        line = np.repeat(np.arange(len(counts)), counts)
        of, pair = self._found_pairs(words, line)
        shared = np.stack([np.bincount(of, self.in_family[pair, k], len(counts)) for k in range(len(NOTICES))], axis=1)
        key = np.where((words[1:] >= 0) & (words[:-1] >= 0), words[:-1] * len(self.ids) + words[1:], -1)
        common = (line[1:] == line[:-1]) & np.isin(key, self.template) & ~np.isin(key, self.pairs)
        telling = counts - 1 - np.bincount(line[1:][common], minlength=len(counts))
        return shared / np.maximum(telling, 1)[:, None]

    def named(self, backed: np.ndarray, chance: np.ndarray) -> list[str]:
        """The family with most of each line's word pairs, or the group of those that share the first place."""
        names = []
        for backing, likely in zip(backed, chance):
            first = np.flatnonzero(backing >= backing.max() - 1e-9)
            groups = {group_of(self.families[k]) for k in first}
            names.append(groups.pop() if len(first) > 1 and len(groups) == 1 else self.families[first[likely[first].argmax()]])
        return names


def _scan(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    m: LicenceModel = model.value
    for ids, texts in text_runs(batches):
        split = pc.split_pattern(texts, "\n")
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        cut = pc.utf8_split_whitespace(pc.utf8_lower(pc.list_flatten(split)))
        counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(cut).dictionary_encode()
        bare = [w.strip(STRIPPED) for w in coded.dictionary.to_pylist()]
        words = np.array([m.ids.get(w, -1) if w else -2 for w in bare], np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        line = np.repeat(np.arange(len(counts)), counts)[words > -2]
        words, counts = words[words > -2], np.bincount(line, minlength=len(counts))
        # Only lines with word pairs of the notices can hold one.
        begins = np.cumsum(counts) - counts
        able, cuts = [], []
        for k in np.unique(m._found_pairs(words, np.repeat(np.arange(len(counts)), counts))[0]).tolist():
            row = words[begins[k]:begins[k] + counts[k]]
            if found := m.stretch(row):
                able.append(k)
                cuts.append(row[found[0]:found[1]])
        if not able:
            continue
        words, counts = np.concatenate(cuts), np.array([len(c) for c in cuts], np.int64)
        backed, chance = m.confirmation(words, counts), m.probabilities(words, counts)
        backing, top = backed.max(axis=1), 1 - chance[:, -1]
        good = (top >= m.threshold) & (backing >= CONFIRMED)
        at = np.array(able, np.int64)[good]
        doc = np.repeat(np.arange(len(ids)), per_text)[at]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(at - (np.cumsum(per_text) - per_text)[doc]),
            pa.array(m.named(backed[good], chance[good]), pa.string()), pa.array(top[good]), pa.array(backing[good])],
            ["doc_id", "paragraph", "family", "probability", "template_match"])


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (line number from 0), family (or its group),
    probability (that it is a notice at all) and template_match."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sample = docs.filter("text is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCS).select("text").collect()
    lines = [x for r in sample for x in r["text"].split("\n") if len(x.split()) > 2][:SAMPLED_LINES]
    model = docs.sparkSession.sparkContext.broadcast(LicenceModel(lines))
    return docs.mapInArrow(lambda b: _scan(b, model), "doc_id bigint, paragraph bigint, family string, probability double, template_match double")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, root, "documents", ["doc_id", "text"]))
