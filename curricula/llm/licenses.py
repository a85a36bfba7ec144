"""Finding license notices in texts with MinHash over overlapping windows.

Every text is covered by windows of consecutive shingles, long enough to hold a whole
notice and overlapping so far that each notice lies inside one of them. A window whose
smallest hash value equals a notice's for any of the hash functions is a candidate; the
share of the notice's shingles that the window holds then decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curricula.llm.setsketch import mix_light
from curricula.llm.tables import map_batches, read_documents
from curricula.llm.words import grams, mix, pieces, split_words, within

SHINGLE_WORDS = 2
CONTAINED = 0.85
MISS = 1e-6
# Windows begin at every fourth shingle.
STEP = 4



def _gnu(name: str, short: str, version: str) -> list[str]:
    terms = f"GNU {name} Public License"
    return [
        f"This work is licensed under the {terms}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {terms} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"{terms} as published by the Free Software Foundation; either version {version} of the License",
        f"{terms} as published by the Free Software Foundation; version {version} of the License",
        f"{terms}, version {version}", f"{terms} version {version}", f"{terms} v{version}", f"{terms} (version {version}",
        f"{short}-{version}" + ("" if "." in version else ".0"),
    ]


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"CC {short} 4.0", f"CC-{short}-4.0", f"Creative Commons {name} 4.0",
            f".org/licenses/{short.lower()}/4.0"]


# Notices as they are commonly written, by SPDX identifier where there is one. Short ones also stand
# without the verb before them and the full stop after them, as all of their shingles must be found.
NOTICES = {
    "all-rights-reserved": ["All rights reserved.", "All rights reserved"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "the MIT License", "under MIT License", "under an MIT license",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License Version 2.0",
                   "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": _gnu("General", "GPL", "2"),
    "GPL-3.0": _gnu("General", "GPL", "3"),
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2.0",
                "Mozilla Public License, version 2.0", "Mozilla Public License version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "the ISC License", "under ISC License",
    ],
    # Both BSD licenses open alike; the shorter one goes straight from its second condition to the disclaimer.
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "BSD-2-Clause": ["provided with the distribution. THIS SOFTWARE", "BSD 2-Clause", "BSD-2-Clause"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission",
                     "BSD 3-Clause", "BSD-3-Clause"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ["CC0 1.0", "CC0-1.0", ".org/publicdomain/zero/1.0"],
}

FOUND = "doc_id bigint, license string, containment double, first_word bigint, last_word bigint"


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, the text of each, and its first word there."""
    words = split_words(texts, lower=True, marks_apart=True)
    at = np.flatnonzero(within(words.first, SHINGLE_WORDS))
    owner = words.owner[at]
    return mix(grams(words.codes(), SHINGLE_WORDS)[at]), owner, at - words.first[owner]


def seeds_for(shortest: int) -> np.ndarray:
    """As many hash functions as keep the chance of missing a notice below ``MISS``.

    The worst case is the shortest notice with just ``CONTAINED`` of its shingles, in a
    window that otherwise holds foreign ones.
    """
    common = ceil(CONTAINED * shortest)
    window = STEP * (ceil(shortest / STEP) + 1)
    alike = common / (window + shortest - common)
    return mix(np.arange(1, ceil(log(MISS) / log(1 - alike)) + 1, dtype=np.uint64)) | np.uint64(1)


class Scanner:
    """Notices with their shingles and smallest hash values."""

    def __init__(self, notices: Mapping[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        values, owner, _ = shingles_of(pa.array([t for texts in notices.values() for t in texts]))
        self.sets = [np.unique(values[owner == i]) for i in range(len(self.names))]
        self.seeds = seeds_for(min(len(s) for s in self.sets))
        self.least = np.array([[mix_light(s, seed).min() for s in self.sets] for seed in self.seeds])
        self.steps = [ceil(len(s) / STEP) + 1 for s in self.sets]
        self.known = np.unique(np.concatenate(self.sets))
        self.needed = [self._telling(i) for i in range(len(self.sets))]

    def _telling(self, i: int) -> np.ndarray:
        """Shingles that tell a notice from those of other licenses that hold enough of it to pass for it."""
        own = self.sets[i]
        others = [np.setdiff1d(own, s) for name, s in zip(self.names, self.sets) if name != self.names[i]]
        return np.unique(np.concatenate([own[:0], *[o for o in others if len(own) - len(o) >= CONTAINED * len(own)]]))

    def candidates(self, values: np.ndarray) -> list[np.ndarray]:
        """For each notice, the numbers of the windows that share a smallest hash value with it.

        The hash keeps different shingles apart, so only steps with a shingle of some notice can
        share one; steps out of reach of these are not hashed.
        """
        n, reach = -(-len(values) // STEP), max(self.steps)
        steps_of = np.append(values, np.repeat(values[-1:], n * STEP - len(values))).reshape(n, STEP)
        place = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        own = np.unique(np.flatnonzero(self.known[place] == values) // STEP)
        change = np.bincount(np.maximum(own - reach + 1, 0), minlength=n + 1) - np.bincount(np.minimum(own + reach, n), minlength=n + 1)
        near = np.flatnonzero(np.cumsum(change[:n]))
        found = [np.zeros(n, bool) for _ in self.sets]
        if not len(own):
            return [np.flatnonzero(f) for f in found]
        hashed, low = steps_of[near].reshape(-1), np.full(n, 2 ** 64 - 1, np.uint64)
        for seed, least in zip(self.seeds, self.least):
            low[near] = np.minimum.reduceat(mix_light(hashed, seed), np.arange(0, len(hashed), STEP))
            lowest = low[own]
            # A window's minimum is a notice's only if one of its steps has that minimum and none is below.
            for i, (value, steps) in enumerate(zip(least, self.steps)):
                for at in own[lowest == value]:
                    start = max(0, at - steps + 1)
                    below = start + np.flatnonzero(low[start:at + steps] < value)
                    k = np.searchsorted(below, at)
                    end = below[k] - steps + 1 if k < len(below) else at + 1
                    found[i][below[k - 1] + 1 if k else start:max(end, 0)] = True
        return [np.flatnonzero(f) for f in found]

    @staticmethod
    def filled(values: np.ndarray, notice: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
        """Those of ``windows`` that hold enough of a notice's shingles, repeated ones counted each time."""
        at = windows[:, None] * STEP + np.arange(size)
        own = values[np.minimum(at, len(values) - 1)]
        known = notice[np.minimum(np.searchsorted(notice, own), len(notice) - 1)] == own
        return windows[(known & (at < len(values))).sum(axis=1) >= CONTAINED * len(notice)]

    def scan(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """``(text, license, containment, first word, last word)``: each text's best match per license."""
        values, owner, place = shingles_of(texts)
        best: dict[tuple[int, str], tuple] = {}
        if not len(values):
            return []
        for name, notice, needed, steps, windows in zip(self.names, self.sets, self.needed, self.steps, self.candidates(values)):
            for w in self.filled(values, notice, windows, steps * STEP):
                at = slice(w * STEP, (w + steps) * STEP)
                hits = np.flatnonzero(np.isin(values[at], notice)) + w * STEP
                for text in np.unique(owner[hits]):
                    own = hits[owner[hits] == text]
                    share = len(np.unique(values[own])) / len(notice)
                    row = (share, -int(place[own[0]]), int(place[own[-1]]) + SHINGLE_WORDS - 1)
                    if share >= CONTAINED and row > best.get((text, name), (0,)) and np.isin(needed, values[own]).all():
                        best[text, name] = row
        return [(int(t), name, share, -begin, end) for (t, name), (share, begin, end) in best.items()]


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> DataFrame:
    """``doc_id, license, containment, first_word, last_word``: the notices found in ``docs``.

    One row per document and license, for the place that holds most of a notice's
    two-word shingles, the first one on a tie; at least ``CONTAINED`` of them, with all that
    tell it from similar notices of other licenses. Words are
    compared without case and counted from 0, punctuation after a word apart. Texts
    without a notice, null and empty ones give no row; repeated rows repeat theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices)
        for batch in batches:
            for part in pieces(batch, "text"):
                rows = scanner.scan(part.column("text"))
                ids = part.column("doc_id")
                columns = zip(*[(ids[t].as_py(), *rest) for t, *rest in rows]) if rows else ([],) * 5
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "license", "containment", "first_word", "last_word"])
    return map_batches(docs.select("doc_id", "text"), run, FOUND)


def scan_corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the stored documents."""
    return scan_licenses(read_documents(spark, root))
