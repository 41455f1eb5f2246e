"""Finding licence notices in documents by their wording.

Templates are retrieved with MinHash: a text is covered by overlapping windows,
each large enough to hold a notice of its class whole, and the MinHash values of
window and template are compared band by band.  A band is one value: ordinary text
shares hardly any shingle with a notice, so longer bands would only cost recall.
The number of bands follows from the least similarity that a window with a notice
has to its template, so that such a window is retrieved with a probability of at
least 0.9999.  A retrieved notice
counts if the text there contains at least 80 per cent of the template's 5-word
shingles.  A wording of fewer than five words is one shingle of its own length.
Case and punctuation do not matter.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words
from logtally.session import python_workers_import_logtally

# The terms of Creative Commons licences by SPDX name, as written out in one version or another.
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivs", "Attribution-NoDerivatives", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivs", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-No Derivative Works"],
}
_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# SPDX names that files state in a line "SPDX-License-Identifier: ...", besides those of Creative Commons licences.
_TAGGED = (
    "0BSD AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later "
    "ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-2.0 Unlicense Zlib"
).split()
# Common notices and the opening sentences of licence texts, each with the licence's SPDX name.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    *((f"{short}GPL-{version}", f"GNU {kind}General Public License v{version}") for short, kind, versions in (("", "", ("2.0", "3.0")), ("L", "Lesser ", ("2.1", "3.0")), ("A", "Affero ", ("3.0",))) for version in versions),
    *((f"BSD-{n}-Clause", f"under the BSD {n} Clause License") for n in (2, 3)),
    ("GPL-1.0", "licensed under the GNU General Public License, version 1"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("LGPL-2.0", "licensed under the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    *((f"CC-{terms}-{version}", f"{begin} under CC {terms} {version}") for terms in _CREATIVE_COMMONS for version in _VERSIONS for begin in ("Licensed", "Released")),
    *(
        (f"CC-{terms}-{version}", f"under {article} Creative Commons {name} {version}")
        for terms, names in _CREATIVE_COMMONS.items() for name in names for version in _VERSIONS for article in ("a", "the")
    ),
    *((name, f"SPDX-License-Identifier: {name}") for name in (*_TAGGED, *(f"CC-{terms}-{version}" for terms in _CREATIVE_COMMONS for version in _VERSIONS))),
)
CONTAINMENT = 0.8
RECALL = 0.9999
# Templates are handled together with others of up to this many times their length.
CLASS_GROWTH = 1.25

FOUND = "array<struct<license: string, containment: double, first_word: bigint, n_words: bigint>>"


class TemplateClass:
    """Templates of like length, the windows that find them and the bands they are filed under.

    Their shingles have ``shingle_words`` words each.
    """

    def __init__(self, templates: list[tuple[int, np.ndarray]], containment: float, shingle_words: int):
        self.shingle_words = shingle_words
        sizes = [len(t) for _, t in templates]
        self.step = max(1, min(sizes) // 4)
        self.steps = ceil((max(sizes) + self.step - 1) / self.step)
        window = self.step * self.steps
        similarity = min(ceil(containment * n) / (window + n - ceil(containment * n)) for n in sizes)
        self.bands = 1 if similarity >= RECALL else ceil(log(1 - RECALL) / log(1 - similarity))
        self.factors = np.random.Generator(np.random.PCG64(self.bands)).integers(0, 2**31, self.bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.templates = np.array([i for i, _ in templates])
        self.smallest = np.stack([(self._short(t)[:, None] * self.factors).min(axis=0) for _, t in templates])
        self.filed = np.zeros((self.bands, 1 << 16), bool)
        self.filed[np.arange(self.bands), self.smallest.astype(np.uint16)] = True

    @staticmethod
    def _short(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(32)).astype(np.uint32)

    def near(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, end, template) of every window that shares a band with a template."""
        found = set()
        size = self.step * self.steps
        short = self._short(shingles)
        for at in range(0, len(short), 1024 * self.step):  # blocks that stay in the processor's cache
            block = short[at : at + 1024 * self.step + size - self.step]
            block = np.concatenate([block, np.repeat(block[-1:], -len(block) % self.step)])
            values = block[:, None] * self.factors
            parts = values.reshape(-1, self.step, self.bands).min(axis=1) if self.step > 1 else values
            n = max(1, len(parts) - self.steps + 1)
            smallest = parts[:n].copy() if self.steps > 1 else parts
            for i in range(1, min(self.steps, len(parts))):
                np.minimum(smallest, parts[i : i + n], out=smallest)
            hit = self.filed[np.arange(self.bands), smallest.astype(np.uint16)]
            for window in np.flatnonzero(hit.any(axis=1)) if hit.any() else ():
                for k in np.flatnonzero((self.smallest == smallest[window]).any(axis=1)):
                    start = at + int(window) * self.step
                    found.add((start, min(start + size, len(shingles)), int(self.templates[k])))
        return found


class NoticeFinder:
    def __init__(self, templates, containment: float = CONTAINMENT):
        self.containment = containment
        self.names = [name for name, _ in templates]
        # Each wording's shingles in the order of their hashes, and where each of them first stands in the wording.
        self.shingles, self.orders, by_words = [], [], {}
        for i, (_, text) in enumerate(templates):
            hashes = words.words(np.frombuffer(text.encode(), np.uint8), words.PUNCTUATION)
            distinct, first = np.unique(words.shingles(hashes), return_index=True)
            self.shingles.append(distinct)
            self.orders.append(first)
            if len(hashes):
                by_words.setdefault(min(len(hashes), words.SHINGLE_WORDS), []).append((i, distinct))
        self.classes = []
        for size, alike in by_words.items():
            group = []
            for template in sorted(alike, key=lambda t: len(t[1])):
                if group and len(template[1]) > len(group[0][1]) * CLASS_GROWTH:
                    self.classes.append(TemplateClass(group, containment, size))
                    group = []
                group.append(template)
            self.classes.append(TemplateClass(group, containment, size))

    def _passages(self, shingles: np.ndarray, rows: np.ndarray, start: int, end: int, template: int, size: int):
        """(containment, first, end) of each of the template's passages in a window.

        A passage lies in one text.  Where the wording starts again, so does the passage.
        """
        wanted, order = self.shingles[template], self.orders[template]
        at = start + np.flatnonzero(np.isin(shingles[start:end], wanted))
        if not len(at):
            return
        place = order[np.searchsorted(wanted, shingles[at])]
        again = (np.diff(rows[at]) != 0) | (np.diff(place) < -(len(wanted) // 2)) | (np.diff(place) <= 0) & (np.diff(at) >= len(wanted))
        for passage in np.split(at, np.flatnonzero(again) + 1):
            share = len(np.unique(shingles[passage])) / len(wanted)
            if share >= self.containment:
                yield share, int(passage[0]), int(passage[-1]) + size

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text (licence, containment, first word, words) of each notice, in order; of notices that overlap, the one most fully contained."""
        longest = 3 * max(map(len, self.shingles), default=0) + words.SHINGLE_WORDS
        candidates: dict[int, set] = {}
        for hashes, rows, places in words.in_blocks(texts, longest, words.PUNCTUATION):
            by_words = {size: words.shingles(hashes, size) for size in {kind.shingle_words for kind in self.classes} if size <= len(hashes)}
            for kind in self.classes:
                shingles = by_words.get(kind.shingle_words, hashes[:0])
                for start, end, template in kind.near(shingles):
                    for share, first, last in self._passages(shingles, rows, start, end, template, kind.shingle_words):
                        if rows[first] == rows[last - 1]:
                            candidates.setdefault(int(rows[first]), set()).add((share, last - first, int(places[first]), template))
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, notices in candidates.items():
            taken: list[tuple] = []
            for share, length, first, template in sorted(notices, key=lambda x: (-x[0], -x[1], x[2], x[3])):
                if all(first >= f + n or first + length <= f for _, _, f, n in taken):
                    taken.append((self.names[template], share, first, length))
            found[row] = sorted(taken, key=lambda x: x[2])
        return found


def with_licenses(docs: DataFrame, templates=TEMPLATES, text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` with ``licenses``: every licence notice in the text and where it is, in words.

    ``templates`` are (licence, wording) pairs; wordings of fewer than five words
    must appear unchanged.  Null and empty texts hold none.  Documents
    are read in place and never shuffled.
    """
    python_workers_import_logtally(docs.sparkSession)
    finder = NoticeFinder(templates, containment)
    kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("license", "containment", "first_word", "n_words"), notice)) for notice in row] for row in finder.find(texts)], kind)

    return docs.withColumn("licenses", find(F.col(text_col)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per licence notice: (id, license, containment, first_word, n_words)."""
    return with_licenses(docs, **options).select(id_col, F.inline("licenses"))
