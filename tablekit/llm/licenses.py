"""Find license texts in documents.

Every template is a set of runs of five words.  Overlapping windows of a text,
as long as the templates of a size class, get MinHash minima, each a band of
its own.  A window that holds four fifths of a template's runs has a similarity
of 0.32 or more with it, so with 24 bands it misses the template in less than
one of ten thousand cases.  The exact share of the template's runs in the
window then decides.  Notices of fewer than five words are a run of their own.

Licenses share much of their wording.  Where several templates match one
passage, the one with the most runs there, less those that it lacks, counts: the
words that tell versions and variants apart decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrays import mix, slices, sliding_minimum, text_buffers, windows, words
from tablekit.sources.tables import table_path

SHINGLE, BANDS = 5, 24
CONTAINED = 0.8

# Names of common licenses as notices give them.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
}
# Ways in which a notice names a license.
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}"]
# Opening paragraphs of license texts and the standard file headers.
PARAGRAPHS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "LGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
}
# All conditions of the short licenses, which often stand in files in full.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
CONDITIONS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
}

_U = np.uint64
_SEEDS = mix(np.arange(101, 101 + BANDS, dtype=np.uint64)) | _U(1)


def license_templates() -> list[tuple[str, str]]:
    """(license, text) of notices, opening paragraphs, headers and conditions."""
    notices = [(name, notice.format(title)) for name, title in NAMES.items() for notice in NOTICES]
    return notices + list(PARAGRAPHS.items()) + list(CONDITIONS.items())


def _shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words of all texts, and the text of each; runs that cross texts have -1."""
    hashes, _, _, first = words(*text_buffers(column), plain=True)
    found = windows(hashes, size)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    return found, np.where(text[: len(found)] == text[len(text) - len(found) :], text[: len(found)], -1)


class Templates:
    """Templates by size class: windows of ``width`` runs, one every ``step``, for those with more than half as many."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        found, text = _shingles(pa.array([text for _, text in templates], pa.string()))
        self.sets = [np.unique(found[text == k]) for k in range(len(templates))]
        # Notices of fewer words, by their number: the hash of each and its template.
        self.short: dict[int, dict[int, int]] = defaultdict(dict)
        for k, (_, notice) in enumerate(templates):
            size = len(words(*text_buffers(pa.array([notice], pa.string())), plain=True)[0])
            if 0 < size < SHINGLE:
                self.sets[k] = _shingles(pa.array([notice], pa.string()), size)[0]
                self.short[size].setdefault(int(self.sets[k][0]), k)
        shorter = {k for found in self.short.values() for k in found.values()}
        classes: dict[int, list[int]] = defaultdict(list)
        for k, runs in enumerate(self.sets):
            if len(runs) and k not in shorter:
                classes[1 << int(len(runs) - 1).bit_length()].append(k)
        self.classes = []
        for width, members in sorted(classes.items()):
            bands: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for seed in _SEEDS:
                keys = np.array([mix(self.sets[k] * seed).min() for k in members], np.uint64)
                order = np.argsort(keys)
                sieve = np.zeros(1 << 16, bool)
                sieve[(mix(keys) >> _U(48)).astype(np.int64)] = True
                bands.append((keys[order], np.array(members)[order], sieve))
            self.classes.append((width, max(1, width // 8), bands))

    def candidates(self, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first run, number of runs, template) of windows that share a band with a template."""
        turned = [mix(found * seed) for seed in _SEEDS]
        for width, step, bands in self.classes:
            length = width + step - 1
            seen = set()
            for values, (keys, members, sieve) in zip(turned, bands, strict=True):
                least = sliding_minimum(values, length)[::step]
                hits = np.flatnonzero(sieve[(mix(least) >> _U(48)).astype(np.int64)])
                low, high = np.searchsorted(keys, least[hits]), np.searchsorted(keys, least[hits], side="right")
                for at, a, b in zip(hits[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                    seen.update((at * step, length, int(k)) for k in members[a:b])
            yield from seen


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """License texts in ``docs`` (doc_id, text): (doc_id, license, template, containment, first_word).

    One row for each document and template, for the window that holds most of
    the template, the first of equals; ``first_word`` counts from 0.  Of
    templates that match the same passage only the one that fits best is
    returned.  Case, punctuation and white space do not matter.  Null and empty
    texts and tables hold none, rows that repeat an id are texts of their own,
    and other columns are ignored.
    """
    known = Templates(templates or license_templates())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found, text = _shingles(batch.column("text"))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for at, length, k in known.candidates(found):
                runs, owners = found[at : at + length], text[at : at + length]
                own = known.sets[k]
                hit = np.isin(runs, own) & (owners >= 0)
                for owner in set(owners[hit].tolist()):
                    mine = np.flatnonzero(hit & (owners == owner))
                    share = len(set(runs[mine].tolist())) / len(own)
                    if share >= contained:
                        best[owner, k] = max(best.get((owner, k), (0.0, 0, 0)), (share, -int(at + mine[0]), -int(at + mine[-1])))
            for size, notices in known.short.items():
                runs, owners = _shingles(batch.column("text"), size)
                for at in np.flatnonzero(np.isin(runs, np.array(list(notices), np.uint64)) & (owners >= 0)).tolist():
                    best.setdefault((int(owners[at]), notices[int(runs[at])]), (1.0, -at, -at))
            start, taken = {}, defaultdict(list)
            # Runs that a template has in common with the passage, less those that it lacks.
            fit = lambda k, share: (2 * share - 1) * len(known.sets[k])
            for (owner, k), (_, a, b) in sorted(best.items(), key=lambda x: (-fit(x[0][1], x[1][0]), -x[1][0], x[0])):
                if all(b > c or a < d for c, d in taken[owner]):
                    taken[owner].append((a, b))
                else:
                    del best[owner, k]
            if best:
                sizes = np.diff(words(*text_buffers(batch.column("text")), plain=True)[3])
                start = dict(enumerate((np.cumsum(sizes) - sizes).tolist()))
            ids = batch.column("doc_id")
            rows = [(ids[owner].as_py(), known.names[k], k, share, -at - start[owner]) for (owner, k), (share, at, _) in sorted(best.items())]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["doc_id", "license", "template", "containment", "first_word"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, license string, template int, containment double, first_word long")


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """``find_licenses`` of ``<root>/documents.parquet`` with the templates of this module."""
    return find_licenses(spark.read.parquet(table_path(root, "documents")))
