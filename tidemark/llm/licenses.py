"""Licence notices in texts: MinHash bands over overlapping windows, then exact containment.

Texts are read in windows a quarter longer than a notice, each a quarter of a notice after the last,
so every notice lies within one. The smallest hashes of the window's word triples, two to a band, are
compared with those of each template. A whole notice makes up at least three quarters of its window, so
that 12 bands of two miss it with probability (1 - 0.75**2)**12 = 0.00005. Windows that share a band are
verified: a match holds at least ``percent`` of the template's word triples.

A licence has several templates: its text, the header for source files and short wordings. Many licences
share passages, so of matches at one place only that with the most triples counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import APART
from tidemark.llm.words import Texts, Words, hashes, mix, shingles, slices, spans

SHINGLE = 3
BANDS = 12
PERCENT = 80

# Short notices by which authors place a work under a public licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
}
# Names that follow "under the" or "terms of the" in notices.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MIT": ["MIT License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0", "CC BY 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0", "CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0", "CC BY-NC 4.0"],
    "GPL": ["GNU General Public License", "GNU GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL"],
}
GNU = {
    "GPL-2.0": ("General", "GPL", "2"),
    "GPL-3.0": ("General", "GPL", "3"),
    "LGPL-2.1": ("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General", "LGPL", "3"),
    "AGPL-3.0": ("Affero General", "AGPL", "3"),
}
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
}


def known_notices() -> Iterator[tuple[str, str]]:
    """Licence and template of all texts, headers and wordings."""
    yield from NOTICES.items()
    yield from HEADERS.items()
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        yield file.stem, file.read_text(encoding="utf-8")
    names = {name: list(wordings) for name, wordings in NAMES.items()}
    for name, (kind, short, version) in GNU.items():
        full = f"GNU {kind} Public License"
        yield name, f"redistribute it and/or modify it under the terms of the {full} as published by the Free Software Foundation, either version {version} of the License"
        yield name, f"redistribute it and/or modify it under the terms of the {full} version {version} as published by the Free Software Foundation"
        names[name] = [f"{full} version {version}", f"{full} v{version}", f"GNU {short} version {version}", f"GNU {short} v{version}", f"{short} version {version}", f"{short}v{version}", f"{short}-{version}"]
    for name, wordings in names.items():
        for wording in wordings:
            yield name, f"under the {wording}"
            yield name, f"terms of the {wording}"


class Template(NamedTuple):
    name: str
    words: int
    triples: np.ndarray


def _words(texts: Texts) -> Words:
    row, start, end = spans(texts, APART)
    return Words(row, start, end, hashes(texts.data, start, end, lower=True))


def templates(notices: Iterable[tuple[str, str]]) -> list[Template]:
    out = []
    for name, text in notices:
        data = np.frombuffer(text.encode(), np.uint8)
        found = _words(Texts(0, data, np.array([0, len(data)])))
        if len(found.row) >= SHINGLE:
            out.append(Template(name, len(found.row), np.unique(shingles(found, SHINGLE)[0])))
    return out


_SALTS = np.random.default_rng(11).integers(1, 1 << 32, (BANDS, 2), dtype=np.uint32)


def _spread(triples: np.ndarray, salt: np.uint32) -> np.ndarray:
    return (triples ^ salt) * np.uint32(0x9E3779B1)


def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second


class _Minima:
    """Smallest value of any window: a window is covered by two spans of a power of two."""

    def __init__(self, values: np.ndarray, longest: int):
        self.levels = [values]
        while 2 ** len(self.levels) <= min(longest, len(values)):
            low, width = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(low[:-width], low[width:]))

    def of(self, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Minima of windows whose lengths lie between the same powers of two."""
        level = int(length[0]).bit_length() - 1
        low = self.levels[level]
        return np.minimum(low[first], low[first + length - (1 << level)])


def _windows(row: np.ndarray, begins: np.ndarray, size: int, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """First triples and lengths of windows for a notice of ``size`` triples, by power of two; a text's last windows end with it."""
    step = max(1, size // 4)
    first = np.flatnonzero((np.arange(len(row)) - begins[row]) % step == 0)
    room = np.minimum(size + step, begins[row[first] + 1] - first)
    whole = room >= max(1, -(-percent * size // 100))
    first, room = first[whole], room[whole]
    power = np.frexp(room)[1]
    return [(first[power == p], room[power == p]) for p in np.unique(power)]


def _best(matches: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Of matches (first triple, last, triples held, percent, template) in one text, the best at each place."""
    out: list[tuple[int, int, int, int, int]] = []
    group: list[tuple[int, int, int, int, int]] = []
    end = -1
    for m in [*sorted(matches), None]:
        if group and (m is None or m[0] > end):
            chosen: list[tuple[int, int, int, int, int]] = []
            for g in sorted(group, key=lambda g: (-g[2], -g[3], g[0])):
                # Neighbours may share a few words at their edges.
                if all(2 * (min(g[1], c[1]) - max(g[0], c[0]) + 1) < min(g[1] - g[0], c[1] - c[0]) + 1 for c in chosen):
                    chosen.append(g)
            out += sorted(chosen)
            group = []
        if m is not None:
            group.append(m)
            end = max(end, m[1])
    return out


def find_notices(texts: Texts, known: list[Template], percent: int = PERCENT) -> list[tuple[int, int, int, int, int]]:
    """(row, template, first byte, byte after, percent of the template's triples) in a slice of texts."""
    found = _words(texts)
    triples, at = shingles(found, SHINGLE)
    if not len(triples) or not known:
        return []
    row, short = found.row[at], (mix(triples) >> np.uint64(32)).astype(np.uint32)
    begins = np.searchsorted(row, np.arange(len(texts.offsets)))
    targets = [(mix(t.triples) >> np.uint64(32)).astype(np.uint32) for t in known]
    sizes = sorted({t.words - SHINGLE + 1 for t in known})
    of_size = {size: [i for i, t in enumerate(known) if t.words - SHINGLE + 1 == size] for size in sizes}
    # Only windows with enough triples that any template has can hold a notice; a few bits of each tell.
    likely = np.zeros(1 << 20, bool)
    likely[np.concatenate(targets) >> np.uint32(12)] = True
    before = np.concatenate(([0], np.cumsum(likely[short >> np.uint32(12)])))
    windows = []
    for size in sizes:
        least = percent * min(len(known[i].triples) for i in of_size[size])
        for first, length in _windows(row, begins, size, percent):
            enough = 100 * (before[first + length] - before[first]) >= least
            if enough.any():
                windows.append((size, first[enough], length[enough]))
    if not windows:
        return []
    longest = max(int(length.max()) for *_, length in windows)
    alike: dict[tuple[int, int], list[np.ndarray]] = {}
    for salts in _SALTS:
        pair = [_Minima(_spread(short, salt), longest) for salt in salts]
        wanted = [_key(*(_spread(t, salt).min(keepdims=True) for salt in salts))[0] for t in targets]
        for w, (size, first, length) in enumerate(windows):
            keys = _key(*(m.of(first, length) for m in pair))
            for i in of_size[size]:
                if len(hit := np.flatnonzero(keys == wanted[i])):
                    alike.setdefault((w, i), []).append(hit)
    matches: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
    for (w, i), hits in alike.items():
        _, first, length = windows[w]
        for hit in np.unique(np.concatenate(hits)).tolist():
            a = int(first[hit])
            inside = a + np.flatnonzero(np.isin(triples[a : a + length[hit]], known[i].triples))
            held = len(np.unique(triples[inside]))
            if 100 * held >= percent * len(known[i].triples):
                matches.setdefault((int(row[a]), i), []).append((int(inside[0]), int(inside[-1]), held, 100 * held // len(known[i].triples)))
    by_row: dict[int, list[tuple[int, int, int, int, int]]] = {}
    for (r, i), places in matches.items():
        last = -1
        for a, b, held, share in sorted(places, key=lambda p: (p[0], -p[2])):
            if a > last:  # windows overlap and see the same notice
                by_row.setdefault(r, []).append((a, b, held, share, i))
                last = b
    return [(r, i, int(found.start[at[a]]), int(found.end[at[b] + SHINGLE - 1]), share) for r in sorted(by_row) for a, b, _, share, i in _best(by_row[r])]


def _scanned(known: list[Template], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                row, template, start, end, held = np.array(find_notices(texts, known, percent), np.int64).reshape(-1, 5).T
                offsets = texts.offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(texts.first + row)), pa.array([known[i].name for i in template], pa.string()), *(pa.array(x) for x in (start - offsets, end - offsets, held))],
                    ["doc_id", "license", "start_byte", "end_byte", "percent"],
                )

    return run


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, percent: int = PERCENT) -> DataFrame:
    """Each licence notice in the texts of ``docs`` (doc_id, text), with its place and how much of the template it has.

    Case, punctuation and line breaks don't matter. Null texts have no notices; templates of fewer than
    three words are not looked for.
    """
    known = templates(known_notices() if notices is None else notices.items())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scanned(known, percent), "doc_id long, license string, start_byte long, end_byte long, percent long"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licences the corpus's documents say they are."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
