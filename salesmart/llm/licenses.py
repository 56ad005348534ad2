"""License notices in texts, found by MinHash bands over text windows.

Every window of a text is compared with all windows of the notices at once:
equal minima of a few hash functions retrieve a notice, and the share of its
word pairs that the text holds there decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import mix, shingles, steps, text_bytes, word_hashes

#: Usual wordings that put a text under a license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work",
    "All-Rights-Reserved": "Copyright. All rights reserved. No part of this work may be reproduced without permission",
}
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
    "subject to the following conditions:"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Standard license texts, headers of source files, and the shortest notice.
TEXTS = (
    ("All-Rights-Reserved", "All rights reserved"),
    ("MIT", _MIT),
    (
        "MIT",
        f"{_MIT} The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("GPL-3.0", _GNU.format("program", "General", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General", "3")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Share of a notice's word pairs that a text must hold.
CONTAINMENT = 0.8
#: Windows have 2, 4, 8, 16 or 32 word pairs.  An unchanged window always collides;
#: one in which a tenth of the pairs differ does with probability 0.999.
WINDOWS = (2, 4, 8, 16, 32)
BANDS = 6
BAND_ROWS = 2

#: Words are runs of ASCII letters and digits and of all other characters.
_LETTERS = np.arange(256) >= 0x80
for _first, _last in ("09", "AZ", "az"):
    _LETTERS[ord(_first) : ord(_last) + 1] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all adjacent word pairs, and their row."""
    return shingles(*word_hashes(_FOLD[data], offsets, _LETTERS), 2)


def band_keys(pairs: np.ndarray, windows: tuple[int, ...]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Window size, band and key of every window.  Minima over twice as many
    pairs come from two minima side by side."""
    least = [mix(pairs * np.uint64(s)).astype(np.uint32) for s in _SEEDS.tolist()]
    size = 1
    while size < max(windows) and len(least[0]) > size:
        least = [np.minimum(x[:-size], x[size:]) for x in least]
        size *= 2
        if size in windows:
            for band in range(BANDS):
                x, y = least[BAND_ROWS * band : BAND_ROWS * (band + 1)]
                yield size, band, (x * np.uint32(0x9E3779B1)) ^ (y * np.uint32(0x85EBCA77)) ^ np.uint32(band * 97 + size)


class Notices:
    """Band keys of all windows of the notices, and their word pairs."""

    def __init__(self, notices: Iterable[tuple[str, str]]):
        self.names, wordings = map(list, zip(*notices, strict=True))
        pairs, row = _pairs(*text_bytes(pa.array(wordings, pa.string())))
        self.pairs = [pairs[row == i] for i in range(len(self.names))]
        keys: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for i, own in enumerate(self.pairs):
            best = max([w for w in WINDOWS if w <= len(own)], default=0)
            if not best:
                raise ValueError(f"the notice {self.names[i]} has fewer than {WINDOWS[0] + 1} words")
            for size, band, found in band_keys(own, (best,)):
                keys.setdefault((size, band), []).extend((int(k), i, at) for at, k in enumerate(found))
        self.windows = tuple(sorted({size for size, _ in keys}))
        self.keys = {}
        for place, entries in keys.items():
            entries.sort()
            seen = np.zeros(1 << 16, bool)
            table = np.array(entries, np.int64)
            seen[table[:, 0] & 0xFFFF] = True
            self.keys[place] = seen, table

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Row, notice, first word and containment of every notice found."""
        pairs, row = _pairs(data, offsets)
        candidates = set()
        for size, band, keys in band_keys(pairs, self.windows):
            if (size, band) not in self.keys:
                continue
            seen, table = self.keys[size, band]
            at = np.flatnonzero(seen[keys & np.uint32(0xFFFF)])
            low, high = (np.searchsorted(table[:, 0], keys[at], side) for side in ("left", "right"))
            for place, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                candidates.update((int(notice), place - int(offset)) for _, notice, offset in table[a:b])
        begins = np.searchsorted(row, np.arange(len(offsets)))
        found = []
        for notice, start in candidates:
            own = self.pairs[notice]
            r = int(row[min(max(start + len(own) // 2, 0), len(row) - 1)])
            slack = 1 + len(own) // 8
            low = max(start - slack, int(begins[r]))
            here = pairs[low : min(start + len(own) + slack, begins[r + 1])]
            held = np.flatnonzero(np.isin(here, own))
            if len(held):
                first = int(held[0])
                start = low + first - int(np.flatnonzero(own == here[first])[0])
                found.append((r, notice, max(start - int(begins[r]), 0), float(np.isin(own, here).mean())))
        return found


def _best(found: list[tuple[int, int, int, float]], lengths: list[int], least: float) -> list[tuple[int, int, int, float]]:
    """Of notices that overlap in a text, the one that it holds most of."""
    out: list[tuple[int, int, int, float]] = []
    taken: dict[int, list[tuple[int, int]]] = {}
    for r, notice, start, share in sorted(found, key=lambda f: (-f[3], -lengths[f[1]], f)):
        end = start + lengths[notice]
        # Spans taken so far lie apart and in order, so only the two beside it can overlap.
        spans = taken.setdefault(r, [])
        at = bisect_left(spans, (start,))
        if share >= least and (at == 0 or spans[at - 1][1] <= start) and (at == len(spans) or end <= spans[at][0]):
            spans.insert(at, (start, end))
            out.append((r, notice, start, share))
    return sorted(out)


def license_notices(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: dict[str, str] | None = None,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per notice that a text holds: its id, ``license``,
    ``start_word`` (runs of letters and digits, from 0) and ``containment``.

    Case and punctuation make no difference.  Where notices overlap, the most
    complete one counts, then the longest.  Null texts and texts without a
    notice have no row; equal rows have equal results.  Other columns are not
    read.
    """
    index = Notices(notices.items() if notices else [*NOTICES.items(), *TEXTS])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in steps(batches, "text"):
            found = _best(index.find(data, offsets), [len(p) + 1 for p in index.pairs], containment)
            if found:
                row, notice, start, share = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(row)), pa.array([index.names[n] for n in notice]), pa.array(start, pa.int64()), pa.array(share)],
                    names=["id", "license", "start_word", "containment"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, license string, start_word long, containment double").withColumnRenamed("id", id_column)
