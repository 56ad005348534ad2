"""Seeds of passages survive packing, are tied to the first text with them,
and long stretches align exactly.  All numbers are random."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import passages


@pytest.mark.parametrize("first_row", [0, 5 << 33])
def test_packets_keep_every_seed(first_row):
    r = np.random.default_rng(1)
    seeds = r.integers(0, 2**64, 5000, np.uint64, endpoint=False)
    row, place = np.sort(r.integers(0, 90, 5000)) + first_row, r.integers(0, 70_000, 5000)
    packets = [*passages.pack_seeds(seeds, row, place, 7)]
    assert [p[0] for p in packets] == [*range(7)]
    found = {x for _, base, data in packets for x in zip(*(c.tolist() for c in passages.unpack_seeds(base, data)), strict=True)}
    assert found == set(zip(seeds.tolist(), row.tolist(), place.tolist(), strict=True))


def test_seeds_are_tied_to_their_first_text(monkeypatch):
    """Rows of several stored parts, whose numbers lie far apart, in small packets."""
    monkeypatch.setattr(passages, "PACKED_SEEDS", 40)
    r = np.random.default_rng(2)
    rows = [(part << 33) + n for part in range(4) for n in range(30)]
    texts = {row: r.integers(0, 60, r.integers(5, 40)).astype(np.uint32) for row in rows}
    batch = pa.RecordBatch.from_arrays([pa.array(rows), pa.array([texts[x].tobytes() for x in rows])], names=["row", "words"])
    packets = [tuple(p.values()) for b in passages._seeds(1, 1, 50, 3)([batch]) for p in b.to_pylist()]
    packets.sort(key=lambda p: p[:2])
    ordered = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packets, strict=True)], names=["range", "row", "seeds"])
    found = {tuple(x.values()) for b in passages._matches([ordered]) for x in b.to_pylist()}
    first: dict[int, tuple[int, int]] = {}
    expected = set()
    for row in rows:
        for place, word in enumerate(texts[row].tolist()):
            hub = first.setdefault(word, (row, place))
            if hub[0] != row:
                expected.add((row, hub[0], place, hub[1], False))
    assert found == expected


def test_equal_words_of_long_stretches():
    r = np.random.default_rng(3)
    for n, m, of in ((0, 5, 3), (7, 9, 3), (60, 45, 9), (300, 280, 40)):
        x, y = r.integers(0, of, n), r.integers(0, of, m)
        line = [0] * (m + 1)
        for word in x:
            line = [0, *_next(line, word, y)]
        assert passages._equal_words(x, y) == line[-1] or 2 * (n == m and int((x == y).sum())) >= n
    x = r.integers(0, 10**6, 30_000)
    y = np.delete(x, r.integers(0, 30_000, 3000))
    assert passages._equal_words(x, y) == len(y)


def _next(line, word, y):
    last = 0
    for k, other in enumerate(y):
        last = max(last, line[k + 1], line[k] + (other == word))
        yield last
