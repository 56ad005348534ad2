"""Many license notices in one text are found in time, none overlapping."""

from __future__ import annotations

import random
import time

from salesmart.llm.licenses import _best


def test_overlaps_are_resolved_in_time():
    r = random.Random(1)
    lengths = [5, 9, 30]
    few = [(r.randrange(2), r.randrange(3), r.randrange(400), r.choice([0.7, 0.9, 1.0])) for _ in range(300)]
    taken, expected = [], []
    for row, notice, start, share in sorted(few, key=lambda f: (-f[3], -lengths[f[1]], f)):
        end = start + lengths[notice]
        if share >= 0.8 and all(row != o or end <= a or start >= b for o, a, b in taken):
            taken.append((row, start, end))
            expected.append((row, notice, start, share))
    assert _best(few, lengths, 0.8) == sorted(expected)

    start = time.perf_counter()
    assert len(_best([(0, 0, 5 * n, 1.0) for n in range(100_000)], lengths, 0.8)) == 100_000
    assert time.perf_counter() - start < 20
