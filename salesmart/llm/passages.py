"""Passages that documents share, found by chaining common word sequences.

Short word sequences that two documents share are seeds.  Seeds that follow
each other in both documents at similar distances form a chain, and aligning
the words along a chain shows where the common passage begins and ends, even
if some of its words differ.  A seed over a long window is a chain by itself: it
finds passages whose short sequences also stand in various other documents.
Where the first document with a long seed has too little of the passage, the
others are compared by whole runs of the least length around that seed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch, scratch
from salesmart.llm.words import mix, pack, shingles, steps, word_hashes
from salesmart.operators.joins import join_small
from salesmart.operators.keys import estimated_bytes
from salesmart.session import shuffle_partitions

#: Words of a seed; of this many consecutive ones the least hash is taken, so
#: every common run of 8 words has a common seed.  Passages in which a fifth of
#: the words differ then have two common seeds in more than 99 of 100 cases.
SEED_WORDS = 5
WINNOW = 4
#: A passage has this many equal words, and this share of its words is equal.
MIN_WORDS = 50
IDENTITY = 0.8
#: Words of a long seed, as a share of the least words of a passage.  So many
#: are picked that every common run of that many words has one.
LONG_SEED = 0.8
#: Cost of each word between two seeds of a chain, against 1 for each seed.
GAP_COST = 1 / 64
#: Seeds that travel together, and that are matched at a time.
PACKED_SEEDS = 1_000_000
#: Bytes of packed words whose seeds one range of seeds holds at most.
RANGE_BYTES = 64 << 20


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in steps(batches, "text"):
        words, row = word_hashes(data, offsets)
        packed = pack(words.astype(np.uint32), row, part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column("id"), packed], names=["id", "words"])


def _picked(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash of every ``window`` consecutive ones."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def long_words(size: int, min_words: int) -> int:
    """Words of a long seed."""
    return max(int(LONG_SEED * min_words), size)


def pick_seeds(words: np.ndarray, size: int, window: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of one text's seeds, at every place where they stand,
    and whether they are long ones."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes, _ = shingles(words.astype(np.uint64), np.zeros(len(words), np.int64), size)
    places = _picked(hashes, window)
    long = long_words(size, min_words)
    count = len(words) - long + 1
    if count < 1:
        return hashes[places], places, np.zeros(len(places), bool)
    joined = np.full(count, long, np.uint64)
    for at in (*range(0, long - size, size), long - size):
        joined = mix(joined + hashes[at : at + count])
    wide = _picked(joined, min_words - long + 1)
    return np.append(hashes[places], joined[wide]), np.append(places, wide), np.arange(len(places) + len(wide)) >= len(places)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes side by side, then the second ones, and
    so on: bytes that are all zero take no room once compressed."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _numbers(data: np.ndarray, kind: type) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def pack_seeds(seeds: np.ndarray, row: np.ndarray, place: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes]]:
    """Seeds in one packet for each range of their values, as the steps from
    one to the next.  A packet has its range, its first row and its bytes."""
    order = np.argsort(seeds, kind="stable")
    seeds, base = seeds[order], int(row.min())
    row, place = (row[order] - base).astype(np.uint32), place[order].astype(np.uint32)
    which = (seeds >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(which[1:] != which[:-1]) + 1), len(seeds)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        part = slice(start, end)
        steps_up = np.diff(seeds[part], prepend=np.uint64(0))
        yield int(which[start]), base, _planes(steps_up) + _planes(row[part]) + _planes(place[part])


def unpack_seeds(base: int, packet: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(packet, np.uint8)
    n = len(data) // 16
    seeds = np.cumsum(_numbers(data[: 8 * n], np.uint64), dtype=np.uint64)
    return seeds, _numbers(data[8 * n : 12 * n], np.uint32).astype(np.int64) + base, _numbers(data[12 * n :], np.uint32).astype(np.int64)


def _seeds(size: int, window: int, min_words: int, ranges: int):
    """The seeds of all texts in packets, each of rows that follow one another;
    the lowest bit of a place says whether the seed is a long one."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, last = [], 0, None

        def packed() -> pa.RecordBatch:
            packets = pack_seeds(*(np.concatenate(c) for c in zip(*held, strict=True)), ranges)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packets, strict=True)], names=["range", "row", "seeds"])

        for batch in batches:
            for row, words in zip(batch.column("row").to_pylist(), batch.column("words"), strict=True):
                if count > PACKED_SEEDS or (count and row != last + 1):
                    yield packed()
                    held, count = [], 0
                last = row
                hashes, places, long = pick_seeds(np.frombuffer(words.as_buffer(), np.uint32), size, window, min_words)
                held.append((hashes, np.full(len(places), row), places * 2 + long))
                count += len(places)
        if count:
            yield packed()

    return seeds


class _Hubs:
    """The first document and place of every seed of a range so far."""

    def __init__(self) -> None:
        self.seeds = np.zeros(0, np.uint64)
        self.row, self.place = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def tie(self, seeds: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tie seeds to their hubs; those of later rows come in later calls."""
        order = np.lexsort((place, row, seeds))
        seeds, row, place = seeds[order], row[order], place[order]
        new = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(seeds))))
        hub, hub_place = row[new], place[new]
        at = np.minimum(np.searchsorted(self.seeds, seeds[new]), max(len(self.seeds) - 1, 0))
        known = self.seeds[at] == seeds[new] if len(self.seeds) else np.zeros(len(new), bool)
        hub[known], hub_place[known] = self.row[at[known]], self.place[at[known]]
        merged = np.concatenate([self.seeds, seeds[new][~known]])
        order = np.argsort(merged, kind="stable")
        self.seeds = merged[order]
        self.row, self.place = np.concatenate([self.row, hub[~known]])[order], np.concatenate([self.place, hub_place[~known]])[order]
        hub, hub_place = hub[group], hub_place[group]
        tied = row != hub
        return row[tied], hub[tied], (place[tied] >> 1).astype(np.int32), (hub_place[tied] >> 1).astype(np.int32), (place[tied] & 1).astype(bool)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every seed to the first document that holds it.  Packets come sorted
    by range and row, so only a range's different seeds are held, however many
    documents share one."""
    now, hubs, waiting, count = None, _Hubs(), [], 0

    def tied() -> Iterator[pa.RecordBatch]:
        if waiting:
            found = hubs.tie(*(np.concatenate(c) for c in zip(*waiting, strict=True)))
            waiting.clear()
            if len(found[0]):
                yield _columns([found], ["row", "hub", "place", "hub_place", "long"])

    for batch in batches:
        for part, row, packet in zip(batch.column("range").to_pylist(), batch.column("row").to_pylist(), batch.column("seeds"), strict=True):
            if part != now:
                yield from tied()
                now, hubs, count = part, _Hubs(), 0
            waiting.append(unpack_seeds(row, packet.as_buffer()))
            count += len(waiting[-1][0])
            if count > PACKED_SEEDS:
                yield from tied()
                count = 0
    yield from tied()


def _columns(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names=names)


def chain(a: np.ndarray, b: np.ndarray, long: np.ndarray, gap_cost: float = GAP_COST) -> list[list[int]]:
    """Chains of seeds at places ``a`` (ascending) and ``b`` of two texts: two
    seeds or more, or a single ``long`` one.

    The best chain that ends in a seed extends the best one among earlier seeds
    that lie before it in both texts.  As the gap cost is a sum over both
    texts, that is a maximum over a prefix, which a Fenwick tree holds.
    """
    rank = np.unique(b, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    best, who = [-np.inf] * size, [-1] * size
    score, parent = [0.0] * len(a), [-1] * len(a)
    places, ranks = (a + b).tolist(), rank.tolist()
    start = np.flatnonzero(np.append(True, a[1:] != a[:-1])).tolist() + [len(a)]
    for first, end in zip(start, start[1:], strict=False):
        for i in range(first, end):
            k, top, at = ranks[i] - 1, -np.inf, -1
            while k > 0:
                if best[k] > top:
                    top, at = best[k], who[k]
                k &= k - 1
            gain = top - gap_cost * places[i]
            score[i] = 1 + max(gain, 0)
            if gain > 0:
                parent[i] = at
        for i in range(first, end):
            k, value = ranks[i], score[i] + gap_cost * places[i]
            while k < size:
                if value > best[k]:
                    best[k], who[k] = value, i
                k += k & -k
    used, out = [False] * len(a), []
    for i in sorted(range(len(a)), key=lambda i: -score[i]):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = parent[i]
        if len(path) > 1 or (path and long[path[0]]):
            out.append(path[::-1])
    return out


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the seeds of one pair of documents after the other; rows come
    sorted by pair and place.  A pair has one row with all its chains, the
    longest first, and the number of seeds in each."""
    places = pa.list_(pa.int32())
    fields = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("places_a", places), ("places_b", places), ("sizes", places)])
    pair, held, out = None, [], []

    def finish() -> None:
        if pair is not None:
            a, b, long = (np.concatenate(c) for c in zip(*held, strict=True))
            order = np.lexsort((~long, b, a))  # of seeds at one place the long one counts
            order = order[np.append(True, (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0))]
            a, b, long = a[order], b[order], long[order]
            found = sorted(chain(a, b, long), key=len, reverse=True) if len(a) > 1 or long[0] else []
            if found:
                path = np.concatenate(found)
                out.append((*pair, a[path], b[path], [len(c) for c in found]))

    for batch in batches:
        row, hub, place, hub_place, long = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "hub", "place", "hub_place", "long"))
        cut = np.flatnonzero((row[1:] != row[:-1]) | (hub[1:] != hub[:-1])) + 1
        for s, e in zip([0, *cut], [*cut, len(row)], strict=True):
            if s < e:
                if (row[s], hub[s]) != pair:
                    finish()
                    pair, held = (row[s], hub[s]), []
                held.append((place[s:e].astype(np.int64), hub_place[s:e].astype(np.int64), long[s:e]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), fields, strict=True)], schema=fields)
            out.clear()
    finish()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), fields, strict=True)], schema=fields)


def _equal_words(x: np.ndarray, y: np.ndarray) -> int:
    """Most words of two stretches that match in order.

    The bits of a number stand for the words of the second stretch; each word
    of the first moves them all at once, so long stretches take little time."""
    if len(x) == len(y):
        same = int((x == y).sum())
        if 2 * same >= len(x):
            return same
    x = x[np.isin(x, y)]
    if not len(x):
        return 0
    places: dict[int, int] = {}
    for at, word in enumerate(y.tolist()):
        places[word] = places.get(word, 0) | 1 << at
    every = (1 << len(y)) - 1
    free = every
    for word in x.tolist():
        hit = free & places[word]
        free = (free + hit | free - hit) & every
    return len(y) - free.bit_count()


def _reach(x: np.ndarray, y: np.ndarray) -> int:
    """Words from the start of both stretches that belong to the passage: up to
    the last equal word before the differing ones outweigh the equal ones."""
    n = min(len(x), len(y))
    if not n:
        return 0
    balance = np.cumsum(np.where(x[:n] == y[:n], 1, -3))
    dropped = np.flatnonzero(np.maximum.accumulate(np.maximum(balance, 0)) - balance > 9)
    balance = balance[: dropped[0]] if len(dropped) else balance
    return int(balance.argmax()) + 1 if len(balance) and balance.max() > 0 else 0


def align(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, size: int, min_words: int, identity: float) -> list[tuple[int, int, int, int, int]]:
    """Passages along a chain: begin and end in both texts, and equal words.

    A chain that is similar enough is one passage.  Any other is cut where its
    texts differ, into the passages that hold the most equal words and the
    fewest others.
    """
    blocks = [(int(a[0]), int(b[0]), size)]
    for i, j in zip(a[1:].tolist(), b[1:].tolist(), strict=True):
        at, to, length = blocks[-1]
        skip = max(at + length - i, to + length - j, 0)
        if i - j == at - to and i <= at + length:
            blocks[-1] = (at, to, max(length, i + size - at))
        elif skip < size:
            blocks.append((i + skip, j + skip, size - skip))
    begin_a, begin_b, length = np.array(blocks, np.int64).T
    end_a, end_b = begin_a + length, begin_b + length
    between = [_equal_words(x[p:q], y[r:s]) for p, q, r, s in zip(end_a, begin_a[1:], end_b, begin_b[1:], strict=False)]
    inside = np.cumsum(length + np.array([0, *between]))

    def outwards(k: int, low: tuple[int, int], high: tuple[int, int]) -> tuple[int, int, int, int]:
        """Words before and after a block that belong to it, and the equal ones."""
        left = x[low[0] : begin_a[k]][::-1], y[low[1] : begin_b[k]][::-1]
        right = x[end_a[k] : high[0]], y[end_b[k] : high[1]]
        before, after = _reach(*left), _reach(*right)
        return before, after, *(int((u[:n] == v[:n]).sum()) for (u, v), n in ((left, before), (right, after)))

    last, ends = len(blocks) - 1, (len(x), len(y))
    before, _, equal_before, _ = outwards(0, (0, 0), ends)
    _, after, _, equal_after = outwards(last, (0, 0), ends)
    whole = (int(begin_a[0]) - before, int(end_a[-1]) + after, int(begin_b[0]) - before, int(end_b[-1]) + after)
    equal = int(inside[-1]) + equal_before + equal_after
    if equal < min_words or equal >= identity * max(whole[1] - whole[0], whole[3] - whole[2]):
        return [(*whole, equal)] if equal >= min_words else []

    lows = [(0, 0), *zip(end_a[:-1], end_b[:-1], strict=True)]
    highs = [*zip(begin_a[1:], begin_b[1:], strict=True), ends]
    before, after, equal_before, equal_after = np.array([outwards(k, lows[k], highs[k]) for k in range(last + 1)]).T
    begin_a, begin_b, end_a, end_b = begin_a - before, begin_b - before, end_a + after, end_b + after
    best, first = np.zeros(last + 2), [-1] * (last + 1)
    for k in range(last + 1):
        equals = inside[k] - inside[: k + 1] + length[: k + 1] + equal_before[: k + 1] + equal_after[k]
        spans = np.maximum(end_a[k] - begin_a[: k + 1], end_b[k] - begin_b[: k + 1])
        value = np.where((equals >= min_words) & (equals >= identity * spans), best[: k + 1] + 2 * equals - spans - size, -1)
        top = int(value.argmax())
        best[k + 1] = max(best[k], value[top])
        if value[top] > best[k]:
            first[k] = top
    found, k = [], last
    while k >= 0:
        if first[k] < 0:
            k -= 1
            continue
        i = first[k]
        equal = inside[k] - inside[i] + length[i] + equal_before[i] + equal_after[k]
        found.append(tuple(map(int, (begin_a[i], end_a[k], begin_b[i], end_b[k], equal))))
        k = i - 1
    return found[::-1]


def _aligned(size: int, min_words: int, identity: float):
    names = ["a", "b", "start_a", "end_a", "start_b", "end_b", "equal"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for a, b, *places, words_a, words_b in zip(*(batch.column(c) for c in ("a", "b", "places_a", "places_b", "sizes", "words_a", "words_b")), strict=True):
                x, y = (np.frombuffer(w.as_buffer(), np.uint32) for w in (words_a, words_b))
                places_a, places_b, sizes = (p.values.to_numpy() for p in places)
                covered, ends = np.zeros(len(x), bool), np.cumsum(sizes)
                for start, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
                    # A chain inside passages that are found already adds nothing.
                    if covered[places_a[start:end]].all():
                        continue
                    for passage in align(x, y, places_a[start:end], places_b[start:end], size, min_words, identity):
                        if not covered[passage[0] : passage[1]].all():
                            covered[passage[0] : passage[1]] = True
                            out.append((a.as_py(), b.as_py(), *passage))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=names)

    return aligned


def _runs(long: int, min_words: int):
    """A checksum of every run of ``min_words`` words around a text's long seeds."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(long - min_words, 1)
        for batch in batches:
            sums, rows, starts = [], [], []
            for row, places, text in zip(batch.column("row").to_pylist(), batch.column("places"), batch.column("words"), strict=True):
                words = memoryview(text.as_buffer())
                at = np.unique(places.values.to_numpy()[:, None] + around)
                at = at[(at >= 0) & (at <= len(words) // 4 - min_words)]
                sums += [blake2b(words[4 * i : 4 * (i + min_words)], digest_size=8).digest() for i in at.tolist()]
                rows.append(np.full(len(at), row, np.int64))
                starts.append(at.astype(np.int32))
            if sums:
                columns = np.frombuffer(b"".join(sums), np.int64), np.concatenate(rows), np.concatenate(starts)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "row", "place"])

    return runs


def _outside(matches: DataFrame, found: DataFrame, words: int) -> DataFrame:
    """Matches of ``words`` words that no passage of their two texts holds."""
    held = (F.col("row") == F.col("a")) & (F.col("hub") == F.col("b")) & (F.col("start_a") <= F.col("place")) & (F.col("end_a") >= F.col("place") + words)
    return matches.join(found.select("a", "b", "start_a", "end_a"), held, "left_anti")


def _missed(work: Scratch, matches: DataFrame, found: DataFrame, texts: DataFrame, long: int, min_words: int) -> DataFrame:
    """Matches between texts that share a run of ``min_words`` words although
    the first text with a long seed of it has no passage with them all.

    Every text of such a seed is tied to the first one with the same run, so
    nothing depends on what earlier texts hold of it.
    """
    seeds = matches.where("long").select("row", "hub", "place", "hub_place")
    seed = ["hub", "hub_place"]
    several = seeds.groupBy(*seed).agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    loose = work.keep(_outside(seeds, found, long).select(*seed).distinct().join(several.select(*seed), seed, "left_semi"))
    members = join_small(seeds, loose, seed, "left_semi", loose.count()).groupBy("row").agg(F.collect_set("place").alias("places"))
    runs = work.keep(members.join(texts.select("row", "words"), "row").mapInArrow(_runs(long, min_words), "run long, row long, place int"))
    first = runs.groupBy("run").agg(F.min(F.struct("row", "place")).alias("first"), F.max("row").alias("high")).where("first.row < high")
    tied = runs.join(first, "run").where("row <> first.row").select("row", F.col("first.row").alias("hub"), "place", F.col("first.place").alias("hub_place"))
    return _outside(tied, found, min_words).withColumn("long", F.lit(True))


def shared_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = MIN_WORDS,
    identity: float = IDENTITY,
    seed_words: int = SEED_WORDS,
    winnow: int = WINNOW,
) -> DataFrame:
    """Passages of ``min_words`` or more equal words that two documents share.

    One row per passage and document: its id, ``start_word`` and ``end_word``
    (counted from 0, end exclusive), ``equal_words``, ``other_id``,
    ``other_start``, ``other_end``, and ``kept``: the passage stays in this
    document, where its seeds stand first in the table, and can go from the
    other.  All documents with a passage are tied to the first one with it and
    not to each other, so a passage that thousands share gives thousands of
    rows.  A passage that stands in the other document several times has a row
    for each place.  Passages that only one document repeats, and null, empty and short
    texts, have no row.  Documents with equal ids count as different ones.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    with scratch(spark, "passages") as work:
        texts = work.keep(
            source.mapInArrow(_pack_words, "id long, words binary").where(F.octet_length("words") >= 4 * seed_words)
            .withColumn("row", F.monotonically_increasing_id())
        )
        ranges = max(4 * shuffle_partitions(spark), estimated_bytes(texts) // RANGE_BYTES)
        seeds = texts.select("row", "words").mapInArrow(_seeds(seed_words, winnow, min_words, ranges), "range long, row long, seeds binary")
        matches = work.keep(
            seeds.repartition("range").sortWithinPartitions("range", "row").mapInArrow(
                _matches, "row long, hub long, place int, hub_place int, long boolean"
            )
        )
        left = texts.select(F.col("row").alias("a"), F.col("words").alias("words_a"))
        right = texts.select(F.col("row").alias("b"), F.col("words").alias("words_b"))

        def passages(matches: DataFrame) -> DataFrame:
            chains = work.keep(
                matches.repartition("row", "hub").sortWithinPartitions("row", "hub", "place")
                .mapInArrow(_chains, "a long, b long, places_a array<int>, places_b array<int>, sizes array<int>")
            )
            return work.keep(
                chains.join(left, "a").join(right, "b").mapInArrow(
                    _aligned(seed_words, min_words, identity),
                    "a long, b long, start_a long, end_a long, start_b long, end_b long, equal long",
                ).distinct()
            )

        found = passages(matches)
        missed = work.keep(_missed(work, matches, found, texts, long_words(seed_words, min_words), min_words))
        if not missed.isEmpty():
            found = found.unionByName(passages(missed))
        ids = texts.select("row", "id")
        named = (
            found.join(ids.toDF("a", "id_a"), "a").join(ids.toDF("b", "id_b"), "b")
            .withColumn("side", F.explode(F.array(F.lit(False), F.lit(True))))
        )
        pick = lambda x, y: F.when(F.col("side"), F.col(y)).otherwise(F.col(x))
        return named.select(
            pick("id_a", "id_b").alias(id_column), pick("start_a", "start_b").alias("start_word"),
            pick("end_a", "end_b").alias("end_word"), F.col("equal").alias("equal_words"),
            pick("id_b", "id_a").alias("other_id"), pick("start_b", "start_a").alias("other_start"),
            pick("end_b", "end_a").alias("other_end"), F.col("side").alias("kept"),
        ).checkpoint()
