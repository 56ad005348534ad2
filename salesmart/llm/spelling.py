"""Spelling variants: words that differ from a more frequent one by a letter.

A word is a point whose coordinates count its letters.  One inserted, deleted
or replaced letter moves that point by at most one up and one down, so a k-d
tree over the points of one length finds every near word in the few boxes
within that reach; the order of the letters then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch, scratch

#: A word is a longest run of these letters; only A to Z are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least this many times as frequent as its variant.
TIMES = 2

#: Letters are counted in so many classes by their code point.
CLASSES = 32
#: Words of one cell of the outer trees and of one leaf of the trees in a cell.
CELL_WORDS = 40_000
LEAF_WORDS = 32
#: Expected number of words that the outer trees are cut by; they hold all words.
SAMPLE_WORDS = 100_000
#: Words that search a cell together, and pairs compared at a time.
QUERIES = 1 << 16
PAIRS = 1 << 22

#: How a row takes part in a cell: it is found there, or it looks for words of
#: its own length or for words with one letter more.
FOUND, REPLACED, INSERTED = 0, 1, 2


class Tree:
    """K-d tree over letter counts.  Each node splits at the count that halves
    its points best; a leaf keeps the rows of its points."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.splits: list[tuple[int, int, int, int] | None] = []
        self.leaves: dict[int, np.ndarray] = {}
        waiting = [(np.arange(len(counts)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(self.splits)
            if parent >= 0:
                axis, limit, *children = self.splits[parent]
                children[side] = node
                self.splits[parent] = (axis, limit, *children)
            split = self._cut(counts[rows]) if len(rows) > leaf else None
            self.splits.append(split and (*split, -1, -1))
            if split:
                low = counts[rows, split[0]] <= split[1]
                waiting += [(rows[~low], node, 1), (rows[low], node, 0)]
            else:
                self.leaves[node] = rows

    @staticmethod
    def _cut(points: np.ndarray) -> tuple[int, int] | None:
        """Axis and count of the most even split; none if all points are equal."""
        best, found = 0, None
        for limit in range(int(points.min()), int(points.max())):
            low = (points <= limit).sum(axis=0)
            even = np.minimum(low, len(points) - low)
            axis = int(even.argmax())
            if even[axis] > best:
                best, found = int(even[axis]), (axis, limit)
            if 3 * best > len(points):
                break
        return found

    def reach(self, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the rows of ``counts`` that lead there when ``up``
        letters may be added and ``down`` taken away, each at most once."""
        spent = np.zeros(len(counts), np.uint8)
        waiting = [(0, np.arange(len(counts)), spent, spent)]
        while waiting:
            node, rows, more, less = waiting.pop()
            if not len(rows):
                continue
            if self.splits[node] is None:
                yield node, rows
                continue
            axis, limit, low, high = self.splits[node]
            value = counts[rows, axis]
            falls, rises = value == limit + 1, value == limit
            to_low = (value <= limit) | (falls & (less < down))
            to_high = (value > limit) | (rises & (more < up))
            waiting.append((low, rows[to_low], more[to_low], (less + falls)[to_low]))
            waiting.append((high, rows[to_high], (more + rises)[to_high], less[to_high]))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the length of each word."""
    joined = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), pc.utf8_length(words).to_numpy().astype(np.int64)


def letter_counts(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each class of letters occurs in each word."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(row * CLASSES + points % CLASSES, minlength=len(lengths) * CLASSES).reshape(-1, CLASSES).astype(np.int32)


def _outer_trees(words: DataFrame, total: int, sample: int, cell: int) -> dict[int, Tree]:
    """A tree for each length with more words than a cell takes, cut by a sample."""
    share = max(1, -(-total // sample))
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toArrow().column("word").combine_chunks()
    points, lengths = code_points(drawn)
    counts = letter_counts(points, lengths)
    trees = {int(n): Tree(counts[lengths == n], max(1, cell // share)) for n in np.unique(lengths)}
    for tree in trees.values():
        tree.leaves.clear()
    return trees


def _spread(trees: dict[int, Tree]):
    """Send every word to its own cell and to all cells that its near words
    may lie in.  A cell holds words of one length."""
    single = Tree(np.zeros((0, CLASSES), np.int32), 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word")
            points, lengths = code_points(words)
            counts = letter_counts(points, lengths)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                for side, longer, up, down in ((FOUND, 0, 0, 0), (REPLACED, 0, 1, 1), (INSERTED, 1, 1, 0)):
                    tree = trees.get(int(length) + longer, single)
                    for leaf, rows in tree.reach(counts[own], up, down):
                        sent = batch.take(pa.array(own[rows]))
                        cell = pa.array(np.full(len(rows), (int(length) + longer << 32) + leaf))
                        yield pa.RecordBatch.from_arrays(
                            [cell, pa.array(np.full(len(rows), side, np.int8)), sent.column("word"), sent.column("n")],
                            names=["cell", "side", "word", "n"],
                        )

    return spread


class _Words:
    """Words of one length as a matrix of letters."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.words, self.n = table.column("word").combine_chunks(), table.column("n").to_numpy()
        points, lengths = code_points(self.words)
        self.letters = points.reshape(len(lengths), -1)
        self.counts = letter_counts(points, lengths)
        odd = (self.counts & 1).astype(np.uint64)
        self.odd = (odd << np.arange(CLASSES, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        self.rank = np.empty(len(lengths), np.int64)
        self.rank[np.lexsort(self.letters.T[::-1])] = np.arange(len(lengths))


def near_words(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of both lines differ by exactly one letter: replaced
    if they are equally long, else inserted into the first."""
    length = short.shape[1]
    if length == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def _search(tree: Tree, found: _Words, seeking: _Words, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the seeking words and of the words near them in a cell."""
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for leaf, rows in tree.reach(seeking.counts, 1, int(side == REPLACED)):
        held = tree.leaves[leaf]
        for at in range(0, len(held), PAIRS):
            some = held[at : at + PAIRS]
            step = max(1, PAIRS // len(some))
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                close = np.bitwise_count(seeking.odd[part][:, None] ^ found.odd[some][None, :]) <= 2
                q, t = np.nonzero(close)
                q, t = part[q], some[t]
                near = near_words(seeking.letters[q], found.letters[t])
                pairs.append((q[near], t[near]))
    q, t = zip(*pairs, strict=True)
    return np.concatenate(q), np.concatenate(t)


def _best(words: _Words, row: np.ndarray, near: _Words, other: np.ndarray) -> pa.RecordBatch:
    """For each word with near ones: their number and the most frequent one."""
    order = np.lexsort((near.rank[other], -near.n[other], row))
    row, other = row[order], other[order]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [
            words.words.take(pa.array(row[first])), pa.array(np.diff(np.append(first, len(row)))),
            near.words.take(pa.array(other[first])), pa.array(near.n[other[first]]),
        ],
        names=["word", "n_near", "near", "near_n"],
    )


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search one cell after the other; rows come sorted by cell and side, so
    a cell's own words are complete before the first word seeks among them."""
    now, held, waiting = (None, None), [], []
    tree = found = None

    def search() -> Iterator[pa.RecordBatch]:
        if waiting and found:
            seeking = _Words(waiting)
            q, t = _search(tree, found, seeking, now[1])
            yield _best(seeking, q, found, t)
            if now[1] == INSERTED:
                yield _best(found, t, seeking, q)
        waiting.clear()

    for batch in batches:
        cell, side = (batch.column(c).to_numpy() for c in ("cell", "side"))
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (side[1:] != side[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(cell)], strict=True):
            if start == end:
                continue
            key, part = (int(cell[start]), int(side[start])), batch.slice(start, end - start)
            if key != now:
                yield from search()
                if key[0] != now[0]:
                    held, tree, found = [], None, None
                if held:
                    found, held = _Words(held), []
                    tree = Tree(found.counts, LEAF_WORDS)
                now = key
            (held if key[1] == FOUND else waiting).append(part)
            if key[1] != FOUND and sum(b.num_rows for b in waiting) >= QUERIES:
                yield from search()
    yield from search()


def word_counts(
    docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: words of at least
    ``min_letters`` letters that occur ``min_count`` times or more.  Null and
    empty texts have no words; repeated rows count each time."""
    lowered = F.translate(F.col(text_column), UPPER, UPPER.lower())
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _roots(forms: DataFrame, work: Scratch) -> DataFrame:
    """The last form of every word that has one.  Each turn doubles the steps
    taken; a form is at least twice as frequent as its word, so they are few."""
    roots = work.keep(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = work.keep(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame, times: int = TIMES, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS
) -> DataFrame:
    """One row per word of ``words``, which has distinct strings ``word`` and
    their counts ``n``.

    Words are near if they differ by exactly one inserted, deleted or replaced
    code point.  ``n_near`` counts a word's near words.  ``form`` is the most
    frequent of them (ties: the smallest in code-point order) if it is at least
    ``times`` (2 or more) as frequent as the word, and ``form_n`` its count;
    else both are null.  ``root`` is the last form when forms are followed
    from the word, and the word itself without one.  Null and empty words are
    left out; other columns of ``words`` are not read.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms cannot lead in a circle")
    with scratch(words.sparkSession, "spelling") as work:
        known = work.keep(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")))
        trees = _outer_trees(known, known.count(), sample_words, cell_words)
        near = (
            known.mapInArrow(_spread(trees), "cell long, side byte, word string, n long")
            .repartition("cell").sortWithinPartitions("cell", "side")
            .mapInArrow(_cells, "word string, n_near long, near string, near_n long")
        )
        best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
        most, enough = -F.col("best.col1"), -F.col("best.col1") >= times * F.col("n")
        forms = work.keep(
            known.join(best, "word", "left").select(
                "word", F.when(enough, F.col("best.near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, most).alias("form_n"),
            )
        )
        return (
            forms.join(_roots(forms, work), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
            .checkpoint()
        )
