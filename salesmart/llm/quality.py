"""Text quality from heuristics that outvote each other.

Simple heuristics vote on every text, or abstain.  How reliable each one is
follows from how they agree over the whole corpus, by expectation-maximisation
without any label.  The resulting probabilities train a linear scorer over
hashed features of the text, which also judges texts that no heuristic covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import steps, word_hashes

#: The scorer learns from about this many texts.
TRAINING_DOCS = 3000
#: Places of the hashed feature table, and bins of each measure among them.
FEATURES = 2048
BINS = 12

#: Every heuristic: the measure, up to where the text is good and from where it
#: is bad.  In between, and on too short texts, it abstains.
HEURISTICS = (
    ("symbols", 0.01, 0.03),  # share of characters that prose hardly uses
    ("capitals", 0.10, 0.30),  # share of capitals among ASCII letters
    ("repetition", 0.45, 0.65),  # share of words that occurred before
    ("length_off", 1.2, 1.6),  # mean bytes of a word, off from six
    ("shouts", 0.05, 0.20),  # exclamation marks per word
    ("repeated_lines", 0.10, 0.30),  # share of lines that occurred before
)
#: Each heuristic is set so that it calls at most this share of good texts bad.
FALSE_ALARMS = 0.002
#: Votes need so many words; shorter texts count as good unless symbols or capitals speak.
LEAST_WORDS = 20

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_ASCII_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_NOT_LINE_END = np.arange(256) != 0x0A


def _sums(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(chosen[data])])
    return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)


def _repeated(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of a row's elements that occurred before in it, and their number."""
    order = np.lexsort((hashes, row))
    h, r = hashes[order], row[order]
    again = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
    count = np.bincount(row, minlength=rows)
    return np.bincount(r[1:][again], minlength=rows) / np.maximum(count, 1), count


def measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A column for each heuristic, and the words of each text."""
    rows, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    repetition, words = _repeated(*word_hashes(data, offsets), rows)
    lines, _ = _repeated(*word_hashes(data, offsets, _NOT_LINE_END), rows)
    columns = [
        _sums(data, offsets, _SYMBOL) / size,
        _sums(data, offsets, _CAPITAL) / np.maximum(_sums(data, offsets, _ASCII_LETTER), 1),
        repetition / (1 + np.log10(np.maximum(words, 100) / 100)),
        np.abs(size / np.maximum(words, 1) - 6) * (words >= LEAST_WORDS),
        _sums(data, offsets, np.arange(256) == ord("!")) / np.maximum(words, 1),
        lines,
    ]
    return np.stack(columns, 1), words


def votes(found: np.ndarray, words: np.ndarray) -> np.ndarray:
    """1: good, 0: bad, 2: abstains."""
    good, bad = (np.array([h[i] for h in HEURISTICS]) for i in (1, 2))
    out = np.where(found <= good, 1, np.where(found >= bad, 0, 2))
    out[words < LEAST_WORDS, 2:] = 2
    return out


def features(data: np.ndarray, offsets: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Hashed shares of all byte triples, and a place for each measure's bin."""
    rows, room = len(offsets) - 1, FEATURES - BINS * len(HEURISTICS)
    out = np.zeros((rows, FEATURES), np.float32)
    if len(data) > 2:
        d = data.astype(np.uint32)
        triple = ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(0x9E3779B1) >> np.uint32(12)) % np.uint32(room)
        row = np.repeat(np.arange(rows), np.diff(offsets))[:-2]
        counts = np.bincount(row * room + triple, minlength=rows * room).reshape(rows, room)
        out[:, :room] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    scale = np.array([h[2] for h in HEURISTICS])
    bins = np.minimum(found / scale * (BINS / 2), BINS - 1).astype(int)
    np.put_along_axis(out, room + np.arange(len(HEURISTICS)) * BINS + bins, 0.5, axis=1)
    return out


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """The probability of a good text for each pattern of votes.

    Each heuristic has a probability of every vote for good and for bad texts.
    They alternate with the texts' probabilities.
    Texts are bad in different ways, so the heuristics do not agree on them;
    what they have in common is that each is rarely wrong about a good text."""
    # By heuristic, class of the text (0: bad) and vote; abstaining tells nothing.
    table = np.ones((patterns.shape[1], 2, 3))
    table[:, 0, :2], table[:, 1, :2] = (0.5, 0.5), (FALSE_ALARMS, 1 - FALSE_ALARMS)
    prior, each = 0.8, np.arange(patterns.shape[1])
    for _ in range(rounds):
        bad, good = (np.log(table[each, k, patterns]).sum(axis=1) for k in (0, 1))
        chance = 1 / (1 + np.exp(np.clip(bad - good, -500, 500)) * (1 - prior) / prior)
        prior = float(np.clip((chance @ counts + 1) / (counts.sum() + 2), 0.02, 0.98))
        for k, weight in enumerate(((1 - chance) * counts, chance * counts)):
            wrong, right = (weight @ (patterns == vote) + 1 for vote in (0, 1))
            table[:, k, 0] = wrong / (wrong + right)
        table[:, 1, 0] = np.minimum(table[:, 1, 0], FALSE_ALARMS)
        table[:, :, 1] = 1 - table[:, :, 0]
    return chance


@dataclass
class Scorer:
    weights: np.ndarray
    shift: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.shift, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, chance: np.ndarray, steps: int = 400, rate: float = 0.05) -> Scorer:
        """Logistic regression on probabilities, both classes weighing alike."""
        scorer = cls(np.zeros(x.shape[1], np.float32), 0.0)
        weight = chance / max(chance.sum(), 1e-9) + (1 - chance) / max((1 - chance).sum(), 1e-9)
        weight /= weight.sum()
        first, second = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
        for t in range(1, steps + 1):
            error = (scorer.score(x) - chance) * weight
            gradient = np.append(error.astype(np.float32) @ x + 1e-5 * scorer.weights, error.sum())
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            step = rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
            scorer.weights, scorer.shift = scorer.weights - step[:-1].astype(np.float32), scorer.shift - float(step[-1])
        return scorer


_POWERS = 3 ** np.arange(len(HEURISTICS))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in steps(batches, "text"):
        yield pa.RecordBatch.from_arrays([pa.array(votes(*measures(data, offsets)) @ _POWERS)], names=["pattern"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in steps(batches, "text"):
        found, words = measures(data, offsets)
        x = features(data, offsets, found).reshape(-1)
        lists = pa.ListArray.from_arrays(np.arange(0, len(x) + 1, FEATURES, dtype=np.int32), pa.array(x))
        yield pa.RecordBatch.from_arrays([pa.array(votes(found, words) @ _POWERS), lists], names=["pattern", "x"])


def train_quality_scorer(docs: DataFrame, text_column: str = "text", training_docs: int = TRAINING_DOCS) -> Scorer:
    """Estimate the heuristics over all texts and fit the scorer on about
    ``training_docs`` of them, chosen by a hash of the text.

    Null and empty texts take no part; without any text the scorer calls
    everything 0.5."""
    texts = docs.select(F.col(text_column).alias("text")).where("length(text) > 0")
    counted = texts.mapInArrow(_patterns, "pattern long").groupBy("pattern").count().orderBy("pattern").toPandas()
    if counted.empty:
        return Scorer(np.zeros(FEATURES), 0.0)
    total = int(counted["count"].sum())
    patterns = counted["pattern"].to_numpy()
    chance = dict(zip(patterns, reliabilities(patterns[:, None] // _POWERS % 3, counted["count"].to_numpy()), strict=True))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, training_docs / total) * (1 << 30)
    sample = texts.where(drawn).mapInArrow(_examples, "pattern long, x array<float>").toArrow()
    if not sample.num_rows:
        return Scorer(np.zeros(FEATURES), 0.0)
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    y = np.array([chance.get(p, 0.5) for p in sample.column("pattern").to_pylist()])
    order = np.lexsort((x[:, 0], x[:, 1], y))
    return Scorer.fit(x[order], y[order])


def score_quality(docs: DataFrame, scorer: Scorer, id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id, ``quality`` (0 to 1) of the whole
    text and ``kept`` (at least ``least``).  Null and empty texts have quality
    0.  Other columns are not read."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in steps(batches, "text"):
            found, _ = measures(data, offsets)
            quality = np.where(np.diff(offsets) > 0, scorer.score(features(data, offsets, found)), 0.0).astype(np.float64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(quality)], names=["id", "quality"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, quality double")
    return scored.select(F.col("id").alias(id_column), "quality", (F.col("quality") >= least).alias("kept"))
