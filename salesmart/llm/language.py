"""Language identification by a byte convolutional network.

Whole texts are cut into windows of fixed length.  In each window, filters over
two to five bytes look for letter sequences wherever they stand, the strongest
answer of each filter counts, and a softmax layer turns these into language
probabilities; a text gets the mean over its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_bytes

#: Bytes of a window, filter widths, filters of each width, numbers per byte.
WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 12
DEPTH = 6
#: Windows that one step of array work covers.
STEP_WINDOWS = 64
#: Training reads about this many documents of each language, and this many
#: stretches of each; the languages are the most frequent ones.
DOCS_PER_LANGUAGE = 500
STRETCHES = 3
MAX_LANGUAGES = 400
#: The answer for texts without a letter.
UNDETERMINED = "und"

#: ASCII capitals read as small letters.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True


@dataclass
class ByteNetwork:
    labels: list[str]
    bytes: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # (widest * DEPTH) x filters, zero beyond a filter's width
    shift: np.ndarray
    out: np.ndarray
    out_shift: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], seed: int = 5) -> ByteNetwork:
        random = np.random.default_rng(seed)
        n = FILTERS * len(WIDTHS)
        return cls(
            labels,
            random.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            (random.normal(0, 0.3, (max(WIDTHS) * DEPTH, n)) * cls.reach()).astype(np.float32),
            np.zeros(n, np.float32),
            random.normal(0, 0.1, (n, len(labels))).astype(np.float32),
            np.zeros(len(labels), np.float32),
        )

    @staticmethod
    def reach() -> np.ndarray:
        """Which inputs each filter sees."""
        widths = np.repeat(WIDTHS, FILTERS)
        return np.arange(max(WIDTHS) * DEPTH)[:, None] < widths * DEPTH

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and filter answers at every place of some windows."""
        n, length = windows.shape
        places = length - max(WIDTHS) + 1
        seen = self.bytes[windows].reshape(n, length * DEPTH)
        step = seen.strides[1]
        seen = np.lib.stride_tricks.as_strided(
            seen, (n, places, max(WIDTHS) * DEPTH), (seen.strides[0], DEPTH * step, step)
        ).reshape(n * places, -1)
        return seen, (seen @ self.filters).reshape(n, places, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = [
            np.maximum(self.responses(windows[i : i + STEP_WINDOWS])[1].max(axis=1) + self.shift, 0)
            for i in range(0, len(windows), STEP_WINDOWS)
        ]
        return _softmax(np.concatenate(found) @ self.out + self.out_shift)

    def fit(self, windows: np.ndarray, label: np.ndarray, epochs: int = 8, rate: float = 0.004, seed: int = 7) -> None:
        """Adam on the cross entropy.  Only the place with a filter's strongest
        answer passes a gradient back, so a step touches few inputs."""
        random = np.random.default_rng(seed)
        weights = [self.bytes, self.filters, self.shift, self.out, self.out_shift]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        reach, t = self.reach(), 0
        balance = len(label) / (len(self.labels) * np.maximum(np.bincount(label, minlength=len(self.labels)), 1))
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), STEP_WINDOWS):
                rows = order[at : at + STEP_WINDOWS]
                n = len(rows)
                seen, answers = self.responses(windows[rows])
                best = answers.argmax(axis=1)
                peak = np.take_along_axis(answers, best[:, None], 1)[:, 0] + self.shift
                active = np.maximum(peak, 0)
                error = _softmax(active @ self.out + self.out_shift)
                error[np.arange(n), label[rows]] -= 1
                error *= (balance[label[rows]] / n)[:, None]
                back = (error @ self.out.T) * (peak > 0)
                inputs = seen.reshape(n, answers.shape[1], -1)[np.arange(n)[:, None], best]
                to_bytes = np.zeros_like(self.bytes)
                place = best[..., None] + np.arange(max(WIDTHS))
                passed = (back[..., None] * self.filters.T).reshape(*place.shape, DEPTH)
                np.add.at(to_bytes, windows[rows][np.arange(n)[:, None, None], place], passed)
                gradients = [to_bytes, np.einsum("nf,nfi->if", back, inputs) * reach, back.sum(0), active.T @ error, error.sum(0)]
                t += 1
                for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows, the last of each filled up with zeros, and the
    row of every window."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), counts)
    gaps = np.concatenate([[0], np.cumsum(counts * WINDOW - lengths)[:-1]]) if len(lengths) else np.zeros(0, np.int64)
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(gaps, lengths)] = _FOLD[data]
    return out.reshape(-1, WINDOW), row


def train_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    stretches: int = STRETCHES,
    max_languages: int = MAX_LANGUAGES,
) -> ByteNetwork:
    """Fit a network on a bounded sample of labelled rows.

    Every language gives about ``docs_per_language`` documents, chosen by a
    hash of their text, and ``stretches`` windows from anywhere in each.  Rows
    without a text or label are left out.  Without any labelled row the network
    has no language, and every text is ``und``.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")).where(
        "text is not null and label is not null and length(text) > 0"
    )
    counts = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_languages).collect()
    if not counts:
        return ByteNetwork.fresh([])
    rate = F.create_map(*(F.lit(x) for r in counts for x in (r["label"], min(1.0, docs_per_language / r["count"]))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    start = lambda k: 1 + F.pmod(F.xxhash64("text", k), F.greatest(F.length("text") - WINDOW // 2, F.lit(1)))
    sample = (
        rows.where(draw < F.try_element_at(rate, F.col("label")))
        .select("label", F.explode(F.transform(F.sequence(F.lit(1), F.lit(stretches)), lambda k: F.substring("text", start(k), F.lit(WINDOW)))).alias("text"))
        .distinct().orderBy("label", "text").toArrow()
    )
    labels = sorted(r["label"] for r in counts)
    windows, row = cut_windows(*text_bytes(sample.column("text").combine_chunks()))
    index = {label: i for i, label in enumerate(labels)}
    label = np.array([index[x] for x in sample.column("label").to_pylist()])[row]
    full = (windows > 0).sum(axis=1) >= min(WINDOW // 4, 16)
    network = ByteNetwork.fresh(labels)
    network.fit(windows[full], label[full])
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """A struct of the most probable ``lang`` of each whole text and its mean
    probability, ``score``.  Texts without a letter, null and empty ones too,
    are ``und`` with score 0."""

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        n = len(texts)
        total = np.zeros((n, max(1, len(network.labels))))
        lettered = np.zeros(n, bool)
        for first, last in _slices(offsets):
            part = data[offsets[first] : offsets[last]]
            windows, row = cut_windows(part, offsets[first : last + 1] - offsets[first])
            if len(windows) and network.labels:
                np.add.at(total, first + row, network.probabilities(windows))
                lettered[first + row[_LETTER[windows].any(axis=1)]] = True
        for i in np.flatnonzero(~lettered):
            lettered[i] = bool(network.labels) and any(map(str.isalpha, texts[int(i)].as_py() or ""))
        mean = total / np.maximum(-(-np.diff(offsets) // WINDOW), 1)[:, None]
        names = np.array(network.labels or [UNDETERMINED], object)
        lang = np.where(lettered, names[mean.argmax(axis=1)], UNDETERMINED)
        score = np.where(lettered, np.clip(mean.max(axis=1), 0, 1), 0.0)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang", "score"])

    return identify(text)


def _slices(offsets: np.ndarray, size: int = 1 << 20) -> list[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text."""
    out, at = [], 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        out.append((at, end))
        at = end
    return out
