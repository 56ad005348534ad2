"""Byte-pair encoding of whole texts and back, by speculation and check.

A word is first cut greedily into the longest tokens of the vocabulary.  The
cut is the true encoding exactly if no merge can ever cross one of its token
boundaries, and that depends on the two tokens beside the boundary alone.
Array operations check the boundaries of many words at once; only words with a
failing boundary go through the merges one by one.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import steps

#: Characters that one step of work covers; longer texts are cut at white space.
STEP_CHARS = 1 << 20
#: Stretches of text without white space, and words of these, whose encoding
#: a worker remembers (about 300 bytes each).
REMEMBERED_CHUNKS = 250_000
REMEMBERED_WORDS = 200_000

#: Letters up to which searching a word is faster than keeping a heap.
SHORT_WORD = 64

_NEVER = 1 << 40
_MERGED = -1
_SPACE = regex.compile(r"\s")
#: Four controls that str.split() takes for white space and the pattern does not.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Before a special token among chunks; no chunk has a line end.
_MARK = "\n"
#: Lengths to try where no longer token begins.
_SHORT = (2, 1)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level
    vocabulary: printable Latin-1 bytes stand for themselves, the others take
    the letters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class WordBpe:
    """A vocabulary file with word-end marks, as the tokenizers library reads
    it: NFC, white space to one blank, lower case, a split pattern, bytes as
    letters, and merges by rank."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        self.pattern = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.letters = str.maketrans({chr(b): letter for b, letter in enumerate(_byte_letters())})
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = max(self.ids.values()) + 1
        self.ranks: dict[tuple[int, int], int] = {}
        self.made = [self.ids[a + b] for a, b in merges]
        #: For each token the rank of the merge that makes it (-1: a single letter) and its halves.
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        for rank, (a, b) in enumerate(merges):
            x, y, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks.setdefault((x, y), rank)
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, x, y
        pairs = np.array([x << 32 | y for x, y in self.ranks], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.fromiter(self.ranks.values(), np.int64)[order]
        # Only tokens that merging really arrives at can be part of an encoding.
        self.own = {t: i for t, i in self.ids.items() if self._merge(self._symbols(t)) == [i]}
        #: Lengths of the tokens that begin with three given letters, longest first.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for token in self.own:
            if len(token) > 2:
                self.lengths[token[:3]] = (*self.lengths.get(token[:3], ()), len(token))
        self.lengths = {k: (*sorted({*v} - {1, 2}, reverse=True), 2, 1) for k, v in self.lengths.items()}
        self.known: dict[str, tuple[bytes, str]] = {}
        self.words: dict[str, tuple[bytes, str]] = {}

    def _symbols(self, word: str) -> list[int]:
        """Ids of the single letters of a word, the last with its end mark."""
        body, end = (word[: -len(self.end)], self.end) if word.endswith(self.end) else (word, "")
        letters = [*body]
        if letters:
            letters[-1] += end
        return [self.ids[x] for x in letters]

    def _merge(self, symbols: list[int]) -> list[int]:
        """Exact encoding: the pair of lowest rank merges first, leftmost of
        equals.  A short word is searched for it anew each time."""
        if len(symbols) > SHORT_WORD:
            return self._merge_long(symbols)
        rank_of, symbols = self.ranks.get, symbols[:]
        ranks = [rank_of(pair, _NEVER) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (least := min(ranks)) < _NEVER:
            at = ranks.index(least)
            symbols[at : at + 2] = [self.made[least]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), _NEVER)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a heap of the ranks of all pairs, whose time follows
        the length; pairs whose symbols have changed since are passed over."""
        rank_of, symbols, size = self.ranks.get, symbols[:], len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = map(rank_of, zip(symbols, symbols[1:], strict=False))
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            other = after[at]
            if other == size or rank_of((symbols[at], symbols[other])) != rank:
                continue
            symbols[at], symbols[other] = self.made[rank], _MERGED
            after[at] = after[other]
            if after[at] < size:
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < size and (rank := rank_of((symbols[first], symbols[after[first]]))) is not None:
                    heappush(heap, (rank, first))
        return [s for s in symbols if s != _MERGED]

    def _longest(self, word: str) -> list[int]:
        """Greedy cut into the longest tokens; the last one takes the end mark."""
        out, at, own, lengths = [], 0, self.own, self.lengths
        last = len(word) - len(self.end) - 1
        while at <= last:
            tried = lengths.get(word[at : at + 3], _SHORT)
            if len(word) - at <= tried[0] and (found := own.get(word[at:])) is not None:
                out.append(found)
                return out
            for n in tried:
                if at + n <= last and (found := own.get(word[at : at + n])) is not None:
                    out.append(found)
                    at += n
                    break
            else:  # one letter is left, with the end mark
                out.append(self.ids[word[at:]])
                return out
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each two adjacent tokens stay apart while they are built.

        The symbols beside the boundary are taken back merge by merge, the
        latest first.  The boundary is crossed if two of them that stand there
        at the same time can merge before either is merged away from it.
        """
        fine = np.ones(len(a), bool)
        at = np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            pair = a << 32 | b
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[found] == pair, self.pair_ranks[found], _NEVER)
            crossed = (rank < until_a) & (rank <= until_b) & (rank < _NEVER)
            fine[at[crossed]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            go = ~crossed & (np.maximum(made_a, made_b) >= 0)
            back_a = made_a > made_b
            until_a, until_b = np.where(back_a, made_a, until_a)[go], np.where(back_a, until_b, made_b)[go]
            a, b = np.where(back_a, self.right[a], a)[go], np.where(back_a, b, self.left[b])[go]
            at = at[go]
        return fine

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of single words, as the split pattern finds them."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) + self.end for w in words]
        cuts = [self._longest(w) for w in spelled]
        flat = np.fromiter((i for cut in cuts for i in cut), np.int64)
        word = np.repeat(np.arange(len(cuts)), [len(cut) for cut in cuts])
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        failing = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        for i in np.unique(word[inside[failing]]).tolist():
            cuts[i] = self._merge(self._symbols(spelled[i]))
        return cuts

    def _learn(self, chunks: list[str]) -> None:
        """Encode stretches without white space and remember them."""
        found = [*map(self.pattern.findall, chunks)]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        words = list({w for ws in found for w in ws}.difference(self.words))
        for word, ids in zip(words, self.encode_words(words), strict=True):
            self.words[word] = np.array(ids, "<u4").tobytes(), " ".join(map(self.tokens.__getitem__, ids))
        for chunk, ws in zip(chunks, found, strict=True):
            parts = [self.words[w] for w in ws]
            self.known[chunk] = parts[0] if len(parts) == 1 else (b"".join([x for x, _ in parts]), " ".join([x for _, x in parts]))

    def _pieces(self, text: str) -> Iterator[str]:
        """A text in parts that can be encoded one after the other: special
        tokens alone, long stretches cut before white space."""
        for part in self.marks.split(text) if self.marks else [text]:
            at = 0
            while len(part) - at > STEP_CHARS and (space := _SPACE.search(part, at + STEP_CHARS)):
                yield part[at : space.start()]
                at = space.start()
            yield part[at:] if at else part

    def _chunks(self, piece: str) -> list[str]:
        """The stretches between white space, normalised."""
        if piece in self.special:
            return [_MARK + piece]
        # A capital sigma has one lower case here, at a word's end too.
        plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return _SPACE.split(plain.lower()) if _SEPARATORS.search(plain) else plain.lower().split()

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids, four bytes each with the lowest first, and
        the text that they decode to: the tokens with a blank between them."""
        ids: list[list[bytes]] = [[] for _ in texts]
        decoded: list[list[str]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        held = 0

        def settle() -> None:
            if len(self.known) > REMEMBERED_CHUNKS:
                self.known.clear()
            new = set().union(*(chunks for _, chunks in waiting)).difference(self.known)
            for mark, i in self.special.items():
                if _MARK + mark in new:
                    new.remove(_MARK + mark)
                    self.known[_MARK + mark] = i.to_bytes(4, "little"), mark
            self._learn(list(new))
            for i, chunks in waiting:
                found = [*map(self.known.__getitem__, chunks)]
                ids[i].append(b"".join([x for x, _ in found]))
                decoded[i].append(" ".join([x for _, x in found if x]))
            waiting.clear()

        for i, text in enumerate(texts):
            for piece in self._pieces(text):
                waiting.append((i, self._chunks(piece)))
                held += len(piece)
                if held > STEP_CHARS:
                    settle()
                    held = 0
        settle()
        return [(b"".join(x), " ".join(filter(None, y))) for x, y in zip(ids, decoded, strict=True)]


@cache
def _loaded(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_texts(docs: DataFrame, spec: str, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (the token ids, packed as
    little-endian unsigned 32-bit integers) and ``decoded`` (the text that
    they decode to).

    ``spec`` is the content of a tokenizer file.  Null encodes as empty: no
    ids, and an empty decoded text.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(spec)
        for part, _, _ in steps(batches, "text"):
            ids, decoded = zip(*tokenizer.encode([t or "" for t in part.column("text").to_pylist()]), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["id", "ids", "decoded"]
            )
        # The worker may serve other jobs next, which need the memory.
        tokenizer.known.clear()
        tokenizer.words.clear()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def read_tokenizer(folder: str, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file, read once by the job's driver."""
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        return file.read()
