"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

A text is a multiset of its runs of five words.  BagMinHash gives each text a
signature in which a component agrees with that of another text with exactly
the probability of their weighted Jaccard similarity.  Texts that agree on a
whole band of components become candidates, and the overlap of their complete
multisets decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.scratch import scratch
from salesmart.llm.words import mix, pack, shingles, steps, word_hashes

#: Words of a shingle and the least similarity of a link.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts at the least similarity of 0.8 agree on all 8 components of one
#: of 32 bands with probability 0.997, two at 0.45 with 0.05.
BANDS = 32
BAND_ROWS = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xD1B54A32D192ED03)


def _times(k: int, factor: np.uint64) -> np.uint64:
    """A product modulo 2**64."""
    return np.uint64(k * int(factor) % (1 << 64))


def multiset(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each row, their counts and their row."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64), row
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(first)
    return hashes[at], np.diff(np.append(at, len(hashes))), row[at]


def bag_signatures(elements: np.ndarray, counts: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one line of ``size`` arrival times per row.

    Every element owns a Poisson process over time and weight levels, seeded
    by the element alone.  Its levels are cut at 0, 1, 2, 4, 8, ...; each of
    these intervals has a process of its own, and a point of the topmost one
    counts only if its level lies within the element's weight.  A point also
    falls on a random component, whose value is the earliest point of all
    elements.  Only points before a horizon are drawn, by which nearly every
    component has one; rows with a gap are drawn again with twice the horizon.
    """
    signature = np.full((rows, size), np.inf)
    weight = np.bincount(row, counts, rows)
    horizon = np.divide(np.log(size) + 4, weight, out=np.zeros(rows), where=weight > 0)
    open_rows = weight > 0
    while open_rows.any():
        chosen = open_rows[row]
        low = 0
        while chosen.any():
            high = max(1, 2 * low)
            e, w, r = elements[chosen], counts[chosen], row[chosen]
            _arrivals(signature, mix(e + _times(high, _OTHER)), w, r, horizon, low, high)
            chosen &= counts > high
            low = high
        open_rows &= np.isinf(signature).any(axis=1)
        horizon[open_rows] *= 2
    return signature


def _arrivals(
    signature: np.ndarray, seed: np.ndarray, w: np.ndarray, r: np.ndarray, horizon: np.ndarray, low: int, high: int
) -> None:
    """Lower ``signature`` by the points between two levels."""
    size = signature.shape[1]
    rate = size * (high - low)
    until = horizon[r]
    t = np.zeros(len(seed))
    draw = 0
    flat = signature.reshape(-1)
    while len(seed):
        draw += 1
        bits = mix(seed + _times(draw, _STEP))
        t = t - np.log(((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate
        alive = t <= until
        seed, w, r, t, until, bits = (x[alive] for x in (seed, w, r, t, until, bits))
        bits = mix(bits ^ _OTHER)
        component = (bits % np.uint64(size)).astype(np.int64)
        hit = r * size + component
        if high - low > 1:
            level = low + (bits >> np.uint64(32)).astype(np.float64) * 2.0**-32 * (high - low)
            within = level < w
            np.minimum.at(flat, hit[within], t[within])
        else:
            np.minimum.at(flat, hit, t)


def _fingerprint(elements: np.ndarray, counts: np.ndarray, row: np.ndarray, rows: int, salt: int) -> np.ndarray:
    """A 64-bit hash of a multiset: equal for equal ones in any order."""
    total = np.zeros(rows, np.uint64)
    if len(row):
        at = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        total[row[at]] = np.add.reduceat(mix(elements + np.uint64(salt)) * counts.astype(np.uint64), at)
    return total.view(np.int64)


def _signer(shingle_words: int, bands: int, band_rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in steps(batches, "text"):
            n = part.num_rows
            words, word_row = word_hashes(data, offsets)
            elements, counts, row = multiset(*shingles(words, word_row, shingle_words))
            signature = bag_signatures(elements, counts, row, n, bands * band_rows)
            keys = np.zeros((n, bands), np.uint64)
            values = signature.view(np.uint64).reshape(n, bands, band_rows)
            for k in range(band_rows):
                keys = mix(keys ^ values[:, :, k]) * _STEP
            keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * _OTHER).view(np.int64)
            size = np.bincount(row, counts, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    part.column("text_hash"),
                    pa.array(_fingerprint(elements, counts, row, n, 1)),
                    pa.array(_fingerprint(elements, counts, row, n, 2)),
                    pa.array(size),
                    pa.ListArray.from_arrays(np.arange(0, (n + 1) * bands, bands, dtype=np.int32), pa.array(keys.reshape(-1))),
                    pack(words.astype(np.uint32), word_row, n),
                ],
                names=["id", "text_hash", "f1", "f2", "size", "keys", "words"],
            )

    return sign


@lru_cache(maxsize=4096)
def _bag(words: bytes, shingle_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingle multiset of a packed word list, and its size."""
    w = np.frombuffer(words, np.uint32).astype(np.uint64)
    elements, counts, _ = multiset(*shingles(w, np.zeros(len(w), np.int64), shingle_words))
    return elements, counts, int(counts.sum())


def _overlap(shingle_words: int):
    """Weighted Jaccard similarity of two packed word lists."""

    @F.pandas_udf("double")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left))
        for i, (x, y) in enumerate(zip(left, right, strict=True)):
            (a, n, all_a), (b, m, all_b) = _bag(x, shingle_words), _bag(y, shingle_words)
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            same = b[at] == a
            both = int(np.minimum(n[same], m[at[same]]).sum())
            out[i] = both / (all_a + all_b - both)
        return pd.Series(out)

    return overlap


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``group_id`` (the smallest id of
    its group), ``group_size`` (rows), ``kept`` (it is that smallest one) and
    ``text_hash`` (xxHash of the text).

    Groups are the connected components of all links at ``similarity`` or
    more.  A text of fewer than ``shingle_words`` words is one shingle of all
    its words.  Null texts and texts without a word belong to no group.  Rows
    with equal ids and texts fall in one group, and all of them are ``kept`` if
    their id is; a group whose ids are all null has a null ``group_id`` and
    keeps its rows.  Other columns of ``docs`` are not read.

    Equal multisets collapse to one node first.  In each bucket of a band every
    node is checked against the smallest one.  Where that leaves a bucket in
    several components, all nodes are also checked against the one with the
    fewest shingles of its own.  Nodes that are then still apart are compared if
    they share one of the rarest shingles, without which they cannot be similar.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash")
    )
    with scratch(spark, "near-dedup") as work:
        signed = work.keep(
            source.mapInArrow(
                _signer(shingle_words, bands, band_rows),
                "id long, text_hash long, f1 long, f2 long, size long, keys array<long>, words binary",
            ).withColumn("row", F.monotonically_increasing_id())
        )
        filled = signed.where("size > 0")
        nodes = work.keep(
            filled.groupBy("f1", "f2").agg(F.min("row").alias("node"), F.min("id").alias("least"), F.count("*").alias("rows"))
        )
        keyed = (
            filled.select("row", "size", "keys").join(nodes.select(F.col("node").alias("row")), "row")
            .select(F.col("row").alias("node"), "size", F.explode("keys").alias("key"))
        )
        # Stored before the join, so that Spark can split a bucket that very many texts share.
        shared = work.keep(
            keyed.groupBy("key").agg(F.min(F.struct("node", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
        )
        buckets = work.keep(keyed.join(shared, "key"))
        # The candidates grow with the texts, so they are never broadcast.
        candidates = buckets.select("node").distinct().hint("merge")
        texts = work.keep(filled.select(F.col("row").alias("node"), "words").join(candidates, "node", "left_semi"))

        def linked(pairs: DataFrame) -> DataFrame:
            """The pairs of nodes ``a`` and ``b`` whose texts are similar."""
            left = texts.select(F.col("node").alias("a"), F.col("words").alias("words_a"))
            right = texts.select(F.col("node").alias("b"), F.col("words").alias("words_b"))
            compared = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
            return work.keep(compared.where(_overlap(shingle_words)("words_a", "words_b") >= similarity).select("a", "b"))

        fits = F.least("size", "hub.size") >= similarity * F.greatest("size", "hub.size")
        links = linked(buckets.where((F.col("node") != F.col("hub.node")) & fits).select(F.col("node").alias("a"), F.col("hub.node").alias("b")))
        parts = connected_components(links)
        placed = buckets.join(parts, "node", "left").select("key", "node", "size", F.coalesce("component", "node").alias("part"))
        mixed = work.keep(_mixed(placed))
        bags = work.keep(
            texts.join(mixed.select("node").distinct(), "node", "left_semi").mapInArrow(_spread(shingle_words), "node long, shingle long, times long")
        )
        spread = work.keep(bags.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("node").alias("node"), F.min("times").alias("times")))
        rated = work.keep(_with_partners(mixed, spread, similarity))
        centres = work.keep(rated.groupBy("key").agg(F.max(F.struct(F.col("common") / F.col("size"), "node", "size", "common", "part")).alias("centre")))
        beside = rated.join(centres, "key").where("node <> centre.node")
        to_centre = beside.where((F.col("part") != F.col("centre.part")) & _may_link("size", "common", "centre.size", "centre.common", similarity))
        more = linked(to_centre.select(F.col("node").alias("a"), F.col("centre.node").alias("b")))
        links = work.keep(links.union(more))
        parts = connected_components(links)
        placed = beside.drop("part").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
        mixed = work.keep(_mixed(placed.select("key", "node", "size", "common", "part")))
        links = links.union(linked(_by_rare_shingles(mixed, bags, spread, similarity)))
        parts = connected_components(links)

        member = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
        groups = member.groupBy("component").agg(F.min("least").alias("group_id"), F.sum("rows").alias("group_size"))
        named = member.join(groups, "component").select("f1", "f2", "group_id", "group_size")
        return (
            signed.select("id", "text_hash", "size", "f1", "f2")
            .join(named, ["f1", "f2"], "left")
            .select(
                F.col("id").alias(id_column),
                F.when(F.col("size") > 0, F.col("group_id")).otherwise(F.col("id")).alias("group_id"),
                F.when(F.col("size") > 0, F.col("group_size")).otherwise(F.lit(1)).cast("long").alias("group_size"),
                _is_kept().alias("kept"),
                "text_hash",
            )
            .checkpoint()
        )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """The rows of ``docs`` without those that are not ``kept``, with all their
    columns; of rows that repeat both id and text one stays."""
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    dropped = groups.where("not kept").select(F.col(id_column).alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    same = F.col(f"doc.{id_column}").cast("long").eqNullSafe(F.col("dropped_id")) & (F.xxhash64(f"doc.{text_column}") == F.col("dropped_hash"))
    kept = rows.join(dropped, same, "left_anti").select("doc.*")
    repeated = groups.where("kept").groupBy(id_column, "text_hash").agg(F.count("*").alias("n")).where("n > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates([id_column, text_column])


def _is_kept() -> Column:
    return (F.col("size") == 0) | F.col("id").eqNullSafe(F.col("group_id"))


def _mixed(placed: DataFrame) -> DataFrame:
    """The rows of buckets whose nodes lie in more than one component."""
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q")
    return placed.join(mixed.select("key"), "key", "left_semi")


def _spread(shingle_words: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every shingle of each text and how often it stands there."""
        for batch in batches:
            for node, words in zip(batch.column("node").to_pylist(), batch.column("words"), strict=True):
                elements, counts, _ = _bag(words.as_py(), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), node)), pa.array(elements.view(np.int64)), pa.array(counts)], names=["node", "shingle", "times"]
                )

    return spread


def _may_link(size: str, common: str, other_size: str, other_common: str, similarity: float) -> Column:
    """Whether two texts can be similar, as only the shingles that they have in
    common with any text can overlap."""
    return (1 + similarity) * F.least(common, other_common) >= similarity * (F.col(size) + F.col(other_size)) - 1e-6


def _with_partners(placed: DataFrame, spread: DataFrame, similarity: float) -> DataFrame:
    """The rows that can have a link in their bucket: not even the smallest
    text there is too large for the shingles that they have in common."""
    own = spread.where("texts = 1").groupBy("node").agg(F.sum("times").alias("own"))
    rated = placed.join(own, "node", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0))).drop("own")
    least = rated.groupBy("key").agg(F.min("size").alias("least"))
    return rated.join(least, "key").where(_may_link("size", "common", "least", "common", similarity)).drop("least")


def _by_rare_shingles(mixed: DataFrame, bags: DataFrame, spread: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes in different components that can be similar.

    Two similar texts share one of their rarest shingles, taken in one order
    until those left do not suffice for a link to the smallest text of the
    node's buckets.  Components but the largest of a bucket look for partners.
    """
    sizes = mixed.groupBy("key", "part").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.min("least").alias("least"))
    known = mixed.join(main, "key").groupBy("node", "size", "common", "part").agg(
        F.min("least").alias("least"), F.max(F.col("part") != F.col("main")).alias("seeks")
    )
    least = F.greatest("least", similarity * F.col("size"))
    spare = F.col("size") - similarity / (1 + similarity) * (F.col("size") + least) + 1e-6
    rank = Window.partitionBy("node").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    rarest = (
        bags.join(known, "node").join(spread.select("shingle", "texts"), "shingle")
        .withColumn("rarer", F.coalesce(F.sum("times").over(rank), F.lit(0))).where((F.col("rarer") <= spare) & (F.col("texts") > 1))
    )
    one, other = (rarest.select("shingle", "seeks", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "size", "common", "part"))) for n in "ab")
    return one.where("seeks").drop("seeks").join(other.drop("seeks"), "shingle").where(
        (F.col("part_a") != F.col("part_b")) & _may_link("size_a", "common_a", "size_b", "common_b", similarity)
    ).select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b"))
