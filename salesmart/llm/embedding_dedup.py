"""Near-duplicate vectors by product quantisation.

Vectors fall into coarse inverted lists, and the rest to the list's centre is
stored as one byte for each subspace.  A vector looks into every list that can
hold a partner, estimates the cosine of all members from lookup tables, and
computes the exact cosine where the estimate leaves it open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.scratch import scratch

SIMILARITY = 0.95
#: The index is fitted on at most about this many vectors.
SAMPLE = 32_768
#: Sample vectors per coarse list at least, subspaces, and codes of each.
PER_LIST = 32
SUBSPACES = 16
CODES = 256
#: Members of a list that one task compares at a time.
BLOCK = 8192
#: Vectors that look into a block in one step.
STEP = 512


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)


def _k_means(x: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = np.concatenate([_nearest(x[i : i + 4096], centres) for i in range(0, len(x), 4096)])
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centres, and for each subspace the vectors that its codes mean."""

    centres: np.ndarray
    books: list[np.ndarray]
    parts: list[slice]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _k_means(sample, lists, 1)
        rest = sample - centres[_nearest(sample, centres)]
        edges = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
        return cls(centres, [_k_means(rest[:, p], CODES, 2 + i, 5) for i, p in enumerate(parts)], parts)

    def encode(self, x: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of unit vectors in their lists, and how far off the vectors
        that the codes mean are."""
        rest = x - self.centres[of]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], 1)
        for i, (p, b) in enumerate(zip(self.parts, self.books, strict=True)):
            rest[:, p] -= b[codes[:, i]]
        return codes.astype(np.uint8), np.sqrt((rest**2).sum(1))

    def estimates(self, queries: np.ndarray, of: int, codes: np.ndarray) -> np.ndarray:
        """Products of queries with coded members of one list, by table lookup."""
        total = np.repeat((queries @ self.centres[of])[:, None], len(codes), 1)
        for i, (p, b) in enumerate(zip(self.parts, self.books, strict=True)):
            total += np.take(queries[:, p] @ b.T, codes[:, i], axis=1)
        return total

    def edges(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Distance of each vector from the plane halfway between its own
        list's centre and every other one (0 for its own)."""
        square = (self.centres**2).sum(1)
        far = square - 2 * x @ self.centres.T
        apart = np.sqrt(np.maximum(square[own][:, None] + square - 2 * self.centres[own] @ self.centres.T, 1e-12))
        out = (far - far[np.arange(len(x)), own][:, None]) / (2 * apart)
        out[np.arange(len(x)), own] = 0
        return out


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, dimension)


def _unit(x: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision; the largest component goes first, so
    that no square overflows or vanishes."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _route(quantiser: Quantiser, dimension: int, reach: float, blocks: dict[int, int] | None):
    """Send each vector to its own list as a member, and to every list within
    reach as a query.

    Two linked vectors are at most ``2 * reach`` apart.  If they are in
    different lists, the plane between the two centres separates them, so one
    of them is within ``reach`` of it and finds the other.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = _unit(_matrix(part.column("vector"), dimension))
                own = _nearest(x, quantiser.centres)
                if blocks is None:
                    yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32))], names=["list"])
                    continue
                n = np.array([blocks.get(i, 1) for i in range(len(quantiser.centres))])
                row, to = np.nonzero(quantiser.edges(x, own) <= reach)
                times = n[to]
                row, to = np.repeat(row, times), np.repeat(to, times)
                block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                row_number = np.asarray(part.column("row"))
                member = (to == own[row]) & (block == row_number[row] % n[to])
                for role, chosen in enumerate((np.flatnonzero(member), np.arange(len(row)))):
                    for i in range(0, len(chosen), 4096):
                        s = chosen[i : i + 4096]
                        sent = [to[s], block[s], np.full(len(s), role, np.int8), own[row[s]]]
                        kinds = [pa.int32(), pa.int32(), pa.int8(), pa.int32()]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(v, k) for v, k in zip(sent, kinds, strict=True)]
                            + [part.column(c).take(pa.array(row[s])) for c in ("row", "copies", "vector")],
                            names=["list", "block", "role", "own", "row", "copies", "vector"],
                        )

    return route


def _compare(quantiser: Quantiser, dimension: int, reach: float, similarity: float):
    """Count the links of each vector in one block after the other.

    Rows come sorted by list, block and role: first the members of a block,
    which stay in memory, then the vectors that look into it.  For components
    it is enough to tie each vector to one other of its component here.
    """
    result = ["row", "links", "tied"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, members, queries = None, [], []
        block = None

        def answers(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal block, queries
            if members and queries and (last or sum(len(q[0]) for q in queries) >= STEP):
                if block is None:
                    row, copies, x = (np.concatenate([m[k] for m in members]) for k in (0, 2, 3))
                    of = np.full(len(x), at[0])
                    codes, off = quantiser.encode(x, of)
                    block = row, copies, x, codes, off, quantiser.edges(x, of)
                columns = [np.concatenate(c) for c in zip(*queries, strict=True)]
                for i in range(0, len(columns[0]), STEP):
                    yield from _links(quantiser, at[0], block, *(c[i : i + STEP] for c in columns), reach, similarity, result)
                queries = []
            elif last:
                queries = []

        for batch in batches:
            lists, blocks, roles = (np.asarray(batch.column(c)) for c in ("list", "block", "role"))
            cut = np.flatnonzero((lists[1:] != lists[:-1]) | (blocks[1:] != blocks[:-1]) | (roles[1:] != roles[:-1])) + 1
            for a, b in zip([0, *cut], [*cut, batch.num_rows], strict=True):
                if a == b:
                    continue
                if (lists[a], blocks[a]) != at:
                    yield from answers(True)
                    at, members, block = (int(lists[a]), int(blocks[a])), [], None
                part = batch.slice(a, b - a)
                found = *(np.asarray(part.column(c)) for c in ("row", "own", "copies")), _unit(_matrix(part.column("vector"), dimension))
                (queries if roles[a] else members).append(found)
                yield from answers(False)
        yield from answers(True)

    return compare


def _links(quantiser, of, block, row, own, copies, x, reach, similarity, names) -> Iterator[pa.RecordBatch]:
    members, held, y, codes, off, edges = block
    # The estimate is wrong by no more than the coded vector is off.
    q, m = np.nonzero(quantiser.estimates(x, of, codes) + off >= similarity - 1e-9)
    # A pair that meets twice counts once: in one list by order, between two
    # lists where the query comes from the lower one.
    inside = own[q] == of
    once = np.where(inside, row[q] < members[m], (own[q] < of) | (edges[m, own[q]] > reach))
    q, m = q[once], m[once]
    close = np.concatenate(
        [np.einsum("ij,ij->i", x[q[i : i + 65536]], y[m[i : i + 65536]]) >= similarity for i in range(0, len(q), 65536)]
        or [np.zeros(0, bool)]
    )
    q, m = q[close], m[close]
    if not len(q):
        return
    ids, node = np.unique(np.concatenate([row[q], members[m]]), return_inverse=True)
    a, b = node[: len(q)], node[len(q) :]
    others = np.bincount(node, np.concatenate([held[m], copies[q]]), len(ids)).astype(np.int64)
    least = np.arange(len(ids))
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, least[a])
        if (least == before).all():
            break
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(others), pa.array(ids[least])], names=names
    )


def vector_links(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    similarity: float = SIMILARITY,
    sample: int = SAMPLE,
    block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows with a
    cosine of ``similarity`` or more), ``component_id`` (the smallest id that
    links reach) and ``kept`` (it is that one).

    A vector that is null, empty, zero or of another length than most, or that
    holds a null or non-finite component, links with nothing.  Equal vectors link
    like any others, but are searched for once, with their number.  Other columns are not read.  ``similarity`` must be above
    0.  The index is fitted on at most about ``sample`` vectors and holds all;
    the lists and the lookup bounds lose no link.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    sound = F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0),
        F.lit(False),
    )
    with scratch(spark, "vectors") as work:
        rows = work.keep(
            source.select("id", F.when(sound, F.col("vector")).alias("vector"))
            .select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("vector").alias("f1"), F.xxhash64(F.lit(1), "vector").alias("f2"))
        )
        sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("d")).count()
        common = sizes.orderBy(F.desc("count"), "d").first()
        if common is None:
            return _named(rows.withColumn("links", F.lit(0)).withColumn("component_id", F.col("id")), id_column).checkpoint()
        dimension = common["d"]
        sized = rows.where(F.size("vector") == dimension)
        kinds = work.keep(sized.groupBy("f1", "f2").agg(F.min("row").alias("first"), F.count("*").alias("copies")))
        usable = work.keep(sized.select("row", "vector").join(kinds.select(F.col("first").alias("row"), "copies"), "row"))
        count = usable.count()
        drawn = usable.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < min(1.0, sample / count) * (1 << 30)) if count > sample else usable
        x = _unit(_matrix(drawn.orderBy("row").select("vector").toArrow().column(0).combine_chunks(), dimension))
        quantiser = Quantiser.fit(x, max(1, min(int(2 * math.sqrt(count)), len(x) // PER_LIST)))
        reach = math.sqrt(2 - 2 * min(similarity, 1.0)) / 2 + 1e-7
        held = usable.mapInArrow(_route(quantiser, dimension, reach, None), "list int").groupBy("list").count()
        blocks = {r["list"]: -(-r["count"] // block) for r in held.where(F.col("count") > block).collect()}
        routed = usable.mapInArrow(
            _route(quantiser, dimension, reach, blocks),
            "list int, block int, role byte, own int, row long, copies long, vector array<double>",
        )
        found = work.keep(
            routed.repartition("list", "block").sortWithinPartitions("list", "block", "role")
            .mapInArrow(_compare(quantiser, dimension, reach, similarity), "row long, links long, tied long")
        )
        parts = connected_components(found.select(F.col("row").alias("a"), F.col("tied").alias("b")))
        links = found.groupBy("row").agg(F.sum("links").alias("links"))
        kinds = work.keep(
            kinds.join(links.toDF("first", "links"), "first", "left").join(parts.toDF("first", "component"), "first", "left")
            .select("f1", "f2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component"))
        )
        placed = rows.select("row", "id", F.when(F.size("vector") == dimension, F.col("f1")).alias("f1"), "f2").join(kinds, ["f1", "f2"], "left")
        placed = placed.withColumn("component", F.coalesce("component", "row"))
        least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
        return _named(placed.join(least, "component"), id_column).checkpoint()


def _named(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
