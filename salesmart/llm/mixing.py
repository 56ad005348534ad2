"""Mixing sources of documents to target weights.

Every source gets a share of the mix by weight, but never more than a maximum
number of repetitions of itself.  What a capped source cannot take is shared
among the others, and documents are repeated whole: all of them as often as
the target holds the source completely, and a seeded selection once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights dealt to the sources in the order of their names, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix in sizes of the input, and repetitions of a source at most.
SHARE = 1.5
MAX_EPOCHS = 2.0
#: A source's documents are spread over this many ranges of their seeded hash.
RANGES = 4096
#: Up to this many sources the plan is sent to every task (about 100 bytes each).
SMALL_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """``target`` for every row of ``sizes`` (source, source_size).

    With sources in the order of cap over weight, the capped ones come first.
    If the first i are capped, the rest get ``level`` times their weight; the
    level is highest for the true number of capped sources.
    """
    dealt = F.array(*map(F.lit, weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn(
        "weight", F.element_at(dealt, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", max_epochs * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - capped_before) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _beside(rows: DataFrame, sources: DataFrame, *on: Column) -> DataFrame:
    """Join a checkpointed table of few rows per source.  It goes to every
    task while its counted rows are few; beyond that Spark joins by shuffle
    and splits large sources."""
    small = sources.count() <= SMALL_SOURCES
    return rows.join(F.broadcast(sources) if small else sources, list(on))


def mixing_plan(
    rows: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, weights: tuple[float, ...] = WEIGHTS
) -> DataFrame:
    """One row per source of ``rows`` (source, size, place): its size, target,
    ``whole`` repetitions, and the places that are taken once more: all up to
    ``last``, and ``also`` (-1: none).

    Running sums over places go range by range, so no source passes through
    one task, however large it is.
    """
    width = (1 << 63) // RANGES
    ranged = rows.withColumn("range", F.floor(F.col("place") / F.lit(width)))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), share, max_epochs, weights
    )
    plan = (
        targets.withColumn(
            "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
        )
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    same = F.col("source").eqNullSafe(F.col("s"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    reached = _beside(reached, plan.select(F.col("source").alias("s"), "rest"), same).where("before < rest")
    # Only in the last range that the target reaches do single documents matter.
    edge = reached.groupBy("s").agg(F.max(F.struct("range", "before", "rest")).alias("e"))
    edge = edge.select("s", F.col("e.range").alias("r"), "e.before", "e.rest").checkpoint()
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    taken = F.struct("place", (F.col("rest") - F.col("before") - F.sum("size").over(within)).alias("gap"))
    last = (
        _beside(ranged, edge, same, F.col("range") == F.col("r"))
        .withColumn("taken", taken)
        .groupBy("s")
        .agg(
            F.max(F.when(F.col("taken.gap") >= 0, F.col("taken"))).alias("taken"),
            F.struct((F.min("r") * width - 1).alias("place"), (F.min("rest") - F.min("before")).alias("gap")).alias("none"),
        )
        .select("s", F.coalesce("taken", "none").alias("taken"))
        .select("s", F.col("taken.place").alias("last"), "taken.gap")
        .checkpoint()
    )
    # The document that fits the remaining gap best is taken as well.
    off = F.abs(F.col("size") - F.col("gap"))
    also = (
        _beside(rows, last, same).where((F.col("place") > F.col("last")) & (off < F.col("gap")))
        .groupBy("s").agg(F.min(F.struct(off, "place")).alias("best")).select(F.col("s").alias("z"), "best.place")
    )
    return (
        plan.join(last, same, "left").join(also, F.col("source").eqNullSafe(F.col("z")) & F.col("s").eqNullSafe(F.col("z")), "left")
        .select(
            "source", "source_size", "target", F.col("whole").cast("int").alias("whole"),
            F.coalesce("last", F.lit(-1)).alias("last"), F.coalesce("place", F.lit(-1)).alias("also"),
        )
    )


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` with a struct ``mix``: ``size`` in words,
    ``source_size``, ``target`` of its source and ``repeats``, the times that
    the mix takes the row.

    The mix holds ``share`` times the words of the input, as far as
    ``max_epochs`` allows.  Null is a source of its own, last in order.  Null
    and empty texts have size 0.  The same rows and seed give the same mix;
    rows that agree in id and text go together.  An existing column ``mix`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != "mix"]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_column], docs[text_column]), 1)
    size = word_count(docs[text_column])
    rows = docs.select(docs[source_column].alias("source"), size.alias("size"), place.alias("place")).checkpoint()
    plan = mixing_plan(rows, share, max_epochs, weights).select(F.struct("*").alias("plan")).checkpoint()
    placed = docs.select(
        F.struct(*(docs[c] for c in columns)).alias("doc"), F.struct(docs[source_column].alias("source"), size.alias("size"), place.alias("place")).alias("row")
    )
    again = (F.col("row.place") <= F.col("plan.last")) | (F.col("row.place") == F.col("plan.also"))
    repeats = F.col("plan.whole") + F.when(again, 1).otherwise(0)
    return _beside(placed, plan, F.col("row.source").eqNullSafe(F.col("plan.source"))).select(
        "doc.*", F.struct(F.col("row.size"), F.col("plan.source_size"), F.col("plan.target"), repeats.alias("repeats")).alias("mix")
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    mixed = mix_sources(docs, **options)
    return (
        mixed.where("mix.repeats > 0")
        .withColumn("mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.repeats"))))
        .select(*(c for c in docs.columns if c != "mix"))
    )
