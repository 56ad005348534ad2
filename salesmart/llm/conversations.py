"""Prefix trie of conversations: which openings they share, and what sharing
the work on them saves.

A conversation is cut into blocks of equally many turns.  Equal blocks after
equal blocks fall together first, so copies are counted once; only where
different blocks follow one another is the trie refined turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import scratch

#: Turns of a block.
BLOCK_TURNS = 8
#: Ids that are written into one piece of a list before it is hashed.
LISTED_IDS = 4096

#: A node is known by two checksums of all turns that lead to it.
NODE = ["x", "y"]


def _folded(turns: Column, start: Column, field: str) -> Column:
    return F.aggregate(turns, start, lambda total, turn: total.bitwiseXOR(turn[field]))


def _turns(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per turn of every block: its node and its parent's."""
    spread = blocks.select(*columns, "before_x", "before_y", "turns", F.posexplode("turns").alias("i", "turn"))
    until = F.slice("turns", F.lit(1), F.col("i") + 1)
    node = [_folded(until, F.col(f"before_{c}"), c).alias(c) for c in NODE]
    return spread.select(*columns, *node, F.col("turn.at").alias("depth"), "turn").select(
        *columns, *NODE, *(F.col(c).bitwiseXOR(F.col(f"turn.{c}")).alias(f"parent_{c}") for c in NODE), "depth", "turn.bytes"
    )


def _blocks(turns: DataFrame, conversations: DataFrame | None, size: int) -> DataFrame:
    """Blocks of every conversation with the checksums of all turns before
    them.  Turn 0 is the root, which conversations without turns have too."""
    texts = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", texts[0].alias("role"),
        F.xxhash64(*texts).alias("x"), F.xxhash64(F.lit(1), *texts).alias("y"), F.octet_length(texts[1]).cast("long").alias("bytes"),
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", *NODE)
    placed = said.select("conv", F.row_number().over(order).alias("at"), *NODE, "bytes")
    ids = said.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = ids.distinct().select("conv", F.lit(0).alias("at"), F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(0).alias("bytes"))
    tagged = placed.union(roots).select(
        "conv", F.floor(F.col("at") / size).alias("block"), F.struct("at", *(F.xxhash64("at", c).alias(c) for c in NODE), "bytes").alias("turn")
    )
    blocks = tagged.groupBy("conv", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    digests = [_folded(F.col("turns"), F.lit(0).cast("long"), c).alias(f"own_{c}") for c in NODE]
    along = Window.partitionBy("conv").orderBy("block")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.bit_xor(f"own_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in NODE]
    return blocks.select("*", *digests).select("*", *before, F.lead("block").over(along).isNull().alias("last"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node with its conversations counted and the smallest of them."""
    after = ["block", "before_x", "before_y"]
    kinds = blocks.groupBy(*after, "own_x", "own_y").agg(
        F.count("*").alias("n"), F.min("conv").alias("least"), F.any_value("turns").alias("turns")
    )
    # The first blocks of all conversations follow the same nothing.
    later = kinds.where("block > 0")
    split = later.groupBy(*after).count().where("count > 1").select(*after)
    alone = _turns(later.join(split, after, "left_anti"), "n", "least")
    siblings = _turns(kinds.where("block = 0").unionByName(later.join(split, after, "left_semi")), "n", "least")
    met = siblings.groupBy(*NODE, "parent_x", "parent_y", "depth", "bytes").agg(F.sum("n").alias("n"), F.min("least").alias("least"))
    return alone.unionByName(met)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, piece by piece; rows come sorted by node
    and piece, so a list of any length needs no memory."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
            if (x, y) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """A checksum of the conversations that end in each node."""
    ended = blocks.where("last").select(*(F.col(f"before_{c}").bitwiseXOR(F.col(f"own_{c}")).alias(c) for c in NODE), "conv")
    pieces = ended.groupBy(*NODE, F.floor(F.col("conv") / LISTED_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(_hashed, "x long, y long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node: a distinct sequence of first turns (role and text).

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are not read.  Turns follow their number, null first, and repeated numbers
    their role and then a checksum.  Null roles and texts are empty; rows with
    a null id are left out.  ``conversations`` names in ``conv_id`` more
    conversations, which may have no turn and then end in the root.  Without
    any conversation there is no node.

    ``conv_id`` is the smallest member: conversation that starts with the
    node's turns.  ``depth`` counts these turns, ``n_convs`` the members and
    ``n_children`` the nodes one turn longer; ``parent_conv_id`` is null for
    the root.  Over the node and all below it, ``n_leaves`` counts those
    without children, and ``saved_tokens`` adds up the UTF-8 bytes of each
    last text for every member but one.  ``ends_sha256`` is the checksum of the
    ids, in order and joined by commas, of members that have no further turn.

    The turns of one conversation pass through one task in order, as numbers
    of fixed size.
    """
    with scratch(turns.sparkSession, "conversations") as work:
        blocks = work.keep(_blocks(turns, conversations, block_turns))
        nodes = work.keep(_nodes(blocks))
        children = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count("*").alias("n_children"))
        nodes = work.keep(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

        # Each node belongs to its smallest member.  What a conversation owns
        # below one of its turns counts for that turn's node, whoever owns it.
        owned = nodes.select(
            F.col("least").alias("conv"), "depth", ((F.col("n") - 1) * F.col("bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
        )
        owners = blocks.join(owned.select("conv").distinct(), "conv", "left_semi")
        below = Window.partitionBy("conv").orderBy(F.col("depth").desc())
        under = (
            _turns(owners, "conv").join(owned, ["conv", "depth"], "left")
            .select(*NODE, *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("saved", "leaf")))
            .groupBy(*NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
        )
        parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col("least").alias("parent_conv_id"))
        above = work.keep(nodes.where("depth > 0").join(parents, ["parent_x", "parent_y"]).select(*NODE, "parent_conv_id"))
        return (
            nodes.join(under, NODE).join(above, NODE, "left").join(_ends(blocks), NODE, "left")
            .select(
                F.col("least").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"),
                "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            )
            .checkpoint()
        )
