"""Documents with identical texts, by Grace hash deduplication.

Records are partitioned on a hash of their text, and a bucket that is too
large for memory is partitioned again into spill files, until each bucket fits
one open-addressing table that compares complete texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import steps

#: Text that one table holds before its bucket is split.
TABLE_BYTES = 48 << 20
#: A bucket is split by this many bits of the key at a time.
FANOUT_BITS = 4

_FIELDS = pa.schema([("key", pa.string()), ("text", pa.string()), ("keep", pa.int64()), ("size", pa.int64()), ("ties", pa.int64())])
_RECORD = "key string, text string, keep long, size long, ties long"


class TextTable:
    """An open-addressing hash table with one entry per distinct text.

    An entry is ``[key, text, keep, size, ties]``: the largest id, the number
    of rows and how many of them have that id.
    """

    def __init__(self) -> None:
        self.entries: list[list] = []
        self.slots = [-1] * 1024
        self.bytes = 0

    def add(self, key: str, text: str, keep: int | None, size: int, ties: int) -> None:
        at = self._slot(key, text)
        if self.slots[at] < 0:
            self.slots[at] = len(self.entries)
            self.entries.append([key, text, keep, size, ties])
            self.bytes += len(text) + 300
            if 2 * len(self.entries) > len(self.slots):
                self._grow()
            return
        entry = self.entries[self.slots[at]]
        entry[3] += size
        if keep == entry[2]:
            entry[4] += ties
        elif entry[2] is None or (keep is not None and keep > entry[2]):
            entry[2], entry[4] = keep, ties

    def _slot(self, key: str, text: str) -> int:
        """The slot that holds this text, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int(key[-12:], 16) & mask
        while self.slots[at] >= 0:
            entry = self.entries[self.slots[at]]
            if entry[1] == text:
                return at
            if entry[0] == key:
                raise ValueError(f"two different texts have the key {key}")
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for i, entry in enumerate(self.entries):
            self.slots[self._slot(entry[0], entry[1])] = i

    def batches(self, with_text: bool = True, step_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for entry in self.entries:
            rows.append(entry)
            held += len(entry[1])
            if held > step_bytes or len(rows) == 10_000:
                yield _batch(rows, with_text)
                rows, held = [], 0
        if rows:
            yield _batch(rows, with_text)


def _batch(rows: list[list], with_text: bool = True) -> pa.RecordBatch:
    key, text, keep, size, ties = zip(*rows, strict=True)
    columns = {"key": key, "text": text, "keep": keep, "size": size, "ties": ties}
    fields = [f for f in _FIELDS if with_text or f.name != "text"]
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in fields], schema=pa.schema(fields))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for part, _, _ in steps(batches, "text"):
        yield from zip(*(part.column(f.name).to_pylist() for f in _FIELDS), strict=True)


def _collapse(table_bytes: int):
    """Merge equal texts of one task's rows, so that a text with very many
    copies crosses the shuffle once per task and table."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextTable()
        for record in _records(batches):
            table.add(*record)
            if table.bytes > table_bytes:
                yield from table.batches()
                table = TextTable()
        yield from table.batches()

    return collapse


def grace(records: Iterator[tuple], table_bytes: int, depth: int = 0) -> Iterator[TextTable]:
    """Tables that together hold every distinct text once.

    While the texts fit, they stay in one table.  Beyond that, the table and
    all further records go to spill files by the next bits of the key, and
    each file is treated alike.  The files are the task's private scratch, as
    Spark's own spills are: they have no name, end with the task, and are made
    anew if the task runs again elsewhere.
    """
    table, files, writers = TextTable(), [], []
    held: list[list[tuple]] = [[] for _ in range(1 << FANOUT_BITS)]
    sizes = [0] * len(held)

    def spill(record: tuple) -> None:
        part = int(record[0][depth], 16)
        held[part].append(record)
        sizes[part] += len(record[1])
        if sizes[part] > table_bytes // (4 * len(held)) or len(held[part]) == 10_000:
            flush(part)

    def flush(part: int) -> None:
        if held[part]:
            writers[part].write_batch(_batch(held[part]))
            held[part], sizes[part] = [], 0

    for record in records:
        if not files:
            table.add(*record)
            if table.bytes > table_bytes and len(table.entries) > 1:
                files = [tempfile.TemporaryFile() for _ in held]
                writers = [pa.ipc.new_stream(f, _FIELDS) for f in files]
                for entry in table.entries:
                    spill(tuple(entry))
                table = TextTable()
        else:
            spill(record)
    if not files:
        yield table
    for part, file in enumerate(files):
        flush(part)
        writers[part].close()
        file.seek(0)
        with file, pa.ipc.open_stream(file) as stream:
            yield from grace(_records(iter(stream)), table_bytes, depth + 1)


def _deduplicate(table_bytes: int):
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grace(_records(batches), table_bytes):
            yield from table.batches(with_text=False)

    return deduplicate


def _unchanged(text: Column) -> Column:
    return text


def _keyed(docs: DataFrame, text_column: str, normalise: Callable[[Column], Column]) -> Column:
    return F.sha2(normalise(F.coalesce(docs[text_column], F.lit(""))), 256)


def text_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = _unchanged,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """One row per distinct text: ``key`` (SHA-256 of the normalised text),
    ``keep`` (largest id), ``size`` (rows) and ``ties`` (rows with that id)."""
    text = normalise(F.coalesce(docs[text_column], F.lit("")))
    records = docs.select(
        F.sha2(text, 256).alias("key"),
        text.alias("text"),
        docs[id_column].cast("long").alias("keep"),
        F.lit(1).cast("long").alias("size"),
        F.lit(1).cast("long").alias("ties"),
    )
    return (
        records.mapInArrow(_collapse(table_bytes), _RECORD)
        .repartition("key")
        .mapInArrow(_deduplicate(table_bytes), "key string, keep long, size long, ties long")
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = _unchanged,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id with
    the same text), ``group_size`` (rows with it), ``kept`` (the row has that
    id) and ``text_sha256``.

    A null text equals an empty one.  Null ids rank below all others; a group
    of null ids alone keeps all its rows.  Rows that repeat both id and text
    are one document and are kept or dropped together.  Other columns are not
    read.
    """
    groups = text_groups(docs, id_column, text_column, normalise, table_bytes)
    rows = docs.select(docs[id_column].cast("long").alias("id"), _keyed(docs, text_column, normalise).alias("key"))
    return rows.join(groups, "key").select(
        F.col("id").alias(id_column),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("key").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = _unchanged,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their
    columns.  Of rows that repeat both id and text any one stays."""
    groups = text_groups(docs, id_column, text_column, normalise, table_bytes).checkpoint()
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select("*", _keyed(docs, text_column, normalise)).toDF(*names, "_key")
    found = groups.select(F.col("key").alias("_key"), F.col("keep").alias("_keep"))
    at = names[docs.columns.index(id_column)]
    kept = rows.join(found, "_key").where(F.col(at).cast("long").eqNullSafe(F.col("_keep")))
    if not groups.where("ties > 1").isEmpty():
        kept = kept.dropDuplicates(["_key"])
    return kept.select(*names).toDF(*docs.columns)
