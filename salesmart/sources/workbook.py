"""Workbook (.xlsx) exports, decoded in parallel on the executors, and the
CSV copy made from them.

``read_workbooks`` lists the files with the ``binaryFile`` source and
decodes each workbook's first sheet inside ``mapInPandas`` with the
standard library (a workbook is a zip of XML parts), so parallelism is one
task per workbook and nothing passes through the driver.  Cells are typed
by the declared schema: shared and inline strings, numbers, and absent
cells as nulls.  A number in a date format is a date cell and reads as text
in the pattern of the other exports.

``convert_if_missing`` keeps CSV copies as versions under one folder, each
marked complete by Spark's ``_SUCCESS`` file.  The newest complete version
is used as it is; a new version is written only when none is complete or
a refresh is asked for.  Older or unfinished versions are never deleted.
"""

from __future__ import annotations

import io
import posixpath
import re
import time
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.schemas import RAW_SCHEMA
from salesmart.sources.csv import read_csv, write_csv

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

#: Built-in number formats that show a date or a time.
DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
#: Parts of a number format that are shown as they are, and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
#: Rows of a sheet that are decoded at a time.
CHUNK_ROWS = 10_000


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles whose format shows a date or a time."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    formats = set(DATE_FORMATS)
    for fmt in root.iter(f"{_MAIN}numFmt"):
        if re.search("[dmyhs]", _LITERAL.sub("", fmt.get("formatCode", "")).lower().replace("general", "")):
            formats.add(int(fmt.get("numFmtId")))
        else:
            formats.discard(int(fmt.get("numFmtId")))
    styles = root.find(f"{_MAIN}cellXfs")
    return set() if styles is None else {n for n, xf in enumerate(styles) if int(xf.get("numFmtId", "0")) in formats}


def _day_zero(book: zipfile.ZipFile) -> datetime:
    """The date that the workbook counts days from."""
    settings = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}workbookPr")
    later = settings is not None and settings.get("date1904") in ("1", "true")
    return datetime(1904, 1, 1) if later else datetime(1899, 12, 30)


def date_text(days: str, day_zero: datetime) -> str:
    """A date cell as ``yyyy-MM-dd HH:mm:ss``, to the nearest second.  Days are
    counted as if 1900 had a 29th of February, so earlier ones lie one off."""
    number = Decimal(days)
    if day_zero.year == 1899 and number < 60:
        number += 1
    seconds = int((number * 86_400).to_integral_value(ROUND_HALF_UP))
    return str(day_zero + timedelta(seconds=seconds))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _text_of(node) -> str:
    """Text of a shared or inline string, rich-text runs included."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Rows of the first sheet as {column index: cell text}; absent cells are missing."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared, dates, day_zero = _shared_strings(book), _date_styles(book), _day_zero(book)
        times: dict[str, str] = {}  # the lines of an invoice share theirs
        with book.open(_first_sheet_path(book)) as sheet:
            for _, elem in ElementTree.iterparse(sheet):
                if elem.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, str] = {}
                for pos, cell in enumerate(elem.iter(f"{_MAIN}c")):
                    ref = cell.get("r")
                    idx = _column_index(ref) if ref else pos
                    kind = cell.get("t", "n")
                    if kind == "inlineStr":
                        node = cell.find(f"{_MAIN}is")
                        value = None if node is None else _text_of(node)
                    else:
                        v = cell.find(f"{_MAIN}v")
                        value = None if v is None else v.text
                        if value is not None and kind == "s":
                            value = shared[int(value)]
                        elif value is not None and kind == "n" and int(cell.get("s", "0")) in dates:
                            if value not in times:
                                times[value] = date_text(value, day_zero)
                            value = times[value]
                        elif value is not None and kind == "d":
                            value = str(datetime.fromisoformat(value).replace(tzinfo=None, microsecond=0))
                    if value is not None and value != "":
                        cells[idx] = value
                yield cells
                elem.clear()


def _typed(value: str | None, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(Decimal(value))
    if isinstance(dtype, T.DoubleType):
        return float(value)
    if isinstance(dtype, T.DecimalType):
        try:
            return Decimal(value).quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
        except InvalidOperation as err:
            raise ValueError(f"not a number: {value!r}") from err
    raise TypeError(f"unsupported cell type {dtype.simpleString()}")


def _typed_column(values: list[str | None], dtype: T.DataType) -> list:
    """``values`` as ``dtype``, each distinct one read once."""
    if isinstance(dtype, T.StringType):
        return values
    known = {value: _typed(value, dtype) for value in set(values)}
    return [known[value] for value in values]


def decode_workbook(content: bytes, schema: T.StructType, chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """The first sheet of one workbook as typed rows, some at a time; the
    header row names the columns."""
    rows = sheet_rows(content)
    header = next(rows, None)
    if header is None:
        return
    position = {name: idx for idx, name in header.items()}
    missing = [f.name for f in schema.fields if f.name not in position]
    if missing:
        raise ValueError(f"workbook lacks columns: {', '.join(missing)}")
    filled = filter(None, rows)
    while chunk := list(islice(filled, chunk_rows)):
        yield _frame([_typed_column([cells.get(position[f.name]) for cells in chunk], f.dataType) for f in schema.fields], schema)


def _frame(columns: list[list], schema: T.StructType) -> pd.DataFrame:
    out = {}
    for f, values in zip(schema.fields, columns, strict=True):
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            out[f.name] = pd.array(values, dtype="Int64" if isinstance(f.dataType, T.LongType) else "Int32")
        elif isinstance(f.dataType, T.DoubleType):
            out[f.name] = pd.array(values, dtype="Float64")
        else:
            out[f.name] = pd.Series(values, dtype=object)
    return pd.DataFrame(out)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of the first sheet of every ``.xlsx`` file under ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("content")
    )
    # The file source packs workbooks into partitions by size, so each task
    # decodes a few workbooks (or one large one) without shuffling their bytes.
    return decode_workbooks(files, schema)


def decode_workbooks(files: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of the first sheet of every workbook in the binary column
    ``content`` of ``files``."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_workbook(bytes(content), schema)

    return files.select("content").mapInPandas(decode, schema)


# -- CSV copies --------------------------------------------------------------
def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; the file source checks it when a read is declared."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def complete_copies(spark: SparkSession, copies_dir: str) -> list[str]:
    """Complete copy folders under ``copies_dir``, newest first.

    The folders are found from their data files (only paths and times are
    listed, never contents); a folder counts when its ``_SUCCESS`` marker
    exists.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{copies_dir.rstrip('/')}/*").select("path", "modificationTime").collect()
    except AnalysisException:
        return []
    newest: dict[str, object] = {}
    for r in files:
        folder = r["path"].rsplit("/", 1)[0]
        if folder not in newest or r["modificationTime"] > newest[folder]:
            newest[folder] = r["modificationTime"]
    complete = [f for f in newest if path_exists(spark, f"{f}/_SUCCESS")]
    return sorted(complete, key=lambda f: (newest[f], f), reverse=True)


def new_copy_folder(copies_dir: str) -> str:
    return f"{copies_dir.rstrip('/')}/copy-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def convert_if_missing(
    spark: SparkSession,
    workbooks_dir: str,
    copies_dir: str,
    refresh: bool = False,
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Rows of the newest complete CSV copy, converting the workbooks into a
    new copy first when no complete copy exists or ``refresh`` is set.  A
    stale complete copy is used as it is; its workbooks are not read."""
    existing = [] if refresh else complete_copies(spark, copies_dir)
    if existing:
        folder = existing[0]
    else:
        folder = new_copy_folder(copies_dir)
        write_csv(read_workbooks(spark, workbooks_dir, schema), folder)
    return read_csv(spark, folder, schema)

