"""CSV, workbook and JDBC sources keep every value; inputs are invented for the test."""

from __future__ import annotations

import io
import os
import zipfile
from decimal import Decimal

from salesmart.schemas import RAW_SCHEMA
from salesmart.sources import workbook

ODD_ROWS = [
    ("1", "A1", 'He said "hi", twice', 1, "2011-01-01 00:00:00", Decimal("1.0050"), 1.0, "France"),
    ("2", "B2", "two\nlines", 2, "2011-01-02 00:00:00", Decimal("0.0010"), None, "CAFÉ "),
    ("3", "C3", "  padded  ", -3, "2011-01-03 00:00:00", Decimal("-2.5000"), 3.0, None),
    ("3", "C3", "  padded  ", -3, "2011-01-03 00:00:00", Decimal("-2.5000"), 3.0, None),
    ("4", "D4", None, None, "2011-01-04 00:00:00", Decimal("3.0000"), 4.0, "CRÈME BRÛLÉE"),
]


def _tiny_workbook() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    names = RAW_SCHEMA.fieldNames()
    shared = names + ["A1", "Mug"]
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    row2 = ('<c r="A2" t="inlineStr"><is><t>100</t></is></c><c r="B2" t="s"><v>8</v></c>'
            '<c r="C2" t="s"><v>9</v></c><c r="D2"><v>12</v></c>'
            '<c r="E2" t="inlineStr"><is><t>2011-01-01 08:00:00</t></is></c><c r="F2"><v>1.67999999999</v></c>'
            '<c r="H2" t="inlineStr"><is><r><t>Fr</t></r><r><t>ance</t></r></is></c>')
    sheet = f'<worksheet {ns}><sheetData><row r="1">{header}</row><row r="2">{row2}</row></sheetData></worksheet>'
    other = f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>'
    sst = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    book = (f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId7"/>'
            '<sheet name="T" sheetId="2" r:id="rId8"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/other.xml"/>'
            f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/first.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/first.xml", sheet)
        z.writestr("xl/worksheets/other.xml", other)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_workbook_first_sheet_is_typed(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    for i in range(3):
        (folder / f"b{i}.xlsx").write_bytes(_tiny_workbook())
    rows = workbook.read_workbooks(spark, str(folder)).collect()
    assert len(rows) == 3
    r = rows[0]
    assert (r["InvoiceNo"], r["StockCode"], r["Description"], r["Quantity"], r["InvoiceDate"]) == (
        "100", "A1", "Mug", 12, "2011-01-01 08:00:00")
    assert r["UnitPrice"] == Decimal("1.6800") and r["CustomerID"] is None and r["Country"] == "France"


def test_convert_if_missing_uses_complete_copy(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    (books / "b.xlsx").write_bytes(_tiny_workbook())
    copies = str(tmp_path / "copies")
    first = workbook.convert_if_missing(spark, str(books), copies)
    assert first.count() == 1
    (books / "c.xlsx").write_bytes(_tiny_workbook())
    assert workbook.convert_if_missing(spark, str(books), copies).count() == 1
    assert workbook.convert_if_missing(spark, str(books), copies, refresh=True).count() == 2
    # A copy without its completion marker does not count.
    unfinished = os.path.join(copies, "copy-99999999T999999-unfinished")
    os.makedirs(unfinished)
    assert len(workbook.complete_copies(spark, copies)) == 2


def test_extract_from_workbooks_through_a_copy(spark, tmp_path):
    from salesmart import jobs
    from salesmart.sources.tables import Store

    books = tmp_path / "books"
    books.mkdir()
    (books / "b.xlsx").write_bytes(_tiny_workbook())
    store = Store(spark, prefix=f"wb{os.urandom(4).hex()}_")
    copies = str(tmp_path / "copies")
    first = jobs.run_extract_files(spark, store, workbook_dir=str(books), copies_dir=copies)
    assert (first["row_count"], first["column_count"]) == (1, 8)
    assert first["profile"]["CustomerID"] == ("double", 0)
    (books / "c.xlsx").write_bytes(_tiny_workbook())
    assert jobs.run_extract_files(spark, store, workbook_dir=str(books), copies_dir=copies)["row_count"] == 1
    assert store.read(jobs.STAGING).count() == 1


def test_each_distinct_cell_is_typed_once(monkeypatch):
    typed, original = [], workbook._typed
    monkeypatch.setattr(workbook, "_typed", lambda value, dtype: typed.append(value) or original(value, dtype))
    field = RAW_SCHEMA["Quantity"].dataType
    assert workbook._typed_column(["5", None, "5", "5.0"], field) == [5, None, 5, 5]
    assert len(typed) == 3
