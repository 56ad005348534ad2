"""Returned units against a plain queue, and invoice times in any form."""

from __future__ import annotations

import io
import random
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from salesmart.functions.scalars import parse_invoice_time
from salesmart.plans.returns import allocate_returns
from salesmart.schemas import KEYED_SCHEMA
from salesmart.sources.workbook import decode_workbook

START = datetime(2011, 1, 1)


def plain_allocation(lines):
    """Each return in turn takes from the oldest sales that have units left."""
    left, rows = defaultdict(list), set()
    for line in sorted(lines, key=lambda x: x[0]):
        if line[4] > 0:
            left[line[7], line[2]].append([line[0], line[5], line[4], line[6]])
    for number, _, code, _, quantity, time, _, customer, _ in sorted(lines, key=lambda x: x[0]):
        units = -quantity
        for sale in left[customer, code]:
            if units > 0 and sale[1] <= time and sale[2]:
                taken = min(units, sale[2])
                sale[2] -= taken
                units -= taken
                rows.add((number, sale[0], customer, code, taken, taken * sale[3]))
        if units > 0:
            rows.add((number, None, customer, code, units, None))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_returns_take_the_oldest_units(spark, seed):
    r = random.Random(seed)
    times = sorted(START + timedelta(hours=r.randrange(60)) for _ in range(700))
    lines = [
        (5000 + n, "i", r.choice("AB"), None, r.choice([-9, -3, -1, 1, 2, 12]), time, Decimal(r.randrange(1, 90)) / 10, r.choice([1, 1, 1, 2]), None)
        for n, time in enumerate(times)
    ]
    table = spark.createDataFrame(lines, KEYED_SCHEMA)
    found = allocate_returns(table.where("quantity < 0"), table.where("quantity > 0")).collect()
    assert {tuple(x) for x in found} == plain_allocation(lines) and len(found) == len(plain_allocation(lines))


def lines_of(*times):
    return [("1", "P", None, 1, t, Decimal(1), 1.0, None) for t in times]


def workbook(cells: str, formats: str, settings: str = "") -> bytes:
    """A workbook with one sheet whose styles 1 to 5 have the given formats."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{relation}">{settings}<sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Type="{relation}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {main}><numFmts>{formats}</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="22"/><xf numFmtId="4"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row><c t="inlineStr"><is><t>when</t></is></c></row>{cells}</sheetData></worksheet>')
    return packed.getvalue()


@pytest.mark.parametrize(("style", "value", "settings", "expected"), [
    (1, "40609.37847222222", "", "2011-03-07 09:05:00"), (3, "40609.9999999999", "", "2011-03-08 00:00:00"), (1, "1", "", "1900-01-01 00:00:00"),
    (1, "39147.5", '<workbookPr date1904="1"/>', "2011-03-07 12:00:00"), (2, "40609.5", "", "40609.5"), (4, "40609.5", "", "40609.5"), (0, "7", "", "7"),
])
def test_date_cells(style, value, settings, expected):
    """Style 2 has the letters of a date only in quoted text and a colour."""
    formats = '<numFmt numFmtId="164" formatCode="[$-409]d/m/yy\\ h:mm;@"/><numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/>'
    rows = f'<row><c s="{style}"><v>{value}</v></c></row>' * 5
    chunks = [*decode_workbook(workbook(rows, formats, settings), T.StructType([T.StructField("when", T.StringType())]), chunk_rows=2)]
    assert [len(c) for c in chunks] == [2, 2, 1]
    assert {v for c in chunks for v in c["when"]} == {expected}


def test_times_read_by_a_cast_are_those_of_the_pattern(spark):
    good = ["2011-03-07 09:05:00", "1582-10-10 00:00:00", "2012-02-29 23:59:59", None]
    read = spark.createDataFrame([(t,) for t in good], "t string").select(parse_invoice_time("t").cast("string"))
    assert [r[0] for r in read.collect()] == good
    assert "try_cast" in read._jdf.queryExecution().analyzed().toString().lower()
    for bad in ("2011-02-30 00:00:00", "2011-03-07", "2011-03-07T09:05:00", "2011-03-07 09:05:0 ", "2011-03-07 24:00:00", "2011-03-07 09:05:00\n"):
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "t string").select(parse_invoice_time("t")).collect()
