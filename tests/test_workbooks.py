"""The .xlsx decoder on workbooks written by the test itself (contents invented)."""

import tempfile
import zipfile

from pyspark.sql import functions as F

from sheetwise.functions.text import dataset_name
from sheetwise.sources.workbooks import column_index, decode_workbook, intact_rows, scan_workbooks

WB = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet2.xml"/>
<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
SST = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Crop year</t></si><si><t xml:space="preserve">   Alpha</t></si>
<si><r><t>Other </t></r><r><t>Milds</t></r></si><si><t>1990/91</t></si></sst>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>Banner</t></is></c></row>
<row r="4"><c r="A4" t="s"><v>0</v></c><c r="C4" t="s"><v>3</v></c></row>
<row r="5"/>
<row r="6"><c r="A6" t="s"><v>1</v></c><c r="B6" t="str"><f>X</f><v>(A)</v></c><c r="C6"><v>10.5</v></c>
  <c r="D6" t="e"><v>#N/A</v></c><c r="E6" t="inlineStr"><is><t></t></is></c></row>
<row r="7"><c r="A7" t="s"><v>2</v></c><c r="AA7" t="b"><v>1</v></c></row>
</sheetData></worksheet>"""
SHEET2 = SHEET1.replace("Banner", "Second sheet")


def write_workbook(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", WB)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", SST)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2)


EXPECTED = [
    (1, ["Banner"]),
    (4, ["Crop year", None, "1990/91"]),
    (6, ["   Alpha", "(A)", "10.5"]),
    (7, ["Other Milds"] + [None] * 25 + ["TRUE"]),
]


def test_column_index():
    assert [column_index(c) for c in ("A", "B", "Z", "AA", "AZ", "BA")] == [0, 1, 25, 26, 51, 52]


def test_decode_first_sheet():
    folder = tempfile.mkdtemp(prefix="run-")
    write_workbook(f"{folder}/1a - Total production.xlsx")
    with open(f"{folder}/1a - Total production.xlsx", "rb") as fh:
        assert list(decode_workbook(fh.read())) == EXPECTED


def test_scan_workbooks_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    names = ["1a - Total production.xlsx", "2b - Imports.xlsx", "Readme.xlsx"]
    for n in names:
        write_workbook(f"{folder}/{n}")
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a workbook")
    with open(f"{folder}/Damaged.xlsx", "wb") as fh:
        fh.write(b"PK cut short")
    scanned = scan_workbooks(spark, folder)
    assert [r.path.rsplit("/", 1)[1] for r in scanned.filter("row_no is null").collect()] == ["Damaged.xlsx"]
    grid = scanned.filter("row_no is not null")
    got = grid.withColumn("dataset", dataset_name(F.regexp_extract("path", r"([^/]+)$", 1))).collect()
    assert sorted({r.dataset for r in got}) == sorted(["total_production", "imports", "readme"])
    for n in names:
        rows = sorted((r.row_no, list(r.cells)) for r in got if r.path.endswith("/" + n))
        assert rows == EXPECTED


def test_damage_anywhere_gives_rows_or_one_empty_row():
    folder = tempfile.mkdtemp(prefix="run-")
    write_workbook(f"{folder}/a.xlsx")
    with open(f"{folder}/a.xlsx", "rb") as fh:
        whole = fh.read()
    assert [r for b in intact_rows(whole) for r in b] == EXPECTED
    for at in range(len(whole)):
        for flip in (0x01, 0x08, 0xFF):
            broken = whole[:at] + bytes([whole[at] ^ flip]) + whole[at + 1:]
            rows = [r for b in intact_rows(broken) for r in b]
            assert rows in (EXPECTED, [(None, None)])
    for end in range(0, len(whole), 7):
        assert list(intact_rows(whole[:end])) == [[(None, None)]]


def test_large_sheets_leave_in_batches():
    body = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c><c r="B{i}"><v>1</v></c></row>' for i in range(1, 2001))
    folder = tempfile.mkdtemp(prefix="run-")
    with zipfile.ZipFile(f"{folder}/a.xlsx", "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", WB)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1[:SHEET1.index("<sheetData>")] + f"<sheetData>{body}</sheetData></worksheet>")
    with open(f"{folder}/a.xlsx", "rb") as fh:
        batches = list(intact_rows(fh.read(), batch_cells=500))
    assert {len(b) for b in batches} == {250}
    assert [r for b in batches for r in b] == [(i, [str(i), "1"]) for i in range(1, 2001)]


def test_cells_outside_the_format_are_damage():
    folder = tempfile.mkdtemp(prefix="run-")
    with zipfile.ZipFile(f"{folder}/a.xlsx", "w") as zf:
        zf.writestr("xl/workbook.xml", WB)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1.replace('r="AA7" t="b"', 'r="ZZZZZZ7" t="b"'))
        zf.writestr("xl/sharedStrings.xml", SST)
    with open(f"{folder}/a.xlsx", "rb") as fh:
        assert list(intact_rows(fh.read())) == [[(None, None)]]
