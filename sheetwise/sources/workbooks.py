"""Decode delivered ``.xlsx`` workbooks into grid rows, in parallel across files.

Spark has no Excel source, so the files are read with the ``binaryFile``
source and each file's first sheet is decoded inside ``mapInArrow`` with the
standard library (``zipfile`` and ``xml.etree``).  A workbook cannot be split,
so parallelism is across files.  A task holds one file's packed bytes and its
shared strings; the sheet itself is read row by row and leaves in batches.

Only what the sheet recipes need is decoded: the first sheet (found through
the workbook relationships), shared strings (plain and rich text), inline
strings, cached formula results and plain values.  Empty strings and error
cells become null.  Cells are placed by their address, rows keep their sheet
row numbers, and trailing empty cells and empty rows are not emitted.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

#: The largest sheet that the file format allows.
MAX_ROWS, MAX_COLUMNS = 1 << 20, 1 << 14
#: Cells that leave the decoder together (one row at least).
BATCH_CELLS = 100_000


def _q(tag: str, ns: str = _MAIN) -> str:
    return f"{{{ns}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column of a cell address's letters: ``A`` is 0, ``AA`` is 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text runs of a string item, without phonetic runs."""
    parts = []
    for child in node:
        if child.tag == _q("t"):
            parts.append(child.text or "")
        elif child.tag == _q("r"):
            for t in child.iter(_q("t")):
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheet.get(_q("id", _REL))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_q("Relationship", _PKG_REL)):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no relationship for its first sheet")


def _elements(zf: zipfile.ZipFile, path: str, tag: str) -> Iterator:
    """The elements named ``tag`` of a part, one at a time; each is emptied after its use."""
    with zf.open(path) as part:
        above = []
        for event, node in ElementTree.iterparse(part, ("start", "end")):
            if event == "start":
                above.append(node)
                continue
            above.pop()
            if node.tag == _q(tag):
                yield node
                above[-1].clear()


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text_of(si) for si in _elements(zf, "xl/sharedStrings.xml", "si")]


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_q("is"))
        text = _text_of(node) if node is not None else None
    else:
        v = c.find(_q("v"))
        text = v.text if v is not None else None
        if text is not None:
            if kind == "s":
                text = shared[int(text)]
            elif kind == "b":
                text = "TRUE" if text == "1" else "FALSE"
            elif kind == "e":
                text = None
    return text if text else None


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row_no, cells) of the first sheet of one workbook, as they are read."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        next_row = 1
        for row in _elements(zf, _first_sheet_path(zf), "row"):
            row_no = int(row.get("r") or next_row)
            next_row = row_no + 1
            cells: dict[int, str] = {}
            next_col = 0
            for c in row.iter(_q("c")):
                ref = _CELL_REF.match(c.get("r") or "")
                col = column_index(ref.group(1)) if ref else next_col
                next_col = col + 1
                value = _cell_value(c, shared)
                if value is not None:
                    cells[col] = value
            if cells:
                width = max(cells) + 1
                if not 1 <= row_no <= MAX_ROWS or width > MAX_COLUMNS:
                    raise ValueError("a cell lies outside the sheet")
                yield row_no, [cells.get(i) for i in range(width)]


def decode_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Grid rows ``(<key>, row_no, cells)`` of workbooks given as rows of ``key`` and ``content``.

    A file that isn't an intact workbook gives one row without number and
    cells, and the others go on.
    """
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            for name, content in zip(batch[key].to_pylist(), batch["content"]):
                for rows in intact_rows(content.as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(rows), batch[key].type), pa.array([n for n, _ in rows], pa.int32()),
                         pa.array([cells for _, cells in rows], pa.list_(pa.string()))],
                        names=[key, "row_no", "cells"])

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, "content").mapInArrow(run, f"{key} {kind}, row_no int, cells array<string>")


def _in_batches(rows: Iterable[tuple[int, list]], cells: int) -> Iterator[list[tuple[int, list]]]:
    batch, held = [], 0
    for row in rows:
        batch.append(row)
        held += len(row[1])
        if held >= cells:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


def intact_rows(content: bytes | None, batch_cells: int = BATCH_CELLS) -> Iterator[list[tuple[int | None, list[str | None] | None]]]:
    """A workbook's rows in batches, or a single empty row if any part of the file is damaged or missing.

    The whole file is read before its first row leaves.  A sheet of more than
    one batch is then read again, so that it is never held as a whole.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as zf:
            if zf.testzip() is not None:
                raise zipfile.BadZipFile("a part's check sum differs")
        batches = _in_batches(decode_workbook(content), batch_cells)
        first = next(batches, [])
        more = sum(1 for _ in batches)
    except MemoryError:
        raise
    except Exception:       # damage shows as any error of the unpackers, the XML parser or the address checks
        yield [(None, None)]
        return
    if more:
        yield from _in_batches(decode_workbook(content), batch_cells)
    elif first:
        yield first


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Grid rows ``(path, row_no, cells)`` of every workbook below ``folder``; see ``decode_files``.

    Filter the file listing (by path or modification time) before calling
    this where possible: filters do not pass through the decoder.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return decode_files(files, "path")


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The file listing of ``folder`` as deliveries: path, file name, size and modification time."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
