"""Decoding clinic workbooks (.xlsx) into treatment sheet rows.

Workbooks come as rows of an upload table or as files of a folder.  Spark has no
Excel source, so each workbook is decoded by a small Python function on the
executors (``mapInArrow``).  The file is a zip archive of XML parts, read one
element at a time: a task holds a workbook's bytes, its shared strings and a few
thousand rows, however large the sheet.  A workbook cannot be split, so parallelism
is across files.  A file that cannot be read to its end yields one quarantine row
and no others, instead of failing the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehablens.sources.export import SHEET_COLUMNS

# Sheet header names as the clinics write them, and the column each one fills.
HEADER_NAMES = {
    "HastaNo": "patient_id",
    "Yas": "age",
    "Cinsiyet": "sex",
    "KanGrubu": "blood_type",
    "Uyruk": "nationality",
    "KronikHastalik": "chronic_conditions",
    "Bolum": "department",
    "Alerji": "allergies",
    "Tanilar": "diagnoses",
    "TedaviAdi": "treatment",
    "TedaviSuresi": "treatment_duration",
    "UygulamaYerleri": "body_sites",
    "UygulamaSuresi": "session_duration",
}
WHOLE_NUMBER_COLUMNS = ("patient_id", "age")

DECODED_SCHEMA = (
    "workbook_id bigint, file_name string, status string, reason string, error string, row_number int, "
    + ", ".join(f"{c} {'bigint' if c in WHOLE_NUMBER_COLUMNS else 'string'}" for c in SHEET_COLUMNS)
)
OK, QUARANTINED = "ok", "quarantined"
# Why a file is quarantined: it has no bytes, is no complete zip archive, or has no readable first sheet.
EMPTY, ARCHIVE, WORKBOOK = "empty", "archive", "workbook"

# Rows decoded at a time.
PART_ROWS = 5_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d*)$")


def _column_index(letters: str) -> int:
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(elem) -> str:
    """Concatenated text of the ``<t>`` runs of a string item, phonetic runs excluded."""
    parts = []
    for child in elem:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def _elements(zf: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """Every ``tag`` element of an XML part, each forgotten before the next one is read."""
    above = []
    with zf.open(path) as part:
        for event, elem in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                above.append(elem)
                continue
            above.pop()
            if elem.tag == tag:
                yield elem
                if above:
                    above[-1].clear()


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    rel_id = next(_elements(zf, "xl/workbook.xml", f"{_MAIN}sheet")).get(f"{_REL}id")
    for rel in _elements(zf, "xl/_rels/workbook.xml.rels", f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship target")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text_of(si) for si in _elements(zf, "xl/sharedStrings.xml", f"{_MAIN}si")]


def _cell_value(cell, strings: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _text_of(inline)
    v = cell.find(f"{_MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if (v.text or "").strip() == "1" else "FALSE"
    return v.text if v.text is not None else ""


def _sheet_cells(zf: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """``(row_number, {column_index: text})`` for each row of a sheet holding a cell."""
    last_row = 0
    for row in _elements(zf, path, f"{_MAIN}row"):
        number = int(row.get("r")) if row.get("r") else last_row + 1
        last_row = number
        cells, last_col = {}, -1
        for cell in row.iter(f"{_MAIN}c"):
            m = _CELL_REF.match(cell.get("r") or "")
            col = _column_index(m.group(1)) if m else last_col + 1
            last_col = col
            value = _cell_value(cell, strings)
            if value is not None:
                cells[col] = value
        if cells:
            yield number, cells


def _whole_number(text):
    """The text as a 64-bit whole number; null if it is none."""
    if text is None:
        return None
    try:
        number = Decimal(text.strip())
        return int(number) if abs(number) < 2**63 else None
    except ArithmeticError:
        return None


def _sheet_records(zf: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[dict]:
    """The sheet's rows below its header, by the column names of the treatment sheet."""
    rows = _sheet_cells(zf, path, strings)
    _, header = next(rows, (1, {}))
    mapping = {col: HEADER_NAMES[name.strip()] for col, name in header.items() if name.strip() in HEADER_NAMES}
    for number, cells in rows:
        record = {"row_number": number}
        for col, target in mapping.items():
            text = cells.get(col)
            record[target] = _whole_number(text) if target in WHOLE_NUMBER_COLUMNS else text
        yield record


def decode_workbook(content: bytes) -> Iterator[list[dict]]:
    """The first sheet's rows in parts of up to ``PART_ROWS``, or one quarantine row if the file cannot be read."""
    reason = EMPTY if not content else ARCHIVE
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            reason = WORKBOOK
            strings, path = _shared_strings(zf), _first_sheet_path(zf)
            records = _sheet_records(zf, path, strings)
            part = list(islice(records, PART_ROWS))
            if len(part) == PART_ROWS:
                # The rest may be damaged: read to the end once before any row goes out.
                for _ in records:
                    pass
                records = islice(_sheet_records(zf, path, strings), PART_ROWS, None)
            while part:
                yield [{"status": OK, **record} for record in part]
                part = list(islice(records, PART_ROWS))
    except Exception as exc:  # any unreadable upload is quarantined, not fatal
        yield [{"status": QUARANTINED, "reason": reason, "error": f"{type(exc).__name__}: {exc}"}]


_ARROW_SCHEMA = pa.schema(
    [("workbook_id", pa.int64()), ("file_name", pa.string()), ("status", pa.string()),
     ("reason", pa.string()), ("error", pa.string()), ("row_number", pa.int32())]
    + [(c, pa.int64() if c in WHOLE_NUMBER_COLUMNS else pa.string()) for c in SHEET_COLUMNS]
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            workbook_id, name, content = (batch.column(c)[k].as_py() for c in ("workbook_id", "file_name", "content"))
            for part in decode_workbook(content or b""):
                rows = [{"workbook_id": workbook_id, "file_name": name, **row} for row in part]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decoded rows of every upload plus one quarantine row per unreadable file.

    ``uploads`` has ``workbook_id``, ``file_name`` and ``content``.  ``status`` is 'ok' for
    sheet rows and 'quarantined' for files that could not be read, with ``reason`` and
    ``error``.
    """
    # Ship this package's code with the task so executors need not have it installed.
    cloudpickle.register_pickle_by_value(sys.modules["rehablens"])
    files = uploads.select("workbook_id", "file_name", "content")
    return files.mapInArrow(_decode_batches, DECODED_SCHEMA)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The .xlsx files of a folder as uploads: file_name and content, without a workbook_id."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(folder)
    return files.select(F.lit(None).cast("long").alias("workbook_id"), F.substring_index("path", "/", -1).alias("file_name"), "content")


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Decoded sheet rows in the sheet schema, keyed by (workbook_id, row_number)."""
    return decoded.where(F.col("status") == OK).select("workbook_id", "row_number", *SHEET_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unreadable uploads: workbook_id, file_name, the reason and the error behind it."""
    return decoded.where(F.col("status") == QUARANTINED).select("workbook_id", "file_name", "reason", "error")


@contextmanager
def small_arrow_batches(spark, rows: int = 64):
    """Limit rows per Arrow batch while decoding: each row carries a whole file."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
