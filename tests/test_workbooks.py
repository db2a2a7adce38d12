"""Decoding generated .xlsx workbooks: shared and inline strings, gaps, headers, bad files."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from rehablens.plans.intake import ingest_workbook_folder
from rehablens.sources import workbooks
from rehablens.sources.workbooks import decode_workbooks, quarantine, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(rows: list[list], shared: bool = True, notes_first: bool = False) -> bytes:
    """Build a minimal workbook; None cells are left out of the file."""
    strings: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    notes = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Not</t></is></c></row></sheetData></worksheet>'
    order = [("Notlar", "rId2"), ("Sayfa1", "rId1")] if notes_first else [("Sayfa1", "rId1"), ("Notlar", "rId2")]
    sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="{rid}"/>' for i, (n, rid) in enumerate(order))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", notes)
        if shared:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buf.getvalue()


# Made-up patient rows for the test; column order differs from the usual sheet.
HEADER = [" TedaviAdi", "HastaNo ", "Yas", "TedaviSuresi", "Cinsiyet", "KronikHastalik"]
ROWS = [
    ["Sağ Diz  Rehab", 101, 34, "15 Seans", "Kadın", None],
    [None, None, None, None, None, None],
    ["Omuz", 102, 70.0, "yok", None, "Astım, Diyabet"],
]


def decode_workbook(content: bytes) -> list[dict]:
    return [row for part in workbooks.decode_workbook(content) for row in part]


def test_decode_shared_and_inline_strings():
    for shared in (True, False):
        rows = decode_workbook(make_xlsx([HEADER] + ROWS, shared=shared))
        assert [r["row_number"] for r in rows] == [2, 4]
        first, second = rows
        assert first["treatment"] == "Sağ Diz  Rehab" and first["patient_id"] == 101 and first["age"] == 34
        assert first["chronic_conditions"] is None and "session_duration" not in first
        assert second["age"] == 70 and second["sex"] is None and second["chronic_conditions"] == "Astım, Diyabet"


def test_first_listed_sheet_is_read():
    rows = decode_workbook(make_xlsx([HEADER] + ROWS, notes_first=True))
    assert rows == []


def test_unreadable_file_is_quarantined():
    good = make_xlsx([HEADER] + ROWS)
    out = decode_workbook(good[: len(good) // 2])
    assert len(out) == 1 and out[0]["status"] == "quarantined"


def test_decode_on_spark(spark):
    good = make_xlsx([HEADER] + ROWS)
    uploads = spark.createDataFrame(
        [(1, "a.xlsx", good), (2, "a-again.xlsx", good), (3, "broken.xlsx", b"not a zip")],
        "workbook_id long, file_name string, content binary",
    )
    decoded = decode_workbooks(uploads).cache()
    rows = sheet_rows(decoded).collect()
    assert sorted((r["workbook_id"], r["row_number"]) for r in rows) == [(1, 2), (1, 4), (2, 2), (2, 4)]
    q = quarantine(decoded).collect()
    assert [(r["workbook_id"], r["file_name"], r["reason"]) for r in q] == [(3, "broken.xlsx", "archive")]


def _without_sheet() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "no sheet")
    return buf.getvalue()


def test_reasons_for_quarantine():
    good = make_xlsx([HEADER] + ROWS)
    for content, reason in ((b"", "empty"), (good[:-30], "archive"), (_without_sheet(), "workbook")):
        assert [(r["status"], r["reason"]) for r in decode_workbook(content)] == [("quarantined", reason)]


@pytest.mark.parametrize("rows", [0, 1, 9, 10, 11, 25])
def test_large_sheets_come_in_parts(monkeypatch, rows):
    monkeypatch.setattr(workbooks, "PART_ROWS", 10)
    content = make_xlsx([HEADER] + [["Masaj", k, 40, "15 Seans", "Kadın", None] for k in range(rows)])
    parts = list(workbooks.decode_workbook(content))
    assert [r["patient_id"] for part in parts for r in part] == list(range(rows))
    assert all(len(part) <= 10 for part in parts)


def test_a_sheet_damaged_near_its_end_gives_no_rows(monkeypatch):
    monkeypatch.setattr(workbooks, "PART_ROWS", 10)
    content = make_xlsx([HEADER] + [["Masaj", k, 40, "15 Seans", "Kadın", None] for k in range(50)], shared=False)
    damaged = content.replace(b"</row></sheetData>", b"</rox></sheetData>", 1)  # deliberately corrupted
    assert [r["reason"] for r in decode_workbook(damaged)] == ["workbook"]


def test_a_folder_of_files(spark, tmp_path):
    good = make_xlsx([HEADER] + ROWS)
    for name, content in {"a b.xlsx": good, "Ölçüm.XLSX": good, "cut.xlsx": good[:200], "none.xlsx": b"", "notes.txt": good}.items():
        (tmp_path / name).write_bytes(content)
    rows = ingest_workbook_folder(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.row_number, r.patient_id) for r in rows) == [
        ("a b.xlsx", 2, 101), ("a b.xlsx", 4, 102), ("Ölçüm.XLSX", 2, 101), ("Ölçüm.XLSX", 4, 102)]
