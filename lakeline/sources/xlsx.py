"""Cell values of the first worksheet of an .xlsx file (Office Open XML), standard library only.

This is the per-file helper that the workbook reader runs inside Spark tasks: it streams the
sheet XML, resolves shared and inline strings, recognises date-formatted numbers (both the 1900
and the 1904 date systems) and reports each cell by its column position.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date or time (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | {45, 46, 47} | set(range(50, 59))

DATE_TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class Cell:
    """One non-blank cell: ``kind`` is text, number, date or bool; ``text`` its stored text."""

    kind: str
    text: str
    when: dt.datetime | None = None


def column_index(ref: str) -> int:
    """Zero-based column of a cell reference such as ``C7``."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` runs of a string item, phonetic runs left out."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == f"{NS_MAIN}t":
            parts.append(child.text or "")
        elif tag == f"{NS_MAIN}r":
            for t in child.iter(f"{NS_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[ymdhs]", stripped))


def serial_to_datetime(serial: float, date1904: bool = False) -> dt.datetime:
    """A spreadsheet date serial as a naive datetime, rounded to the second."""
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    seconds = round(serial * 86400)
    return base + dt.timedelta(seconds=seconds)


class Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = book.find(f"{NS_MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
        sheets = book.find(f"{NS_MAIN}sheets")
        if sheets is None or len(sheets) == 0:
            raise ValueError("workbook has no sheets")
        rel_id = sheets[0].get(f"{NS_REL}id")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = next(
            (r.get("Target") for r in rels.iter(f"{NS_PKG}Relationship") if r.get("Id") == rel_id),
            None,
        )
        if target is None:
            raise ValueError("first sheet has no part")
        self.sheet_part = (
            target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        )
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
            self.shared = [_text_of(si) for si in sst.iter(f"{NS_MAIN}si")]
        self.date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            self._read_styles(ET.fromstring(self.zip.read("xl/styles.xml")))

    def _read_styles(self, styles: ET.Element) -> None:
        custom = {}
        fmts = styles.find(f"{NS_MAIN}numFmts")
        if fmts is not None:
            for f in fmts:
                custom[int(f.get("numFmtId", "-1"))] = f.get("formatCode", "")
        xfs = styles.find(f"{NS_MAIN}cellXfs")
        if xfs is None:
            return
        for i, xf in enumerate(xfs.findall(f"{NS_MAIN}xf")):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_code(custom[fmt])):
                self.date_styles.add(i)

    def _cell(self, c: ET.Element) -> Cell | None:
        kind = c.get("t", "n")
        v = c.find(f"{NS_MAIN}v")
        raw = v.text if v is not None else None
        if kind == "inlineStr":
            inline = c.find(f"{NS_MAIN}is")
            return Cell("text", _text_of(inline)) if inline is not None else None
        if raw is None or raw == "":
            return None
        if kind == "s":
            return Cell("text", self.shared[int(raw)])
        if kind in ("str", "e"):
            return Cell("text", raw)
        if kind == "b":
            return Cell("bool", raw)
        if kind == "d":
            when = dt.datetime.fromisoformat(raw.rstrip("Z"))
            return Cell("date", when.strftime(DATE_TEXT_FORMAT), when)
        if int(c.get("s", "0")) in self.date_styles:
            when = serial_to_datetime(float(raw), self.date1904)
            return Cell("date", when.strftime(DATE_TEXT_FORMAT), when)
        return Cell("number", raw)

    def rows(self) -> Iterator[dict[int, Cell]]:
        """Each ``<row>`` of the first sheet as {column position: cell}, blank cells absent."""
        with self.zip.open(self.sheet_part) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != f"{NS_MAIN}row":
                    continue
                row: dict[int, Cell] = {}
                nxt = 0
                for c in elem.iter(f"{NS_MAIN}c"):
                    ref = c.get("r")
                    pos = column_index(ref) if ref else nxt
                    nxt = pos + 1
                    cell = self._cell(c)
                    if cell is not None:
                        row[pos] = cell
                elem.clear()
                yield row


def header_and_rows(content: bytes) -> tuple[list[str], Iterator[dict[int, Cell]]]:
    """The header row's texts (by position, blanks as '') and an iterator of the data rows."""
    rows = Workbook(content).rows()
    first = next(rows, None)
    if first is None:
        return [], iter(())
    width = max(first) + 1 if first else 0
    header = [first[i].text if i in first else "" for i in range(width)]
    return header, rows
