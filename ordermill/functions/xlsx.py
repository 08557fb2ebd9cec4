"""A minimal Office Open XML workbook codec for one sheet of values.

Used inside Spark tasks to write and read ``.xlsx`` files without a
spreadsheet library: strings are inline strings, numbers are written as
their decimal text, date-times as serial day numbers with a date-time style.
Only values are handled (no formulas, formatting or merged cells).
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET

SHEET_ROW_LIMIT = 1_048_576
EPOCH = _dt.datetime(1899, 12, 30)
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_R_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    "</Relationships>"
)
# Style 1 is the built-in date-time number format 22 (m/d/yy h:mm).
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="1"><font/></fonts><fills count="1"><fill/></fills><borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>'
    "</styleSheet>"
)

# Characters XML 1.0 cannot carry; they are written as _xHHHH_ escapes.
_BAD_XML = re.compile("[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\ufffe\\uffff]")
_ESCAPE_LIKE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")
_UNESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _column_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _text(s: str) -> str:
    s = _ESCAPE_LIKE.sub(r"_x005F_\1", s)
    s = _BAD_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", s)
    s = s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return s.replace("\r", "&#13;")


def serial(ts: _dt.datetime) -> str:
    """Date-time as a serial day number with enough digits to recover microseconds."""
    delta = ts - EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return format(Decimal(micros) / Decimal(86_400_000_000), ".15f")


def from_serial(text: str) -> _dt.datetime:
    micros = int((Decimal(text) * Decimal(86_400_000_000)).to_integral_value())
    return EPOCH + _dt.timedelta(microseconds=micros)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, Decimal)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, _dt.datetime):
        return f'<c r="{ref}" s="1"><v>{serial(value)}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(str(value))}</t></is></c>'


class WorkbookWriter:
    """Writes one workbook with one sheet to a file, row by row, so that no more than a row is held."""

    def __init__(self, target: IO[bytes], header: list[str], sheet_name: str = "Sheet1"):
        workbook = (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            f'xmlns:r="{_R_NS}"><sheets><sheet name="{_text(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        )
        self._zip = zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("xl/workbook.xml", workbook)
        self._zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self._zip.writestr("xl/styles.xml", _STYLES)
        self._sheet = self._zip.open("xl/worksheets/sheet1.xml", "w")
        self._sheet.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self._columns = [_column_name(i) for i in range(len(header))]
        self.rows = 0
        self.size = 0
        self.add(header)

    def add(self, row) -> None:
        """Append one row of values."""
        n = self.rows + 1
        if n > SHEET_ROW_LIMIT:
            raise ValueError("a sheet holds at most 1,048,576 rows")
        data = f'<row r="{n}">' + "".join([_cell(f"{c}{n}", v) for c, v in zip(self._columns, row)]) + "</row>"
        self.size += self._sheet.write(data.encode("utf-8"))
        self.rows = n

    def close(self) -> None:
        self._sheet.write(b"</sheetData></worksheet>")
        self._sheet.close()
        self._zip.close()


def write_workbook(header: list[str], rows, sheet_name: str = "Sheet1") -> bytes:
    """One workbook with one sheet: a header row, then ``rows`` (sequences of values)."""
    buf = io.BytesIO()
    book = WorkbookWriter(buf, header, sheet_name)
    for row in rows:
        book.add(row)
    book.close()
    return buf.getvalue()


def _unescape(s: str) -> str:
    return _UNESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group()
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_R_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def first_sheet_rows(data: bytes | IO[bytes]) -> Iterator[list[str | None]]:
    """Cell texts of the first sheet of a workbook (its bytes or an open file), one row at a time.

    Missing cells are None; numbers stay as their text.
    """
    main = f"{{{_NS['m']}}}"
    with zipfile.ZipFile(io.BytesIO(data) if isinstance(data, bytes) else data) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append(_unescape("".join(t.text or "" for t in si.iter(f"{main}t"))))
        with z.open(_first_sheet_path(z)) as sheet:
            done, parent = 0, None
            for event, node in ET.iterparse(sheet, ("start", "end")):
                if event == "start":
                    parent = node if node.tag == f"{main}sheetData" else parent
                elif node.tag == f"{main}row":
                    r = int(node.get("r")) - 1 if node.get("r") else done
                    for _ in range(done, r):
                        yield []
                    yield _row_values(node, shared)
                    done = max(done, r) + 1
                    parent.clear()  # rows that were read are not kept


def _row_values(row: ET.Element, shared: list[str]) -> list[str | None]:
    values: list[str | None] = []
    for c in row.findall("m:c", _NS):
        i = _column_index(c.get("r")) if c.get("r") else len(values)
        while len(values) < i:
            values.append(None)
        kind = c.get("t")
        if kind == "inlineStr":
            v = _unescape("".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t")))
        else:
            node = c.find("m:v", _NS)
            v = node.text if node is not None else None
            if kind == "s" and v is not None:
                v = shared[int(v)]
            elif kind == "str" and v is not None:
                v = _unescape(v)
        values.append(v)
    return values


def read_first_sheet(data: bytes) -> list[list[str | None]]:
    """All rows of ``first_sheet_rows``."""
    return list(first_sheet_rows(data))
