"""A compact reader for XLSX/XLSM workbooks (zipped SpreadsheetML), used inside Spark tasks.

It yields each sheet's rows as lists of cell text: shared and inline strings as stored,
numbers in shortest decimal form (whole numbers without a fraction), formulas by their cached
value, booleans as True/False, error and absent cells as None.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(raw: str) -> str:
    """Shortest decimal form of a stored number; whole numbers lose the fraction."""
    if re.fullmatch(r"-?\d+", raw):
        return str(int(raw))
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer():
        return str(int(value))
    return repr(value)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out: list[str] = []
    with zf.open("xl/sharedStrings.xml") as stream:
        events = ElementTree.iterparse(stream, events=("start", "end"))
        _, root = next(events)
        for event, el in events:
            if event == "end" and el.tag == _NS + "si":
                out.append(_rich_text(el))
                root.clear()
    return out


def _rich_text(item: ElementTree.Element) -> str:
    """The text of a string item: its own and that of its runs, without phonetic hints."""
    return "".join(t.text or "" for part in item if part.tag != _NS + "rPh" for t in part.iter(_NS + "t"))


def _sheet_paths(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(_PKG_REL + "Relationship")}
    out = []
    for sheet in wb.iter(_NS + "sheet"):
        target = targets.get(sheet.get(_REL + "id"), "")
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        out.append((sheet.get("name"), path))
    return out


def _cell_text(c: ElementTree.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_NS + "is")
        return None if node is None else _rich_text(node)
    v = c.find(_NS + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "e":
        return None
    if kind == "b":
        return "True" if v.text.strip() == "1" else "False"
    if kind == "str":
        return v.text
    return number_text(v.text)


def _sheet_rows(stream, shared: list[str]) -> list[list[str | None]]:
    """Rows of one sheet, parsed as a stream: each <row> element is read, converted and cleared.

    Memory holds the extracted cell text, never the sheet's XML tree. Rows before the first
    non-empty one are skipped, inner blank rows are kept as empty lists, trailing ones dropped.
    """
    out: list[list[str | None]] = []
    last_r: int | None = None  # index of the last row with values
    prev_r = -1  # index of the last row element, for rows written without an index
    for _, el in ElementTree.iterparse(stream, events=("end",)):
        if el.tag != _NS + "row":
            continue
        r_attr = el.get("r")
        r = int(r_attr) - 1 if r_attr else prev_r + 1
        prev_r = r
        cells: dict[int, str] = {}
        next_col = 0
        for c in el.findall(_NS + "c"):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            text = _cell_text(c, shared)
            if text is not None:
                cells[col] = text
        el.clear()
        if cells:
            if out:
                out.extend([] for _ in range(r - last_r - 1))
            out.append([cells.get(i) for i in range(max(cells) + 1)])
            last_r = r
    return out


def read_workbook(data: bytes) -> Iterator[tuple[int, str, list[list[str | None]] | None, str | None]]:
    """(sheet_ord, sheet_name, rows or None, error or None) per sheet; raises when not a workbook.

    The first row of a sheet is its header; inner blank rows are kept as empty lists and
    trailing ones dropped. A sheet that cannot be parsed yields its error and the rest continue.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = _shared_strings(zf)
        sheets = _sheet_paths(zf)
        for ordinal, (name, path) in enumerate(sheets):
            try:
                with zf.open(path) as stream:
                    rows = _sheet_rows(stream, shared)
                yield ordinal, name, rows, None
            except Exception as exc:
                yield ordinal, name, None, f"{type(exc).__name__}: {exc}"
