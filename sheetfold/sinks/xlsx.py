"""XLSX exports streamed from Spark tasks: inline-string cells, at most 1,048,575 data rows per sheet."""

from __future__ import annotations

import re
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.functions.headers import LINEAGE_COLUMNS
from sheetfold.sinks.partitioned import open_output, write_ordered_parts

# Data rows per sheet: the format's 1,048,576 rows minus the header row.
MAX_DATA_ROWS = 1_048_575

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = '<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)


def _cell_xml(text) -> str:
    if text is None:
        return "<c/>"
    clean = _ILLEGAL_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)), str(text))
    # XML readers turn a plain carriage return into a line feed.
    clean = escape(clean, {"\r": "&#13;"})
    return f'<c t="inlineStr"><is><t xml:space="preserve">{clean}</t></is></c>'


def _row_xml(values) -> str:
    return "<row>" + "".join(_cell_xml(v) for v in values) + "</row>"


class XlsxPart:
    """A streamed workbook: rows go to the current sheet; a new sheet starts at ``max_rows``."""

    def __init__(self, stream, header: list[str], max_rows: int = MAX_DATA_ROWS):
        self._stream = stream
        self._zip = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
        self._header = header
        self._max = max_rows
        self._sheets = 0
        self._sheet = None
        self._count = 0
        self._new_sheet()

    def _new_sheet(self) -> None:
        if self._sheet is not None:
            self._sheet.write(b"</sheetData></worksheet>")
            self._sheet.close()
        self._sheets += 1
        self._sheet = self._zip.open(f"xl/worksheets/sheet{self._sheets}.xml", "w")
        self._sheet.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self._sheet.write(_row_xml(self._header).encode("utf-8"))
        self._count = 0

    def write_rows(self, rows) -> None:
        for values in rows:
            if self._count == self._max:
                self._new_sheet()
            self._sheet.write(_row_xml(values).encode("utf-8"))
            self._count += 1

    def write(self, rows: pd.DataFrame) -> None:
        self.write_rows([a, h, *list(v)] for a, h, v in zip(rows["__archivo__"], rows["__hoja__"], rows["values"]))

    def close(self) -> None:
        self._sheet.write(b"</sheetData></worksheet>")
        self._sheet.close()
        n = self._sheets
        sheets = "".join(f'<sheet name="Datos{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, n + 1))
        self._zip.writestr("xl/workbook.xml",
                           '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                           '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                           'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           f"<sheets>{sheets}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, n + 1)
        )
        self._zip.writestr("xl/_rels/workbook.xml.rels",
                           '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                           f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        self._zip.writestr("_rels/.rels", _ROOT_RELS)
        self._zip.writestr("[Content_Types].xml", _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=i) for i in range(1, n + 1))))
        self._zip.close()
        self._stream.close()


def export_consolidated_xlsx(
    consolidated: DataFrame, reference: DataFrame, output_dir: str, partitions: int | None = None, max_rows: int = MAX_DATA_ROWS
) -> DataFrame:
    """Workbooks per batch, each sheet with the header and at most ``max_rows`` rows, in source order."""
    headers = {r["batch_id"]: list(LINEAGE_COLUMNS) + list(r["header"]) for r in reference.collect()}

    def open_part(fs, path, batch_id, with_header):
        # Every workbook part is a complete workbook, so each carries the header on every sheet.
        return XlsxPart(fs.open_output_stream(path), headers[batch_id], max_rows)

    report = write_ordered_parts(
        consolidated.select("batch_id", "__archivo__", "sheet_ord", "row_ord", "__hoja__", "values"),
        ["__archivo__", "sheet_ord", "row_ord"], output_dir, open_part, "xlsx", partitions,
        headers_everywhere=True,
    )
    written = {r["batch_id"] for r in report.select("batch_id").distinct().collect()}
    fs, base = open_output(output_dir.rstrip("/"))
    for batch_id, header in headers.items():
        if batch_id not in written:
            fs.create_dir(f"{base}/batch={batch_id}", recursive=True)
            XlsxPart(fs.open_output_stream(f"{base}/batch={batch_id}/part-000000.xlsx"), header, max_rows).close()
    per_batch = report.groupBy("batch_id").agg(F.sum("rows_written").cast("long").alias("rows_written"))
    return reference.select("batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")
    )
