"""Consolidating a real folder of order extracts built from the orders table.

The files are made up for the test from ``orders`` (k = o_orderkey):
00_base.csv (k % 4 = 0, comma) sets the schema; 01_reordered.csv (k % 4 = 1, semicolon, byte order
mark, reversed and padded headers); 02_book.xlsx (S1: k % 8 = 2, S2: k % 8 = 6, plus a one-column
Notes sheet); 03_drift.csv (k % 4 = 3, priority renamed clerk); 04_resend.csv (k % 10 = 0 again,
then three rows of only '-', pipe); 05_broken.xlsx (not a zip); a lock file and a readme.
"""

import csv
import io
import os
import zipfile
from xml.sax.saxutils import escape

import duckdb
import pytest

from sheetfold.plans.landing import consolidate_folder

HEADER = ["order_id", "customer_id", "status", "total", "order_date", "priority"]


def _orders(folder):
    rows = duckdb.sql(
        f"SELECT o_orderkey, o_custkey, o_orderstatus, CAST(CAST(o_totalprice AS DECIMAL(12,2)) AS VARCHAR), "
        f"strftime(o_orderdate, '%Y-%m-%d'), o_orderpriority FROM read_parquet('{folder}/orders.parquet') ORDER BY o_orderkey"
    ).fetchall()
    out = []
    for k, cust, status, total, date, prio in rows:
        status = f" {status}\t" if k % 5 == 0 else status
        prio = "N/A" if k % 7 == 0 else ("-" if k % 11 == 0 else prio)
        out.append((k, [str(k), str(cust), status, total, date, prio]))
    return out


def _csv(path, header, rows, delimiter=",", bom=False):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=delimiter, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    with open(path, "wb") as fh:
        fh.write((b"\xef\xbb\xbf" if bom else b"") + buf.getvalue().encode("utf-8"))


def _xlsx(path, sheets):
    """A minimal workbook with inline-string cells; sheets = [(name, rows)]."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets, start=1):
            body = "".join(
                "<row>" + "".join(f'<c t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>' for v in r) + "</row>"
                for r in rows
            )
            zf.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
            entries.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
            )
        zf.writestr("xl/workbook.xml", f"<workbook {ns} {rel_ns}><sheets>{''.join(entries)}</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}</Relationships>')


def _build(folder, target):
    orders = _orders(folder)
    pick = lambda cond: [r for k, r in orders if cond(k)]
    _csv(os.path.join(target, "00_base.csv"), HEADER, pick(lambda k: k % 4 == 0))
    _csv(os.path.join(target, "01_reordered.csv"), [f"  {h} " for h in reversed(HEADER)],
         [list(reversed(r)) for r in pick(lambda k: k % 4 == 1)], delimiter=";", bom=True)
    _xlsx(os.path.join(target, "02_book.xlsx"), [
        ("S1", [HEADER] + pick(lambda k: k % 8 == 2)),
        ("S2", [HEADER] + pick(lambda k: k % 8 == 6)),
        ("Notes", [["Notes"], ["exported by hand"]]),
    ])
    _csv(os.path.join(target, "03_drift.csv"), HEADER[:5] + ["clerk"], pick(lambda k: k % 4 == 3))
    _csv(os.path.join(target, "04_resend.csv"), HEADER, pick(lambda k: k % 10 == 0) + [["-"] * 6] * 3, delimiter="|")
    with open(os.path.join(target, "05_broken.xlsx"), "wb") as fh:
        fh.write(b"this is not a zip archive")
    with open(os.path.join(target, "~$02_book.xlsx"), "wb") as fh:
        fh.write(b"lock")
    with open(os.path.join(target, "readme.txt"), "w") as fh:
        fh.write("exported by hand")


@pytest.mark.parametrize("scale,expected_rows,per_file,null_priority", [("sf0.001", 1125, 375, 249), ("sf0.01", 11250, 3750, 2483)])
def test_folder_of_order_extracts(spark, tmp_path, scale, expected_rows, per_file, null_priority):
    from pyspark.sql import functions as F

    files = tmp_path / "files"
    files.mkdir()
    _build(os.path.join(os.environ["TEST_DATA_DIR"], scale), str(files))
    job = consolidate_folder(spark, str(files), str(tmp_path / "out"))
    result = job.read("consolidated")
    assert result.count() == expected_rows
    by_file = {r["__archivo__"]: r["count"] for r in result.groupBy("__archivo__").count().collect()}
    assert by_file == {"00_base.csv": per_file, "01_reordered.csv": per_file, "02_book.xlsx": per_file}
    assert result.where(F.element_at("values", 6).isNull()).count() == null_priority
    assert {r["__hoja__"] for r in result.where(F.col("__archivo__") == "02_book.xlsx").collect()} == {"S1", "S2"}
    ledger = sorted((r.file_name, r.sheet_name, r.kind) for r in job.read("ledger").collect())
    assert ledger == sorted([
        ("03_drift.csv", "CSV", "schema_mismatch"),
        ("03_drift.csv", "*", "file_rejected"),
        ("05_broken.xlsx", "*", "file_read_error"),
        ("GLOBAL", "*", "duplicates_removed"),
    ])
    dups = [r.detail for r in job.read("ledger").collect() if r.kind == "duplicates_removed"]
    assert dups == [str(expected_rows // 1125 * 150)]
    audit = {r.file_name: (r.sheets_admitted, r.blank_rows) for r in job.read("audit").collect()}
    assert audit["04_resend.csv"] == (1, 3) and audit["02_book.xlsx"][0] == 2
    mismatch = [r.detail for r in job.read("ledger").collect() if r.kind == "schema_mismatch"]
    assert mismatch == ["Faltan: ['priority']; Sobran: ['clerk']"]
