"""Exports read back: CSV with Python's csv module, XLSX with the library's workbook reader."""

import csv
import glob
import io
import os
import tempfile
import uuid

from sheetfold.operators.batches import StagedBatches
from sheetfold.sinks.xlsx import export_consolidated_xlsx
from sheetfold.sources.workbooks import read_workbook


def _expected(batches):
    rows = batches.consolidated.collect()
    by_batch = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r["__archivo__"], r.sheet_ord, r.row_ord)):
        by_batch.setdefault(r.batch_id, []).append([r["__archivo__"], r["__hoja__"], *r["values"]])
    headers = {r.batch_id: ["__archivo__", "__hoja__", *r.header] for r in batches.reference.collect()}
    return by_batch, headers


def _read_csv_folder(folder):
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*.csv"))))
    assert data.startswith(b"\xef\xbb\xbf")
    return list(csv.reader(io.StringIO(data[3:].decode("utf-8"), newline="")))


def test_xlsx_export_rolls_over_and_round_trips(spark, odd):
    b = StagedBatches.from_folder(spark, odd)
    expected, headers = _expected(b)
    out = tempfile.mkdtemp(prefix="xlsx-export-")
    limit = 250
    report = {r.batch_id: r.rows_written for r in export_consolidated_xlsx(b.consolidated, b.reference, out, partitions=3, max_rows=limit).collect()}
    for batch_id, header in headers.items():
        got = []
        for path in sorted(glob.glob(os.path.join(out, f"batch={batch_id}", "part-*.xlsx"))):
            for _, _, rows, error in read_workbook(open(path, "rb").read()):
                assert error is None and rows[0] == header and len(rows) - 1 <= limit
                got.extend(rows[1:])
        want = expected.get(batch_id, [])
        # The reader cuts rows after their last non-empty cell, so compare with trailing nulls removed.
        trim = lambda row: row[: max([i + 1 for i, v in enumerate(row) if v is not None], default=0)]
        assert [trim(r) for r in got] == [trim(r) for r in want]
        assert report[batch_id] == len(want)


def test_xlsx_export_computes_its_rows_once(spark, tmp_path):
    passes = tmp_path / "passes"
    passes.mkdir()

    def noted(batches):
        # Every pass over the only partition leaves a file.
        (passes / uuid.uuid4().hex).touch()
        yield from batches

    # Null names, and a row that comes twice.
    rows = [(1, None if i % 7 == 0 else "a.csv", None, 1, i % 50, [str(i % 50), None]) for i in range(51)]
    schema = "batch_id long, __archivo__ string, __hoja__ string, sheet_ord int, row_ord long, values array<string>"
    table = spark.createDataFrame(rows, schema).coalesce(1).mapInPandas(noted, schema).repartition(2)
    reference = spark.createDataFrame([(1, ["x", "y"]), (2, ["z"])], "batch_id long, header array<string>")
    written = export_consolidated_xlsx(table, reference, str(tmp_path / "out"), partitions=3).collect()
    assert {tuple(row) for row in written} == {(1, 51), (2, 0)}
    assert len(list(passes.iterdir())) == 1
