"""Landing-file jobs: listing against reference SQL, dialect detection against plain Python, decoding round trips."""

import io

import duckdb
import pytest

from sheetfold.functions.labels import size_label
from sheetfold.plans import landing as J
from sheetfold.sinks.xlsx import XlsxPart
from sheetfold.sources import csvfiles, landing_sql as Q
from sheetfold.sources.workbooks import read_workbook
from tests.compare import assert_same, duck_rows

CASES = [
    (J.list_files, Q.LISTED_FILES_SQL),
    (J.input_summary, Q.INPUT_SUMMARY_SQL),
    (J.size_label, Q.SIZE_LABELS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    columns, expected = duck_rows(folder, sql, ["landing_files"])
    assert_same(job(spark, folder), columns, expected)


def test_size_label_rounds_half_to_even(spark):
    sizes = [0, 1, 51, 52, 1536, 1023 * 1024, 1048575, 1048576, 1048576 + 5243, 5 * 1048576 + 5242 * 1, 3 * 1024**3]
    got = [r.label for r in spark.createDataFrame([(s,) for s in sizes], "s long").select(size_label("s").alias("label")).collect()]
    from decimal import ROUND_HALF_EVEN, Decimal

    def expected(n):
        kb = Decimal(n) / Decimal(1024)
        if kb < 1024:
            return f"{kb.quantize(Decimal('0.1'), rounding=ROUND_HALF_EVEN)} KB"
        return f"{(Decimal(n) / Decimal(1048576)).quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)} MB"

    assert got == [expected(s) for s in sizes]
    assert got[0] == "0.0 KB" and got[4] == "1.5 KB" and got[7] == "1.00 MB"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_detect_delimiter_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = duckdb.sql(
        f"SELECT DISTINCT file_id, content FROM read_parquet('{folder}/landing_files.parquet') "
        "WHERE lower(split_part(file_name, '.', -1)) = 'csv' AND NOT starts_with(file_name, '~$')"
    ).fetchall()
    expected = []
    for file_id, content in rows:
        data = bytes(content)
        if data.startswith(b"\xef\xbb\xbf"):
            text = data[3:].decode("utf-8", "replace")
        elif data[:2] in (b"\xff\xfe", b"\xfe\xff"):
            text = data.decode("utf-16", "replace")
        else:
            try:
                text = data.decode("utf-8")
            except UnicodeDecodeError:
                text = data.decode("latin-1")
        head = text[:5000]
        counts = [head.count(c) for c in (",", ";", "\t", "|")]
        expected.append((file_id, ",;\t|"[counts.index(max(counts))], *counts))
    assert_same(J.detect_delimiter(spark, folder), ["file_id", "delimiter", "n_comma", "n_semicolon", "n_tab", "n_pipe"], expected)


def test_csv_reader_dialects_and_edge_cases():
    # Made-up rows covering quoting, a short row, a BOM and each delimiter.
    body = 'id;name;city\r\n1;"a;b";"x ""q"""\r\n2;"multi\nline"\r\n\r\n3;;Z\r\n'
    for encoded in (body.encode("utf-8"), b"\xef\xbb\xbf" + body.encode("utf-8"), body.encode("utf-16")):
        rows, _, delimiter = csvfiles.read_csv(encoded)
        assert delimiter == ";"
        assert rows == [["id", "name", "city"], ["1", "a;b", 'x "q"'], ["2", "multi\nline"], ["3", None, "Z"]]
    with pytest.raises(csvfiles.CsvReadError):
        csvfiles.read_csv(b"a,b\n1,2,3\n")
    with pytest.raises(csvfiles.CsvReadError):
        csvfiles.read_csv(b"only_header,x\n")
    assert csvfiles.detect_delimiter("a,b;c") == ","


def test_workbook_writer_and_reader_round_trip():
    buf = io.BytesIO()
    part = XlsxPart(buf, ["h1", "h2", "h3"], max_rows=2)
    # Made-up cells: padding, markup characters, a control character and a gap.
    part.write_rows([["a ", "<b>&", None], ["x\x01y", "2", "3"], ["last", None, "z"]])
    part._stream = io.BytesIO()
    part.close()
    sheets = list(read_workbook(buf.getvalue()))
    assert [s[1] for s in sheets] == ["Datos1", "Datos2"]
    assert sheets[0][2] == [["h1", "h2", "h3"], ["a ", "<b>&"], ["x_x0001_y", "2", "3"]]
    assert sheets[1][2] == [["h1", "h2", "h3"], ["last", None, "z"]]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_landing_consolidation_matches_reference_sql_over_decoded_tables(spark, request, folder_name, tmp_path):
    from sheetfold.operators import staged_sql as SQ
    from sheetfold.plans.consolidation_job import ConsolidationJob

    folder = request.getfixturevalue(folder_name)
    decoded = str(tmp_path / "decoded")
    batches = J.staged_from_landing(spark, folder, decoded)
    batches.sheets.write.parquet(str(tmp_path / "staged_sheets"))
    batches.rows.write.parquet(str(tmp_path / "staged_rows"))
    job = ConsolidationJob(spark, batches, str(tmp_path / "result"))
    job.run()
    con = duckdb.connect()
    for t in ("staged_sheets", "staged_rows"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tmp_path / t}/*.parquet')")
    for table, sql in (("consolidated", SQ.CONSOLIDATED_ROWS_SQL), ("ledger", SQ.ERROR_LEDGER_SQL)):
        rel = con.sql(sql)
        assert_same(job.read(table), rel.columns, rel.fetchall())
    kinds = {r.kind for r in job.read("ledger").collect()}
    assert "file_read_error" in kinds
