"""Golden edge cases on small made-up inputs: cell cleaning, workbook cells, thresholds, documents."""

import io
import zipfile

import pytest

from sheetfold.functions.text import clean_cells, parse_null_cells
from sheetfold.operators import consolidate as C
from sheetfold.operators import schema as S
from sheetfold.operators.batches import StagedBatches
from sheetfold.sources.workbooks import read_workbook

NBSP, IDEO = "\u00a0", "\u3000"

CLEANING = [
    # raw cell, after read-time parsing, after cleaning
    (" a  b ", " a  b ", "a  b"),
    ("\tx" + NBSP, "\tx" + NBSP, "x"),
    ("", None, None), ("NULL", None, None), ("N/A", None, None), ("NA", None, None), ("None", None, None),
    ("   ", "   ", None), ("-", "-", None), (" null ", " null ", None),
    (" n/a ", " n/a ", None),
    (" NA ", " NA ", "NA"), (" None ", " None ", "None"),
    ("Null", "Null", "Null"), ("--", "--", "--"), ("-1", "-1", "-1"), ("007", "007", "007"), ("1.0", "1.0", "1.0"),
    (IDEO + "y" + IDEO, IDEO + "y" + IDEO, "y"), (None, None, None),
]


def test_cell_cleaning_table(spark):
    df = spark.createDataFrame([([raw for raw, _, _ in CLEANING],)], "cells array<string>")
    row = df.select(parse_null_cells("cells").alias("p"), clean_cells("cells").alias("c")).first()
    assert list(row.p) == [p for _, p, _ in CLEANING]
    assert list(row.c) == [c for _, _, c in CLEANING]


def _batch(spark, headers, rows):
    sheets = spark.createDataFrame(
        [(i + 1, 1, f"f{i}.xlsx", 0, "S", h, None, 0, None) for i, h in enumerate(headers)],
        "sheet_uid long, batch_id long, file_name string, sheet_ord int, sheet_name string, header array<string>, "
        "read_error string, size_bytes long, staged_at timestamp_ntz",
    )
    return StagedBatches(sheets, spark.createDataFrame(rows, "sheet_uid long, row_ord long, cells array<string>"), materialize_facts=False)


def test_dedup_nulls_equal_and_case_kept(spark):
    # ("1", null) and (" 1", "-") collapse to the first; ("1", "a") and ("1", "A") both stay.
    b = _batch(spark, [["id", "value"]], [(1, 0, ["1", None]), (1, 1, [" 1", "-"]), (1, 2, ["1", "a"]), (1, 3, ["1", "A"])])
    got = sorted((r.row_ord, tuple(r["values"])) for r in b.consolidated.collect())
    assert got == [(0, ("1", None)), (2, ("1", "a")), (3, ("1", "A"))]


def test_header_rules(spark):
    sheets = spark.createDataFrame(
        [(1, ["a", "a", "", "b"]), (2, ["a", " a"]), (3, ["x", "__archivo__"]), (4, [None, "Id", "id"])],
        "sheet_uid long, header array<string>",
    )
    got = {r.sheet_uid: (list(r.names), r.valid) for r in S.normalize_headers(sheets).collect()}
    assert got[1] == (["a", "a.1", "Unnamed: 2", "b"], True)
    assert got[2] == (["a", "a"], False)
    assert got[3] == (["x", "__archivo__"], False)
    assert got[4] == (["Unnamed: 0", "Id", "id"], True)


def _workbook(sheet_xml: str, shared: list[str] | None = None) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_xml}</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_workbook_cells():
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="inlineStr"><is><t> d </t></is></c></row>'
        '<row r="2"><c r="A2"><v>5.0</v></c><c r="B2"><v>5.5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="e"><v>#DIV/0!</v></c></row>'
        '<row r="4"><c r="A4"><f>A2*2</f><v>10</v></c><c r="C4" t="str"><f>"x"&amp;"y"</f><v>xy</v></c></row>'
        '<row r="6"/>'
    )
    [(ordinal, name, rows, error)] = list(read_workbook(_workbook(sheet, ["id", "name"])))
    assert (ordinal, name, error) == (0, "Hoja1", None)
    # Shared and inline strings, gaps as None, whole numbers without fraction, booleans, error cells null,
    # formulas by cached value, inner blank rows kept, trailing empty rows dropped.
    assert rows == [["id", "name", None, " d "], ["5", "5.5", "True"], [], ["10", None, "xy"]]


def test_corrupt_workbook_is_an_error():
    with pytest.raises(Exception):
        list(read_workbook(b"not a zip"))


def _docx(body: str) -> bytes:
    w = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("word/document.xml", f"<w:document {w}><w:body>{body}</w:body></w:document>")
    return buf.getvalue()


def test_filter_errors_all_and_detail_cut(spark, odd):
    from sheetfold.operators import ledger as L
    from sheetfold.plans import staged

    ledger = staged.error_ledger(spark, odd)
    every = L.filter_errors(ledger, "all", width=10).collect()
    assert len(every) == ledger.count()
    full = {(r.batch_id, r.event_ord): r.detail for r in ledger.collect()}
    assert all(r.detail == full[(r.batch_id, r.event_ord)][:10] for r in every)


def test_size_labels_match_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Decimal

    from sheetfold.functions.labels import size_label

    rng = random.Random(7)
    sizes = [rng.choice([rng.randrange(0, 2048), rng.randrange(0, 1 << 22), rng.randrange(0, 1 << 45)]) for _ in range(2000)]
    sizes += [1024 * 1024 - 1, 1024 * 1024, 52, 51 * 1024 // 10]

    def expected(n):
        kb = Decimal(n) / Decimal(1024)
        if kb < 1024:
            return f"{kb.quantize(Decimal('0.1'), rounding=ROUND_HALF_EVEN)} KB"
        return f"{(Decimal(n) / Decimal(1048576)).quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)} MB"

    got = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "i long, s long").select("i", size_label("s").alias("label")).collect()
    assert {r.i: r.label for r in got} == {i: expected(s) for i, s in enumerate(sizes)}


def test_keep_first_with_negative_and_extreme_row_ords(spark):
    headers = [["id", "v"], ["id", "v"]]
    big, small = 9_000_000_000_000_000_000, -9_000_000_000_000_000_000
    rows = [(1, big, ["1", "a"]), (1, small, ["2", "b"]), (2, small, ["1", "a"]), (2, 5, ["2", "b"]), (2, -1, ["3", "c"])]
    b = _batch(spark, headers, rows)
    got = sorted((r["__archivo__"], r.row_ord, tuple(r["values"])) for r in b.consolidated.collect())
    # File f0 comes first, so its rows survive whatever their row_ord; f1 keeps only its new row.
    assert got == sorted([("f0.xlsx", big, ("1", "a")), ("f0.xlsx", small, ("2", "b")), ("f1.xlsx", -1, ("3", "c"))])


def test_usual_positions_need_no_decimals(spark):
    lowest, highest = -(1 << 63), (1 << 63) - 1
    rows = [
        ("usual", 5, 7), ("usual", 4, 9), ("both", 3, 1), ("both", 2, highest), ("both later", 3, highest), ("both later", 2, 5),
        ("same sheet", 5, 2), ("same sheet", 5, -3), ("far", 2, lowest), ("far", 2, 1 << 40), ("many sheets", 1 << 30, 5),
    ]
    aligned = spark.createDataFrame([(1, *row) for row in rows], "batch_id long, values string, sheet_seq long, row_ord long")
    assert {r["values"]: (r.sheet_seq, r.row_ord) for r in C.survivors(aligned).collect()} == {
        "usual": (4, 9), "both": (2, highest), "both later": (2, 5), "same sheet": (5, -3), "far": (2, lowest), "many sheets": (1 << 30, 5),
    }
    packed = aligned.where("values = 'usual'").agg(*C.earliest_position()).first()
    assert packed.near is not None and packed.far is None
