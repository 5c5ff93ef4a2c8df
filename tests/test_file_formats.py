"""Hand-written files with hand-written expected text."""

import io
import os
import zipfile
from xml.etree import ElementTree

from sheetfold.operators.profile import approx_distinct_rows
from sheetfold.sinks.texts import write_texts
from sheetfold.sinks.xlsx import _cell_xml
from sheetfold.sources.csv_native import read_dialect_group, probe_csv_files
from sheetfold.sources.workbooks import _rich_text, _shared_strings, number_text
from sheetfold.streaming.jobs import DocumentIngestStream
from sheetfold.streaming.sources import table_stream

W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
S = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def large_package(part, start, end):
    """A zip package with one part of over 512 MiB, most of it comments."""
    data, comment = io.BytesIO(), b"<!--" + b" " * 8185 + b"-->"
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf, zf.open(part, "w", force_zip64=True) as stream:
        stream.write(start.encode())
        for _ in range(66):
            stream.write(comment * 1000)
        stream.write(end.encode())
    return data.getvalue()


def test_large_shared_strings_are_read():
    data = large_package("xl/sharedStrings.xml", f"<sst {S}><si><t>uno</t></si>", "<si><r><t>d</t></r><r><t>os</t></r></si></sst>")
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        assert _shared_strings(zf) == ["uno", "dos"]


def test_csv_headers_are_read_whole_whatever_their_length(spark, tmp_path):
    wide = [f"año {i} " + "x" * 90 for i in range(800)]
    # The 65,536th byte of the second file is the first half of a character.
    files = {"wide.csv": ",".join(wide) + "\n" + ",".join("1" for _ in wide) + "\n", "split.csv": "año,b\n" + "x" * 65_528 + "é,2\n"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert files["split.csv"].encode()[65_535:65_537] == "é".encode()
    found = {os.path.basename(r["path"]): r for r in probe_csv_files(spark.createDataFrame([(f"{tmp_path}/{name}",) for name in files], "path string")).collect()}
    assert found["wide.csv"]["header"] == wide and found["split.csv"]["header"] == ["año", "b"]
    assert all(r["native"] and r["encoding"] == "utf-8" for r in found.values())
    [row] = read_dialect_group(spark, [f"{tmp_path}/wide.csv"], "UTF-8", ",", len(wide)).collect()
    assert row["cells"] == ["1"] * len(wide) and not row["overflow"]


def test_whole_numbers_keep_all_digits():
    assert [number_text(x) for x in ("9007199254740993", "-5", "2.50", "3.0", "x")] == ["9007199254740993", "-5", "2.5", "3", "x"]


def test_phonetic_hints_are_not_text():
    item = f"<si {S}><r><t>東</t></r><r><t>京</t></r><rPh><t>トウキョウ</t></rPh></si>"
    assert _rich_text(ElementTree.fromstring(item)) == "東京"


def test_carriage_returns_in_cells_survive_an_xml_parser():
    assert "".join(ElementTree.fromstring(_cell_xml("a\r\nb <c>")).itertext()) == "a\r\nb <c>"


def test_text_files_stay_apart_and_inside_the_folder(spark, tmp_path):
    rows = [("c", "a/b.txt", "1"), ("c", "a_b.txt", "2"), ("..", "x", "3"), ("c", "a%2Fb.txt", "4")]
    write_texts(spark.createDataFrame(rows, "collection string, name string, text string"), f"{tmp_path}/out")
    found = [os.path.join(folder, name) for folder, _, names in os.walk(tmp_path) for name in names if name.endswith("_texto.txt")]
    assert sorted(open(path).read() for path in found) == ["1", "2", "3", "4"]
    assert all(path.startswith(f"{tmp_path}/out/") for path in found)


def test_estimates_tell_rows_apart_that_differ_in_null_places(spark):
    rows = [(1, [str(i) if j == i % 3 else None for j in range(3)]) for i in range(3)] + [(1, ["7", None]), (1, [None, "7"])]
    counts = spark.createDataFrame([(1, 5)], "batch_id int, rows_before long")
    [row] = approx_distinct_rows(spark.createDataFrame(rows, "batch_id int, values array<string>"), counts).collect()
    assert row["distinct_approx"] == 5


def test_replayed_documents_are_not_lost_and_folder_tables_are_read(spark, tmp_path, sf0001):
    uploads = spark.read.parquet(f"{sf0001}/doc_uploads.parquet")
    uploads.repartition(2).write.parquet(f"{tmp_path}/in/doc_uploads.parquet")

    def run():
        job = DocumentIngestStream(spark, f"{tmp_path}/out", f"{tmp_path}/state")
        job.start(table_stream(spark, f"{tmp_path}/in", "doc_uploads")).awaitTermination()
        return job.result().count()

    first = run()
    assert first > 0
    # As after a crash between writing a micro-batch and committing it.
    for folder, _, names in os.walk(f"{tmp_path}/state/commits"):
        for name in names:
            os.remove(os.path.join(folder, name))
    assert run() == first
