"""Document and model-log jobs: reference SQL where no decoding is involved, Python brute force elsewhere."""

import duckdb
import pytest

from sheetfold.operators import documents_sql as Q
from sheetfold.plans import documents as J
from tests.compare import assert_same, duck_rows

CASES = [
    (J.document_type, Q.DOCUMENT_TYPES_SQL, ["doc_uploads"]),
    (J.new_documents, Q.NEW_UPLOADS_SQL, ["doc_uploads"]),
    (J.recent_history, Q.RECENT_HISTORY_SQL, ["chat_turns"]),
    (J.classify_model_error, Q.MODEL_ERROR_CLASSES_SQL, ["model_calls"]),
    (J.model_error_rates, Q.MODEL_ERROR_RATES_SQL, ["model_calls"]),
    (J.merge_summary_results, Q.MERGED_SUMMARY_STORE_SQL, ["summary_store", "model_calls"]),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, job, sql, tables):
    folder = request.getfixturevalue(folder_name)
    columns, expected = duck_rows(folder, sql, tables)
    assert_same(job(spark, folder), columns, expected)


def test_write_texts_writes_exact_utf8_files(spark, sf001, tmp_path):
    import os

    out = str(tmp_path / "texts")
    report = {(r.collection, r.name): r for r in J.write_texts(spark, sf001, out).collect()}
    docs = {(r.collection, r.name): r.text for r in J.documents(spark, sf001).collect()}
    assert set(report) == set(docs)
    for (collection, name), text in docs.items():
        path = os.path.join(out, collection, name + "_texto.txt")
        data = open(path, "rb").read()
        assert data == text.encode("utf-8") and report[(collection, name)].bytes_written == len(data)
        assert report[(collection, name)].file_name == name + "_texto.txt"
    leftovers = [f for _, _, files in os.walk(out) for f in files if f.endswith(".tmp")]
    assert leftovers == []
