"""Summaries and answers through a fake model client (made up for the test; nothing leaves the process)."""

import hashlib
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from sheetfold.operators.inference import model_caller
from sheetfold.plans import assistant
from sheetfold.plans import documents as J
from sheetfold.plans.library import DocumentLibrary
from sheetfold.sources.documents import text_decoder
from sheetfold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeModel:
    """Returns the MD5 of the prompt; raises provider-like errors for prompts whose digest starts with 0-2."""

    ERRORS = {"0": "401 Incorrect API key", "1": "404 model not found", "2": "Quota exceeded"}

    def complete(self, request: dict) -> str:
        digest = hashlib.md5(request["prompt"].encode("utf-8")).hexdigest()
        if digest[0] in self.ERRORS:
            raise RuntimeError(self.ERRORS[digest[0]])
        return digest


def test_summaries_store_only_successes(spark, sf001, tmp_path):
    prompts = {(r.collection, r.name): r.prompt for r in J.summary_prompt(spark, sf001).collect()}
    results = assistant.summarize_pending_documents(spark, sf001, FakeModel, str(tmp_path))
    rows = {(r.collection, r.name): r for r in results.collect()}
    assert set(rows) == set(prompts)
    for key, prompt in prompts.items():
        digest = hashlib.md5(prompt.encode("utf-8")).hexdigest()
        if digest[0] in FakeModel.ERRORS:
            assert rows[key].summary is None and rows[key].error == FakeModel.ERRORS[digest[0]] and not rows[key].stored
        else:
            assert rows[key].summary == digest and rows[key].error is None and rows[key].stored
    before = {(r.collection, r.name) for r in read_table(spark, sf001, "summary_store").collect()}
    stored = {(r.collection, r.name): r.summary for r in DocumentLibrary(spark, str(tmp_path)).summaries().collect()}
    assert {k: v for k, v in stored.items() if k not in before} == {k: r.summary for k, r in rows.items() if r.stored}
    # The next run sends only what failed.
    again = assistant.summarize_pending_documents(spark, sf001, FakeModel, str(tmp_path)).collect()
    assert {(r.collection, r.name) for r in again} == {k for k, r in rows.items() if not r.stored}


def test_answers_append_turns_only_for_successes(spark, sf001, tmp_path):
    prompts = {r.question_id: r.prompt for r in J.qa_prompt(spark, sf001).collect()}
    results, appended = assistant.answer_question_queue(spark, sf001, FakeModel, str(tmp_path))
    res = {r.question_id: r for r in results.collect()}
    answered = {q for q, r in res.items() if r.status == "answered"}
    for q in answered:
        assert res[q].answer == hashlib.md5(prompts[q].encode("utf-8")).hexdigest()
    for q, r in res.items():
        if r.status == "error" and q in prompts:
            assert r.error in FakeModel.ERRORS.values()
    turns = appended.collect()
    assert len(turns) == 2 * len(answered)
    assert {t.text for t in turns if t.role == "assistant"} == {res[q].answer for q in answered}
    assert {q for q, r in res.items() if r.status == "waiting"} <= set(prompts)


@pytest.mark.parametrize("folder_name", ["sf001"])
def test_landing_stream_equals_batch(spark, request, folder_name, tmp_path):
    from sheetfold.plans import landing, streams

    folder = request.getfixturevalue(folder_name)
    batch = [tuple(r) for r in landing.consolidate_landing_files(spark, folder, str(tmp_path / "batch")).collect()]
    streamed = streams.consolidate_landing_stream(spark, folder, str(tmp_path / "stream"))
    from tests.compare import assert_same

    assert_same(streamed, ["batch_id", "__archivo__", "__hoja__", "sheet_ord", "row_ord", "values"], batch)


def test_texts_of_large_batches_are_handed_on_in_parts():
    # Texts made up for the test.
    files = pa.RecordBatch.from_pydict({"upload_id": range(100), "name": ["a.txt"] * 100, "content": [b"text %d" % i for i in range(100)]})
    texts = list(text_decoder(())(iter([files])))
    assert max(part.num_rows for part in texts) <= 16
    assert [row for part in texts for row in part.to_pylist()] == [{"upload_id": i, "text": f"text {i}", "error": None} for i in range(100)]


def test_requests_of_large_batches_are_sent_in_parts():
    # Prompts made up for the test.
    requests = pa.RecordBatch.from_pydict({"id": range(100), "prompt": [f"prompt {i}" for i in range(100)]})
    replies = list(model_caller(FakeModel, ["id"])(iter([requests])))
    assert max(part.num_rows for part in replies) <= 16
    assert [row["id"] for part in replies for row in part.to_pylist()] == list(range(100))
    assert all((row["text"] is None) != (row["error"] is None) for part in replies for row in part.to_pylist())
