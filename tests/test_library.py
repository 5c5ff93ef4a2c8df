"""The document library and its store. Uploads, chats and replies are made up for the tests."""

import sys
from datetime import date, datetime

import pytest
from pyspark import cloudpickle

from sheetfold.plans import assistant
from sheetfold.plans.files import HadoopFiles

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyModel:
    """Fails when (number + attempt) is divisible by three; the number is a document's place or a question's id."""

    def complete(self, request):
        number = request["question_id"] if "question_id" in request else request["load_ord"]
        if (int(number) + int(request["attempt"])) % 3 == 0:
            raise RuntimeError("busy")
        return f"reply {number}"


@pytest.fixture
def folder(spark, tmp_path):
    """A folder of small tables: three collections over three months, chats and queued questions."""
    upload = "upload_id long, collection string, upload_ord long, name string, uploaded_at timestamp_ntz, size_bytes long, content binary"
    rows = [
        (1, "a", 1, "one.txt", datetime(2025, 1, 31, 23), b"first"), (2, "a", 2, "two.txt", datetime(2025, 1, 5), b""),
        (3, "a", 3, "two.txt", datetime(2025, 3, 1), b"second"), (4, "a", 4, "one.txt", datetime(2025, 3, 2), b"later copy"),
        (5, "b", 1, "one.txt", datetime(2025, 2, 1), b"other"), (6, "b", 2, "blank.txt", datetime(2025, 2, 1), b""),
        (7, "b", 2, "bad.docx", datetime(2025, 2, 28), b"not a document"), (8, "c", 5, "old.txt", datetime(2025, 2, 2), b"known"),
    ]
    tables = {
        "doc_uploads": ([(*r[:5], len(r[5]), r[5]) for r in rows], upload),
        "summary_store": ([("c", "old.txt", s, "m", datetime(2024, 1, d)) for s, d in (("late", 9), ("b", 2), ("a", 2))],
                          "collection string, name string, summary string, model string, created_at timestamp_ntz"),
        "chat_turns": ([(1, t, "user" if t % 2 else "assistant", f"t{t}", datetime(2025, 1, 1)) for t in [*range(1, 9), 8]],
                       "conv_id long, turn long, role string, text string, sent_at timestamp_ntz"),
        "question_queue": ([(q, c, coll, text, datetime(2025, 1, day)) for q, c, coll, text, day in
                            [(10, 1, "a", " why? ", 2), (11, 1, "a", "how?", 1), (12, 1, "b", "when?", 2), (13, 2, "a", "who?", 1),
                             (14, 2, "a", "　", 1), (15, 3, "none", "what?", 1)]],
                           "question_id long, conv_id long, collection string, question string, asked_at timestamp_ntz"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_answer_sees_those_before_it(spark, folder, tmp_path):
    found = {r["question_id"]: r for r in assistant.answer_until_queue_empty(spark, folder, FlakyModel, str(tmp_path / "library")).collect()}
    turns, expected = {1: [("user" if t % 2 else "assistant", f"t{t}") for t in range(1, 9)], 2: []}, {}
    for question, conv, text in [(11, 1, "how?"), (10, 1, "why?"), (12, 1, "when?"), (13, 2, "who?")]:
        attempt = 2 if (question + 1) % 3 == 0 else 1
        history = "".join(f"{'Usuario' if role == 'user' else 'Asistente'}: {t}\n" for role, t in turns[conv][-6:])
        expected[question] = (question, conv, attempt, len(turns[conv]) + 1, history, f"reply {question}")
        turns[conv] += [("user", text), ("assistant", f"reply {question}")]
    assert {k: tuple(v) for k, v in found.items()} == expected
    library = assistant.DocumentLibrary(spark, str(tmp_path / "library"))
    assert {r["question_id"] for r in library.open_questions().collect()} == {14, 15}
    stored = sorted((r["conv_id"], r["turn"], r["role"], r["text"]) for r in library.history().collect())
    assert stored == sorted((conv, i, *turn) for conv, all_ in turns.items() for i, turn in enumerate(all_, 1))
    assert library.answer(FlakyModel).isEmpty()


def test_summary_rounds_stop_at_their_limit_and_go_on_later(spark, folder, tmp_path):
    with pytest.raises(RuntimeError, match="still without a summary"):
        # Of the documents with text, "b/two" fails at first: its place is 2.
        spark.createDataFrame([(9, "b", 2, "two.txt", datetime(2025, 1, 1), 1, b"x")], spark.read.parquet(f"{folder}/doc_uploads.parquet").schema
                              ).write.mode("append").parquet(f"{folder}/doc_uploads.parquet")
        assistant.summarize_until_done(spark, folder, FlakyModel, str(tmp_path / "library"), max_rounds=1)
    rest = assistant.summarize_until_done(spark, folder, FlakyModel, str(tmp_path / "library")).collect()
    assert [tuple(r) for r in rest] == [("b", "two.txt", 2, "reply 2")]


def test_compaction_keeps_the_earliest_summary(spark, folder, tmp_path):
    for _ in range(2):
        found = assistant.summary_store_compaction(spark, folder, str(tmp_path / "library")).collect()
        assert [tuple(row) for row in found] == [("c", "old.txt", "a", "m", datetime(2024, 1, 2))]


def test_files_are_created_once_on_any_file_system(spark, tmp_path):
    files = HadoopFiles(spark, str(tmp_path))
    assert files.create_new(f"{tmp_path}/a", "é") and not files.create_new(f"{tmp_path}/a", "b")
    assert files.read_text(f"{tmp_path}/a") == "é" and files.children(str(tmp_path)) == ["a"]
    assert files.create_new(f"{tmp_path}/b", "x")
    files._move_new(f"{tmp_path}/b", f"{tmp_path}/c")
    with pytest.raises(FileExistsError):
        files._move_new(f"{tmp_path}/c", f"{tmp_path}/a")
