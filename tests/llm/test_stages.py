"""Every stage of the corpus pipeline on documents with nulls, copies, empty texts and clashing columns.

The documents are made up for the tests.
"""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from sheetfold.llm.stages import drop_repeated_passages, keep_first_copies, keep_good, keep_identified, pack_sequences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, node string"
WORDS = {"en": ["the", "house", "with", "water"], "de": ["das", "haus", "mit", "wasser"]}


@pytest.fixture
def docs(spark):
    def build(rows):
        return spark.createDataFrame([(key, text, lang, "s", 1, "extra", "other") for key, text, lang in rows], SCHEMA)

    return build


def prose(draw, lang, n=30, extra=""):
    return " ".join(f"{draw.choice(WORDS[lang])}{draw.randrange(1000)}" for _ in range(n)) + extra


def test_language_and_quality_keep_sound_documents(spark, docs, tmp_path):
    draw = random.Random(1)
    rows = [(i, prose(draw, "de" if i % 2 else "en", extra=" junk###" * 20 if i % 4 == 0 else ""), "de" if i % 2 else "en") for i in range(400)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 !", "en"), (None, prose(draw, "en"), None), (1, rows[1][1], "de")]
    found = keep_identified(spark, docs(rows + odd), "")
    assert found.schema == docs([]).schema
    kept = [row["doc_id"] for row in found.collect()]
    assert len(kept) > 390 and not {900, 901, 902} & set(kept) and None in kept and kept.count(1) == 2
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = [row["doc_id"] for row in keep_good(spark, docs(rows + odd), str(tmp_path)).collect()]
    assert sum(k is not None and k % 4 == 0 for k in kept) < 10 and sum(k is not None and k % 4 != 0 for k in kept) > 290


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    draw = random.Random(2)
    text = prose(draw, "en", 200)
    rows = [(5, text, "en"), (3, text + " end", "en"), (3, text + " end", "en"), (9, prose(draw, "en"), "en"), (10, None, None), (11, "", None)]
    found = keep_first_copies(spark, docs(rows), "")
    assert found.columns == docs([]).columns
    assert sorted(row["doc_id"] for row in found.collect()) == [3, 9, 10, 11]


def test_repeated_passages_are_cut_from_every_document(spark, docs):
    draw = random.Random(3)
    passage = prose(draw, "en", 60)
    rows = [(1, f"first é {passage}", "en"), (2, f"{passage} second", "en"), (3, passage, "en"), (4, "alone", "en"), (5, None, None)]
    found = {row["doc_id"]: row for row in drop_repeated_passages(spark, docs(rows), "").collect()}
    assert {k: row["text"].strip() for k, row in found.items()} == {1: "first é", 2: "second", 4: "alone"}
    assert all(row["n_chars"] == len(row["text"]) and row["kept"] == "extra" for row in found.values())


@pytest.mark.parametrize("stage", [keep_identified, keep_good, keep_first_copies, drop_repeated_passages, pack_sequences])
def test_stages_accept_empty_tables(spark, docs, tmp_path, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert stage(spark, docs([]), str(tmp_path)).count() == 0


def test_whole_texts_go_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(spark, docs, folder):
        return docs.select("text").mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")

    spark.range(300).selectExpr("repeat(cast(id % 10 as string), 100000) text").coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    found = [row["n"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
