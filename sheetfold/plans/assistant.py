"""Summaries and answers for a folder of tables, through a caller-supplied language-model client.

Each job keeps its results in a document library (``library_dir``, a new one by default). Called again with the same
library, it goes on from there: nothing that has succeeded is sent again.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.operators import documents as D
from sheetfold.operators import inference as I
from sheetfold.operators.inference import ModelClient
from sheetfold.plans.library import ANSWERS, SUMMARIES, SUMMARY_CALLS, DocumentLibrary, earliest_summaries
from sheetfold.session import new_run_dir, spread
from sheetfold.sources.tables import read_table

ClientFactory = Callable[[], ModelClient]


def _library(spark: SparkSession, folder: str, job: str, library_dir: str | None, partitions: int | None = None) -> DocumentLibrary:
    """The library at ``library_dir``; a new one starts with the folder's summaries, chats and questions."""
    library = DocumentLibrary(spark, library_dir or new_run_dir(spark, job), partitions=partitions)
    if not library.store.version():
        library.start(
            earliest_summaries(read_table(spark, folder, "summary_store")),
            read_table(spark, folder, "chat_turns"), read_table(spark, folder, "question_queue"),
        )
    return library


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "doc_uploads"))


def summarize_pending_documents(
    spark: SparkSession, folder: str, client_factory: ClientFactory, library_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """One summary round over every pending document; successes are stored, failures stay pending.

    Returns collection, name, summary, error, stored.
    """
    library = _library(spark, folder, "summarize_pending_documents", library_dir, partitions)
    library.register(_uploads(spark, folder))
    sent = library.summarize(client_factory)
    return sent.select("collection", "name", F.col("text").alias("summary"), "error", F.col("error").isNull().alias("stored"))


def summarize_until_done(
    spark: SparkSession, folder: str, client_factory: ClientFactory, library_dir: str | None = None,
    max_rounds: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Repeat summary rounds until nothing is pending; each round's successes are stored first.

    Returns one row per document that this run summarised: collection, name, attempts (the attempt that succeeded),
    summary. With ``max_rounds``, raises when documents are still pending after so many; their successes stay stored.
    """
    library = _library(spark, folder, "summarize_until_done", library_dir, partitions)
    library.register(_uploads(spark, folder))
    rounds = []
    for number in count(1):
        sent = library.summarize(client_factory)
        rounds.append(sent.where("error IS NULL").select("collection", "name", F.col("attempt").alias("attempts"), F.col("text").alias("summary")))
        failed = sent.where("error IS NOT NULL").count()
        if not failed:
            break
        if number == max_rounds:
            raise RuntimeError(f"{failed} documents are still without a summary after {max_rounds} rounds")
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result


def summary_store_compaction(spark: SparkSession, folder: str, library_dir: str | None = None) -> DataFrame:
    """Take the folder's stored summaries into a library and keep one for each document, the earliest.

    Summaries of documents that are not uploaded any more stay. Returns the stored summaries, all columns.
    """
    library = DocumentLibrary(spark, library_dir or new_run_dir(spark, "summary_store_compaction"))
    if not library.store.version():
        stored = read_table(spark, folder, "summary_store")
        library.store.append(summaries=stored.select("collection", "name", "summary", "model", "created_at"))
    library.compact_summaries()
    return library.store.read("summaries", SUMMARIES)


def monthly_document_intake(
    spark: SparkSession, folder: str, client_factory: ClientFactory, library_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Register and summarise the folder's uploads month by month, in one library.

    Each month with uploads gives one run: its new names are registered, then every document without a summary is sent
    once, also those that failed in earlier months. Returns one row per registered document: collection, name, load_ord,
    registered_in (first day of its month), attempts (times sent) and summary, null when there is none.
    """
    library = _library(spark, folder, "monthly_document_intake", library_dir, partitions)
    uploads = _uploads(spark, folder)
    months = uploads.select(F.trunc(F.col("uploaded_at").cast("date"), "month").alias("month")).distinct().orderBy("month").collect()
    for [month] in months:
        at = F.col("uploaded_at")
        first = F.lit(month).cast("timestamp_ntz")
        library.register(uploads.where((at >= first) & (at < F.add_months(F.lit(month), 1).cast("timestamp_ntz"))), F.lit(month))
        library.summarize(client_factory)
    sent = library.store.read("summary_calls", SUMMARY_CALLS).groupBy("collection", "name").agg(F.max("attempt").alias("sent"))
    key = ["collection", "name"]
    return library.documents().join(sent, key, "left").join(library.summaries().select(*key, "summary"), key, "left").select(
        *key, "load_ord", "registered_in", F.coalesce("sent", F.lit(0)).cast("int").alias("attempts"), "summary"
    )


def answer_question_queue(
    spark: SparkSession, folder: str, client_factory: ClientFactory, library_dir: str | None = None, partitions: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Answer one queued question per conversation and record error rows for unanswerable ones.

    Returns (results, appended turns). results: question_id, conv_id, status ('answered', 'error' or 'waiting' for later
    questions of a conversation), answer, error. Questions with an answer leave the queue; the others stay.
    """
    library = _library(spark, folder, "answer_question_queue", library_dir, partitions)
    library.register(_uploads(spark, folder))
    run = new_run_dir(spark, "question_results")
    library.open_questions().write.parquet(f"{run}/questions")
    questions = I.queued_questions(spark.read.parquet(f"{run}/questions"))
    sent = library.answer(client_factory, max_rounds=1)
    budget = D.context_budget(D.document_context(library.documents()))
    none = F.lit(None).cast("string")
    results = sent.select(
        "question_id", "conv_id", F.when(F.col("error").isNull(), "answered").otherwise("error").alias("status"),
        F.col("text").alias("answer"), "error",
    ).unionByName(I.question_errors(questions, budget).select(
        "question_id", F.lit(None).cast("long").alias("conv_id"), F.lit("error").alias("status"), none.alias("answer"), F.col("reason").alias("error"),
    )).unionByName(I.answerable(questions, budget).join(sent, "question_id", "left_anti").select(
        "question_id", "conv_id", F.lit("waiting").alias("status"), none.alias("answer"), none.alias("error"),
    ))
    results.write.parquet(f"{run}/results")
    answers = library.store.read("answers", ANSWERS).join(sent.select("question_id", "q"), "question_id")
    appended = answers.select("conv_id", F.explode(I.answer_turns(F.col("turn") - 1, F.col("q"), F.col("answer"))).alias("new"))
    return spark.read.parquet(f"{run}/results"), appended.select("conv_id", "new.*")


def answer_until_queue_empty(
    spark: SparkSession, folder: str, client_factory: ClientFactory, library_dir: str | None = None,
    max_rounds: int | None = None, partitions: int | None = None,
) -> DataFrame:
    """Answer every question that can be sent, each with the answers before it in its conversation's history.

    Returns one row per answer in the library: question_id, conv_id, attempts, turn (of the question), history (as sent)
    and answer.
    """
    library = _library(spark, folder, "answer_until_queue_empty", library_dir, partitions)
    library.register(_uploads(spark, folder))
    library.answer(client_factory, max_rounds)
    return library.store.read("answers", ANSWERS)
