"""A document library that lasts between runs: documents, summaries, chat history and open questions.

A run registers new uploads, summarises what has no summary yet, or answers open questions, and leaves the results in a
store for the next run. What a model has answered is never sent again; what failed is sent again by the next run. One
run at a time works on a library (the store's lease), while any number of others read it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.operators import documents as D
from sheetfold.operators import inference as I
from sheetfold.operators.inference import ModelClient
from sheetfold.session import new_run_dir
from sheetfold.sinks.store import TableStore

DOCUMENTS = f"{D.DOCUMENT_SCHEMA}, registered_in date"
EMPTY_UPLOADS = "upload_id long, collection string, name string, upload_ord long"
SUMMARIES = "collection string, name string, summary string, model string, created_at timestamp_ntz"
SUMMARY_CALLS = "collection string, name string, attempt int, error string"
TURNS = "conv_id long, turn long, role string, text string"
QUESTIONS = "question_id long, conv_id long, collection string, question string, asked_at timestamp_ntz"
ANSWERS = "question_id long, conv_id long, attempts int, turn long, history string, answer string"
QUESTION_CALLS = "question_id long, attempt int, error string"


def earliest_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per document: the earliest, of those the least by summary and model."""
    first = F.min(F.struct("created_at", "summary", "model")).alias("first")
    return summaries.groupBy("collection", "name").agg(first).select("collection", "name", "first.summary", "first.model", "first.created_at")


class DocumentLibrary:
    """Jobs over one library folder. Every method is a complete run: it can be stopped and called again."""

    def __init__(self, spark: SparkSession, folder: str, *, model: str = "", partitions: int | None = None):
        self.spark, self.store = spark, TableStore(spark, folder)
        self.model, self.partitions = model, partitions

    def documents(self) -> DataFrame:
        return self.store.read("documents", DOCUMENTS)

    def summaries(self) -> DataFrame:
        return earliest_summaries(self.store.read("summaries", SUMMARIES))

    def history(self) -> DataFrame:
        """All chat turns, each once."""
        return I.distinct_turns(self.store.read("turns", TURNS))

    def open_questions(self) -> DataFrame:
        """Questions without an answer yet, whether or not they can be sent."""
        answered = self.store.read("answers", ANSWERS).select("question_id")
        return self.store.read("questions", QUESTIONS).join(answered, "question_id", "left_anti")

    def start(self, summaries: DataFrame, turns: DataFrame, questions: DataFrame) -> None:
        """Take over summaries and conversations from elsewhere, and queue questions."""
        self.store.append(
            summaries=summaries.select("collection", "name", "summary", "model", "created_at"), turns=I.distinct_turns(turns),
            questions=questions.select("question_id", "conv_id", "collection", "question", "asked_at"),
        )

    def compact_summaries(self) -> None:
        """Rewrite the stored summaries with one for each document, the earliest, to bound their growth.

        Raises StoreConflict, and changes nothing, when another run stored summaries meanwhile.
        """
        since = self.store.version()
        self.store.replace("summaries", earliest_summaries(self.store.read("summaries", SUMMARIES, since)), since)

    def register(self, uploads: DataFrame, on: Column | None = None) -> None:
        """Register uploads whose name is new in their collection, dated ``on`` (today); report those without content."""
        with self.store.lease():
            docs = D.register_documents(uploads, self.documents(), uploads_bound=uploads.count())
            self.store.append(documents=docs.withColumn("registered_in", F.current_date() if on is None else on.cast("date")), empty_uploads=D.zero_byte_uploads(uploads))

    def summarize(self, client_factory: Callable[[], ModelClient]) -> DataFrame:
        """Send every document with text and no summary once, and store the successes.

        Requests hold the number of each document's attempt, over all runs. Returns the calls made: collection, name,
        attempt, text, error.
        """
        with self.store.lease():
            docs, calls = self.documents(), self.store.read("summary_calls", SUMMARY_CALLS)
            tried = calls.groupBy("collection", "name").agg(F.max("attempt").alias("tried"))
            pending = D.pending_summaries(docs, self.store.read("summaries", SUMMARIES))
            requests = I.summary_prompts(pending, docs).join(tried, ["collection", "name"], "left").select(
                "collection", "name", "load_ord", "prompt", "max_tokens", F.lit(I.SUMMARY_SYSTEM_PROMPT).alias("system"),
                (F.coalesce("tried", F.lit(0)) + 1).cast("int").alias("attempt"),
            )
            sent = self._replies(requests, client_factory, ["collection", "name", "attempt"], new_run_dir(self.spark, "summaries"))
            done = sent.where(F.col("error").isNull()).select(
                "collection", "name", F.col("text").alias("summary"), F.lit(self.model).alias("model"),
                F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
            )
            if not sent.isEmpty():
                self.store.append(summaries=done, summary_calls=sent.select("collection", "name", "attempt", "error"))
            return sent

    def _replies(self, requests: DataFrame, client_factory: Callable[[], ModelClient], keys: list[str], path: str) -> DataFrame:
        """Send the requests. Replies are written before anything reads them: reading twice must not send twice."""
        I.model_complete(requests, client_factory, keys, partitions=self.partitions).write.parquet(path)
        return self.spark.read.parquet(path)

    def answer(self, client_factory: Callable[[], ModelClient], max_rounds: int | None = None) -> DataFrame:
        """Answer open questions in rounds until none is left that can be sent.

        A round sends each conversation's first open question by (asked_at, question_id), with the history stored so
        far. Its answers join the history and leave the queue in one commit; failed questions stay first in line. With
        ``max_rounds`` the rest waits for the next run. Returns the calls made: question_id, conv_id, attempt, q,
        history, text, error.

        Between rounds only conversations with open questions are carried on, each with its last few turns, so a round
        costs its own questions and not the whole history.
        """
        with self.store.lease():
            run = new_run_dir(self.spark, "answers")
            context = self._kept(D.document_context(self.documents()), f"{run}/context")
            ready = I.answerable(I.queued_questions(self.open_questions()), D.context_budget(context))
            tried = self.store.read("question_calls", QUESTION_CALLS).groupBy("question_id").agg(F.max("attempt").alias("tried"))
            line = self._kept(I.places_in_line(ready).join(tried, "question_id", "left"), f"{run}/line")
            known = I.recent_turns(self.history().join(line, "conv_id", "left_semi"))
            state = line.select("conv_id").distinct().join(known, "conv_id", "left").select(
                "conv_id", F.lit(1).alias("place"), F.coalesce(F.element_at("ends", -1)["turn"], F.lit(0)).alias("turns"),
                F.coalesce("ends", F.array().cast(known.schema["ends"].dataType)).alias("ends"), F.lit(None).cast("int").alias("retried"),
            )
            state, calls = self._kept(state, f"{run}/state-0"), []
            for number in count(1):
                turn = state.join(line, ["conv_id", "place"]).withColumns(
                    {"history": I.rendered("ends"), "attempt": (F.coalesce("retried", "tried", F.lit(0)) + 1).cast("int")}
                )
                if (max_rounds is not None and number > max_rounds) or turn.isEmpty():
                    break
                calls.append(f"{run}/calls-{number}")
                keys = ["question_id", "conv_id", "attempt", "q", "history"]
                sent = self._replies(I.with_prompts(turn, context), client_factory, keys, calls[-1])
                state = self._store_round(state.join(sent, "conv_id"), f"{run}/state-{number}")
            schema = "question_id long, conv_id long, attempt int, q string, history string, text string, error string"
            return self.spark.read.schema(schema).parquet(*calls) if calls else self.spark.createDataFrame([], schema)

    def _kept(self, frame: DataFrame, path: str) -> DataFrame:
        frame.write.parquet(path)
        return self.spark.read.parquet(path)

    def _store_round(self, after: DataFrame, path: str) -> DataFrame:
        """Commit a round's turns, answers and calls; returns the state of its conversations for the next round."""
        good, done = F.col("error").isNull(), after.where("error IS NULL")
        new = I.answer_turns(F.col("turns"), F.col("q"), F.col("text"))
        self.store.append(
            turns=done.select("conv_id", F.explode(new).alias("new")).select("conv_id", "new.*"),
            answers=done.select(
                "question_id", "conv_id", F.col("attempt").alias("attempts"), (F.col("turns") + 1).alias("turn"), "history",
                F.col("text").alias("answer"),
            ),
            question_calls=after.select("question_id", "attempt", "error"),
        )
        state = after.select(
            "conv_id", F.when(good, F.col("place") + 1).otherwise(F.col("place")).alias("place"),
            F.when(good, F.col("turns") + 2).otherwise(F.col("turns")).alias("turns"),
            F.when(good, I.last_turns(F.concat("ends", new))).otherwise(F.col("ends")).alias("ends"),
            F.when(~good, F.col("attempt")).alias("retried"),
        )
        return self._kept(state, path)
