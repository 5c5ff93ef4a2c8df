"""Language-model work as batch jobs: prompts, model calls, summaries, answers and chat history.

The model client is supplied by the caller as a factory, so nothing is sent anywhere unless the
caller decides so. Each partition creates one client; ``partitions`` bounds how many calls run at
once. Results should be written to a table before reuse, because Spark may recompute a
partition and every call costs money.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheetfold.functions.labels import classify_model_error
from sheetfold.functions.text import strip_ws
from sheetfold.operators.documents import SUMMARY_EXCERPT_CHARS
from sheetfold.session import ship_package

SUMMARY_MAX_TOKENS = 1200
ANSWER_MAX_TOKENS = 1500
HISTORY_MESSAGES = 6
# Requests unpacked at a time. Prompts hold whole contexts, and a batch from Spark thousands of them.
REQUESTS_AT_ONCE = 16

# Labels of chat roles in a rendered history: the user, and everyone else (assistant, system).
USER_LABEL = "Usuario"
ASSISTANT_LABEL = "Asistente"

# Section headings of a question prompt: available documents, recent history, current question.
QA_DOCUMENTS_HEADING = "DOCUMENTOS DISPONIBLES:"
QA_HISTORY_HEADING = "HISTORIAL RECIENTE:"
QA_QUESTION_HEADING = "PREGUNTA ACTUAL: "

# The four starter questions offered for a collection: main topic, key points, figures, conclusions.
SUGGESTED_QUESTIONS = (
    "¿Cuál es el tema principal?",
    "Resume los puntos clave",
    "¿Qué datos numéricos menciona?",
    "¿Cuáles son las conclusiones?",
)

SUMMARY_SYSTEM_PROMPT = (
    "Eres un analista documental. Resumes documentos con precisión, sin inventar datos, y respondes en Markdown."
)
SUMMARY_INSTRUCTIONS = (
    "Redacta en Markdown: un resumen ejecutivo de 3 a 5 oraciones; entre 3 y 7 temas principales; "
    "los datos y cifras clave; y las conclusiones."
)
QA_SYSTEM_PROMPT = (
    "Respondes preguntas usando solo los documentos proporcionados. Si los documentos no contienen la "
    "respuesta, dilo claramente en lugar de suponerla."
)


class ModelClient(Protocol):
    """Completes one request row (system, prompt, max_tokens and any other columns); raises on failure."""

    def complete(self, request: dict) -> str: ...


def model_caller(client_factory: Callable[[], ModelClient], keys: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of requests to batches of keys, text and error."""

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            for start in range(0, batch.num_rows, REQUESTS_AT_ONCE):
                part, texts, errors = batch.slice(start, REQUESTS_AT_ONCE), [], []
                for request in part.to_pylist():
                    try:
                        reply = client.complete(request)
                        texts.append(reply)
                        errors.append(None)
                    except Exception as exc:
                        texts.append(None)
                        errors.append(str(exc) or type(exc).__name__)
                columns = [*(part.column(key) for key in keys), pa.array(texts, pa.string()), pa.array(errors, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*keys, "text", "error"])

    return call


def model_complete(
    requests: DataFrame,
    client_factory: Callable[[], ModelClient],
    keys: list[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Send every request row to the model; one output row per request: keys, text, error.

    ``requests`` must hold system, prompt and max_tokens plus the ``keys``. Exactly one of text
    and error is set. ``partitions`` bounds concurrency (one client per partition).
    """
    ship_package(requests.sparkSession)
    key_fields = [requests.schema[k] for k in keys]
    schema = StructType(key_fields + [StructField("text", StringType()), StructField("error", StringType())])
    if partitions:
        requests = requests.repartition(partitions)

    return requests.mapInArrow(model_caller(client_factory, keys), schema)


def summary_prompts(pending: DataFrame, documents: DataFrame, chars: int = SUMMARY_EXCERPT_CHARS) -> DataFrame:
    """Per pending document: excerpt (first ``chars`` code points), prompt, max_tokens."""
    d = pending.join(documents.select("collection", "name", "text"), ["collection", "name"])
    excerpt = F.substring("text", 1, chars)
    prompt = F.concat(
        F.lit("Documento: "), F.col("name"), F.lit("\n\n"), F.lit(SUMMARY_INSTRUCTIONS), F.lit("\n\nTexto:\n"), F.col("excerpt")
    )
    return d.select("collection", "name", "load_ord", excerpt.alias("excerpt")).select(
        "collection", "name", "load_ord", "excerpt", prompt.alias("prompt"), F.lit(SUMMARY_MAX_TOKENS).alias("max_tokens")
    )


def distinct_turns(chat_turns: DataFrame) -> DataFrame:
    """Chat turns with repeated deliveries removed (rows equal in conv_id and turn are copies)."""
    return chat_turns.select("conv_id", "turn", "role", "text").distinct()


def last_turns(turns: Column, messages: int = HISTORY_MESSAGES) -> Column:
    """The last few of an array of turns in order."""
    return F.slice(turns, F.greatest(F.size(turns) - (messages - 1), F.lit(1)), messages)


def rendered(turns: str) -> Column:
    """An array of turns as 'label: text' lines; '' for none."""

    def line(turn: Column) -> Column:
        label = F.when(turn["role"] == "user", USER_LABEL).otherwise(ASSISTANT_LABEL)
        return F.concat(label, F.lit(": "), turn["text"], F.lit("\n"))

    return F.array_join(F.transform(turns, line), "")


def recent_turns(chat_turns: DataFrame, messages: int = HISTORY_MESSAGES) -> DataFrame:
    """Per conversation its last ``messages`` turns, oldest first, as the array ``ends``."""
    latest_first = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    ranked = distinct_turns(chat_turns).withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= messages)
    return ranked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("ends"))


def recent_history(chat_turns: DataFrame, messages: int = HISTORY_MESSAGES) -> DataFrame:
    """Per conversation the last ``messages`` turns, oldest first, as 'label: text' lines."""
    ends = recent_turns(chat_turns, messages)
    return ends.select("conv_id", rendered("ends").alias("history"), F.size("ends").alias("messages"))


def queued_questions(question_queue: DataFrame) -> DataFrame:
    """Queued questions with the text trimmed of white space (q)."""
    return question_queue.select("question_id", "conv_id", "collection", strip_ws("question").alias("q"), "asked_at")


def question_errors(questions: DataFrame, budget: DataFrame) -> DataFrame:
    """Questions that cannot be sent: blank, no_text (collection without text) or over_budget."""
    q = questions.join(budget.select("collection", "over_budget"), "collection", "left")
    reason = (
        F.when(F.col("q") == "", "blank")
        .when(F.col("over_budget").isNull(), "no_text")
        .when(F.col("over_budget"), "over_budget")
    )
    return q.select("question_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def answerable(questions: DataFrame, budget: DataFrame) -> DataFrame:
    """Questions that can be sent: not blank, about a collection with text within its budget."""
    return questions.where(F.col("q") != "").join(budget.where(~F.col("over_budget")).select("collection"), "collection", "left_semi")


def with_prompts(questions: DataFrame, context: DataFrame) -> DataFrame:
    """Add prompt, system and max_tokens to questions that have q, collection and history (null for none)."""
    prompt = F.concat(
        F.lit(QA_DOCUMENTS_HEADING + "\n"), F.col("context"), F.lit("\n\n"),
        F.lit(QA_HISTORY_HEADING + "\n"), F.coalesce("history", F.lit("")), F.lit("\n"),
        F.lit(QA_QUESTION_HEADING), F.col("q"),
    )
    return questions.join(context.select("collection", "context"), "collection").withColumns(
        {"prompt": prompt, "system": F.lit(QA_SYSTEM_PROMPT), "max_tokens": F.lit(ANSWER_MAX_TOKENS)}
    ).drop("context")


def qa_prompts(questions: DataFrame, context: DataFrame, budget: DataFrame, history: DataFrame) -> DataFrame:
    """Per answerable question: the prompt of documents, recent history and the question."""
    known = answerable(questions, budget).join(history.select("conv_id", "history"), "conv_id", "left")
    return with_prompts(known, context).select("question_id", "conv_id", "collection", "q", "asked_at", "prompt", "max_tokens")


def places_in_line(questions: DataFrame) -> DataFrame:
    """Number each conversation's questions from 1, the earliest asked first, ties by question_id (``place``)."""
    line = Window.partitionBy("conv_id").orderBy("asked_at", "question_id")
    return questions.select("question_id", "conv_id", "collection", "q", F.row_number().over(line).alias("place"))


def answer_turns(turns: Column, question: Column, answer: Column) -> Column:
    """The two turns that an answer adds to a conversation whose highest turn is ``turns``."""
    return F.array(
        F.struct((turns + 1).alias("turn"), F.lit("user").alias("role"), question.alias("text")),
        F.struct((turns + 2).alias("turn"), F.lit("assistant").alias("role"), answer.alias("text")),
    )


def suggested_questions(context: DataFrame) -> DataFrame:
    """The four starter questions for every collection with a question context."""
    options = F.array(*[F.struct(F.lit(i + 1).alias("sugg_ord"), F.lit(q).alias("question")) for i, q in enumerate(SUGGESTED_QUESTIONS)])
    return context.select("collection", F.explode(options).alias("s")).select("collection", "s.sugg_ord", "s.question")


def distinct_calls(model_calls: DataFrame) -> DataFrame:
    """The call log with repeated deliveries removed.

    Rows equal in call_id are whole copies, so a distinct over all columns removes them with a hash
    aggregate (dropping duplicates on call_id alone would keep an arbitrary first value per column,
    which Spark plans as a sort-based aggregate).
    """
    return model_calls.distinct()


def classified_errors(model_calls: DataFrame) -> DataFrame:
    """Every failed call once, with its error class."""
    calls = distinct_calls(model_calls).where(F.col("error_text").isNotNull())
    return calls.select("call_id", "provider", "model", "requested_at", classify_model_error(F.col("provider"), F.col("error_text")).alias("error_class"))


ERROR_CLASSES = ("bad_key", "unknown_model", "quota", "other", "unsupported_provider")


def model_error_rates(model_calls: DataFrame) -> DataFrame:
    """Per (provider, model): calls, failures, failure share and failures per error class."""
    # Only these columns are shuffled, not the replies; call_id keeps different calls apart.
    calls = distinct_calls(model_calls.select("call_id", "provider", "model", "error_text")).select(
        "provider", "model", "error_text",
        F.when(F.col("error_text").isNotNull(), classify_model_error(F.col("provider"), F.col("error_text"))).alias("error_class"),
    )
    agg = calls.groupBy("provider", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error_text").isNotNull()).alias("failures"),
        *[F.count_if(F.col("error_class") == c).alias(c) for c in ERROR_CLASSES],
    )
    return agg.select(
        "provider", "model", "calls", "failures", (F.col("failures") / F.col("calls")).alias("failure_share"), *ERROR_CLASSES
    )


def merge_summary_results(summary_store: DataFrame, model_calls: DataFrame) -> DataFrame:
    """Upsert successful summary calls into the store; stored summaries win, failures change nothing."""
    store = summary_store.groupBy("collection", "name").agg(F.min(F.struct("created_at", "summary", "model")).alias("s"))
    calls = distinct_calls(model_calls).where(
        (F.col("task") == "summary") & F.col("error_text").isNull() & F.col("reply_text").isNotNull()
    )
    cand = calls.groupBy("collection", F.col("target").alias("name")).agg(
        F.min(F.struct("requested_at", "call_id", "reply_text", "model")).alias("c")
    )
    m = store.join(cand, ["collection", "name"], "full_outer")
    from_store = F.col("s").isNotNull()
    return m.select(
        "collection", "name",
        F.when(from_store, F.col("s.summary")).otherwise(F.col("c.reply_text")).alias("summary"),
        F.when(from_store, F.col("s.model")).otherwise(F.col("c.model")).alias("model"),
        F.when(from_store, F.col("s.created_at")).otherwise(F.col("c.requested_at")).alias("created_at"),
        F.when(from_store, F.lit("store")).otherwise(F.lit("call")).alias("source"),
    )
