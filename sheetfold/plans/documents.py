"""Jobs over uploaded documents, summaries, chat history and the model-call log.

Tables read from the folder: doc_uploads, summary_store, chat_turns, question_queue, model_calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.functions.labels import file_extension
from sheetfold.operators import documents as D
from sheetfold.operators import inference as I
from sheetfold.plans.files import HadoopFiles
from sheetfold.session import ensure_checkpoint_dir, new_run_dir, spread
from sheetfold.sinks.texts import write_texts as write_text_files
from sheetfold.sources.tables import read_table


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "doc_uploads"))


# Per-session cache of registered documents, keyed by the folder and a snapshot of its uploads.
_CACHE: dict[tuple, DataFrame] = {}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table registered from the folder's uploads, checkpointed once.

    Decoding runs in Python on executors and several reports read the table more than once
    (counts, contexts, statuses), so it is saved to the checkpoint folder instead of being decoded
    again by each branch, and reused by later reports while the upload files are unchanged (the key
    holds their paths, sizes and modification times). The upload count (a metadata-only count)
    bounds the chosen-id table, so it is broadcast when small and file contents are never shuffled
    to pick the uploads to decode.
    """
    base = folder.rstrip("/")
    key = (spark.sparkContext.applicationId, base, HadoopFiles(spark, base).signature(f"{base}/doc_uploads.parquet"))
    if key not in _CACHE:
        uploads = _uploads(spark, folder)
        ensure_checkpoint_dir(spark)
        _CACHE.clear()
        _CACHE[key] = D.register_documents(uploads, uploads_bound=uploads.count()).checkpoint(eager=True)
    return _CACHE[key]


def register_documents(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Register uploads and write the documents table; returns the written table."""
    out = output_dir or new_run_dir(spark, "register_documents")
    documents(spark, folder).write.parquet(f"{out}/documents")
    D.zero_byte_uploads(_uploads(spark, folder)).write.parquet(f"{out}/zero_byte_uploads")
    return spark.read.parquet(f"{out}/documents")


def document_type(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every upload as pdf, docx or txt by its file name."""
    return D.document_types(_uploads(spark, folder))


def new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that must be decoded: the earliest non-empty upload of each name per collection."""
    return D.new_documents(_uploads(spark, folder))


def _by_extension(spark: SparkSession, folder: str, exts: tuple[str, ...]) -> DataFrame:
    return documents(spark, folder).where(file_extension(F.col("name")).isin(*exts))


def extract_txt(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text of every registered plain-text upload, white space kept."""
    return _by_extension(spark, folder, ("txt",)).select("collection", "name", "text", "n_chars")


def extract_docx(spark: SparkSession, folder: str) -> DataFrame:
    """Body paragraphs of every registered Word upload, or a failure flag."""
    return _by_extension(spark, folder, ("docx", "doc")).select("collection", "name", "text", F.col("error").isNotNull().alias("failed"))


def extract_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every registered PDF from the first backend that yields text, or the error."""
    return _by_extension(spark, folder, ("pdf",)).select("collection", "name", "text", "n_chars", "error")


def documents_with_text(spark: SparkSession, folder: str) -> DataFrame:
    """Registered documents that have text (usable as question context)."""
    return D.documents_with_text(documents(spark, folder))


def document_status(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document (error, no text, summarised, pending) and count documents per collection."""
    return D.document_status(documents(spark, folder), read_table(spark, folder, "summary_store"))


def preview_text(spark: SparkSession, folder: str) -> DataFrame:
    """First 10,000 characters of every document, its length and whether it was cut."""
    return D.preview_text(documents(spark, folder))


def write_texts(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write every document's text as ``{name}_texto.txt`` grouped by collection; one row per file."""
    out = output_dir or new_run_dir(spark, "write_texts")
    return write_text_files(documents(spark, folder), out)


def pending_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with text that have no stored summary yet."""
    return D.pending_summaries(documents(spark, folder), read_table(spark, folder, "summary_store"))


def summary_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """The summary request of every pending document: excerpt, prompt and token limit."""
    docs = documents(spark, folder)
    pending = D.pending_summaries(docs, read_table(spark, folder, "summary_store"))
    return I.summary_prompts(pending, docs).select("collection", "name", "excerpt", "prompt", "max_tokens")


def document_context(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, the question context built from its documents in load order."""
    return D.document_context(documents(spark, folder))


def collection_context_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, the context size and whether it exceeds the 200,000-character budget."""
    return D.context_budget(D.document_context(documents(spark, folder)))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """The last six messages of every conversation as labelled lines."""
    return I.recent_history(read_table(spark, folder, "chat_turns"))


def _question_inputs(spark: SparkSession, folder: str):
    context = D.document_context(documents(spark, folder))
    budget = D.context_budget(context)
    questions = I.queued_questions(read_table(spark, folder, "question_queue"))
    history = I.recent_history(read_table(spark, folder, "chat_turns"))
    return questions, context, budget, history


def qa_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """The model request of every answerable queued question."""
    questions, context, budget, history = _question_inputs(spark, folder)
    return I.qa_prompts(questions, context, budget, history).select("question_id", "prompt", "max_tokens")


def question_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Queued questions that cannot be sent (blank, no text, over budget) with the reason."""
    questions, _, budget, _ = _question_inputs(spark, folder)
    return I.question_errors(questions, budget)


def suggested_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The four starter questions for every collection with text."""
    return I.suggested_questions(D.document_context(documents(spark, folder)))


def collection_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: uploads, registered documents by status, queued and answerable questions."""
    uploads = _uploads(spark, folder)
    docs = documents(spark, folder)
    status = D.document_status(docs, read_table(spark, folder, "summary_store"))
    questions, context, budget, history = _question_inputs(spark, folder)
    answerable = I.qa_prompts(questions, context, budget, history).select("collection")
    return D.collection_overview(uploads, docs, status, read_table(spark, folder, "question_queue"), answerable)


def classify_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """The error class of every failed model call."""
    return I.classified_errors(read_table(spark, folder, "model_calls")).select("call_id", "provider", "error_class")


def model_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rates and error classes per provider and model."""
    return I.model_error_rates(read_table(spark, folder, "model_calls"))


def merge_summary_results(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Upsert successful summary calls into the summary store and write the merged store."""
    merged = I.merge_summary_results(read_table(spark, folder, "summary_store"), read_table(spark, folder, "model_calls"))
    out = output_dir or new_run_dir(spark, "merge_summary_results")
    merged.write.parquet(f"{out}/summary_store")
    return spark.read.parquet(f"{out}/summary_store")
