"""Document registration and the document tables derived from it.

Uploads (collection, upload_ord, name, content...) become a documents table with one row per
(collection, name): the earliest non-empty upload of that name. Only those uploads are decoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.functions.labels import document_type
from sheetfold.functions.text import code_points
from sheetfold.session import DEFAULT_MAX_BROADCAST_ROWS, join_small
from sheetfold.sources.decoders import DEFAULT_PDF_BACKENDS, PdfBackend
from sheetfold.sources.documents import extract_texts

DOCUMENT_COLUMNS = ("collection", "name", "load_ord", "doc_type", "size_bytes", "n_chars", "text", "error", "status")
DOCUMENT_SCHEMA = (
    "collection string, name string, load_ord long, doc_type string, size_bytes long, n_chars long, "
    "text string, error string, status string"
)

# Characters of a document shown in a preview, sent for a summary and put in a question context.
PREVIEW_CHARS = 10_000
SUMMARY_EXCERPT_CHARS = 8_000
CONTEXT_EXCERPT_CHARS = 4_000
# Default character budget of one collection's question context.
CONTEXT_BUDGET = 200_000

# Banner that opens each document's block in a question context.
CONTEXT_BANNER_OPEN = "=== DOCUMENTO: "
CONTEXT_BANNER_CLOSE = " ==="
CONTEXT_SEPARATOR = "\n\n"


def document_types(uploads: DataFrame) -> DataFrame:
    """Per upload: pdf, docx or txt from its file name."""
    return uploads.select("upload_id", document_type(F.col("name")).alias("doc_type"))


def zero_byte_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads with no content: reported, never registered."""
    return uploads.where(F.octet_length("content") == 0).select("upload_id", "collection", "name", "upload_ord")


def new_documents(uploads: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Per (collection, name), the earliest non-empty upload: upload_id, collection, name, upload_ord.

    With ``registered`` (an existing documents table), names already registered are skipped too.
    Only metadata columns are aggregated, never the content.
    """
    meta = uploads.where(F.octet_length("content") > 0).select("upload_id", "collection", "name", "upload_ord")
    first = meta.groupBy("collection", "name").agg(F.min(F.struct("upload_ord", "upload_id")).alias("first"))
    out = first.select("first.upload_id", "collection", "name", "first.upload_ord")
    if registered is not None:
        out = out.join(registered.select("collection", "name"), ["collection", "name"], "left_anti")
    return out


def register_documents(
    uploads: DataFrame,
    registered: DataFrame | None = None,
    pdf_backends: Sequence[tuple[str, PdfBackend]] = DEFAULT_PDF_BACKENDS,
    *,
    uploads_bound: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Decode every new upload and return document rows (DOCUMENT_COLUMNS).

    A failed extraction gives text '', n_chars 0, an error and status 'error'; otherwise status is
    'ok' with text and 'no text' without.
    """
    return documents_from(uploads, new_documents(uploads, registered), pdf_backends,
                          uploads_bound=uploads_bound, max_broadcast_rows=max_broadcast_rows)


def documents_from(
    uploads: DataFrame,
    new: DataFrame,
    pdf_backends: Sequence[tuple[str, PdfBackend]] = DEFAULT_PDF_BACKENDS,
    *,
    uploads_bound: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Decode the chosen uploads (``new``: upload_id, collection, upload_ord) into document rows."""
    picked = join_small(
        uploads.select("upload_id", "name", "content", "size_bytes"), new.select("upload_id", "collection", "upload_ord"),
        "upload_id", "inner",
        small_rows_bound=uploads_bound if uploads_bound is not None else max_broadcast_rows + 1,
        max_broadcast_rows=max_broadcast_rows,
    )
    texts = extract_texts(picked.select("upload_id", "name", "content"), pdf_backends)
    docs = picked.drop("content").join(texts, "upload_id")
    text = F.when(F.col("error").isNull(), F.col("text")).otherwise(F.lit(""))
    return docs.select(
        "collection", "name", F.col("upload_ord").alias("load_ord"), document_type(F.col("name")).alias("doc_type"),
        "size_bytes", code_points(text).alias("n_chars"), text.alias("text"), "error",
        F.when(F.col("error").isNotNull(), "error").when(code_points(text) > 0, "ok").otherwise("no text").alias("status"),
    )


def documents_with_text(documents: DataFrame) -> DataFrame:
    """Registered documents with extracted text: the only ones usable as question context."""
    return documents.where(F.col("status") == "ok").select("collection", "name", "load_ord")


def distinct_summaries(summary_store: DataFrame) -> DataFrame:
    """The (collection, name) pairs that have a stored summary, each once."""
    return summary_store.select("collection", "name").distinct()


def document_status(documents: DataFrame, summary_store: DataFrame) -> DataFrame:
    """Label per document (error, no text, summarised, pending) and documents per collection."""
    summarised = distinct_summaries(summary_store).withColumn("has_summary", F.lit(True))
    d = documents.join(summarised, ["collection", "name"], "left")
    label = (
        F.when(F.col("status") == "error", "error")
        .when(F.col("n_chars") == 0, "no text")
        .when(F.col("has_summary"), "summarised")
        .otherwise("pending")
    )
    per_collection = documents.groupBy("collection").agg(F.count(F.lit(1)).alias("docs_in_collection"))
    return d.join(per_collection, "collection").select(
        "collection", "name", label.alias("label"), F.substring("error", 1, 120).alias("error_short"), "docs_in_collection"
    )


def preview_text(documents: DataFrame, chars: int = PREVIEW_CHARS) -> DataFrame:
    """Per document: the first ``chars`` code points, the full length and whether the preview was cut."""
    return documents.select(
        "collection", "name", F.substring("text", 1, chars).alias("preview"), "n_chars", (F.col("n_chars") > chars).alias("truncated")
    )


def pending_summaries(documents: DataFrame, summary_store: DataFrame) -> DataFrame:
    """Documents with text and no stored summary."""
    return (
        documents.where(F.col("n_chars") > 0)
        .join(distinct_summaries(summary_store), ["collection", "name"], "left_anti")
        .select("collection", "name", "load_ord")
    )


def _block(name: F.Column, text: F.Column, chars: int) -> F.Column:
    return F.concat(F.lit(CONTEXT_BANNER_OPEN), name, F.lit(CONTEXT_BANNER_CLOSE + "\n"), F.substring(text, 1, chars))


def document_context(documents: DataFrame, chars: int = CONTEXT_EXCERPT_CHARS) -> DataFrame:
    """Per collection with text: the question context (document blocks in load order), n_docs, context_chars.

    context_chars is computed from block lengths, so size reports never assemble the text.
    """
    docs = documents.where(F.col("status") == "ok").select(
        "collection", "load_ord", "name", "text",
        (F.lit(len(CONTEXT_BANNER_OPEN) + len(CONTEXT_BANNER_CLOSE) + 1) + code_points("name")
         + F.least(F.col("n_chars"), F.lit(chars))).alias("block_chars"),
    )
    sizes = docs.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_docs"),
        (F.sum("block_chars") + F.lit(len(CONTEXT_SEPARATOR)) * (F.count(F.lit(1)) - 1)).cast("long").alias("context_chars"),
    )
    blocks = docs.select("collection", "load_ord", "name", _block(F.col("name"), F.col("text"), chars).alias("block"))
    assembled = blocks.groupBy("collection").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("load_ord", "name", "block"))), lambda x: x["block"]), CONTEXT_SEPARATOR).alias("context")
    )
    return sizes.join(assembled, "collection", "left").select("collection", "context", "n_docs", "context_chars")


def context_budget(context: DataFrame, budget: int = CONTEXT_BUDGET) -> DataFrame:
    """Per collection context: its size and whether it exceeds the character budget."""
    return context.select("collection", "n_docs", "context_chars", (F.col("context_chars") > budget).alias("over_budget"))


def collection_overview(
    uploads: DataFrame, documents: DataFrame, status: DataFrame, questions: DataFrame, answerable: DataFrame
) -> DataFrame:
    """Per collection of the uploads: uploads, registered, label counts, queued and answerable questions."""
    up = uploads.groupBy("collection").agg(F.count(F.lit(1)).alias("uploads"))
    reg = documents.groupBy("collection").agg(F.count(F.lit(1)).alias("registered"))
    labels = status.groupBy("collection").agg(
        *[F.count_if(F.col("label") == lab).alias(alias) for lab, alias in
          (("error", "errors"), ("no text", "no_text"), ("summarised", "summarised"), ("pending", "pending"))]
    )
    q = questions.groupBy("collection").agg(F.count(F.lit(1)).alias("questions"))
    a = answerable.groupBy("collection").agg(F.count(F.lit(1)).alias("answerable"))
    out = up.join(reg, "collection", "left").join(labels, "collection", "left").join(q, "collection", "left").join(a, "collection", "left")
    counts = ["registered", "errors", "no_text", "summarised", "pending", "questions", "answerable"]
    return out.select("collection", F.col("uploads").cast("long"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def first_by_order(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per key by ``order`` (a row_number window; planned as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
