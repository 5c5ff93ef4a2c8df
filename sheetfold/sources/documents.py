"""Text extraction of uploaded documents as a Spark job (decoders run on executors)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from sheetfold.sources.decoders import DEFAULT_PDF_BACKENDS, PdfBackend, extract_text
from sheetfold.session import ship_package

EXTRACTED_SCHEMA = "upload_id long, text string, error string"


# Files decoded before their texts are handed on. A text can be many times as large as its compressed file.
FILES_AT_ONCE = 16


def text_decoder(backends: tuple[tuple[str, PdfBackend], ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from batches of upload_id, name and content to batches of upload_id, text and error."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, FILES_AT_ONCE):
                ids, names, contents = batch.slice(start, FILES_AT_ONCE).columns
                out = [extract_text(name, content, backends) for name, content in zip(names.to_pylist(), contents.to_pylist(), strict=True)]
                texts, errors = (pa.array(column, pa.string()) for column in zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([ids, texts, errors], names=["upload_id", "text", "error"])

    return decode


def extract_texts(
    uploads: DataFrame, pdf_backends: Sequence[tuple[str, PdfBackend]] = DEFAULT_PDF_BACKENDS
) -> DataFrame:
    """(upload_id, text, error) for every row of ``uploads`` (upload_id, name, content).

    Files are decoded where they are read, a few at a time; only the text comes back.
    """
    ship_package(uploads.sparkSession)
    return uploads.select("upload_id", "name", "content").mapInArrow(text_decoder(tuple(pdf_backends)), EXTRACTED_SCHEMA)
