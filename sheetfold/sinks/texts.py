"""Export each document's full text as one UTF-8 file per document, grouped by collection."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from sheetfold.session import ship_package

TEXT_FILE_SUFFIX = "_texto.txt"


def _safe(part: str) -> str:
    """A file name for any text, different for different texts: separators and the like percent-encoded."""
    if part in (".", ".."):
        return part.replace(".", "%2E")
    return re.sub(r"[%/\\\x00-\x1f]", lambda found: f"%{ord(found[0]):02X}", part) or "%"


def write_texts(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write ``{output_dir}/{collection}/{name}_texto.txt`` for every document (text exactly, no BOM).

    Files are written by the executors holding the rows, through pyarrow's file systems (local
    paths, hdfs://, s3://...). Each file is written under a hidden name and moved into place, so a
    retried task never leaves a partial file. Returns collection, name, file_name, bytes_written.
    """
    from sheetfold.sinks.partitioned import open_output

    ship_package(documents.sparkSession)
    root = output_dir.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = str(ctx.taskAttemptId()) if ctx else "0"
        fs, base = open_output(root)
        for batch in batches:
            sizes = []
            for collection, name, text in zip(batch["collection"], batch["name"], batch["text"]):
                folder = f"{base}/{_safe(collection)}"
                fs.create_dir(folder, recursive=True)
                data = (text or "").encode("utf-8")
                final = f"{folder}/{_safe(name)}{TEXT_FILE_SUFFIX}"
                tmp = f"{folder}/.{_safe(name)}{TEXT_FILE_SUFFIX}.{attempt}.tmp"
                with fs.open_output_stream(tmp) as out:
                    out.write(data)
                fs.move(tmp, final)
                sizes.append(len(data))
            yield pd.DataFrame({
                "collection": batch["collection"], "name": batch["name"],
                "file_name": [n + TEXT_FILE_SUFFIX for n in batch["name"]], "bytes_written": pd.Series(sizes, dtype="int64"),
            })

    written = documents.select("collection", "name", "text").mapInPandas(
        write, "collection string, name string, file_name string, bytes_written long"
    )
    # Run once and keep the report as a table: the files are a side effect that must not repeat on reuse.
    report = f"{root}/_report"
    written.write.parquet(report)
    return documents.sparkSession.read.parquet(report)
