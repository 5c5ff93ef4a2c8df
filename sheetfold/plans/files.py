"""Small Hadoop file-system helpers (work on HDFS, local and other Hadoop file systems)."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from sheetfold.session import local_path


class HadoopFiles:
    """Existence checks, listing, mkdirs and atomic renames through the session's Hadoop config."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = jvm = spark.sparkContext._jvm
        self._gateway, self._conf = spark.sparkContext._gateway, spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def children(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty when it does not exist)."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(p)]

    def rename(self, src: str, dst: str) -> bool:
        """Atomic on HDFS and local file systems; False when the target exists or the move fails."""
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def read_text(self, path: str) -> str:
        """The content of a small UTF-8 file."""
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_new(self, path: str, text: str) -> bool:
        """Create a small file with its whole content at once; False when ``path`` exists already.

        Of several writers at the same time exactly one gets True, on local file systems and on those whose renames
        are atomic (HDFS). Object stores without such renames need one writer at a time.
        """
        folder, name = path.rsplit("/", 1)
        draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
        out = self._fs.create(self._Path(draft), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        try:
            if local := local_path(path):
                os.link(local_path(draft), local)
            else:
                self._move_new(draft, path)
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(self._Path(draft), False)

    def _move_new(self, src: str, dst: str) -> None:
        """Rename a file; FileExistsError when the target exists."""
        source, target = self._Path(src), self._Path(dst)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), self._conf)
        no_options = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(source, target, no_options)
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise FileExistsError(dst) from error
            raise

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created itself (never call it on user-supplied paths)."""
        self._fs.delete(self._Path(path), True)

    def signature(self, path: str) -> tuple:
        """(name, size, modification time) of every file under ``path``: changes when the data does."""
        out = []
        it = self._fs.listFiles(self._Path(path), True)
        while it.hasNext():
            status = it.next()
            out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return tuple(sorted(out))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there; other failures are raised."""
    return spark.read.parquet(path) if HadoopFiles(spark, path).exists(path) else None
