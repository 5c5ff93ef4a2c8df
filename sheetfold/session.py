"""Session helpers: building a session, locating the shared work folder, and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution (coalescing, skew-join splitting and runtime
# broadcast conversion), UTC session time and Arrow transfer for the few Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Largest number of rows a side may have to be broadcast to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def build_session(app_name: str = "sheetfold", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write intermediate tables there.

    On a cluster this must be a shared file system (HDFS, object store...). Raises when unset.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running jobs")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/sheetfold/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the RDD checkpoint machinery at the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    *,
    small_rows_bound: int,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when its proven row bound is small.

    ``small_rows_bound`` must be an upper bound of ``small``'s row count (for example the row
    count of the table it was derived from). Above the limit the join shuffles on its keys, and
    adaptive execution splits a hot key's partition (skew join) instead of sending it to one task.
    """
    if small_rows_bound <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``sheetfold`` importable by Python workers (once per application).

    Steps that run Python on executors (file decoders, model clients, file writers) call this.
    When the package is installed on the cluster's Python environment it is still harmless.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import io
    import os
    import tempfile
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("sheetfold", os.path.relpath(full, root)))
    fd, path = tempfile.mkstemp(prefix="sheetfold-", suffix=".zip")
    with os.fdopen(fd, "wb") as fh:
        fh.write(buf.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(app)


# Most partitions a small, few-split table is spread over.
MAX_SPREAD_PARTITIONS = 64


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a table that its scan reads in very few splits over a few dozen partitions.

    A table stored as one small file with one row group is read by one task; the per-row work
    after it (cleaning, decoding) would then run on one core. Only scans with fewer splits than
    min(cores, 64) are spread, to at most that many partitions, so large inputs (which always have
    many splits) are returned unchanged and never gain a shuffle.
    """
    target = min_partitions or min(df.sparkSession.sparkContext.defaultParallelism, MAX_SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
