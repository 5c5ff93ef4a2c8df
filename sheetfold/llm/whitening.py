"""Whitening of embeddings by their leading principal components, found by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a matrix X with one row each, which stays where Spark keeps it. Each step multiplies X by a
direction and its transpose by the result, in one pass. Every row's part of the left-hand vectors follows from the row
itself and a small matrix, so nothing as long as the table is ever held or sent. New vectors are made orthogonal to all
earlier ones. The singular values of the small bidiagonal matrix that remains give deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.session import new_run_dir, ship_package
from sheetfold.sources.tables import read_table

SCALE = 256
# Rows of a stored block of distinct vectors; a block is one value of a table.
BLOCK_ROWS = 1024
_LARGEST = float(2**63)


class Components(NamedTuple):
    """What whitening needs: count and sums of the distinct vectors, directions by falling variance, and quality."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def scaled_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``x``, the entries as whole 256ths rounded down.

    Rows whose vector is null or has null, infinite or undefined entries are left out.
    """
    entries = F.col(vector).cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & sound).select(key, F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    full = np.zeros((len(lists), width), np.int64)
    full[np.arange(width) < sizes[:, None]] = values
    return full


def _pass(stored: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``work``, a function of a block's rows that gives an array of one shape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + work(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()])], names=["part"])

    return sum(np.frombuffer(row["part"]) for row in stored.select("block").mapInArrow(run, "part binary").toLocalIterator())


def fit_components(scaled: DataFrame, most: int = 4, seed: int = 7) -> Components | None:
    """The ``most`` leading components of the distinct vectors ``x``; fewer when there are no more, None without rows.

    The distinct vectors are written once, in blocks, to the shared work folder. Each of the passes over them returns
    one short array per task to the driver.
    """
    spark = scaled.sparkSession
    ship_package(spark)
    width = scaled.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    # Vectors that differ only by zeros at their ends are the same.
    distinct = scaled.select(F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("x")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column(0).slice(start, BLOCK_ROWS), width)
                sums = pa.array([rows.sum(axis=0).tolist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()]), pa.array([len(rows)]), sums], names=["block", "n", "sums"])

    path = new_run_dir(spark, "whitening")
    distinct.mapInArrow(pack, "block binary, n long, sums array<long>").write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.select("n", F.posexplode("sums").alias("at", "part")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("part").alias("sum"))
    totals = totals.orderBy("at").collect()
    n, sums = totals[0]["n"], np.array([row["sum"] for row in totals], np.int64)
    mean = sums / n

    def product(left: np.ndarray, newest: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        def work(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ newest
            return np.concatenate([centred.T @ u, (centred @ left).T @ u, [u @ u]])

        return work

    trace = _pass(stored, width, lambda rows: np.array([((rows - mean) ** 2).sum()]))[0]
    if not trace:
        return Components(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    values, directions = bidiagonalise(lambda left, newest: _pass(stored, width, product(left, newest)), width, trace, most, seed)
    variances = values**2 / n
    white = directions / np.sqrt(variances)
    spread = _pass(stored, width, lambda rows: _gram((rows - mean) @ white)).reshape(len(values), -1) / n
    return Components(n, sums, directions, variances, values**2 / trace, float(np.abs(spread - np.eye(len(values))).max()))


def _gram(rows: np.ndarray) -> np.ndarray:
    return (rows.T @ rows).ravel()


def bidiagonalise(
    multiply: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int, trace: float, most: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest singular values of X and their right-hand vectors, as columns.

    ``multiply(left, w)`` gives Xᵀu, the products of u with the columns of X·left, and u·u, for u = Xw. ``trace`` is the
    sum of X's squared entries. A direction that ends early is followed by a fresh one, so equal values are all found.
    """
    draw, tiny = np.random.default_rng(seed), 1e-14 * np.sqrt(trace)
    right, left, back = (np.zeros((width, 0)) for _ in range(3))  # v_j; w_j, for which u_j = Xw_j; and Xᵀu_j
    small = np.zeros((width, width))
    start = _unit(draw.standard_normal(width), right)
    beta, restarted = 0.0, False
    for step in range(width):
        right = np.column_stack([right, start])
        newest = start - beta * left[:, -1] if beta else start
        while True:
            found = multiply(left, newest)
            overlap, square = found[width:-1], found[-1]
            newest, along = newest - left @ overlap, found[:width] - back @ overlap
            # What is left of u after a great loss would not be orthogonal to all earlier ones.
            if square <= tiny**2 or overlap @ overlap <= square / 100:
                break
        alpha = np.sqrt(max(square - overlap @ overlap, 0))
        beta = 0.0
        if alpha > tiny:
            left, back = np.column_stack([left, newest / alpha]), np.column_stack([back, along / alpha])
            small[step, step] = alpha
            start = along / alpha - alpha * start
            start = start - right @ (right.T @ start)
            start = start - right @ (right.T @ start)
            beta = float(np.linalg.norm(start))
        else:
            left, back = (np.column_stack([m, np.zeros(width)]) for m in (left, back))
        if step + 1 == width:
            break
        if beta <= tiny:
            beta, restarted = 0.0, True
            start = _unit(draw.standard_normal(width), right)
        else:
            start = start / beta
            small[step, step + 1] = beta
        shape, values, _ = np.linalg.svd(small[: step + 1, : step + 1])
        if not restarted and step + 1 >= most and beta * np.abs(shape[-1, :most]).max() <= 1e-13 * values[0]:
            break
    size = right.shape[1]
    _, values, turned = np.linalg.svd(small[:size, :size])
    count = min(most, int((values > 1e-7 * values[0]).sum()))
    directions = right @ turned[:count].T
    return values[:count], directions / np.linalg.norm(directions, axis=0)


def _unit(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` made orthogonal to the columns of ``others``, with length 1."""
    for _ in range(2):
        vector = vector - others @ (others.T @ vector)
    return vector / np.linalg.norm(vector)


def whiten(vectors: DataFrame, components: Components | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every sound vector along every component, scaled to a variance of 1.

    Columns: ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared; exact, and null where it exceeds a 64-bit number), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the whitened distinct vectors
    are from being uncorrelated with variance 1). Repeated or null keys give a result for each row.
    """
    scaled = scaled_vectors(vectors, key, vector)
    ship_package(vectors.sparkSession)
    found = components or Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean, white = found.sums / max(found.n, 1), found.directions / np.sqrt(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), len(mean))
            near = found.n * (rows - mean)
            exact = ((found.n * rows - found.sums) ** 2).sum(axis=1)
            large = (near**2).sum(axis=1) >= _LARGEST
            out = [pa.array(exact, mask=large), pa.array(list((rows - mean) @ white), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *out], names=[key, "deviation", "along"])

    name = vectors.schema[key].dataType.simpleString()
    rows = scaled.mapInArrow(project, f"`{key}` {name}, deviation long, along array<double>")
    rows = rows.select(key, "deviation", F.posexplode("along").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in found.explained]).cast("array<double>")
    return rows.select(
        key, (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their four leading components, whitened."""
    vectors = read_table(spark, folder, "embeddings")
    return whiten(vectors, fit_components(scaled_vectors(vectors)))
