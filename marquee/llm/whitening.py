"""Whitening of embeddings by shifted CholeskyQR.

Components come from a QR decomposition of the centred vectors rather than
from their covariance, whose rounding errors would drown small components.
Each pass over the vectors sums one small Gram matrix, whose Cholesky factor
makes the rows' columns orthogonal; two more passes polish them.  The product
of the factors is R, and the singular vectors of R are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.names import col
from marquee.session import table_path

#: Rows worked on at once in a task.
BLOCK_ROWS = 4096
PASSES = 3
#: Entries this large count as not finite.
LIMIT = 1e9
NAMES = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def _finite(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``(id, v)`` whose vector has entries, all finite."""
    v = F.col("v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    rows = vectors.select(col(key).alias("id"), col(vector).cast("array<double>").alias("v"))
    return rows.where(v.isNotNull() & (F.size(v) > 0) & fine)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, ``floor(64 * c) + 1000000`` for each entry c."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            entries = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            yield part.column("id"), np.floor(64 * entries).astype(np.int64) + 1_000_000


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of rows of a small matrix that ``measure`` makes of each.

    Every task adds up its own blocks; Spark adds up the tasks' matrices, entry
    by entry, so only one matrix reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            found = measure(x)
            total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "value": total.ravel()})

    cells = rows.mapInArrow(add, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells.i.max() + 1, cells.j.max() + 1), np.int64 if kind == "long" else float)
    out[cells.i, cells.j] = cells.value
    return out


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean; the difference is taken in whole numbers, so it is rounded only once."""
    return (n * x - sums) / n


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of ``(n * x - sums) ** 2`` per row, exactly; null where it needs more than 64 bits."""
    apart = n * x - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] < 2**62:
        return pa.array((apart * apart).sum(axis=1))
    exact = [sum(int(a) ** 2 for a in row) for row in apart]
    return pa.array([e if e < 2**63 else None for e in exact], pa.int64())


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor; a small shift keeps it defined where columns depend on each other."""
    shift = 100 * len(gram) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 32) -> DataFrame:
    """Each vector on the principal components, scaled to variance one: a row per vector and component.

    An entry c counts as the whole number ``floor(64 * c) + 1000000``.  All
    vectors fit the components, but for null and empty ones and those with null,
    non-finite or enormous entries, which are left out of the result; so are vectors of
    another length than most have.  Columns: ``key``; ``component``, numbered
    from 1 by falling variance, ``most`` at most and none without variance;
    ``n``, the number of vectors; ``deviation``, the sum over entries of
    ``(n * x - S) ** 2``, S being the sum of the entry over all vectors;
    ``whitened``; ``explained``, the component's share of the variance; and
    ``identity_error``, by how much the covariance of ``whitened`` misses the
    identity at most.  Repeated rows count and appear each.
    """
    spark = vectors.sparkSession
    rows = _finite(vectors, key, vector)
    kinds = (dict(rows.dtypes)["id"], "int", "long", "long", "double", "double", "double")
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(NAMES, kinds, strict=True))
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    n, size = lengths["count"], lengths["size"]
    rows = rows.where(F.size("v") == size)
    sums = _summed(rows, lambda x: x.sum(axis=0, keepdims=True), "long")[0]

    r = np.eye(size)
    for step in range(PASSES):

        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, _centred(x, n, sums).T)  # the centred rows times the inverse of R
            return q @ q.T

        g = _summed(rows, gram, "double")
        if step == 0:
            spread = np.trace(g)
            if spread == 0:  # all vectors are alike
                return spark.createDataFrame([], schema).withColumnRenamed("id", key)
        r = _factor(g, shifted=step == 0) @ r
    _, scale, turned = np.linalg.svd(r)
    # Directions in which the vectors do not differ come out as rounding errors.
    strong = int((scale > 1e-10 * scale[0]).sum())
    axes = (turned[: min(most, strong)] * (np.sqrt(n) / scale[: min(most, strong), None])).T
    explained = scale**2 / spread

    def covariance(x: np.ndarray) -> np.ndarray:
        white = _centred(x, n, sums) @ axes
        return white.T @ white / n

    error = float(np.abs(_summed(rows, covariance, "double") - np.eye(axes.shape[1])).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _blocks(batches):
            white = _centred(x, n, sums) @ axes
            size, k = white.shape
            row = np.repeat(np.arange(size), k)
            columns = [
                ids.take(pa.array(row)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                _deviation(x, n, sums).take(pa.array(row)),
                pa.array(white.ravel()),
                pa.array(np.tile(explained[:k], size)),
                pa.array(np.full(size * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=NAMES)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", key)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components, whitened."""
    return whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
