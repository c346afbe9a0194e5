"""Whiten vectors: project them on their covariance's strongest directions, each scaled to variance one.

The centred rows form a distributed block matrix. Its transpose multiplied with it gives the
scatter matrix, which has one row for each dimension and is small enough to take apart on the driver; the
block matrix multiplied with the whitening matrix gives the projected rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1024
#: Directions with a smaller share of the variance are rounding errors and are left out.
LEAST_SHARE = 1e-12


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there, whole and finite, and as long as most vectors are."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    whole = vectors.where(F.col(column).isNotNull() & ~F.exists(column, bad))
    most = whole.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return whole.where(F.size(column) == (most.d if most else 0))


def column_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """The number of rows and each dimension's sum, exact for whole numbers."""
    cells = vectors.select(F.posexplode(column).alias("k", "x"))
    sums = sorted(cells.groupBy("k").agg(F.sum("x").alias("s"), F.count(F.lit(1)).alias("n")).collect())
    return (sums[0].n if sums else 0), [r.s for r in sums]


def numbered(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` as structs, ``row``, with ``index`` from 0, without gaps, in the order of a table written to ``folder``."""
    spark = rows.sparkSession
    rows.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")).write.parquet(folder)
    written = spark.read.parquet(folder)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition of the table.
    starts = written.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return written.join(F.broadcast(starts), "part").select("row", (F.col("start") + F.col("at")).alias("index"))


def gram(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, on the driver: a row and a column for each dimension.

    The inner dimension is split, so that no task sees more than its share of the rows.
    """
    splits = max(1, matrix.numRowBlocks // 8)
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, min(splits, 4096))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, column: str, sums: tuple[int, list], folder: str, components: int = 8) -> DataFrame:
    """``vectors`` with ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` comes from ``usable`` and ``sums`` from ``column_sums``. ``whitened`` has up to ``components`` numbers,
    the strongest direction first; ``explained`` says which share of the variance each one carries, and
    ``identity_error`` how far the covariance of all whitened rows is from the identity at most.
    Directions without variance are left out; a table of equal rows has none at all. Repeated rows count as
    often as they stand there. Columns with the names of new ones are replaced. Tables go below ``folder``.
    """
    spark, (n, totals) = vectors.sparkSession, sums
    vectors = vectors.drop("whitened", "explained", "identity_error")
    nothing = vectors.select("*", *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")), F.lit(0.0).alias("identity_error"))
    if not n:
        return nothing
    rows = numbered(vectors, f"{folder}/rows")
    means = F.lit([float(s / n) for s in totals])
    centred = rows.select("index", array_to_vector(F.zip_with(F.col("row").getField(column).cast("array<double>"), means, lambda x, m: x - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(totals)).toBlockMatrix(ROWS_PER_BLOCK, len(totals))

    variances, directions = np.linalg.eigh(gram(matrix) / n)
    total = variances.sum()
    strongest = [k for k in np.argsort(-variances)[:components] if variances[k] > LEAST_SHARE * total]
    if total <= 0 or not strongest:
        return nothing
    weights = directions[:, strongest] / np.sqrt(variances[strongest])
    local = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(weights)], "index long, vector array<double>")
    local = MLUtils.convertVectorColumnsFromML(local.select("index", array_to_vector("vector").alias("vector")), "vector")
    projected = matrix.multiply(IndexedRowMatrix(local, *weights.shape).toBlockMatrix(len(totals), len(strongest)))
    error = float(np.abs(gram(projected) / n - np.eye(len(strongest))).max())

    result = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model).toDF("index", "projected")
    explained = F.lit([float(v) for v in variances[strongest] / total])
    return rows.join(result, "index").select("row.*", vector_to_array("projected").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error"))
