"""Whitening of embeddings with distributed block matrices.

1. Entries are put on a grid of whole numbers, so that sums are exact and equal vectors are
   recognised.  Means and covariances are those of the distinct vectors.
2. The centred vectors become the rows of an MLlib BlockMatrix.  Its transpose times itself
   is the scatter matrix, which has the size of one vector squared and is solved locally.
3. The rows of all vectors times the whitening matrix, again as block matrices, are the
   whitened vectors.

Rows of a matrix are numbered by the stored file part that holds them.  Numbers without a
vector are rows of zeros, which change no product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import stored

GRID = 64
GRID_START = 1_000_000
# Entries beyond this size count as this.
LARGEST_ENTRY = float(1 << 31)
COMPONENTS = 16
BLOCK_ENTRIES = 1 << 17
BLOCKS_PER_TASK = 32
# Components of a smaller share of the variance are rounding errors.
SMALLEST_SHARE = 1e-12

COLUMNS = ("id", "component", "n", "deviation", "whitened", "explained", "identity_error")
SCHEMA = ("id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


class Whitening(NamedTuple):
    """Sums of ``n`` distinct vectors; whitening matrix, shares of the variance by component, error."""

    n: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) with whole numbers for the entries of each complete vector."""
    complete = F.forall(vector_col, lambda entry: entry.isNotNull() & ~F.isnan(entry)
                        & (F.abs(entry) < F.lit(float("inf"))))
    return vectors.where(complete).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda entry: F.floor(
            F.greatest(F.least(entry.cast("double"), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY)) * GRID)
            + F.lit(GRID_START).cast("long")).alias("x"))


def _numbered(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """``rows`` stored with a ``number`` each, and the number after the last."""
    place = F.monotonically_increasing_id()
    placed = stored(rows.select("*", F.shiftright(place, 33).alias("part"),
                                place.bitwiseAND((1 << 33) - 1).alias("place")), label)
    most = placed.agg(F.max("part").alias("part"), F.max("place").alias("place")).first()
    if most["part"] is None:
        return placed.withColumn("number", F.lit(0).cast("long")), 0
    step = most["place"] + 1
    return placed.withColumn("number", F.col("part") * F.lit(step) + F.col("place")), (most["part"] + 1) * step


def _whole_numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(value).cast("long") for value in values])


def _centred_matrix(rows: DataFrame, end: int, n: int, sums: list[int]) -> BlockMatrix:
    """The rows of ``x`` less the means, as blocks that are as wide as a vector."""
    centred = F.zip_with("x", _whole_numbers(sums), lambda x, total: x.cast("double") - total / F.lit(float(n)))
    table = rows.select("number", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(table, "vector"), end, len(sums))
    return matrix.toBlockMatrix(max(BLOCK_ENTRIES // len(sums), 1), len(sums))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a matrix times itself, of the size of one row squared.

    PySpark's own ``multiply`` brings all blocks behind one block of the result into one
    task; Spark's takes the number of tasks to deal them to.
    """
    tasks = matrix.numRowBlocks // BLOCKS_PER_TASK + 1
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _times(spark: SparkSession, matrix: BlockMatrix, small: np.ndarray) -> BlockMatrix:
    block = Matrices.dense(*small.shape, small.ravel(order="F").tolist())
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *small.shape))


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Whitening of the distinct vectors ``x`` in ``rows``; none if they do not vary."""
    distinct, end = _numbered(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = [row["total"] for row in distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not sums:
        return None
    matrix = _centred_matrix(distinct, end, n, sums)
    covariance = _scatter(matrix) / n
    values, vectors = np.linalg.eigh(covariance)
    largest = np.argsort(-values)[:components]
    largest = largest[values[largest] > SMALLEST_SHARE * np.trace(covariance)]
    if not len(largest):
        return None
    whitening = vectors[:, largest] / np.sqrt(values[largest])
    whitened = _scatter(_times(rows.sparkSession, matrix, whitening)) / n
    return Whitening(n, sums, whitening, (values[largest] / np.trace(covariance)).tolist(),
                     float(np.abs(whitened - np.eye(len(largest))).max()))


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) by vector and component.

    Components are numbered from 1 by falling variance.  ``explained`` is a component's share of
    the variance, and ``deviation`` a vector's exact squared distance from the mean, times n
    squared (null beyond 64 bits).  Vectors that are null or hold null or infinite entries are
    left out, as are those of another length than most.  Repeated ids and null ids stay.
    There are no rows where vectors do not vary, and no components without variance.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors, id_col, vector_col)
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None or not usual["length"]:
        return spark.createDataFrame([], SCHEMA)
    rows, end = _numbered(rows.where(F.size("x") == usual["length"]), "vectors")
    fit = fit_whitening(rows, components)
    if fit is None:
        return spark.createDataFrame([], SCHEMA)

    product = _times(spark, _centred_matrix(rows, end, fit.n, fit.sums), fit.matrix).toIndexedRowMatrix()
    projected = spark.createDataFrame(product.rows.map(lambda row: (row.index, row.vector.toArray().tolist())),
                                      "number long, whitened array<double>")
    apart = F.zip_with("x", _whole_numbers(fit.sums),
                       lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(fit.n).cast("long")), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"),
                            lambda total, one: F.try_add(total, F.try_multiply(one, one)))
    return (rows.select("id", "number", deviation.alias("deviation")).join(projected, "number")
            .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1).withColumn("n", F.lit(fit.n).cast("long"))
            .withColumn("explained", F.get(F.array(*map(F.lit, fit.explained)), F.col("at")))
            .withColumn("identity_error", F.lit(fit.identity_error)).select(*COLUMNS))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings on their 16 main components, whitened."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
