"""Nearest vectors by cosine with collision-counting hashing.

Every vector is projected on random lines, and each line keeps its vectors as a sorted
array.  A query opens a window around its own place on every line and widens all windows
step by step (virtual rehashing).  A vector that lies in enough windows at once is a
candidate; once there are enough of them, their exact cosines decide.

Vectors are indexed in blocks and queries come in chunks, so a task holds one block and
one chunk whatever the size of the table.  Every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.llm.jobs import reach_package, stored

LINES = 64
COLLISIONS = 0.6       # share of the lines on which a candidate is near
CANDIDATES = 0.15      # share of a block that is verified at least ...
LEAST_CANDIDATES = 500  # ... and at least so many
FIRST_WINDOW = 0.05
WIDER = 1.5
BLOCK_VECTORS = 10_000
CHUNK_QUERIES = 2_000


class LineIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, units: np.ndarray):
        self.lines = np.random.default_rng(7).standard_normal((units.shape[1], LINES))
        placed = units @ self.lines
        self.order = np.argsort(placed, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(placed, self.order.T, axis=0).T.copy()

    def candidates(self, unit: np.ndarray, least: int) -> np.ndarray:
        """Places in the block of the vectors that collide often enough with a query."""
        size, places = self.order.shape[1], unit @ self.lines
        near = np.zeros(size, dtype=np.int16)
        low = high = np.array([np.searchsorted(line, place) for line, place in zip(self.sorted, places)])
        window = FIRST_WINDOW
        while True:
            wider_low = np.array([np.searchsorted(line, place - window)
                                  for line, place in zip(self.sorted, places)])
            wider_high = np.array([np.searchsorted(line, place + window, side="right")
                                   for line, place in zip(self.sorted, places)])
            for order, first, second, third, fourth in zip(self.order, wider_low, low, high, wider_high):
                near[order[first:second]] += 1
                near[order[third:fourth]] += 1
            low, high = wider_low, wider_high
            found = np.flatnonzero(near >= COLLISIONS * LINES)
            if len(found) >= min(least, size) or (high - low == size).all():
                return found
            window *= WIDER


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of one block for each query, by exact cosine."""
    found = []
    if block.num_rows and queries.num_rows:
        vectors, ids = _matrix(block.column("vector")), block.column("id").to_numpy()
        asked, asked_ids = _matrix(queries.column("vector")), queries.column("id").to_numpy()
        norms, asked_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
        index = LineIndex(vectors / norms[:, None])
        least = max(LEAST_CANDIDATES, int(CANDIDATES * len(ids))) + k
        for query, query_id, norm in zip(asked, asked_ids, asked_norms):
            near = index.candidates(query / norm, least)
            near = near[ids[near] != query_id]
            scores = np.einsum("ij,j->i", vectors[near], query) / (norms[near] * norm)
            best = np.lexsort((ids[near], -scores))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(values, kind) for values, kind in zip(
        columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query.

    Queries are the rows of ``vectors`` with ``is_query``; a query never finds its own id.
    Nearest first by cosine in double precision, ties by smaller id; fewer than ``k`` if
    there are no more.  Rows take no part if their id or vector is null or if the vector is
    empty, zero, or holds a null, NaN or infinite value; vectors of different lengths never
    meet.  Repeated rows are vectors of their own.
    """
    reach_package(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda part: part.isNotNull() & ~F.isnan(part)
                      & (F.abs(part) < float("inf"))) & F.exists("vector", lambda part: part != 0)
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                                 F.coalesce(is_query, F.lit(False)).alias("asked"))
                  .where("id is not null and vector is not null").where(usable)
                  .withColumn("length", F.size("vector")), "vectors")
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked")).first()
    blocks, chunks = -(-sizes["all"] // BLOCK_VECTORS) or 1, -(-sizes["asked"] // CHUNK_QUERIES) or 1

    def part_of(count: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(3)), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    keys = ["length", "block", "chunk"]
    held = rows.withColumn("block", part_of(blocks)).withColumn("chunk", every(chunks)).drop("asked")
    asked = (rows.where("asked").withColumn("chunk", part_of(chunks))
             .withColumn("block", every(blocks)).drop("asked"))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        return search_block(block, queries, k)

    found = (held.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
