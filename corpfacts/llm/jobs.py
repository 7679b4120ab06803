"""What the corpus operators share: stored intermediate tables and Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corpfacts.session import fresh_folder

PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and go on from the files.

    Later steps neither repeat the work above nor lose it with an executor.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def reach_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers.

    Local workers find it where the calling process did.  On a cluster it has to be
    installed or sent along with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(":")
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = ":".join([PACKAGE_PARENT, *filter(None, paths)])


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]],
                                                  Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the Python workers."""
    reach_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` at most; a row is never cut."""
    for batch in batches:
        step = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents."""
    return spark.read.parquet(f"{folder}/documents.parquet")
