"""Readers: stored tables and snapshot folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpfacts.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a stored table with its declared schema, optionally a few columns.

    Selecting columns here lets the Parquet scan read only those columns.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType,
                   label: str = "snapshot_id") -> DataFrame:
    """Every labelled batch written by :func:`corpfacts.sources.sinks.write_snapshot`.

    The label column is declared as text so ``001`` is not read as ``1``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(label, T.StringType())])
    return (spark.read.schema(full)
            .option("basePath", path)
            .parquet(path))
