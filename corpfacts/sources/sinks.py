"""Writers: versioned tables, labelled snapshots and BI exports.

A table is never overwritten in place.  Each write adds a new
``version=<n>`` folder and readers take the greatest complete version, so a
job may read a table's current version while writing its next one.

Histories are kept in buckets of companies.  A version of a history holds only the
buckets that its load touched, and a manifest written after it tells where each bucket's
current rows are.
"""

from __future__ import annotations

import json
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpfacts.sources.files import names_in

VERSION = "version"
BUCKET = "bucket"
# Folder of a history's manifests, and the row of a manifest that holds the schema.
MANIFEST = "manifest"
SCHEMA_ROW = -1
# Buckets of a history.  At most this many rows and paths come to the driver.
BUCKETS = 64
# Spark leaves this file in a folder once a write is complete.
COMPLETE = "_SUCCESS"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions below ``path``, complete or not."""
    return [int(name.removeprefix(f"{VERSION}=")) for name in names_in(spark, path)
            if name.startswith(f"{VERSION}=")]


def _version_path(path: str, version: int) -> str:
    return os.path.join(path, f"{VERSION}={version}")


def current_version(spark: SparkSession, path: str) -> int | None:
    """Greatest complete version number stored at ``path``, or None if there is none."""
    return next((version for version in sorted(_versions(spark, path), reverse=True)
                 if COMPLETE in names_in(spark, _version_path(path, version))), None)


def has_table(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table of format ``fmt`` exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def write_table(df: DataFrame, path: str) -> int:
    """Store ``df`` as the next version of the table at ``path``; returns its number.

    A new folder leaves the version being read untouched, which is what lets an upsert
    read the old history and write the new one in the same job.  Spark marks the folder
    once every task has committed, so a version cut short is never read.  An empty
    result is a version too.  Old versions stay until their owner removes them.
    """
    version = max(_versions(df.sparkSession, path), default=-1) + 1
    df.write.parquet(_version_path(path, version))
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table written by :func:`write_table` or :func:`write_buckets`."""
    if current_version(spark, os.path.join(path, MANIFEST)) is not None:
        return read_buckets(spark, path)
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(path)
    return spark.read.parquet(_version_path(path, version))


def _manifest(spark: SparkSession, path: str) -> tuple[dict[int, int], str | None]:
    """Version of each bucket's current rows, and the history's schema."""
    folder = os.path.join(path, MANIFEST)
    version = current_version(spark, folder)
    if version is None:
        return {}, None
    rows = spark.read.parquet(_version_path(folder, version)).collect()
    return ({row[BUCKET]: row[VERSION] for row in rows if row[BUCKET] != SCHEMA_ROW},
            next(row["schema"] for row in rows if row[BUCKET] == SCHEMA_ROW))


def bucket_of(key: str) -> F.Column:
    """The bucket of a company's rows."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_in(df: DataFrame, key: str = "code") -> list[int]:
    """Buckets that hold rows of ``df``."""
    return [row[0] for row in df.select(bucket_of(key)).distinct().collect()]


def read_buckets(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """Current rows of a history, of all or some buckets; None before the first load."""
    live, schema = _manifest(spark, path)
    if schema is None:
        return None
    kept = StructType.fromJson(json.loads(schema))
    folders = [os.path.join(_version_path(path, version), f"{BUCKET}={bucket}")
               for bucket, version in live.items() if buckets is None or bucket in buckets]
    return spark.read.schema(kept).parquet(*folders) if folders else spark.createDataFrame([], kept)


def write_buckets(df: DataFrame, path: str, touched: list[int], key: str = "code") -> None:
    """Replace the ``touched`` buckets of a history by the rows of ``df``; others stay as they are.

    The manifest comes last, so a load cut short changes nothing that readers see.
    """
    spark = df.sparkSession
    live, _ = _manifest(spark, path)
    version = max(_versions(spark, path), default=-1) + 1
    # Rebalancing puts small buckets into one task each and splits large ones over many.
    (df.withColumn(BUCKET, bucket_of(key)).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(_version_path(path, version)))
    written = {int(name.removeprefix(f"{BUCKET}=")) for name in names_in(spark, _version_path(path, version))
               if name.startswith(f"{BUCKET}=")}
    live = {bucket: at for bucket, at in live.items() if bucket not in touched} | dict.fromkeys(written, version)
    rows = [(SCHEMA_ROW, SCHEMA_ROW, df.schema.json()), *[(bucket, at, None) for bucket, at in live.items()]]
    write_table(spark.createDataFrame(rows, f"{BUCKET} int, {VERSION} int, schema string").coalesce(1),
                os.path.join(path, MANIFEST))


def stale_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of a history that no reader needs any more, for its owner to remove."""
    live, _ = _manifest(spark, path)
    return [os.path.join(_version_path(path, version), name) for version in _versions(spark, path)
            for name in names_in(spark, _version_path(path, version))
            if name.startswith(f"{BUCKET}=") and live.get(int(name.removeprefix(f"{BUCKET}="))) != version]


def write_snapshot(df: DataFrame, path: str, snapshot_id: str,
                   label: str = "snapshot_id") -> None:
    """Add one labelled batch; writing the same label again replaces it, also by no rows.

    Only the label's own folder is written, so other labels stay as they are.
    """
    df.write.mode("overwrite").parquet(os.path.join(path, f"{label}={snapshot_id}"))


def export_table(df: DataFrame, path: str, formats=("parquet", "csv")) -> None:
    """Publish a table for BI tools as Parquet and/or CSV with a header."""
    for fmt in formats:
        target = os.path.join(path, fmt)
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(target)
        elif fmt == "parquet":
            writer.parquet(target)
        else:
            raise ValueError(f"unknown export format {fmt!r}")
