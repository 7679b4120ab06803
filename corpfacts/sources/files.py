"""Questions to the file system that Spark itself uses, local or shared."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(context._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` (a local path or a URI) is an existing folder."""
    system, location = _located(spark, path)
    return system.exists(location) and system.getFileStatus(location).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right below ``path``; none if it does not exist."""
    if not is_folder(spark, path):
        return []
    system, location = _located(spark, path)
    return [status.getPath().getName() for status in system.listStatus(location)]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file is added, removed or rewritten below ``paths``."""
    states = []
    for path in paths:
        system, location = _located(spark, path)
        if system.exists(location):
            size = system.getContentSummary(location)
            states.append((path, size.getFileCount(), size.getLength(),
                           system.getFileStatus(location).getModificationTime()))
    return hashlib.sha256(repr(states).encode()).hexdigest()[:16]
