"""Shared preparation of crawled fact rows (statement lines and metric pages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.functions.labels import canonical_basis, clean_item_label
from corpfacts.functions.periods import is_estimate, slash_month
from corpfacts.functions.values import parse_value
from corpfacts.sources.tables import read_table


def metric_source(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Rows of one metric page family (ratio, investment, highlight, ...)."""
    return read_table(spark, root, "metric_rows").where(F.col("source") == source)


def with_parsed_value(df: DataFrame) -> DataFrame:
    """Adds ``num`` (the parsed value) and drops rows whose value is missing."""
    return df.withColumn("num", parse_value("value")).where(F.col("num").isNotNull())


def prepare_statement_rows(rows: DataFrame) -> DataFrame:
    """Statement lines with clean labels, parsed values, canonical basis and month.

    Lines whose value is missing are dropped first, so a later load with a
    blank figure never hides an older real one.
    """
    return (with_parsed_value(rows)
            .select("code", "statement",
                    canonical_basis("basis").alias("basis"),
                    "frequency", slash_month("period").alias("period"),
                    clean_item_label("item").alias("item"),
                    "item_order", F.col("num").alias("value"),
                    "batch_id", "ordinal", "loaded_at"))


def monthly(df: DataFrame, label: str = "period") -> DataFrame:
    """Adds ``period`` (first of month) and ``is_estimate`` from a raw label."""
    return (df.withColumn("is_estimate", is_estimate(label))
              .withColumn("period", slash_month(label)))


def statement_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_rows")

