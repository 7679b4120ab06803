"""Shared inputs of the jobs: hand-kept lists and the tracked universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.sources.tables import read_table


def reference_list(spark: SparkSession, root: str, name: str,
                   columns=("ordinal", "code", "field", "new_value", "day")) -> DataFrame:
    """One of the hand-kept lists: universe, exclusions, overrides, calendar, holidays."""
    return (read_table(spark, root, "reference_lists")
            .where(F.col("list_name") == name).select(*columns))


def universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes of tracked companies."""
    return (reference_list(spark, root, "universe", ("code",))
            .where(F.col("code").isNotNull()).distinct())


def exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes on the exclusion list."""
    return (reference_list(spark, root, "exclusions", ("code",))
            .where(F.col("code").isNotNull()).distinct())
