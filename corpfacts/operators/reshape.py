"""Reshaping and reducing long facts: pivots, trimmed means, period slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Columns of the widest table that a pivot makes; their names come to the driver.
MOST_COLUMNS = 5000


def pivot_metrics(df: DataFrame, index: Sequence[str], item: str, value: str,
                  items: Sequence[str] | None = None) -> DataFrame:
    """Long to wide, one column per item; duplicates at a cell are averaged.

    Rows with a null index, item or value are left out, so each column has a value.
    Without ``items`` their names are read first; more than ``MOST_COLUMNS`` of them
    make no useful table and raise a ValueError.
    """
    clean = df.dropna(subset=[*index, item, value])
    if items is None:
        items = sorted(row[0] for row in clean.select(item).distinct().limit(MOST_COLUMNS + 1).collect())
        if len(items) > MOST_COLUMNS:
            raise ValueError(f"more than {MOST_COLUMNS} different names in {item}")
    return clean.groupBy(*index).pivot(item, list(items)).agg(F.avg(value))


def unpivot_metrics(df: DataFrame, ids: Sequence[str], item: str = "item",
                    value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide to long over every non-id column (values cast to double)."""
    measures = [c for c in df.columns if c not in ids]
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in measures])
    long = cast.unpivot(list(ids), measures, item, value)
    return long.where(F.col(value).isNotNull()) if drop_nulls else long


def _mean_of(values: Column) -> Column:
    """Mean of an array of doubles, added in its order; null for an empty one."""
    total = F.aggregate(values, F.lit(0.0), lambda sum_, value: sum_ + value)
    return F.when(F.size(values) > 0, total / F.size(values))


def steady_mean(value: str) -> Column:
    """Mean of a group's values, added in ascending order: the same on every run.

    For groups of few values, such as the stored figures of one company and item.
    """
    return _mean_of(F.sort_array(F.collect_list(F.col(value).cast("double"))))


def trimmed_mean(df: DataFrame, keys: Sequence[str], value: str = "value",
                 alias: str = "value") -> DataFrame:
    """Mean after removing one maximum and one minimum value.

    Nulls are ignored; with fewer than three values the result is null.  A group is one
    company's history of a figure, so its values fit in one row.
    """
    ordered = F.sort_array(F.collect_list(F.col(value).cast("double")))
    return (df.groupBy(*keys).agg(ordered.alias("_values"))
            .select(*keys, F.when(F.size("_values") >= 3,
                                  _mean_of(F.slice("_values", F.lit(2), F.size("_values") - 2)))
                    .alias(alias)))


def rank_periods(df: DataFrame, keys: Sequence[str], period: str = "period",
                 max_rank: int | None = None, rank_col: str = "period_rank") -> DataFrame:
    """Rank each group's distinct periods newest first (1 = newest).

    Calendar gaps are ignored; rows without a period go.  A group is one
    company's reporting history, so its rows fit in one task.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col(period).desc())
    ranked = (df.where(F.col(period).isNotNull())
              .withColumn(rank_col, F.dense_rank().over(newest_first)))
    return ranked if max_rank is None else ranked.where(F.col(rank_col) <= max_rank)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order, k: int) -> DataFrame:
    """First ``k`` rows of each group under ``order`` (a list of Columns).

    The filter on ``row_number`` lets Spark apply a per-partition group
    limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k).drop("_rn"))
