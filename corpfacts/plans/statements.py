"""Financial statement history, point-in-time views, restatements, key figures."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.operators.history import LOAD_ORDER, pick_per_key, with_previous
from corpfacts.operators.joins import join_null_safe
from corpfacts.operators.reshape import pivot_metrics
from corpfacts.plans.common import universe
from corpfacts.plans.facts import prepare_statement_rows, statement_rows

STATEMENT_KEY = ["code", "statement", "basis", "frequency", "period", "item", "item_order"]
HISTORY_COLUMNS = STATEMENT_KEY + ["value", "batch_id", "loaded_at"]

# One statement of a company; its account lines are few.
STATEMENT = ["code", "statement", "basis", "frequency", "period"]

# Loaded account lines that one task sorts, whatever the size of the table.
LINES_PER_TASK = 400_000

# Statement names: income statement, balance sheet.
INCOME = "손익계산서"
BALANCE = "재무상태표"

# Headline figures: output column -> (statement, account label).
KEY_FIGURES = {
    "revenue": (INCOME, "매출액"),
    "operating_income": (INCOME, "영업이익"),
    "net_income": (INCOME, "당기순이익"),
    "total_assets": (BALANCE, "자산"),
    "total_liabilities": (BALANCE, "부채"),
    "total_equity": (BALANCE, "자본"),
}

# The moment of the audit view registered as a query, as wall-clock time
# like the stored load times.
AUDIT_MOMENT = "2024-10-01 00:00:00"


def statement_history_from(rows: DataFrame, tracked: DataFrame) -> DataFrame:
    """Newest load per account line, for tracked companies.

    ``rows`` are raw statement lines; ``tracked`` holds the codes to keep.
    The universe filter is a semi join applied after cleaning, so codes that
    left the universe are purged from the history as well.

    The lines of a statement meet in one task, so jobs that go on to look at whole
    statements need no other shuffle.  The number of tasks follows that of the lines:
    these compress so well that tasks sized by shuffled bytes would hold millions.
    """
    prepared = prepare_statement_rows(rows).join(tracked, "code", "left_semi")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / LINES_PER_TASK))
    return (pick_per_key(prepared.repartition(tasks, *STATEMENT), STATEMENT_KEY, LOAD_ORDER)
            .select(*HISTORY_COLUMNS))


def statement_history(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned long statement rows, newest load per account line."""
    return statement_history_from(statement_rows(spark, root), universe(spark, root))


def statement_history_as_of(spark: SparkSession, root: str,
                            as_of: str | dt.datetime = AUDIT_MOMENT) -> DataFrame:
    """The statement history as it stood at ``as_of`` (loads up to that moment).

    ``as_of`` is wall-clock time like the stored load times.  Files keep those without
    a zone and Spark reads them as UTC, so ``as_of`` is taken as UTC too, whatever the
    session's time zone.
    """
    moment = F.lit(f"{as_of}+00:00").cast("timestamp")
    rows = statement_rows(spark, root).where(F.col("loaded_at") <= moment)
    return statement_history_from(rows, universe(spark, root))


def restated_values(spark: SparkSession, root: str) -> DataFrame:
    """Account values that changed between consecutive loads of the same line.

    Within a load only the first line of a key counts.  Consecutive loads
    are paired per account line and day, with day boundaries bridged from
    one summary row per line and day, so a line loaded very often is not
    ordered in a single task.
    """
    prepared = (prepare_statement_rows(statement_rows(spark, root))
                .join(universe(spark, root), "code", "left_semi"))
    per_load = pick_per_key(prepared, STATEMENT_KEY + ["batch_id"],
                            (("ordinal", "asc"),), ["value", "loaded_at"], spread=True)
    paired = with_previous(per_load, STATEMENT_KEY, ["loaded_at", "batch_id"],
                           ["value", "batch_id"])
    return (paired.where(F.col("prev_batch_id").isNotNull()
                         & ~F.col("prev_value").eqNullSafe(F.col("value")))
            .select(*STATEMENT_KEY, F.col("batch_id").alias("new_batch_id"),
                    F.col("prev_batch_id").alias("old_batch_id"),
                    F.col("prev_value").alias("old_value"), F.col("value").alias("new_value"),
                    "loaded_at"))


def key_figures_from(history: DataFrame) -> DataFrame:
    """Headline figures per (code, basis, frequency, period), one column each."""
    wanted = None
    for statement, item in KEY_FIGURES.values():
        cond = (F.col("statement") == statement) & (F.col("item") == item)
        wanted = cond if wanted is None else wanted | cond
    rows = history.where(wanted)
    aggs = [F.avg(F.when((F.col("statement") == s) & (F.col("item") == i), F.col("value")))
            .alias(name) for name, (s, i) in KEY_FIGURES.items()]
    return rows.groupBy("code", "basis", "frequency", "period").agg(*aggs)


def key_figures(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profits, assets, liabilities and equity per company and period."""
    return key_figures_from(statement_history(spark, root))


# Figures whose year-over-year change is reported.
GROWTH_FIGURES = ["revenue", "operating_income", "net_income"]


def key_figure_growth_from(figures: DataFrame) -> DataFrame:
    """Year-over-year change of the headline flows per company, basis and period.

    Each period is matched with the same period a year earlier by an
    equi-join on the shifted month; growth is (now - then) / |then|, null
    when either side is missing or the earlier figure is zero.
    """
    key = ["code", "basis", "frequency", "period"]
    prior = figures.select("code", "basis", "frequency",
                           F.add_months("period", 12).alias("period"),
                           *[F.col(c).alias(f"_prior_{c}") for c in GROWTH_FIGURES])
    joined = join_null_safe(figures.select(*key, *GROWTH_FIGURES), prior, key, "left")
    growth = [F.when(F.col(f"_prior_{c}") != 0,
                     (F.col(c) - F.col(f"_prior_{c}")) / F.abs(F.col(f"_prior_{c}")))
              .alias(f"{c}_growth") for c in GROWTH_FIGURES]
    return joined.select(*key, *growth)


def key_figure_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of revenue, operating income and net income."""
    return key_figure_growth_from(key_figures(spark, root))


def statement_wide(spark: SparkSession, root: str) -> DataFrame:
    """The statement history as analysts export it: one column per account line.

    A label that a statement uses more than once is told apart by its line number.
    """
    history = statement_history(spark, root)
    lines = Window.partitionBy(*STATEMENT, "item")
    name = F.when(F.count("*").over(lines) > 1, F.concat_ws(" ", "item", "item_order")).otherwise(F.col("item"))
    return pivot_metrics(history.withColumn("line", name), STATEMENT, "line", "value")
