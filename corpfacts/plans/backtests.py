"""Valuations from what was known on a day, and what cheap shares returned afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.labels import CONSOLIDATED
from corpfacts.plans.earnings import ANNUAL, crawled_figures
from corpfacts.plans.market import price_history
from corpfacts.sources.tables import read_table

EARNINGS_PER_SHARE = "EPS(원)"
# Companies of a month fall into this many groups, the cheapest first.
GROUPS = 5
SECONDS_A_DAY = 86_400


def known_earnings(crawls: DataFrame) -> DataFrame:
    """(code, basis, day, actual, forecast): annual earnings per share as known from ``day`` on.

    ``actual`` and ``forecast`` are the latest period reported and forecast, each with its
    value.  There is a row for each day on which something new became known: the day after
    a load.  A period keeps its newest load until the next one, and a company has few
    periods, so each day's state is a row per period, not a join by time.
    """
    company = ["code", "basis"]
    # Stored load times have no zone and are read as UTC, so days are counted in UTC too.
    next_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / SECONDS_A_DAY).cast("int") + 1)
    figures = crawled_figures(crawls.where((F.col("frequency") == ANNUAL) & (F.col("item") == EARNINGS_PER_SHARE)))
    newest = F.max(F.struct("loaded_at", "batch_id", (-F.col("ordinal")).alias("order"), "is_estimate", "value"))
    loaded = (figures.where(F.col("period").isNotNull())
              .groupBy(*company, "period", next_day.alias("day")).agg(newest.alias("load")))
    days = loaded.select(*company, "day").distinct()
    periods = loaded.select(*company, "period").distinct()
    so_far = Window.partitionBy(*company, "period").orderBy("day")
    states = (days.join(periods, company).join(loaded, [*company, "period", "day"], "left")
              .withColumn("load", F.last("load", ignorenulls=True).over(so_far)))
    figure = F.struct("period", F.col("load")["value"].alias("value"))
    estimate = F.col("load")["is_estimate"]
    return states.groupBy(*company, "day").agg(F.max(F.when(~estimate, figure)).alias("actual"),
                                               F.max(F.when(estimate, figure)).alias("forecast"))


def valuation_as_known_from(prices: DataFrame, crawls: DataFrame) -> DataFrame:
    """Price-earnings ratios of ``prices`` (code, trade_date, close) by the earnings known then.

    Prices and states of knowledge are stacked and ordered by day, so each price takes the
    last state before it within one window per company and basis.
    """
    company = ["code", "basis"]
    known = known_earnings(crawls)
    state = F.struct("actual", "forecast")
    priced = (prices.join(known.select(*company).distinct(), "code")
              .select(*company, F.col("trade_date").alias("day"), F.struct("close").alias("price")))
    rows = priced.unionByName(known.select(*company, "day", state.alias("state")), allowMissingColumns=True)
    by_day = Window.partitionBy(*company).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = (rows.withColumn("state", F.last("state", ignorenulls=True).over(by_day))
             .where(F.col("price").isNotNull() & F.col("state")["actual"].isNotNull())
             .select(*company, F.col("day").alias("trade_date"), "price.close", "state.*"))
    later = F.col("forecast")["period"] > F.col("actual")["period"]
    return (dated.select(*company, "trade_date", "close", F.col("actual")["period"].alias("fiscal_period"),
                         F.col("actual")["value"].alias("eps"),
                         F.when(later, F.col("forecast")["value"]).alias("forward_eps"))
            .withColumn("per", F.when(F.col("eps") != 0, F.col("close") / F.col("eps")))
            .withColumn("forward_per", F.when(F.col("forward_eps") != 0, F.col("close") / F.col("forward_eps"))))


def valuation_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Daily price-earnings ratios without hindsight, per company and accounting basis."""
    return valuation_as_known_from(price_history(spark, root), read_table(spark, root, "earnings_crawls"))


def value_backtest_from(prices: DataFrame, crawls: DataFrame) -> DataFrame:
    """Mean return over the next month of companies grouped by earnings yield at a month's end.

    Only the last price of each month is valued.  The ranking of a month holds one short row
    per listed company.
    """
    months = Window.partitionBy("code").orderBy("month")
    ends = (prices.groupBy("code", F.trunc("trade_date", "month").alias("month"))
            .agg(F.max(F.struct("trade_date", "close")).alias("last_price"))
            .select("code", "month", "last_price.*")
            .withColumn("next_close", F.when(F.lead("month").over(months) == F.add_months("month", 1),
                                             F.lead("close").over(months)))
            .where(F.col("close") > 0))
    first_basis = F.max_by("eps", F.col("basis") == CONSOLIDATED)
    valued = (valuation_as_known_from(ends, crawls).groupBy("code", "trade_date").agg(first_basis.alias("eps"))
              .join(ends, ["code", "trade_date"]))
    cheapest_first = Window.partitionBy("month").orderBy((F.col("eps") / F.col("close")).desc(), "code")
    of_month = F.count("*").over(Window.partitionBy("month"))
    group = F.floor(GROUPS * (F.row_number().over(cheapest_first) - 1) / of_month) + 1
    return (valued.withColumn("group", group.cast("int")).where(F.col("next_close").isNotNull())
            .groupBy("month", "group")
            .agg(F.count("*").alias("companies"), F.avg(F.col("next_close") / F.col("close") - 1).alias("mean_return")))


def value_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether buying shares that were cheap by known earnings would have paid."""
    return value_backtest_from(price_history(spark, root), read_table(spark, root, "earnings_crawls"))
