"""Daily market data: flows, valuations, new highs, prices, trading calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.functions.periods import compact_day, parse_day
from corpfacts.functions.values import (digits_number, parse_double_or_zero, parse_integer,
                                        parse_integer_or_zero)
from corpfacts.operators.history import pick_per_key
from corpfacts.plans.common import reference_list, universe
from corpfacts.plans.companies import industry_memberships, theme_memberships
from corpfacts.sources.tables import read_table

FLOW_NUMBERS = ["close", "change", "volume", "inst_buy", "inst_sell", "inst_net",
                "foreign_buy", "foreign_sell", "foreign_net"]
VALUATION_COLUMNS = ["trade_date", "code", "name", "close", "eps", "per", "bps", "pbr",
                     "dividend", "dividend_yield"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Flow downloads are named A{code}_{from}_{to}.csv.
FLOW_FILE_CODE = r"^A(.{6})"


def market_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Lines of downloaded market files of one kind, all fields as text."""
    return read_table(spark, root, "market_files").where(F.col("kind") == kind)


def new_highs(spark: SparkSession, root: str) -> DataFrame:
    """Supplied new-high prices and dates of tracked companies, without repeats."""
    lines = market_lines(spark, root, "new_high").join(universe(spark, root), "code", "left_semi")
    return (lines.select("code", parse_day("trade_date").alias("high_date"),
                         digits_number("high_price").alias("high_price"))
            .distinct())


def investor_flows_from(lines: DataFrame) -> DataFrame:
    """Daily close, volume and investor flows; one line per code and day.

    Overlapping downloads repeat days; the first line in (file, line) order
    is kept, found by a combinable ``min`` rather than a window.
    """
    close = F.trim("close")
    parsed = (lines.where(F.col("close").isNotNull() & ~close.isin("", "-"))
              .select("file_name", "line_no",
                      F.regexp_extract("file_name", FLOW_FILE_CODE, 1).alias("code"),
                      parse_day("trade_date").alias("trade_date"),
                      *[parse_integer(c).alias(c) for c in FLOW_NUMBERS]))
    first = pick_per_key(parsed, ["code", "trade_date"],
                         (("file_name", "asc"), ("line_no", "asc")), FLOW_NUMBERS)
    return first.select("code", "trade_date", *FLOW_NUMBERS)


def investor_flows(spark: SparkSession, root: str) -> DataFrame:
    """Daily close, volume and institutional and foreign flows per company."""
    return investor_flows_from(market_lines(spark, root, "flows"))


def valuation_rows(lines: DataFrame) -> DataFrame:
    """Parsed valuation lines: missing figures are zero, yield is a fraction."""
    return lines.select(
        "file_name", "line_no",
        compact_day("trade_date").alias("trade_date"), "code", "name",
        parse_integer_or_zero("close").alias("close"),
        parse_integer_or_zero("eps").alias("eps"),
        parse_double_or_zero("per").alias("per"),
        parse_integer_or_zero("bps").alias("bps"),
        parse_double_or_zero("pbr").alias("pbr"),
        parse_integer_or_zero("dividend").alias("dividend"),
        (parse_double_or_zero("dividend_yield") / 100).alias("dividend_yield"))


def daily_valuation_from(lines: DataFrame, tracked: DataFrame) -> DataFrame:
    """One valuation row per (day, code, name); the latest file line wins."""
    rows = valuation_rows(lines).join(tracked, "code", "left_semi")
    best = pick_per_key(rows, ["trade_date", "code", "name"],
                        (("file_name", "desc"), ("line_no", "desc")), VALUATION_COLUMNS)
    return best.select(*VALUATION_COLUMNS)


def daily_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Daily PER, PBR, EPS, BPS, dividend and yield per tracked company."""
    return daily_valuation_from(market_lines(spark, root, "valuation"), universe(spark, root))


def missing_trade_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days still to download, newest first.

    The calendar's earliest day is skipped; holidays and days that already
    have a valuation file are removed.
    """
    calendar = reference_list(spark, root, "calendar", ("day",)).where(F.col("day").isNotNull())
    first_day = calendar.select(F.min("day")).scalar()
    days = (calendar.where(F.col("day") > first_day)
            .select(F.col("day").alias("trade_date")).distinct())
    holidays = reference_list(spark, root, "holidays", ("day",)).select(
        F.col("day").alias("trade_date"))
    loaded = market_lines(spark, root, "valuation").select(
        compact_day("trade_date").alias("trade_date")).distinct()
    remaining = (days.join(holidays, "trade_date", "left_anti")
                 .join(loaded, "trade_date", "left_anti"))
    return remaining.orderBy(F.col("trade_date").desc())


def price_history_from(bars: DataFrame, tracked: DataFrame) -> DataFrame:
    """One bar per (code, day) from the greatest batch; copies collapse."""
    kept = bars.join(tracked, "code", "left_semi")
    best = pick_per_key(kept, ["code", "trade_date"],
                        (("batch_id", "desc"),) + tuple((c, "desc") for c in PRICE_COLUMNS),
                        PRICE_COLUMNS + ["batch_id"])
    return best.select("code", "trade_date", *PRICE_COLUMNS, "batch_id")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Combined daily price history of tracked companies; the latest batch wins."""
    return price_history_from(read_table(spark, root, "price_bars"), universe(spark, root))


def industry_per_quantiles(spark: SparkSession, root: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate PER quartiles across each industry group's companies per day.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is combined on the map side like a sum.  The rank error is
    at most 1/accuracy of the group size.
    """
    valuation = daily_valuation(spark, root).where(F.col("per") > 0)
    groups = industry_memberships(spark, root)
    joined = valuation.join(groups, "code", "inner")
    q = F.percentile_approx("per", [0.25, 0.5, 0.75], accuracy)
    return (joined.groupBy("industry", "trade_date")
            .agg(F.count("*").alias("companies"), q.alias("_q"))
            .select("industry", "trade_date", "companies",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("p75")))


# What the daily panel takes from prices, investor flows and valuations.
PANEL_COLUMNS = {"close": "double", "volume": "double", "inst_net": "bigint", "foreign_net": "bigint",
                 "per": "double", "pbr": "double", "dividend_yield": "double"}


def market_panel_from(prices: DataFrame, flows: DataFrame, valuations: DataFrame,
                      tracked: DataFrame) -> DataFrame:
    """Prices, flows and valuations of one company and day in one row; what is missing is null.

    Each input has one row per company and day at most, so stacking them and taking the
    one value of each column aligns all three with a single shuffle.
    """
    def part(rows: DataFrame, *own: str) -> DataFrame:
        return rows.select("code", "trade_date", *[
            (F.col(name) if name in own else F.lit(None)).cast(kind).alias(name)
            for name, kind in PANEL_COLUMNS.items()])

    rows = (part(prices, "close", "volume").unionByName(part(flows, "inst_net", "foreign_net"))
            .unionByName(part(valuations, "per", "pbr", "dividend_yield")))
    return (rows.join(tracked, "code", "left_semi").where(F.col("trade_date").isNotNull())
            .groupBy("code", "trade_date").agg(*[F.max(name).alias(name) for name in PANEL_COLUMNS]))


def market_panel(spark: SparkSession, root: str, from_date: dt.date = dt.date(2024, 3, 1),
                 to_date: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """Daily prices, investor flows and valuation per tracked company, both days included."""
    days = F.col("trade_date").between(F.lit(from_date), F.lit(to_date))
    rows = valuation_rows(market_lines(spark, root, "valuation")).where(days)
    valuations = pick_per_key(rows, ["code", "trade_date"], (("file_name", "desc"), ("line_no", "desc")),
                              ["per", "pbr", "dividend_yield"])
    return market_panel_from(price_history(spark, root).where(days), investor_flows(spark, root).where(days),
                             valuations, universe(spark, root))


def monthly_returns(prices: DataFrame) -> DataFrame:
    """(code, month, month_return) from one month's last price to the next month's.

    A month without a price, or after one, has no return, nor has one after a price of 0.
    """
    ends = (prices.groupBy("code", F.trunc("trade_date", "month").alias("month"))
            .agg(F.max_by("close", "trade_date").alias("price")))
    months = Window.partitionBy("code").orderBy("month")
    before = F.when(F.lag("month").over(months) == F.add_months("month", -1), F.lag("price").over(months))
    return (ends.withColumn("before", before).where(F.col("before") > 0)
            .select("code", "month", (F.col("price") / F.col("before") - 1).alias("month_return")))


def theme_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly return of each theme's companies.

    Returns are worked out once per company, before themes repeat them, and the mean is
    combined within tasks, so a theme of very many companies is no heavy key.
    """
    returns = monthly_returns(price_history(spark, root))
    return (returns.join(theme_memberships(spark, root), "code").groupBy("theme", "month")
            .agg(F.count("*").alias("companies"), F.avg("month_return").alias("mean_return")))
