"""Valuations without hindsight, comparisons and the load log, with rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from corpfacts.plans import backtests, comparisons, statement_loads
from tests.conftest import rows_of

CRAWL = ("batch_id long, ordinal long, loaded_at timestamp, code string, basis string, frequency string, "
         "period string, item string, value string")
PRICE = "code string, trade_date date, close double"
STATEMENT = ("batch_id long, ordinal long, loaded_at timestamp, code string, statement string, basis string, "
             "frequency string, period string, item string, item_order int, value string")


def day(text):
    return dt.date.fromisoformat(text)


def earnings(batch, loaded, code, period, value, basis="IFRS연결"):
    return (batch, 1, dt.datetime.fromisoformat(loaded), code, basis, "연간", period, "EPS(원)", value)


def test_a_day_knows_only_what_was_loaded_before_it(spark):
    crawls = spark.createDataFrame([
        earnings(1, "2024-01-02 00:00:00", "a", "2022.12", "10"),
        earnings(1, "2024-01-02 00:00:00", "a", "2023.12(E)", "20"),
        earnings(2, "2024-01-04 09:00:00", "a", "2023.12", "-25"),
        earnings(2, "2024-01-04 09:00:00", "a", "2024.12(E)", "0"),
        earnings(3, "2024-01-05 09:00:00", "a", "2023.12", "N/A"),
        earnings(4, "2024-01-01 09:00:00", "b", "2023.12(E)", "5")], CRAWL)
    prices = spark.createDataFrame([(code, day(f"2024-01-0{at}"), 100.0) for at in range(1, 7) for code in "ab"], PRICE)
    old, new = ("a", "연결"), (100.0, day("2023-12-01"), -25.0, 0.0, -4.0, None)
    assert rows_of(backtests.valuation_as_known_from(prices, crawls)) == [
        (*old, day("2024-01-03"), 100.0, day("2022-12-01"), 10.0, 20.0, 10.0, 5.0),
        (*old, day("2024-01-04"), 100.0, day("2022-12-01"), 10.0, 20.0, 10.0, 5.0),
        (*old, day("2024-01-05"), *new), (*old, day("2024-01-06"), *new)]


def test_backtest_groups_by_yield_and_needs_the_next_month(spark):
    yields = {"a": "50", "b": "40", "c": "30", "d": "30", "e": "-1", "f": "99"}
    crawls = spark.createDataFrame([earnings(1, "2024-01-01 00:00:00", code, "2023.12", value)
                                    for code, value in yields.items()]
                                   + [earnings(1, "2024-01-01 00:00:00", "a", "2023.12", "-9", "IFRS별도")], CRAWL)
    prices = [(code, day("2024-01-30"), 100.0) for code in "abcde"] + [("f", day("2024-01-30"), 0.0)]
    # The last price of a month counts; d has none in February, and March follows no ranked price of a.
    prices += [("a", day("2024-01-10"), 1.0), ("a", day("2024-02-05"), 500.0), ("a", day("2024-02-20"), 110.0),
               ("b", day("2024-02-20"), 90.0), ("c", day("2024-02-20"), 100.0), ("d", day("2024-03-20"), 100.0),
               ("e", day("2024-02-20"), 150.0)]
    found = rows_of(backtests.value_backtest_from(spark.createDataFrame(prices, PRICE), crawls))
    assert [row[:3] for row in found] == [(day("2024-01-01"), group, 1) for group in (1, 2, 3, 5)]
    assert [row[3] for row in found] == pytest.approx([0.1, -0.1, 0.0, 0.5])


def test_industry_comparison_shares_ranks_and_skips_blanks(spark):
    rows = [("a", "x", 3.0), ("b", "x", 3.0), ("c", "x", 1.0), ("d", "x", 0.0), ("e", "y", 9.0), ("f", " ", 9.0),
            ("g", None, 9.0), ("h", "x", None)]
    screened = spark.createDataFrame([(code, code, industry, "PER", value) for code, industry, value in rows],
                                     "code string, name string, industry string, measure string, value double")
    assert rows_of(comparisons.industry_comparison_from(screened)) == [
        ("a", "PER", "x", 3.0, 4, 2.0, 1), ("b", "PER", "x", 3.0, 4, 2.0, 1), ("c", "PER", "x", 1.0, 4, 2.0, 3),
        ("d", "PER", "x", 0.0, 4, 2.0, 4), ("e", "PER", "y", 9.0, 1, 9.0, 1)]


def test_sources_are_compared_where_two_give_a_figure(spark):
    key = ("a", "연결", "연간", day("2023-12-01"))
    figures = "code string, basis string, frequency string, period date, item string, value double"
    statements = spark.createDataFrame(
        [(*key, "매출액", 100.0, "손익계산서"), (*key, "영업이익", 0.0, "손익계산서"), (*key, "당기순이익", 5.0, "현금흐름표")],
        f"{figures}, statement string")
    highlighted = spark.createDataFrame([(*key, "매출액", 80.0, False), (*key, "매출액", 100.0, False),
                                         (*key, "당기순이익", 7.0, True)], f"{figures}, is_estimate boolean")
    series = spark.createDataFrame([(*key, "영업이익", 0.0, False), (*key, "당기순이익", 7.0, False)],
                                   f"{figures}, is_estimate boolean")
    assert rows_of(comparisons.source_comparison_from(statements, highlighted, series)) == [
        (*key, "매출액", 100.0, 90.0, None, 0.1), (*key, "영업이익", 0.0, None, 0.0, 0.0)]


def test_supply_links_take_the_first_detail_and_no_own_products(spark):
    details = spark.createDataFrame([
        ("a", "material", 2, "steel", "late"), ("a", "material", 1, "steel", None), ("a", "product", 1, "steel", "own"),
        ("b", "product", 1, "steel", "plates"), ("b", "material", 1, "Steel", None), ("c", "material", 1, None, None)],
        "code string, kind string, position int, name string, detail string")
    assert rows_of(comparisons.supply_links_from(details)) == [("a", "b", "steel", None, "plates")]


def test_crawls_are_logged_once_and_leave_other_companies_alone(spark, tmp_path):
    def crawl(batch, month, code, *values):
        return [(batch, at, dt.datetime(2024, month, 1), code, "손익계산서", "연결", "연간", "2023/12", item, 1, value)
                for at, (item, value) in enumerate(values)]

    first = crawl(1, 1, "a", ("x", "1"), ("x", "9"), ("y", "2"), ("z", "-")) + crawl(2, 1, "b", ("x", "5"))
    second = crawl(3, 2, "a", ("x", "1"), ("y", "3"), ("z", "4")) + crawl(4, 3, "a", ("y", "N/A"), ("z", "5"))
    tracked, out = spark.createDataFrame([("a",), ("b",)], "code string"), str(tmp_path)
    for rows in (first, second, second, crawl(5, 4, "untracked", ("x", "1"))):
        statement_loads.load_statement_crawls(spark, spark.createDataFrame(rows, STATEMENT), tracked, out)
    log = spark.read.parquet(f"{out}/{statement_loads.LOG}").drop("loaded_at")
    assert rows_of(log) == [(1, "a", 4, 1, 2, 0, 0, 2), (2, "b", 1, 0, 1, 0, 0, 1), (3, "a", 3, 0, 1, 1, 1, 3),
                            (4, "a", 2, 1, 0, 1, 0, 3)]
    history = statement_loads.stored_statement_history(spark, out).select("code", "item", "value")
    assert rows_of(history) == [("a", "x", 1.0), ("a", "y", 3.0), ("a", "z", 5.0), ("b", "x", 5.0)]
