"""Earnings, highlights and long-run figures with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from corpfacts.plans import earnings, indicators, ratios, statements
from tests.conftest import rows_of

DAYS = [dt.datetime(2024, 1, day) for day in range(1, 9)]
TRACKED = [{"list_name": "universe", "ordinal": 1, "code": "000001"}]


def metric(source, basis, period, item, value, load, frequency="연간", ordinal=0):
    return {"batch_id": load, "ordinal": ordinal, "loaded_at": DAYS[load], "source": source, "code": "000001",
            "basis": basis, "frequency": frequency, "period": period, "item": item, "value": value}


def test_surprises_take_the_last_forecast_before_the_first_report(spark, make_root):
    def crawl(load, period, value, item="영업이익", basis="IFRS연결", ordinal=0):
        return metric("", basis, period, item, value, load, "분기", ordinal)

    root = make_root({"earnings_crawls": [
        crawl(1, "2024.03(E)", "90"), crawl(2, "2024.03(E)", "-100"), crawl(2, "2024.03(E)", "1", ordinal=5),
        crawl(3, "2024.03(E)", "N/A"), crawl(4, "2024.03", "50"), crawl(5, "2024.03", "70"),
        crawl(6, "2024.03(E)", "60"), crawl(1, "2024.06(E)", "5"), crawl(4, "2024.09", "5"),
        crawl(1, "2024.03(E)", "0%", "ROE", "GAAP개별"), crawl(4, "2024.03", "8%", "ROE", "GAAP개별")]})
    month = dt.date(2024, 3, 1)
    assert rows_of(earnings.earnings_surprises(spark, root)) == [
        ("000001", "별도", "분기", month, "ROE", 0.0, 0.08, None, DAYS[1], DAYS[4]),
        ("000001", "연결", "분기", month, "영업이익", -100.0, 50.0, 1.5, DAYS[2], DAYS[4])]


def test_latest_earnings_come_from_one_spelling_of_the_basis(spark, make_root):
    root = make_root({"reference_lists": TRACKED, "metric_rows": [
        metric("earnings", "IFRS연결", "2023.12", "매출액", "10", 1),
        metric("earnings", "IFRS연결", "2023.12", "영업이익", "3", 1),
        metric("earnings", "GAAP연결", "2023.12", "매출액", "20", 2),
        metric("earnings", "IFRS연결", "2022.12", "매출액", "8", 1),
        metric("earnings", "IFRS연결", "2024.12(E)", "EPS(원)", "7", 1)]})
    assert rows_of(earnings.earnings_latest(spark, root)) == [
        ("000001", "_LY", "매출액", dt.date(2022, 12, 1), 8.0), ("000001", "_Y", "매출액", dt.date(2023, 12, 1), 20.0),
        ("000001", "_Y (E)", "EPS", dt.date(2024, 12, 1), 7.0)]


def test_spellings_of_a_basis_share_highlights_but_not_investment_ratios(spark, make_root):
    month = dt.date(2023, 12, 1)
    root = make_root({"reference_lists": TRACKED, "metric_rows": [
        metric("earnings", "IFRS연결", "2023.12", "매출액", "10", 1),
        *[metric(source, basis, "2023/12", item, value, load)
          for source, item in (("highlight", "ROE(%)"), ("investment", "EPS(원)"))
          for basis, value, load in (("IFRS(연결)", "5", 1), ("GAAP(연결)", "6", 2), ("IFRS(별도)", "7", 3))]]})
    assert rows_of(ratios.highlights(spark, root)) == [
        ("000001", "연결", "연간", "2023/12", month, False, "ROE(%)", 0.06)]
    assert rows_of(ratios.investment_ratios(spark, root)) == [
        ("000001", "연결", "GAAP(연결)", month, "EPS", 6.0), ("000001", "연결", "IFRS(연결)", month, "EPS", 5.0)]


def test_long_run_figures(spark, make_root):
    def saved(run, item, value):
        return {"snapshot_id": run, "kind": "five_year", "code": "000001", "item": item, "value": value}

    root = make_root({
        "reference_lists": TRACKED,
        "metric_rows": [metric("indicator", None, f"20{year}년12월", "PER", value, 1, "연환산")
                        for year, value in ((20, "1"), (21, "2"), (22, "4"), (23, "90"))],
        "indicator_snapshots": [saved("1", "5년PER", "9"), saved("2", "5년PER", "N/A"), saved("1", "5년ROE", "8"),
                                saved("2", "5년ROE", "7%")]})
    assert rows_of(indicators.long_term_indicators(spark, root)) == [
        ("000001", "5년PER", 9.0), ("000001", "5년ROE", 0.07), ("000001", "PER_10Q", 3.0),
        ("000001", "PER_최근연환산", 90.0)]


def test_wide_statements_tell_equal_labels_apart(spark, make_root):
    def line(order, item, value):
        return {"batch_id": 1, "ordinal": order, "loaded_at": DAYS[1], "code": "000001", "statement": "손익계산서",
                "basis": "연결", "frequency": "연간", "period": "2023/12", "item": item, "item_order": order, "value": value}

    root = make_root({"reference_lists": TRACKED,
                      "statement_rows": [line(0, "매출액", "9"), line(1, "기타", "2"), line(4, "기타", "3")]})
    wide = statements.statement_wide(spark, root)
    assert wide.columns[5:] == ["기타 1", "기타 4", "매출액"]
    assert rows_of(wide) == [("000001", "손익계산서", "연결", "연간", dt.date(2023, 12, 1), 2.0, 3.0, 9.0)]
