"""Jobs on small hand-built raw tables, one case per tricky rule."""

from __future__ import annotations

import datetime as dt

from corpfacts.plans import (companies, earnings, indicators, market, ratios, statements,
                             texts)
from tests.conftest import data_dir, rows_of

T = dt.datetime(2024, 3, 1)


def universe(*codes):
    return [{"list_name": "universe", "ordinal": i, "code": c} for i, c in enumerate(codes)]


def statement(code, value, day, batch, ordinal=0, basis="연결", item="매출액", period="2020/12"):
    return {"batch_id": batch, "ordinal": ordinal, "loaded_at": T + dt.timedelta(days=day),
            "code": code, "statement": "손익계산서", "basis": basis, "frequency": "연간",
            "period": period, "item": item, "item_order": 0, "value": value}


def test_statement_history_newest_load_and_missing_values(spark, make_root):
    root = make_root({
        "reference_lists": universe("000001"),
        "statement_rows": [
            statement("000001", "100", 0, 1),
            statement("000001", "-", 2, 3),            # a blank later load keeps the old value
            statement("000001", "1,100.5", 1, 2, basis="GAAP연결"),
            statement("000002", "5", 0, 1),            # not tracked
        ]})
    got = rows_of(statements.statement_history(spark, root).select("code", "basis", "value", "batch_id"))
    assert got == [("000001", "연결", 1100.5, 2)]


def test_restatements_pair_consecutive_loads(spark, make_root):
    root = make_root({
        "reference_lists": universe("000001"),
        "statement_rows": [statement("000001", "100", 0, 1), statement("000001", "100", 1, 2),
                           statement("000001", "90", 2, 3), statement("000001", "95", 2, 3, ordinal=9)]})
    got = rows_of(statements.restated_values(spark, root)
                  .select("old_batch_id", "new_batch_id", "old_value", "new_value"))
    assert got == [(2, 3, 100.0, 90.0)]


def metric(source, code, item, value, period, day=0, batch=1, ordinal=0, basis="IFRS연결",
           frequency="연간", **extra):
    row = {"batch_id": batch, "ordinal": ordinal, "loaded_at": T + dt.timedelta(days=day),
           "source": source, "code": code, "basis": basis, "frequency": frequency,
           "period": period, "item": item, "value": value}
    row.update(extra)
    return row


def test_actual_replaces_forecast_and_primary_basis_tie(spark, make_root):
    root = make_root({
        "reference_lists": universe("000001"),
        "metric_rows": [
            metric("earnings", "000001", "매출액", "100", "2020.12(E)", day=0, batch=1),
            metric("earnings", "000001", "ROE(%)", "10", "2020.12(E)", day=0, batch=1, ordinal=1),
            metric("earnings", "000001", "매출액", "120", "2020.12", day=1, batch=2),
            metric("earnings", "000001", "매출액", "7", "2020.12", day=1, batch=2, basis="IFRS별도",
                   frequency="분기", ordinal=3),
        ]})
    series = earnings.earnings_series(spark, root)
    got = rows_of(series.where("basis = '연결'").select("item", "is_estimate", "value"))
    assert got == [("매출액", False, 120.0)]
    assert rows_of(earnings.primary_basis(spark, root)) == [("000001", "연결")]


def test_partial_years_are_dropped_among_the_two_newest(spark, make_root):
    rows = [metric("indicator", "000001", "PER", "10", p, basis=None) for p in
            ["2020년06월", "2019년12월", "2018년03월"]]
    root = make_root({
        "metric_rows": rows,
        "listings": [{"batch_id": 1, "ordinal": 0, "loaded_at": T, "source": "corp_list",
                      "code": "000001", "name": "x", "fiscal_month": "12월"}]})
    got = rows_of(indicators.indicator_series(spark, root).select("period"))
    assert got == [(dt.date(2018, 3, 1),), (dt.date(2019, 12, 1),)]


def test_prior_year_items_are_restated_and_averaged(spark, make_root):
    root = make_root({
        "reference_lists": universe("000001"),
        "metric_rows": [
            metric("ratio", "000001", "매출액(-1Y)", "90", "2020/03", frequency="분기"),
            metric("ratio", "000001", "매출액", "100", "2019/03", frequency="분기", ordinal=1),
            metric("ratio", "000001", "ROE", "12", "2019/03", frequency="분기", ordinal=2),
            metric("ratio", "000001", "매출액(연율화)", "500", "2019/03", frequency="분기", ordinal=3),
            metric("ratio", "000001", "부채비율", "0", "2019/03", frequency="분기", ordinal=4),
            metric("earnings", "000001", "EPS", "1", "2020.12")]})
    got = rows_of(ratios.ratio_series(spark, root).select("period", "item", "value"))
    assert got == [(dt.date(2019, 3, 1), "ROE", 0.12), (dt.date(2019, 3, 1), "매출액", 95.0),
                   (dt.date(2019, 3, 1), "매출액(연율화)", 500.0)]


def test_export_split_half_and_half_and_blank_loads(spark, make_root):
    base = dict(basis="연결", frequency=None)
    root = make_root({
        "reference_lists": universe("000001", "000002"),
        "metric_rows": [
            metric("export", "000001", "패널", "50", "2020/12", channel="내수", group_label="제품", **base),
            metric("export", "000001", "패널", "50", "2020/12", channel="수출", group_label="제품",
                   ordinal=1, **base),
            metric("export", "000002", "칩", "-", "2020/12", channel="내수", group_label="제품", **base),
            metric("export", "000002", "칩", "", "2020/12", channel="수출", group_label="제품",
                   ordinal=1, **base),
            metric("earnings", "000001", "EPS", "1", "2020.12"),
            metric("earnings", "000002", "EPS", "1", "2020.12")]})
    got = rows_of(ratios.export_split(spark, root).select("code", "product", "domestic_share",
                                                          "export_share"))
    assert got == [("000001", "패널", 0.5, 0.5), ("000002", "칩", 0.0, 0.0)]


def test_sales_mix_stops_at_the_total_line(spark, make_root):
    rows = [metric("sales_mix", "000001", item, v, "2020/12", ordinal=i, basis=None, frequency=None)
            for i, (item, v) in enumerate([("A", "60"), ("B", "30"), ("기타(계)", "100"), ("C", "5")])]
    rows.append(metric("sales_mix", "000001", "Z", "1", "2019/12", ordinal=9, basis=None, frequency=None))
    root = make_root({"metric_rows": rows})
    assert rows_of(ratios.sales_mix(spark, root).select("product", "share")) == [("A", 0.6), ("B", 0.3)]


def test_missing_trade_days(spark, make_root):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    lists = [{"list_name": "calendar", "ordinal": i, "day": d} for i, d in enumerate(days)]
    lists += [{"list_name": "holidays", "ordinal": 10 + i, "day": days[3]} for i in range(2)]
    root = make_root({"reference_lists": lists,
                      "market_files": [{"file_name": "valuation_20240102.csv", "line_no": 1,
                                        "kind": "valuation", "trade_date": "20240102"}]})
    got = [r[0] for r in market.missing_trade_days(spark, root).collect()]
    assert got == [days[4], days[2]]


def test_industry_levels(spark, make_root):
    registry = [{"batch_id": 1, "ordinal": i, "loaded_at": T, "source": "registry", "code": f"00000{i}",
                 "name": "n", "corp_cls": "Y", "status": "000", "industry_code": c, "fiscal_month": "12"}
                for i, c in enumerate(["26", "261", "2612", "26121", "999"])]
    tree = [{"level1_code": "C", "level1_name": "제조업", "level2_code": "26", "level2_name": "전자",
             "level3_code": "261", "level3_name": "반도체(메모리)", "level4_code": "2612",
             "level4_name": "칩", "level5_code": "26121", "level5_name": "D램", "note": "n"}]
    root = make_root({"listings": registry, "industry_tree": tree})
    got = rows_of(companies.industry_classes(spark, root))
    assert got == [
        ("000001", "261", 3, "제조업", "전자", "반도체", None, None),
        ("000002", "2612", 4, "제조업", "전자", "반도체", "칩", None),
        ("000003", "26121", 5, "제조업", "전자", "반도체", "칩", "D램"),
        ("000004", "999", 3, None, None, None, None, None)]


def test_dupont_split_is_read_not_recomputed(spark, make_root):
    snaps = [{"snapshot_id": "20240101_0900", "kind": "recent", "code": "000001",
              "item": "DuPont ROE", "value": "12.0%=(8.0%)*(0.75)*(2.00)"},
             {"snapshot_id": "20230101_0900", "kind": "recent", "code": "000001", "item": "PER",
              "value": "9"},
             {"snapshot_id": "20240101_0900", "kind": "recent", "code": "000001", "item": "PER",
              "value": "N/A"}]
    root = make_root({"indicator_snapshots": snaps})
    got = rows_of(indicators.dupont_snapshot(spark, root).select("item", "value"))
    assert got == [("A/E_r", 2.0), ("ROE_r", 0.12), ("ROS_r", 8.0), ("S/A_r", 0.75)]


def test_sections_require_all_headings(spark, make_root):
    texts_rows = [{"code": "A", "kind": "narrative", "section": s, "as_of": "2024.01", "body": "x",
                   "loaded_at": T} for s in ("s1", "s2")]
    texts_rows.append({"code": "B", "kind": "narrative", "section": "s1", "as_of": "2024.01",
                       "body": "y", "loaded_at": T})
    root = make_root({"company_texts": texts_rows})
    got = rows_of(texts.company_sections(spark, root, {"s1": "one", "s2": "two"}))
    assert got == [("A", "x", "x")]


def test_history_as_of_does_not_move_with_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    counts = []
    try:
        for name in ("UTC", "Asia/Seoul"):
            spark.conf.set("spark.sql.session.timeZone", name)
            counts.append(statements.statement_history_as_of(spark, data_dir("sf0.001")).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0] == counts[1] > 0
