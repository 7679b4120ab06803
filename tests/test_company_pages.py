"""Fact tables of company pages, on small pages written for the tests."""

from __future__ import annotations

import datetime as dt

from corpfacts.plans import publish
from corpfacts.sources.sinks import read_current
from tests.conftest import rows_of

PAGE = "page_id long, url string, fetched_at timestamp, html string"
T = dt.datetime(2024, 5, 1, 12, 30)


def frame(spark, *pages):
    return spark.createDataFrame(
        [(at, f"https://s.test/company/{address}", T, f"<html><body>{body}</body></html>")
         for at, (address, body) in enumerate(pages, 1)], PAGE)


def in_order(df, *columns):
    return [tuple(row) for row in df.orderBy("page_id", "ordinal").select(*columns).collect()]


# The second row leaves out closing tags, as HTML allows.
STATEMENT = ("statements?code=A000123&basis=B",
             "<div id='divSonikQ'><table><thead><tr><th>IFRS(별도)<th>2024/03<th>전년동기<th>전년동기(%)</thead><tbody>"
             "<tr><th><div>&nbsp;매출액<a href='#'>계산에 참여한 계정 펼치기</a></div></th><td>1,0</td><td></td><td>5</td></tr>"
             "<tr><th>기타<td>-<td>7<td>8</table></div>"
             "<div id='divCashY'><table><tr><th>x</th><th>2023/12</th></tr><tr><th>기타</th><td>3</td></tr></table></div>"
             "<div id='other'><table><tr><th>x</th><th>2023/12</th></tr><tr><th>기타</th><td>9</td></tr></table></div>")


INDICATORS = ("indicators?code=A000123",
              "<div id='indexTable2'><table><tr><th>지표</th><th>2024.09월</th><th>2023.12월</th></tr>"
              "<tr><th>PER</th><td>N/A</td><td>8.1</td></tr></table></div>"
              "<div class='box item-data1'><table><tr><th>ROE = ROS * S/A * A/E</th><th>PBR</th></tr>"
              "<tr><td>8%=(4%)*(1)*(2)</td><td>(-)</td></tr><tr><th>PER</th></tr><tr><td>7</td></tr></table></div>"
              "<div class='item-data2'><table><tr><th>5년PER</th></tr><tr><td>13</td></tr></table></div>")


def test_pages_load_into_histories_and_snapshots(spark, make_root, tmp_path):
    pages = [row.asDict() for row in frame(spark, STATEMENT, INDICATORS).collect()]
    broken = {"page_id": 9, "url": "https://s.test/company/statements?code=A000123", "fetched_at": T, "html": "<html>"}
    root = make_root({"company_pages": [*pages, broken],
                      "reference_lists": [{"list_name": "universe", "ordinal": 1, "code": "000123"}]})
    out = str(tmp_path / "out")
    publish.load_company_pages(spark, root, out)
    history = read_current(spark, f"{out}/statement_history").select("period", "item", "value")
    assert rows_of(history) == [(dt.date(2023, 3, 1), "기타", 7.0), (dt.date(2023, 12, 1), "기타", 3.0),
                                (dt.date(2024, 3, 1), "매출액", 10.0)]
    assert rows_of(read_current(spark, f"{out}/company_page_rejects").select("page_id", "reason")) == [(9, "truncated")]
    saved = spark.read.parquet(f"{out}/indicator_snapshots")
    assert rows_of(saved.select("snapshot_id", "kind", "item")) == [
        ("20240501_1230", "five_year", "5년PER"), ("20240501_1230", "recent", "DuPont ROE"),
        ("20240501_1230", "recent", "PER")]
