"""Column functions: values, periods, labels and text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corpfacts.functions.labels import (accounting_standard, canonical_basis, clean_item_label,
                                        clean_text, pad_code, strip_units, trim_space)
from corpfacts.functions.periods import any_month, is_estimate, korean_month, parse_day, slash_month
from corpfacts.functions.values import (is_marker, is_plain_decimal, parse_integer_or_zero,
                                        parse_value)

NBSP = "\u00a0"


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_value_keeps_plain_decimals_only(spark):
    values = ["1,234", "12.5%", "-7", "-", "", "N/A", "(-)", None, "1d", "NaN", "+3.25", " 5", ".5"]
    assert one_column(spark, values, parse_value) == [
        1234.0, 12.5, -7.0, None, None, None, None, None, None, None, 3.25, None, None]


def test_markers_and_decimals_are_disjoint(spark):
    values = ["-", " - ", "", "N/A", "(-)", "1.0", None, "x"]
    assert one_column(spark, values, is_marker) == [True, True, True, True, True, False, False, False]
    assert one_column(spark, values, is_plain_decimal) == [False, False, False, False, False, True,
                                                           False, False]


def test_zero_fill_keeps_the_sign(spark):
    assert one_column(spark, ["-", None, "-1,200", "", "3,400.9"], parse_integer_or_zero) == [
        0, 0, -1200, 0, 3400]


def test_month_labels(spark):
    values = ["2020/12", "2020.06(E)", "2019/12(P)", "2021년03월", "21년09월", "월", "2020/13", None]
    assert one_column(spark, values, any_month) == [
        dt.date(2020, 12, 1), dt.date(2020, 6, 1), dt.date(2019, 12, 1), dt.date(2021, 3, 1),
        dt.date(2021, 9, 1), None, None, None]
    assert one_column(spark, values[:3], slash_month)[1] == dt.date(2020, 6, 1)
    assert one_column(spark, ["2020/12"], korean_month) == [None]


def test_estimate_flag(spark):
    assert one_column(spark, ["2020/12(E)", "2020/06(P)", "2019/12", None], is_estimate) == [
        True, True, False, False]


def test_day_labels(spark):
    values = ["2024-01-05", "2024/01/05", "2024.01.05", "20240105", "2024-1-5", "junk"]
    assert one_column(spark, values, parse_day) == [dt.date(2024, 1, 5)] * 4 + [None, None]


def test_basis_spellings(spark):
    values = ["IFRS(연결)", "IFRS 연결", "GAAP개별", "IFRS별도", "별도", "연결 ", "연결별도", "기타", None]
    assert one_column(spark, values, canonical_basis) == [
        "연결", "연결", "별도", "별도", "별도", "연결", "연결", None, None]
    assert one_column(spark, values[:4], accounting_standard) == ["IFRS", "IFRS", "GAAP", "IFRS"]


def test_item_labels(spark):
    values = [f"{NBSP}{NBSP}매출액계산에 참여한 계정 펼치기", "  영업이익 ", f"가{NBSP}나", "EPS(원)"]
    assert one_column(spark, values, clean_item_label) == ["매출액", "영업이익", "나", "EPS(원)"]
    assert one_column(spark, ["PER(배)", "배당성향(%)", "BPS"], strip_units) == ["PER", "배당성향", "BPS"]


def test_text_cleaning(spark):
    raw = f" 동사는{NBSP}TV,패널,  칩\r\n 을\t만든다 "
    out = one_column(spark, [raw], lambda c: clean_text(c, remove_words=["동사는"], comma_space=True))
    assert out == ["TV, 패널, 칩 을만든다"]
    assert one_column(spark, [f"{NBSP} a b \n"], trim_space) == ["a b"]


def test_code_padding(spark):
    assert one_column(spark, ["7", "000007", "1234567", None], pad_code) == [
        "000007", "000007", "1234567", None]


def _plain_decimal(text):
    """The parsing rule written out in Python, for comparison."""
    import re
    if text is None:
        return None
    stripped = text.replace(",", "").replace("%", "")
    return float(stripped) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", stripped) else None


def test_parse_value_agrees_with_the_rule_on_generated_text(spark):
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.one_of(st.none(), st.text(alphabet="0123456789,.%-+ N/A()e", max_size=9)))
    def collect(text):
        samples.append(text)

    collect()
    samples += ["1" * 40, "-" + "9" * 30 + ".5"]
    got = one_column(spark, samples, parse_value)
    for text, value in zip(samples, got):
        assert value == _plain_decimal(text), text


def test_long_numbers_keep_their_digits(spark):
    values = ["0.123456789012", "0.00000000001", "1" + "0" * 30]
    assert one_column(spark, values, parse_value) == [0.123456789012, 1e-11, 1e30]


def test_whole_numbers_are_cut_not_rounded_and_never_overflow(spark):
    values = ["0.99999999999999", "-7.9", "12345678901234567890", "9223372036854775807"]
    assert one_column(spark, values, parse_integer_or_zero) == [0, -7, None, 9223372036854775807]
