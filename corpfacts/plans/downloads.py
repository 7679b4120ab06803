"""Whole CSV files as downloaded, read into market lines.

Each file brings its own header and column order, so lines are split first and their fields
then looked up by the name in the header.  Lines with more or fewer fields than the header go
to a table of rejects.  All of it is column expressions; a file is one row until its lines
are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.functions.labels import trim_space
from corpfacts.plans.market import FLOW_FILE_CODE
from corpfacts.sources.tables import read_table

BYTE_ORDER_MARK = "\ufeff"
# A field behind a comma: in quotes, which are doubled inside, or up to the next comma.
FIELD = r',("(?:[^"]|"")*(?:"|$)|[^,]*)'

# Column of the trading day in flow and valuation files; it tells them apart.
FLOW_DAY, VALUATION_DAY = "년/월/일", "일자"
# Unit of share counts, left out of headers.
SHARES_UNIT = "(주)"

# Headers: code, name, closing price, change, volume, institutions' and foreigners' purchases,
# sales and net purchases, valuation figures, dividend per share and dividend yield.
HEADERS = {
    "code": "종목코드", "name": "종목명", "close": "종가", "change": "대비", "volume": "거래량",
    "inst_buy": "기관_매수량", "inst_sell": "기관_매도량", "inst_net": "기관_순매수",
    "foreign_buy": "외국인_매수량", "foreign_sell": "외국인_매도량", "foreign_net": "외국인_순매수",
    "eps": "EPS", "per": "PER", "bps": "BPS", "pbr": "PBR",
    "dividend": "주당배당금", "dividend_yield": "배당수익률",
}


def download_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "download_files")


def read_download_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_id, file_name, content) of all files in a folder, as UTF-8 text."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.xxhash64("_metadata.file_path").alias("file_id"),
                        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _fields(line: Column) -> Column:
    """Fields of a CSV line without their quotes."""
    def plain(field: Column) -> Column:
        inner = F.regexp_replace(field, r'^"|"$', "")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def file_lines(files: DataFrame) -> DataFrame:
    """(file_id, file_name, line_no, header, line, fields) of all data lines.

    Lines are numbered from 1 and blank ones are left out.  ``header`` holds the names of
    the columns without their unit.
    """
    text = F.replace("content", F.lit(BYTE_ORDER_MARK), F.lit(""))
    lines = F.filter(F.split(text, "\r?\n"), lambda line: trim_space(line) != "")
    names = F.transform(_fields(F.get("lines", F.lit(0))),
                        lambda name: trim_space(F.replace(name, F.lit(SHARES_UNIT), F.lit(""))))
    return (files.select("file_id", "file_name", lines.alias("lines")).where(F.size("lines") > 1)
            .select("file_id", "file_name", names.alias("header"), F.posexplode("lines").alias("at", "line"))
            .where(F.col("at") > 0)
            .select("file_id", "file_name", F.col("at").cast("long").alias("line_no"), "header", "line",
                    _fields(F.col("line")).alias("fields")))


def _value(name: str) -> Column:
    """The field under a header; null where the field is empty or the column missing."""
    at = F.array_position("header", name)
    return F.when(at > 0, F.nullif(F.get("fields", at.cast("int") - 1), F.lit("")))


def market_file_import_from(files: DataFrame) -> DataFrame:
    """Market lines of whole files, all fields as text."""
    kind = (F.when(F.array_contains("header", FLOW_DAY), "flows")
            .when(F.array_contains("header", VALUATION_DAY), "valuation"))
    day = F.coalesce(_value(FLOW_DAY), F.replace(_value(VALUATION_DAY), F.lit("/"), F.lit("")))
    values = {name: _value(header) for name, header in HEADERS.items()}
    values["code"] = F.when(F.col("kind") == "flows", F.regexp_extract("file_name", FLOW_FILE_CODE, 1)).otherwise(
        values["code"])
    return (file_lines(files).where(F.size("fields") == F.size("header"))
            .withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("file_id", "line_no", "file_name", "kind", day.alias("trade_date"),
                    *[value.alias(name) for name, value in values.items()]))


def market_file_rejects_from(files: DataFrame) -> DataFrame:
    """Lines whose number of fields differs from the header's."""
    return (file_lines(files).where(F.size("fields") != F.size("header"))
            .select("file_id", "line_no", "file_name", F.size("fields").alias("n_fields"),
                    F.size("header").alias("n_columns"), "line"))


def market_file_import(spark: SparkSession, root: str) -> DataFrame:
    """Stored investor-flow and valuation files as market lines."""
    return market_file_import_from(download_files(spark, root))


def market_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Broken lines of stored files."""
    return market_file_rejects_from(download_files(spark, root))
