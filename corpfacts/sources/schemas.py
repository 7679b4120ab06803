"""Declared schemas of the raw tables, so reads never infer types.

Numbers, periods and day labels arrive as text and stay text here; the
cleaning jobs parse them.
"""

from pyspark.sql import types as T

S, L, I, TS, D, DB = (T.StringType(), T.LongType(), T.IntegerType(),
                      T.TimestampType(), T.DateType(), T.DoubleType())


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS = {
    "listings": _schema(
        ("batch_id", L), ("ordinal", L), ("loaded_at", TS), ("source", S),
        ("code", S), ("corp_code", S), ("name", S), ("market", S),
        ("corp_cls", S), ("status", S), ("industry_code", S), ("industry", S),
        ("products", S), ("listed_on", S), ("fiscal_month", S), ("region", S),
        ("shares", S), ("par_value", S)),
    "reference_lists": _schema(
        ("list_name", S), ("ordinal", L), ("code", S), ("field", S),
        ("new_value", S), ("day", D)),
    "industry_tree": _schema(
        ("level1_code", S), ("level1_name", S), ("level2_code", S),
        ("level2_name", S), ("level3_code", S), ("level3_name", S),
        ("level4_code", S), ("level4_name", S), ("level5_code", S),
        ("level5_name", S), ("note", S)),
    "memberships": _schema(
        ("batch_id", L), ("ordinal", L), ("kind", S), ("group_name", S),
        ("group_note", S), ("code", S), ("member_name", S), ("member_note", S)),
    "statement_rows": _schema(
        ("batch_id", L), ("ordinal", L), ("loaded_at", TS), ("code", S),
        ("statement", S), ("basis", S), ("frequency", S), ("period", S),
        ("item", S), ("item_order", I), ("value", S)),
    "metric_rows": _schema(
        ("batch_id", L), ("ordinal", L), ("loaded_at", TS), ("source", S),
        ("code", S), ("basis", S), ("frequency", S), ("period", S),
        ("group_label", S), ("item", S), ("channel", S), ("value", S)),
    "indicator_snapshots": _schema(
        ("snapshot_id", S), ("kind", S), ("code", S), ("item", S), ("value", S)),
    "market_files": _schema(
        ("file_name", S), ("line_no", L), ("kind", S), ("trade_date", S),
        ("code", S), ("name", S), ("close", S), ("change", S), ("volume", S),
        ("inst_buy", S), ("inst_sell", S), ("inst_net", S), ("foreign_buy", S),
        ("foreign_sell", S), ("foreign_net", S), ("eps", S), ("per", S),
        ("bps", S), ("pbr", S), ("dividend", S), ("dividend_yield", S),
        ("high_price", S)),
    "price_bars": _schema(
        ("batch_id", L), ("code", S), ("trade_date", D), ("open", DB),
        ("high", DB), ("low", DB), ("close", DB), ("volume", DB)),
    "company_texts": _schema(
        ("code", S), ("kind", S), ("section", S), ("as_of", S), ("title", S),
        ("body", S), ("exchange_sector", S), ("fics_sector", S),
        ("loaded_at", TS)),
    "web_pages": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "company_pages": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "earnings_crawls": _schema(
        ("batch_id", L), ("ordinal", L), ("loaded_at", TS), ("code", S),
        ("basis", S), ("frequency", S), ("period", S), ("item", S), ("value", S)),
    "download_files": _schema(
        ("file_id", L), ("file_name", S), ("content", S)),
}
