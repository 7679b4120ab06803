"""Company texts: descriptions, business summaries, narratives, bullets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.functions.labels import clean_text
from corpfacts.functions.periods import dotted_day_in, slash_month
from corpfacts.operators.history import pick_per_key
from corpfacts.operators.text import explode_bullets, split_name_detail
from corpfacts.sources.tables import read_table

# Boilerplate opening of company descriptions ("the company ...").
DESCRIPTION_BOILERPLATE = "동사는"

# Market words that prefix an exchange sector label: KOSPI, KOSDAQ.
SECTOR_MARKET_PREFIX = r"^(코스피|코스닥) "

# Narrative sections holding bullet lists: main products, raw materials.
BULLET_SECTIONS = {"주요제품": "product", "원재료": "material"}

NEWEST = (("loaded_at", "desc"),)


def _texts(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, "company_texts").where(F.col("kind") == kind)


TEXT_COLUMNS = ["code", "kind", "section", "as_of", "title", "body", "exchange_sector",
                "fics_sector", "loaded_at"]
# Order among text rows: newest load, then the fields themselves, so equal
# load times still give one deterministic winner.
TEXT_ORDER = NEWEST + tuple((c, "desc") for c in ["as_of", "title", "body", "exchange_sector",
                                                   "fics_sector"])
TEXT_KEYS = {"description": ["code"], "summary": ["code"], "narrative": ["code", "section"]}


def text_history_from(rows: DataFrame, kind: str) -> DataFrame:
    """Newest raw text row per key of ``kind``; ``rows`` are loaded or stored rows."""
    keys = TEXT_KEYS[kind]
    return pick_per_key(rows.where(F.col("kind") == kind).select(*TEXT_COLUMNS), keys,
                        TEXT_ORDER, TEXT_COLUMNS)


def company_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Latest description per company, cleaned of layout characters and boilerplate."""
    return company_descriptions_from(_texts(spark, root, "description"))


def company_descriptions_from(rows: DataFrame) -> DataFrame:
    latest = text_history_from(rows, "description")
    return latest.select(
        "code",
        clean_text(F.col("body"), remove_words=[DESCRIPTION_BOILERPLATE],
                   comma_space=True).alias("description"),
        "loaded_at")


def business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest business summary per company: date, title, body and sector.

    The sector is the exchange sector without its market word, falling back
    to the FICS sector when the exchange sector is missing or blank.
    """
    return business_summary_from(_texts(spark, root, "summary"))


def business_summary_from(rows: DataFrame) -> DataFrame:
    latest = text_history_from(rows, "summary")
    exchange = F.trim(F.regexp_replace("exchange_sector", SECTOR_MARKET_PREFIX, ""))
    return latest.select(
        "code",
        dotted_day_in("as_of").alias("as_of"),
        clean_text("title").alias("title"),
        clean_text("body").alias("body"),
        F.when(exchange.isNull() | (exchange == ""), F.col("fics_sector"))
         .otherwise(exchange).alias("sector"))


def latest_narratives(spark: SparkSession, root: str) -> DataFrame:
    """Newest raw narrative row per company and section."""
    return text_history_from(_texts(spark, root, "narrative"), "narrative")


def narratives(spark: SparkSession, root: str) -> DataFrame:
    """Dated narrative sections per company, newest text per section."""
    return narratives_from(_texts(spark, root, "narrative"))


def narratives_from(rows: DataFrame) -> DataFrame:
    return text_history_from(rows, "narrative").select(
        "code", "section", slash_month("as_of").alias("as_of"),
        clean_text("body").alias("body"))


def product_bullets(spark: SparkSession, root: str) -> DataFrame:
    """Products and raw materials per company, one row per ``▷`` bullet."""
    kinds = F.create_map(*[F.lit(x) for pair in BULLET_SECTIONS.items() for x in pair])
    sections = (latest_narratives(spark, root)
                .where(F.col("section").isin(list(BULLET_SECTIONS)))
                .select("code", kinds[F.col("section")].alias("kind"), "body"))
    return explode_bullets(sections, "body").select("code", "kind", "position", "bullet")


def product_details(spark: SparkSession, root: str) -> DataFrame:
    """Bullets split into a name and a detail (``패널: TV용``, ``필름(30%)``)."""
    return (split_name_detail(product_bullets(spark, root), "bullet")
            .select("code", "kind", "position", "name", "detail"))


def company_sections(spark: SparkSession, root: str, sections: dict) -> DataFrame:
    """One text column per narrative section, for companies having all of them.

    ``sections`` maps a section heading to its output column.
    """
    wanted = narratives(spark, root).where(F.col("section").isin(list(sections)))
    pivoted = wanted.groupBy("code").pivot("section", list(sections)).agg(F.max("body"))
    complete = pivoted
    for heading in sections:
        complete = complete.where(F.col(heading).isNotNull())
    return complete.select("code", *[F.col(h).alias(c) for h, c in sections.items()])

