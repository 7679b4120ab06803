"""Company dimension jobs: listings, registry, sectors, groups, master, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.functions.labels import clean_text, cut_before, pad_code, recode, trim_space
from corpfacts.functions.periods import parse_day
from corpfacts.functions.values import digits_number
from corpfacts.operators.history import LOAD_ORDER, pick_per_key
from corpfacts.operators.joins import exclude
from corpfacts.operators.text import join_labels
from corpfacts.plans.common import exclusions, reference_list
from corpfacts.plans.texts import business_summary, company_descriptions, company_sections
from corpfacts.sources.tables import read_table

# Markets of the exchange listing: main board, growth board, KONEX.
LISTED_MARKETS = ["KOSPI", "KOSDAQ", "코넥스"]
KONEX = "코넥스"

# Registry corporation class to market: Y main board, K growth board, N KONEX.
REGISTRY_MARKETS = {"Y": "KOSPI", "K": "KOSDAQ", "N": "코넥스"}

# Registry status of a normally listed filer.
REGISTRY_OK_STATUS = "000"

# Industry group name meaning "other", which has no representative member.
OTHER_GROUP = "기타"

# Par value text of shares without a par value.
NO_PAR = "무액면"

# Narrative sections shown on the company profile, by output column.
PROFILE_SECTIONS = {"사업개요": "business_overview", "주요제품": "main_products",
                    "원재료": "raw_materials", "실적코멘트": "earnings_comment"}


def _listing_source(spark: SparkSession, root: str, source: str) -> DataFrame:
    return read_table(spark, root, "listings").where(F.col("source") == source)


def _newest_per_code(df: DataFrame) -> DataFrame:
    return pick_per_key(df, ["code"], LOAD_ORDER)


def exchange_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes that appear in the exchange listing feed."""
    return (_listing_source(spark, root, "exchange").select("code")
            .where(F.col("code").isNotNull()).distinct())


def listings_master(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per listed company: exchange listing joined to the corporate list."""
    exchange = _newest_per_code(
        _listing_source(spark, root, "exchange")
        .where(F.col("code").isNotNull() & F.col("market").isin(LISTED_MARKETS)))
    corp = _newest_per_code(_listing_source(spark, root, "corp_list")
                            .where(F.col("code").isNotNull()))
    e, c = exchange.alias("e"), corp.alias("c")
    return e.join(c, F.col("e.code") == F.col("c.code"), "inner").select(
        F.col("e.code").alias("code"),
        F.concat(F.col("e.market"), F.col("e.code")).alias("company_key"),
        trim_space(F.col("e.name")).alias("name"),
        F.col("e.market").alias("market"),
        pad_code(F.col("e.industry_code")).alias("industry_code"),
        F.col("e.industry").alias("industry"),
        clean_text(F.col("c.products"), comma_space=True).alias("products"),
        parse_day(F.col("c.listed_on")).alias("listed_on"),
        digits_number(F.col("c.fiscal_month")).cast("int").alias("fiscal_month"),
        F.col("c.region").alias("region"),
        digits_number(F.col("e.shares")).alias("shares"),
        F.when(F.trim(F.col("e.par_value")) != NO_PAR,
               digits_number(F.col("e.par_value"))).alias("par_value"))


def registry_companies(spark: SparkSession, root: str) -> DataFrame:
    """Listed filers from the filing registry, market and industry level decoded."""
    newest = _newest_per_code(_listing_source(spark, root, "registry"))
    code_len = F.length("industry_code")
    return (newest
            .where(F.col("code").isNotNull()
                   & (F.col("status") == REGISTRY_OK_STATUS)
                   & F.col("corp_cls").isin(list(REGISTRY_MARKETS)))
            .select("code", "corp_code",
                    trim_space(F.col("name")).alias("name"),
                    recode("corp_cls", REGISTRY_MARKETS).alias("market"),
                    "industry_code",
                    F.when(code_len.isin(3, 4, 5), code_len).cast("int").alias("industry_level"),
                    digits_number("fiscal_month").cast("int").alias("fiscal_month")))


def sector_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sector and settlement month of listed companies from the sector feed."""
    feed = (_listing_source(spark, root, "sector_feed")
            .where(F.col("fiscal_month").isNotNull() & (F.trim("fiscal_month") != ""))
            .withColumn("code", pad_code(F.col("code"))))
    return (_newest_per_code(feed).where(F.col("code").isNotNull())
            .select("code", "industry",
                    digits_number("fiscal_month").cast("int").alias("fiscal_month")))


def _group_lines(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return (read_table(spark, root, "memberships")
            .where((F.col("kind") == kind) & F.col("code").isNotNull())
            .withColumn("group", trim_space(F.col("group_name"))))


def theme_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company and theme pairs, with the first batch that showed them."""
    lines = _group_lines(spark, root, "theme").join(
        exchange_codes(spark, root), "code", "left_semi")
    return (lines.groupBy("code", F.col("group").alias("theme"))
            .agg(F.min("batch_id").alias("first_seen_batch")))


def theme_lists(spark: SparkSession, root: str) -> DataFrame:
    """One comma-joined theme list per company, in order of first appearance."""
    lines = _group_lines(spark, root, "theme").join(
        exchange_codes(spark, root), "code", "left_semi")
    pairs = (lines.groupBy("code", F.col("group").alias("theme"))
             .agg(F.min(F.struct("batch_id", "ordinal")).alias("_first")))
    listed = join_labels(pairs, ["code"], "theme", ["_first"], alias="themes")
    counts = pairs.groupBy("code").agg(F.count("*").cast("int").alias("theme_count"))
    return listed.join(counts, "code")


def industry_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company and industry-group pairs from industry pages."""
    lines = _group_lines(spark, root, "industry").join(
        exchange_codes(spark, root), "code", "left_semi")
    return lines.select("code", F.col("group").alias("industry")).distinct()


def industry_representatives(spark: SparkSession, root: str) -> DataFrame:
    """First listed member of each industry group (not the "other" group)."""
    lines = _group_lines(spark, root, "industry").where(F.col("group") != OTHER_GROUP)
    return (lines.groupBy(F.col("group").alias("industry"))
            .agg(F.min_by("code", F.struct("batch_id", "ordinal")).alias("code")))


def _overrides(spark: SparkSession, root: str) -> DataFrame:
    """Newest hand-kept override per (code, field), one column per field."""
    rows = (reference_list(spark, root, "overrides")
            .where(F.col("code").isNotNull() & F.col("field").isNotNull()))
    newest = rows.groupBy("code", "field").agg(F.max_by("new_value", "ordinal").alias("v"))
    return (newest.groupBy("code")
            .pivot("field", ["name", "industry", "fiscal_month"])
            .agg(F.first("v"))
            .select("code", F.col("name").alias("_o_name"),
                    F.col("industry").alias("_o_industry"),
                    F.col("fiscal_month").alias("_o_fiscal_month")))


def company_master(spark: SparkSession, root: str) -> DataFrame:
    """Listed companies enriched with groups, themes, texts and registry data.

    KONEX companies and excluded codes are left out; hand-kept overrides are
    applied last.
    """
    base = exclude(listings_master(spark, root).where(F.col("market") != KONEX),
                   exclusions(spark, root), ["code"])
    group = (industry_memberships(spark, root).groupBy("code")
             .agg(F.min("industry").alias("industry_group")))
    themes = theme_lists(spark, root).select("code", "themes")
    desc = company_descriptions(spark, root).select("code", "description")
    registry = registry_companies(spark, root).select(
        "code", "corp_code", F.col("industry_code").alias("registry_industry_code"))
    summary = business_summary(spark, root).select("code", F.col("sector").alias("summary_sector"))
    joined = (base.drop("corp_code")
              .join(group, "code", "left").join(themes, "code", "left")
              .join(desc, "code", "left").join(registry, "code", "left")
              .join(summary, "code", "left")
              .join(_overrides(spark, root), "code", "left"))
    own_industry = F.when(F.trim("industry") != "", F.col("industry"))
    return joined.select(
        "code", "company_key",
        F.coalesce("_o_name", "name").alias("name"),
        "market",
        F.coalesce(F.col("_o_industry"), own_industry, F.col("industry_group")).alias("industry"),
        "industry_group", "themes", "description",
        F.coalesce(digits_number("_o_fiscal_month").cast("int"),
                   F.col("fiscal_month")).alias("fiscal_month"),
        "corp_code", "registry_industry_code", "summary_sector",
        "listed_on", "region")


def industry_peers(spark: SparkSession, root: str) -> DataFrame:
    """Names of each industry's companies, joined in ascending code order."""
    master = company_master(spark, root).where(F.col("industry").isNotNull())
    names = join_labels(master, ["industry"], "name", ["code"], alias="names")
    counts = master.groupBy("industry").agg(F.count("*").alias("company_count"))
    return counts.join(names, "industry", "left").select("industry", "company_count", "names")


def _tree_levels(spark: SparkSession, root: str) -> DataFrame:
    """The industry tree as one row per (level, code) with its path of names.

    Levels 3, 4 and 5 are the ones a registry code can match; names deeper
    than the matched level are null, and qualifiers in ``(...)`` are cut.
    """
    tree = read_table(spark, root, "industry_tree")
    name = lambda i: F.trim(cut_before(F.col(f"level{i}_name"), "("))
    levels = []
    for level in (3, 4, 5):
        levels.append(tree.select(
            F.lit(level).alias("level"), F.col(f"level{level}_code").alias("tree_code"),
            *[(name(i) if i <= level else F.lit(None).cast("string")).alias(f"level{i}_name")
              for i in range(1, 6)],
            (F.col("note") if level == 5 else F.lit(None).cast("string")).alias("industry_note")))
    union = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return union.groupBy("level", "tree_code").agg(
        *[F.min(f"level{i}_name").alias(f"level{i}_name") for i in range(1, 6)],
        F.min("industry_note").alias("industry_note"))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    registry = registry_companies(spark, root).select("code", "industry_code")
    sized = (registry.withColumn("level", F.length("industry_code").cast("int"))
             .where(F.col("level").isin(3, 4, 5)))
    tree = _tree_levels(spark, root)
    return sized.join(tree, (sized.level == tree.level)
                      & (sized.industry_code == tree.tree_code), "left").select(
        sized.code, sized.industry_code, sized.level,
        *[tree[f"level{i}_name"] for i in range(1, 6)], tree.industry_note)


def industry_classes(spark: SparkSession, root: str) -> DataFrame:
    """Five-level industry path per company from its registry industry code."""
    return _classified(spark, root).drop("industry_note")


def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """Company master with its industry path, narrative sections and industry note."""
    master = company_master(spark, root).select("code", "name", "market", "industry")
    classes = _classified(spark, root)
    sections = company_sections(spark, root, PROFILE_SECTIONS)
    return (master.join(classes, "code", "inner")
            .join(sections, "code", "left")
            .select("code", "name", "market", "industry",
                    *[f"level{i}_name" for i in range(1, 6)],
                    F.when(F.col("level") == 5, F.col("industry_note")).alias("industry_note"),
                    *PROFILE_SECTIONS.values()))
