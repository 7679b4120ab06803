"""Companies beside their industry, sources beside each other, suppliers beside buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpfacts.plans.earnings import earnings_series
from corpfacts.plans.ratios import highlights
from corpfacts.plans.screening import screening_table
from corpfacts.plans.statements import INCOME, statement_history
from corpfacts.plans.texts import product_details

# Revenue, operating income and net income, named alike by all sources.
COMPARED_ITEMS = ["매출액", "영업이익", "당기순이익"]


def industry_comparison_from(screened: DataFrame) -> DataFrame:
    """Each screened value with the size and median of its industry and its rank there.

    Companies with equal values share a rank, the greatest value having rank 1.  Rows
    without a value or an industry are left out.
    """
    group = Window.partitionBy("industry", "measure")
    rows = screened.where(F.col("value").isNotNull() & (F.trim("industry") != ""))
    return rows.select("code", "measure", "industry", "value", F.count("*").over(group).alias("companies"),
                       F.median("value").over(group).alias("industry_median"),
                       F.rank().over(group.orderBy(F.desc("value"))).alias("rank"))


def industry_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Where each screened company stands within its industry on every measure."""
    return industry_comparison_from(screening_table(spark, root))


def source_comparison_from(statements: DataFrame, highlighted: DataFrame, earnings: DataFrame) -> DataFrame:
    """Reported headline figures of three sources side by side, where at least two give one.

    A source's several values at one key are averaged.  The sources are stacked, so one
    aggregation that combines within tasks aligns them.  ``spread`` is the distance between
    the greatest and the smallest value as a share of the greatest absolute one.
    """
    key = ["code", "basis", "frequency", "period", "item"]
    sources = {"statement_value": statements.where(F.col("statement") == INCOME),
               "highlight_value": highlighted.where(~F.col("is_estimate")),
               "earnings_value": earnings.where(~F.col("is_estimate"))}
    rows = None
    for name, source in sources.items():
        part = (source.where(F.col("item").isin(COMPARED_ITEMS)).dropna(subset=["basis", "period", "value"])
                .select(*key, F.col("value").alias(name)))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    values = [F.col(name) for name in sources]
    given = sum(value.isNotNull().cast("int") for value in values)
    largest = F.greatest(*[F.abs(value) for value in values])
    spread = F.when(largest == 0, 0.0).otherwise((F.greatest(*values) - F.least(*values)) / largest)
    return (rows.groupBy(*key).agg(*[F.avg(name).alias(name) for name in sources]).where(given >= 2)
            .withColumn("spread", spread))


def source_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and income by statement, highlight and earnings pages, to find disagreements."""
    return source_comparison_from(statement_history(spark, root), highlights(spark, root),
                                  earnings_series(spark, root))


def supply_links_from(details: DataFrame) -> DataFrame:
    """Pairs of companies where one names as material what the other names as product.

    Each company gives a name once, with the detail of its first place.  Every pair is
    returned; adaptive execution splits the rows of a material that very many companies share.
    """
    first = F.min(F.struct("position", "detail"))["detail"]
    named = (details.where(F.col("name").isNotNull()).groupBy("kind", "code", F.col("name").alias("item"))
             .agg(first.alias("detail")))

    def side(kind: str, role: str) -> DataFrame:
        return named.where(F.col("kind") == kind).select(
            "item", F.col("code").alias(f"{role}_code"), F.col("detail").alias(f"{kind}_detail"))

    return (side("material", "buyer").join(side("product", "supplier"), "item")
            .where(F.col("buyer_code") != F.col("supplier_code"))
            .select("buyer_code", "supplier_code", "item", "material_detail", "product_detail"))


def supply_links(spark: SparkSession, root: str) -> DataFrame:
    """Possible suppliers: companies whose products are other companies' raw materials."""
    return supply_links_from(product_details(spark, root))
