"""Approximate PER quartiles hold their rank guarantee against an exact count."""

from __future__ import annotations

import numpy as np

from corpfacts.plans import companies, market
from tests.conftest import data_dir


def test_quartiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    got = market.industry_per_quantiles(spark, root).toPandas()
    pers = (market.daily_valuation(spark, root).where("per > 0")
            .join(companies.industry_memberships(spark, root), "code")
            .select("industry", "trade_date", "per").toPandas())
    exact = {k: np.sort(g["per"].to_numpy()) for k, g in pers.groupby(["industry", "trade_date"])}
    assert len(got) == len(exact)
    for row in got.itertuples():
        values = exact[(row.industry, row.trade_date)]
        n = len(values)
        assert row.companies == n
        for q, v in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            low = np.searchsorted(values, v, side="left")
            high = np.searchsorted(values, v, side="right")
            target = q * n
            assert v in values
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1
