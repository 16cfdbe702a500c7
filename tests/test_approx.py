"""Approximate jobs stay within their stated bounds of the exact ones."""

import os

import pytest

from tillroll.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    approx = jobs.approx_overview_kpis(spark, path).first().asDict()
    exact = jobs.overview_kpis(spark, path).first().asDict()
    assert approx["revenue"] == exact["revenue"]
    for key in ("orders", "customers", "skus", "countries"):
        if exact[key] < 100:
            assert approx[key] == exact[key]
        else:
            assert abs(approx[key] - exact[key]) <= 0.05 * exact[key]


def test_approx_tiers_differ_only_between_cuts(spark, data_root):
    path = os.path.join(data_root, "odd")
    approx = {r.StockCode: r for r in jobs.approx_demand_tiers(spark, path).collect()}
    exact = {r.StockCode: r for r in jobs.inventory_risk_tiers(spark, path).collect()}
    assert approx.keys() == exact.keys()
    n = len(exact)
    values = sorted(r.avg_daily_demand for r in exact.values())
    some = next(iter(approx.values()))
    for cut, q in ((some.cut75, 0.75), (some.cut50, 0.5)):
        rank = sum(v < cut for v in values)
        assert abs(rank - q * (n - 1)) <= 0.01 * n + 1
    for code, row in approx.items():
        if row.risk_tier != exact[code].risk_tier:
            lo = min(some.cut50, some.cut75)
            assert row.avg_daily_demand >= lo
