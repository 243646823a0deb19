"""Quality bars and laws of the model-based queries, on the generated profiles."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast as fc
from ledgerlens.plans import forecasting, reports, segmentation
from tests.helpers import table, write_profile


@pytest.fixture(scope="module")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


def test_forest_forecast_rows_and_fit(spark, sf01):
    series = forecasting.monthly_series(spark, sf01)
    out = forecasting.forest_forecast(spark, sf01).orderBy("date").collect()
    n = series.count()
    assert len(out) == n + 6
    assert all(r.fitted is None for r in out[:3]) and all(r.forecast is not None for r in out[n:])
    actual = np.array([r.actual for r in out[3:n]])
    fitted = np.array([r.fitted for r in out[3:n]])
    assert 1 - ((actual - fitted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum() > 0
    lo, hi = actual.min(), actual.max()
    assert all(lo - 1e-6 <= r.forecast <= hi + 1e-6 for r in out[n:])


def test_forecast_metrics_match_numpy(spark, sf01):
    rows = forecasting.holt_winters_fixed(spark, sf01).where("product_id = 101").orderBy("date").collect()
    metrics = forecasting.forecast_metrics(spark, sf01).where("product_id = 101").first()
    pairs = np.array([(r.actual, r.fitted) for r in rows if r.fitted is not None and r.actual is not None])
    e = pairs[:, 0] - pairs[:, 1]
    assert metrics.points == len(pairs)
    assert math.isclose(metrics.mae, round(float(np.abs(e).mean()), 2), abs_tol=0.011)
    assert math.isclose(metrics.rmse, round(float(np.sqrt((e ** 2).mean())), 2), abs_tol=0.011)


def test_approximate_cap_is_a_near_percentile(spark, sf01):
    rows = reports.cap_monetary_approx(spark, sf01).collect()
    cap = max(r.monetary_trimmed for r in rows)
    share = sum(1 for r in rows if float(r.monetary) <= cap) / len(rows)
    assert 0.97 <= share <= 0.99
    assert all(r.monetary_trimmed == float(r.monetary) for r in rows if float(r.monetary) < cap)


def test_personas_cover_every_customer(spark, sf01):
    personas = segmentation.cluster_personas(spark, sf01).collect()
    assert sum(r.size for r in personas) == reports.rfm(spark, sf01).count()
    ranked = sorted(personas, key=lambda r: -r.avg_monetary)
    assert [r.segment_profile for r in ranked] == ["Champions", "Core Loyalists", "Potential Spenders", "At Risk"]


def test_fixed_forecast_rows(spark, data_dir):
    out = forecasting.holt_winters_fixed(spark, f"{data_dir}/sf0.001")
    series = forecasting.product_monthly_series(spark, f"{data_dir}/sf0.001")
    assert out.where(F.col("forecast").isNotNull()).count() == 6 * series.select("product_id").distinct().count()
    assert out.where(F.col("actual").isNotNull()).count() == series.count()
    assert fc.HORIZON == 6


def test_forest_forecast_for_every_product(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    series = forecasting.product_monthly_series(spark, folder).groupBy("product_id").count().collect()
    rows = forecasting.product_forest_forecast(spark, folder).collect()
    assert len({(r.product_id, r.date) for r in rows}) == len(rows) == sum(r["count"] + 6 * (r["count"] >= 4) for r in series)
    assert all((r.actual is None) != (r.forecast is None) for r in rows)
    seen = np.array([(r.actual, r.fitted) for r in rows if r.fitted is not None])
    assert len(seen) == sum(max(0, r["count"] - 3) for r in series)
    assert ((seen[:, 0] - seen[:, 1]) ** 2).mean() < seen[:, 0].var()


def test_regional_forecasts_keep_a_missing_region_apart(spark, scratch):
    sales = [{"sale_id": i, "product_id": 1, "region": region, "sale_date": f"2024-0{month}-05", "total_amount": 10}
             for i, (region, month) in enumerate([(None, 1), (None, 3), ("", 2), ("north ", 1), ("North", 1)])]
    rows = forecasting.product_holt_winters_by_region(spark, write_profile(spark, f"{scratch}/p", {"sales_fact": sales})).collect()
    counts = {region: sum(r.region == region for r in rows) for region in {r.region for r in rows}}
    assert counts == {None: 9, "": 7, "north ": 7, "North": 7}
    assert {r.forecast for r in rows if r.region == "" and r.forecast is not None} == {10.0}
