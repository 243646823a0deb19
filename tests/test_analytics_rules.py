"""Thresholds, ties and formulas of the analytics operators, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.functions import ledger_text as lt
from ledgerlens.operators import alerts as al
from ledgerlens.operators import customers as cu
from ledgerlens.operators import forecast as fc
from ledgerlens.operators import products as pr
from ledgerlens.operators import revenue as rv
from tests.helpers import table


def _sales(spark, rows):
    return table(spark, "sales_fact", [{"sale_id": i + 1, "unit_price": "1", "shipping_cost": "0", **r}
                                       for i, r in enumerate(rows)])


def test_growth_skips_empty_months_and_series_fills_them(spark):
    sales = _sales(spark, [{"sale_date": "2024-01-10", "total_amount": "100"},
                           {"sale_date": "2024-03-05", "total_amount": "150"}])
    growth = rv.monthly_growth(sales).orderBy("sales_month").collect()
    assert [(r.sales_month, r.growth_percentage) for r in growth] == [("2024-01", None), ("2024-03", 50.0)]
    series = fc.monthly_series(sales).orderBy("date").collect()
    assert [r.sales for r in series] == [Decimal("100.00"), Decimal("0.00"), Decimal("150.00")]


def test_clv_dense_rank(spark):
    # Customer names made up for the test.
    customers = table(spark, "customers", [{"customer_id": i, "name": f"c{i}", "churn_status": 0} for i in (1, 2, 3)])
    sales = _sales(spark, [{"customer_id": 1, "total_amount": "100"}, {"customer_id": 2, "total_amount": "100"},
                           {"customer_id": 3, "total_amount": "50"}, {"customer_id": 9, "total_amount": "500"}])
    got = {r.customer_id: r.clv_rank for r in cu.clv_ranking(customers, sales).collect()}
    assert got == {1: 1, 2: 1, 3: 2}


def test_exact_percentile_cap(spark):
    rows = spark.createDataFrame([(1, Decimal("1")), (2, Decimal("2")), (3, Decimal("10"))],
                                 "customer_id long, monetary decimal(18,2)")
    got = {r.customer_id: r.monetary_trimmed for r in cu.cap_monetary(rows).collect()}
    assert math.isclose(got[3], 9.68) and got[1] == 1.0


def test_exact_percentile_matches_sorting(spark):
    values = [(i, Decimal(str((i * 37) % 101 + (i % 7) * 0.25))) for i in range(1, 400)]
    rows = spark.createDataFrame(values, "customer_id long, monetary decimal(18,2)")
    cap = cu.exact_quantile(rows, "monetary", 0.98).first()["_cap"]
    ordered = sorted(float(v) for _, v in values)
    pos = 0.98 * (len(ordered) - 1)
    lo = math.floor(pos)
    assert math.isclose(cap, ordered[lo] + (pos - lo) * (ordered[lo + 1] - ordered[lo]))


def test_abc_classes_and_ties(spark):
    products = table(spark, "products", [{"product_id": i, "name": f"p{i}", "price": "1", "min_reorder_level": 1}
                                         for i in (1, 2, 3, 4)])
    sales = _sales(spark, [{"product_id": 1, "total_amount": "80"}, {"product_id": 2, "total_amount": "15"},
                           {"product_id": 3, "total_amount": "5"}])
    got = {r.product_id: r.abc_category[0] for r in pr.abc_classification(products, sales).collect()}
    assert got == {1: "A", 2: "B", 3: "C", 4: "C"}
    tied = _sales(spark, [{"product_id": 1, "total_amount": "45"}, {"product_id": 2, "total_amount": "45"},
                          {"product_id": 3, "total_amount": "10"}])
    rows = {r.product_id: (r.cumulative_percentage, r.abc_category[0])
            for r in pr.abc_classification(products.where("product_id < 4"), tied).collect()}
    assert rows == {1: (90.0, "B"), 2: (90.0, "B"), 3: (100.0, "C")}


def test_alert_thresholds(spark):
    products = table(spark, "products", [
        {"product_id": 1, "name": "edge", "price": "150", "inventory_stock": 15, "min_reorder_level": 15},
        {"product_id": 2, "name": "cheap", "price": "149.99", "inventory_stock": 1, "min_reorder_level": 15}])
    assert [r.product_id for r in al.inventory_alerts(products).collect()] == [1]
    campaigns = table(spark, "marketing_campaigns", [
        {"campaign_id": 1, "name": "even", "budget": "1000", "revenue_generated": "1100", "clicks": 0,
         "impressions": 0},
        {"campaign_id": 2, "name": "low", "budget": "1000", "revenue_generated": "1099.99", "clicks": 0,
         "impressions": 0},
        {"campaign_id": 3, "name": "free", "budget": "0", "revenue_generated": "10", "clicks": 0, "impressions": 0}])
    assert [r.campaign_id for r in al.campaign_alerts(campaigns).collect()] == [2]
    # 376 of 2500 customers churned: 15.04% rounds to 15.0 and raises no alert.
    customers = table(spark, "customers", [{"customer_id": i, "name": "n", "region": "R",
                                             "churn_status": 1 if i < 376 else 0} for i in range(2500)])
    assert al.retention_alerts(customers).count() == 0


def test_health_score_example(spark):
    kpis = spark.createDataFrame([(40.0, 80.0, 10.0, 2)],
                                 "gross_margin_pct double, retention_pct double, growth_pct double, alert_count long")
    row = al.health_score(kpis).first()
    assert (row.score, row.band) == (62, "critical")
    nulls = spark.createDataFrame([(None, 80.0, None, 0)],
                                  "gross_margin_pct double, retention_pct double, growth_pct double, alert_count long")
    assert al.health_score(nulls).first().score is None


def test_running_total_ends_at_region_revenue(spark):
    rows = [{"sale_date": f"2024-01-{d:02d}", "region": r, "total_amount": None if a is None else str(a)}
            for d, r, a in [(1, "N", 5), (1, "N", 5), (2, None, 7), (3, "N", 1), (2, "S", 2), (2, "N", None)]]
    sales = _sales(spark, rows + [{"sale_date": None, "region": "N", "total_amount": "100"}])
    out = rv.regional_running_total(sales).collect()
    last = {}
    for r in sorted(out, key=lambda r: (str(r.region), r.sale_date, r.sale_id)):
        last[r.region] = r.running_total_revenue
    assert last == {"N": Decimal("11.00"), None: Decimal("7.00"), "S": Decimal("2.00")}
    assert len(out) == 6


def test_holt_winters_fixed_matches_a_plain_loop():
    y = [float(50 + 10 * math.sin(i / 2) + i) for i in range(30)]
    a, b, g = 0.3, 0.1, 0.1
    level = sum(y[:12]) / 12
    trend = (sum(y[12:24]) / 12 - level) / 12
    season = [v - level for v in y[:12]]
    fitted = [None] * 12
    for t in range(12, len(y)):
        fitted.append(level + trend + season[t - 12])
        s_new = g * (y[t] - level - trend) + (1 - g) * season[t - 12]
        new_level = a * (y[t] - season[t - 12]) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
        season.append(s_new)
    forecast = [level + h * trend + season[len(y) - 12 + (h - 1) % 12] for h in range(1, 7)]
    import numpy as np
    got_fit, got_fc = fc.holt_winters_paths(np.array(y), np.array([a]), np.array([b]), np.array([g]))
    assert all(math.isnan(x) for x in got_fit[0][:12])
    assert np.allclose(got_fit[0][12:], fitted[12:]) and np.allclose(got_fc[0], forecast)


def test_holt_winters_rows_per_series(spark):
    rows = [(1, dt.date(2020 + m // 12, m % 12 + 1, 1), Decimal(10 + m)) for m in range(23)]
    rows += [(2, dt.date(2020 + m // 12, m % 12 + 1, 1), Decimal(10 + m % 12)) for m in range(24)]
    rows += [(3, dt.date(2021, 1, 1), Decimal(5))]
    series = spark.createDataFrame(rows, "product_id long, date date, sales decimal(18,2)")
    out = fc.holt_winters(series, ["product_id"]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.product_id, []).append(r)
    assert {k: sum(r.forecast is not None for r in v) for k, v in by_key.items()} == {1: 6, 2: 6, 3: 6}
    assert sum(r.fitted is not None for r in by_key[1]) == 22      # trend only: from the second point
    assert sum(r.fitted is not None for r in by_key[2]) == 12      # seasonal: from the 13th point
    assert [r.forecast for r in by_key[3] if r.forecast is not None] == [5.0] * 6


def test_fitted_forecast_is_no_worse_than_fixed(spark):
    rows = [(r, dt.date(2020 + m // 12, m % 12 + 1, 1), Decimal(100 + 10 * (m % 12) + m + (7 if r == "N" else 0)))
            for r in ("N", "S") for m in range(30)]
    series = spark.createDataFrame(rows, "region string, date date, sales decimal(18,2)")
    fixed = {r.region: r for r in fc.forecast_metrics(
        fc.holt_winters(series, ["region"], params=fc.FIXED_PARAMS), ["region"]).collect()}
    fitted = {r.region: r for r in fc.forecast_metrics(fc.holt_winters(series, ["region"]), ["region"]).collect()}
    assert set(fitted) == {"N", "S"}
    assert all(fitted[k].rmse <= fixed[k].rmse + 1e-9 and fitted[k].points == 18 for k in fitted)


def test_exact_percentile_with_many_ties(spark):
    values = [(i, Decimal("5.00") if i % 3 else Decimal(str(i))) for i in range(1, 301)]
    rows = spark.createDataFrame(values, "customer_id long, monetary decimal(18,2)")
    cap = cu.exact_quantile(rows, "monetary", 0.98).first()["_cap"]
    ordered = sorted(float(v) for _, v in values)
    pos = 0.98 * (len(ordered) - 1)
    lo = math.floor(pos)
    assert math.isclose(cap, ordered[lo] + (pos - lo) * (ordered[lo + 1] - ordered[lo]))
    small = cu.exact_quantile(spark.createDataFrame([(1, Decimal("7"))], "customer_id long, monetary decimal(18,2)"),
                              "monetary", 0.98).first()["_cap"]
    assert small == 7.0


def test_global_row_number_is_dense_and_ordered_under_skew(spark):
    from ledgerlens.functions.ordering import global_row_number

    # One day holds most rows, with some exact copies.
    rows = [("2024-01-01", f"R{i:05d}") for i in range(900)] + [("2024-01-02", "A"), ("2024-01-02", "A")]
    rows += [("2023-12-31", f"Z{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "d string, ref string")
    for parts in (1, 7):
        out = global_row_number(df, [F.col("d"), F.col("ref")], "n", start=100, partitions=parts).collect()
        ordered = sorted(out, key=lambda r: r.n)
        assert [r.n for r in ordered] == list(range(100, 100 + len(rows)))
        keys = [(r.d, r.ref) for r in ordered]
        assert keys == sorted(keys)


def test_quantities_and_amounts_are_read_exactly(spark):
    rows = spark.createDataFrame([("5d",), ("0x1p3",), (" 3.7",), ("1e2",), ("-0.001",), ("NaN",)], "v string")
    got = rows.select(lt.parse_quantity("v").alias("q"), lt.amount_is_negative("v").alias("n")).collect()
    assert [r.q for r in got] == [1, 1, 3, 100, 1, 1]
    assert [r.n for r in got] == [False, False, False, False, True, False]


def test_a_batch_of_series_is_fitted_together(spark):
    values = {1: [100.0 + 10 * (i % 12) + i for i in range(30)], 2: [5.0, 7.0, 6.0, 9.0, 8.0], 3: [4.0]}
    batch = fc.fit_series(pd.Series([np.array(v) for v in values.values()]), None, 6)
    rows = [(k, dt.date(2020 + i // 12, i % 12 + 1, 1), v) for k, vs in values.items() for i, v in enumerate(vs)]
    found = fc.holt_winters(spark.createDataFrame(rows, "product_id long, date date, sales double"), ["product_id"]).collect()
    for (k, vs), fitted, forecast in zip(values.items(), batch["fitted"], batch["forecast"]):
        mine = sorted((r for r in found if r.product_id == k), key=lambda r: r.date)
        assert [r.actual for r in mine] == vs + [None] * 6
        assert [r.fitted for r in mine] == [None if np.isnan(v) else v for v in fitted] + [None] * 6
        assert [r.forecast for r in mine] == [None] * len(vs) + list(forecast)
        assert mine[-1].date == dt.date(2020 + (len(vs) + 5) // 12, (len(vs) + 5) % 12 + 1, 1)
