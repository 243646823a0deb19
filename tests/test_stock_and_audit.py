"""Stock-out forecasts and profile audits on rows worked out by hand."""

from __future__ import annotations

from ledgerlens.operators import forecast as fc
from ledgerlens.plans import profile_jobs
from tests.helpers import table, write_profile


def test_stock_runs_down_to_the_reorder_level(spark):
    stocks = {1: 25, 2: 19, 3: None, 4: 5, 5: 10, 6: 10}
    products = table(spark, "products", [{"product_id": i, "name": "p", "inventory_stock": s, "min_reorder_level": 5}
                                         for i, s in stocks.items()])
    # Products 1 to 4 sell 2 and then 4 units, so 6, 8, 10, 12, 14 and 16 are expected; 5 sold once, 6 never.
    lines = [(i, month, units) for i in (1, 2, 3, 4) for month, units in ((1, 2), (2, 4))]
    lines += [(5, 1, 3), (2, 2, None), (99, 2, 7), (None, 2, 1)]
    sales = table(spark, "sales_fact", [{"sale_id": n, "product_id": i, "sale_date": f"2024-{month:02d}-03", "quantity": units}
                                        for n, (i, month, units) in enumerate(lines)])
    got = {r.product_id: (round(r.forecast_units, 6), r.months_left)
           for r in fc.stockout_forecast(products, sales).collect()}
    assert got == {1: (66, 3), 2: (66, 2), 3: (66, None), 4: (66, 0), 5: (0, None), 6: (0, None)}


def test_without_sales_nothing_is_expected(spark):
    products = table(spark, "products", [{"product_id": 1, "inventory_stock": 1, "min_reorder_level": 0}])
    row = fc.stockout_forecast(products, table(spark, "sales_fact", [])).first()
    assert (row.forecast_units, row.months_left) == (0, None)


def test_audit_counts_and_stores_the_faulty_rows(spark, tmp_path):
    sale = {"sale_id": 1, "customer_id": 1, "product_id": 1, "sale_date": "2024-01-01", "quantity": 3,
            "unit_price": "0.35", "discount": "0.10", "total_amount": "0.95"}  # 0.945 rounds up
    profile = write_profile(spark, f"{tmp_path}/profile", {
        "customers": [{"customer_id": 1}, {"customer_id": 1}], "products": [{"product_id": 1, "cost": 2, "price": 1}],
        "sales_fact": [sale, sale, sale | {"sale_id": 2, "customer_id": 7, "total_amount": "0.94"},
                       sale | {"sale_id": 3, "product_id": None, "discount": None}],
        "financials": [{"financial_id": 1, "date": "2024-01-01"}, {"financial_id": 2, "date": "2024-01-31"}]})
    got = {r["rule"]: r["rows"] for r in profile_jobs.profile_audit(spark, profile, f"{tmp_path}/out").collect()}
    assert got == {"sale_unknown_customer": 1, "sale_unknown_product": 0, "sale_incomplete": 1, "sale_amount_differs": 1,
                   "sale_repeated": 1, "product_below_cost": 1, "campaign_dates_reversed": 0, "month_repeated": 1}
    stored = spark.read.parquet(f"{tmp_path}/out/sales")
    assert {(r.sale_id, r.rule) for r in stored.collect()} == {
        (2, "sale_unknown_customer"), (2, "sale_amount_differs"), (3, "sale_incomplete")}
