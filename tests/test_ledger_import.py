"""Parsing and repair rules of the ledger import, on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import ledger_text as lt
from ledgerlens.operators import ingest as ig
from tests.helpers import table


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_quantity_repairs(spark):
    values = ["3.7", "0", "x", "-2", "", "NaN", " 4 ", "2.0", None, "\t5\t"]
    got = [r[0] for r in _one_column(spark, values).select(lt.parse_quantity("v")).collect()]
    assert got == [3, 1, 1, 1, 1, 1, 4, 2, 1, 5]


def test_amount_repairs(spark):
    values = ["x", "-5", "1,204.50", "$88.10", " 99.5 ", "NaN", "1e3", "", None, "10.005"]
    rows = _one_column(spark, values).select(lt.parse_amount("v"), lt.read_amount("v").isNull()).collect()
    assert [r[0] for r in rows] == [Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), Decimal("100.00"),
                                    Decimal("99.50"), Decimal("100.00"), Decimal("1000.00"), Decimal("100.00"),
                                    Decimal("100.00"), Decimal("10.01")]
    assert [r[1] for r in rows] == [True, False, True, True, False, True, False, True, True, False]


def test_numbers_keep_all_their_digits(spark):
    """Only the digits as typed decide how a quantity is truncated and an amount is rounded."""
    cases = {"2.99999999999": (2, "3.00"), "0.00499999999999": (1, "0.00"), "0.0050000000000": (1, "0.01"),
             "29999999999999e-13": (2, "3.00"), "0.0000299999999999e5": (2, "3.00"), "1.2345678901234E+2": (123, "123.46"),
             "7e-99999999999": (1, "0.00"), "7e99999999999": (1, "100.00"), "-0.00000000000001": (1, "0.00"),
             "+000000000012.5": (12, "12.50"), ".99999999999999": (1, "1.00"), "12.e0": (12, "12.00"),
             "123456789012345678901234567890": (1, "100.00"), "1.2.3456789012": (1, "100.00"), "e5": (1, "100.00")}
    rows = _one_column(spark, list(cases)).select("v", lt.parse_quantity("v"), lt.parse_amount("v").cast("string")).collect()
    assert {v: (q, a) for v, q, a in rows} == cases


def test_date_layouts(spark):
    values = ["2024-01-05", "2024-01-05 13:45:00", "01/05/2024", "5 Jan 2024", " 2024-01-05 ",
              "2024-13-45", "TBD", "", None]
    got = [r[0] for r in _one_column(spark, values).select(lt.parse_ledger_date("v")).collect()]
    day = dt.date(2024, 1, 5)
    assert got == [day, day, day, day, day, None, None, None, None]


def test_text_strip_includes_tabs_and_no_break_space(spark):
    got = _one_column(spark, ["\t Omar ", "  ", None]).select(
        lt.text_or_default("v", "Guest Buyer")).collect()
    assert [r[0] for r in got] == ["Omar", "Guest Buyer", "Guest Buyer"]


def test_role_guess_and_failure():
    mapping = ig.guess_roles(["Order ID", "Order Date", "Product Name", "Customer Name", "Sales Revenue"])
    assert mapping["sale_date"] == "Order Date"
    # 'Product Name' comes first and also holds the customer keyword 'name'.
    assert mapping["customer_name"] == "Product Name"
    assert mapping["quantity"] is None
    with pytest.raises(ig.MappingError):
        ig.guess_roles(["Order Date", "Customer", "Revenue"])


def test_category_keywords(spark):
    names = _one_column(spark, ["cloud server", "open shelf", "mug", "Gaming LAPTOP"])
    got = names.select(ig.category_from_name(F.col("v"))).collect()
    assert [r[0] for r in got] == ["Software", "Office Supplies", "General Goods", "Electronics"]


def test_handles(spark):
    # Names made up for the test.
    names = _one_column(spark, ["O'Neil & Sons Ltd", "Solo", "***", "Zoë Holt"])
    got = names.select(ig.customer_handle(F.col("v"))).collect()
    assert [r[0] for r in got] == ["oneil.sons", "solo", "buyer", "zo.holt"]


def _ledger(spark, rows):
    return table(spark, "sales_ledger", [
        {"order_ref": f"SO-{i}", "received_at": "2024-06-01T00:00:00", **r} for i, r in enumerate(rows)])


def test_dormancy_boundaries(spark):
    # Customer names made up for the test; the latest date in the data is 2024-12-31.
    last = dt.date(2024, 12, 31)
    rows = [{"order_date": "2024-12-31", "customer_name": "Latest", "sales_revenue": "1"}]
    for name, days in [("A", 90), ("B", 91), ("C", 180), ("D", 181)]:
        rows.append({"order_date": (last - dt.timedelta(days=days)).isoformat(), "customer_name": name,
                     "sales_revenue": "1"})
    clean = ig.clean_mapped(ig.apply_mapping(_ledger(spark, rows)))
    got = {r["name"]: r["churn_prob"] for r in ig.dormancy_risk(clean).collect()}
    assert got == {"Latest": 0.05, "A": 0.05, "B": 0.40, "C": 0.40, "D": 0.70}


def test_implied_discount(spark):
    df = spark.createDataFrame([(1, "100.00", "90.00"), (1, "100.00", "50.00"), (1, "100.00", "120.00")],
                               "q int, p string, a string")
    got = df.select(ig.implied_discount(F.col("q"), F.col("p").cast("decimal(18,2)"),
                                        F.col("a").cast("decimal(18,2)"))).collect()
    assert [r[0] for r in got] == [Decimal("0.10"), Decimal("0.35"), Decimal("0.00")]


def test_clean_ledger_fails_without_readable_dates(spark):
    raw = _ledger(spark, [{"order_date": "TBD", "product_name": "x", "customer_name": "y", "sales_revenue": "1"}])
    with pytest.raises(ig.EmptyLedgerError):
        ig.clean_ledger(raw)


def test_products_ids_and_prices(spark):
    rows = [
        {"order_date": "2024-01-02", "product_name": "b", "product_category": "Z", "quantity_ordered": "2",
         "sales_revenue": "10"},
        {"order_date": "2024-01-01", "product_name": "b", "product_category": "Y", "quantity_ordered": "2",
         "sales_revenue": "11"},
        {"order_date": "2024-01-01", "product_name": "a", "product_category": "X", "quantity_ordered": "1",
         "sales_revenue": "-5"},
    ]
    clean = ig.clean_mapped(ig.apply_mapping(_ledger(spark, rows)))
    got = {r["name"]: r for r in ig.extract_products(clean).collect()}
    assert got["a"]["product_id"] == 2001 and got["b"]["product_id"] == 2002
    assert got["a"]["price"] == Decimal("49.99") and got["a"]["cost"] == Decimal("29.99")
    assert got["b"]["price"] == Decimal("5.25") and got["b"]["category"] == "Y"


def test_campaign_month_rule(spark):
    campaigns = table(spark, "marketing_campaigns", [
        {"campaign_id": 1, "name": "c", "start_date": "2024-01-02", "end_date": "2024-02-01", "budget": "600",
         "clicks": 0, "impressions": 0}])
    months = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),)], "date date")
    mean = spark.createDataFrame([(Decimal("1000"),)], "_A decimal(24,4)")
    got = {r["date"]: r["marketing_spend"] for r in ig.amortize_campaigns(months, campaigns, mean).collect()}
    assert got == {dt.date(2024, 1, 1): Decimal("50.00"), dt.date(2024, 2, 1): Decimal("300.00")}


def test_undated_sales_have_no_part_in_marketing_spend(spark):
    """Dated sales of 1,000 over two months: 5 percent of 500 in each, as in the monthly ledger."""
    sales = table(spark, "sales_fact", [
        {"sale_id": 1, "sale_date": "2024-01-05", "total_amount": "600", "unit_price": "1", "shipping_cost": "0"},
        {"sale_id": 2, "sale_date": "2024-02-05", "total_amount": "400", "unit_price": "1", "shipping_cost": "0"},
        {"sale_id": 3, "total_amount": "9000", "unit_price": "1", "shipping_cost": "0"}])
    campaigns, products = table(spark, "marketing_campaigns", []), table(spark, "products", [])
    got = {r["date"]: r["marketing_spend"] for r in ig.amortize_campaigns_for_sales(sales, campaigns).collect()}
    assert got == {dt.date(2024, 1, 1): Decimal("25.00"), dt.date(2024, 2, 1): Decimal("25.00")}
    assert got == {r["date"]: r["marketing_spend"] for r in ig.monthly_ledger(sales, products, campaigns).collect()}


def test_quality_report_has_all_rules(spark):
    raw = _ledger(spark, [{"order_date": "TBD"}, {"order_date": "2024-01-01", "quantity_ordered": "-1",
                                                  "sales_revenue": "-3"}])
    got = {r["rule"]: r["rows"] for r in ig.ledger_quality_report(ig.apply_mapping(raw)).collect()}
    assert set(got) == set(ig.QUALITY_RULES)
    assert got["unreadable_date"] == 1 and got["quantity_defaulted"] == 1 and got["amount_negative"] == 1
    assert got["product_defaulted"] == 1 and got["amount_defaulted"] == 0
