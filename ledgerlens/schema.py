"""Canonical schemas of a profile's tables and of the what-if scenario table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(4, 2)
LEVER = T.DecimalType(5, 4)

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cost", MONEY),
    T.StructField("price", MONEY),
    T.StructField("inventory_stock", T.IntegerType()),
    T.StructField("min_reorder_level", T.IntegerType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("satisfaction_score", T.IntegerType()),
    T.StructField("churn_status", T.IntegerType()),
])

SALES_FACT = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", RATE),
    T.StructField("total_amount", MONEY),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_cost", MONEY),
    T.StructField("region", T.StringType()),
])

MARKETING_CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget", MONEY),
    T.StructField("revenue_generated", MONEY),
    T.StructField("clicks", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("conversions", T.LongType()),
])

FINANCIALS = T.StructType([
    T.StructField("financial_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("operating_expenses", MONEY),
    T.StructField("taxes", MONEY),
    T.StructField("depreciation", MONEY),
    T.StructField("payroll", MONEY),
    T.StructField("rent", MONEY),
    T.StructField("marketing_spend", MONEY),
    T.StructField("other_costs", MONEY),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("price_pct", LEVER),
    T.StructField("marketing_pct", LEVER),
    T.StructField("payroll_pct", LEVER),
    T.StructField("opex_pct", LEVER),
])

SALES_LEDGER = T.StructType([
    T.StructField("order_ref", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity_ordered", T.StringType()),
    T.StructField("sales_revenue", T.StringType()),
    T.StructField("geographic_region", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The five tables that make up one profile, in their canonical order.
PROFILE_TABLES = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales_fact": SALES_FACT,
    "marketing_campaigns": MARKETING_CAMPAIGNS,
    "financials": FINANCIALS,
}

ALL_TABLES = {**PROFILE_TABLES, "scenarios": SCENARIOS, "sales_ledger": SALES_LEDGER}
