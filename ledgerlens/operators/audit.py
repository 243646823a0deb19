"""Rules that find faulty rows in a loaded profile; the profile itself stays unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULES = ("sale_unknown_customer", "sale_unknown_product", "sale_incomplete", "sale_amount_differs", "sale_repeated",
         "product_below_cost", "campaign_dates_reversed", "month_repeated")
REQUIRED = ("customer_id", "product_id", "sale_date", "quantity", "total_amount")


def faulty_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales with the ``rule`` they break, once per rule, from one pass over the sales.  Repeats have a rule of their own."""
    known = {key: table.select(key).where(F.col(key).isNotNull()).distinct().withColumn(f"_{key}", F.lit(True))
             for key, table in (("customer_id", customers), ("product_id", products))}
    matched = sales.join(known["customer_id"], "customer_id", "left").join(known["product_id"], "product_id", "left")
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | F.col(name).isNull()
    amount = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * (1 - F.col("discount")), 2)
    broken = F.array_compact(F.array(
        F.when(F.col("customer_id").isNotNull() & F.col("_customer_id").isNull(), "sale_unknown_customer"),
        F.when(F.col("product_id").isNotNull() & F.col("_product_id").isNull(), "sale_unknown_product"),
        F.when(missing, "sale_incomplete"),
        F.when(F.col("total_amount") != amount, "sale_amount_differs")))
    return matched.select(*sales.columns, F.explode(broken).alias("rule"))


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Rows beyond the first of their sale id.  Only ids that occur more than once are sorted."""
    repeated = sales.groupBy("sale_id").count().where("count > 1").select("sale_id")
    first = Window.partitionBy("sale_id").orderBy("sale_date", F.xxhash64(*sales.columns))
    return (sales.join(repeated, "sale_id", "left_semi").withColumn("_n", F.row_number().over(first))
            .where("_n > 1").select(*sales.columns))


def repeated_months(financials: DataFrame) -> DataFrame:
    """Ledger rows beyond the first of their calendar month."""
    first = Window.partitionBy(F.trunc("date", "month")).orderBy("financial_id")
    return (financials.where("date is not null").withColumn("_n", F.row_number().over(first))
            .where("_n > 1").drop("_n"))


PROFILE_AUDIT_SQL = """
SELECT 'sale_unknown_customer' AS rule, COUNT(*) AS rows FROM sales_fact s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'sale_unknown_product', COUNT(*) FROM sales_fact s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'sale_incomplete', COUNT(*) FROM sales_fact
WHERE customer_id IS NULL OR product_id IS NULL OR sale_date IS NULL OR quantity IS NULL OR total_amount IS NULL
UNION ALL SELECT 'sale_amount_differs', COUNT(*) FROM sales_fact
WHERE total_amount <> ROUND(quantity * unit_price * (1 - discount), 2)
UNION ALL SELECT 'sale_repeated', COUNT(sale_id) - COUNT(DISTINCT sale_id) FROM sales_fact
UNION ALL SELECT 'product_below_cost', COUNT(*) FROM products WHERE cost > price
UNION ALL SELECT 'campaign_dates_reversed', COUNT(*) FROM marketing_campaigns WHERE end_date < start_date
UNION ALL SELECT 'month_repeated', COUNT(date) - COUNT(DISTINCT date_trunc('month', date)) FROM financials
"""
