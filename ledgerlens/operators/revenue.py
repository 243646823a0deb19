"""Revenue analytics over the sales fact.

Every aggregate groups on values exactly as stored (a null key is its own
group) and sums non-null amounts, exact copies included.  Aggregation happens
before any join to a dimension, so a join sees one row per product or
customer-month instead of one per sale line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_ratio, money, round_double


# Sale ids per block of the running-total window (rows of one region and day are cut into blocks).
ID_BLOCK = 1 << 20


def total_revenue(sales: DataFrame) -> DataFrame:
    """Total revenue and number of sales rows."""
    return sales.agg(money(F.sum("total_amount")).alias("total_revenue"),
                     F.count(F.lit(1)).alias("sales_count"))


TOTAL_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_revenue, COUNT(*) AS sales_count
FROM sales_fact
"""


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Revenue and row count per sale region (the sale's own region)."""
    return (sales.groupBy("region")
            .agg(money(F.sum("total_amount")).alias("regional_revenue"),
                 F.count(F.lit(1)).alias("transactions")))


REVENUE_BY_REGION_SQL = """
SELECT region, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS regional_revenue, COUNT(*) AS transactions
FROM sales_fact GROUP BY region
"""


def _revenue_per_product(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("total_amount").alias("_revenue"), F.sum("quantity").alias("_units")))


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per catalogue category, over sales of known products."""
    per_product = _revenue_per_product(sales)
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(money(F.sum("_revenue")).alias("category_revenue"),
                 F.sum("_units").cast("long").alias("units")))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(s.total_amount) AS DECIMAL(18,2)) AS category_revenue,
       CAST(SUM(s.quantity) AS BIGINT) AS units
FROM sales_fact s JOIN products p ON s.product_id = p.product_id
GROUP BY p.category
"""


def revenue_by_region_channel(sales: DataFrame) -> DataFrame:
    """Revenue per (sale region, sales channel) pair."""
    return (sales.groupBy("region", "sales_channel")
            .agg(money(F.sum("total_amount")).alias("total_amount")))


REVENUE_BY_REGION_CHANNEL_SQL = """
SELECT region, sales_channel, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM sales_fact GROUP BY region, sales_channel
"""


def category_product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, product name) plus one subtotal row per category."""
    per_product = _revenue_per_product(sales)
    joined = per_product.join(products.select("product_id", "category", "name"), "product_id")
    rolled = (joined.rollup("category", "name")
              .agg(F.sum("_revenue").alias("_revenue"),
                   F.grouping("category").alias("_gc"), F.grouping("name").alias("_gn"))
              .where(F.col("_gc") == 0))
    return rolled.select(
        F.when(F.col("_gn") == 1, F.lit("category")).otherwise(F.lit("product")).alias("level"),
        "category",
        F.when(F.col("_gn") == 1, F.lit(None).cast("string")).otherwise(F.col("name")).alias("product"),
        money("_revenue").alias("revenue"))


CATEGORY_PRODUCT_REVENUE_SQL = """
WITH j AS (
  SELECT p.category, p.name, s.total_amount
  FROM sales_fact s JOIN products p ON s.product_id = p.product_id)
SELECT 'product' AS level, category, name AS product, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM j GROUP BY category, name
UNION ALL
SELECT 'category', category, NULL, CAST(SUM(total_amount) AS DECIMAL(18,2)) FROM j GROUP BY category
"""


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per month with sales and its change from the previous month with sales.

    The window runs over the monthly aggregate (one row per month), so its
    single partition holds only a few hundred rows.
    """
    monthly = (sales.where(F.col("sale_date").isNotNull())
               .groupBy(F.date_format("sale_date", "yyyy-MM").alias("sales_month"))
               .agg(F.sum("total_amount").alias("monthly_revenue")))
    prev = F.lag("monthly_revenue").over(Window.orderBy("sales_month"))
    with_prev = monthly.withColumn("prev_month_revenue", prev)
    growth = decimal_ratio((F.col("monthly_revenue") - F.col("prev_month_revenue")) * 100, F.col("prev_month_revenue"))
    return with_prev.select(
        "sales_month", money("monthly_revenue").alias("monthly_revenue"),
        money("prev_month_revenue").alias("prev_month_revenue"),
        round_double(growth, 2).alias("growth_percentage"))


MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT strftime(sale_date, '%Y-%m') AS sales_month, SUM(total_amount) AS monthly_revenue
  FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1),
p AS (SELECT sales_month, monthly_revenue,
             LAG(monthly_revenue) OVER (ORDER BY sales_month) AS prev_month_revenue FROM m)
SELECT sales_month, CAST(monthly_revenue AS DECIMAL(18,2)) AS monthly_revenue,
       CAST(prev_month_revenue AS DECIMAL(18,2)) AS prev_month_revenue,
       ROUND(100.0 * (monthly_revenue - prev_month_revenue) / NULLIF(prev_month_revenue, 0), 2)::DOUBLE
         AS growth_percentage
FROM p
"""


def regional_running_total(sales: DataFrame) -> DataFrame:
    """Cumulative revenue per sale region, row by row in (sale_date, sale_id) order.

    A two-level prefix sum: totals per (region, day, sale-id block) give each
    block an offset, and the row-level window runs per block.  Blocks follow
    the (sale_date, sale_id) order, so no task ever holds a whole region or
    even a whole busy day, which matters when one region carries a third of
    all sales.
    """
    dated = sales.where(F.col("sale_date").isNotNull()).select(
        "sale_id", "sale_date", "region", "total_amount",
        F.floor(F.col("sale_id") / ID_BLOCK).alias("_blk"))
    blocks = dated.groupBy("region", "sale_date", "_blk").agg(
        F.sum("total_amount").alias("_day"), F.count("total_amount").alias("_day_n"))
    earlier = Window.partitionBy("region").orderBy("sale_date", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("region").alias("_r"), F.col("sale_date").alias("_d"), F.col("_blk").alias("_k"),
        F.coalesce(F.sum("_day").over(earlier), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_day_n").over(earlier), F.lit(0)).alias("_off_n"))
    joined = dated.join(offsets, dated["region"].eqNullSafe(offsets["_r"]) & (dated["sale_date"] == offsets["_d"])
                        & (dated["_blk"] == offsets["_k"]))
    inside = Window.partitionBy("region", "sale_date", "_blk").orderBy("sale_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    day_sum = F.sum("total_amount").over(inside)
    running = F.when(day_sum.isNull() & (F.col("_off_n") == 0), F.lit(None)).otherwise(
        F.col("_off") + F.coalesce(day_sum, F.lit(0)))
    return joined.select("sale_id", "sale_date", "region", "total_amount",
                         money(running).alias("running_total_revenue"))


REGIONAL_RUNNING_TOTAL_SQL = """
SELECT sale_id, sale_date, region, total_amount,
       CAST(SUM(total_amount) OVER (PARTITION BY region ORDER BY sale_date, sale_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total_revenue
FROM sales_fact WHERE sale_date IS NOT NULL
"""


def monthly_performance(sales: DataFrame) -> DataFrame:
    """Revenue, row count and mean amount per month, for the workbook report."""
    return (sales.where(F.col("sale_date").isNotNull())
            .groupBy(F.date_format("sale_date", "yyyy-MM").alias("year_month"))
            .agg(money(F.sum("total_amount")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("total_amount").cast("double")).alias("avg_order")))


MONTHLY_PERFORMANCE_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS year_month, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) AS orders, AVG(total_amount::DOUBLE) AS avg_order
FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1
"""


def segment_revenue_trend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue by the buying customer's segment (null for unknown buyers)."""
    per_customer_month = (sales.where(F.col("sale_date").isNotNull())
                          .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
                          .agg(F.sum("total_amount").alias("_revenue"), F.count(F.lit(1)).alias("_rows")))
    joined = per_customer_month.join(customers.select("customer_id", "segment"), "customer_id", "left")
    return (joined.groupBy("segment", "month")
            .agg(money(F.sum("_revenue")).alias("revenue"), F.sum("_rows").cast("long").alias("rows")))


SEGMENT_REVENUE_TREND_SQL = """
SELECT c.segment, date_trunc('month', s.sale_date)::DATE AS month,
       CAST(SUM(s.total_amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS rows
FROM sales_fact s LEFT JOIN customers c ON s.customer_id = c.customer_id
WHERE s.sale_date IS NOT NULL GROUP BY 1, 2
"""
