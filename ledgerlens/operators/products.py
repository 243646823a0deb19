"""Product rankings, ABC (Pareto) classification and stock checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_ratio, money, round_money
from ledgerlens.functions.ordering import sum_at_or_above

CLASS_A = "A (High Revenue)"
CLASS_B = "B (Medium Revenue)"
CLASS_C = "C (Low Revenue)"


def top_products(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` catalogue products with the highest revenue (ties by smaller id)."""
    per_product = (sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(round_money(F.sum("total_amount")).alias("product_revenue"),
                        F.sum("quantity").cast("long").alias("units_sold")))
    joined = per_product.join(products.select("product_id", "name", "category"), "product_id")
    return (joined.orderBy(F.desc_nulls_last("product_revenue"), "product_id").limit(n)
            .select("product_id", "name", "category", "units_sold", "product_revenue"))


TOP_PRODUCTS_SQL = """
SELECT s.product_id, p.name, p.category, CAST(SUM(s.quantity) AS BIGINT) AS units_sold,
       CAST(ROUND(SUM(s.total_amount), 2) AS DECIMAL(18,2)) AS product_revenue
FROM sales_fact s JOIN products p ON s.product_id = p.product_id
GROUP BY s.product_id, p.name, p.category
ORDER BY product_revenue DESC NULLS LAST, s.product_id LIMIT 5
"""


def classify_by_share(df: DataFrame, revenue_col: str = "total_revenue") -> DataFrame:
    """Add cumulative_percentage and abc_category from a per-item revenue column.

    cumulative_percentage is 100 × (revenue of all items earning at least as
    much as this one) / total revenue, rounded half up to 2 places, so ties
    share one value; up to 80 is class A, up to 95 class B, the rest class C.
    """
    total = df.agg(F.sum(revenue_col).alias("_total"))
    with_cum = sum_at_or_above(df, revenue_col, revenue_col, "_cum")
    share = decimal_ratio(F.col("_cum") * 100, F.col("_total"))
    pct = F.round(share, 2)
    classified = with_cum.crossJoin(F.broadcast(total)).withColumn("cumulative_percentage", pct.cast("double"))
    return classified.withColumn(
        "abc_category",
        F.when(F.col("cumulative_percentage") <= 80, F.lit(CLASS_A))
        .when(F.col("cumulative_percentage") <= 95, F.lit(CLASS_B))
        .otherwise(F.lit(CLASS_C))).drop("_cum", "_total")


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalogue product with its total revenue (0 when never sold)."""
    per_product = (sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("total_amount").alias("_revenue")))
    return (products.join(per_product, "product_id", "left")
            .withColumn("total_revenue", money(F.coalesce("_revenue", F.lit(0)))).drop("_revenue"))


def abc_classification(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Classify every catalogue product into A, B or C by cumulative revenue share."""
    classified = classify_by_share(product_revenue(sales, products))
    return classified.select("product_id", "name", "category", "inventory_stock", "total_revenue",
                             "cumulative_percentage", "abc_category")


ABC_CLASSIFICATION_SQL = """
WITH r AS (
  SELECT p.product_id, p.name, p.category, p.inventory_stock,
         CAST(COALESCE(SUM(s.total_amount), 0) AS DECIMAL(18,2)) AS total_revenue
  FROM products p LEFT JOIN sales_fact s ON s.product_id = p.product_id
  GROUP BY p.product_id, p.name, p.category, p.inventory_stock),
c AS (
  SELECT *, SUM(total_revenue) OVER (ORDER BY total_revenue DESC
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(total_revenue) OVER () AS total FROM r)
SELECT product_id, name, category, inventory_stock, total_revenue,
       ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2)::DOUBLE AS cumulative_percentage,
       CASE WHEN ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2) <= 80 THEN 'A (High Revenue)'
            WHEN ROUND(CAST(cum AS DECIMAL(38,6)) * 100 / NULLIF(total, 0), 2) <= 95 THEN 'B (Medium Revenue)'
            ELSE 'C (Low Revenue)' END AS abc_category
FROM c
"""


def low_stock(products: DataFrame) -> DataFrame:
    """Products whose stock is at or below their reorder level."""
    return (products.where(F.col("inventory_stock") <= F.col("min_reorder_level"))
            .select("product_id", "name", "category", "inventory_stock", "min_reorder_level"))


LOW_STOCK_SQL = """
SELECT product_id, name, category, inventory_stock, min_reorder_level
FROM products WHERE inventory_stock <= min_reorder_level
"""


def restock_priorities(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Class A revenue products at or below their reorder level."""
    classified = classify_by_share(product_revenue(sales, products))
    return (classified.where((F.col("abc_category") == CLASS_A)
                             & (F.col("inventory_stock") <= F.col("min_reorder_level")))
            .select("product_id", "name", "inventory_stock", "min_reorder_level", "total_revenue",
                    "cumulative_percentage"))


RESTOCK_PRIORITIES_SQL = f"""
WITH abc AS ({ABC_CLASSIFICATION_SQL})
SELECT a.product_id, a.name, a.inventory_stock, p.min_reorder_level, a.total_revenue, a.cumulative_percentage
FROM abc a JOIN products p ON a.product_id = p.product_id
WHERE a.abc_category = 'A (High Revenue)' AND a.inventory_stock <= p.min_reorder_level
"""
