"""Operational alerts, headline KPIs, the health score and report summaries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_ratio, money, ratio, round_double
from ledgerlens.operators.customers import CLV_RANKING_SQL, clv_ranking, exact_mean
from ledgerlens.operators.finance import revenue_and_cogs
from ledgerlens.operators.products import ABC_CLASSIFICATION_SQL, CLASS_A, abc_classification
from ledgerlens.operators.revenue import MONTHLY_GROWTH_SQL, monthly_growth

# Alert thresholds: stock at or below reorder level for products priced at least 150,
# a campaign return multiple below 1.1, and a regional churn percentage above 15.0.
HIGH_VALUE_PRICE = 150
MIN_CAMPAIGN_RETURN = Decimal("1.1")
MAX_REGION_CHURN_PCT = 15.0

ALERT_COLUMNS = ["type", "entity", "value", "title", "description", "severity"]


def inventory_alerts(products: DataFrame) -> DataFrame:
    """High-value products whose stock has fallen to or below the reorder level."""
    hit = products.where((F.col("inventory_stock") <= F.col("min_reorder_level"))
                         & (F.col("price") >= HIGH_VALUE_PRICE))
    return hit.select(
        "product_id", F.lit("Inventory Alert").alias("type"), F.col("name").alias("entity"),
        F.col("inventory_stock").cast("double").alias("value"),
        F.concat(F.lit("Low Stock Risk: "), F.col("name")).alias("title"),
        F.format_string("%s (%s) has %d units in stock, at or below its reorder level of %d.",
                        F.col("name"), F.coalesce(F.col("category"), F.lit("uncategorised")),
                        F.col("inventory_stock"), F.col("min_reorder_level")).alias("description"),
        F.lit("High").alias("severity"))


INVENTORY_ALERTS_SQL = """
SELECT product_id, 'Inventory Alert' AS type, name AS entity, inventory_stock::DOUBLE AS value,
       'Low Stock Risk: ' || name AS title,
       printf('%s (%s) has %d units in stock, at or below its reorder level of %d.', name,
              COALESCE(category, 'uncategorised'), inventory_stock, min_reorder_level) AS description,
       'High' AS severity
FROM products WHERE inventory_stock <= min_reorder_level AND price >= 150
"""


def _below_return(revenue: F.Column, budget: F.Column) -> F.Column:
    # revenue / budget < 1.1, compared exactly in decimals without dividing.
    return (F.when(budget > 0, revenue < budget * F.lit(MIN_CAMPAIGN_RETURN))
            .when(budget < 0, revenue > budget * F.lit(MIN_CAMPAIGN_RETURN))
            .otherwise(F.lit(False)))


def campaign_alerts(campaigns: DataFrame) -> DataFrame:
    """Campaigns returning less than 1.1 times their budget."""
    hit = campaigns.where(F.col("revenue_generated").isNotNull()
                          & _below_return(F.col("revenue_generated"), F.col("budget")))
    multiple = round_double(decimal_ratio("revenue_generated", "budget"), 2)
    return hit.select(
        "campaign_id", F.lit("Marketing Alert").alias("type"), F.col("name").alias("entity"),
        multiple.alias("value"), F.concat(F.lit("Low ROI campaign: "), F.col("name")).alias("title"),
        F.format_string("%s on %s returned %s against a budget of %s (%.2fx).", F.col("name"),
                        F.coalesce(F.col("channel"), F.lit("an unknown channel")),
                        F.col("revenue_generated").cast("string"), F.col("budget").cast("string"),
                        multiple).alias("description"),
        F.lit("Medium").alias("severity"))


CAMPAIGN_ALERTS_SQL = """
SELECT campaign_id, 'Marketing Alert' AS type, name AS entity,
       ROUND(revenue_generated::DECIMAL(38,10) / budget, 2)::DOUBLE AS value,
       'Low ROI campaign: ' || name AS title,
       printf('%s on %s returned %s against a budget of %s (%.2fx).', name,
              COALESCE(channel, 'an unknown channel'), revenue_generated::VARCHAR, budget::VARCHAR,
              ROUND(revenue_generated::DECIMAL(38,10) / budget, 2)::DOUBLE) AS description,
       'Medium' AS severity
FROM marketing_campaigns
WHERE revenue_generated IS NOT NULL AND budget <> 0 AND revenue_generated::DECIMAL(38,10) / budget < 1.1
"""


def region_churn(customers: DataFrame) -> DataFrame:
    """Customer count and churn percentage (rounded half up to 1 place) per stored region."""
    grouped = customers.groupBy("region").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("churn_status").alias("_churned"))
    pct = F.round(decimal_ratio(F.col("_churned") * 100, F.col("customers")), 1)
    return grouped.select("region", "customers", pct.cast("double").alias("churn_pct"))


def retention_alerts(customers: DataFrame) -> DataFrame:
    """Regions whose churn percentage exceeds fifteen percent."""
    hit = region_churn(customers).where(F.col("churn_pct") > MAX_REGION_CHURN_PCT)
    label = F.coalesce(F.col("region"), F.lit("None"))
    return hit.select(
        F.col("region").alias("entity"), F.lit("Retention Alert").alias("type"), F.col("churn_pct").alias("value"),
        "customers", F.concat(F.lit("High Customer Churn in "), label, F.lit(" Region")).alias("title"),
        F.format_string("%.1f%% of the %d customers in region %s have churned.", F.col("churn_pct"),
                        F.col("customers"), label).alias("description"),
        F.lit("High").alias("severity"))


RETENTION_ALERTS_SQL = """
WITH g AS (SELECT region, COUNT(*) AS customers,
                  ROUND(SUM(churn_status)::DECIMAL(38,6) * 100 / COUNT(*), 1)::DOUBLE AS pct
           FROM customers GROUP BY region)
SELECT region AS entity, 'Retention Alert' AS type, pct AS value, customers,
       'High Customer Churn in ' || COALESCE(region, 'None') || ' Region' AS title,
       printf('%.1f%% of the %d customers in region %s have churned.', pct, customers, COALESCE(region, 'None'))
         AS description,
       'High' AS severity
FROM g WHERE pct > 15.0
"""


def alerts(products: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """The alert log: inventory (1), campaign (2) and retention (3) alerts in one table."""
    parts = [(1, inventory_alerts(products)), (2, campaign_alerts(campaigns)), (3, retention_alerts(customers))]
    out = None
    for order, part in parts:
        rows = part.select(F.lit(order).cast("int").alias("alert_order"), *ALERT_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


ALERTS_SQL = f"""
SELECT 1 AS alert_order, type, entity, value, title, description, severity FROM ({INVENTORY_ALERTS_SQL})
UNION ALL SELECT 2, type, entity, value, title, description, severity FROM ({CAMPAIGN_ALERTS_SQL})
UNION ALL SELECT 3, type, entity, value, title, description, severity FROM ({RETENTION_ALERTS_SQL})
"""


def alert_count(products: DataFrame, campaigns: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: the number of alerts of all three rules."""
    return alerts(products, campaigns, customers).agg(F.count(F.lit(1)).alias("alert_count"))


def latest_month_growth(sales: DataFrame) -> DataFrame:
    """One row: growth of the last calendar month over the one before, months without sales as 0.

    Only the last two months of the gap-filled series matter, so they are
    read straight from the monthly aggregate instead of building the series.
    """
    monthly = (sales.where(F.col("sale_date").isNotNull())
               .groupBy(F.trunc("sale_date", "month").alias("month"))
               .agg(F.sum("total_amount").alias("revenue")))
    # The window spans the monthly table: one row per month.
    every_month = Window.partitionBy(F.lit(1))
    joined = monthly.select("month", "revenue", F.max("month").over(every_month).alias("_last"),
                            F.min("month").over(every_month).alias("_first"))
    agg = joined.agg(
        F.sum(F.when(F.col("month") == F.col("_last"), F.col("revenue"))).alias("_cur"),
        F.sum(F.when(F.col("month") == F.add_months(F.col("_last"), -1), F.col("revenue"))).alias("_prev"),
        F.max(F.add_months(F.col("_last"), -1) >= F.col("_first")).alias("_has_prev"))
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    growth = F.when(F.col("_has_prev") & (prev != 0),
                    ratio(F.coalesce(F.col("_cur"), F.lit(0)) - prev, prev) * 100)
    return agg.select(growth.alias("growth_pct"))


def kpis_with_alert_count(sales: DataFrame, products: DataFrame, customers: DataFrame,
                          alert_count_row: DataFrame) -> DataFrame:
    """Revenue, gross margin, retention and latest growth beside a one-row alert count."""
    base = revenue_and_cogs(sales, products)
    margin = ratio(F.col("revenue") - F.col("cogs"), "revenue") * 100
    retention = customers.agg(
        (100 * (1 - F.avg(F.col("churn_status").cast("double")))).alias("retention_pct"))
    return (base.select(money("revenue").alias("revenue"), margin.alias("gross_margin_pct"))
            .crossJoin(retention).crossJoin(latest_month_growth(sales)).crossJoin(alert_count_row))


def executive_kpis(sales: DataFrame, products: DataFrame, customers: DataFrame,
                   campaigns: DataFrame) -> DataFrame:
    """Revenue, gross margin, retention, latest month-on-month growth and active alerts."""
    return kpis_with_alert_count(sales, products, customers, alert_count(products, campaigns, customers))


def health_score(kpis: DataFrame) -> DataFrame:
    """A 0-100 health score and band from margin, retention, growth and alert count."""
    growth = F.coalesce(F.col("growth_pct"), F.lit(0.0))
    raw = (0.30 * F.col("gross_margin_pct") + 0.35 * F.col("retention_pct")
           + 0.20 * F.least(F.greatest(50 + growth, F.lit(0.0)), F.lit(100.0))
           + 0.15 * F.greatest(F.lit(0.0), 100 - 15 * F.col("alert_count")))
    score = F.when(F.col("gross_margin_pct").isNull() | F.col("retention_pct").isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(raw.cast("long"), F.lit(0)), F.lit(100))).cast("int")
    scored = kpis.withColumn("score", score)
    band = (F.when(F.col("score").isNull(), F.lit(None))
            .when(F.col("score") >= 85, F.lit("excellent"))
            .when(F.col("score") >= 70, F.lit("warning"))
            .otherwise(F.lit("critical")))
    return scored.withColumn("band", band)


def briefing_summary(sales: DataFrame, customers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Headline figures of the briefing: sales, churn, satisfaction and marketing return."""
    s = sales.agg(money(F.sum("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("sales_count"),
                  round_double(exact_mean("total_amount"), 2).alias("avg_order"))
    c = customers.agg(round_double(exact_mean(F.col("churn_status") * 100), 1).alias("churn_rate"),
                      round_double(exact_mean("satisfaction_score"), 2).alias("satisfaction"))
    m = campaigns.agg(F.sum("budget").alias("_budget"), F.sum("revenue_generated").alias("_rev"))
    m = m.select(money("_budget").alias("marketing_budget"),
                 round_double(decimal_ratio(F.coalesce("_rev", F.lit(0)), "_budget"), 2).alias("marketing_roi"))
    return s.crossJoin(c).crossJoin(m)


BRIEFING_SUMMARY_SQL = """
SELECT CAST((SELECT SUM(total_amount) FROM sales_fact) AS DECIMAL(18,2)) AS revenue,
       (SELECT COUNT(*) FROM sales_fact) AS sales_count,
       (SELECT ROUND(SUM(total_amount)::DECIMAL(38,8) / NULLIF(COUNT(total_amount), 0), 2)::DOUBLE
        FROM sales_fact) AS avg_order,
       (SELECT ROUND(SUM(churn_status * 100)::DECIMAL(38,8) / COUNT(churn_status), 1)::DOUBLE FROM customers)
         AS churn_rate,
       (SELECT ROUND(SUM(satisfaction_score)::DECIMAL(38,8) / NULLIF(COUNT(satisfaction_score), 0), 2)::DOUBLE
        FROM customers) AS satisfaction,
       (SELECT CAST(SUM(budget) AS DECIMAL(18,2)) FROM marketing_campaigns) AS marketing_budget,
       (SELECT ROUND(COALESCE(SUM(revenue_generated), 0)::DECIMAL(38,10) / NULLIF(SUM(budget), 0), 2)::DOUBLE
        FROM marketing_campaigns) AS marketing_roi
"""


def result_takeaway(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One-line takeaways of the three stored report queries."""
    growth = monthly_growth(sales).agg(
        F.lit("mean_growth").alias("kind"), F.avg("growth_percentage").alias("number"),
        F.lit(None).cast("string").alias("name"))
    top = (clv_ranking(customers, sales).where(F.col("clv_rank") == 1)
           .orderBy("customer_id").limit(1)
           .select(F.lit("top_client").alias("kind"), F.col("total_spent").cast("double").alias("number"),
                   F.col("name")))
    class_a = abc_classification(products, sales).agg(
        F.lit("class_a_count").alias("kind"),
        F.count_if(F.col("abc_category") == CLASS_A).cast("double").alias("number"),
        F.lit(None).cast("string").alias("name"))
    return growth.unionByName(top).unionByName(class_a)


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-n, not a sort of everything)."""
    return df.orderBy(*order).limit(n)



EXECUTIVE_KPIS_SQL = f"""
WITH b AS (SELECT SUM(s.total_amount) AS revenue, COALESCE(SUM(s.quantity * p.cost), 0) AS cogs
           FROM sales_fact s LEFT JOIN products p ON s.product_id = p.product_id),
m AS (SELECT date_trunc('month', sale_date)::DATE AS month, SUM(total_amount) AS rv
      FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1),
lm AS (SELECT MAX(month) AS last, MIN(month) AS first FROM m),
gr AS (SELECT (SELECT rv FROM m WHERE month = lm.last) AS cur,
              COALESCE((SELECT rv FROM m WHERE month = (lm.last - INTERVAL 1 MONTH)::DATE), 0) AS prev,
              (lm.last - INTERVAL 1 MONTH)::DATE >= lm.first AS has_prev FROM lm)
SELECT CAST(b.revenue AS DECIMAL(18,2)) AS revenue,
       100 * (b.revenue - b.cogs)::DOUBLE / NULLIF(b.revenue, 0)::DOUBLE AS gross_margin_pct,
       (SELECT 100 * (1 - AVG(churn_status::DOUBLE)) FROM customers) AS retention_pct,
       CASE WHEN gr.has_prev AND gr.prev <> 0 THEN 100 * (COALESCE(gr.cur, 0) - gr.prev)::DOUBLE / gr.prev::DOUBLE END
         AS growth_pct,
       (SELECT COUNT(*) FROM ({ALERTS_SQL})) AS alert_count
FROM b, gr
"""


def health_score_sql(kpis_sql: str) -> str:
    """Reference SQL of the health score over a one-row KPI query."""
    return f"""
WITH k AS ({kpis_sql}),
s AS (SELECT *, CASE WHEN gross_margin_pct IS NULL OR retention_pct IS NULL THEN NULL ELSE
        CAST(LEAST(GREATEST(TRUNC(0.30 * gross_margin_pct + 0.35 * retention_pct
             + 0.20 * LEAST(GREATEST(50 + COALESCE(growth_pct, 0), 0), 100)
             + 0.15 * GREATEST(0, 100 - 15 * alert_count)), 0), 100) AS INTEGER) END AS score FROM k)
SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score >= 85 THEN 'excellent' WHEN score >= 70 THEN 'warning'
               ELSE 'critical' END AS band
FROM s
"""


HEALTH_SCORE_SQL = f"SELECT score, band FROM ({health_score_sql(EXECUTIVE_KPIS_SQL)})"

RESULT_TAKEAWAY_SQL = f"""
SELECT 'mean_growth' AS kind, AVG(growth_percentage) AS number, NULL::VARCHAR AS name FROM ({MONTHLY_GROWTH_SQL})
UNION ALL
SELECT 'top_client', total_spent::DOUBLE, name FROM (
  SELECT * FROM ({CLV_RANKING_SQL}) WHERE clv_rank = 1 ORDER BY customer_id LIMIT 1)
UNION ALL
SELECT 'class_a_count', COUNT(*) FILTER (WHERE abc_category = 'A (High Revenue)')::DOUBLE, NULL
FROM ({ABC_CLASSIFICATION_SQL})
"""
