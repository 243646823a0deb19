"""Marketing campaign returns, correlations and the conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import decimal_ratio, money, ratio, round_double

# The campaign measures correlated with each other, in report order.
CAMPAIGN_METRICS = ("budget", "impressions", "clicks", "conversions", "revenue_generated")


def campaign_efficiency(campaigns: DataFrame) -> DataFrame:
    """Net profit, gross return multiple and cost per conversion of every campaign."""
    return campaigns.select(
        "campaign_id", "name", "channel", "budget", "revenue_generated",
        money(F.col("revenue_generated") - F.col("budget")).alias("net_profit"),
        round_double(decimal_ratio("revenue_generated", "budget"), 2).alias("roi_multiplier"),
        "conversions",
        round_double(decimal_ratio("budget", "conversions"), 2).alias("cost_per_conversion"))


CAMPAIGN_EFFICIENCY_SQL = """
SELECT campaign_id, name, channel, budget, revenue_generated,
       CAST(revenue_generated - budget AS DECIMAL(18,2)) AS net_profit,
       ROUND(revenue_generated::DECIMAL(38,10) / NULLIF(budget, 0), 2)::DOUBLE AS roi_multiplier,
       conversions,
       ROUND(budget::DECIMAL(38,10) / NULLIF(conversions, 0), 2)::DOUBLE AS cost_per_conversion
FROM marketing_campaigns
"""


def campaign_roi(campaigns: DataFrame) -> DataFrame:
    """Revenue over budget per campaign, the short return ranking."""
    return campaigns.select(
        "campaign_id", "name", "channel", "budget", "revenue_generated",
        round_double(decimal_ratio("revenue_generated", "budget"), 2).alias("roi"))


CAMPAIGN_ROI_SQL = """
SELECT campaign_id, name, channel, budget, revenue_generated,
       ROUND(revenue_generated::DECIMAL(38,10) / NULLIF(budget, 0), 2)::DOUBLE AS roi
FROM marketing_campaigns
"""


def _pearson(x: str, y: str) -> F.Column:
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sxy = F.regr_sxy(ys, xs)
    spread = F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs))
    return F.try_divide(sxy, F.when(spread > 0, spread))


def campaign_correlation(campaigns: DataFrame, metrics=CAMPAIGN_METRICS) -> DataFrame:
    """Pearson correlation of every ordered pair of campaign measures.

    Rows missing either value are left out pair by pair; a constant column or
    fewer than two rows give null rather than an error.  All pairs come out
    of a single aggregation pass.
    """
    cells = []
    for i, x in enumerate(metrics):
        for j, y in enumerate(metrics):
            cells.append(_pearson(x, y).alias(f"c_{i}_{j}"))
    matrix = campaigns.agg(*cells)
    pairs = [(x, y, f"c_{i}_{j}") for i, x in enumerate(metrics) for j, y in enumerate(metrics)]
    stacked = ", ".join(f"'{x}', '{y}', {c}" for x, y, c in pairs)
    return matrix.selectExpr(f"stack({len(pairs)}, {stacked}) AS (metric_x, metric_y, corr)")


def campaign_correlation_sql(metrics=CAMPAIGN_METRICS) -> str:
    parts = []
    for x in metrics:
        for y in metrics:
            parts.append(
                f"SELECT '{x}' AS metric_x, '{y}' AS metric_y, "
                f"CASE WHEN regr_sxx({y}::DOUBLE, {x}::DOUBLE) > 0 AND regr_syy({y}::DOUBLE, {x}::DOUBLE) > 0 "
                f"THEN regr_sxy({y}::DOUBLE, {x}::DOUBLE) / sqrt(regr_sxx({y}::DOUBLE, {x}::DOUBLE) "
                f"* regr_syy({y}::DOUBLE, {x}::DOUBLE)) END AS corr FROM marketing_campaigns")
    return "\nUNION ALL\n".join(parts)


CAMPAIGN_CORRELATION_SQL = campaign_correlation_sql()


def conversion_funnel(campaigns: DataFrame) -> DataFrame:
    """Total impressions, clicks and conversions as a three-step funnel."""
    totals = campaigns.agg(F.sum("impressions").alias("i"), F.sum("clicks").alias("c"),
                           F.sum("conversions").alias("v"))
    return totals.selectExpr(
        "stack(3, 1, 'Impressions', i, 2, 'Clicks', c, 3, 'Conversions', v) AS (step, stage, total)"
    ).select(F.col("step").cast("int"), "stage", F.col("total").cast("long"))


CONVERSION_FUNNEL_SQL = """
SELECT 1 AS step, 'Impressions' AS stage, CAST(SUM(impressions) AS BIGINT) AS total FROM marketing_campaigns
UNION ALL SELECT 2, 'Clicks', CAST(SUM(clicks) AS BIGINT) FROM marketing_campaigns
UNION ALL SELECT 3, 'Conversions', CAST(SUM(conversions) AS BIGINT) FROM marketing_campaigns
"""


def campaign_uplift(campaigns: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue during each campaign and over equally many days just before it.

    The revenue between two days is the difference of two running totals, so campaigns of any number and length are
    looked up by day and never matched with sales.
    """
    daily = sales.where("sale_date is not null").groupBy("sale_date").agg(F.sum("total_amount").alias("_r"))
    span = daily.agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi")).where("_lo is not null")
    days = span.select(F.explode(F.sequence(F.date_sub("_lo", 1), F.col("_hi"))).alias("sale_date"))
    # One row per day of the history.
    running = days.join(daily, "sale_date", "left").select(
        F.col("sale_date").alias("day"), F.sum(F.coalesce("_r", F.lit(0))).over(Window.orderBy("sale_date")).alias("total"))
    length = F.when(F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date") + 1)
    edges = campaigns.select("campaign_id", length.alias("days"), F.col("end_date").alias("_end"), F.date_sub("start_date", 1).alias("_begin"))
    edges = edges.withColumn("_from", F.date_sub("_begin", F.col("days")))
    for edge in ("_end", "_begin", "_from"):
        edges = edges.join(running.select(F.col("day").alias(edge), F.col("total").alias(f"{edge}_total")), edge, "left")
    during, before = F.col("_end_total") - F.col("_begin_total"), F.col("_begin_total") - F.col("_from_total")
    inside = F.col("_end_total").isNotNull() & F.col("_from_total").isNotNull()
    return (edges.select("campaign_id", "days", F.when(inside, before).cast("decimal(18,2)").alias("revenue_before"),
                         F.when(inside, during).cast("decimal(18,2)").alias("revenue_during"))
            .withColumn("change_pct", 100 * ratio(F.col("revenue_during") - F.col("revenue_before"), "revenue_before")))


CAMPAIGN_UPLIFT_SQL = """
WITH h AS (SELECT MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM sales_fact),
c AS (SELECT campaign_id, start_date, end_date,
             CASE WHEN end_date >= start_date THEN CAST(end_date - start_date + 1 AS INTEGER) END AS days
      FROM marketing_campaigns),
r AS (SELECT c.campaign_id, c.days, c.start_date - c.days >= h.lo AND c.end_date <= h.hi AS inside,
             COALESCE(SUM(s.total_amount) FILTER (WHERE s.sale_date < c.start_date), 0) AS b,
             COALESCE(SUM(s.total_amount) FILTER (WHERE s.sale_date >= c.start_date), 0) AS d
      FROM c CROSS JOIN h LEFT JOIN sales_fact s ON s.sale_date BETWEEN c.start_date - c.days AND c.end_date
      GROUP BY ALL)
SELECT campaign_id, days, CAST(CASE WHEN inside THEN b END AS DECIMAL(18,2)) AS revenue_before,
       CAST(CASE WHEN inside THEN d END AS DECIMAL(18,2)) AS revenue_during,
       CASE WHEN inside AND b <> 0 THEN 100 * CAST(d - b AS DOUBLE) / CAST(b AS DOUBLE) END AS change_pct
FROM r
"""
