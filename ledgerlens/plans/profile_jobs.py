"""Jobs over whole profiles: load, readiness, table replacement, CSV, SQL and report datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators import alerts as al
from ledgerlens.operators import audit
from ledgerlens.operators import revenue as rev
from ledgerlens.schema import CUSTOMERS, PROFILE_TABLES
from ledgerlens.session import job_dir, shared_dir
from ledgerlens.sources import files, sql
from ledgerlens.sources.profile import Profile, conform, table_path
from ledgerlens.sources.store import commit_tables, read_committed

SALES_REQUIRED = ("sale_date", "product_id", "total_amount")

# A representative ad-hoc query: revenue and sales rows per buyer segment and sale region.
SAMPLE_QUERY = """
SELECT c.segment, s.region, COUNT(*) AS sales, SUM(s.total_amount) AS revenue
FROM sales_fact s LEFT JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.segment, s.region
"""


def default_profile_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/ledgerlens/profiles/default"


def read_explicit(spark: SparkSession, profile_dir: str, name: str) -> DataFrame:
    """Read a table with an explicit schema (canonical columns only) and cast it to canonical types."""
    path = table_path(profile_dir, name)
    stored = spark.read.parquet(path).schema
    canonical = PROFILE_TABLES[name]
    explicit = T.StructType([stored[f.name] if f.name in stored.names else f for f in canonical.fields])
    return conform(spark.read.schema(explicit).parquet(path), canonical)


def load_profile(spark: SparkSession, profile_dir: str, profile_root: str | None = None) -> DataFrame:
    """Read the five tables, cast them to the canonical schema and commit them as one profile."""
    tables = {name: read_explicit(spark, profile_dir, name) for name in PROFILE_TABLES}
    return commit_tables(spark, profile_root or default_profile_root(spark), tables)


def profile_status(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Per table: row count, missing required sales columns, and whether the whole profile is ready."""
    parts, profile = [], Profile(spark, profile_dir)
    for name in PROFILE_TABLES:
        try:
            df = profile.table(name)
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, 0, "", False)],
                                               "table_name string, rows long, missing_columns string, present boolean"))
            continue
        missing = ",".join(c for c in SALES_REQUIRED if c not in df.columns) if name == "sales_fact" else ""
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.lit(missing).alias("missing_columns"), F.lit(True).alias("present")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ready_rows = out.agg(F.min(F.col("present") & (F.col("rows") > 0) & (F.col("missing_columns") == ""))
                         .alias("ready"))
    return out.crossJoin(ready_rows).select("table_name", "rows", "missing_columns", "ready")


def is_ready(status: DataFrame) -> bool:
    row = status.agg(F.min("ready").alias("r")).first()
    return bool(row and row["r"])


class SchemaMismatchError(ValueError):
    """An uploaded table lacks canonical columns."""


def overwrite_table(spark: SparkSession, upload: DataFrame, name: str, profile_root: str) -> DataFrame:
    """Replace one profile table with an upload after checking its columns; returns the stored table.

    The check runs before anything is written; the new table becomes current
    only when its commit row lands, so a failure keeps the earlier table.
    """
    canonical = PROFILE_TABLES[name]
    missing = [f.name for f in canonical.fields if f.name not in upload.columns]
    if missing:
        raise SchemaMismatchError(f"{name} upload lacks column(s): {', '.join(missing)}")
    commit_tables(spark, profile_root, {name: conform(upload, canonical)})
    return read_committed(spark, profile_root, name)


def overwrite_customers(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Replace the stored profile's customers with the folder's customers table."""
    upload = Profile(spark, profile_dir).customers
    return overwrite_table(spark, upload, "customers", default_profile_root(spark)).select(*CUSTOMERS.names)


def export_campaigns_csv(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the campaign list as one CSV file and read it back with every field as text."""
    out = out_dir or job_dir(spark, "export_csv")
    files.export_csv(Profile(spark, profile_dir).campaigns, f"{out}/campaigns")
    return files.read_csv_text(spark, f"{out}/campaigns")


def adhoc_sql(spark: SparkSession, profile_dir: str, text: str = SAMPLE_QUERY) -> DataFrame:
    return sql.adhoc_sql(spark, profile_dir, text)


def report_pack(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight datasets behind the workbook and the briefing; report rows per dataset."""
    p = Profile(spark, profile_dir)
    out = out_dir or job_dir(spark, "report_pack")
    datasets = {
        "monthly_performance": rev.monthly_performance(p.sales),
        "sales_sample": al.first_rows(p.sales, ["sale_id"], 1000),
        "customers": p.customers,
        "campaigns": p.campaigns,
        "products": p.products,
        "briefing_summary": al.briefing_summary(p.sales, p.customers, p.campaigns),
        "briefing_alerts": al.first_rows(al.alerts(p.products, p.campaigns, p.customers),
                                         ["alert_order", "entity", "value"], 4),
        "briefing_campaigns": al.first_rows(p.campaigns, ["campaign_id"], 6),
    }
    rows = []
    for name, df in datasets.items():
        df.write.parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "dataset string, rows long")


def dashboard_refresh(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the profile is ready, then compute KPIs, alert count and health score in one row.

    An unready profile stops the job with an empty result.  The alert log is
    written and counted from the stored copy.
    """
    schema = ("revenue decimal(18,2), gross_margin_pct double, retention_pct double, growth_pct double, "
              "alert_count bigint, score int, band string")
    if not is_ready(profile_status(spark, profile_dir)):
        return spark.createDataFrame([], schema)
    p = Profile(spark, profile_dir)
    out = out_dir or job_dir(spark, "dashboard_refresh")
    al.alerts(p.products, p.campaigns, p.customers).write.parquet(f"{out}/alert_log")
    count = spark.read.parquet(f"{out}/alert_log").agg(F.count(F.lit(1)).alias("alert_count"))
    kpis = al.kpis_with_alert_count(p.sales, p.products, p.customers, count)
    return al.health_score(kpis).select("revenue", "gross_margin_pct", "retention_pct", "growth_pct",
                                        "alert_count", "score", "band")


def profile_audit(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the rows that break each audit rule apart for review, and report how many there are."""
    p = Profile(spark, profile_dir)
    out = out_dir or job_dir(spark, "profile_audit")
    found = {
        "sales": audit.faulty_sales(p.sales, p.customers, p.products),
        "repeated_sales": audit.repeated_sales(p.sales).withColumn("rule", F.lit("sale_repeated")),
        "products": p.products.where("cost > price").withColumn("rule", F.lit("product_below_cost")),
        "campaigns": p.campaigns.where("end_date < start_date").withColumn("rule", F.lit("campaign_dates_reversed")),
        "financials": audit.repeated_months(p.financials).withColumn("rule", F.lit("month_repeated")),
    }
    counts = dict.fromkeys(audit.RULES, 0)
    for name, rows in found.items():
        rows.write.parquet(f"{out}/{name}")
        counts |= {r["rule"]: r["count"] for r in spark.read.parquet(f"{out}/{name}").groupBy("rule").count().collect()}
    return spark.createDataFrame(list(counts.items()), "rule string, rows long")


# Reference SQL of the profile jobs over the same tables.
LOAD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in PROFILE_TABLES)

PROFILE_STATUS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}"
                                 for name in PROFILE_TABLES)})
SELECT table_name, rows, '' AS missing_columns, (SELECT MIN(rows) > 0 FROM c) AS ready FROM c
"""

OVERWRITE_CUSTOMERS_SQL = "SELECT * FROM customers"

EXPORT_CAMPAIGNS_CSV_SQL = """
SELECT campaign_id::VARCHAR AS campaign_id, name, channel, strftime(start_date, '%Y-%m-%d') AS start_date,
       strftime(end_date, '%Y-%m-%d') AS end_date, budget::VARCHAR AS budget,
       revenue_generated::VARCHAR AS revenue_generated, clicks::VARCHAR AS clicks,
       impressions::VARCHAR AS impressions, conversions::VARCHAR AS conversions
FROM marketing_campaigns
"""

ADHOC_SQL_SQL = SAMPLE_QUERY

REPORT_PACK_SQL = f"""
SELECT 'monthly_performance' AS dataset,
       (SELECT COUNT(DISTINCT strftime(sale_date, '%Y-%m')) FROM sales_fact WHERE sale_date IS NOT NULL) AS rows
UNION ALL SELECT 'sales_sample', LEAST(1000, (SELECT COUNT(*) FROM sales_fact))
UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers)
UNION ALL SELECT 'campaigns', (SELECT COUNT(*) FROM marketing_campaigns)
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products)
UNION ALL SELECT 'briefing_summary', 1
UNION ALL SELECT 'briefing_alerts', LEAST(4, (SELECT COUNT(*) FROM ({al.ALERTS_SQL})))
UNION ALL SELECT 'briefing_campaigns', LEAST(6, (SELECT COUNT(*) FROM marketing_campaigns))
"""

DASHBOARD_REFRESH_SQL = f"""
SELECT revenue, gross_margin_pct, retention_pct, growth_pct, alert_count, score, band
FROM ({al.health_score_sql(al.EXECUTIVE_KPIS_SQL)})
"""
