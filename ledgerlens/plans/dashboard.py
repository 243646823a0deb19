"""Dashboard jobs: alerts, headline KPIs, the health score and report summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import alerts as al
from ledgerlens.sources.profile import Profile


def inventory_alerts(spark: SparkSession, profile_dir: str) -> DataFrame:
    return al.inventory_alerts(Profile(spark, profile_dir).products)


def campaign_alerts(spark: SparkSession, profile_dir: str) -> DataFrame:
    return al.campaign_alerts(Profile(spark, profile_dir).campaigns)


def retention_alerts(spark: SparkSession, profile_dir: str) -> DataFrame:
    return al.retention_alerts(Profile(spark, profile_dir).customers)


def alerts(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return al.alerts(p.products, p.campaigns, p.customers)


def executive_kpis(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return al.executive_kpis(p.sales, p.products, p.customers, p.campaigns)


def health_score(spark: SparkSession, profile_dir: str) -> DataFrame:
    return al.health_score(executive_kpis(spark, profile_dir)).select("score", "band")


def briefing_summary(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return al.briefing_summary(p.sales, p.customers, p.campaigns)


def result_takeaway(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return al.result_takeaway(p.sales, p.customers, p.products)
