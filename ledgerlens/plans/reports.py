"""The stored report queries of the dashboard: revenue, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers as cust
from ledgerlens.operators import marketing as mkt
from ledgerlens.operators import products as prod
from ledgerlens.operators import reach, spend
from ledgerlens.operators import revenue as rev
from ledgerlens.session import job_dir
from ledgerlens.sources.profile import Profile


def total_revenue(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.total_revenue(Profile(spark, profile_dir).sales)


def revenue_by_region(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.revenue_by_region(Profile(spark, profile_dir).sales)


def revenue_by_category(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return rev.revenue_by_category(p.sales, p.products)


def revenue_by_region_channel(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.revenue_by_region_channel(Profile(spark, profile_dir).sales)


def category_product_revenue(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return rev.category_product_revenue(p.sales, p.products)


def monthly_growth(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.monthly_growth(Profile(spark, profile_dir).sales)


def regional_running_total(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.regional_running_total(Profile(spark, profile_dir).sales)


def monthly_performance(spark: SparkSession, profile_dir: str) -> DataFrame:
    return rev.monthly_performance(Profile(spark, profile_dir).sales)


def segment_revenue_trend(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return rev.segment_revenue_trend(p.sales, p.customers)


def top_products(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return prod.top_products(p.sales, p.products)


def abc_classification(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return prod.abc_classification(p.products, p.sales)


def low_stock(spark: SparkSession, profile_dir: str) -> DataFrame:
    return prod.low_stock(Profile(spark, profile_dir).products)


def restock_priorities(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return prod.restock_priorities(p.products, p.sales)


def clv_ranking(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return cust.clv_ranking(p.customers, p.sales)


def churn_distribution(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.churn_distribution(Profile(spark, profile_dir).customers)


def segment_profile(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.segment_profile(Profile(spark, profile_dir).customers)


def churn_by_satisfaction(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.churn_by_satisfaction(Profile(spark, profile_dir).customers)


def age_histogram(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.age_histogram(Profile(spark, profile_dir).customers)


def rfm(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return cust.rfm(p.customers, p.sales)


def standardize_rfm(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.standardize_rfm(rfm(spark, profile_dir))


def cap_monetary(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.cap_monetary(rfm(spark, profile_dir))


def cap_monetary_approx(spark: SparkSession, profile_dir: str) -> DataFrame:
    return cust.cap_monetary_approx(rfm(spark, profile_dir))


def campaign_efficiency(spark: SparkSession, profile_dir: str) -> DataFrame:
    return mkt.campaign_efficiency(Profile(spark, profile_dir).campaigns)


def campaign_roi(spark: SparkSession, profile_dir: str) -> DataFrame:
    return mkt.campaign_roi(Profile(spark, profile_dir).campaigns)


def campaign_correlation(spark: SparkSession, profile_dir: str) -> DataFrame:
    return mkt.campaign_correlation(Profile(spark, profile_dir).campaigns)


def conversion_funnel(spark: SparkSession, profile_dir: str) -> DataFrame:
    return mkt.conversion_funnel(Profile(spark, profile_dir).campaigns)


def cohort_retention(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return cust.cohort_retention(p.customers, p.sales)


def repurchase_curve(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return cust.repurchase_curve(p.customers, p.sales)


def campaign_uplift(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return mkt.campaign_uplift(p.campaigns, p.sales)


def buyer_reach(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise the sales history's buyers by month, store that, and answer every period from it."""
    p, out = Profile(spark, profile_dir), out_dir or job_dir(spark, "buyer_reach")
    reach.add_months(spark, out, p.sales, p.products)
    return reach.buyer_reach(spark, out)


def spend_percentiles(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a spend sketch per region and segment, and read every percentile from those."""
    p, out = Profile(spark, profile_dir), out_dir or job_dir(spark, "spend_percentiles")
    spend.spend_sketches(p.customers, p.sales).write.parquet(f"{out}/sketches")
    return spend.spend_percentiles(spark.read.parquet(f"{out}/sketches"))
