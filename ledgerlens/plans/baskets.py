"""Basket-analysis jobs, from baskets to a stored cross-sell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import baskets as bk
from ledgerlens.session import job_dir
from ledgerlens.sources.profile import Profile


def baskets(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return bk.baskets(p.sales, p.products)


def frequent_items(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return bk.frequent_items(p.sales, p.products)


def frequent_pairs(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return bk.frequent_pairs(p.sales, p.products)


def association_rules(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return bk.association_rules(p.sales, p.products)


def cross_sell(spark: SparkSession, profile_dir: str) -> DataFrame:
    return bk.cross_sell(association_rules(spark, profile_dir))


def market_basket(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole basket job: store baskets, rules and the cross-sell table, and return the latter.

    The basket-item table is written once and every later step reads it
    back, which cuts the lineage and keeps an executor loss from recomputing
    the scan and join of the sales fact.
    """
    p = Profile(spark, profile_dir)
    out = out_dir or job_dir(spark, "market_basket")
    bk.basket_items(p.sales, p.products).write.parquet(f"{out}/basket_items")
    items = spark.read.parquet(f"{out}/basket_items")
    items.groupBy("customer_id", "sale_date").agg(
        bk.F.array_sort(bk.F.collect_set("item")).alias("items")).write.parquet(f"{out}/baskets")
    frequent = bk.item_counts(items)
    frequent.write.parquet(f"{out}/frequent_items")
    frequent = spark.read.parquet(f"{out}/frequent_items")
    rules = bk.rules_from_pairs(bk.pair_counts(items, frequent), frequent)
    rules.write.parquet(f"{out}/rules")
    bk.cross_sell(spark.read.parquet(f"{out}/rules")).write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def product_bundles(spark: SparkSession, profile_dir: str) -> DataFrame:
    p = Profile(spark, profile_dir)
    return bk.product_bundles(p.sales, p.products)


def customer_recommendations(spark: SparkSession, profile_dir: str, out_dir: str | None = None) -> DataFrame:
    """Derive the rules, then store up to three recommendations for every customer."""
    p, out = Profile(spark, profile_dir), out_dir or job_dir(spark, "customer_recommendations")
    bk.association_rules(p.sales, p.products).write.parquet(f"{out}/rules")
    bk.customer_recommendations(spark.read.parquet(f"{out}/rules"), p.sales, p.products, p.customers).write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")
