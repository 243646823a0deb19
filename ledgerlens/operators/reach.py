"""Different buyers per month, year and all time, from summaries that new months only add to.

Counts of different customers can't be added up, as one may buy in several months.  So each month, region and category
keeps a sketch of its buyers, which can be merged: a few kilobytes that give their number within about one percent,
however many there are.  Any longer period is answered from the stored sketches, and the sales aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_id
from ledgerlens.sources import store

#: Base-2 logarithm of a sketch's registers; the standard error is about 0.8 percent.
SKETCH_BITS = 14


def monthly_buyers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``month, dimension, item, buyers``: a sketch of the customers of each month in all, by region and by category."""
    bought = (sales.where("customer_id is not null and sale_date is not null")
              .select("customer_id", F.date_format("sale_date", "yyyy-MM").alias("month"), "region", "product_id").distinct())
    items = F.array(*[F.struct(F.lit(dimension).alias("dimension"), item.alias("item")) for dimension, item in {
        "all": F.lit("all"), "region": F.col("region"), "category": F.col("category")}.items()])
    return (bought.join(products.select("product_id", "category"), "product_id", "left")
            .select("customer_id", "month", F.explode(items).alias("i")).groupBy("month", "i.dimension", "i.item")
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")))


def add_months(spark: SparkSession, root: str, sales: DataFrame, products: DataFrame) -> None:
    """Add the sales' summaries to those stored under ``root``; sales of a month may come in several parts."""
    store.commit_tables(spark, root, {"monthly_buyers": monthly_buyers(sales, products)}, version=new_run_id())


def buyer_reach(spark: SparkSession, root: str) -> DataFrame:
    """The number of different buyers per month, year and all time, from the stored summaries alone."""
    stored = store.read_parts(spark, root, "monthly_buyers")
    if stored is None:
        raise FileNotFoundError(f"no summaries under {root}")
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (stored.select(F.explode(periods).alias("period"), "dimension", "item", "buyers")
            .groupBy("period", "dimension", "item").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))
