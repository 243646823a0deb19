"""Percentiles of the customers' lifetime spend, for any mix of regions and segments, from stored sketches.

Percentiles of groups can't be combined, but the groups' quantile sketches can: a few kilobytes each, however many
customers they stand for.  A percentile's customer is at most about one percent of the customers from its exact place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; the rank error is below one percent at this size.
SKETCH_SIZE = 400
SHARES = (0.25, 0.5, 0.75, 0.9, 0.98)


def spend_sketches(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """``region, segment, spend``: a sketch of the lifetime spend of those customers who have bought."""
    spent = sales.where("customer_id is not null").groupBy("customer_id").agg(F.sum("total_amount").cast("double").alias("spent"))
    return (spent.where("spent is not null").join(customers.select("customer_id", "region", "segment"), "customer_id")
            .groupBy("region", "segment").agg(F.kll_sketch_agg_double("spent", SKETCH_SIZE).alias("spend")))


def spend_percentiles(sketches: DataFrame, shares: tuple[float, ...] = SHARES) -> DataFrame:
    """Spend at each share of the customers, in all, by region, by segment and by both; ``scope`` tells which.

    A region or segment is null where the scope spans all of them, or where customers have none.
    """
    scope = F.element_at(F.array(*map(F.lit, ("region and segment", "region", "segment", "all"))), (F.grouping_id() + 1).cast("int"))
    merged = sketches.cube("region", "segment").agg(scope.alias("scope"), F.kll_merge_agg_double("spend", SKETCH_SIZE).alias("spend"))
    percentiles = F.array(*[F.struct(F.lit(share).alias("share"), F.kll_sketch_get_quantile_double("spend", F.lit(share)).alias("spend"))
                            for share in shares])
    return merged.select("scope", "region", "segment", F.kll_sketch_get_n_double("spend").alias("customers"),
                         F.explode(percentiles).alias("p")).select("scope", "region", "segment", "customers", "p.*")
