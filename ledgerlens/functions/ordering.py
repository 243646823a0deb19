"""Ordered computations that stay parallel.

A window with an ORDER BY but no PARTITION BY runs in a single task, which
does not survive a large table.  These helpers use a two-level prefix sum
instead: rows are put in buckets that are a monotone function of the sort key,
each bucket is summed (a small table, one row per bucket), the bucket totals
are turned into offsets, and the window runs inside each bucket with the
bucket's offset added.  Ties always share a bucket because the bucket is a
function of the sort value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_bucket(value: Column, resolution: int = 64) -> Column:
    """A monotone bucket of a number on a signed log scale (about 1.6% wide at 64)."""
    magnitude = F.floor(F.log1p(F.abs(value.cast("double"))) * resolution).cast("long")
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def sum_at_or_above(df: DataFrame, value_col: str, weight_col: str, out_col: str,
                    resolution: int = 64) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows whose value is at least this row's.

    Rows are first collapsed to one row per distinct value, so ties cannot
    skew a task; the bucket table has at most a few thousand rows (the log
    scale caps it), which bounds the broadcast of offsets.
    """
    per_value = df.groupBy(value_col).agg(F.sum(weight_col).alias("_w"))
    per_value = per_value.withColumn("_b", log_bucket(F.col(value_col), resolution))
    bucket_totals = per_value.groupBy("_b").agg(F.sum("_w").alias("_bw"))
    higher = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        "_b", F.coalesce(F.sum("_bw").over(higher), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = (per_value.join(F.broadcast(offsets), "_b")
                  .select(value_col, (F.col("_off") + F.sum("_w").over(inside)).alias(out_col)))
    return df.join(cumulative, value_col)


def sums_at_or_above(df: DataFrame, value_col: str, weights: dict[str, str], resolution: int = 64) -> DataFrame:
    """One row per distinct value with, for each ``out: weight`` pair, the sum of weight over values at or above it.

    Like :func:`sum_at_or_above` but for several weights at once, returning
    the per-value table (value, per-value sums ``_w_<out>``, cumulative sums).
    """
    per_value = df.groupBy(value_col).agg(*[F.sum(w).alias(f"_w_{o}") for o, w in weights.items()])
    per_value = per_value.withColumn("_b", log_bucket(F.col(value_col), resolution))
    bucket_totals = per_value.groupBy("_b").agg(*[F.sum(f"_w_{o}").alias(f"_bw_{o}") for o in weights])
    higher = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        "_b", *[F.coalesce(F.sum(f"_bw_{o}").over(higher), F.lit(0)).alias(f"_off_{o}") for o in weights])
    inside = Window.partitionBy("_b").orderBy(F.desc(value_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_value.join(F.broadcast(offsets), "_b").select(
        value_col, *[F.col(f"_w_{o}") for o in weights],
        *[(F.col(f"_off_{o}") + F.sum(f"_w_{o}").over(inside)).alias(o) for o in weights])


def global_row_number(df: DataFrame, order: list[Column], out_col: str, start: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, …`` in ``order`` with balanced tasks, whatever the key skew.

    The rows are range-partitioned on the order (Spark samples the keys, so a
    busy day or a common name prefix spreads over several partitions) and
    sorted inside each partition.  A row's number is then the count of rows in
    earlier partitions plus its position in its own partition.  The tagged
    rows are checkpointed to the shared folder so that the counting and the
    numbering see the same partitioning even if a task is re-run.
    Rows that tie on the whole order get consecutive numbers in an
    unspecified order.
    """
    from ledgerlens.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # In a partition, monotonically_increasing_id is the partition id shifted left 33 bits plus the
    # row's position, so the low bits give the position.
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out_col, (F.col("_off") + position + F.lit(start)).cast("long"))
    return numbered.drop("_pid", "_mid", "_off")
