"""Streaming jobs over arriving ledger and sales files.

* The product catalogue, upserted by cleaned product name.
* Daily revenue of the uploaded ledger, with rows arriving over 30 days late
  counted apart and written to their own output.
* Revenue per sale region and month of the sales fact.

Every result is kept as per-key aggregates that merge associatively, so the
final table is the same whatever the batch sizes or the arrival order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import ledger_text as lt
from ledgerlens.functions.numeric import decimal_ratio, money, round_money
from ledgerlens.operators.ingest import COST_RATIO, FALLBACK_PRICE
from ledgerlens.schema import SALES_FACT, SALES_LEDGER
from ledgerlens.streaming.incremental import current_result, file_stream, maintain

LATE_AFTER_DAYS = 30


def _merge(current: DataFrame | None, partial: DataFrame, keys: list[str], combine: dict) -> DataFrame:
    """Upsert ``partial`` into ``current`` by ``keys``; ``combine`` maps column → (merge of two columns)."""
    if current is None:
        return partial
    a = current.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(c).alias(f"_a_{c}") for c in combine])
    b = partial.select(*[F.col(k).alias(f"_j_{k}") for k in keys], *[F.col(c).alias(f"_b_{c}") for c in combine])
    cond = None
    for k in keys:
        eq = a[f"_k_{k}"].eqNullSafe(b[f"_j_{k}"])
        cond = eq if cond is None else cond & eq
    joined = a.join(b, cond, "full_outer")
    out = [F.coalesce(F.col(f"_k_{k}"), F.col(f"_j_{k}")).alias(k) for k in keys]
    for c, fn in combine.items():
        left, right = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        out.append(F.when(left.isNull(), right).when(right.isNull(), left).otherwise(fn(left, right)).alias(c))
    return joined.select(*out)


def _add(x, y):
    return x + y


def _least(x, y):
    return F.least(x, y)


# --- product catalogue -----------------------------------------------------------------------

def catalogue_partial(batch: DataFrame) -> DataFrame:
    """Per cleaned product name: earliest (date, category), Σ amount and Σ quantity of the batch."""
    kept = batch.select(
        lt.parse_ledger_date("order_date").alias("sale_date"),
        lt.text_or_default("product_name", lt.DEFAULT_PRODUCT).alias("name"),
        lt.text_or_default("product_category", lt.DEFAULT_CATEGORY).alias("category"),
        lt.parse_quantity("quantity_ordered").alias("quantity"),
        lt.parse_amount("sales_revenue").alias("amount")).where(F.col("sale_date").isNotNull())
    return kept.groupBy("name").agg(
        F.min(F.struct("sale_date", "category")).alias("first"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("quantity").cast("long").alias("quantity"))


def catalogue_step(batch: DataFrame, current: DataFrame | None, batch_id: int) -> dict[str, DataFrame]:
    merged = _merge(current, catalogue_partial(batch), ["name"],
                    {"first": _least, "amount": _add, "quantity": _add})
    return {"result": merged}


def catalogue_view(state: DataFrame) -> DataFrame:
    """Price = Σamount / Σquantity (49.99 when not positive) and cost = 60% of price."""
    price = F.round(decimal_ratio("amount", "quantity"), 2)
    priced = state.select("name", F.col("first.category").alias("category"),
                          F.when(F.coalesce(price, F.lit(0)) <= 0, F.lit(FALLBACK_PRICE)).otherwise(price)
                          .cast("decimal(18,2)").alias("price"))
    return priced.withColumn("cost", round_money(F.col("price") * F.lit(COST_RATIO)))


def ledger_stream_import(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Run the catalogue upsert over every file in ``landing_dir`` and return the current catalogue."""
    stream = file_stream(spark, landing_dir, SALES_LEDGER, files_per_batch)
    maintain(stream, f"{out_dir}/catalogue", f"{out_dir}/checkpoint", catalogue_step).awaitTermination()
    return catalogue_view(current_result(spark, f"{out_dir}/catalogue"))


# --- daily revenue with late rows apart ------------------------------------------------------

def classify_arrivals(batch: DataFrame) -> DataFrame:
    """Kept ledger rows with sale_date, amount and whether they arrived over 30 days late."""
    kept = batch.select(
        "order_ref", "received_at", lt.parse_ledger_date("order_date").alias("sale_date"),
        lt.parse_amount("sales_revenue").alias("amount")).where(F.col("sale_date").isNotNull())
    deadline = F.to_timestamp_ntz(F.date_add("sale_date", LATE_AFTER_DAYS))
    return kept.withColumn("late", F.col("received_at") > deadline)


def daily_partial(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_date").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("amount"))), F.lit(Decimal("0"))).cast("decimal(28,2)")
        .alias("revenue"),
        F.count_if(~F.col("late")).alias("on_time_rows"), F.count_if(F.col("late")).alias("late_rows"))


def daily_step(batch: DataFrame, current: DataFrame | None, batch_id: int) -> dict[str, DataFrame]:
    rows = classify_arrivals(batch)
    merged = _merge(current, daily_partial(rows), ["sale_date"],
                    {"revenue": _add, "on_time_rows": _add, "late_rows": _add})
    return {"result": merged, f"late_{batch_id:012d}": rows.where(F.col("late")).drop("late")}


def stream_daily_revenue(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Run the daily revenue stream over ``landing_dir`` and return the current daily table."""
    stream = file_stream(spark, landing_dir, SALES_LEDGER, files_per_batch)
    maintain(stream, f"{out_dir}/daily", f"{out_dir}/checkpoint", daily_step).awaitTermination()
    daily = current_result(spark, f"{out_dir}/daily")
    return daily.select("sale_date", money("revenue").alias("revenue"), "on_time_rows", "late_rows")


# --- revenue per region and month ------------------------------------------------------------

def region_month_partial(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("sale_date").isNotNull())
            .groupBy("region", F.date_format("sale_date", "yyyy-MM").alias("sales_month"))
            .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("rows")))


def region_month_step(batch: DataFrame, current: DataFrame | None, batch_id: int) -> dict[str, DataFrame]:
    merged = _merge(current, region_month_partial(batch), ["region", "sales_month"], {"revenue": _add, "rows": _add})
    return {"result": merged}


def stream_region_month_revenue(spark: SparkSession, landing_dir: str, out_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Run the region-month revenue stream over ``landing_dir`` and return the current table."""
    stream = file_stream(spark, landing_dir, SALES_FACT, files_per_batch)
    maintain(stream, f"{out_dir}/region_month", f"{out_dir}/checkpoint", region_month_step).awaitTermination()
    result = current_result(spark, f"{out_dir}/region_month")
    return result.select("region", "sales_month", money("revenue").alias("revenue"), "rows")
