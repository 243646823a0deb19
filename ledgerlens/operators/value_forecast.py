"""What every customer will spend in the coming half year, and how well such a forecast would have done for the last one.

A forest learns from the customers' state on one day and their spending in the days after it.  Each forecast learns from
the period just before the one that it is for, so the backtest sees nothing of the days it is tested on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.learning import fit_table_model
from ledgerlens.session import shared_dir

DAYS = 180
#: Spans in days before a customer's reference day whose spending is told apart.
SPANS = (30, 90, 180, 365, 730)
LONG_AGO = 10_000


def spent_between(after: Column, until: Column) -> Column:
    return F.coalesce(F.sum(F.when((F.col("sale_date") > after) & (F.col("sale_date") <= until), F.col("total_amount"))), F.lit(0))


def customer_states(customers: DataFrame, sales: DataFrame, latest: DataFrame, days_ago: int, days: int = DAYS) -> DataFrame:
    """Each customer as of ``days_ago`` days before the latest sale, with ``future``, the spending in the ``days`` after it.

    Nothing but ``future`` depends on later sales.
    """
    dated = sales.where("customer_id is not null and sale_date is not null").crossJoin(F.broadcast(latest))
    day = F.date_sub("_D", days_ago)
    known = F.col("sale_date") <= day
    facts = dated.groupBy("customer_id").agg(
        *[spent_between(F.date_sub(day, n), day).cast("double").alias(f"spent_{n}") for n in SPANS],
        F.count_if(known).alias("lines"), F.count_distinct(F.when(known, F.col("sale_date"))).alias("purchase_days"),
        F.max(F.when(known, F.datediff(day, "sale_date") * -1)).alias("_last"),
        spent_between(day, F.date_add(day, days)).cast("decimal(18,2)").alias("future"))
    numbers = [f"spent_{n}" for n in SPANS] + ["lines", "purchase_days"]
    return (customers.select("customer_id", "signup_date", "segment", "region").join(facts, "customer_id", "left")
            .crossJoin(F.broadcast(latest)).select(
                "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers],
                F.coalesce(-F.col("_last"), F.lit(LONG_AGO)).alias("away"),
                F.coalesce(F.greatest(F.datediff(day, "signup_date"), F.lit(0)), F.lit(0)).alias("tenure"),
                *[F.coalesce(c, F.lit("")).alias(c) for c in ("segment", "region")],
                F.coalesce("future", F.lit(0)).cast("decimal(18,2)").alias("future")))


def customer_value_forecast(customers: DataFrame, sales: DataFrame, days: int = DAYS) -> DataFrame:
    """Every customer's spending in the last ``days`` days, its forecast from before them, and that of the coming days."""
    shared_dir(customers.sparkSession)
    latest = sales.agg(F.max("sale_date").alias("_D"))
    earlier, before, now = (customer_states(customers, sales, latest, k * days, days).checkpoint() for k in (2, 1, 0))

    def forecast(learnt_from: DataFrame, state: DataFrame, name: str) -> DataFrame:
        model = fit_table_model(learnt_from.drop("customer_id").withColumn("future", F.col("future").cast("double")), "future", classify=False)
        return model.predict(state.drop("future"), "_spend").select("customer_id", F.greatest("_spend", F.lit(0.0)).alias(name))

    return (before.select("customer_id", F.col("future").alias("actual_spend"))
            .join(forecast(earlier, before, "backtest_spend"), "customer_id").join(forecast(before, now, "next_spend"), "customer_id"))
