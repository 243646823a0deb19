"""The customers' spending forecast: its quality, and that the backtest sees nothing of the tested days."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.value_forecast import customer_value_forecast


def test_backtest_is_good_and_blind(spark, data_dir):
    customers, sales = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("customers", "sales_fact"))
    got = {r["customer_id"]: r for r in customer_value_forecast(customers, sales).collect()}
    assert len(got) == customers.count() and all(min(r["backtest_spend"], r["next_spend"]) >= 0 for r in got.values())
    actual = sum(r["actual_spend"] for r in got.values())
    assert 0.5 < sum(r["backtest_spend"] for r in got.values()) / float(actual) < 2
    best = sorted(got.values(), key=lambda r: -r["backtest_spend"])[:math.ceil(len(got) / 10)]
    assert sum(r["actual_spend"] for r in best) >= actual / 2

    end = sales.agg(F.date_sub(F.max("sale_date"), 180)).first()[0]
    later = sales.withColumn("total_amount", F.when(F.col("sale_date") > F.lit(end), F.col("sale_id") % 900 + 1)
                             .otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    for r in customer_value_forecast(customers, later).collect():
        assert r["backtest_spend"] == pytest.approx(got[r["customer_id"]]["backtest_spend"], rel=1e-6, abs=1e-6)
