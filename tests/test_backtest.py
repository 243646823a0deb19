"""Forecasts tested on months that the models have not seen."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecast as fc


def months(n: int, first: int = 0) -> list[dt.date]:
    return [dt.date(2020 + (first + k) // 12, (first + k) % 12 + 1, 1) for k in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up monthly sales of eight products; the last two are too short for a test."""
    draw = random.Random(3)
    return [(p, day, round(900 + 40 * p + 300 * math.sin(k / 2) + draw.uniform(-90, 90) + k * p, 2))
            for p, n in enumerate([40, 30, 24, 18, 12, 10, 9, 2]) for k, day in enumerate(months(n, p))]


def series(spark, rows):
    return spark.createDataFrame(rows, "product_id long, date date, sales double").withColumn("sales", F.col("sales").cast("decimal(18,2)"))


def test_held_out_months_influence_no_forecast(spark, rows):
    got = fc.backtest(series(spark, rows), ["product_id"]).collect()
    assert {r["product_id"] for r in got} == set(range(6)) and len(got) == 6 * 2 * 6
    last = {p: max(d for q, d, _ in rows if q == p) for p in range(8)}
    error = defaultdict(float)
    for r in got:
        assert (last[r["product_id"]] - r["date"]).days < 160
        error[r["product_id"], r["model"]] += (r["actual"] - r["forecast"]) ** 2
    for r in got:
        better = error[r["product_id"], "forest"] < error[r["product_id"], "holt_winters"]
        assert r["chosen"] == (r["model"] == ("forest" if better else "holt_winters"))

    changed = [(p, d, s if (last[p] - d).days >= 160 else 5 * s + 10_000 * p) for p, d, s in rows]
    other = {(r["product_id"], r["model"], r["date"]): r for r in fc.backtest(series(spark, changed), ["product_id"]).collect()}
    for r in got:
        twin = other[r["product_id"], r["model"], r["date"]]
        assert twin["forecast"] == pytest.approx(r["forecast"], rel=1e-9) and twin["actual"] != r["actual"]


def test_every_product_is_forecast_by_its_chosen_model(spark, rows):
    table = series(spark, rows)
    chosen = {r["product_id"]: r["model"] for r in fc.backtest(table, ["product_id"]).where("chosen").collect()}
    got = fc.chosen_forecast(table, ["product_id"]).collect()
    assert len(got) == 8 * 6
    assert all(r["model"] == chosen.get(r["product_id"], "holt_winters") for r in got)


def test_short_series_alone_have_history_rows(spark):
    short = series(spark, [(1, day, 5.0) for day in months(3)] + [(2, months(1)[0], 7.0)])
    got = fc.forest_forecast(short, keys=["product_id"]).collect()
    assert sorted((r["product_id"], r["actual"], r["fitted"], r["forecast"]) for r in got) == [
        (1, 5.0, None, None)] * 3 + [(2, 7.0, None, None)]
    assert fc.forest_forecast(short.where("product_id = 1").drop("product_id")).count() == 3
    assert fc.backtest(short, ["product_id"]).count() == 0
