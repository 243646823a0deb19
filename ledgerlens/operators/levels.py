"""Months in which a series moved to a lasting new level, for many series in one job.

A series is cut into stretches of constant level.  Every further stretch must lower the squared distance to the levels by
more than a penalty, which follows from how much neighbouring months differ, so that noise alone makes no new level.  All
cuts are weighed by dynamic programming, so the best one is found.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import run_sorted_groups
from ledgerlens.session import ship_package

PENALTY = 3.0
#: Cuts whose costs differ by less, relatively, are equally good.
TIE = 1e-9


def spreads(y: np.ndarray) -> np.ndarray:
    """The squared distance to their mean of the months ``i`` to ``j - 1``, at ``[i, j]``; infinite unless ``i < j``."""
    n = len(y)
    out = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        d = y[i:] - y[i]
        out[i, i + 1:] = np.maximum(0, np.cumsum(d * d) - np.cumsum(d) ** 2 / np.arange(1, n - i + 1))
    return out


def best_cut(y: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of the cheapest cut begin; of equally cheap ones, the cut with the fewest, then the earliest."""
    n = len(y)
    scale = np.abs(y).max() or 1.0
    y = y / scale
    per_stretch = penalty * np.mean(np.diff(y) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    cost = spreads(y) + per_stretch
    # rest[k][i]: the least cost of the months from i on in k + 1 stretches
    rest = [cost[:, n]]
    while len(rest) < n and (len(rest) + 1) * per_stretch < min(r[0] for r in rest):
        rest.append((cost + rest[-1]).min(axis=1))
    bound = min(r[0] for r in rest) * (1 + TIE)
    left = next(k for k, r in enumerate(rest) if r[0] <= bound)
    begins, spent = [0], 0.0
    while left:
        i = begins[-1]
        left -= 1
        begins.append(int(np.argmax(spent + cost[i] + rest[left] <= bound)))
        spent += cost[i, begins[-1]]
    return begins


def level_shifts(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per stretch of every series: its first and last month, its level, and the change from the one before."""
    keys, spark = list(keys), series.sparkSession
    ship_package(spark)

    def stretches(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("date")
        y = group["sales"].to_numpy(float)
        begins = best_cut(y)
        ends = [*begins[1:], len(y)]
        levels = np.array([y[a:b].mean() for a, b in zip(begins, ends, strict=True)])
        out = {k: group[k].iloc[0] for k in keys} | {
            "start_month": group["date"].iloc[begins].to_numpy(), "end_month": group["date"].iloc[[e - 1 for e in ends]].to_numpy(),
            "level": levels, "change": np.diff(levels, prepend=np.nan)}
        return pd.DataFrame(out)

    types = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    # Small rows but long work: an explicit number of partitions, as few bytes would otherwise share one task.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    dealt = (series.select(*keys, "date", F.col("sales").cast("double").alias("sales"))
             .repartition(parts, F.xxhash64(*keys)).sortWithinPartitions(*keys, "date"))
    found = dealt.mapInPandas(lambda batches: run_sorted_groups(batches, keys, stretches),
                              f"{types}, start_month date, end_month date, level double, change double")
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
