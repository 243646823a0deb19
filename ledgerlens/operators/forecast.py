"""Monthly revenue series and forecasts for many series in one Spark job.

A series is keyed by any columns (none for the whole business, product_id
for one series per product).  Series are built with a month spine per key,
so gaps become 0.  For Holt-Winters each series becomes one row with its months in
an array, which stays small however many sales a product has; a vectorized function
fits a batch of such rows at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import money
from ledgerlens.session import shared_dir, ship_package

SEASON = 12
HORIZON = 6
# Fixed smoothing parameters (level, trend, season) of the standard product forecast.
FIXED_PARAMS = (0.3, 0.1, 0.1)
# Candidate values of each smoothing parameter for the fitted forecast: a coarse grid,
# then a finer step around the best coarse triple.
PARAM_GRID = tuple(round(0.1 * i, 1) for i in range(0, 11))
REFINE_STEP = 0.05


def monthly_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Gap-free monthly revenue per key: one row per month from its first to its last sale."""
    keys = list(keys)
    usable = sales.where(F.col("sale_date").isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    monthly = (usable.groupBy(*keys, F.trunc("sale_date", "month").alias("date"))
               .agg(F.sum("total_amount").alias("_sales")))
    spans = monthly.groupBy(*keys).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    spine = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    filled = spine.join(monthly, [*keys, "date"], "left")
    return filled.select(*keys, "date", money(F.coalesce("_sales", F.lit(0))).alias("sales"))


MONTHLY_SERIES_SQL = """
WITH m AS (SELECT date_trunc('month', sale_date)::DATE AS date, SUM(total_amount) AS s
           FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1),
sp AS (SELECT unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 MONTH))::DATE AS date FROM m)
SELECT sp.date, CAST(COALESCE(m.s, 0) AS DECIMAL(18,2)) AS sales FROM sp LEFT JOIN m USING (date)
"""

PRODUCT_MONTHLY_SERIES_SQL = """
WITH m AS (SELECT product_id, date_trunc('month', sale_date)::DATE AS date, SUM(total_amount) AS s
           FROM sales_fact WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT product_id, MIN(date) lo, MAX(date) hi FROM m GROUP BY 1),
sp AS (SELECT product_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS date FROM b)
SELECT sp.product_id, sp.date, CAST(COALESCE(m.s, 0) AS DECIMAL(18,2)) AS sales
FROM sp LEFT JOIN m USING (product_id, date)
"""

CUSTOMER_MONTHLY_SERIES_SQL = PRODUCT_MONTHLY_SERIES_SQL.replace("product_id", "customer_id").replace(
    "AS sales", "AS spend")


def holt_winters_paths(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
                       horizon: int = HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """Additive Holt-Winters for one series under many parameter triples at once.

    ``alpha``, ``beta`` and ``gamma`` are arrays of equal length c.  Returns
    (fitted, forecast) with shapes (c, n) and (c, horizon); fitted is NaN where
    the model has no prediction yet.  A 12-month season is used from 24
    points on; shorter series get level and trend only.
    """
    return _smooth(y, alpha, beta, gamma, horizon)[:2]


def _smooth(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
            horizon: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fitted values, forecasts and summed squared one-step errors of every parameter triple."""
    n, c = len(y), len(alpha)
    fitted = np.full((n, c), np.nan)
    if n == 1:
        return fitted.T, np.full((c, horizon), y[0]), np.zeros(c)
    seasonal = n >= 2 * SEASON
    if seasonal:
        first, level = SEASON, np.full(c, y[:SEASON].mean())
        trend = np.full(c, (y[SEASON:2 * SEASON].mean() - y[:SEASON].mean()) / SEASON)
        seasons = np.repeat((y[:SEASON] - y[:SEASON].mean())[:, None], c, axis=1)
    else:
        first, level, trend = 1, np.full(c, y[0]), np.full(c, y[1] - y[0])
    keep_level, keep_trend, keep_season = 1 - alpha, 1 - beta, 1 - gamma
    ahead, new_level, part = np.empty(c), np.empty(c), np.empty(c)  # written over each month: new arrays take longer
    for t in range(first, n):
        np.add(level, trend, out=ahead)
        if seasonal:
            season = seasons[t % SEASON]
            np.add(ahead, season, out=fitted[t])
            np.subtract(y[t], season, out=new_level)
            np.multiply(alpha, new_level, out=new_level)
            np.subtract(y[t], level, out=part)
            part -= trend
            part *= gamma
            season *= keep_season
            season += part
        else:
            fitted[t] = ahead
            np.multiply(alpha, y[t], out=new_level)
        ahead *= keep_level
        new_level += ahead
        np.subtract(new_level, level, out=part)
        part *= beta
        trend *= keep_trend
        trend += part
        level, new_level = new_level, level
    steps = np.arange(1, horizon + 1)
    forecast = level[:, None] + steps * trend[:, None]
    if seasonal:
        forecast += seasons[(n - SEASON + (steps - 1) % SEASON) % SEASON].T
    errors = np.zeros((c, n))
    np.subtract(fitted[first:].T, y[first:], out=errors[:, first:])
    errors *= errors
    return fitted.T, forecast, errors.sum(axis=1)


@lru_cache(maxsize=4096)
def _param_grid(seasonal: bool, centre: tuple[float, float, float] | None = None
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if centre is None:
        axes = [np.array(PARAM_GRID)] * 3
    else:
        axes = [np.clip(c + REFINE_STEP * np.array([-1.0, 0.0, 1.0]), 0.0, 1.0) for c in centre]
    if not seasonal:
        axes[2] = np.array([0.0])
    a, b, g = np.meshgrid(*axes, indexing="ij")
    return a.ravel(), b.ravel(), g.ravel()


def _best_params(y: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit and forecast of the parameter triple with the least one-step squared error."""
    seasonal = len(y) >= 2 * SEASON
    best = None
    for centre in (None, "refine"):
        a, b, g = _param_grid(seasonal, None if centre is None else best[2])
        fitted, forecast, errors = _smooth(y, a, b, g, horizon)
        i = int(np.argmin(errors))
        if best is None or errors[i] <= best[0]:
            best = (errors[i], (fitted[i].copy(), forecast[i]), (float(a[i]), float(b[i]), float(g[i])))
    return best[1]


def fit_series(sales: pd.Series, params: tuple[float, float, float] | None, horizon: int) -> pd.DataFrame:
    """Holt-Winters for a batch of series, each an array of monthly values: arrays of fitted values and of forecasts."""
    fits = []
    for y in sales:
        if params is None:
            fits.append(_best_params(y, horizon))
        else:
            fitted, forecast = holt_winters_paths(y, *(np.array([v]) for v in params), horizon)
            fits.append((fitted[0], forecast[0]))
    return pd.DataFrame(fits, columns=["fitted", "forecast"])


def run_sorted_groups(batches, keys: list[str], kernel):
    """Apply ``kernel`` to every key group of key-sorted Arrow batches.

    A group may straddle two batches, so the rows of the last key of a batch
    are held back until the next batch shows whether the group goes on.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pd.concat([pending, batch], ignore_index=True)
        if batch.empty:
            continue
        last = tuple(batch[k].iloc[-1] for k in keys)
        tail = np.ones(len(batch), dtype=bool)
        for k, v in zip(keys, last):
            tail &= (batch[k] == v).to_numpy()
        pending = batch[tail]
        done = batch[~tail]
        if not done.empty:
            for _, group in done.groupby(keys, sort=False):
                yield kernel(group)
    if pending is not None and not pending.empty:
        yield kernel(pending)


def holt_winters(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON,
                 params: tuple[float, float, float] | None = None) -> DataFrame:
    """Fit additive Holt-Winters to every series and forecast ``horizon`` months.

    With ``params`` the smoothing parameters are fixed; without, each series
    picks the grid triple with the least one-step squared error (the grid
    includes the fixed triple, so the fit is never worse than it).
    """
    keys = list(keys)
    spark = series.sparkSession
    ship_package(spark)
    fit = F.pandas_udf(lambda sales: fit_series(sales, params, horizon), "fitted array<double>, forecast array<double>")
    months = F.sort_array(F.collect_list(F.struct("date", F.col("sales").cast("double").alias("actual"))))
    rows = series.groupBy(*keys).agg(months.alias("_months")).where(F.size("_months") > 0)
    # The series are small but their fits are not, so they are spread over an explicit number of
    # partitions, which adaptive execution keeps rather than coalescing a tiny shuffle into one task.
    # Partitioning on a hash of the key (not the key itself) keeps Spark from treating the shuffle
    # as redundant with the one before it.
    if keys:
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism)
        rows = rows.repartition(parts, F.xxhash64(*keys))
    nothing, last = F.lit(None).cast("double"), F.element_at("_months", -1)["date"]
    history = F.transform("_months", lambda m, i: F.struct(
        m["date"].alias("date"), m["actual"].alias("actual"), F.nullif(F.get("_fit.fitted", i), F.lit(math.nan)).alias("fitted"),
        nothing.alias("forecast")))
    ahead = F.transform("_fit.forecast", lambda value, i: F.struct(
        F.add_months(last, i + 1).alias("date"), nothing.alias("actual"), nothing.alias("fitted"), value.alias("forecast")))
    return (rows.withColumn("_fit", fit(F.col("_months.actual")))
            .select(*keys, F.explode(F.concat(history, ahead)).alias("_row")).select(*keys, "_row.*"))


def lag_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Three revenue lags, their mean, and the calendar month as sine and cosine.

    The first three months of each series lack lags and are dropped.  The
    window is partitioned by series key; a series has one row per month.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    sales = F.col("sales").cast("double")
    out = series.select(*keys, "date", sales.alias("sales"),
                        *[F.lag(sales, i).over(w).alias(f"lag_{i}") for i in (1, 2, 3)],
                        F.row_number().over(w).alias("_i"))
    angle = 2 * math.pi * F.month("date") / 12
    return (out.where(F.col("_i") > 3)
            .select(*keys, "date", "sales", "lag_1", "lag_2", "lag_3",
                    ((F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3).alias("roll_mean_3"),
                    F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos")))


LAG_FEATURES_SQL = f"""
WITH s AS ({MONTHLY_SERIES_SQL}),
l AS (SELECT date, sales::DOUBLE AS sales, LAG(sales::DOUBLE, 1) OVER w AS lag_1, LAG(sales::DOUBLE, 2) OVER w AS lag_2,
             LAG(sales::DOUBLE, 3) OVER w AS lag_3, ROW_NUMBER() OVER w AS i FROM s WINDOW w AS (ORDER BY date))
SELECT date, sales, lag_1, lag_2, lag_3, (lag_1 + lag_2 + lag_3) / 3 AS roll_mean_3,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM l WHERE i > 3
"""


def forecast_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """In-sample MAE, RMSE and R² per series over months with a fitted value."""
    keys = list(keys)
    used = scored.where(F.col("fitted").isNotNull() & F.col("actual").isNotNull())
    e = F.col("actual") - F.col("fitted")
    stats = used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.avg(F.abs(e)).alias("_mae"), F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"), F.var_pop("actual").alias("_var"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("points")))
    return stats.select(*keys, "points", F.round("_mae", 2).alias("mae"), F.round(F.sqrt("_mse"), 2).alias("rmse"),
                        F.round(r2, 3).alias("r_squared"))


FOREST_FEATURES = ["lag_1", "lag_2", "lag_3", "roll_mean_3", "month_sin", "month_cos"]


def fit_forecast_forest(series: DataFrame, trees: int = 100, depth: int = 6, seed: int = 42,
                        keys: Sequence[str] = ()):
    """One random forest on the lag-feature rows of all series: (model, assembler, training rows).

    The model is None when no series is long enough for such a row.  Rows are dealt by key and put in order first, as the
    forest's draws depend on where a row lies: the same series then give the same forest.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembler = VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features")
    spark = series.sparkSession
    rows = lag_features(series, keys)
    if keys:
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        rows = rows.repartition(parts, F.xxhash64(*keys)).sortWithinPartitions(*keys, "date")
    train = assembler.transform(rows)
    if train.isEmpty():
        return None, assembler, train
    model = RandomForestRegressor(labelCol="sales", featuresCol="features", numTrees=trees, maxDepth=depth,
                                  seed=seed, featureSubsetStrategy="all").fit(train)
    return model, assembler, train


def forest_forecast(series: DataFrame, horizon: int = HORIZON, trees: int = 100, depth: int = 6,
                    seed: int = 42, keys: Sequence[str] = ()) -> DataFrame:
    """Random-forest forecast of every monthly series from its lag and calendar features.

    One forest is trained on the lag-feature rows of all series.  A row per series then moves through the
    ``horizon`` future months, each predicted from lags that include the earlier predictions.  A series of
    fewer than four months has history rows only.
    """
    keys = list(keys)
    model, assembler, train = fit_forecast_forest(series, trees, depth, seed, keys)
    nothing = F.lit(None).cast("double")
    if model is None:
        return series.select(*keys, "date", F.col("sales").cast("double").alias("actual"), nothing.alias("fitted"),
                             nothing.alias("forecast"))
    fitted = model.transform(train).select(*keys, "date", F.col("prediction").alias("fitted"))
    history = (series.select(*keys, "date", F.col("sales").cast("double").alias("actual"))
               .join(fitted, [*keys, "date"], "left")
               .select(*keys, "date", "actual", "fitted", nothing.alias("forecast")))
    latest = Window.partitionBy(*keys).orderBy(F.desc("date"))
    state = (series.select(*keys, "date", F.col("sales").cast("double").alias("sales"))
             .withColumn("_r", F.row_number().over(latest)).where("_r <= 4").groupBy(*keys)
             .agg(F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n"),
                  *[F.max(F.when(F.col("_r") == i, F.col("sales"))).alias(f"lag_{i}") for i in (1, 2, 3)])
             .where("_n = 4").drop("_n"))
    for ahead in range(1, horizon + 1):
        angle = 2 * math.pi * F.month(F.add_months("_last", ahead)) / 12
        now = state.withColumns({"roll_mean_3": (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3,
                                 "month_sin": F.sin(angle), "month_cos": F.cos(angle)})
        state = model.transform(assembler.transform(now)).select(
            *keys, "_last", *[f"_{i}" for i in range(1, ahead)], F.col("prediction").alias(f"_{ahead}"),
            F.col("prediction").alias("lag_1"), F.col("lag_1").alias("lag_2"), F.col("lag_2").alias("lag_3"))
    months = F.array(*[F.struct(F.add_months("_last", i).alias("date"), F.col(f"_{i}").alias("forecast"))
                       for i in range(1, horizon + 1)])
    return history.unionByName(state.select(*keys, F.explode(months).alias("_m")).select(
        *keys, "_m.date", nothing.alias("actual"), nothing.alias("fitted"), "_m.forecast"))


#: A backtested series has this many months before those held out.
LEAST_HISTORY = 4


def backtest(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Forecast each series' last ``horizon`` months from the earlier ones with both models, and choose the better one.

    Series without ``LEAST_HISTORY`` earlier months are left out.  One row per series, model and held-out month;
    ``chosen`` is true for the model with the smaller squared error over all of them, ties to Holt-Winters.
    """
    keys, from_last = list(keys), Window.partitionBy(*keys).orderBy(F.desc("date"))
    shared_dir(series.sparkSession)
    placed = (series.withColumns({"_k": F.row_number().over(from_last), "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys))})
              .where(F.col("_n") >= horizon + LEAST_HISTORY).checkpoint())  # both models read it, the forest several times
    history = placed.where(F.col("_k") > horizon).select(*keys, "date", "sales")
    held_out = placed.where(F.col("_k") <= horizon).select(*keys, "date", F.col("sales").cast("double").alias("actual"))
    forecasts = [model(history, keys=keys, horizon=horizon).where("forecast is not null")
                 .select(*keys, F.lit(name).alias("model"), "date", "forecast")
                 for name, model in (("holt_winters", holt_winters), ("forest", forest_forecast))]
    tested = forecasts[0].unionByName(forecasts[1]).join(held_out, [*keys, "date"]).checkpoint()
    errors = tested.groupBy(*keys, "model").agg(F.sum((F.col("actual") - F.col("forecast")) ** 2).alias("error"))
    best = errors.groupBy(*keys).agg(F.min(F.struct("error", F.col("model") != "holt_winters", "model"))["model"].alias("_best"))
    return tested.join(best, keys).select(*keys, "model", "date", "actual", "forecast", (F.col("model") == F.col("_best")).alias("chosen"))


def chosen_forecast(series: DataFrame, keys: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """The coming ``horizon`` months of every series from the model that forecast its last months better.

    A series too short for that test gets Holt-Winters.
    """
    keys = list(keys)
    shared_dir(series.sparkSession)
    series = series.checkpoint()
    chosen = backtest(series, keys, horizon).where("chosen").select(*keys, F.col("model").alias("_best")).distinct()
    forecasts = [model(series, keys=keys, horizon=horizon).where("forecast is not null")
                 .select(*keys, "date", F.lit(name).alias("model"), "forecast")
                 for name, model in (("holt_winters", holt_winters), ("forest", forest_forecast))]
    return (forecasts[0].unionByName(forecasts[1]).join(chosen, keys, "left")
            .where(F.col("model") == F.coalesce("_best", F.lit("holt_winters"))).drop("_best"))


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Units sold per product and month, from its first sale to the latest month of all sales, with 0 for idle months."""
    monthly = (sales.where("product_id is not null and sale_date is not null")
               .groupBy("product_id", F.trunc("sale_date", "month").alias("date")).agg(F.sum("quantity").alias("_units")))
    latest = sales.agg(F.trunc(F.max("sale_date"), "month").alias("_hi"))
    spine = (monthly.groupBy("product_id").agg(F.min("date").alias("_lo")).crossJoin(latest)
             .select("product_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("date")))
    return spine.join(monthly, ["product_id", "date"], "left").select(
        "product_id", "date", F.coalesce("_units", F.lit(0)).cast("double").alias("sales"))


def stockout_forecast(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Each product's expected demand over ``HORIZON`` months and the month in which its stock falls to the reorder level."""
    ahead = (holt_winters(monthly_demand(sales), ["product_id"], params=FIXED_PARAMS).where("forecast is not null")
             .groupBy("product_id").agg(F.sort_array(F.collect_list(
                 F.struct("date", F.greatest("forecast", F.lit(0.0)).alias("units"))))["units"].alias("_units")))
    needed, months_left = F.lit(0.0), F.when(F.col("inventory_stock") <= F.col("min_reorder_level"), 0)
    for month in range(1, HORIZON + 1):
        needed = needed + F.coalesce(F.get("_units", F.lit(month - 1)), F.lit(0.0))
        months_left = months_left.when(
            F.col("inventory_stock") - needed <= F.col("min_reorder_level") + F.lit(1e-6), month)
    return products.join(ahead, "product_id", "left").select(
        "product_id", "name", "inventory_stock", "min_reorder_level", needed.alias("forecast_units"),
        months_left.cast("int").alias("months_left"))
