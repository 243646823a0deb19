"""Forecasting jobs: monthly series, Holt-Winters per product and a forest forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import forecast as fc
from ledgerlens.operators import levels
from ledgerlens.sources.profile import Profile


def monthly_series(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.monthly_series(Profile(spark, profile_dir).sales)


def product_monthly_series(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.monthly_series(Profile(spark, profile_dir).sales, ["product_id"])


def holt_winters_fixed(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.holt_winters(product_monthly_series(spark, profile_dir), ["product_id"], params=fc.FIXED_PARAMS)


def holt_winters(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.holt_winters(product_monthly_series(spark, profile_dir), ["product_id"])


def lag_features(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.lag_features(monthly_series(spark, profile_dir))


def forest_forecast(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.forest_forecast(monthly_series(spark, profile_dir))


def forecast_metrics(spark: SparkSession, profile_dir: str) -> DataFrame:
    return fc.forecast_metrics(holt_winters_fixed(spark, profile_dir), ["product_id"])


def region_monthly_series(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Gap-free monthly revenue per sale region (rows without a region are left out)."""
    return fc.monthly_series(Profile(spark, profile_dir).sales, ["region"])


def region_holt_winters(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Fitted Holt-Winters and a six-month forecast for every sale region, in one job."""
    return fc.holt_winters(region_monthly_series(spark, profile_dir), ["region"])


def holt_winters_metrics(spark: SparkSession, profile_dir: str) -> DataFrame:
    """In-sample MAE, RMSE and R² of the fitted per-product Holt-Winters models."""
    return fc.forecast_metrics(holt_winters(spark, profile_dir), ["product_id"])


def forecast_feature_importance(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Impurity importance of the lag and calendar features of the forecast forest, largest first."""
    from ledgerlens.operators.learning import feature_importance, importance_frame

    model, _, _ = fc.fit_forecast_forest(monthly_series(spark, profile_dir))
    return importance_frame(spark, feature_importance(model, fc.FOREST_FEATURES))


def customer_monthly_series(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Gap-free monthly spend per customer."""
    return fc.monthly_series(Profile(spark, profile_dir).sales, ["customer_id"]).withColumnRenamed("sales", "spend")


def product_forest_forecast(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Six months ahead for every product, from one forest over all products' months."""
    return fc.forest_forecast(product_monthly_series(spark, profile_dir), keys=["product_id"])


def product_holt_winters_by_region(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Fitted Holt-Winters per product and sale region; sales without a region form series of their own."""
    # Series keys are never null, so a region travels as a text that starts with "=" and a missing one as "".
    sales = Profile(spark, profile_dir).sales.withColumn(
        "region_key", F.coalesce(F.concat(F.lit("="), "region"), F.lit("")))
    keys = ["product_id", "region_key"]
    region = F.when(F.col("region_key") != "", F.expr("substring(region_key, 2)"))
    return fc.holt_winters(fc.monthly_series(sales, keys), keys).select(
        "product_id", region.alias("region"), "date", "actual", "fitted", "forecast")


def stockout_forecast(spark: SparkSession, profile_dir: str) -> DataFrame:
    """When each product's stock will fall to its reorder level."""
    p = Profile(spark, profile_dir)
    return fc.stockout_forecast(p.products, p.sales)


def forecast_backtest(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Both forecasters tested on every product's last six months."""
    return fc.backtest(product_monthly_series(spark, profile_dir), ["product_id"])


def chosen_forecast(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Six months ahead for every product, each with the model that the backtest chose for it."""
    return fc.chosen_forecast(product_monthly_series(spark, profile_dir), ["product_id"])


def revenue_level_shifts(spark: SparkSession, profile_dir: str) -> DataFrame:
    """Lasting changes of every product's monthly revenue."""
    return levels.level_shifts(product_monthly_series(spark, profile_dir), ["product_id"])
