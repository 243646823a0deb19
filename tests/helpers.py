"""Small table builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.schema import ALL_TABLES


def _coerce(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, T.DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(data_type, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A canonical table from dicts; columns left out are null."""
    schema = ALL_TABLES[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_profile(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write tables as ``<folder>/<name>.parquet``; tables not given are written empty."""
    for name in ALL_TABLES:
        table(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
