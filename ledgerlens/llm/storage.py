"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import job_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once and read back, so that later steps neither repeat its work nor depend on its executors."""
    path = job_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
