"""Access to the tables of a profile folder.

A profile folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files), or is the root of a profile store.  Readers select only the columns an
operator uses, so Spark prunes the scan to them and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.store import table_locations


def table_path(profile_dir: str, name: str) -> str:
    return f"{profile_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, profile_dir: str, name: str) -> DataFrame:
    """Read one table of a profile folder, or the newest one of a profile store, as stored."""
    return Profile(spark, profile_dir).table(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to a canonical schema by column name; a value that does not fit becomes null.

    Columns missing from ``df`` are added as nulls; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Profile:
    """The tables of one profile folder or store, read lazily by name.

    For a store, the tables current when the profile is opened stay the ones read, whatever is committed later.
    """

    def __init__(self, spark: SparkSession, profile_dir: str):
        self.spark = spark
        self.profile_dir = profile_dir
        self.locations = table_locations(spark, profile_dir)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locations.get(name) or table_path(self.profile_dir, name))

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sales(self) -> DataFrame:
        return self.table("sales_fact")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("marketing_campaigns")

    @property
    def financials(self) -> DataFrame:
        return self.table("financials")

    @property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")

    @property
    def ledger(self) -> DataFrame:
        return self.table("sales_ledger")
