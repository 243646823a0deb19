"""A profile store whose tables are replaced in one step.

Each write goes to a new version folder; only after every table of the
write has landed is one row per table appended to the ``_commits`` log
(append never removes anything).  Readers resolve a table to the newest
committed version holding it, so a job that stops half-way leaves the
previous profile in force, and a rerun simply commits a new version.
Nothing is deleted: superseded versions stay on disk until an operator
prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.session import new_run_id

COMMITS = "_commits"
COMMIT_SCHEMA = "version string, table_name string, path string, row_count long"


class Draft:
    """A version being written table by table; readers see none of it before ``commit``.

    ``version`` names the version (it must sort after earlier ones); each
    attempt writes to a folder of its own, so a retried write never touches
    the files of an earlier attempt.
    """

    def __init__(self, spark: SparkSession, root: str, version: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version or new_run_id()
        self.attempt = new_run_id()
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as stored, for the tables derived from it."""
        path = f"{self.root}/{self.version}/{self.attempt}/{name}"
        df.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.parquet(path)

    def commit(self) -> DataFrame:
        """Put all written tables in force together; returns (table_name, row_count)."""
        # Row counts come from the Parquet footers of the files just written.
        entries = [(self.version, name, path, self.spark.read.parquet(path).count()) for name, path in self.paths.items()]
        log = self.spark.createDataFrame(entries, COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")
        return self.spark.createDataFrame([(name, rows) for _, name, _, rows in entries], "table_name string, row_count long")


def commit_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  version: str | None = None) -> DataFrame:
    """Write ``tables`` as a new version and commit them together; returns (table_name, row_count)."""
    draft = Draft(spark, root, version)
    for name, df in tables.items():
        draft.write(name, df)
    return draft.commit()


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or None when nothing was ever committed under ``root``."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def table_locations(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of every table's newest committed version, all from one look at the log; empty without a log."""
    log = committed(spark, root)
    if log is None:
        return {}
    return dict(map(tuple, log.groupBy("table_name").agg(F.max_by("path", "version")).collect()))


def table_location(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of one table."""
    return table_locations(spark, root).get(name)


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_location(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed table {name!r} under {root}")
    return spark.read.parquet(path)


def has_version(spark: SparkSession, root: str, version: str) -> bool:
    """Whether ``version`` was committed under ``root``."""
    log = committed(spark, root)
    return log is not None and bool(log.where(F.col("version") == version).take(1))


def read_committed_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = table_location(spark, root, name)
    return spark.read.parquet(path) if path else None


def read_parts(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table that each version adds rows to: all its committed versions together; None without any."""
    log = committed(spark, root)
    paths = [r["path"] for r in log.where(F.col("table_name") == name).select("path").collect()] if log else []
    return spark.read.parquet(*paths) if paths else None
