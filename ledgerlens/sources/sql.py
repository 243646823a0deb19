"""Ad-hoc, read-only SQL over one profile.

The profile's tables are registered as temporary views under their plain
names, so a user's SELECT resolves ``sales_fact`` or ``customers`` to the
chosen profile.  ``spark.sql`` runs commands eagerly, so Spark's own query
parser must accept the text first; it refuses everything that writes.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import PROFILE_TABLES
from ledgerlens.sources.profile import Profile


class ReadOnlyError(ValueError):
    """The text is not a read-only query."""


def register_profile(spark: SparkSession, profile_dir: str) -> None:
    profile = Profile(spark, profile_dir)
    for name in PROFILE_TABLES:
        profile.table(name).createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, profile_dir: str, text: str) -> DataFrame:
    """Run a user's SELECT against the profile in ``profile_dir``; the text reaches Spark unchanged."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(text)
        register_profile(spark, profile_dir)
        return spark.sql(text)
    except ParseException as error:
        raise ReadOnlyError("only a single SELECT query can be run") from error
