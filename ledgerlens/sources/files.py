"""CSV in and out.

Writing keeps text exactly as it is (Spark's CSV writer trims white space by
default, so trimming is switched off), quotes fields holding a comma, quote
or line break, doubles embedded quotes, and leaves nulls as empty unquoted
fields.  Reading accepts quoted line breaks, so a record is never split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, files: int = 1) -> str:
    """Write ``df`` as UTF-8 CSV into the new folder ``path``, as one file with a header or as several.

    Each file takes one task to write, and one to read, since quoted line breaks keep it whole.  One file is meant for
    report-sized results; ``repartition`` (unlike ``coalesce``) keeps everything before the write parallel.
    """
    df.repartition(files).write.options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)
    return path


# Read-side null marker that never occurs in text: an empty unquoted field is null,
# while a quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read a CSV file or folder with a header; types inferred from the values when ``infer``."""
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", _NO_NULL_TEXT)
            .option("inferSchema", "true" if infer else "false").csv(path))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file keeping every field as text (empty unquoted fields become null)."""
    return read_csv(spark, path, infer=False)


def csv_summary(df: DataFrame) -> DataFrame:
    """One row: the number of data rows and of header columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
