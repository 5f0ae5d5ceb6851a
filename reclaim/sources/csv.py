"""Delimited text sources: a header line, the text NULL for nulls and a declared schema.

Timestamps are written and read as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header, ``NULL`` as null and the given schema; quoted spaces survive."""
    return (spark.read.option("header", True).option("nullValue", "NULL")
            .option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the same text form: header, NULL for nulls, quoted fields."""
    (df.write.option("header", True).option("nullValue", "NULL").option("quoteAll", True)
     .option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).mode("errorifexists").csv(path))
