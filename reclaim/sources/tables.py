"""Raw source tables, read from a folder of Parquet datasets named after each table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The twelve raw sources of a review run.
SOURCE_TABLES = (
    "account", "agreement", "agreement_edge", "party", "party_role", "address",
    "contact_log", "account_activity", "fund_position", "brokerage_position",
    "instrument", "code_rule",
)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing U+0020 from every top-level string column; all else unchanged.

    One projection, so it fuses into the scan's codegen stage.  Nested fields are
    trimmed by the operators that read them.
    """
    cols = [F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


class Sources:
    """The sources of one run, read lazily and memoised so plans share scans."""

    def __init__(self, spark: SparkSession, root: str, trimmed: bool = True,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.trimmed = trimmed
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._own = set(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = read_source(self.spark, self.root, name)
            self._frames[name] = trim_strings(df) if self.trimmed else df
        return self._frames[name]

    def having(self, name: str, column: str, value: str) -> DataFrame:
        """The rows of ``name`` whose ``column`` reads ``value`` once space-trimmed.

        Such text begins with the value or with a space.  Parquet can test that on the stored
        column and skip whole blocks of other rows, which it cannot do for trimmed text.
        """
        if name in self._own:
            df = self[name]
        else:
            raw = read_source(self.spark, self.root, name)
            df = raw.where(F.col(column).startswith(value) | F.col(column).startswith(" "))
            df = trim_strings(df) if self.trimmed else df
        return df.where(F.trim(F.col(column)) == value)

    def fingerprint(self) -> str:
        """A checksum of the names, sizes and times of all source files; tables given as frames count by name only."""
        found = []
        for name in SOURCE_TABLES:
            if name in self._own:
                found.append(name)
                continue
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{name}.parquet")
            files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
            while files.hasNext():
                one = files.next()
                found.append(f"{name}/{one.getPath().getName()}:{one.getLen()}:{one.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy in which ``name`` is replaced by ``df`` (used for incremental runs)."""
        frames = {k: self._frames[k] for k in self._own} | {name: df}
        return Sources(self.spark, self.root, self.trimmed, frames)
