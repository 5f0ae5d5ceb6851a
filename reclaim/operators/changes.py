"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(``key``, change_type, changed_columns, old_values, new_values) for every row that is new, dropped or changed.

    Both versions have the same columns and at most one row for each key.  A null equals only a
    null, and text is compared exactly.  The names of changed columns are in alphabetical order,
    their values are given as text in the same order; new and dropped rows have empty lists.
    """
    columns = sorted(c for c in after.columns if c != key)

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_{name}"), F.struct(*[F.col(c) for c in columns]).alias(name))

    joined = packed(before, "old").join(packed(after, "new"), F.col("_old") == F.col("_new"), "full")
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.struct(
        F.lit(c).alias("name"), F.col(f"old.{c}").cast("string").alias("old"), F.col(f"new.{c}").cast("string").alias("new"))) for c in columns]
    changes = F.when(both & ~F.col("old").eqNullSafe(F.col("new")), F.array_compact(F.array(*differing))).otherwise(
        F.array().cast("array<struct<name:string,old:string,new:string>>"))
    kind = F.when(F.col("_old").isNull(), "NEW").when(F.col("_new").isNull(), "DROPPED").when(F.size("changes") > 0, "CHANGED")
    found = joined.withColumn("changes", changes).select(F.coalesce("_new", "_old").alias(key), kind.alias("change_type"), "changes")
    return found.where(F.col("change_type").isNotNull()).select(
        key, "change_type", F.col("changes.name").alias("changed_columns"), F.col("changes.old").alias("old_values"), F.col("changes.new").alias("new_values"))
