"""Splitting a table by a condition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_rows(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where ``cond`` holds, all other rows); an unknown condition goes to the rest."""
    holds = F.coalesce(cond, F.lit(False))
    return df.where(holds), df.where(~holds)


def tag_route(df: DataFrame, cond: Column, name: str = "route",
              match: str = "match", rest: str = "rest") -> DataFrame:
    """Both routes in one pass: a column naming each row's route."""
    return df.withColumn(name, F.when(F.coalesce(cond, F.lit(False)), match).otherwise(rest))
