"""Unions aligned by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all_columns(*dfs: DataFrame) -> DataFrame:
    """Union by name over all columns; columns missing from a side are null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_shared_columns(*dfs: DataFrame) -> DataFrame:
    """Union by name over the columns every side has, in the first side's order."""
    shared = [c for c in dfs[0].columns if all(c in d.columns for d in dfs[1:])]
    return reduce(lambda a, b: a.unionByName(b), [d.select(*shared) for d in dfs])
