"""Any-match indicator columns over the active rows of each key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclaim.functions.time import active_at


def active_indicators(df: DataFrame, keys: Sequence[str], begin: str, end: str, at: Column,
                      flags: Mapping[str, Column]) -> DataFrame:
    """Per key with at least one row active at ``at``: one Y/N column per named condition.

    A flag is Y when any active row satisfies its condition.  Keys without an active
    row are absent.  The aggregation is partial on the map side.
    """
    active = df.where(active_at(F.col(begin), F.col(end), at))
    aggs = [
        F.when(F.max(F.coalesce(cond, F.lit(False)).cast("int")) == 1, "Y").otherwise("N").alias(name)
        for name, cond in flags.items()
    ]
    return active.groupBy(*keys).agg(*aggs)
