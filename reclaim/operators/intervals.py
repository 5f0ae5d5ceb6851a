"""Points in time inside effective-dated intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclaim.functions.time import active_at

_SECONDS_PER_DAY = 86400


def join_points(intervals: DataFrame, points: DataFrame, begin: str, end: str, point: str, days: int = 32) -> DataFrame:
    """Every row of ``intervals`` with every row of ``points`` whose time lies in it (begin <= point < end).

    Both sides are cut into blocks of ``days`` days and joined on the block, so Spark plans an
    equality join instead of comparing all intervals with all points.  An interval is only spread
    over blocks between the first and the last point.  A null bound or point never matches.
    """
    def block(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / F.lit(days * _SECONDS_PER_DAY)).cast("int")

    span = points.agg(F.min(point).alias("first"), F.max(point).alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    reach = intervals.where((F.col(begin) <= last) & (F.col(end) > first) & (F.col(begin) < F.col(end)))
    blocks = F.sequence(block(F.greatest(F.col(begin), first)), block(F.least(F.col(end), last)))
    spread = reach.withColumn("_block", F.explode(blocks))
    return spread.join(points.withColumn("_block", block(F.col(point))), "_block").where(
        active_at(F.col(begin), F.col(end), F.col(point))).drop("_block")
