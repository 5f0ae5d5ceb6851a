"""Ranks of rows inside groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclaim.sources.stages import Stages

_TASK_BITS = 33


def rank_in_groups(df: DataFrame, group: list[str], order: list[str | Column], stages: Stages) -> DataFrame:
    """Add ``rank``: the number of rows before each row in its group, under ``order``.

    All rows are sorted over many tasks by group and order, and a row's place is its
    place in its task plus the rows of the tasks before.  A group that holds most of
    the rows is therefore spread over many tasks.  ``order`` should be total; rows
    tied in it get consecutive ranks.
    """
    keys = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    placed = stages.keep(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_place", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("_place", _TASK_BITS)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    spread = placed.withColumn("_task", task).join(F.broadcast(tasks), "_task")
    spread = spread.withColumn("_place", F.col("_place").bitwiseAND((1 << _TASK_BITS) - 1) + F.col("_before"))
    firsts = stages.keep(spread.groupBy(*group).agg(F.min("_place").alias("_first")), "firsts")
    same = F.lit(True)
    for c in group:
        same = same & spread[c].eqNullSafe(firsts[c])
    joined = spread.join(firsts, same)
    return joined.select(*[spread[c] for c in df.columns], (F.col("_place") - F.col("_first")).alias("rank"))
