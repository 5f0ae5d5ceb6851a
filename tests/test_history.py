"""Balance history, contact gaps and changes between versions, against direct searches."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from reclaim.operators.changes import row_changes
from reclaim.operators.intervals import join_points
from reclaim.plans.owners import owners_as_of

START = dt.datetime(2020, 1, 1)


def test_points_in_intervals(spark):
    pick = random.Random(2)
    day = lambda n: None if n is None else START + dt.timedelta(days=n)
    spans = [(i, pick.choice([None, *range(-300, 900)]), pick.choice([None, 10 ** 6, *range(-300, 900)])) for i in range(300)]
    points = [0, 31, 32, 33, 64, 400, 401, 800]
    left = spark.createDataFrame([(i, day(a), day(b)) for i, a, b in spans], "id int, a timestamp, b timestamp")
    right = spark.createDataFrame([(n, day(n)) for n in points] + [(-1, None)], "n int, at timestamp")
    expected = {(i, n) for i, a, b in spans for n in points if a is not None and b is not None and a <= n < b}
    found = [(r["id"], r["n"]) for r in join_points(left, right, "a", "b", "at").collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_changes_between_versions(spark):
    schema = "id int, b string, a decimal(9,2), c timestamp"
    before = spark.createDataFrame([(1, "x", None, START), (2, "x", None, None), (3, None, None, None), (4, "s ", None, START)], schema)
    after = spark.createDataFrame([(1, "x", None, START), (2, None, None, START), (4, "s", None, START), (5, None, None, None)], schema)
    after = after.withColumn("a", F.when(F.col("id") == 4, F.lit(1.5)).cast("decimal(9,2)"))
    found = {r["id"]: tuple(r)[1:] for r in row_changes(before, after, "id").collect()}
    assert found == {2: ("CHANGED", ["b", "c"], ["x", None], [None, "2020-01-01 00:00:00"]), 3: ("DROPPED", [], [], []),
                     4: ("CHANGED", ["a", "b"], [None, "s "], ["1.50", "s"]), 5: ("NEW", [], [], [])}
