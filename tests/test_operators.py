"""General operators on small made-up rows, against brute-force versions."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from reclaim.operators.ranking import first_per_key, top_per_key
from reclaim.operators.routing import route_rows, tag_route
from reclaim.operators.unions import union_all_columns, union_shared_columns
from reclaim.plans.owners import next_point_at_or_after
from reclaim.sources.stages import Stages

UTC = dt.timezone.utc


def test_next_point_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1, tzinfo=UTC)
    # made-up points: key 1 is hot, others sparse; some points share a day or a time
    points = [(1, base + dt.timedelta(hours=rng.randrange(0, 24 * 400))) for _ in range(300)]
    points += [(k, base + dt.timedelta(days=rng.randrange(0, 400))) for k in range(2, 6) for _ in range(3)]
    probes = [(k, base + dt.timedelta(hours=rng.randrange(-100, 24 * 420)), i)
              for i, k in enumerate([1] * 60 + [2, 3, 4, 5, 6] * 4)]
    pts = spark.createDataFrame(points, "k bigint, t timestamp")
    prb = spark.createDataFrame(probes, "k bigint, lo timestamp, tag int")
    got = {r.tag: r.next_point for r in next_point_at_or_after(pts, prb, "k").collect()}
    for k, lo, tag in probes:
        later = [t for kk, t in points if kk == k and t >= lo]
        expect = min(later).replace(tzinfo=None) if later else None
        assert got[tag] == expect, tag


def test_first_and_top_per_key_ignore_input_order(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, 3, "z"), (2, None, "x"), (2, 1, "y"), (3, 2, "q")]
    order = [F.col("v").desc_nulls_last(), F.col("s").asc()]
    for parts in (1, 3):
        df = spark.createDataFrame(rows, "k int, v int, s string").repartition(parts)
        assert sorted(tuple(r) for r in first_per_key(df, ["k"], order).collect()) == \
            [(1, 5, "a"), (2, 1, "y"), (3, 2, "q")]
        top = top_per_key(df, ["k"], order, 2, "rank").where(F.col("k") == 1).orderBy("rank").collect()
        assert [(r.s, r.rank) for r in top] == [("a", 1), ("b", 2)]


def test_route_rows_sends_unknown_to_rest(spark):
    df = spark.createDataFrame([("04",), (" 04 ",), ("05",), (None,)], "s string")
    match, rest = route_rows(df, F.trim("s") == "04")
    assert match.count() == 2 and rest.count() == 2
    assert sorted(r.route for r in tag_route(df, F.trim("s") == "04").collect()) == ["match", "match", "rest", "rest"]


def test_aligned_unions(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([("y", 2, 3.0)], "s string, k int, extra double")
    assert union_all_columns(a, b).columns == ["k", "s", "extra"]
    assert sorted(tuple(r) for r in union_shared_columns(a, b).collect()) == [(1, "x"), (2, "y")]


def test_a_stored_stage_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        names = disk.getAllFiles().mkString("\n").splitlines()
        return {n for n in names if "/shuffle_" in n}
    before = shuffles()
    stored = Stages(spark, "test").keep(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count())
    end = time.time() + 20
    while shuffles() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffles() - before
    assert sorted(map(tuple, stored.collect())) == [(k, 143 if k < 6 else 142) for k in range(7)]
