"""Schema conformance, snapshots, the table store and the resumable full refresh."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reclaim import jobs
from reclaim.sources.sinks import TableStore, conform_to_schema, field, write_snapshot
from reclaim.sources.tables import SOURCE_TABLES, Sources
from tests.conftest import data_dir
from tests.reference import multiset, spark_rows


def test_conform_casts_by_name_and_comments(spark):
    df = spark.createDataFrame([(7, "x", 2)], "b bigint, a string, extra int")
    out = conform_to_schema(df, [field("a", "string", "first"), field("b", "decimal(15,0)", "second")])
    assert out.columns == ["a", "b"]
    assert [f.metadata["comment"] for f in out.schema.fields] == ["first", "second"]
    assert out.collect()[0] == ("x", Decimal(7))


def test_conform_fails_on_overflow(spark):
    df = spark.createDataFrame([(10 ** 16,)], "a bigint")
    out = conform_to_schema(df, [field("a", "decimal(15,0)", "too small")])
    with pytest.raises(Exception):
        out.collect()


@pytest.mark.parametrize(("value", "kind", "target"), [("1.23456", "decimal(9,5)", "decimal(9,2)"), ("2.7", "double", "int")])
def test_conform_never_rounds(spark, value, kind, target):
    df = spark.range(1).select(F.lit(value).cast(kind).alias("a"))
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(df, [field("a", target, "too coarse")]).collect()


def test_conform_job_keeps_every_row(spark):
    root = data_dir("odd")
    out = jobs.conform_to_schema(spark, root)
    assert out.count() == spark.read.parquet(f"{root}/fund_position.parquet").count()
    assert all(f.metadata.get("comment") for f in out.schema.fields)


def test_snapshot_replaces_and_appends(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    t = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    first = write_snapshot(store, "t", df, t)
    second = write_snapshot(store, "t", df, t)
    assert sorted(r.k for r in second.collect()) == [1, 1, 2]
    assert {r.last_update_ts for r in first.collect()} == {dt.datetime(2024, 2, 1)}
    appended = write_snapshot(store, "t", df, t, append=True)
    assert appended.count() == 6


def test_uncommitted_version_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1,)], "k int"))
    # a version folder written without its commit record, as a stopped run would leave it
    spark.createDataFrame([(9,), (9,)], "k int").write.parquet(f"{scratch}/t/v=stopped")
    assert [r.k for r in store.read("t").collect()] == [1]


def test_new_files_in_the_source_folder_are_noticed(spark, scratch):
    rows = spark.createDataFrame([(1,)], "k int")
    for name in SOURCE_TABLES:
        rows.write.parquet(f"{scratch}/{name}.parquet")
    before = Sources(spark, scratch).fingerprint()
    assert Sources(spark, scratch).fingerprint() == before
    rows.write.mode("append").parquet(f"{scratch}/party.parquet")
    assert Sources(spark, scratch).fingerprint() != before


def test_scan_trimmed_keeps_rows_and_types(spark):
    root = data_dir("odd")
    raw = spark.read.parquet(f"{root}/account_activity.parquet")
    out = jobs.scan_trimmed(spark, root)
    assert out.schema == raw.schema
    expect = raw.select(*[F.trim(c).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes])
    assert multiset(spark_rows(out)) == multiset(spark_rows(expect))


def test_update_changes_only_the_given_columns(spark, scratch):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(i, "old", f"kept {i}", first) for i in range(6)], "id bigint, a string, b string, last_update_ts timestamp")
    store.write("t", rows, key="id")
    # One equal row, one new value, one null and one key that is not stored.
    changes = spark.createDataFrame([(0, "old"), (1, "new"), (2, None), (9, "new")], "id bigint, a string")
    assert sorted(r["id"] for r in store.update("t", changes, F.lit(later)).collect()) == [1, 2]
    changed = {1: ("new", later), 2: (None, later)}
    expected = [(i, changed.get(i, ("old", first))[0], f"kept {i}", changed.get(i, ("old", first))[1]) for i in range(6)]
    assert sorted(map(tuple, store.read("t").collect())) == expected
    assert store.latest_commit("t")["row_count"] == 6
    assert store.update("t", changes, F.lit(later)).count() == 0
