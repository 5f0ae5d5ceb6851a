"""Schema conformance and the table store that review tables are written to.

A store is a folder of named tables.  Every write goes to a fresh version folder
and becomes visible only when a commit record naming it is written afterwards;
readers resolve a table through its latest commit record.  A reader therefore
never sees a half-written table, a stopped run leaves earlier versions intact,
and replacing a table is publishing a new record.  Row counts are gathered while
writing, with ``observe``, not by scanning the output again.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from reclaim.functions.time import instant, to_utc_datetime
from reclaim.sources.stages import Stages


def conform_to_schema(df: DataFrame, schema: StructType | Sequence[StructField]) -> DataFrame:
    """Narrow ``df`` to the declared fields, in order, cast by name, each carrying its comment.

    A non-null value that does not fit its declared type fails the job (it is never
    nulled or rounded), whatever the session's ANSI setting.
    """
    fields = list(schema.fields if isinstance(schema, StructType) else schema)
    cols = []
    for f in fields:
        comment = (f.metadata or {}).get("comment")
        if not comment:
            raise ValueError(f"column {f.name} has no comment")
        src = F.col(f.name)
        safe = src.try_cast(f.dataType)
        own = df.schema[f.name].dataType
        if own == f.dataType:
            cols.append(src.alias(f.name, metadata={"comment": comment}))
            continue
        lost = safe.isNull()
        if isinstance(own, NumericType) and isinstance(f.dataType, NumericType):
            lost = lost | (safe.try_cast(own) != src)
        checked = F.when(src.isNotNull() & lost,
                         F.raise_error(F.concat(F.lit(f"value does not fit {f.name} {f.dataType.simpleString()}: "),
                                                src.cast("string")))).otherwise(src.cast(f.dataType))
        cols.append(checked.cast(f.dataType).alias(f.name, metadata={"comment": comment}))
    return df.select(*cols)


def field(name: str, dtype: str, comment: str) -> StructField:
    """A declared output column: name, Spark SQL type and comment."""
    from pyspark.sql.types import _parse_datatype_string
    return StructField(name, _parse_datatype_string(dtype), True, {"comment": comment})


def default_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the session's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("no output location given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/reclaim/{purpose}/{uuid.uuid4().hex}"


_COMMIT_SCHEMA = ("table_name string, run_key string, version string, paths array<string>, row_count bigint, "
                  "committed_at timestamp, seq bigint, columns string, key string, parts int")
_PART = "key_part"


class TableStore:
    """Named tables under ``root``, replaced atomically through commit records.

    A store has one writer at a time; the writer remembers the records it published
    so it does not read its own commit log back after every write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._published: dict[str, dict] = {}
        self._own_parts: dict[str, set[str]] = {}

    def _commit_dir(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def _ensure_log(self) -> None:
        """Create the commit log folder once (an empty write), so reading it never fails."""
        if not getattr(self, "_log_ready", False):
            self.spark.createDataFrame([], _COMMIT_SCHEMA).write.mode("ignore").json(f"{self.root}/_commits/_log")
            self._log_ready = True

    def commits(self, name: str) -> DataFrame | None:
        self._ensure_log()
        log = self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True).json(
            f"{self.root}/_commits")
        return log.where(F.col("table_name") == name)

    def latest_commit(self, name: str) -> dict | None:
        """The newest commit record of ``name`` as a dict, or None."""
        if name in self._published:
            return dict(self._published[name])
        c = self.commits(name)
        if c is None:
            return None
        rows = c.orderBy(F.col("seq").desc(), F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def _folder(self, path: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _committed(self, name: str) -> dict:
        rec = self.latest_commit(name)
        if rec is None:
            raise ValueError(f"table {name} has no committed version in {self.root}")
        return rec

    def _rows(self, rec: dict, paths: Sequence[str]) -> DataFrame:
        columns = StructType.fromJson(json.loads(rec["columns"]))
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def read(self, name: str) -> DataFrame:
        rec = self._committed(name)
        return self._rows(rec, rec["paths"])

    def _write_files(self, name: str, df: DataFrame, key: str | None, parts: int | None) -> tuple[str, list[str], int]:
        """Write a new version folder: its version, the paths to read and the number of rows."""
        version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={version}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("n"))
        if key is None:
            counted.write.mode("errorifexists").parquet(path)
            return version, [path], int(obs.get["n"])
        dealt = counted.repartition(parts, key).withColumn(_PART, self._part(key, parts))
        dealt.write.mode("errorifexists").partitionBy(_PART).parquet(path)
        files, folder = self._folder(path)
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return version, [f"{path}/{n}" for n in sorted(names) if n.startswith(f"{_PART}=")], int(obs.get["n"])

    @staticmethod
    def _part(key: str, parts: int) -> Column:
        return F.pmod(F.hash(key), F.lit(parts))

    def _publish(self, name: str, last: dict | None, **what) -> dict:
        seq = int(last["seq"]) + 1 if last else 0
        rec = {"table_name": name, "committed_at": _dt.datetime.now(_dt.timezone.utc), "seq": seq, "key": None, "parts": None, **what}
        self.spark.createDataFrame([rec], _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self._commit_dir(name)}/{seq:012d}-{rec['version']}")
        self._published[name] = rec
        return rec

    def write(self, name: str, df: DataFrame, run_key: str = "", append: bool = False, key: str | None = None) -> dict:
        """Write ``df`` as a new version of ``name`` and publish it; returns the commit record.

        With ``key``, the table has as many parts as the session has shuffle partitions, so that
        they grow in number and not in size.
        """
        last = self.latest_commit(name)
        prev = last if append else None
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions")) if key else None
        version, paths, n = self._write_files(name, df, key, parts)
        return self._publish(name, last, run_key=run_key, version=version, paths=[*(prev["paths"] if prev else []), *paths],
                             row_count=n + (int(prev["row_count"]) if prev else 0), columns=df.schema.json(), key=key, parts=parts)

    def upsert(self, name: str, rows: DataFrame, match: Sequence[str], stamp: Column | None = None, run_key: str = "") -> DataFrame:
        """Insert ``rows``, or replace the stored rows that have the same ``match`` columns; returns those that changed.

        ``rows`` has at most one row for each ``match``, which includes the table's key, and all
        columns but ``last_update_ts``; that is set to ``stamp`` in changed rows.  Equal rows stay
        as they are, also their ``last_update_ts``, and without any change no version is written.
        """
        rec = self._committed(name)
        part, stages = self._part(rec["key"], rec["parts"]), Stages(self.spark, "upsert")
        rows = stages.keep(rows, "rows")

        def stored(parts: set[int]) -> DataFrame:
            return self._rows(rec, [p for p in rec["paths"] if int(p.rpartition("=")[2]) in parts])

        def same(a: DataFrame, b: DataFrame) -> Column:
            return reduce(Column.__and__, [a[c].eqNullSafe(b[f"_{c}"]) for c in match])

        def touched(df: DataFrame) -> set[int]:
            return {r[0] for r in df.select(part).distinct().collect()}

        old = stored(touched(rows)).select(*[F.col(c).alias(f"_{c}") for c in match], F.struct(*rows.columns).alias("_old"))
        new = F.struct(*[rows[c] for c in rows.columns])
        changed = rows.join(old, same(rows, old), "left").where(~new.eqNullSafe(F.col("_old")))
        changed = stages.keep(changed.select(*rows.columns, F.col("_old").isNull().alias("_is_new")), "changed")
        found = changed.agg(F.count(F.lit(1)), F.count_if("_is_new")).first()
        changed = changed.drop("_is_new")
        if not found[0]:
            return changed
        parts = touched(changed)
        before, keys = stored(parts), changed.select(*[F.col(c).alias(f"_{c}") for c in match])
        fresh = changed if stamp is None else changed.withColumn("last_update_ts", stamp)
        merged = before.join(keys, same(before, keys), "left_anti").unionByName(fresh).select(*before.columns)
        self._replace_parts(name, rec, parts, merged, found[1], run_key)
        return changed

    def update(self, name: str, rows: DataFrame, stamp: Column, run_key: str = "") -> DataFrame:
        """Give stored rows the values that ``rows`` has for their key; returns the rows that changed something.

        ``rows`` has the table's key, once each and never null, and only the columns that can change.
        The others are read once, to write the parts that hold a change.  Keys that are not stored are
        left out, and unchanged rows keep their ``last_update_ts``.
        """
        rec = self._committed(name)
        key, columns = rec["key"], [c for c in rows.columns if c != rec["key"]]
        stored = self._rows(rec, rec["paths"]).select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
        new = F.struct(*[rows[c] for c in columns])
        changed = rows.join(stored, (rows[key] == F.col("_key")) & ~new.eqNullSafe(F.col("_old")), "left_semi")
        changed = Stages(self.spark, "update").keep(changed, "changed")
        parts = {r[0] for r in changed.select(self._part(key, rec["parts"])).distinct().collect()}
        if parts:
            before = self._rows(rec, [p for p in rec["paths"] if int(p.rpartition("=")[2]) in parts])
            fresh = changed.select(F.col(key).alias("_key"), F.struct(*columns, stamp.alias("last_update_ts")).alias("_new"))
            hit = F.col("_key").isNotNull()
            merged = before.join(fresh, before[key] == F.col("_key"), "left").select(
                *[F.when(hit, F.col(f"_new.{c}")).otherwise(before[c]).alias(c) if c in {*columns, "last_update_ts"} else before[c] for c in before.columns])
            self._replace_parts(name, rec, parts, merged, 0, run_key)
        return changed

    def _replace_parts(self, name: str, rec: dict, parts: set[int], rows: DataFrame, added: int, run_key: str) -> None:
        """Publish a version that has ``rows`` in place of some parts and shares the others with the last one."""
        version, paths, _ = self._write_files(name, rows, rec["key"], rec["parts"])
        kept = [p for p in rec["paths"] if int(p.rpartition("=")[2]) not in parts]
        self._publish(name, rec, run_key=run_key, version=version, paths=[*kept, *paths], row_count=int(rec["row_count"]) + added,
                      columns=rec["columns"], key=rec["key"], parts=rec["parts"])
        self._retire(name, set(paths), {*kept, *paths} | set(rec["paths"]))

    def _retire(self, name: str, written: set[str], needed: set[str]) -> None:
        """Remove parts that earlier calls of this writer's ``upsert`` wrote and neither of the last two versions has."""
        own = self._own_parts.setdefault(name, set())
        for path in own - needed:
            files, folder = self._folder(path)
            files.delete(folder, True)
        self._own_parts[name] = (own & needed) | written


def write_snapshot(store: TableStore, name: str, df: DataFrame, load_ts, append: bool = False,
                   run_key: str = "") -> DataFrame:
    """Write ``df`` stamped with ``last_update_ts = load_ts`` as table ``name`` and read it back.

    Without ``append`` the table is replaced whole; with it the rows are added.
    """
    stamped = df.withColumn("last_update_ts", instant(to_utc_datetime(load_ts)))
    store.write(name, stamped, run_key=run_key, append=append)
    return store.read(name)
