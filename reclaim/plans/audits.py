"""Source quality audit: per table and check, how many rows fail; failing rows are set aside.

Every check is a filter or an anti-join evaluated in Spark; counts come from one
aggregation per table and failing rows are written, tagged with their check, to a
quarantine table in the store.  The sources themselves are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.plans.context import Review
from reclaim.sources.sinks import TableStore
from reclaim.sources.tables import SOURCE_TABLES

DATED = {"agreement": ("efftv_bgn_dt", "efftv_end_dt"), "party_role": ("efftv_bgn_dt", "efftv_end_dt"),
         "fund_position": ("efftv_bgn_dt", "efftv_end_dt")}
PARTY_KEYS = {"party_role": "po_id", "contact_log": "clnt_po_id"}
ACCOUNT_KEYS = ("account_activity", "fund_position", "brokerage_position")


# Quarantined rows are kept as JSON text, timestamps to the microsecond, nulls written out.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def _repeated(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row: total_rows and rows minus distinct rows, the surplus copies).

    Whole rows are compared by grouping on every column (nested lists included);
    the aggregation is partial on the map side, so a row repeated very often is
    counted inside each task first.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    counts = grouped.agg(F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("total_rows"),
                         F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("violations"))
    surplus = grouped.where(F.col("__copies") > 1).select(
        F.to_json(F.struct(*df.columns), _JSON_OPTIONS).alias("row_json"),
        F.explode(F.sequence(F.lit(2), F.col("__copies"))).alias("copy"))
    return counts, surplus


def _flagged(r: Review, table: str) -> tuple[DataFrame, list[str]]:
    """``table`` with one boolean column per check (besides repeated rows).

    Reference keys (party, account, instrument ids) are unique, so the left joins
    that test for orphans never add rows.
    """
    df = r.sources[table]
    cols = list(df.columns)
    checks = []
    if table in DATED:
        b, e = DATED[table]
        df = df.withColumn("null_bound", F.col(b).isNull() | F.col(e).isNull())
        df = df.withColumn("begin_after_end", F.coalesce(F.col(b) > F.col(e), F.lit(False)))
        checks += ["null_bound", "begin_after_end"]
    if table in PARTY_KEYS:
        parties = r.sources["party"].select(F.col("po_id").alias("__po"), F.lit(True).alias("__known_po"))
        df = df.join(parties, F.col(PARTY_KEYS[table]) == F.col("__po"), "left").withColumn(
            "orphan_party", F.col("__known_po").isNull()).drop("__po", "__known_po")
        checks.append("orphan_party")
    if table in ACCOUNT_KEYS:
        accts = r.sources["account"].select(F.col("acct_id").alias("__acct"), F.lit(True).alias("__known_acct"))
        # Rows without an account id are no orphans, and as many as they are they need no join.
        named = df.where(F.col("acct_id").isNotNull()).join(accts, F.col("acct_id") == F.col("__acct"), "left")
        df = named.withColumn("orphan_account", F.col("__known_acct").isNull()).drop("__acct", "__known_acct").unionByName(
            df.where(F.col("acct_id").isNull()).withColumn("orphan_account", F.lit(False)))
        checks.append("orphan_account")
    if table == "brokerage_position":
        ins = r.sources["instrument"].select(F.col("ins_id").alias("__ins"), F.lit(True).alias("__known_ins"))
        df = df.join(ins, F.col("ins_id") == F.col("__ins"), "left").withColumn(
            "unknown_instrument", F.col("__known_ins").isNull()).drop("__ins", "__known_ins")
        checks.append("unknown_instrument")
    return df.select(F.to_json(F.struct(*cols), _JSON_OPTIONS).alias("row_json"), *checks), checks


def source_quality_audit(r: Review, store: TableStore | None = None) -> DataFrame:
    """(table_name, check_name, total_rows, violations) for every listed check.

    Each table is scanned by one aggregation for its checks and one for repeated
    rows.  With a ``store``, failing rows go to table ``quarantine`` (table, check
    and the row as JSON) and the counts to table ``source_quality_audit``.
    """
    counts = []
    quarantine = []
    for table in SOURCE_TABLES:
        rep, surplus = _repeated(r.sources[table])
        counts.append(rep.select(F.lit(table).alias("table_name"), F.lit("repeated_rows").alias("check_name"),
                                 "total_rows", "violations"))
        quarantine.append(surplus.select(F.lit(table).alias("table_name"), F.lit("repeated_rows").alias("check_name"),
                                         "row_json"))
        flagged, checks = _flagged(r, table)
        if not checks:
            continue
        agg = flagged.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                          *[F.sum(F.col(c).cast("bigint")).alias(c) for c in checks])
        pairs = F.array(*[F.struct(F.lit(c).alias("check_name"),
                                   F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
                          for c in checks])
        counts.append(agg.select(F.lit(table).alias("table_name"), "total_rows", F.inline(pairs)).select(
            "table_name", "check_name", "total_rows", "violations"))
        for c in checks:
            quarantine.append(flagged.where(F.col(c)).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("check_name"), "row_json"))
    result = counts[0]
    for f in counts[1:]:
        result = result.unionByName(f)
    if store is not None:
        q = quarantine[0]
        for f in quarantine[1:]:
            q = q.unionByName(f)
        store.write("quarantine", q)
        store.write("source_quality_audit", result)
        return store.read("source_quality_audit")
    return result
