"""Review reports over the detail accounts: balances and flags by state, accounts without
recent contact, sketched owner counts and balance quantiles, and a ZIP-prefix state model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.functions.codes import strip
from reclaim.functions.time import instant
from reclaim.operators.ranking import first_per_key
from reclaim.plans.accounts import DETAIL_TYPES, account_base
from reclaim.plans.context import Review
from reclaim.plans.detail import jurisdiction, jurisdiction_with_rule
from reclaim.plans.holdings import with_balance
from reclaim.plans.owners import owners_as_of
from reclaim.plans.summary import account_contact_summary

# HLL sketch size (log2 of buckets): relative standard error about 1.04 / 2**7 = 0.8%,
# and exact coupon lists for small groups.
OWNER_SKETCH_LG_K = 14
# percentile_approx accuracy: rank error at most accounts / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _detail_with_state(r: Review) -> DataFrame:
    """Detail accounts with type, status, flags, derived state and balance: projections of the staged
    account base plus one join per balance source."""
    acc = jurisdiction_with_rule(r).select("acct_id", "account_type", "open_clsd_cd", "rpo_indicator",
                                           "escheated_indicator", "derived_ste_cd")
    return with_balance(r, acc)


def balance_by_state(r: Review) -> DataFrame:
    """Accounts, exact total balance and flagged accounts per derived state and account type."""
    j = _detail_with_state(r)
    return j.groupBy("derived_ste_cd", "account_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("total_acct_balance").cast("decimal(28,2)").alias("total_balance"),
        F.count(F.when(F.col("rpo_indicator") == "Y", 1)).cast("bigint").alias("rpo_accounts"),
        F.count(F.when(F.col("escheated_indicator") == "Y", 1)).cast("bigint").alias("escheated_accounts"))


def accounts_without_recent_contact(r: Review, since="2021-02-01") -> DataFrame:
    """Detail accounts whose latest contact of any kind is missing or earlier than ``since``."""
    last = account_contact_summary(r).groupBy("acct_id").agg(F.max("last_contact_ts").alias("last_any_contact_ts"))
    j = _detail_with_state(r).join(last, "acct_id", "left")
    stale = F.col("last_any_contact_ts").isNull() | (F.col("last_any_contact_ts") < instant(since))
    return j.where(stale).select("acct_id", "account_type", "open_clsd_cd", "last_any_contact_ts",
                                 "derived_ste_cd", "total_acct_balance")


def approx_distinct_owners_by_state(r: Review) -> DataFrame:
    """Distinct owner parties per derived state, estimated with mergeable HLL sketches (partial per task)."""
    own = owners_as_of(r).where(F.col("account_type").isin(*DETAIL_TYPES)).select("acct_id", "po_id")
    j = own.join(jurisdiction(r), "acct_id")
    return j.groupBy("derived_ste_cd").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("po_id", OWNER_SKETCH_LG_K)).cast("double").alias("approx_owners"))


def approx_balance_quantiles_by_state(r: Review) -> DataFrame:
    """Exact account count and approximate median and 90th percentile balance per derived state."""
    j = _detail_with_state(r)
    q = F.percentile_approx("total_acct_balance", [0.5, 0.9], QUANTILE_ACCURACY)
    return j.groupBy("derived_ste_cd").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"), q.alias("q")).select(
        "derived_ste_cd", "accounts", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"))


def learned_state_from_zip(r: Review) -> DataFrame:
    """Suggest a state for UNKNOWN-jurisdiction accounts from ZIP prefixes of rule-1 accounts.

    The model is one aggregation: per (prefix, state) counts, then per prefix the
    most frequent state (ties alphabetical) and its share of the prefix's rows.
    """
    rows = jurisdiction_with_rule(r)
    train = rows.where(F.col("state_rule") == 1).select(
        F.substring("zip_cd", 1, 3).alias("zip_prefix"), F.col("ste_cd").alias("label"))
    counts = train.groupBy("zip_prefix", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("zip_prefix").agg(F.sum("n").alias("total"))
    best = first_per_key(counts, ["zip_prefix"], [F.col("n").desc(), F.col("label").asc()])
    model = best.join(totals, "zip_prefix").select(
        "zip_prefix", F.col("label").alias("suggested_ste_cd"), (F.col("n") / F.col("total")).alias("share"))
    zip3 = F.substring(strip("zip_cd"), 1, 3)
    unknown = rows.where((F.col("derived_ste_cd") == "UNKNOWN") & zip3.rlike(r"\A[0-9]{3}\z")).select(
        "acct_id", zip3.alias("zip_prefix"))
    j = unknown.join(model, "zip_prefix", "left")
    return j.select("acct_id", "zip_prefix", "suggested_ste_cd",
                    F.coalesce(F.col("share"), F.lit(0.0)).cast("double").alias("share"))


def returned_mail_other_addresses(r: Review) -> DataFrame:
    """Other addresses of primary owners with returned mail: those of their open accounts whose mail still arrives.

    An address that any returned account of the owner has is left out; letter case and
    spacing do not make it another one.
    """
    parts = [F.nullif(F.btrim(F.regexp_replace(F.upper(c), "[ \\t]+", " ")), F.lit("")) for c in (
        "st_addr_1_tx", "st_addr_2_tx", "st_addr_3_tx", "st_addr_4_tx", "city_nm", "ste_cd", "zip_cd")]
    returned = F.col("rpo_indicator") == "Y"
    reachable = (F.col("open_clsd_cd") == "OPEN") & ~returned & (F.col("escheated_indicator") == "N")
    acc = account_base(r).select("acct_id", F.nullif(F.concat_ws(", ", *parts), F.lit("")).alias("address_tx"),
                                 returned.alias("returned"), reachable.alias("reachable"))
    held = owners_as_of(r).where(F.col("po_role_cd") == "PRRT").select("po_id", "acct_id").distinct().join(acc, "acct_id")
    places = held.groupBy("po_id", "address_tx").agg(F.count_if("returned").alias("returned_here"),
                                                     F.count_if("reachable").alias("reachable_accounts"))
    owners = places.groupBy("po_id").agg(F.sum("returned_here").alias("returned_accounts")).where("returned_accounts > 0")
    other = places.where("address_tx is not null and returned_here = 0 and reachable_accounts > 0")
    return other.join(owners, "po_id").select("po_id", "address_tx", "returned_accounts", "reachable_accounts")
