"""Holdings and balances: fund positions valued at the latest NAV, brokerage positions of the latest snapshot.

The latest price date and the latest snapshot are table-wide scalars.  They are
expressed as scalar subqueries, which Spark evaluates once and folds into the
filter as a literal, so no rows pass through Spark's driver and partition pruning
on the snapshot id stays possible.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.functions.codes import strip
from reclaim.functions.time import active_at
from reclaim.operators.ranking import first_per_key
from reclaim.plans.accounts import DETAIL_TYPES, base_accounts, with_brokerage_number
from reclaim.plans.context import Review

DEBT_CASH_CUSIP = "999999999"


def usd_nav_prices(r: Review) -> DataFrame:
    def build():
        p = r["instrument"].select("ins_id", F.inline("prices"))
        return p.where((strip("currcy_cd") == "USD") & (strip("prc_typ_cd") == "NAV"))
    return r.memo("usd_nav_prices", build)


def latest_prices(r: Review) -> DataFrame:
    """Each instrument's USD NAV price on the table-wide latest USD NAV date; latest revision, then highest price."""
    def build():
        prices = usd_nav_prices(r)
        latest_day = prices.agg(F.max("prc_efftv_dt")).scalar()
        on_day = prices.where(F.col("prc_efftv_dt") == latest_day)
        best = first_per_key(on_day, ["ins_id"], [F.col("lst_updtd_ts").desc_nulls_last(),
                                                  F.col("unit_am").desc_nulls_last()])
        return best.select("ins_id", "unit_am", F.col("prc_efftv_dt").alias("price_dt"))
    return r.memo("latest_prices", build)


def fund_reference(r: Review) -> DataFrame:
    """Active funds and priced instruments; reference fields only for active funds."""
    def build():
        ins = r["instrument"]
        active = ins.where(strip("mutl_fnd_status_cd") == "ACTV").select(
            F.col("ins_id").alias("fund_ins_id"), strip("port_id").alias("fund_id"), strip("cusip").alias("cusip"),
            strip("tckr_sym").alias("ticker_symbol"), strip("lng_nm").alias("fund_long_name"))
        prices = latest_prices(r)
        j = active.join(prices, active["fund_ins_id"] == prices["ins_id"], "full")
        return j.select(F.coalesce("fund_ins_id", "ins_id").alias("ins_id"), "fund_id", "cusip", "ticker_symbol",
                        "fund_long_name", F.col("unit_am").alias("nav"), "price_dt")
    return r.memo("fund_reference", build)


def _active_positions(r: Review) -> DataFrame:
    return r["fund_position"].where(active_at(F.col("efftv_bgn_dt"), F.col("efftv_end_dt"), r.as_of))


def _with_reference(pos: DataFrame, ref: DataFrame) -> DataFrame:
    ref = ref.where(F.col("fund_id").isNotNull())
    return pos.join(ref, strip(pos["port_id"]) == ref["fund_id"])


def fund_positions(r: Review) -> DataFrame:
    """Active positions of known accounts with fund reference data and the latest price."""
    pos = _active_positions(r).join(r["account"].select("acct_id"), "acct_id", "left_semi")
    j = _with_reference(pos, fund_reference(r))
    return j.select("acct_id", "vast_acct_no", "fund_id", "cusip", "book_shr_qy", "iss_shr_qy", "nav", "price_dt")


def market_value(book, issued, nav):
    """(book + issued shares) * price, exact, rounded half-even to cents; null if any term is null.

    The exact product needs more digits than a decimal holds.  The price's whole and
    fractional parts are multiplied apart, and an even number of cents is set aside, which
    leaves a small exact rest whose rounding is that of the whole.
    """
    shares = (book + issued).cast("decimal(21,8)")
    whole = F.floor(nav).cast("decimal(12,0)")
    large = shares * whole
    small = shares * (nav - whole).cast("decimal(8,8)")
    rest = (large % F.lit(Decimal("0.02"))).cast("decimal(9,8)")
    return ((large - rest).cast("decimal(28,2)") + F.bround(small + rest, 2).cast("decimal(28,2)")).cast("decimal(20,2)")


def fund_market_value(r: Review) -> DataFrame:
    fp = fund_positions(r)
    return fp.select("acct_id", "vast_acct_no", "fund_id",
                     market_value(F.col("book_shr_qy"), F.col("iss_shr_qy"), F.col("nav")).alias("market_value"),
                     "price_dt")


HOLDING_COLUMNS = ["acct_id", "vast_acct_no", "cusip", "fund_id", "fund_long_name", "ticker_symbol",
                   "book_shr_qy", "iss_shr_qy", "nav", "market_value", "market_value_dt"]


def ta_holding(r: Review) -> DataFrame:
    """Every active fund position of base fund accounts, valued at the latest NAV."""
    def build():
        ta = base_accounts(r).where(F.col("account_type") == "TA").select("acct_id")
        pos = _active_positions(r).join(ta, "acct_id", "left_semi")
        j = _with_reference(pos, fund_reference(r))
        return j.select(
            "acct_id", "vast_acct_no", "cusip", "fund_id", "fund_long_name", "ticker_symbol",
            "book_shr_qy", "iss_shr_qy", F.col("nav").cast("decimal(20,8)").alias("nav"),
            market_value(F.col("book_shr_qy"), F.col("iss_shr_qy"), F.col("nav")).alias("market_value"),
            F.col("price_dt").alias("market_value_dt"))
    return r.memo("ta_holding", build)


def latest_snapshot(r: Review) -> DataFrame:
    """The greatest position date and the greatest snapshot id on it; no row for an empty input."""
    bp = r["brokerage_position"]
    latest_day = bp.agg(F.max("posn_dt")).scalar()
    return bp.where(F.col("posn_dt") == latest_day).groupBy("posn_dt").agg(
        F.max("prtn_id").alias("prtn_id")).select("prtn_id", "posn_dt")


def _master_cusips(r: Review) -> DataFrame:
    """Per instrument with an instrument-master CUSIP: the greatest trimmed entry."""
    ins = r["instrument"].select("ins_id", F.explode("cusip_nos").alias("c")).where(F.col("c").isNotNull())
    return ins.groupBy("ins_id").agg(F.max(strip("c")).alias("cusip_no"))


def signed_market_value(r: Review) -> DataFrame:
    """Brokerage values with debt cash (CUSIP 999999999) negated, rounded half-even to cents."""
    def build():
        bp = r["brokerage_position"].select("prtn_id", "posn_dt", "acct_id", "ins_id", "mkt_val_am")
        j = bp.join(_master_cusips(r), "ins_id")
        amt = F.col("mkt_val_am")
        val = F.bround(F.when(F.col("cusip_no") == DEBT_CASH_CUSIP, -amt).otherwise(amt), 2).cast("decimal(20,2)")
        return j.select("prtn_id", "posn_dt", "acct_id", "ins_id", "cusip_no", val.alias("market_value"))
    return r.memo("signed_market_value", build)


def brokerage_positions(r: Review) -> DataFrame:
    """Signed positions of the latest snapshot, dated by the snapshot."""
    def build():
        bp = r["brokerage_position"]
        latest_day = bp.agg(F.max("posn_dt")).scalar()
        latest_id = bp.where(F.col("posn_dt") == latest_day).agg(F.max("prtn_id")).scalar()
        sv = signed_market_value(r).where(F.col("prtn_id") == latest_id)
        return sv.select("acct_id", "ins_id", "cusip_no", "market_value",
                         F.col("posn_dt").alias("market_value_dt"))
    return r.memo("brokerage_positions", build)


def brokerage_holding(r: Review) -> DataFrame:
    """The latest snapshot's positions of every brokerage detail account, line by line."""
    acc = base_accounts(r).where(F.col("account_type").isin("VBA", "VBS")).select("acct_id")
    ins = r["instrument"].select("ins_id", strip("tckr_sym").alias("ticker_symbol"), strip("lng_nm").alias("ins_long_name"))
    return brokerage_positions(r).join(with_brokerage_number(r, acc), "acct_id").join(ins, "ins_id").select(
        "acct_id", "brokerage_acct_no", "ins_id", "cusip_no", "ticker_symbol", "ins_long_name", "market_value", "market_value_dt")


def _balances(df: DataFrame) -> DataFrame:
    """Per account: the summed value (null as 0) on its latest valuation date (null dates lowest)."""
    sums = df.groupBy("acct_id", "market_value_dt").agg(F.sum(F.coalesce("market_value", F.lit(0))).alias("total"))
    return first_per_key(sums, ["acct_id"], [F.col("market_value_dt").desc_nulls_last()])


def with_balance(r: Review, df: DataFrame) -> DataFrame:
    """Adds total_acct_balance and market_value_dt to a frame of accounts with their type.

    Fund accounts take their fund holdings; the others only their latest brokerage
    positions.  Both sides are per-account aggregates, joined once each.
    """
    ta = _balances(ta_holding(r).select("acct_id", "market_value", "market_value_dt")).select(
        F.col("acct_id").alias("ta_acct"), F.col("total").alias("ta_total"), F.col("market_value_dt").alias("ta_dt"))
    brk = _balances(brokerage_positions(r).select("acct_id", "market_value", "market_value_dt")).select(
        F.col("acct_id").alias("brk_acct"), F.col("total").alias("brk_total"),
        F.col("market_value_dt").alias("brk_dt"))
    is_ta = F.col("account_type") == "TA"
    j = df.join(ta, F.col("acct_id") == F.col("ta_acct"), "left").join(brk, F.col("acct_id") == F.col("brk_acct"), "left")
    total = F.when(is_ta, F.col("ta_total")).otherwise(F.col("brk_total"))
    dt = F.when(is_ta, F.col("ta_dt")).otherwise(F.col("brk_dt"))
    return j.select(*df.columns, F.coalesce(total, F.lit(0)).cast("decimal(18,2)").alias("total_acct_balance"),
                    dt.alias("market_value_dt"))


def account_balance(r: Review) -> DataFrame:
    """Balance per detail account on its latest valuation date; 0.00 and a null date without holdings."""
    def build():
        acc = base_accounts(r).where(F.col("account_type").isin(*DETAIL_TYPES)).select("acct_id", "account_type")
        return with_balance(r, acc).select("acct_id", "total_acct_balance", "market_value_dt")
    return r.memo("account_balance", build)
