"""Contact events: when each client and each account was last in contact, and how.

Client level: phone-channel contact records classified by the contact rules, and
web logons.  Account level: tax forms (suppressed inside returned-mail windows)
and recurring or non-recurring transactions.  Each table keeps the latest event
per (entity, contact type); ties go to the smallest description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.functions.codes import (
    contact_description,
    normalize_status,
    strip,
    tax_form_description,
    transaction_description,
)
from reclaim.functions.time import covers, day_start_minus
from reclaim.operators.ranking import first_per_key
from reclaim.operators.unions import union_all_columns
from reclaim.plans.context import Review

EVENT_COLUMNS = ("last_contact_ts", "contact_type", "contact_desc")


def latest_contact(events: DataFrame, entity: str) -> DataFrame:
    """One row per (entity, contact_type): the latest time (nulls lowest), ties to the smallest description."""
    return first_per_key(
        events, [entity, "contact_type"],
        [F.col("last_contact_ts").desc_nulls_last(), F.col("contact_desc").asc_nulls_last()],
    ).select(entity, *EVENT_COLUMNS)


# ---------------------------------------------------------------- client level

def classify_contacts(r: Review) -> DataFrame:
    """Phone-channel contact records labelled CLAM, PHONE or IN_PERSON; all others dropped."""
    def build():
        log = r["contact_log"].select(
            "clnt_po_id", "init_ts",
            strip("cntct_cd").alias("cntct_cd"), strip("cntct_typ_cd").alias("cntct_typ_cd"),
            strip("commnctn_chnl_cd").alias("commnctn_chnl_cd"),
        ).where(F.col("commnctn_chnl_cd") == "PH")
        rules = r.rules.contact()
        cond = ((log["commnctn_chnl_cd"] == rules["channel"]) & (log["cntct_cd"] == rules["code"])
                & (log["cntct_typ_cd"] == rules["sub_code"]))
        return log.join(rules, cond, "inner").select(
            log["clnt_po_id"], log["init_ts"], log["cntct_cd"], log["cntct_typ_cd"],
            log["commnctn_chnl_cd"], rules["label"].alias("contact_type"))
    return r.memo("classify_contacts", build)


def contact_descriptions(r: Review) -> DataFrame:
    """Every contact record with its audit description."""
    log = r["contact_log"]
    return log.select("clnt_po_id", "init_ts",
                      contact_description("commnctn_chnl_cd", "cntct_cd", "cntct_typ_cd").alias("contact_desc"))


def web_logons(r: Review) -> DataFrame:
    """Logons in security domain 2 as WEB_LOGON events; other domains and null times give nothing."""
    def build():
        creds = r["party"].select("po_id", F.inline_outer("credentials"))
        return creds.where((F.col("secty_domn_id") == 2) & F.col("lst_lgn_ts").isNotNull()).select(
            F.col("po_id").alias("clnt_po_id"), F.col("lst_lgn_ts").alias("last_contact_ts"),
            F.lit("WEB_LOGON").alias("contact_type"), F.lit("WEB_LOGON").alias("contact_desc"))
    return r.memo("web_logons", build)


def client_events(r: Review) -> DataFrame:
    """All client-level events in the (party, time, type, description) shape."""
    calls = classify_contacts(r).select(
        "clnt_po_id", F.col("init_ts").alias("last_contact_ts"), "contact_type",
        contact_description("commnctn_chnl_cd", "cntct_cd", "cntct_typ_cd").alias("contact_desc"))
    return calls.unionByName(web_logons(r))


def build_client_contact_event(r: Review) -> DataFrame:
    return latest_contact(client_events(r), "clnt_po_id")


def client_contact_event(r: Review) -> DataFrame:
    """Latest contact per client and contact type (staged)."""
    return r.stage("client_contact_event", lambda: build_client_contact_event(r))


# ---------------------------------------------------------------- account level

def _activity(r: Review, kind: str) -> DataFrame:
    return r.sources.having("account_activity", "activity_kind", kind).withColumn("code", strip("code"))


def tax_form_events(r: Review) -> DataFrame:
    """Listed tax forms of known accounts as 1099 or 1042-S contact events."""
    def build():
        forms = _activity(r, "TAX_FORM").join(r["account"].select("acct_id"), "acct_id", "left_semi")
        rules = r.rules.tax_forms()
        cond = (forms["src_sys"] == rules["src_sys"]) & (forms["code"] == rules["code"])
        return forms.join(rules, cond, "inner").select(
            forms["acct_id"], forms["event_ts"].alias("last_contact_ts"),
            rules["label"].alias("contact_type"),
            tax_form_description(rules["label"], forms["code"]).alias("contact_desc"))
    return r.memo("tax_form_events", build)


def returned_mail_windows(r: Review) -> DataFrame:
    """Returned-mail windows per account, over all history.

    A fund position in status 4 opens a window at midnight UTC ``delay`` days before
    its status change; a returned-mail restriction opens one ``delay`` days before it
    begins.  Each window closes at its row's end.
    """
    def build():
        delay = r.window_delay_days
        fund = r["fund_position"].where(normalize_status("status_cd") == 4).select(
            "acct_id", F.lit("FUND").alias("window_source"),
            day_start_minus(F.col("status_chg_dt"), delay).alias("window_start"),
            F.col("efftv_end_dt").alias("window_end"))
        rstr = r["account"].select("acct_id", F.inline("restrictions")).where(
            strip("rstrn_typ_cd") == "RPO").select(
            "acct_id", F.lit("RESTRICTION").alias("window_source"),
            day_start_minus(F.col("efftv_bgn_ts"), delay).alias("window_start"),
            F.col("efftv_end_ts").alias("window_end"))
        return fund.unionByName(rstr)
    return r.memo("returned_mail_windows", build)


def suppress_in_windows(r: Review) -> DataFrame:
    """Tax-form events not dated inside any returned-mail window of their account."""
    def build():
        ev = tax_form_events(r)
        win = returned_mail_windows(r).select("acct_id", "window_start", "window_end").distinct()
        cond = (ev["acct_id"] == win["acct_id"]) & covers(
            win["window_start"], win["window_end"], ev["last_contact_ts"])
        return ev.join(win, cond, "left_anti")
    return r.memo("suppress_in_windows", build)


def classify_transactions(r: Review) -> DataFrame:
    """Transactions whose code is listed as recurring or non-recurring for their system."""
    def build():
        txn = _activity(r, "TXN")
        rules = r.rules.transactions().where(F.col("label").isin("RECURRING_TRANS", "NON_RECURRING_TRANS"))
        cond = (txn["src_sys"] == rules["src_sys"]) & (txn["code"] == rules["code"])
        return txn.join(rules, cond, "inner").select(
            txn["src_sys"], txn["acct_id"], txn["acct_no"], txn["port_id"], txn["event_ts"],
            rules["label"].alias("contact_type"),
            transaction_description(txn["code"]).alias("contact_desc"))
    return r.memo("classify_transactions", build)


def _fund_attribution(txn: DataFrame, positions: DataFrame) -> DataFrame:
    """Fund transactions joined to every position of the same fund account and fund covering their time."""
    pos = positions.select(F.col("acct_id").alias("pos_acct_id"), "vast_acct_no",
                           strip("port_id").alias("pos_port_id"), "efftv_bgn_dt", "efftv_end_dt")
    cond = ((txn["acct_no"] == pos["vast_acct_no"]) & (strip(txn["port_id"]) == pos["pos_port_id"])
            & covers(pos["efftv_bgn_dt"], pos["efftv_end_dt"], txn["event_ts"]))
    return txn.join(pos, cond, "inner")


def attribute_transactions(r: Review) -> DataFrame:
    """Each fund transaction assigned to every account whose position in that fund covers its date."""
    txn = _activity(r, "TXN").where(F.col("src_sys") == "FND").drop("acct_id")
    j = _fund_attribution(txn, r["fund_position"])
    return j.select(F.col("pos_acct_id").alias("acct_id"), "acct_no", "port_id", "code", "event_ts")


def transaction_events(r: Review) -> DataFrame:
    """Brokerage transactions by their account, fund transactions by attributed account."""
    def build():
        cls = classify_transactions(r)
        brk = cls.where((F.col("src_sys") == "BRK") & F.col("acct_id").isNotNull()).select(
            "acct_id", F.col("event_ts").alias("last_contact_ts"), "contact_type", "contact_desc")
        fnd = _fund_attribution(cls.where(F.col("src_sys") == "FND").drop("acct_id"), r["fund_position"])
        fnd = fnd.select(F.col("pos_acct_id").alias("acct_id"), F.col("event_ts").alias("last_contact_ts"),
                         "contact_type", "contact_desc")
        return brk.unionByName(fnd)
    return r.memo("transaction_events", build)


def build_account_contact_event(r: Review) -> DataFrame:
    return latest_contact(union_all_columns(suppress_in_windows(r), transaction_events(r)), "acct_id")


def account_contact_event(r: Review) -> DataFrame:
    """Latest tax-form and transaction contact per account and contact type (staged)."""
    return r.stage("account_contact_event", lambda: build_account_contact_event(r))


def unknown_codes(r: Review) -> DataFrame:
    """Distinct (system, code) of transactions found in none of that system's lists."""
    txn = _activity(r, "TXN").select("src_sys", "code").distinct()
    listed = r.rules.transactions().select("src_sys", "code").distinct()
    cond = (txn["src_sys"] == listed["src_sys"]) & (txn["code"] == listed["code"])
    return txn.join(listed, cond, "left_anti")
