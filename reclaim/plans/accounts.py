"""The account base: one row per reviewable account.

Stages, each a function of the run: account agreements, current agreement, status
and type, exclusion of accounts covered by an excluding-service agreement, links
from brokerage member accounts to fund accounts, link resolution, then attributes
looked up through the alternate agreement (registration, street address,
registration type), the brokerage number, the established date and the
returned-mail and escheated flags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclaim.functions.codes import normalize_status, strip
from reclaim.functions.time import active_at, covers
from reclaim.operators.ranking import first_per_key
from reclaim.plans.context import Review

REVIEW_SERVICES = (8, 38, 9, 90)
FUND_SERVICES = (8, 38)
EXCLUDING_SERVICE = 65
DETAIL_TYPES = ("TA", "VBA", "VBS")

def _agreement_order():
    """Latest end, then latest begin (nulls lowest), then greatest agreement id."""
    return [F.col("efftv_end_dt").desc_nulls_last(), F.col("efftv_bgn_dt").desc_nulls_last(), F.col("sag_id").desc()]


# ---------------------------------------------------------------- edges

def account_edges(r: Review) -> DataFrame:
    """Distinct (sag_id, acct_id) pairs: agreement serves account."""
    return r.memo("account_edges", lambda: r.sources.having("agreement_edge", "edge_src", "ACCT").where(
        strip("rlshp_typ_cd") == "ACCT").select(
        F.col("from_sag_id").alias("sag_id"), F.col("to_id").alias("acct_id")).distinct())


def _sag_edges(r: Review, rel_type: str) -> DataFrame:
    """Member-to-owner agreement edges of one type; repeated rows kept."""
    return r.sources.having("agreement_edge", "edge_src", "SAG").where(strip("rlshp_typ_cd") == rel_type).select(
        F.col("from_sag_id").alias("member_sag_id"), F.col("to_id").alias("owner_sag_id"))


def excluding_agreements(r: Review) -> DataFrame:
    """(acct_id, excl_bgn, excl_end) of each account's excluding-service agreements."""
    def build():
        agr = r["agreement"].where(F.col("serv_id") == EXCLUDING_SERVICE).select(
            "sag_id", F.col("efftv_bgn_dt").alias("excl_bgn"), F.col("efftv_end_dt").alias("excl_end"))
        return account_edges(r).join(agr, "sag_id").select("acct_id", "excl_bgn", "excl_end")
    return r.memo("excluding_agreements", build)


# ---------------------------------------------------------------- current agreement

def account_agreements(r: Review, services=REVIEW_SERVICES) -> DataFrame:
    """Accounts joined through distinct account edges to their agreements of ``services``."""
    def build():
        acc = r["account"].select("acct_id", strip("rtrmt_pln_typ_cd").alias("rtrmt_pln_typ_cd"))
        agr = r["agreement"].where(F.col("serv_id").isin(*services)).select(
            "sag_id", "serv_id", "efftv_bgn_dt", "efftv_end_dt")
        return account_edges(r).join(acc, "acct_id").join(agr, "sag_id").select(
            "acct_id", "sag_id", "serv_id", "efftv_bgn_dt", "efftv_end_dt", "rtrmt_pln_typ_cd")
    return r.memo(f"account_agreements{tuple(services)}", build)


def current_agreement(r: Review, services=REVIEW_SERVICES) -> DataFrame:
    """One agreement per account: latest end, then latest begin (nulls lowest), then greatest id."""
    return r.memo(f"current_agreement{tuple(services)}",
                  lambda: first_per_key(account_agreements(r, services), ["acct_id"], _agreement_order()))


def account_status(r: Review) -> DataFrame:
    """OPEN when the current agreement ends after as_of, else CLOSED (a null end is CLOSED)."""
    return current_agreement(r).select(
        "acct_id", "sag_id",
        F.when(F.col("efftv_end_dt") > r.as_of, "OPEN").otherwise("CLOSED").alias("open_clsd_cd"))


def _vbo_markers(r: Review) -> DataFrame:
    return r.sources.having("agreement_edge", "edge_src", "DIS").where(strip("rlshp_typ_cd") == "10").select(
        F.col("from_sag_id").alias("marker_sag_id")).distinct()


def typed_accounts(r: Review) -> DataFrame:
    """Current agreements with their account type; other services dropped."""
    def build():
        cur = current_agreement(r)
        marked = cur.join(_vbo_markers(r), cur["sag_id"] == F.col("marker_sag_id"), "left")
        acct_type = (F.when(F.col("serv_id") == 90, "VBA")
                     .when(F.col("serv_id").isin(*FUND_SERVICES), "TA")
                     .when((F.col("serv_id") == 9) & F.col("marker_sag_id").isNotNull(), "VBO")
                     .when(F.col("serv_id") == 9, "VBS"))
        return marked.withColumn("account_type", acct_type).where(
            F.col("account_type").isNotNull()).drop("marker_sag_id")
    return r.memo("typed_accounts", build)


def account_type(r: Review) -> DataFrame:
    return typed_accounts(r).select("acct_id", "sag_id", "serv_id", "account_type")


def exclude_covered_accounts(r: Review) -> DataFrame:
    """Typed accounts whose excluding-service agreement does not cover their current end date."""
    def build():
        acc = typed_accounts(r)
        ex = excluding_agreements(r).select(F.col("acct_id").alias("ex_acct_id"), "excl_bgn", "excl_end")
        cond = (F.col("acct_id") == F.col("ex_acct_id")) & covers(
            F.col("excl_bgn"), F.col("excl_end"), F.col("efftv_end_dt"))
        return acc.join(ex, cond, "left_anti")
    return r.stage("exclude_covered_accounts", build)


# ---------------------------------------------------------------- links

def link_candidates(r: Review) -> DataFrame:
    """VBS accounts and the fund accounts their agreement is a type-9 member of; repeated edges repeat."""
    def build():
        vbs = exclude_covered_accounts(r).where(F.col("account_type") == "VBS").select("acct_id", "sag_id")
        edges = _sag_edges(r, "9")
        fund_cur = current_agreement(r, FUND_SERVICES).select(
            F.col("acct_id").alias("ta_acct_id"), F.col("sag_id").alias("ta_sag_id"),
            F.col("efftv_bgn_dt").alias("ta_sag_bgn"), F.col("efftv_end_dt").alias("ta_sag_end"))
        j = vbs.join(edges, vbs["sag_id"] == edges["member_sag_id"])
        j = j.join(fund_cur, j["owner_sag_id"] == fund_cur["ta_sag_id"])
        return j.select("acct_id", "ta_acct_id", "ta_sag_id", "ta_sag_bgn", "ta_sag_end")
    return r.stage("link_candidates", build)


def exclude_linked_accounts(r: Review) -> DataFrame:
    """Base accounts: drop VBS accounts linked to a fund account covered by an excluding agreement."""
    def build():
        cand = link_candidates(r)
        ex = excluding_agreements(r).select(F.col("acct_id").alias("ex_acct_id"), "excl_bgn", "excl_end")
        cond = (F.col("ta_acct_id") == F.col("ex_acct_id")) & covers(
            F.col("excl_bgn"), F.col("excl_end"), F.col("ta_sag_end"))
        bad = cand.join(ex, cond, "left_semi").select(F.col("acct_id").alias("bad_acct_id")).distinct()
        acc = exclude_covered_accounts(r)
        return acc.join(bad, F.col("acct_id") == F.col("bad_acct_id"), "left_anti")
    return r.memo("base_accounts", build)


def base_accounts(r: Review) -> DataFrame:
    return exclude_linked_accounts(r)


def ambiguous_links(r: Review) -> DataFrame:
    """Base VBS accounts with two or more link rows, and how many."""
    cand = link_candidates(r).join(base_accounts(r).select("acct_id"), "acct_id", "left_semi")
    return cand.groupBy("acct_id").agg(F.count(F.lit(1)).alias("link_count")).where(F.col("link_count") >= 2)


def resolve_links(r: Review) -> DataFrame:
    """Each base account's alternate agreement and linked fund account.

    One link is taken as is.  Among several, only candidates whose fund agreement has
    a party role covering its end date qualify; the primary-owner role wins, then the
    greatest fund agreement id, then the smallest fund account id.
    """
    def build():
        cand = link_candidates(r)
        counts = cand.groupBy("acct_id").agg(F.count(F.lit(1)).alias("n_links"))
        cand = cand.join(counts, "acct_id")
        single = cand.where(F.col("n_links") == 1).select("acct_id", "ta_acct_id", "ta_sag_id")
        multi = cand.where(F.col("n_links") >= 2)
        roles = r["party_role"].select(F.col("sag_id").alias("role_sag_id"),
                                       strip("po_role_cd").alias("role"),
                                       F.col("efftv_bgn_dt").alias("role_bgn"),
                                       F.col("efftv_end_dt").alias("role_end"))
        cond = (multi["ta_sag_id"] == roles["role_sag_id"]) & covers(
            roles["role_bgn"], roles["role_end"], multi["ta_sag_end"])
        qualified = multi.join(roles, cond).select(
            "acct_id", "ta_acct_id", "ta_sag_id", (F.col("role") == "PRRT").alias("is_primary"))
        chosen = first_per_key(qualified, ["acct_id"], [
            F.col("is_primary").desc(), F.col("ta_sag_id").desc(), F.col("ta_acct_id").asc()]).drop("is_primary")
        links = single.unionByName(chosen).withColumnRenamed("acct_id", "link_acct_id")
        base = base_accounts(r)
        j = base.join(links, base["acct_id"] == links["link_acct_id"], "left")
        return j.select(
            "acct_id", "sag_id", "account_type", "serv_id", "efftv_bgn_dt", "efftv_end_dt", "rtrmt_pln_typ_cd",
            F.coalesce(F.col("ta_sag_id"), F.col("sag_id")).alias("altn_sag_id"), "ta_acct_id")
    return r.stage("resolve_links", build)


# ---------------------------------------------------------------- attributes
#
# Each attribute is a keyed lookup (by account or by agreement) joined once onto a
# frame of resolved accounts.  The base table applies all of them to one frame, so
# the resolved accounts are shuffled once per lookup rather than once per lookup and
# again to join the lookups back together.

def _brokerage_numbers(r: Review) -> DataFrame:
    """(acct_id, brokerage_acct_no): smallest first-8-characters of a type-9 alternate id."""
    ids = r["account"].select("acct_id", F.inline("altn_ids")).where(
        (F.col("acct_altn_id_cd") == 9) & F.col("asgnmt_val").isNotNull())
    return ids.groupBy("acct_id").agg(F.min(F.substring(strip("asgnmt_val"), 1, 8)).alias("brokerage_acct_no"))


def with_brokerage_number(r: Review, df: DataFrame) -> DataFrame:
    return df.join(_brokerage_numbers(r), "acct_id", "left")


def brokerage_number(r: Review) -> DataFrame:
    """The first 8 characters of the account's type-9 alternate id (the smallest if several)."""
    return with_brokerage_number(r, resolve_links(r).select("acct_id")).select("acct_id", "brokerage_acct_no")


_REG_LINES = [f"rgstrn_ln_{i}_tx" for i in range(1, 7)]
_PLACE = ["city_nm", "ste_cd", "zip_cd", "zip_plus_4_cd", "cntry_cd"]
REGISTRATION_COLUMNS = ["rgstrn_no_of_nm_lns", *_REG_LINES, *[f"rgstrn_{c}" for c in _PLACE], "rgstrn_fogn_addr_fl"]


def with_registration_address(r: Review, df: DataFrame) -> DataFrame:
    """Registration name lines and place from the alternate agreement: fund registration for TA and
    linked VBS accounts, brokerage registration for the others; strings trimmed."""
    agr = r["agreement"].select(F.col("sag_id").alias("reg_sag_id"), "brk_rgstrn", "fund_rgstrn")
    j = df.join(agr, F.col("altn_sag_id") == F.col("reg_sag_id"), "left")
    use_fund = (F.col("account_type") == "TA") | ((F.col("account_type") == "VBS") & F.col("ta_acct_id").isNotNull())

    def pick(field, fund_has=True):
        b = F.col("brk_rgstrn").getField(field)
        f = F.col("fund_rgstrn").getField(field) if fund_has else F.lit(None).cast("string")
        if field != "no_of_nm_lns":
            b, f = strip(b), strip(f)
        return F.when(use_fund, f).otherwise(b)

    cols = [pick("no_of_nm_lns").alias("rgstrn_no_of_nm_lns")]
    cols += [pick(c).alias(c) for c in _REG_LINES]
    cols += [pick(c, fund_has=False).alias(f"rgstrn_{c}") for c in _PLACE]
    cols += [pick("fogn_addr_fl").alias("rgstrn_fogn_addr_fl")]
    return j.select(*df.columns, *cols)


def registration_address(r: Review) -> DataFrame:
    """Registration name lines and place from the fund or brokerage registration of the alternate agreement."""
    res = resolve_links(r).select("acct_id", "account_type", "altn_sag_id", "ta_acct_id")
    return with_registration_address(r, res).select("acct_id", *REGISTRATION_COLUMNS)


_STREET = ["st_addr_1_tx", "st_addr_2_tx", "st_addr_3_tx", "st_addr_4_tx",
           "city_nm", "ste_cd", "zip_cd", "zip_plus_4_cd", "cntry_cd", "fogn_addr_fl"]
STREET_COLUMNS = _STREET


def current_postal_addresses(r: Review) -> DataFrame:
    """The latest POSTAL version of each address id; ties to the smallest field values, nulls first."""
    def build():
        addr = r.sources.having("address", "addr_kind", "POSTAL").select(
            "addr_id", "lst_updtd_ts", *[strip(c).alias(c) for c in _STREET])
        return first_per_key(addr, ["addr_id"], [F.col("lst_updtd_ts").desc_nulls_last()]
                             + [F.col(c).asc_nulls_first() for c in _STREET])
    return r.memo("current_postal_addresses", build)


def registered_addresses(r: Review) -> DataFrame:
    """(reg_addr_sag_id, street columns): each agreement's latest valid registered address link, resolved to
    that address's current postal version."""
    def build():
        links = r["agreement"].select("sag_id", F.inline("addr_links")).where(
            (strip("rlshp_typ_cd") == "RGST") & (strip("addr_status_cd") == "VALD"))
        link = first_per_key(links, ["sag_id"], [F.col("lst_updtd_ts").desc_nulls_last(), F.col("addr_id").desc()])
        addr = current_postal_addresses(r).drop("lst_updtd_ts")
        j = link.select(F.col("sag_id").alias("reg_addr_sag_id"), F.col("addr_id").alias("link_addr_id"))
        j = j.join(addr, F.col("link_addr_id") == F.col("addr_id"), "left")
        return j.select("reg_addr_sag_id", *_STREET)
    return r.memo("registered_addresses", build)


def with_street_address(r: Review, df: DataFrame) -> DataFrame:
    addr = registered_addresses(r)
    return df.join(addr, F.col("altn_sag_id") == F.col("reg_addr_sag_id"), "left").drop("reg_addr_sag_id")


def street_address(r: Review) -> DataFrame:
    """The current valid registered street address through the alternate agreement's latest address link."""
    res = resolve_links(r).select("acct_id", "altn_sag_id")
    return with_street_address(r, res).select("acct_id", *_STREET)


def _registration_codes(r: Review) -> DataFrame:
    """(code_sag_id, rgstrn_typ_cd) for the own agreements of VBA (brokerage code) and TA (fund code) accounts."""
    base = resolve_links(r)
    agr = r["agreement"].select(F.col("sag_id").alias("own_sag_id"), "brk_rgstrn", "fund_rgstrn")
    own = base.where(F.col("account_type").isin("VBA", "TA")).select("sag_id", "account_type")
    codes = own.join(agr, F.col("sag_id") == F.col("own_sag_id")).select(
        F.col("sag_id").alias("code_sag_id"),
        F.when(F.col("account_type") == "VBA", strip(F.col("brk_rgstrn.rgstrn_typ_cd")))
         .otherwise(strip(F.col("fund_rgstrn.rgstrn_typ_cd"))).alias("code"))
    return codes.where(F.col("code").isNotNull()).groupBy("code_sag_id").agg(F.min("code").alias("rgstrn_typ_cd"))


def with_registration_type(r: Review, df: DataFrame) -> DataFrame:
    codes = _registration_codes(r)
    return df.join(codes, F.col("altn_sag_id") == F.col("code_sag_id"), "left").drop("code_sag_id")


def registration_type(r: Review) -> DataFrame:
    """Registration type code via the alternate agreement; linked VBS accounts inherit their fund account's."""
    res = resolve_links(r).select("acct_id", "altn_sag_id")
    return with_registration_type(r, res).select("acct_id", "rgstrn_typ_cd")


def _min_start(df: DataFrame, key: str) -> DataFrame:
    """Per key: the earliest start and whether any start is null."""
    return df.groupBy(key).agg(F.min("efftv_bgn_dt").alias("first_bgn"),
                               F.max(F.col("efftv_bgn_dt").isNull().cast("int")).alias("has_null"))


def predecessor_pairs(r: Review) -> DataFrame:
    """Distinct (acct_id, pred_acct_id): a type-300 edge runs from the predecessor's agreement to the account's."""
    def build():
        e = _sag_edges(r, "300")
        ae = account_edges(r)
        m = ae.select(F.col("sag_id").alias("m_sag"), F.col("acct_id").alias("pred_acct_id"))
        a = ae.select(F.col("sag_id").alias("a_sag"), F.col("acct_id").alias("acct_id"))
        j = e.join(m, e["member_sag_id"] == m["m_sag"]).join(a, e["owner_sag_id"] == F.col("a_sag"))
        return j.select("acct_id", "pred_acct_id").distinct()
    return r.memo("predecessor_pairs", build)


def _established_dates(r: Review) -> DataFrame:
    """(acct_id, acct_estab_dt) over accounts with any candidate start; null when a candidate is null.

    Starts are reduced per account before the predecessor join, so that join is one row per pair.
    """
    fund = _min_start(r["fund_position"], "acct_id")
    brk = _min_start(r["brokerage_position"], "acct_id")
    pred = predecessor_pairs(r).join(fund.withColumnRenamed("acct_id", "pred_acct_id"), "pred_acct_id").select(
        "acct_id", "first_bgn", "has_null")
    agg = fund.unionByName(brk).unionByName(pred).groupBy("acct_id").agg(
        F.min("first_bgn").alias("first_bgn"), F.max("has_null").alias("has_null"))
    return agg.select("acct_id", F.when(F.col("has_null") == 0, F.col("first_bgn")).alias("acct_estab_dt"))


def with_established_date(r: Review, df: DataFrame) -> DataFrame:
    return df.join(_established_dates(r), "acct_id", "left")


def established_date(r: Review) -> DataFrame:
    """Earliest start among own fund and brokerage positions and predecessors' fund positions; one hop."""
    return with_established_date(r, resolve_links(r).select("acct_id")).select("acct_id", "acct_estab_dt")


def _status_rank(is_rpo, is_esch):
    return F.when(is_rpo, 0).when(is_esch, 1).otherwise(2)


def _latest_flags(rows: DataFrame, as_of, prefix: str) -> DataFrame:
    """Per account: flags of its latest-ending row (ties: returned mail, escheated, other; then earliest begin)."""
    latest = first_per_key(rows, ["acct_id"], [
        F.col("end").desc_nulls_last(), _status_rank(F.col("is_rpo"), F.col("is_esch")).asc(),
        F.col("bgn").asc_nulls_last()])
    live = F.coalesce(active_at(F.col("bgn"), F.col("end"), as_of), F.lit(False))
    return latest.select(
        F.col("acct_id").alias(f"{prefix}_acct_id"),
        (live & F.coalesce(F.col("is_rpo"), F.lit(False))).alias(f"{prefix}_rpo"),
        (live & F.coalesce(F.col("is_esch"), F.lit(False))).alias(f"{prefix}_esch"))


def with_indicators(r: Review, df: DataFrame) -> DataFrame:
    """Returned-mail and escheated flags: fund positions decide for TA accounts, restrictions for the others."""
    st = normalize_status("status_cd")
    fund = r["fund_position"].select(
        "acct_id", F.col("efftv_bgn_dt").alias("bgn"), F.col("efftv_end_dt").alias("end"),
        (st == 4).alias("is_rpo"), (st == 5).alias("is_esch"))
    code = strip("rstrn_typ_cd")
    rstr = r["account"].select("acct_id", F.inline("restrictions")).select(
        "acct_id", F.col("efftv_bgn_ts").alias("bgn"), F.col("efftv_end_ts").alias("end"),
        (code == "RPO").alias("is_rpo"), (code == "ESCH").alias("is_esch"))
    f = _latest_flags(fund, r.as_of, "f")
    g = _latest_flags(rstr, r.as_of, "g")
    j = df.join(f, F.col("acct_id") == F.col("f_acct_id"), "left").join(g, F.col("acct_id") == F.col("g_acct_id"), "left")
    is_ta = F.col("account_type") == "TA"
    rpo = F.when(is_ta, F.col("f_rpo")).otherwise(F.col("g_rpo"))
    esch = F.when(is_ta, F.col("f_esch")).otherwise(F.col("g_esch"))
    return j.select(*df.columns,
                    F.when(F.coalesce(rpo, F.lit(False)), "Y").otherwise("N").alias("rpo_indicator"),
                    F.when(F.coalesce(esch, F.lit(False)), "Y").otherwise("N").alias("escheated_indicator"))


def attach_indicators(r: Review) -> DataFrame:
    """Returned-mail and escheated flags from each base account's latest-ending position or restriction."""
    return with_indicators(r, resolve_links(r).select("acct_id", "account_type")).select(
        "acct_id", "rpo_indicator", "escheated_indicator")


def fund_status_indicators(r: Review) -> DataFrame:
    """Per account with an active fund position: any returned-mail (4) or escheated (5) status."""
    from reclaim.operators.indicators import active_indicators
    st = normalize_status("status_cd")
    return active_indicators(r["fund_position"], ["acct_id"], "efftv_bgn_dt", "efftv_end_dt", r.as_of,
                             {"rpo_indicator": st == 4, "escheated_indicator": st == 5})


def restriction_indicators(r: Review) -> DataFrame:
    """Per account with an active restriction: any returned-mail (RPO) or escheated (ESCH) restriction."""
    from reclaim.operators.indicators import active_indicators
    rows = r["account"].select("acct_id", F.inline("restrictions"))
    code = strip("rstrn_typ_cd")
    return active_indicators(rows, ["acct_id"], "efftv_bgn_ts", "efftv_end_ts", r.as_of,
                             {"rpo_indicator": code == "RPO", "escheated_indicator": code == "ESCH"})


# ---------------------------------------------------------------- the table

BASE_COLUMNS = [
    "acct_id", "sag_id", "serv_id", "account_type", "open_clsd_cd", "sag_efftv_bgn_dt", "sag_efftv_end_dt",
    "rtrmt_pln_typ_cd", "altn_sag_id", "ta_acct_id", "brokerage_acct_no",
    "rgstrn_no_of_nm_lns", *_REG_LINES, *[f"rgstrn_{c}" for c in _PLACE], "rgstrn_fogn_addr_fl",
    *_STREET, "rgstrn_typ_cd", "acct_estab_dt", "rpo_indicator", "escheated_indicator",
]


def build_account_base(r: Review) -> DataFrame:
    """One row per base account with every attribute, each lookup joined once by its own key.

    Lookups by account come first, while rows are narrow; those by agreement bring the long texts
    and share one shuffle.
    """
    j = resolve_links(r).withColumn(
        "open_clsd_cd", F.when(F.col("efftv_end_dt") > r.as_of, "OPEN").otherwise("CLOSED"))
    for add in (with_brokerage_number, with_established_date, with_indicators, with_registration_type,
                with_registration_address, with_street_address):
        j = add(r, j)
    return j.withColumnsRenamed({c: f"sag_{c}" for c in ("efftv_bgn_dt", "efftv_end_dt")}).select(*BASE_COLUMNS)


def account_base(r: Review) -> DataFrame:
    """The account base, staged: later tables (detail, reports) start from its stored rows."""
    table = r.stage("account_base", lambda: build_account_base(r))
    provide_accounts(r, table)
    return table


def provide_accounts(r: Review, table: DataFrame) -> None:
    """Take base accounts and their links from the account base table from now on, not from the sources."""
    rows = table.withColumnsRenamed({f"sag_{c}": c for c in ("efftv_bgn_dt", "efftv_end_dt")})
    accounts = ["acct_id", "sag_id", "account_type", "serv_id", "efftv_bgn_dt", "efftv_end_dt", "rtrmt_pln_typ_cd"]
    r.provide("base_accounts", rows.select(*accounts))
    r.provide("resolve_links", rows.select(*accounts, "altn_sag_id", "ta_acct_id"))


def build_stages(r: Review) -> list[tuple[str, DataFrame]]:
    """The labelled stages of the account base build, in order."""
    return [
        ("account_agreements", account_agreements(r)),
        ("current_agreement", current_agreement(r)),
        ("account_type", account_type(r)),
        ("exclude_covered_accounts", exclude_covered_accounts(r)),
        ("exclude_linked_accounts", base_accounts(r)),
        ("resolve_links", resolve_links(r)),
        ("brokerage_number", brokerage_number(r)),
        ("registration_address", registration_address(r)),
        ("street_address", street_address(r)),
        ("registration_type", registration_type(r)),
        ("established_date", established_date(r)),
        ("attach_indicators", attach_indicators(r)),
    ]


def stage_trace(r: Review, acct_ids: Sequence[int] | None = None) -> DataFrame:
    """Per account and stage of the build: its rows there, as JSON text, and the last stage it reaches.

    Stage 0 is the account source itself.  ``acct_ids`` limits the trace to some accounts.
    """
    rows = None
    for number, (name, df) in enumerate([("account", r["account"]), *build_stages(r)]):
        if acct_ids is not None:
            df = df.where(F.col("acct_id").isin(*acct_ids))
        text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        one = df.select("acct_id", F.lit(number).alias("stage_no"), F.lit(name).alias("stage"), text.alias("row"))
        rows = one if rows is None else rows.unionByName(one)
    held = rows.groupBy("acct_id", "stage_no", "stage").agg(
        F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("row")).alias("stage_rows"))
    # One row per stage and account, so the window never holds more than the number of stages.
    return held.withColumn("last_stage", F.max_by("stage", "stage_no").over(Window.partitionBy("acct_id")))


def stage_counts(r: Review) -> DataFrame:
    """Row count after each labelled stage of the account base build, in one job.

    The stages are counted with one aggregate each and unioned, so Spark can reuse
    shared exchanges; counting never alters the stages themselves.
    """
    out = None
    for name, df in build_stages(r):
        c = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out
