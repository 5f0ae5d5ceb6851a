"""The account detail table and beneficiaries.

Account-level parts (mailing lines and state, pivoted contacts, owner slots,
balance, client-owned flag) are each reduced to one row per account and joined to
the detail accounts, so wide output costs one join per part instead of one per
column group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.functions.address import last_non_blank, line_state
from reclaim.functions.codes import client_owned, is_digits, strip
from reclaim.plans.accounts import DETAIL_TYPES, account_base, account_edges, base_accounts, resolve_links
from reclaim.plans.context import Review
from reclaim.plans.holdings import with_balance
from reclaim.plans.owners import EDELIVERY_FEATURES, SLOT_FIELDS, owner_slots, slot_columns
from reclaim.plans.summary import account_contact_summary

PLACE_COLUMNS = ["city_nm", "ste_cd", "zip_cd", "zip_plus_4_cd", "cntry_cd", "fogn_addr_fl"]
LINE_COLUMNS = [f"addr_ln_{i}" for i in range(1, 8)]

# Pivoted contact columns: (column stem, summary contact type).
CONTACT_PIVOT = (
    ("basic", "BASIC"),
    ("web", "WEB_LOGON"),
    ("mail", "MAIL"),
    ("trans", "NON_RECURRING_TRANS"),
    ("recurring", "RECURRING_TRANS"),
    ("taxform", "TAX_FORM"),
    ("trans_related", "NON_RECURRING_TRANS_RELATED"),
    ("recurring_related", "RECURRING_TRANS_RELATED"),
    ("taxform_related", "TAX_FORM_RELATED"),
)


def detail_accounts(r: Review) -> DataFrame:
    """Resolved base accounts of type TA, VBA or VBS."""
    return resolve_links(r).where(F.col("account_type").isin(*DETAIL_TYPES))


def _detail_base(r: Review) -> DataFrame:
    """Account base rows of the detail types; they carry registration and street columns already."""
    return account_base(r).where(F.col("account_type").isin(*DETAIL_TYPES))


def address_line_columns() -> list:
    """Seven mailing lines and the place fields, as projections over registration and street columns.

    Unlinked VBS accounts use their registration's six lines and place.  Others put
    the n registration name lines first (n null as 0), then street lines.
    """
    unlinked_vbs = (F.col("account_type") == "VBS") & F.col("ta_acct_id").isNull()
    n = F.coalesce(F.col("rgstrn_no_of_nm_lns"), F.lit(0))
    reg = F.array(*[F.col(f"rgstrn_ln_{i}_tx") for i in range(1, 7)])
    st = F.array(*[F.col(f"st_addr_{i}_tx") for i in range(1, 5)])
    cols = [F.col("rgstrn_no_of_nm_lns").alias("no_of_nm_lns")]
    for i in range(1, 8):
        mixed = (F.when((F.lit(i) <= n) & (F.lit(i) <= 6), F.get(reg, F.lit(i - 1)))
                 .when((F.lit(i) - n >= 1) & (F.lit(i) - n <= 4), F.get(st, F.lit(i) - n - 1)))
        own = F.col(f"rgstrn_ln_{i}_tx") if i <= 6 else F.lit(None).cast("string")
        cols.append(F.when(unlinked_vbs, own).otherwise(mixed).alias(f"addr_ln_{i}"))
    cols += [F.when(unlinked_vbs, F.col(f"rgstrn_{c}")).otherwise(F.col(c)).alias(c) for c in PLACE_COLUMNS]
    return cols


def with_address_lines(df: DataFrame) -> DataFrame:
    keep = [c for c in ("acct_id", "account_type") if c in df.columns]
    extra = [c for c in df.columns if c not in keep and c not in LINE_COLUMNS and c not in PLACE_COLUMNS
             and c != "no_of_nm_lns"]
    return df.select(*keep, *extra, *address_line_columns())


def address_lines(r: Review) -> DataFrame:
    """Seven mailing lines and the place fields per detail account."""
    return with_address_lines(_detail_base(r)).select("acct_id", "no_of_nm_lns", *LINE_COLUMNS, *PLACE_COLUMNS)


def with_jurisdiction(r: Review, df: DataFrame) -> DataFrame:
    """Adds derived_ste_cd and state_rule (1 to 4) to a frame of address lines and account types.

    Valid codes come from the rule table through broadcast joins.
    """
    states = r.rules.states()
    line = last_non_blank([F.col(c) for c in LINE_COLUMNS])
    j = df.withColumn("__line_ste", line_state(line))
    s1 = states.select(F.col("state").alias("__valid_ste"))
    s2 = states.select(F.col("state").alias("__valid_line_ste"))
    j = j.join(s1, F.col("ste_cd") == F.col("__valid_ste"), "left")
    j = j.join(s2, F.col("__line_ste") == F.col("__valid_line_ste"), "left")
    rule1 = F.col("__valid_ste").isNotNull() & F.coalesce(is_digits(F.col("zip_cd")) & (F.length("zip_cd") == 5),
                                                            F.lit(False))
    rule2 = F.coalesce(F.col("fogn_addr_fl") == "Y", F.lit(False)) | ~F.coalesce(F.col("cntry_cd") == "US",
                                                                                  F.lit(False))
    derived = (F.when(rule1, F.col("ste_cd"))
               .when(rule2, F.when(F.col("account_type") == "TA", "DE").otherwise("PA"))
               .when(F.col("__valid_line_ste").isNotNull(), F.col("__valid_line_ste"))
               .otherwise("UNKNOWN"))
    rule = F.when(rule1, 1).when(rule2, 2).when(F.col("__valid_line_ste").isNotNull(), 3).otherwise(4)
    return j.select(*df.columns, derived.alias("derived_ste_cd"), rule.alias("state_rule"))


def jurisdiction_with_rule(r: Review) -> DataFrame:
    """Address lines with the derived state and which rule (1 to 4) gave it."""
    return r.memo("jurisdiction_with_rule", lambda: with_jurisdiction(r, with_address_lines(_detail_base(r))))


def jurisdiction(r: Review) -> DataFrame:
    """The state each detail account falls under; the first of four rules that applies."""
    return jurisdiction_with_rule(r).select("acct_id", "derived_ste_cd")


def client_owned_flag(r: Review) -> DataFrame:
    return _detail_base(r).select("acct_id", client_owned("account_type", "brokerage_acct_no").alias("client_owned_flag"))


def contact_pivot(r: Review) -> DataFrame:
    """Per account with summary contacts: one (date, description) pair per pivoted type, in one aggregation."""
    summ = account_contact_summary(r)
    aggs = []
    for stem, ctype in CONTACT_PIVOT:
        hit = F.col("contact_type") == ctype
        aggs.append(F.max(F.when(hit, F.col("last_contact_ts"))).alias(f"dt_contact_{stem}"))
        aggs.append(F.max(F.when(hit, F.col("contact_desc"))).alias(f"contact_{stem}_desc"))
    wanted = [t for _, t in CONTACT_PIVOT]
    return summ.where(F.col("contact_type").isin(*wanted)).groupBy("acct_id").agg(*aggs)


def pivot_contacts(r: Review) -> DataFrame:
    """One (date, description) pair per summary contact type, per detail account, accounts without contacts kept."""
    return detail_accounts(r).select("acct_id").join(contact_pivot(r), "acct_id", "left")


def detail_columns() -> list[str]:
    cols = ["acct_id", "sag_id", "serv_id", "altn_sag_id", "ta_acct_id", "account_type", "open_clsd_cd", "sag_efftv_bgn_dt",
            "sag_efftv_end_dt", "rtrmt_pln_typ_cd", "brokerage_acct_no", "rgstrn_typ_cd", "acct_estab_dt",
            "rpo_indicator", "escheated_indicator", "no_of_nm_lns", *LINE_COLUMNS, *PLACE_COLUMNS,
            "derived_ste_cd"]
    for stem, _ in CONTACT_PIVOT:
        cols += [f"dt_contact_{stem}", f"contact_{stem}_desc"]
    for name, _, _ in EDELIVERY_FEATURES:
        cols += [f"edelivery_{name}", f"last_updated_edelivery_{name}"]
    for k in range(1, 6):
        cols += [f"{f}_{k}" for f in SLOT_FIELDS]
    cols += ["total_acct_balance", "market_value_dt", "client_owned_flag"]
    return cols


def account_detail(r: Review) -> DataFrame:
    """One wide row per TA, VBA or VBS base account.

    Mailing lines, state and client-owned flag are projections of the account base;
    contacts, owner slots and balance are account-level aggregates joined once each.
    """
    def build():
        j = jurisdiction_with_rule(r)
        j = j.join(contact_pivot(r), "acct_id", "left").join(owner_slots(r), "acct_id", "left")
        j = with_balance(r, j)
        j = j.withColumn("client_owned_flag", client_owned("account_type", "brokerage_acct_no"))
        return j.select("*", *slot_columns()).select(*detail_columns())
    return r.memo("account_detail", build)


# ---------------------------------------------------------------- beneficiaries

BENEFICIARY_FIELDS = ["bnfcry_set_id", "bnfcry_id", "taxpayr_id_no", "rlshp_to_ownr_cd", "bnfcry_typ_cd",
                      "bnfcry_alocn_pc", "brth_dt", "trst_dt", "bnfcry_nm", "bnfcry_dsgn_cd"]
_BENEFICIARY_STRINGS = {"rlshp_to_ownr_cd", "bnfcry_typ_cd", "bnfcry_nm", "bnfcry_dsgn_cd"}


def _beneficiaries_of(r: Review, pairs: DataFrame) -> DataFrame:
    """(acct_id, sag_id) pairs expanded to the agreement's beneficiary records with change-of-ownership flag N."""
    agr = r["agreement"].join(pairs.select("sag_id").distinct(), "sag_id", "left_semi").select(
        "sag_id", F.inline("beneficiaries")).where(strip("bnfcry_coo_fl") == "N")
    j = pairs.join(agr, "sag_id")
    return j.select("acct_id", "sag_id", *[strip(c).alias(c) if c in _BENEFICIARY_STRINGS else F.col(c)
                                           for c in BENEFICIARY_FIELDS])


def expand_beneficiaries(r: Review) -> DataFrame:
    """Every account's agreements (distinct account edges) expanded to non-change-of-ownership beneficiaries."""
    pairs = account_edges(r).join(r["account"].select("acct_id"), "acct_id", "left_semi")
    return _beneficiaries_of(r, pairs).select("acct_id", "sag_id", "bnfcry_set_id", "bnfcry_id", "bnfcry_nm")


def account_beneficiary(r: Review) -> DataFrame:
    """Beneficiary records of each detail account through its own current agreement."""
    def build():
        pairs = base_accounts(r).where(F.col("account_type").isin(*DETAIL_TYPES)).select("acct_id", "sag_id")
        return _beneficiaries_of(r, pairs)
    return r.memo("account_beneficiary", build)
