"""The declared columns of the stored review tables: order, type and comment.

Every review table is narrowed to its declaration before it is written.  A value that does not
fit its declared type fails the run, and readers find the comment of each column in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from reclaim.plans.accounts import BASE_COLUMNS
from reclaim.plans.detail import BENEFICIARY_FIELDS, CONTACT_PIVOT, detail_columns
from reclaim.plans.holdings import HOLDING_COLUMNS
from reclaim.plans.owners import EDELIVERY_FEATURES, OWNER_COLUMNS, SLOT_FIELDS
from reclaim.sources.sinks import conform_to_schema, field

# Column: type and comment, wherever a table has it.
COLUMNS = {
    "acct_id": ("bigint", "Account identifier"),
    "sag_id": ("bigint", "The account's current service agreement"),
    "serv_id": ("int", "Service of the current agreement: 8 or 38 fund, 9 or 90 brokerage"),
    "account_type": ("string", "TA (fund), VBA, VBS or VBO (brokerage)"),
    "open_clsd_cd": ("string", "OPEN if the current agreement ends after the refresh's instant, else CLOSED"),
    "sag_efftv_bgn_dt": ("timestamp", "Begin of the current agreement"),
    "sag_efftv_end_dt": ("timestamp", "End of the current agreement; 9999-12-31 while it is open"),
    "rtrmt_pln_typ_cd": ("string", "Retirement plan type"),
    "altn_sag_id": ("bigint", "Agreement that owners and registration are taken from: the linked fund account's, else the account's own"),
    "ta_acct_id": ("bigint", "Fund account that a brokerage account is linked to"),
    "brokerage_acct_no": ("string", "Brokerage number: the first eight characters of the type 9 alternate id"),
    "rgstrn_no_of_nm_lns": ("int", "Number of registration lines that hold names"),
    **{f"rgstrn_ln_{i}_tx": ("string", f"Registration line {i}") for i in range(1, 7)},
    "rgstrn_city_nm": ("string", "City of the registration"),
    "rgstrn_ste_cd": ("string", "State of the registration"),
    "rgstrn_zip_cd": ("string", "ZIP code of the registration"),
    "rgstrn_zip_plus_4_cd": ("string", "ZIP+4 extension of the registration"),
    "rgstrn_cntry_cd": ("string", "Country of the registration"),
    "rgstrn_fogn_addr_fl": ("string", "Y if the registration has a foreign address"),
    **{f"st_addr_{i}_tx": ("string", f"Street address line {i}") for i in range(1, 5)},
    "city_nm": ("string", "City of the address"),
    "ste_cd": ("string", "State of the address"),
    "zip_cd": ("string", "ZIP code of the address"),
    "zip_plus_4_cd": ("string", "ZIP+4 extension of the address"),
    "cntry_cd": ("string", "Country of the address"),
    "fogn_addr_fl": ("string", "Y if the address is foreign"),
    "rgstrn_typ_cd": ("string", "Registration type, for linked accounts that of the fund account"),
    "acct_estab_dt": ("timestamp", "Date established: the earliest position of the account or its predecessors"),
    "rpo_indicator": ("string", "Y while mail to the account is returned, else N"),
    "escheated_indicator": ("string", "Y if the account is escheated, else N"),
    "no_of_nm_lns": ("int", "Number of mailing lines that hold names"),
    **{f"addr_ln_{i}": ("string", f"Mailing line {i}") for i in range(1, 8)},
    "derived_ste_cd": ("string", "State that the account falls under, or UNKNOWN"),
    "clnt_po_id": ("bigint", "Client identifier"),
    "last_contact_ts": ("timestamp", "Time of the latest contact of this type"),
    "contact_type": ("string", "Kind of contact"),
    "contact_desc": ("string", "Channel and codes of the record behind the contact"),
    "po_id": ("bigint", "Party identifier"),
    "po_role_cd": ("string", "Role of the party; PRRT is the primary owner"),
    "frst_nm": ("string", "First name"),
    "midl_nm": ("string", "Middle name"),
    "lst_nm": ("string", "Last name"),
    "org_nm": ("string", "Name of an organization"),
    "email_address": ("string", "Current web e-mail address"),
    "sems_status_cd": ("string", "Delivery status of the e-mail address"),
    "email_bounce_indicator": ("string", "Y if mail to the e-mail address bounces, else N"),
    "tin_id": ("bigint", "Tax identification number"),
    "tin_typ": ("string", "Type of the tax identification number"),
    "brth_dt": ("timestamp", "Date of birth"),
    "decsd_fl": ("string", "Y if the party is recorded as deceased"),
    "decsd_dt": ("timestamp", "Recorded date of death"),
    "vndr_vrf_death_dt": ("timestamp", "Date of death as verified by a vendor"),
    "death_cert_file_dt": ("timestamp", "Date on which the death certificate was filed"),
    **{c: kind for name, _, _ in EDELIVERY_FEATURES for c, kind in {
        f"edelivery_{name}": ("string", f"Y if the owner chose electronic delivery of {name.replace('_', ' ')}, else N"),
        f"last_updated_edelivery_{name}": ("timestamp", f"When that choice for {name.replace('_', ' ')} was last updated")}.items()},
    **{c: kind for stem, label in CONTACT_PIVOT for c, kind in {
        f"dt_contact_{stem}": ("timestamp", f"Time of the latest contact of type {label}"),
        f"contact_{stem}_desc": ("string", f"Record behind the latest contact of type {label}")}.items()},
    "vast_acct_no": ("bigint", "Account number at the fund's transfer agent"),
    "cusip": ("string", "CUSIP of the fund"),
    "fund_id": ("string", "Fund identifier"),
    "fund_long_name": ("string", "Name of the fund"),
    "ticker_symbol": ("string", "Ticker symbol of the fund"),
    "book_shr_qy": ("decimal(20,8)", "Shares held in book entry"),
    "iss_shr_qy": ("decimal(20,8)", "Shares issued as certificates"),
    "nav": ("decimal(20,8)", "Net asset value of one share in USD"),
    "market_value": ("decimal(20,2)", "Shares times net asset value, rounded half-even to cents"),
    "market_value_dt": ("timestamp", "Date of the valuation"),
    "total_acct_balance": ("decimal(18,2)", "Value of all positions on the latest valuation date"),
    "client_owned_flag": ("string", "Y if the account belongs to a client, else N"),
    "bnfcry_set_id": ("bigint", "Set of beneficiaries that the record belongs to"),
    "bnfcry_id": ("bigint", "Beneficiary identifier"),
    "taxpayr_id_no": ("bigint", "Tax identification number of the beneficiary"),
    "rlshp_to_ownr_cd": ("string", "Relationship of the beneficiary to the owner"),
    "bnfcry_typ_cd": ("string", "Type of beneficiary"),
    "bnfcry_alocn_pc": ("decimal(6,2)", "Share allotted to the beneficiary, in percent"),
    "trst_dt": ("timestamp", "Date of the trust"),
    "bnfcry_nm": ("string", "Name of the beneficiary"),
    "bnfcry_dsgn_cd": ("string", "Designation of the beneficiary"),
    "src_sys": ("string", "System that delivered the record: BRK brokerage, FND fund"),
    "code": ("string", "Transaction code that no list has"),
    "last_update_ts": ("timestamp", "Refresh that last changed the row"),
} | {f"{c}_{k}": None for c in SLOT_FIELDS for k in range(1, 6)}

_EVENT = ["last_contact_ts", "contact_type", "contact_desc"]

# Stored table: its columns in order, without last_update_ts, which every table has.
TABLES = {
    "account_base": BASE_COLUMNS,
    "client_contact_event": ["clnt_po_id", *_EVENT],
    "account_contact_event": ["acct_id", *_EVENT],
    "account_owner": OWNER_COLUMNS,
    "ta_holding": HOLDING_COLUMNS,
    "account_contact_summary": ["acct_id", *_EVENT],
    "account_detail": detail_columns(),
    "account_beneficiary": ["acct_id", "sag_id", *BENEFICIARY_FIELDS],
    "unknown_codes": ["src_sys", "code"],
}


def _declared(column: str) -> StructField:
    if COLUMNS[column] is None:
        stem, _, slot = column.rpartition("_")
        kind, comment = COLUMNS[stem]
        return field(column, kind, f"{comment}, of owner {slot} by rank")
    return field(column, *COLUMNS[column])


def declared_columns(table: str) -> list[StructField]:
    return [_declared(c) for c in [*TABLES[table], "last_update_ts"]]


def conform(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the declared columns of a stored table."""
    return conform_to_schema(rows, declared_columns(table))


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, column_comment, row_count, filled_rows) for every column of stored tables.

    Each table is read once; blank text counts as filled.
    """
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f"`{c}`").alias(f"filled_{i}") for i, c in enumerate(df.columns)])
        lines = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                          F.lit((f.metadata or {}).get("comment")).alias("column_comment"), "row_count", F.col(f"filled_{i}").alias("filled_rows"))
                 for i, f in enumerate(df.schema.fields)]
        one = counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*lines)))
        out = one if out is None else out.unionByName(one)
    return out
