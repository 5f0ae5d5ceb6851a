"""Runnable jobs: each takes a Spark session and the folder holding the raw sources.

Every function reads the whole source tables under ``root`` (one Parquet dataset
per source, named after the table) and returns a lazy DataFrame with the job's
result columns.  ``as_of`` pins the run's instant (default 2024-02-01 UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclaim import DEFAULT_AS_OF
from reclaim.functions.codes import normalize_status as _normalize_status
from reclaim.functions.codes import strip
from reclaim.functions.time import active_at
from reclaim.operators.routing import tag_route
from reclaim.plans import accounts, contacts, detail, holdings, owners, summary
from reclaim.plans.context import Review
from reclaim.sources.tables import Sources, read_source, trim_strings


def review(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> Review:
    """A review run over the trimmed sources under ``root``."""
    return Review(Sources(spark, root, trimmed=True), as_of)


def _published(r: Review, name: str, df: DataFrame, location: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` stamped with ``last_update_ts = as_of`` into a table store
    (``location``, else a fresh folder under the checkpoint folder) and return the stored rows."""
    from reclaim.plans import schemas
    from reclaim.sources.sinks import TableStore, default_location
    store = TableStore(r.spark, location or default_location(r.spark, "review_tables"))
    stamped = df.withColumn("last_update_ts", r.as_of)
    store.write(name, schemas.conform(name, stamped) if name in schemas.TABLES else stamped)
    return store.read(name).drop("last_update_ts")


# ---------------------------------------------------------------- sources and general operators

def scan_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """The account activity source, whole, with every string column space-trimmed."""
    return trim_strings(read_source(spark, root, "account_activity"))


def active_as_of(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Party roles in force at ``as_of`` (begin <= as_of < end)."""
    r = review(spark, root, as_of)
    pr = read_source(spark, root, "party_role")
    return pr.where(active_at(F.col("efftv_bgn_dt"), F.col("efftv_end_dt"), r.as_of))


def route_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fund positions tagged 'match' when the trimmed status is 04, else 'rest'."""
    fp = read_source(spark, root, "fund_position").select(
        "acct_id", "vast_acct_no", "port_id", "status_cd", "efftv_bgn_dt", "efftv_end_dt")
    return tag_route(fp, strip("status_cd") == "04")


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    fp = read_source(spark, root, "fund_position")
    return fp.select("acct_id", "port_id", "status_cd", _normalize_status("status_cd").alias("status_num"))


# ---------------------------------------------------------------- contacts

def client_contact_event(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Latest contact per client and type, written as table client_contact_event."""
    r = review(spark, root, as_of)
    return _published(r, "client_contact_event", contacts.build_client_contact_event(r), location)


def classify_contacts(spark, root) -> DataFrame:
    return contacts.classify_contacts(review(spark, root))


def web_logons(spark, root) -> DataFrame:
    return contacts.web_logons(review(spark, root))


def contact_descriptions(spark, root) -> DataFrame:
    return contacts.contact_descriptions(Review(Sources(spark, root, trimmed=False)))


def account_contact_event(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Latest tax-form and transaction contact per account and type, written as table account_contact_event."""
    r = review(spark, root, as_of)
    return _published(r, "account_contact_event", contacts.build_account_contact_event(r), location)


def tax_form_events(spark, root) -> DataFrame:
    return contacts.tax_form_events(review(spark, root))


def returned_mail_windows(spark, root, delay=30) -> DataFrame:
    """Returned-mail windows, each opening ``delay`` days before the mail was returned."""
    return contacts.returned_mail_windows(Review(Sources(spark, root), window_delay_days=delay))


def suppress_in_windows(spark, root) -> DataFrame:
    return contacts.suppress_in_windows(review(spark, root))


def classify_transactions(spark, root) -> DataFrame:
    return contacts.classify_transactions(review(spark, root))


def attribute_transactions(spark, root) -> DataFrame:
    return contacts.attribute_transactions(review(spark, root))


def unknown_codes(spark, root, location=None) -> DataFrame:
    """Transaction codes in no known list, written as the audit table unknown_codes."""
    r = review(spark, root)
    return _published(r, "unknown_codes", contacts.unknown_codes(r), location)


# ---------------------------------------------------------------- account base

def account_agreements(spark, root) -> DataFrame:
    return accounts.account_agreements(review(spark, root))


def current_agreement(spark, root) -> DataFrame:
    return accounts.current_agreement(review(spark, root))


def account_status(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.account_status(review(spark, root, as_of))


def account_type(spark, root) -> DataFrame:
    return accounts.account_type(review(spark, root))


def exclude_covered_accounts(spark, root) -> DataFrame:
    return accounts.exclude_covered_accounts(review(spark, root)).select(
        "acct_id", "sag_id", "account_type", "efftv_bgn_dt", "efftv_end_dt")


def link_candidates(spark, root) -> DataFrame:
    return accounts.link_candidates(review(spark, root))


def exclude_linked_accounts(spark, root) -> DataFrame:
    return accounts.exclude_linked_accounts(review(spark, root)).select("acct_id", "sag_id", "account_type")


def resolve_links(spark, root) -> DataFrame:
    return accounts.resolve_links(review(spark, root)).select(
        "acct_id", "sag_id", "account_type", "altn_sag_id", "ta_acct_id")


def ambiguous_links(spark, root) -> DataFrame:
    return accounts.ambiguous_links(review(spark, root))


def brokerage_number(spark, root) -> DataFrame:
    return accounts.brokerage_number(review(spark, root))


def registration_address(spark, root) -> DataFrame:
    return accounts.registration_address(review(spark, root))


def street_address(spark, root) -> DataFrame:
    return accounts.street_address(review(spark, root))


def registration_type(spark, root) -> DataFrame:
    return accounts.registration_type(review(spark, root))


def attach_indicators(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.attach_indicators(review(spark, root, as_of))


def established_date(spark, root) -> DataFrame:
    return accounts.established_date(review(spark, root))


def fund_status_indicators(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.fund_status_indicators(review(spark, root, as_of))


def restriction_indicators(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.restriction_indicators(review(spark, root, as_of))


def account_base(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """The account base, written as table account_base."""
    r = review(spark, root, as_of)
    return _published(r, "account_base", accounts.build_account_base(r), location)


def stage_counts(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Rows after each stage of the account base build, written as the audit table stage_counts."""
    r = review(spark, root, as_of)
    return _published(r, "stage_counts", accounts.stage_counts(r), location)


def account_stage_trace(spark, root, as_of=DEFAULT_AS_OF, acct_ids=None) -> DataFrame:
    """The rows that each stage of the account base build holds for each account, and where the account drops out."""
    return accounts.stage_trace(review(spark, root, as_of), acct_ids)


# ---------------------------------------------------------------- owners

def owners_as_of(spark, root) -> DataFrame:
    return owners.owners_as_of(review(spark, root)).select("acct_id", "po_id", "po_role_cd")


def web_registration(spark, root) -> DataFrame:
    return owners.web_registration(review(spark, root))


def email_bounce_flag(spark, root) -> DataFrame:
    return owners.email_bounce_flag(Review(Sources(spark, root, trimmed=False)))


def party_email(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return owners.party_email(review(spark, root, as_of))


def party_attributes(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return owners.party_attributes(review(spark, root, as_of))


def edelivery_mode(spark, root) -> DataFrame:
    return owners.edelivery_mode(Review(Sources(spark, root, trimmed=False)))


def unpivot_options(spark, root) -> DataFrame:
    return owners.unpivot_options(review(spark, root))


def reconcile_preferences(spark, root) -> DataFrame:
    return owners.reconcile_preferences(review(spark, root))


def pivot_preferences(spark, root) -> DataFrame:
    return owners.pivot_preferences(review(spark, root))


def account_owner(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Owners with attributes and e-delivery choices, written as table account_owner."""
    r = review(spark, root, as_of)
    return _published(r, "account_owner", owners.account_owner(r), location)


def top_owners(spark, root) -> DataFrame:
    return owners.top_owners(review(spark, root))


def pivot_owners(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return owners.pivot_owners(review(spark, root, as_of))


# ---------------------------------------------------------------- holdings

def latest_prices(spark, root) -> DataFrame:
    return holdings.latest_prices(review(spark, root))


def fund_reference(spark, root) -> DataFrame:
    return holdings.fund_reference(review(spark, root))


def fund_positions(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return holdings.fund_positions(review(spark, root, as_of))


def fund_market_value(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return holdings.fund_market_value(review(spark, root, as_of))


def ta_holding(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Active fund positions of fund accounts at the latest NAV, written as table ta_holding."""
    r = review(spark, root, as_of)
    return _published(r, "ta_holding", holdings.ta_holding(r), location)


def brokerage_holding(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Latest brokerage positions of brokerage detail accounts, written as table brokerage_holding."""
    r = review(spark, root, as_of)
    return _published(r, "brokerage_holding", holdings.brokerage_holding(r), location)


def latest_snapshot(spark, root) -> DataFrame:
    return holdings.latest_snapshot(review(spark, root))


def signed_market_value(spark, root) -> DataFrame:
    return holdings.signed_market_value(review(spark, root)).drop("posn_dt")


def brokerage_positions(spark, root) -> DataFrame:
    return holdings.brokerage_positions(review(spark, root))


def account_balance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return holdings.account_balance(review(spark, root, as_of))


# ---------------------------------------------------------------- summary and detail

def collapse_contact_types(spark, root) -> DataFrame:
    return summary.collapse_contact_types(review(spark, root))


def party_contacts_to_accounts(spark, root) -> DataFrame:
    return summary.party_contacts_to_accounts(review(spark, root))


def related_contacts(spark, root) -> DataFrame:
    return summary.related_contacts(review(spark, root))


def account_contact_summary(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Latest contact per account and summary type, written as table account_contact_summary."""
    r = review(spark, root, as_of)
    return _published(r, "account_contact_summary", summary.build_account_contact_summary(r), location)


def address_lines(spark, root) -> DataFrame:
    return detail.address_lines(review(spark, root))


def jurisdiction(spark, root) -> DataFrame:
    return detail.jurisdiction(review(spark, root))


def client_owned_flag(spark, root) -> DataFrame:
    return detail.client_owned_flag(review(spark, root))


def pivot_contacts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return detail.pivot_contacts(review(spark, root, as_of))


def account_detail(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """One wide row per TA, VBA or VBS account, written as table account_detail."""
    r = review(spark, root, as_of)
    return _published(r, "account_detail", detail.account_detail(r), location)


def expand_beneficiaries(spark, root) -> DataFrame:
    return detail.expand_beneficiaries(review(spark, root))


def account_beneficiary(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Non-change-of-ownership beneficiaries of detail accounts, written as table account_beneficiary."""
    r = review(spark, root, as_of)
    return _published(r, "account_beneficiary", detail.account_beneficiary(r), location)


# ---------------------------------------------------------------- whole refresh

def full_refresh(spark, root, location=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every review table and the unknown-code audit; one row per written table."""
    from reclaim.plans.refresh import refresh
    return refresh(spark, root, location, as_of).drop("resumed")


def resume_refresh(spark, root, location, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finish a stopped refresh in ``location``: skip tables committed for the same as_of, rebuild the rest."""
    from reclaim.plans.refresh import refresh
    return refresh(spark, root, location, as_of, resume=True)


def account_balance_history(spark, root) -> DataFrame:
    """Each detail account's balance at every date that prices and snapshots allow."""
    from reclaim.plans.history import account_balance_history as history
    return history(review(spark, root))


def longest_contact_gap(spark, root, as_of=DEFAULT_AS_OF, location=None) -> DataFrame:
    """Each detail account's longest silence.  The dated trail of all contacts is written as table contact_trail,
    and which clients' contacts count for which accounts as table contact_trail_client."""
    from reclaim.plans import history
    from reclaim.sources.sinks import default_location
    r = review(spark, root, as_of)
    location = location or default_location(spark, "review_tables")
    clients = _published(r, "contact_trail_client", history.credited_clients(r), location)
    return history.longest_contact_gap(r, _published(r, "contact_trail", history.dated_contacts(r), location), clients)


def deceased_owner_accounts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Detail accounts whose owners have all died, with later contacts and the beneficiaries."""
    from reclaim.plans.history import deceased_owner_accounts as accounts_of
    return accounts_of(review(spark, root, as_of))


def review_table_profile(spark, root, location=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Data dictionary and completeness of the stored review tables: each column's type, comment and filled rows."""
    from reclaim.plans.refresh import review_table_profile as profile
    return profile(spark, root, location, as_of)


# ---------------------------------------------------------------- sinks and audits

def _fund_position_extract_schema():
    from reclaim.sources.sinks import field
    return [
        field("acct_id", "decimal(15,0)", "Account identifier"),
        field("vast_acct_no", "bigint", "Fund account number at the transfer agent"),
        field("port_id", "string", "Fund identifier"),
        field("book_shr_qy", "decimal(20,8)", "Book-entry share quantity"),
        field("iss_shr_qy", "decimal(20,8)", "Issued (certificate) share quantity"),
        field("status_cd", "string", "Position status code as delivered"),
    ]


def conform_to_schema(spark, root) -> DataFrame:
    """Fund positions narrowed to the declared extract schema: typed, ordered, commented; overflow fails."""
    from reclaim.sources.sinks import conform_to_schema as conform
    return conform(read_source(spark, root, "fund_position"), _fund_position_extract_schema())


def write_snapshot(spark, root, location=None, name="fund_position_snapshot", as_of=DEFAULT_AS_OF,
                   append=False) -> DataFrame:
    """Fund positions written as a named snapshot stamped with ``as_of`` and read back."""
    from reclaim.sources.sinks import TableStore, default_location
    from reclaim.sources.sinks import write_snapshot as write
    store = TableStore(spark, location or default_location(spark, "snapshots"))
    return write(store, name, read_source(spark, root, "fund_position"), as_of, append=append)


def source_quality_audit(spark, root, location=None) -> DataFrame:
    """Counts of rows failing basic checks per source; failing rows quarantined in the store."""
    from reclaim.plans.audits import source_quality_audit as audit
    from reclaim.sources.sinks import TableStore, default_location
    store = TableStore(spark, location or default_location(spark, "quality"))
    return audit(Review(Sources(spark, root, trimmed=False)), store)


# ---------------------------------------------------------------- reports and graphs

def balance_by_state(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    from reclaim.plans.reports import balance_by_state as report
    return report(review(spark, root, as_of))


def accounts_without_recent_contact(spark, root, since="2021-02-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    from reclaim.plans.reports import accounts_without_recent_contact as report
    return report(review(spark, root, as_of), since)


def approx_distinct_owners_by_state(spark, root) -> DataFrame:
    from reclaim.plans.reports import approx_distinct_owners_by_state as report
    return report(review(spark, root))


def approx_balance_quantiles_by_state(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    from reclaim.plans.reports import approx_balance_quantiles_by_state as report
    return report(review(spark, root, as_of))


def returned_mail_other_addresses(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    from reclaim.plans.reports import returned_mail_other_addresses as report
    return report(review(spark, root, as_of))


def learned_state_from_zip(spark, root) -> DataFrame:
    from reclaim.plans.reports import learned_state_from_zip as model
    return model(review(spark, root))


def shared_owner_groups(spark, root) -> DataFrame:
    from reclaim.plans.graphs import shared_owner_groups as groups
    return groups(review(spark, root))


def predecessor_chain_established_date(spark, root) -> DataFrame:
    from reclaim.plans.graphs import predecessor_chain_established_date as chain
    return chain(review(spark, root))
