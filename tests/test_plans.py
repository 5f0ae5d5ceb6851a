"""Plan checks: no Cartesian products, nested-loop joins or Python UDFs; scans read only needed columns."""

import pytest

from reclaim import jobs
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython")

PLANNED = ["web_registration", "related_contacts", "pivot_owners", "pivot_preferences", "account_balance",
           "balance_by_state", "approx_distinct_owners_by_state", "learned_state_from_zip", "party_attributes",
           "established_date", "resolve_links", "jurisdiction", "attach_indicators", "suppress_in_windows"]


def _review_plan(spark, name):
    """The lazy plan of a review table (not its stored copy)."""
    from reclaim.plans import contacts, detail, holdings, owners, summary
    from reclaim.plans.accounts import build_account_base
    r = jobs.review(spark, data_dir("sf0.001"))
    builders = {"client_contact_event": contacts.build_client_contact_event,
                "account_contact_event": contacts.build_account_contact_event,
                "account_base": build_account_base, "account_owner": owners.account_owner,
                "ta_holding": holdings.ta_holding, "account_contact_summary": summary.build_account_contact_summary,
                "account_detail": detail.account_detail, "account_beneficiary": detail.account_beneficiary,
                "unknown_codes": contacts.unknown_codes}
    return builders[name](r)


@pytest.mark.parametrize("name", ["client_contact_event", "account_contact_event", "account_base", "account_owner",
                                  "ta_holding", "account_contact_summary", "account_detail", "account_beneficiary",
                                  "unknown_codes"])
def test_review_tables_have_no_forbidden_operators(spark, name):
    plan = _plan(_review_plan(spark, name))
    assert not [op for op in FORBIDDEN if op in plan]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_forbidden_operators(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_activity_scan_is_pruned(spark):
    from reclaim.plans import contacts
    plan = _plan(contacts.unknown_codes(jobs.review(spark, data_dir("sf0.001"))))
    scan = [line for line in plan.splitlines() if "account_activity" in line and "ReadSchema" in line]
    assert scan, plan
    assert "event_ts" not in scan[0] and "load_ts" not in scan[0]


def test_latest_per_key_limits_before_shuffle(spark):
    from reclaim.plans import contacts
    r = jobs.review(spark, data_dir("sf0.001"))
    r.cut_lineage = False
    plan = _plan(contacts.build_client_contact_event(r))
    assert plan.count("WindowGroupLimit") >= 2


def test_contact_summary_is_dealt_by_account_once(spark):
    """The latest contacts are chosen where the stored table's parts are written, without another shuffle between."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = _plan(_review_plan(spark, "account_contact_summary").repartition(parts, "acct_id"))
    assert plan.index("Window") < plan.index("Exchange")


@pytest.mark.parametrize(("name", "pushed"), [("account_agreements", "StringStartsWith(edge_src,ACCT)"), ("attribute_transactions", "StringStartsWith(activity_kind,TXN)"),
                                              ("email_bounce_flag", "StringStartsWith(addr_kind,EMAIL)")])
def test_filters_on_padded_text_reach_the_scan(spark, name, pushed):
    assert pushed in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_reviewable_accounts_and_their_links_are_worked_out_once(spark):
    """The account base reads both several times, so they are stored and not planned anew for each reader."""
    from reclaim.plans.accounts import exclude_covered_accounts, link_candidates
    r = jobs.review(spark, data_dir("sf0.001"))
    for stage in (exclude_covered_accounts, link_candidates):
        files = stage(r).inputFiles()
        assert files and all(f"/{stage.__name__}/" in f for f in files)
