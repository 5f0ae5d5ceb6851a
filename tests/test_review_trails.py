"""Line-by-line holdings, stage traces and other addresses, against the tables they explain."""

from collections import Counter, defaultdict

import pytest

from reclaim import jobs
from reclaim.plans.accounts import account_base, stage_counts, stage_trace
from reclaim.plans.holdings import account_balance, brokerage_holding
from reclaim.plans.owners import owners_as_of
from reclaim.plans.reports import returned_mail_other_addresses
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def r(spark):
    return jobs.review(spark, data_dir("sf0.001"))


def test_brokerage_lines_add_up_to_the_balances(r):
    totals = Counter()
    for line in brokerage_holding(r).collect():
        totals[line["acct_id"]] += line["market_value"] or 0
    kinds = {a["acct_id"]: a["account_type"] for a in account_base(r).select("acct_id", "account_type").collect()}
    balances = {b["acct_id"]: b["total_acct_balance"] for b in account_balance(r).collect() if kinds[b["acct_id"]] in ("VBA", "VBS")}
    assert totals and set(totals) <= set(balances)
    assert all(totals[a] == total for a, total in balances.items())


def test_trace_adds_up_to_the_stage_counts(r):
    trace = stage_trace(r).collect()
    rows, last = Counter(), {}
    for t in trace:
        rows[t["stage"]] += t["row_count"]
        assert len(t["stage_rows"]) == t["row_count"]
        last[t["acct_id"]] = max(last.get(t["acct_id"], (0, "")), (t["stage_no"], t["stage"]))
    assert rows.pop("account") == r["account"].count()
    assert rows == {c["stage"]: c["row_count"] for c in stage_counts(r).collect()}
    assert all(t["last_stage"] == last[t["acct_id"]][1] for t in trace)
    one = trace[0]["acct_id"]
    assert {t["acct_id"] for t in stage_trace(r, [one]).collect()} == {one}


def test_other_addresses_equal_a_direct_search(r):
    fields = ("st_addr_1_tx", "st_addr_2_tx", "st_addr_3_tx", "st_addr_4_tx", "city_nm", "ste_cd", "zip_cd")
    accounts = {a["acct_id"]: a for a in account_base(r).collect()}
    held = defaultdict(set)
    for o in owners_as_of(r).where("po_role_cd = 'PRRT'").collect():
        held[o["po_id"]].add(o["acct_id"])

    def address(a):
        return ", ".join(x for x in (" ".join((a[f] or "").upper().split()) for f in fields) if x)

    expected = set()
    for party, ids in held.items():
        returned = [accounts[i] for i in ids if accounts[i]["rpo_indicator"] == "Y"]
        good = Counter(address(accounts[i]) for i in ids if accounts[i]["open_clsd_cd"] == "OPEN"
                       and accounts[i]["rpo_indicator"] == accounts[i]["escheated_indicator"] == "N")
        if returned:
            expected |= {(party, a, len(returned), n) for a, n in good.items() if a and a not in map(address, returned)}
    assert {tuple(x) for x in returned_mail_other_addresses(r).collect()} == expected
