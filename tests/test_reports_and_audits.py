"""Sketched reports, the ZIP-prefix model, graph jobs and audits against brute-force versions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reclaim import jobs
from reclaim.plans import detail, holdings, owners
from tests.conftest import data_dir
from tests.reference import duckdb_over


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approx_distinct_owners(spark, sf):
    root = data_dir(sf)
    r = jobs.review(spark, root)
    own = owners.owners_as_of(r).where(F.col("account_type").isin("TA", "VBA", "VBS"))
    exact = {row[0]: row[1] for row in own.join(detail.jurisdiction(r), "acct_id").groupBy("derived_ste_cd")
             .agg(F.countDistinct("po_id")).collect()}
    got = {row[0]: row[1] for row in jobs.approx_distinct_owners_by_state(spark, root).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n <= 100:
            assert got[state] == n, state
        else:
            assert abs(got[state] - n) <= 0.05 * n, state


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_approx_quantiles_by_rank(spark, sf):
    root = data_dir(sf)
    r = jobs.review(spark, root)
    rows = detail.jurisdiction(r).join(holdings.account_balance(r), "acct_id").collect()
    by_state = defaultdict(list)
    for row in rows:
        by_state[row.derived_ste_cd].append(row.total_acct_balance)
    for row in jobs.approx_balance_quantiles_by_state(spark, root).collect():
        values = sorted(by_state[row.derived_ste_cd])
        n = len(values)
        assert row.accounts == n
        tol = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(k - target) <= tol for k in ranks), (row.derived_ste_cd, q)


def test_learned_state_from_zip_brute_force(spark):
    root = data_dir("sf0.01")
    r = jobs.review(spark, root)
    rows = detail.jurisdiction_with_rule(r).collect()
    counts = defaultdict(Counter)
    for row in rows:
        if row.state_rule == 1:
            counts[row.zip_cd[:3]][row.ste_cd] += 1
    model = {}
    for prefix, c in counts.items():
        best = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        model[prefix] = (best[0], best[1] / sum(c.values()))
    expect = {}
    for row in rows:
        z = (row.zip_cd or "").strip(" ")[:3]
        if row.derived_ste_cd == "UNKNOWN" and len(z) == 3 and z.isascii() and z.isdigit():
            s, share = model.get(z, (None, 0.0))
            expect[row.acct_id] = (z, s, round(share, 9))
    got = {row.acct_id: (row.zip_prefix, row.suggested_ste_cd, round(row.share, 9))
           for row in jobs.learned_state_from_zip(spark, root).collect()}
    assert got == expect


def test_shared_owner_groups_with_a_hot_party(spark):
    # made-up owner rows: party 1 owns many accounts, party 2 bridges two groups
    edges = [(a, 1) for a in range(10, 60)] + [(59, 2), (70, 2), (70, 3), (71, 3), (80, 4)]
    df = spark.createDataFrame(edges, "acct_id bigint, po_id bigint")
    from reclaim.plans import graphs
    labels = graphs.label_components(df)
    got = {r.acct_id: (r.group_id, r.group_size) for r in labels.collect()}
    assert got[10] == (10, 52) and got[71] == (10, 52) and got[80] == (80, 1)


def test_stage_counts_match_stages(spark):
    root = data_dir("odd")
    got = {r.stage: r.row_count for r in jobs.stage_counts(spark, root).collect()}
    assert got["exclude_linked_accounts"] == jobs.exclude_linked_accounts(spark, root).count()
    assert got["account_agreements"] == jobs.account_agreements(spark, root).count()
    assert got["attach_indicators"] == jobs.attach_indicators(spark, root).count()
    assert len(got) == 12


def test_source_quality_audit_counts(spark, scratch):
    root = data_dir("odd")
    con = duckdb_over(root)
    got = {(r.table_name, r.check_name): (r.total_rows, r.violations)
           for r in jobs.source_quality_audit(spark, root, scratch).collect()}
    n = con.execute("SELECT count(*) FROM party_role").fetchone()[0]
    orphans = con.execute("SELECT count(*) FROM party_role WHERE po_id NOT IN (SELECT po_id FROM party)").fetchone()[0]
    assert got[("party_role", "orphan_party")] == (n, orphans)
    bad = con.execute("SELECT count(*) FROM fund_position WHERE efftv_bgn_dt IS NULL OR efftv_end_dt IS NULL").fetchone()[0]
    assert got[("fund_position", "null_bound")][1] == bad
    rep = con.execute("SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contact_log)) "
                      "FROM contact_log").fetchone()[0]
    assert got[("contact_log", "repeated_rows")][1] == rep
    assert len(got) == 24
