"""Expected rows of the owner tables, written by hand for a few made-up accounts."""

import datetime as dt

from pyspark.sql import functions as F

from reclaim import jobs
from reclaim.plans.detail import account_detail
from reclaim.plans.context import Review
from reclaim.plans.owners import EDELIVERY_FLAGS, account_owner, party_preferences, pivot_owners, web_registration
from reclaim.sources.tables import Sources
from tests.conftest import data_dir

BEGIN, END = dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31)


def review(spark):
    """Three fund accounts: a primary owner listed twice, a co-owner alone, and no owner at all."""
    static = Sources(spark, data_dir("odd"), trimmed=True)

    def rows(name, values):
        schema = static[name].schema
        return spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values], schema)

    accounts = rows("account", [{"acct_id": a} for a in (1, 2, 3)])
    agreements = rows("agreement", [{"sag_id": 10 * a, "serv_id": 8, "efftv_bgn_dt": BEGIN, "efftv_end_dt": END} for a in (1, 2, 3)])
    edges = rows("agreement_edge", [{"from_sag_id": 10 * a, "to_id": a, "edge_src": "ACCT", "rlshp_typ_cd": "ACCT"} for a in (1, 2, 3)])
    held = {"efftv_bgn_dt": BEGIN, "efftv_end_dt": END}
    co_owner = static["code_rule"].where("rule_set = 'OWNER_ROLE' and trim(label) = '2'").selectExpr("trim(code) c").orderBy("c").first()["c"]
    roles = rows("party_role", [{"sag_id": 10, "po_id": 100, "po_role_cd": "PRRT"} | held] * 2 + [{"sag_id": 20, "po_id": 200, "po_role_cd": co_owner} | held])
    parties = rows("party", [{"po_id": 100, "lst_nm": "Quill"}, {"po_id": 200, "lst_nm": "Arlow"}])
    for name, table in (("account", accounts), ("agreement", agreements), ("agreement_edge", edges), ("party_role", roles), ("party", parties)):
        static = static.with_table(name, table)
    return Review(static)


def test_owner_tables(spark):
    r = review(spark)
    owners = account_owner(r).collect()
    assert sorted((o["acct_id"], o["po_id"], o["lst_nm"]) for o in owners) == [(1, 100, "Quill"), (2, 200, "Arlow")]
    assert {o[flag] for o in owners for flag in EDELIVERY_FLAGS} == {"N"}
    slots = {s["acct_id"]: s for s in pivot_owners(r).collect()}
    assert {a: s["po_id_1"] for a, s in slots.items()} == {1: 100, 2: 200, 3: None}
    assert [{slots[a][flag] for flag in EDELIVERY_FLAGS} for a in (1, 2, 3)] == [{"N"}, {None}, {None}]
    detail = account_detail(r)
    assert {d["acct_id"]: (d["serv_id"], d["po_id_1"], d["account_type"]) for d in detail.select("acct_id", "serv_id", "po_id_1", "account_type").collect()} == {
        1: (8, 100, "TA"), 2: (8, 200, "TA"), 3: (8, None, "TA")}


def test_owner_slots_come_from_the_owner_table(spark):
    r = jobs.review(spark, data_dir("sf0.001"))
    r.provide("account_owner", account_owner(r).withColumn("frst_nm", F.lit("Ann")))
    slots = pivot_owners(r).where("po_id_1 IS NOT NULL").select("frst_nm_1").distinct().collect()
    assert [s["frst_nm_1"] for s in slots] == ["Ann"]


def test_preferences_are_worked_out_once_per_party(spark):
    r = jobs.review(spark, data_dir("sf0.001"))
    parties = [p["po_id"] for p in party_preferences(r).select("po_id").collect()]
    assert parties and sorted(parties) == sorted(w["po_id"] for w in web_registration(r).select("po_id").collect())
