import random

from reclaim.operators.components import connected_components
from reclaim.plans.graphs import ancestors, label_components
from reclaim.sources.stages import Stages


def test_long_chain_and_cycle_are_one_component_each(spark):
    names = list(range(1500))
    random.Random(1).shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(1499)] + [(2000 + i, 2000 + (i + 1) % 30) for i in range(30)] + [(5000, 5000), (7000, None)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), Stages(spark, "test"))
    assert {r["node"]: r["component"] for r in found.collect()} == {i: 0 for i in range(1500)} | {i: 2000 for i in range(2000, 2030)}


def test_households_reach_over_any_number_of_parties(spark):
    rows = [(i, i) for i in range(1200)] + [(i, i + 1) for i in range(1200)] + [(9000, 9000)]
    found = label_components(spark.createDataFrame(rows, "acct_id bigint, po_id bigint")).collect()
    assert {(r["group_id"], r["group_size"]) for r in found} == {(0, 1200), (9000, 1)}


def test_ancestors_over_a_long_chain_a_fork_and_a_cycle(spark):
    steps = [(i + 1, i) for i in range(1100)] + [(2000, 2001), (2000, 2002), (2001, 2003), (2002, 2003), (3000, 3001), (3001, 3002), (3002, 3000), (3000, 3000)]
    found = ancestors(spark.createDataFrame(steps, "acct_id bigint, pred_acct_id bigint"))
    rows = {(r["acct_id"], r["pred_acct_id"]): r["hops"] for r in found.where("acct_id >= 2000").collect()}
    assert rows == {(2000, 2001): 1, (2000, 2002): 1, (2000, 2003): 2, (2001, 2003): 1, (2002, 2003): 1,
                    (3000, 3001): 1, (3000, 3002): 2, (3001, 3002): 1, (3001, 3000): 2, (3002, 3000): 1, (3002, 3001): 2}
    assert found.where("acct_id < 2000").count() == 1100 * 1101 // 2
