"""Graph jobs over accounts: households through shared primary owners and multi-hop
predecessor chains.

Both need a number of rounds that grows with the logarithm of the longest path.  Every
round's rows are written to the shared folder, so lineage stays short and a lost
executor recomputes nothing from earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.operators.components import connected_components
from reclaim.plans.accounts import base_accounts, predecessor_pairs
from reclaim.plans.context import Review
from reclaim.plans.owners import owners_as_of
from reclaim.sources.stages import Stages


def label_components(edges: DataFrame) -> DataFrame:
    """Connected components of accounts joined through shared parties.

    ``edges`` holds (acct_id, po_id) pairs.  Each account is linked to the smallest
    account of its party, which joins all of them with one link per account, however
    many a party has.  Returns (acct_id, group_id, group_size), group_id being the
    smallest account id.
    """
    stages = Stages(edges.sparkSession, "households")
    held = stages.keep(edges.select("acct_id", "po_id").distinct(), "held")
    first = stages.keep(held.groupBy("po_id").agg(F.min("acct_id").alias("first_acct_id")), "first")
    groups = connected_components(held.join(first, "po_id").select("acct_id", "first_acct_id"), stages)
    labels = held.select("acct_id").distinct().join(groups, F.col("acct_id") == F.col("node"), "left").select(
        "acct_id", F.coalesce("component", "acct_id").alias("group_id"))
    labels = stages.keep(labels, "labels")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return labels.join(stages.keep(sizes, "sizes"), "group_id").select("acct_id", "group_id", "group_size")


def ancestors(steps: DataFrame) -> DataFrame:
    """(acct_id, pred_acct_id, hops): every account reachable backwards, without the account itself.

    ``steps`` holds (acct_id, pred_acct_id) pairs.  When all ancestors up to some number
    of hops are known, those exactly that far away, joined with all known ones, give the
    ancestors up to twice as far; ``hops`` is the shortest way, so cycles end.
    """
    stages = Stages(steps.sparkSession, "ancestors")
    known = steps.where("acct_id != pred_acct_id").distinct().withColumn("hops", F.lit(1))
    known, reach = stages.keep(known, "known"), 1
    while True:
        far = known.where(F.col("hops") == reach).withColumnRenamed("pred_acct_id", "via").withColumnRenamed("hops", "first_hops")
        onward = known.withColumnRenamed("acct_id", "via")
        found = far.join(onward, "via").where("acct_id != pred_acct_id").groupBy("acct_id", "pred_acct_id").agg(
            F.min(F.col("first_hops") + F.col("hops")).alias("hops"))
        found = stages.keep(found.join(known, ["acct_id", "pred_acct_id"], "left_anti"), "found")
        if found.isEmpty():
            return known
        known, reach = stages.keep(known.unionByName(found), "known"), 2 * reach


def shared_owner_groups(r: Review) -> DataFrame:
    """Households: base accounts connected through shared primary owners, transitively."""
    edges = owners_as_of(r).where(F.col("po_role_cd") == "PRRT").select("acct_id", "po_id")
    edges = edges.join(base_accounts(r).select("acct_id"), "acct_id", "left_semi")
    return label_components(edges)


def predecessor_chain_established_date(r: Review) -> DataFrame:
    """Established date over the whole predecessor chain of each base account.

    The chain is every account reachable backwards over the one-hop predecessor pairs;
    its size is reported, so the pairs of account and ancestor are worked out.
    """
    reach = ancestors(predecessor_pairs(r).select("acct_id", "pred_acct_id"))
    fund = r["fund_position"].where(F.col("efftv_bgn_dt").isNotNull()).groupBy("acct_id").agg(
        F.min("efftv_bgn_dt").alias("d"))
    brk = r["brokerage_position"].where(F.col("efftv_bgn_dt").isNotNull()).groupBy("acct_id").agg(
        F.min("efftv_bgn_dt").alias("d"))
    own = fund.unionByName(brk)
    chain = reach.join(fund.withColumnRenamed("acct_id", "pred_acct_id"), "pred_acct_id").select("acct_id", "d")
    dates = own.unionByName(chain).groupBy("acct_id").agg(F.min("d").alias("chain_estab_dt"))
    counts = reach.groupBy("acct_id").agg(F.count(F.lit(1)).cast("bigint").alias("predecessor_count"))
    base = base_accounts(r).select("acct_id")
    j = base.join(dates, "acct_id", "left").join(counts, "acct_id", "left")
    return j.select("acct_id", "chain_estab_dt",
                    F.coalesce("predecessor_count", F.lit(0)).cast("bigint").alias("predecessor_count"))
