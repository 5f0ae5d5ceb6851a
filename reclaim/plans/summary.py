"""Contact summary per account: owners' own contacts, account contacts and related-account contacts.

Related contacts credit an account's contacts to the other accounts of its primary
owner.  Pairing every account of a party with every other would grow with the
square of the party's accounts; instead each (party, type) keeps only its two best
accounts, and every account of the party takes the best one that is not itself.
Under "latest, then smallest description" that gives the same winner, with work
linear in the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.operators.ranking import top_per_key
from reclaim.plans.contacts import EVENT_COLUMNS, account_contact_event, client_contact_event, latest_contact
from reclaim.plans.context import Review
from reclaim.plans.owners import owners_as_of

SUMMARY_LABELS = {"PHONE": "BASIC", "CLAM": "BASIC", "IN_PERSON": "BASIC",
                  "TAX_FORM_1099": "TAX_FORM", "TAX_FORM_1042S": "TAX_FORM"}

def _latest():
    return [F.col("last_contact_ts").desc_nulls_last(), F.col("contact_desc").asc_nulls_last()]


def summary_type(c):
    """Relabel contact types: personal contacts to BASIC, both tax forms to TAX_FORM, others unchanged."""
    expr = None
    for src, dst in SUMMARY_LABELS.items():
        expr = (F.when(c == src, dst) if expr is None else expr.when(c == src, dst))
    return expr.otherwise(c)


def collapse_contact_types(r: Review) -> DataFrame:
    """Account contact events relabelled to summary types, latest per account and type."""
    def build():
        ev = account_contact_event(r).withColumn("contact_type", summary_type(F.col("contact_type")))
        return latest_contact(ev, "acct_id")
    return r.memo("collapse_contact_types", build)


def _owner_pairs(r: Review) -> DataFrame:
    return owners_as_of(r).select("acct_id", "po_id", "po_role_cd")


def party_contacts_to_accounts(r: Review) -> DataFrame:
    """Each client's latest contacts credited to every account where the client holds a contact role."""
    def build():
        roles = r.rules.contact_roles()
        own = _owner_pairs(r)
        own = own.join(roles, own["po_role_cd"] == roles["role"], "left_semi").select("acct_id", "po_id").distinct()
        ev = client_contact_event(r).withColumnRenamed("clnt_po_id", "po_id")
        return own.join(ev, "po_id").select("acct_id", "po_id", *EVENT_COLUMNS)
    return r.memo("party_contacts_to_accounts", build)


def _primary_owners(r: Review) -> DataFrame:
    return _owner_pairs(r).where(F.col("po_role_cd") == "PRRT").select("acct_id", "po_id").distinct()


def related_candidates(r: Review, contacts: DataFrame) -> DataFrame:
    """Per account b and type: the best contact of another account sharing a primary owner, typed ``_RELATED``.

    ``contacts`` holds at most one row per (acct_id, contact_type).
    """
    prim = _primary_owners(r)
    per_party = prim.join(contacts, "acct_id")
    # best two accounts per (party, type); an account appears once per (party, type)
    top2 = top_per_key(per_party, ["po_id", "contact_type"], _latest(), 2, "slot")
    best = top2.groupBy("po_id", "contact_type").agg(
        *[F.max(F.when(F.col("slot") == k, F.col(c))).alias(f"{c}_{k}")
          for k in (1, 2) for c in ("acct_id", *EVENT_COLUMNS) if c != "contact_type"])
    j = prim.withColumnRenamed("acct_id", "to_acct_id").join(best, "po_id")
    first_is_self = F.col("acct_id_1") == F.col("to_acct_id")
    pick = {c: F.when(first_is_self, F.col(f"{c}_2")).otherwise(F.col(f"{c}_1"))
            for c in ("acct_id", "last_contact_ts", "contact_desc")}
    cand = j.select(F.col("to_acct_id").alias("acct_id"), pick["acct_id"].alias("from_acct_id"),
                    pick["last_contact_ts"].alias("last_contact_ts"),
                    F.concat(F.col("contact_type"), F.lit("_RELATED")).alias("contact_type"),
                    pick["contact_desc"].alias("contact_desc"))
    return cand.where(F.col("from_acct_id").isNotNull()).drop("from_acct_id")


def related_contacts(r: Review) -> DataFrame:
    """Contacts credited from the other accounts of each account's primary owners, latest per type."""
    def build():
        return latest_contact(related_candidates(r, collapse_contact_types(r)), "acct_id")
    return r.memo("related_contacts", build)


def build_account_contact_summary(r: Review) -> DataFrame:
    """The summary's rows, dealt by account once for both the choice of the latest and the stored table.

    All three inputs are reduced already, to a few rows per account and type, so none are cut before that.
    """
    party = party_contacts_to_accounts(r).select("acct_id", *EVENT_COLUMNS).withColumn(
        "contact_type", summary_type(F.col("contact_type")))
    own = collapse_contact_types(r)
    related = related_candidates(r, own)
    return latest_contact(party.unionByName(own).unionByName(related).repartition("acct_id"), "acct_id")


def account_contact_summary(r: Review) -> DataFrame:
    """Latest contact per account and summary type over own, account and related contacts (staged)."""
    return r.stage("account_contact_summary", lambda: build_account_contact_summary(r))
