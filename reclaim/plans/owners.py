"""Owners of each base account, their attributes, email and e-delivery choices.

Owners are the parties holding a role on the account's alternate agreement at the
account's own agreement end date, so a closed account keeps its owners at closing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclaim.functions.codes import electronic_delivery, email_bounce, strip
from reclaim.functions.time import OPEN_END, covers
from reclaim.operators.ranking import first_per_key, top_per_key
from reclaim.plans.accounts import DETAIL_TYPES, base_accounts, resolve_links
from reclaim.plans.context import Review

WEB_SERVICE = 2

# E-delivery output flags and the product feature read for fund (TA) and other accounts.
# Negative ids are the features derived from the registration's option row.
EDELIVERY_FEATURES = (
    ("statements", 208, 208),
    ("confirmation", 214, -214),
    ("reports", 205, 248),
    ("proxy_materials", -205, 248),
    ("notices", 239, 239),
    ("tax_form", 237, 237),
)


def owners_as_of(r: Review) -> DataFrame:
    """(acct_id, po_id, po_role_cd) plus the account's end date E and type; every role kept, repeats kept."""
    def build():
        res = resolve_links(r).select("acct_id", "account_type", "altn_sag_id",
                                      F.col("efftv_end_dt").alias("acct_end_dt"))
        roles = r["party_role"].select(F.col("sag_id").alias("role_sag_id"), "po_id",
                                       strip("po_role_cd").alias("po_role_cd"), "efftv_bgn_dt", "efftv_end_dt")
        cond = (res["altn_sag_id"] == roles["role_sag_id"]) & covers(
            roles["efftv_bgn_dt"], roles["efftv_end_dt"], res["acct_end_dt"])
        return res.join(roles, cond).select("acct_id", "po_id", "po_role_cd", "acct_end_dt", "account_type")
    return r.stage("owners_as_of", build)


def _day(ts):
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def next_point_at_or_after(points: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """For each probe row (key, lo, ...) the smallest point t >= lo of the same key, as ``next_point``.

    ``points`` holds (key, t).  Rather than pairing every probe with every point of
    its key, both are cut into (key, day) blocks: a time-ordered suffix minimum inside
    the probe's block, then the smallest point of any later block of the key.  The
    per-key pass runs over one row per block (bounded by the number of distinct
    days), so a key holding a large share of the rows is still spread over many
    tasks.  Probe rows pass through whole; nothing relies on generated row ids.
    """
    pts = points.select(key, F.col("t").alias("__t"), _day(F.col("t")).alias("__day"),
                        F.lit(1).alias("__kind"), F.col("t").alias("__pt"))
    prb = probes.select("*", F.col("lo").alias("__t"), _day(F.col("lo")).alias("__day"), F.lit(0).alias("__kind"),
                        F.lit(None).cast("timestamp").alias("__pt"))
    rows = prb.unionByName(pts, allowMissingColumns=True)
    w = Window.partitionBy(key, "__day").orderBy(F.col("__t").asc(), F.col("__kind").asc()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    in_day = rows.withColumn("__next_in_day", F.min("__pt").over(w)).where(F.col("__kind") == 0)
    blocks = pts.groupBy(key, "__day").agg(F.min("__t").alias("__block_min")).unionByName(
        prb.select(key, "__day", F.lit(None).cast("timestamp").alias("__block_min"))).groupBy(key, "__day").agg(
        F.min("__block_min").alias("__block_min"))
    later = Window.partitionBy(key).orderBy("__day").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.withColumn("__later_min", F.min("__block_min").over(later)).select(
        F.col(key).alias("__k"), F.col("__day").alias("__d"), "__later_min")
    j = in_day.join(blocks, (F.col(key) == F.col("__k")) & (F.col("__day") == F.col("__d")))
    return j.select(*probes.columns, F.coalesce("__next_in_day", "__later_min").alias("next_point"))


def web_registration(r: Review) -> DataFrame:
    """Each owner party's web registration agreement, chosen over all of that party's accounts.

    A web agreement W qualifies for party P when P holds an OW role on W covering
    some account end date E of P, and W ends no earlier than E: the earliest end date
    E >= the role's begin must not pass min(role end, W end).  That earliest E comes
    from ``next_point_at_or_after``, so work stays linear and skew-tolerant.
    """
    def build():
        ends = owners_as_of(r).where(F.col("acct_end_dt").isNotNull()).select(
            "po_id", F.col("acct_end_dt").alias("t")).distinct()
        web = r["agreement"].where(F.col("serv_id") == WEB_SERVICE).select(
            F.col("sag_id").alias("web_sag_id"), F.col("efftv_bgn_dt").alias("web_bgn"),
            F.col("efftv_end_dt").alias("web_end"))
        ow = r["party_role"].where(strip("po_role_cd") == "OW").select(
            "po_id", F.col("sag_id").alias("role_sag_id"), "efftv_bgn_dt", "efftv_end_dt")
        ow = ow.join(web, F.col("role_sag_id") == F.col("web_sag_id")).where(
            F.col("efftv_bgn_dt").isNotNull() & F.col("efftv_end_dt").isNotNull() & F.col("web_end").isNotNull())
        ow = ow.join(ends.select("po_id").distinct(), "po_id", "left_semi")
        probes = ow.select("po_id", F.col("efftv_bgn_dt").alias("lo"),
                           F.least(F.col("efftv_end_dt"), F.col("web_end")).alias("hi"),
                           "web_sag_id", "web_bgn", "web_end")
        found = next_point_at_or_after(ends, probes, "po_id")
        ok = found.where(F.col("next_point") <= F.col("hi"))
        best = first_per_key(ok, ["po_id"], [F.col("web_end").desc(), F.col("web_bgn").asc_nulls_last(),
                                              F.col("web_sag_id").asc()])
        return best.select("po_id", "web_sag_id")
    return r.memo("web_registration", build)


def email_bounce_flag(r: Review) -> DataFrame:
    addr = r.sources.having("address", "addr_kind", "EMAIL")
    return addr.select("addr_id", "sems_status_cd", "invld_email_cnt",
                       email_bounce("sems_status_cd", "invld_email_cnt").alias("email_bounce_indicator"))


def party_email(r: Review) -> DataFrame:
    """Each web-enabled party's current web email: latest unexpired preference, then its unexpired address."""
    def build():
        prefs = r["party"].where(strip("web_fl") == "Y").select("po_id", F.inline("contact_prefs")).where(
            (strip("usage_cd") == "EMAL") & (strip("purp_cd") == "WEBP") & (F.col("efftv_end_ts") > r.as_of))
        pref = first_per_key(prefs, ["po_id"], [F.col("lst_updtd_ts").desc_nulls_last(),
                                                F.col("addr_id").desc_nulls_last()])
        pref = pref.select("po_id", F.col("addr_id").alias("pref_addr_id"))
        addr = r.sources.having("address", "addr_kind", "EMAIL").where(F.col("efftv_end_ts") > r.as_of).select(
            "addr_id", "lst_updtd_ts", strip("frmttd_addr").alias("email_address"),
            strip("sems_status_cd").alias("sems_status_cd"), "invld_email_cnt")
        addr = addr.join(pref.select(F.col("pref_addr_id").alias("addr_id")).distinct(), "addr_id", "left_semi")
        cur = first_per_key(addr, ["addr_id"], [F.col("lst_updtd_ts").desc_nulls_last(),
                                                F.col("email_address").asc_nulls_last(),
                                                F.col("sems_status_cd").asc_nulls_last(),
                                                F.col("invld_email_cnt").asc_nulls_last()])
        j = pref.join(cur, pref["pref_addr_id"] == cur["addr_id"])
        return j.select("po_id", "email_address", "sems_status_cd",
                        email_bounce(F.col("sems_status_cd"), F.col("invld_email_cnt")).alias("email_bounce_indicator"))
    return r.memo("party_email", build)


PARTY_FIELDS = ["frst_nm", "midl_nm", "lst_nm", "org_nm", "tin_id", "tin_typ", "brth_dt", "decsd_fl",
                "decsd_dt", "vndr_vrf_death_dt", "death_cert_file_dt"]


def party_details(r: Review) -> DataFrame:
    """Names, tax id, vital data and email per party."""
    def build():
        p = r["party"].select("po_id", *[strip(c).alias(c) if dict(r["party"].dtypes)[c] == "string" else F.col(c)
                                         for c in PARTY_FIELDS])
        return p.join(party_email(r), "po_id", "left")
    return r.memo("party_details", build)


def party_attributes(r: Review) -> DataFrame:
    """Every owner row with the party's attributes; without an email the three email fields are null."""
    def build():
        own = owners_as_of(r)
        return own.join(party_details(r), "po_id", "left").select(
            "acct_id", "po_id", "po_role_cd", "frst_nm", "midl_nm", "lst_nm", "org_nm", "email_address",
            "sems_status_cd", "email_bounce_indicator", "tin_id", "tin_typ", "brth_dt", "decsd_fl", "decsd_dt",
            "vndr_vrf_death_dt", "death_cert_file_dt")
    return r.memo("party_attributes", build)


# ---------------------------------------------------------------- preferences

def edelivery_mode(r: Review) -> DataFrame:
    """Each web feature history row and whether it chooses electronic delivery."""
    feats = r["agreement"].select("sag_id", F.inline("web_features"))
    return feats.select("sag_id", "prodt_featr_id", "efftv_bgn_ts", "efftv_end_ts", "lst_updtd_ts",
                        "delvry_mode_cd",
                        electronic_delivery("delvry_mode_cd", "prodt_featr_id").alias("electronic"))


def unpivot_options(r: Review) -> DataFrame:
    """Feature rows from each registration's latest option row, for VBO and other accounts."""
    def build():
        opts = r["agreement"].select("sag_id", F.inline("web_options")).where(
            F.col("web_rgstrn_opt_ts").isNotNull())
        latest = first_per_key(opts, ["sag_id"], [
            F.col("web_rgstrn_opt_ts").desc(), F.col("lst_updtd_ts").desc_nulls_last(),
            F.col("proxy_stmt_cd").asc_nulls_first(), F.col("vbo_cnfrm_cd").asc_nulls_first(),
            F.col("brkrage_cnfrm_cd").asc_nulls_first()])

        def item(vbo: bool, feature: int, code: str):
            return F.struct(F.lit(vbo).alias("vbo_account"), F.lit(feature).alias("prodt_featr_id"),
                            strip(F.col(code)).alias("code"))
        items = F.array(item(False, -205, "proxy_stmt_cd"), item(False, -214, "brkrage_cnfrm_cd"),
                        item(True, -205, "proxy_stmt_cd"), item(True, -214, "vbo_cnfrm_cd"))
        rows = latest.select("sag_id", "web_rgstrn_opt_ts", "lst_updtd_ts", F.inline(items)).where(
            F.col("code").isNotNull() & (F.col("code") != ""))
        return rows.select(
            "sag_id", "vbo_account", "prodt_featr_id",
            F.upper(F.col("code")).isin("EMAL", "BOTH").alias("electronic"),
            F.col("web_rgstrn_opt_ts").alias("efftv_bgn_ts"), F.lit(OPEN_END).alias("efftv_end_ts"),
            "lst_updtd_ts")
    return r.memo("unpivot_options", build)


def reconcile_preferences(r: Review) -> DataFrame:
    """One preference per (registration, feature, account class); history rows count for both classes."""
    def build():
        hist = edelivery_mode(r).select("sag_id", "prodt_featr_id", "electronic", "efftv_bgn_ts",
                                        "efftv_end_ts", "lst_updtd_ts")
        hist = hist.withColumn("account_class", F.explode(F.array(F.lit("VBO"), F.lit("OTHER"))))
        opts = unpivot_options(r).select(
            "sag_id", "prodt_featr_id", "electronic", "efftv_bgn_ts", "efftv_end_ts", "lst_updtd_ts",
            F.when(F.col("vbo_account"), "VBO").otherwise("OTHER").alias("account_class"))
        rows = hist.unionByName(opts)
        best = first_per_key(rows, ["sag_id", "prodt_featr_id", "account_class"], [
            F.col("efftv_end_ts").desc_nulls_last(), F.col("lst_updtd_ts").desc_nulls_last(),
            F.col("efftv_bgn_ts").desc_nulls_last(), F.col("electronic").desc_nulls_last()])
        return best.select("sag_id", "prodt_featr_id", "account_class", "electronic", "lst_updtd_ts")
    return r.memo("reconcile_preferences", build)


def _preference_columns() -> list:
    """Per (registration, class): electronic flag and update time of every feature used by the flags."""
    features = sorted({f for _, ta, other in EDELIVERY_FEATURES for f in (ta, other)})
    aggs = []
    for f in features:
        tag = f"m{-f}" if f < 0 else str(f)
        hit = F.col("prodt_featr_id") == f
        aggs.append(F.max(F.when(hit, F.col("electronic").cast("int"))).alias(f"el_{tag}"))
        aggs.append(F.max(F.when(hit, F.col("lst_updtd_ts"))).alias(f"ts_{tag}"))
    return aggs


def party_preferences(r: Review) -> DataFrame:
    """(po_id, el_*, ts_*): the preferences of each party's web registration, one row per party that has one.

    A registration's preferences are those for VBO accounts if its parties own no others.
    """
    def build():
        web = web_registration(r)
        parties = owners_as_of(r).groupBy("po_id").agg(F.max((F.col("account_type") != "VBO").cast("int")).alias("has_other"))
        classes = web.join(parties, "po_id").groupBy("web_sag_id").agg(
            F.when(F.max("has_other") == 0, "VBO").otherwise("OTHER").alias("account_class"))
        prefs = reconcile_preferences(r).groupBy("sag_id", "account_class").agg(*_preference_columns())
        chosen = prefs.withColumnRenamed("sag_id", "web_sag_id").join(classes, ["web_sag_id", "account_class"], "left_semi")
        return web.join(chosen, "web_sag_id", "left").drop("web_sag_id", "account_class")
    return r.memo("party_preferences", build)


def _choice_columns() -> list[Column]:
    """Flags and update times of an owner row with its account's type and its party's preferences."""
    def tag(f):
        return f"m{-f}" if f < 0 else str(f)
    is_ta, cols = F.col("account_type") == "TA", []
    for name, ta, other in EDELIVERY_FEATURES:
        el = F.when(is_ta, F.col(f"el_{tag(ta)}")).otherwise(F.col(f"el_{tag(other)}"))
        ts = F.when(is_ta, F.col(f"ts_{tag(ta)}")).otherwise(F.col(f"ts_{tag(other)}"))
        cols.append(F.when(el == 1, "Y").otherwise("N").alias(f"edelivery_{name}"))
        cols.append(ts.alias(f"last_updated_edelivery_{name}"))
    return cols


def pivot_preferences(r: Review) -> DataFrame:
    """Six Y/N e-delivery flags and update times per owner row whose party has a web registration."""
    return r.memo("pivot_preferences", lambda: owners_as_of(r).join(party_preferences(r), "po_id").select(
        "acct_id", "po_id", *_choice_columns()))


# ---------------------------------------------------------------- account owner table and owner slots

EDELIVERY_FLAGS = [f"edelivery_{name}" for name, _, _ in EDELIVERY_FEATURES]

OWNER_COLUMNS = [
    "acct_id", "po_id", "po_role_cd", "frst_nm", "midl_nm", "lst_nm", "org_nm", "email_address",
    "sems_status_cd", "email_bounce_indicator", "tin_id", "tin_typ", "brth_dt", "decsd_fl", "decsd_dt",
    "vndr_vrf_death_dt", "death_cert_file_dt",
    *[c for name, _, _ in EDELIVERY_FEATURES for c in (f"edelivery_{name}", f"last_updated_edelivery_{name}")],
]


def account_owner(r: Review) -> DataFrame:
    """One row per account, party and role with attributes and e-delivery choices.

    An owner without a web registration has chosen no electronic delivery: the flags are N.
    Attributes and choices are brought together per party, so owner rows, of which repeats are
    dropped while they are narrow, take both from one join.
    """
    def build():
        own = owners_as_of(r).select("acct_id", "po_id", "po_role_cd", "account_type").dropDuplicates(["acct_id", "po_id", "po_role_cd"])
        parties = party_details(r).dropDuplicates(["po_id"]).join(party_preferences(r), "po_id", "full")
        return own.join(parties, "po_id", "left").select("*", *_choice_columns()).select(*OWNER_COLUMNS)
    return r.memo("account_owner", build)


def top_owners(r: Review) -> DataFrame:
    """Up to five owner parties per detail account: primary owner first, then co-owners by role and id."""
    def build():
        own = owners_as_of(r).where(F.col("account_type").isin(*DETAIL_TYPES)).select("acct_id", "po_id", "po_role_cd")
        pri = r.rules.owner_roles()
        ranked = own.join(pri, own["po_role_cd"] == pri["role"]).select("acct_id", "po_id", "po_role_cd", "priority")
        best = first_per_key(ranked, ["acct_id", "po_id"], [F.col("priority").asc(), F.col("po_role_cd").asc()])
        top = top_per_key(best, ["acct_id"], [F.col("priority").asc(), F.col("po_role_cd").asc(),
                                              F.col("po_id").asc()], 5, "owner_rank")
        return top.select("acct_id", F.col("owner_rank").cast("int").alias("owner_rank"), "po_id", "po_role_cd",
                          F.col("priority").cast("int").alias("priority"))
    return r.memo("top_owners", build)


SLOT_FIELDS = ["po_id", "po_role_cd", "frst_nm", "midl_nm", "lst_nm", "org_nm", "email_address",
               "sems_status_cd", "email_bounce_indicator", "tin_id", "tin_typ", "brth_dt", "decsd_fl",
               "decsd_dt", "vndr_vrf_death_dt", "death_cert_file_dt"]


CHOICES = [c for name, _, _ in EDELIVERY_FEATURES for c in (f"edelivery_{name}", f"last_updated_edelivery_{name}")]


def slot_columns() -> list[Column]:
    """The owner slots as columns (16 each, suffixed _1.._5) and the primary owner's e-delivery."""
    return [F.col(f"slot_{k}.{f}").alias(f"{f}_{k}") for k in range(1, 6) for f in SLOT_FIELDS] + [F.col(f"choices.{c}").alias(c) for c in CHOICES]


def owner_slots(r: Review) -> DataFrame:
    """Per account with ranked owners: five owner slots and the primary owner's e-delivery, each as one struct.

    Ranked as in ``top_owners``, but over the rows of the account owner table, which have all
    attributes and choices already.  Dealing them out by account once serves both rankings and
    the aggregation.  Joins that follow move a slot as one value instead of column by column;
    ``slot_columns`` spreads them in the end.
    """
    def build():
        pri = r.rules.owner_roles()
        own = account_owner(r)
        ranked = own.join(pri, own["po_role_cd"] == pri["role"]).drop("role").repartition("acct_id")
        order = [F.col("priority").asc(), F.col("po_role_cd").asc()]
        top = top_per_key(first_per_key(ranked, ["acct_id", "po_id"], order), ["acct_id"], [*order, F.col("po_id").asc()], 5, "owner_rank")
        primary = (F.col("owner_rank") == 1) & (F.col("po_role_cd") == "PRRT")
        return top.groupBy("acct_id").agg(
            *[F.max(F.when(F.col("owner_rank") == k, F.struct(*SLOT_FIELDS))).alias(f"slot_{k}") for k in range(1, 6)],
            F.max(F.when(primary, F.struct(*CHOICES))).alias("choices"))
    return r.memo("owner_slots", build)


def pivot_owners(r: Review) -> DataFrame:
    """The owner slots of every detail account.

    Accounts without a ranked owner have empty slots; the e-delivery flags are null where slot 1
    is not a primary owner, and N where that owner has no web registration.
    """
    every = base_accounts(r).where(F.col("account_type").isin(*DETAIL_TYPES)).select("acct_id")
    return every.join(owner_slots(r), "acct_id", "left").select("acct_id", *slot_columns())
