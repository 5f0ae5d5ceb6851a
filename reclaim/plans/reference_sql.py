"""Reference SQL for the review jobs, written independently of the DataFrame code.

Each constant states one job's result in plain SQL (DuckDB dialect) over the raw
sources registered as views under their table names.  The tests run both and
compare the results as multisets.  The SQL reads whole tables and favours
directness over speed (some checks are deliberate brute force), which is what
makes it a useful second opinion on the Spark plans.
"""

AS_OF = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"

# Shared building blocks (common table expressions), in dependency order.
_AE = """ae AS (
  SELECT DISTINCT from_sag_id AS sag_id, to_id AS acct_id FROM agreement_edge
  WHERE trim(edge_src) = 'ACCT' AND trim(rlshp_typ_cd) = 'ACCT')"""

_AA = """aa AS (
  SELECT ae.acct_id, ae.sag_id, g.serv_id, g.efftv_bgn_dt, g.efftv_end_dt, trim(a.rtrmt_pln_typ_cd) AS rtrmt_pln_typ_cd
  FROM ae JOIN account a ON a.acct_id = ae.acct_id JOIN agreement g ON g.sag_id = ae.sag_id
  WHERE g.serv_id IN (8, 38, 9, 90))"""

_CUR = """cur AS (
  SELECT acct_id, sag_id, serv_id, efftv_bgn_dt, efftv_end_dt, rtrmt_pln_typ_cd FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id
      ORDER BY efftv_end_dt DESC NULLS LAST, efftv_bgn_dt DESC NULLS LAST, sag_id DESC) AS rn FROM aa) WHERE rn = 1)"""

_TYPED = """typed AS (
  SELECT * FROM (
    SELECT cur.*, CASE WHEN serv_id = 90 THEN 'VBA' WHEN serv_id IN (8, 38) THEN 'TA'
      WHEN serv_id = 9 AND EXISTS (SELECT 1 FROM agreement_edge d WHERE trim(d.edge_src) = 'DIS'
        AND trim(d.rlshp_typ_cd) = '10' AND d.from_sag_id = cur.sag_id) THEN 'VBO'
      WHEN serv_id = 9 THEN 'VBS' END AS account_type FROM cur) WHERE account_type IS NOT NULL)"""

_EX65 = """ex65 AS (
  SELECT ae.acct_id, g.efftv_bgn_dt AS b, g.efftv_end_dt AS e FROM ae JOIN agreement g ON g.sag_id = ae.sag_id
  WHERE g.serv_id = 65)"""

_COVERED = """covered AS (
  SELECT * FROM typed t WHERE NOT EXISTS (
    SELECT 1 FROM ex65 x WHERE x.acct_id = t.acct_id AND x.b <= t.efftv_end_dt AND t.efftv_end_dt <= x.e))"""

_TACUR = """tacur AS (
  SELECT acct_id, sag_id, efftv_bgn_dt, efftv_end_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id
      ORDER BY efftv_end_dt DESC NULLS LAST, efftv_bgn_dt DESC NULLS LAST, sag_id DESC) AS rn
    FROM aa WHERE serv_id IN (8, 38)) WHERE rn = 1)"""

_CAND = """cand AS (
  SELECT c.acct_id, t.acct_id AS ta_acct_id, t.sag_id AS ta_sag_id, t.efftv_bgn_dt AS ta_sag_bgn,
         t.efftv_end_dt AS ta_sag_end
  FROM covered c
  JOIN agreement_edge e ON trim(e.edge_src) = 'SAG' AND trim(e.rlshp_typ_cd) = '9' AND e.from_sag_id = c.sag_id
  JOIN tacur t ON t.sag_id = e.to_id
  WHERE c.account_type = 'VBS')"""

_BASE = """base AS (
  SELECT * FROM covered c WHERE NOT EXISTS (
    SELECT 1 FROM cand k JOIN ex65 x ON x.acct_id = k.ta_acct_id AND x.b <= k.ta_sag_end AND k.ta_sag_end <= x.e
    WHERE k.acct_id = c.acct_id))"""

_RES = """nlinks AS (SELECT acct_id, count(*) AS n FROM cand GROUP BY acct_id),
pick AS (
  SELECT k.acct_id, k.ta_acct_id, k.ta_sag_id FROM cand k JOIN nlinks n ON n.acct_id = k.acct_id WHERE n.n = 1
  UNION ALL
  SELECT acct_id, ta_acct_id, ta_sag_id FROM (
    SELECT k.acct_id, k.ta_acct_id, k.ta_sag_id, row_number() OVER (PARTITION BY k.acct_id
      ORDER BY (trim(p.po_role_cd) = 'PRRT') DESC, k.ta_sag_id DESC, k.ta_acct_id ASC) AS rn
    FROM cand k JOIN nlinks n ON n.acct_id = k.acct_id
    JOIN party_role p ON p.sag_id = k.ta_sag_id AND p.efftv_bgn_dt <= k.ta_sag_end AND k.ta_sag_end <= p.efftv_end_dt
    WHERE n.n >= 2) WHERE rn = 1),
res AS (
  SELECT b.acct_id, b.sag_id, b.account_type, coalesce(p.ta_sag_id, b.sag_id) AS altn_sag_id, p.ta_acct_id,
         b.serv_id, b.efftv_bgn_dt, b.efftv_end_dt
  FROM base b LEFT JOIN pick p ON p.acct_id = b.acct_id)"""

_OWN = """own AS (
  SELECT r.acct_id, p.po_id, trim(p.po_role_cd) AS po_role_cd, r.efftv_end_dt AS e, r.account_type
  FROM res r JOIN party_role p ON p.sag_id = r.altn_sag_id AND p.efftv_bgn_dt <= r.efftv_end_dt
   AND r.efftv_end_dt <= p.efftv_end_dt)"""

_ACCOUNT_CTES = ",\n".join([_AE, _AA, _CUR, _TYPED, _EX65, _COVERED, _TACUR, _CAND, _BASE, _RES])

_CONTACT_EVENTS = """crules AS (
  SELECT DISTINCT trim(code) AS code, trim(sub_code) AS sub_code, trim(label) AS label FROM code_rule
  WHERE trim(rule_set) = 'CONTACT' AND trim(channel) = 'PH'),
cev AS (
  SELECT l.clnt_po_id, l.init_ts AS last_contact_ts, r.label AS contact_type,
    'communication_channel=' || trim(l.commnctn_chnl_cd) || ', contact_type=' || trim(l.cntct_cd)
      || ', contact_sub_type=' || trim(l.cntct_typ_cd) AS contact_desc
  FROM contact_log l JOIN crules r ON trim(l.cntct_cd) = r.code AND trim(l.cntct_typ_cd) = r.sub_code
  WHERE trim(l.commnctn_chnl_cd) = 'PH'
  UNION ALL
  SELECT po_id, c.lst_lgn_ts, 'WEB_LOGON', 'WEB_LOGON' FROM (SELECT po_id, unnest(credentials) AS c FROM party)
  WHERE c.secty_domn_id = 2 AND c.lst_lgn_ts IS NOT NULL),
cce AS (
  SELECT clnt_po_id, last_contact_ts, contact_type, contact_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY clnt_po_id, contact_type
      ORDER BY last_contact_ts DESC NULLS LAST, contact_desc ASC) AS rn FROM cev) WHERE rn = 1)"""

_WINDOWS = """win AS (
  SELECT acct_id, 'FUND' AS window_source,
    (CAST(status_chg_dt AT TIME ZONE 'UTC' AS DATE) - 30)::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
    efftv_end_dt AS window_end
  FROM fund_position WHERE regexp_full_match(trim(status_cd), '[0-9]{1,9}') AND CAST(trim(status_cd) AS INTEGER) = 4
  UNION ALL
  SELECT acct_id, 'RESTRICTION',
    (CAST(r.efftv_bgn_ts AT TIME ZONE 'UTC' AS DATE) - 30)::TIMESTAMP AT TIME ZONE 'UTC', r.efftv_end_ts
  FROM (SELECT acct_id, unnest(restrictions) AS r FROM account) WHERE trim(r.rstrn_typ_cd) = 'RPO')"""

_ACCOUNT_EVENTS = _WINDOWS + """,
tf AS (
  SELECT a.acct_id, a.event_ts AS last_contact_ts, r.label AS contact_type,
    'communication_channel=MAIL, tax_form=' || CASE WHEN r.label = 'TAX_FORM_1042S' THEN '1042s' ELSE '1099' END
      || ', type_code=' || trim(a.code) AS contact_desc
  FROM account_activity a
  JOIN (SELECT DISTINCT trim(src_sys) AS src_sys, trim(code) AS code, trim(label) AS label FROM code_rule
        WHERE trim(rule_set) = 'TAX_FORM') r ON r.src_sys = trim(a.src_sys) AND r.code = trim(a.code)
  WHERE trim(a.activity_kind) = 'TAX_FORM' AND a.acct_id IN (SELECT acct_id FROM account)),
tfk AS (
  SELECT * FROM tf WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.acct_id = tf.acct_id
    AND w.window_start <= tf.last_contact_ts AND tf.last_contact_ts <= w.window_end)),
tx AS (
  SELECT trim(a.src_sys) AS src_sys, a.acct_id, a.acct_no, a.port_id, a.event_ts, r.label AS contact_type,
         'transaction_code=' || trim(a.code) AS contact_desc
  FROM account_activity a
  JOIN (SELECT DISTINCT trim(src_sys) AS src_sys, trim(code) AS code, trim(label) AS label FROM code_rule
        WHERE trim(rule_set) = 'TXN' AND trim(label) IN ('RECURRING_TRANS', 'NON_RECURRING_TRANS')) r
    ON r.src_sys = trim(a.src_sys) AND r.code = trim(a.code)
  WHERE trim(a.activity_kind) = 'TXN'),
aev AS (
  SELECT * FROM tfk
  UNION ALL
  SELECT acct_id, event_ts, contact_type, contact_desc FROM tx WHERE src_sys = 'BRK' AND acct_id IS NOT NULL
  UNION ALL
  SELECT f.acct_id, tx.event_ts, tx.contact_type, tx.contact_desc FROM tx JOIN fund_position f
    ON f.vast_acct_no = tx.acct_no AND trim(f.port_id) = trim(tx.port_id)
   AND f.efftv_bgn_dt <= tx.event_ts AND tx.event_ts <= f.efftv_end_dt
  WHERE tx.src_sys = 'FND'),
ace AS (
  SELECT acct_id, last_contact_ts, contact_type, contact_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id, contact_type
      ORDER BY last_contact_ts DESC NULLS LAST, contact_desc ASC) AS rn FROM aev) WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


SQL: dict[str, str] = {}

SQL["active_as_of"] = f"""
SELECT sag_id, po_id, po_role_cd, efftv_bgn_dt, efftv_end_dt FROM party_role
WHERE efftv_bgn_dt <= {AS_OF} AND {AS_OF} < efftv_end_dt"""

SQL["route_rows"] = """
SELECT acct_id, vast_acct_no, port_id, status_cd, efftv_bgn_dt, efftv_end_dt,
  CASE WHEN trim(status_cd) = '04' THEN 'match' ELSE 'rest' END AS route FROM fund_position"""

SQL["normalize_status"] = """
SELECT acct_id, port_id, status_cd,
  CASE WHEN regexp_full_match(trim(status_cd), '[0-9]{1,9}') THEN CAST(trim(status_cd) AS INTEGER) END AS status_num
FROM fund_position"""

SQL["scan_trimmed"] = """
SELECT trim(src_sys) AS src_sys, trim(activity_kind) AS activity_kind, acct_id, acct_no, trim(port_id) AS port_id,
  trim(code) AS code, event_ts, load_ts FROM account_activity"""

SQL["web_logons"] = """
SELECT po_id AS clnt_po_id, c.lst_lgn_ts AS last_contact_ts, 'WEB_LOGON' AS contact_type, 'WEB_LOGON' AS contact_desc
FROM (SELECT po_id, unnest(credentials) AS c FROM party) WHERE c.secty_domn_id = 2 AND c.lst_lgn_ts IS NOT NULL"""

SQL["contact_descriptions"] = """
SELECT clnt_po_id, init_ts,
  'communication_channel=' || coalesce(trim(commnctn_chnl_cd), 'null') || ', contact_type='
  || coalesce(trim(cntct_cd), 'null') || ', contact_sub_type=' || coalesce(trim(cntct_typ_cd), 'null') AS contact_desc
FROM contact_log"""

SQL["classify_contacts"] = """
WITH crules AS (
  SELECT DISTINCT trim(code) AS code, trim(sub_code) AS sub_code, trim(label) AS label FROM code_rule
  WHERE trim(rule_set) = 'CONTACT' AND trim(channel) = 'PH')
SELECT l.clnt_po_id, l.init_ts, trim(l.cntct_cd) AS cntct_cd, trim(l.cntct_typ_cd) AS cntct_typ_cd,
  trim(l.commnctn_chnl_cd) AS commnctn_chnl_cd, r.label AS contact_type
FROM contact_log l JOIN crules r ON trim(l.cntct_cd) = r.code AND trim(l.cntct_typ_cd) = r.sub_code
WHERE trim(l.commnctn_chnl_cd) = 'PH'"""

SQL["client_contact_event"] = _with(_CONTACT_EVENTS) + "SELECT * FROM cce"

SQL["returned_mail_windows"] = _with(_WINDOWS) + "SELECT * FROM win"

SQL["tax_form_events"] = _with(_ACCOUNT_EVENTS) + "SELECT * FROM tf"

SQL["suppress_in_windows"] = _with(_ACCOUNT_EVENTS) + "SELECT * FROM tfk"

SQL["classify_transactions"] = _with(_ACCOUNT_EVENTS) + """
SELECT src_sys, acct_id, acct_no, port_id, event_ts, contact_type, contact_desc FROM tx"""

SQL["attribute_transactions"] = """
SELECT f.acct_id, a.acct_no, trim(a.port_id) AS port_id, trim(a.code) AS code, a.event_ts
FROM account_activity a JOIN fund_position f ON f.vast_acct_no = a.acct_no AND trim(f.port_id) = trim(a.port_id)
 AND f.efftv_bgn_dt <= a.event_ts AND a.event_ts <= f.efftv_end_dt
WHERE trim(a.src_sys) = 'FND' AND trim(a.activity_kind) = 'TXN'"""

SQL["account_contact_event"] = _with(_ACCOUNT_EVENTS) + "SELECT * FROM ace"

SQL["unknown_codes"] = """
SELECT DISTINCT trim(a.src_sys) AS src_sys, trim(a.code) AS code FROM account_activity a
WHERE trim(a.activity_kind) = 'TXN' AND NOT EXISTS (
  SELECT 1 FROM code_rule r WHERE trim(r.rule_set) = 'TXN' AND trim(r.src_sys) = trim(a.src_sys)
    AND trim(r.code) = trim(a.code))"""

SQL["account_agreements"] = _with(_AE, _AA) + "SELECT * FROM aa"

SQL["current_agreement"] = _with(_AE, _AA, _CUR) + "SELECT * FROM cur"

SQL["account_status"] = _with(_AE, _AA, _CUR) + f"""
SELECT acct_id, sag_id, CASE WHEN efftv_end_dt > {AS_OF} THEN 'OPEN' ELSE 'CLOSED' END AS open_clsd_cd FROM cur"""

SQL["account_type"] = _with(_AE, _AA, _CUR, _TYPED) + "SELECT acct_id, sag_id, serv_id, account_type FROM typed"

SQL["exclude_covered_accounts"] = _with(_AE, _AA, _CUR, _TYPED, _EX65, _COVERED) + """
SELECT acct_id, sag_id, account_type, efftv_bgn_dt, efftv_end_dt FROM covered"""

SQL["link_candidates"] = _with(_AE, _AA, _CUR, _TYPED, _EX65, _COVERED, _TACUR, _CAND) + "SELECT * FROM cand"

SQL["exclude_linked_accounts"] = _with(_ACCOUNT_CTES) + "SELECT acct_id, sag_id, account_type FROM base"

SQL["resolve_links"] = _with(_ACCOUNT_CTES) + "SELECT acct_id, sag_id, account_type, altn_sag_id, ta_acct_id FROM res"

SQL["ambiguous_links"] = _with(_ACCOUNT_CTES) + """
SELECT acct_id, count(*) AS link_count FROM cand WHERE acct_id IN (SELECT acct_id FROM base)
GROUP BY acct_id HAVING count(*) >= 2"""

SQL["brokerage_number"] = _with(_ACCOUNT_CTES) + """
SELECT r.acct_id, (SELECT min(substr(trim(x.asgnmt_val), 1, 8)) FROM (
    SELECT unnest(a.altn_ids) AS x FROM account a WHERE a.acct_id = r.acct_id)
  WHERE x.acct_altn_id_cd = 9 AND x.asgnmt_val IS NOT NULL) AS brokerage_acct_no
FROM res r"""

SQL["registration_address"] = _with(_ACCOUNT_CTES) + """
SELECT r.acct_id,
  CASE WHEN f THEN g.fund_rgstrn.no_of_nm_lns ELSE g.brk_rgstrn.no_of_nm_lns END AS rgstrn_no_of_nm_lns,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_1_tx ELSE g.brk_rgstrn.rgstrn_ln_1_tx END) AS rgstrn_ln_1_tx,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_2_tx ELSE g.brk_rgstrn.rgstrn_ln_2_tx END) AS rgstrn_ln_2_tx,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_3_tx ELSE g.brk_rgstrn.rgstrn_ln_3_tx END) AS rgstrn_ln_3_tx,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_4_tx ELSE g.brk_rgstrn.rgstrn_ln_4_tx END) AS rgstrn_ln_4_tx,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_5_tx ELSE g.brk_rgstrn.rgstrn_ln_5_tx END) AS rgstrn_ln_5_tx,
  trim(CASE WHEN f THEN g.fund_rgstrn.rgstrn_ln_6_tx ELSE g.brk_rgstrn.rgstrn_ln_6_tx END) AS rgstrn_ln_6_tx,
  CASE WHEN f THEN NULL ELSE trim(g.brk_rgstrn.city_nm) END AS rgstrn_city_nm,
  CASE WHEN f THEN NULL ELSE trim(g.brk_rgstrn.ste_cd) END AS rgstrn_ste_cd,
  CASE WHEN f THEN NULL ELSE trim(g.brk_rgstrn.zip_cd) END AS rgstrn_zip_cd,
  CASE WHEN f THEN NULL ELSE trim(g.brk_rgstrn.zip_plus_4_cd) END AS rgstrn_zip_plus_4_cd,
  CASE WHEN f THEN NULL ELSE trim(g.brk_rgstrn.cntry_cd) END AS rgstrn_cntry_cd,
  trim(CASE WHEN f THEN g.fund_rgstrn.fogn_addr_fl ELSE g.brk_rgstrn.fogn_addr_fl END) AS rgstrn_fogn_addr_fl
FROM (SELECT *, account_type = 'TA' OR (account_type = 'VBS' AND ta_acct_id IS NOT NULL) AS f FROM res) r
LEFT JOIN agreement g ON g.sag_id = r.altn_sag_id"""

_STREET_SQL = """
links AS (
  SELECT sag_id, addr_id FROM (
    SELECT sag_id, l.addr_id AS addr_id, row_number() OVER (PARTITION BY sag_id
      ORDER BY l.lst_updtd_ts DESC NULLS LAST, l.addr_id DESC) AS rn
    FROM (SELECT sag_id, unnest(addr_links) AS l FROM agreement)
    WHERE trim(l.rlshp_typ_cd) = 'RGST' AND trim(l.addr_status_cd) = 'VALD') WHERE rn = 1),
postal AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT addr_id, trim(st_addr_1_tx) AS st_addr_1_tx, trim(st_addr_2_tx) AS st_addr_2_tx,
      trim(st_addr_3_tx) AS st_addr_3_tx, trim(st_addr_4_tx) AS st_addr_4_tx, trim(city_nm) AS city_nm,
      trim(ste_cd) AS ste_cd, trim(zip_cd) AS zip_cd, trim(zip_plus_4_cd) AS zip_plus_4_cd,
      trim(cntry_cd) AS cntry_cd, trim(fogn_addr_fl) AS fogn_addr_fl,
      row_number() OVER (PARTITION BY addr_id ORDER BY lst_updtd_ts DESC NULLS LAST,
        trim(st_addr_1_tx) ASC NULLS FIRST, trim(st_addr_2_tx) ASC NULLS FIRST, trim(st_addr_3_tx) ASC NULLS FIRST,
        trim(st_addr_4_tx) ASC NULLS FIRST, trim(city_nm) ASC NULLS FIRST, trim(ste_cd) ASC NULLS FIRST,
        trim(zip_cd) ASC NULLS FIRST, trim(zip_plus_4_cd) ASC NULLS FIRST, trim(cntry_cd) ASC NULLS FIRST,
        trim(fogn_addr_fl) ASC NULLS FIRST) AS rn
    FROM address WHERE trim(addr_kind) = 'POSTAL') WHERE rn = 1),
street AS (
  SELECT r.acct_id, p.st_addr_1_tx, p.st_addr_2_tx, p.st_addr_3_tx, p.st_addr_4_tx, p.city_nm, p.ste_cd, p.zip_cd,
    p.zip_plus_4_cd, p.cntry_cd, p.fogn_addr_fl
  FROM res r LEFT JOIN links l ON l.sag_id = r.altn_sag_id LEFT JOIN postal p ON p.addr_id = l.addr_id)"""

SQL["street_address"] = _with(_ACCOUNT_CTES, _STREET_SQL) + "SELECT * FROM street"

SQL["registration_type"] = _with(_ACCOUNT_CTES) + """,
codes AS (
  SELECT b.sag_id, min(CASE WHEN b.account_type = 'VBA' THEN trim(g.brk_rgstrn.rgstrn_typ_cd)
                          ELSE trim(g.fund_rgstrn.rgstrn_typ_cd) END) AS code
  FROM base b JOIN agreement g ON g.sag_id = b.sag_id WHERE b.account_type IN ('VBA', 'TA') GROUP BY b.sag_id)
SELECT r.acct_id, c.code AS rgstrn_typ_cd FROM res r LEFT JOIN codes c ON c.sag_id = r.altn_sag_id"""

_STATUS_NUM = ("CASE WHEN regexp_full_match(trim(status_cd), '[0-9]{1,9}') THEN CAST(trim(status_cd) AS INTEGER) END")

_INDICATORS = f"""rowsx AS (
  SELECT f.acct_id, f.efftv_bgn_dt AS b, f.efftv_end_dt AS e, {_STATUS_NUM} = 4 AS rpo, {_STATUS_NUM} = 5 AS esch
  FROM fund_position f WHERE f.acct_id IN (SELECT acct_id FROM res WHERE account_type = 'TA')
  UNION ALL
  SELECT acct_id, x.efftv_bgn_ts, x.efftv_end_ts, trim(x.rstrn_typ_cd) = 'RPO', trim(x.rstrn_typ_cd) = 'ESCH'
  FROM (SELECT acct_id, unnest(restrictions) AS x FROM account
        WHERE acct_id IN (SELECT acct_id FROM res WHERE account_type <> 'TA'))),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY e DESC NULLS LAST,
    CASE WHEN rpo THEN 0 WHEN esch THEN 1 ELSE 2 END, b ASC NULLS LAST) AS rn FROM rowsx) WHERE rn = 1),
ind AS (
  SELECT r.acct_id,
  CASE WHEN l.b <= {AS_OF} AND {AS_OF} < l.e AND l.rpo THEN 'Y' ELSE 'N' END AS rpo_indicator,
  CASE WHEN l.b <= {AS_OF} AND {AS_OF} < l.e AND l.esch THEN 'Y' ELSE 'N' END AS escheated_indicator
FROM res r LEFT JOIN latest l ON l.acct_id = r.acct_id)"""

SQL["attach_indicators"] = _with(_ACCOUNT_CTES, _INDICATORS) + "SELECT * FROM ind"

SQL["established_date"] = _with(_ACCOUNT_CTES) + """,
pairs AS (
  SELECT DISTINCT a.acct_id, m.acct_id AS pred FROM agreement_edge e
  JOIN ae m ON m.sag_id = e.from_sag_id JOIN ae a ON a.sag_id = e.to_id
  WHERE trim(e.edge_src) = 'SAG' AND trim(e.rlshp_typ_cd) = '300'),
cands AS (
  SELECT acct_id, efftv_bgn_dt AS d FROM fund_position
  UNION ALL SELECT acct_id, efftv_bgn_dt FROM brokerage_position
  UNION ALL SELECT p.acct_id, f.efftv_bgn_dt FROM pairs p JOIN fund_position f ON f.acct_id = p.pred)
SELECT r.acct_id, CASE WHEN bool_or(c.d IS NULL) THEN NULL ELSE min(c.d) END AS acct_estab_dt
FROM res r LEFT JOIN cands c ON c.acct_id = r.acct_id GROUP BY r.acct_id"""

SQL["fund_status_indicators"] = f"""
SELECT acct_id, CASE WHEN bool_or(coalesce({_STATUS_NUM} = 4, false)) THEN 'Y' ELSE 'N' END AS rpo_indicator,
  CASE WHEN bool_or(coalesce({_STATUS_NUM} = 5, false)) THEN 'Y' ELSE 'N' END AS escheated_indicator
FROM fund_position WHERE efftv_bgn_dt <= {AS_OF} AND {AS_OF} < efftv_end_dt GROUP BY acct_id"""

SQL["restriction_indicators"] = f"""
SELECT acct_id, CASE WHEN bool_or(trim(x.rstrn_typ_cd) = 'RPO') THEN 'Y' ELSE 'N' END AS rpo_indicator,
  CASE WHEN bool_or(trim(x.rstrn_typ_cd) = 'ESCH') THEN 'Y' ELSE 'N' END AS escheated_indicator
FROM (SELECT acct_id, unnest(restrictions) AS x FROM account)
WHERE x.efftv_bgn_ts <= {AS_OF} AND {AS_OF} < x.efftv_end_ts GROUP BY acct_id"""

SQL["owners_as_of"] = _with(_ACCOUNT_CTES, _OWN) + "SELECT acct_id, po_id, po_role_cd FROM own"

_WEB = """web AS (
  SELECT po_id, web_sag_id FROM (
    SELECT o.po_id, g.sag_id AS web_sag_id, row_number() OVER (PARTITION BY o.po_id
      ORDER BY g.efftv_end_dt DESC, g.efftv_bgn_dt ASC NULLS LAST, g.sag_id ASC) AS rn
    FROM own o JOIN party_role p ON p.po_id = o.po_id AND trim(p.po_role_cd) = 'OW'
      AND p.efftv_bgn_dt <= o.e AND o.e <= p.efftv_end_dt
    JOIN agreement g ON g.sag_id = p.sag_id AND g.serv_id = 2 AND g.efftv_end_dt >= o.e) WHERE rn = 1)"""

SQL["web_registration"] = _with(_ACCOUNT_CTES, _OWN, _WEB) + "SELECT * FROM web"

SQL["email_bounce_flag"] = """
SELECT addr_id, sems_status_cd, invld_email_cnt,
  CASE WHEN trim(sems_status_cd) IN ('R', 'U', 'X') AND invld_email_cnt >= 4 THEN 'Y' ELSE 'N' END
    AS email_bounce_indicator
FROM address WHERE trim(addr_kind) = 'EMAIL'"""

_EMAIL = f"""pref AS (
  SELECT po_id, addr_id FROM (
    SELECT po_id, c.addr_id AS addr_id, row_number() OVER (PARTITION BY po_id
      ORDER BY c.lst_updtd_ts DESC NULLS LAST, c.addr_id DESC NULLS LAST) AS rn
    FROM (SELECT po_id, unnest(contact_prefs) AS c FROM party WHERE trim(web_fl) = 'Y')
    WHERE trim(c.usage_cd) = 'EMAL' AND trim(c.purp_cd) = 'WEBP' AND c.efftv_end_ts > {AS_OF}) WHERE rn = 1),
email AS (
  SELECT po_id, email_address, sems_status_cd,
    CASE WHEN sems_status_cd IN ('R', 'U', 'X') AND invld_email_cnt >= 4 THEN 'Y' ELSE 'N' END AS email_bounce_indicator
  FROM (
    SELECT p.po_id, trim(a.frmttd_addr) AS email_address, trim(a.sems_status_cd) AS sems_status_cd, a.invld_email_cnt,
      row_number() OVER (PARTITION BY p.po_id ORDER BY a.lst_updtd_ts DESC NULLS LAST, trim(a.frmttd_addr) ASC NULLS LAST) AS rn
    FROM pref p JOIN address a ON a.addr_id = p.addr_id AND trim(a.addr_kind) = 'EMAIL' AND a.efftv_end_ts > {AS_OF})
  WHERE rn = 1)"""

SQL["party_email"] = _with(_EMAIL) + "SELECT * FROM email"

SQL["party_attributes"] = _with(_ACCOUNT_CTES, _OWN, _EMAIL) + """
SELECT o.acct_id, o.po_id, o.po_role_cd, trim(p.frst_nm) AS frst_nm, trim(p.midl_nm) AS midl_nm,
  trim(p.lst_nm) AS lst_nm, trim(p.org_nm) AS org_nm, e.email_address, e.sems_status_cd, e.email_bounce_indicator,
  p.tin_id, trim(p.tin_typ) AS tin_typ, p.brth_dt, trim(p.decsd_fl) AS decsd_fl, p.decsd_dt, p.vndr_vrf_death_dt,
  p.death_cert_file_dt
FROM own o LEFT JOIN party p ON p.po_id = o.po_id LEFT JOIN email e ON e.po_id = o.po_id"""

SQL["top_owners"] = _with(_ACCOUNT_CTES, _OWN) + """,
pri AS (SELECT DISTINCT trim(code) AS role, CAST(trim(label) AS INTEGER) AS priority FROM code_rule
        WHERE trim(rule_set) = 'OWNER_ROLE'),
best AS (
  SELECT * FROM (SELECT o.acct_id, o.po_id, o.po_role_cd, pri.priority, row_number() OVER (
      PARTITION BY o.acct_id, o.po_id ORDER BY pri.priority, o.po_role_cd) AS rn
    FROM own o JOIN pri ON pri.role = o.po_role_cd WHERE o.account_type IN ('TA', 'VBA', 'VBS')) WHERE rn = 1)
SELECT acct_id, CAST(owner_rank AS INTEGER) AS owner_rank, po_id, po_role_cd, priority FROM (
  SELECT acct_id, po_id, po_role_cd, priority, row_number() OVER (PARTITION BY acct_id
    ORDER BY priority, po_role_cd, po_id) AS owner_rank FROM best) WHERE owner_rank <= 5"""

SQL["edelivery_mode"] = """
SELECT sag_id, f.prodt_featr_id, f.efftv_bgn_ts, f.efftv_end_ts, f.lst_updtd_ts, f.delvry_mode_cd,
  coalesce(trim(f.delvry_mode_cd) = 'YE' OR (trim(f.delvry_mode_cd) = 'AN' AND f.prodt_featr_id = 208), false)
    AS electronic
FROM (SELECT sag_id, unnest(web_features) AS f FROM agreement)"""

_OPTIONS = """opt AS (
  SELECT * FROM (
    SELECT sag_id, o.*, row_number() OVER (PARTITION BY sag_id ORDER BY o.web_rgstrn_opt_ts DESC,
      o.lst_updtd_ts DESC NULLS LAST, o.proxy_stmt_cd ASC NULLS FIRST, o.vbo_cnfrm_cd ASC NULLS FIRST,
      o.brkrage_cnfrm_cd ASC NULLS FIRST) AS rn
    FROM (SELECT sag_id, unnest(web_options) AS o FROM agreement) WHERE o.web_rgstrn_opt_ts IS NOT NULL) WHERE rn = 1),
optrows AS (
  SELECT sag_id, vbo_account, prodt_featr_id, upper(trim(code)) IN ('EMAL', 'BOTH') AS electronic,
    web_rgstrn_opt_ts AS efftv_bgn_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS efftv_end_ts, lst_updtd_ts
  FROM (
    SELECT sag_id, false AS vbo_account, -205 AS prodt_featr_id, proxy_stmt_cd AS code, web_rgstrn_opt_ts, lst_updtd_ts FROM opt
    UNION ALL SELECT sag_id, false, -214, brkrage_cnfrm_cd, web_rgstrn_opt_ts, lst_updtd_ts FROM opt
    UNION ALL SELECT sag_id, true, -205, proxy_stmt_cd, web_rgstrn_opt_ts, lst_updtd_ts FROM opt
    UNION ALL SELECT sag_id, true, -214, vbo_cnfrm_cd, web_rgstrn_opt_ts, lst_updtd_ts FROM opt)
  WHERE code IS NOT NULL AND trim(code) <> '')"""

SQL["unpivot_options"] = _with(_OPTIONS) + "SELECT * FROM optrows"

_RECONCILE = _OPTIONS + """,
hist AS (
  SELECT sag_id, f.prodt_featr_id AS prodt_featr_id,
    coalesce(trim(f.delvry_mode_cd) = 'YE' OR (trim(f.delvry_mode_cd) = 'AN' AND f.prodt_featr_id = 208), false)
      AS electronic, f.efftv_bgn_ts AS efftv_bgn_ts, f.efftv_end_ts AS efftv_end_ts, f.lst_updtd_ts AS lst_updtd_ts
  FROM (SELECT sag_id, unnest(web_features) AS f FROM agreement)),
allpref AS (
  SELECT h.*, c.account_class FROM hist h CROSS JOIN (VALUES ('VBO'), ('OTHER')) c(account_class)
  UNION ALL
  SELECT sag_id, prodt_featr_id, electronic, efftv_bgn_ts, efftv_end_ts, lst_updtd_ts,
    CASE WHEN vbo_account THEN 'VBO' ELSE 'OTHER' END FROM optrows),
recon AS (
  SELECT sag_id, prodt_featr_id, account_class, electronic, lst_updtd_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY sag_id, prodt_featr_id, account_class
      ORDER BY efftv_end_ts DESC NULLS LAST, lst_updtd_ts DESC NULLS LAST, efftv_bgn_ts DESC NULLS LAST,
      electronic DESC NULLS LAST) AS rn FROM allpref) WHERE rn = 1)"""

SQL["reconcile_preferences"] = _with(_RECONCILE) + "SELECT * FROM recon"

SQL["pivot_preferences"] = _with(_ACCOUNT_CTES, _OWN, _WEB, _RECONCILE) + """,
ow AS (
  SELECT o.acct_id, o.po_id, o.account_type, w.web_sag_id FROM own o JOIN web w ON w.po_id = o.po_id),
cls AS (
  SELECT ow.*, CASE WHEN account_type = 'VBO' AND NOT bool_or(account_type <> 'VBO') OVER (PARTITION BY web_sag_id)
    THEN 'VBO' ELSE 'OTHER' END AS account_class FROM ow),
feat AS (
  SELECT * FROM (VALUES ('statements', 208, 208), ('confirmation', 214, -214), ('reports', 205, 248),
    ('proxy_materials', -205, 248), ('notices', 239, 239), ('tax_form', 237, 237)) f(name, ta, other)),
look AS (
  SELECT c.acct_id, c.po_id, c.web_sag_id, c.account_type, c.account_class, f.name, r.electronic, r.lst_updtd_ts,
    row_number() OVER () AS k
  FROM cls c CROSS JOIN feat f LEFT JOIN recon r ON r.sag_id = c.web_sag_id AND r.account_class = c.account_class
    AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN f.ta ELSE f.other END)
SELECT c.acct_id, c.po_id,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 208) AS edelivery_statements,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 208) AS last_updated_edelivery_statements,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN 214 ELSE -214 END) AS edelivery_confirmation,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN 214 ELSE -214 END) AS last_updated_edelivery_confirmation,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN 205 ELSE 248 END) AS edelivery_reports,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN 205 ELSE 248 END) AS last_updated_edelivery_reports,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN -205 ELSE 248 END) AS edelivery_proxy_materials,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = CASE WHEN c.account_type = 'TA' THEN -205 ELSE 248 END) AS last_updated_edelivery_proxy_materials,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 239) AS edelivery_notices,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 239) AS last_updated_edelivery_notices,
  (SELECT CASE WHEN coalesce(max(electronic::INT), 0) = 1 THEN 'Y' ELSE 'N' END FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 237) AS edelivery_tax_form,
  (SELECT max(lst_updtd_ts) FROM recon r WHERE r.sag_id = c.web_sag_id AND r.account_class = c.account_class AND r.prodt_featr_id = 237) AS last_updated_edelivery_tax_form
FROM cls c"""

_PRICES = """usd AS (
  SELECT ins_id, p.* FROM (SELECT ins_id, unnest(prices) AS p FROM instrument)
  WHERE trim(p.currcy_cd) = 'USD' AND trim(p.prc_typ_cd) = 'NAV'),
lp AS (
  SELECT ins_id, unit_am, prc_efftv_dt AS price_dt FROM (
    SELECT *, row_number() OVER (PARTITION BY ins_id ORDER BY lst_updtd_ts DESC NULLS LAST, unit_am DESC NULLS LAST) AS rn
    FROM usd WHERE prc_efftv_dt = (SELECT max(prc_efftv_dt) FROM usd)) WHERE rn = 1),
fref AS (
  SELECT coalesce(a.ins_id, lp.ins_id) AS ins_id, a.fund_id, a.cusip, a.ticker_symbol, a.fund_long_name,
    lp.unit_am AS nav, lp.price_dt
  FROM (SELECT ins_id, trim(port_id) AS fund_id, trim(cusip) AS cusip, trim(tckr_sym) AS ticker_symbol,
          trim(lng_nm) AS fund_long_name FROM instrument WHERE trim(mutl_fnd_status_cd) = 'ACTV') a
  FULL JOIN lp ON lp.ins_id = a.ins_id)"""

SQL["latest_prices"] = _with(_PRICES) + "SELECT * FROM lp"

SQL["fund_reference"] = _with(_PRICES) + "SELECT * FROM fref"

SQL["fund_positions"] = _with(_PRICES) + f"""
SELECT f.acct_id, f.vast_acct_no, r.fund_id, r.cusip, f.book_shr_qy, f.iss_shr_qy, r.nav, r.price_dt
FROM fund_position f JOIN fref r ON r.fund_id = trim(f.port_id)
WHERE f.efftv_bgn_dt <= {AS_OF} AND {AS_OF} < f.efftv_end_dt AND f.acct_id IN (SELECT acct_id FROM account)"""

SQL["fund_market_value"] = _with(_PRICES) + f"""
SELECT f.acct_id, f.vast_acct_no, r.fund_id,
  CAST(round_even((f.book_shr_qy + f.iss_shr_qy) * r.nav, 2) AS DECIMAL(20, 2)) AS market_value, r.price_dt
FROM fund_position f JOIN fref r ON r.fund_id = trim(f.port_id)
WHERE f.efftv_bgn_dt <= {AS_OF} AND {AS_OF} < f.efftv_end_dt AND f.acct_id IN (SELECT acct_id FROM account)"""

_TA_HOLDING = f"""tah AS (
  SELECT f.acct_id, f.vast_acct_no, r.cusip, r.fund_id, r.fund_long_name, r.ticker_symbol, f.book_shr_qy,
    f.iss_shr_qy, r.nav, CAST(round_even((f.book_shr_qy + f.iss_shr_qy) * r.nav, 2) AS DECIMAL(20, 2)) AS market_value,
    r.price_dt AS market_value_dt
  FROM fund_position f JOIN fref r ON r.fund_id = trim(f.port_id)
  WHERE f.efftv_bgn_dt <= {AS_OF} AND {AS_OF} < f.efftv_end_dt
    AND f.acct_id IN (SELECT acct_id FROM base WHERE account_type = 'TA'))"""

SQL["ta_holding"] = _with(_ACCOUNT_CTES, _PRICES, _TA_HOLDING) + "SELECT * FROM tah"

SQL["latest_snapshot"] = """
SELECT max(prtn_id) AS prtn_id, posn_dt FROM brokerage_position
WHERE posn_dt = (SELECT max(posn_dt) FROM brokerage_position) GROUP BY posn_dt"""

_SIGNED = """mc AS (
  SELECT ins_id, max(trim(c)) AS cusip_no FROM (SELECT ins_id, unnest(cusip_nos) AS c FROM instrument)
  WHERE c IS NOT NULL GROUP BY ins_id),
sv AS (
  SELECT b.prtn_id, b.posn_dt, b.acct_id, b.ins_id, mc.cusip_no,
    CAST(round_even(CASE WHEN mc.cusip_no = '999999999' THEN -b.mkt_val_am ELSE b.mkt_val_am END, 2) AS DECIMAL(20, 2))
      AS market_value
  FROM brokerage_position b JOIN mc ON mc.ins_id = b.ins_id),
bp AS (
  SELECT acct_id, ins_id, cusip_no, market_value, posn_dt AS market_value_dt FROM sv
  WHERE prtn_id = (SELECT max(prtn_id) FROM brokerage_position
                   WHERE posn_dt = (SELECT max(posn_dt) FROM brokerage_position)))"""

SQL["signed_market_value"] = _with(_SIGNED) + "SELECT prtn_id, acct_id, ins_id, cusip_no, market_value FROM sv"

SQL["brokerage_positions"] = _with(_SIGNED) + "SELECT * FROM bp"

_BALANCE = """bal AS (
  SELECT b.acct_id, coalesce(x.total, 0)::DECIMAL(18, 2) AS total_acct_balance, x.market_value_dt FROM (
    SELECT acct_id FROM base WHERE account_type IN ('TA', 'VBA', 'VBS')) b
  LEFT JOIN (
    SELECT acct_id, total, market_value_dt FROM (
      SELECT acct_id, market_value_dt, total, row_number() OVER (PARTITION BY acct_id
        ORDER BY market_value_dt DESC NULLS LAST) AS rn FROM (
        SELECT acct_id, market_value_dt, sum(coalesce(market_value, 0)) AS total FROM (
          SELECT acct_id, market_value, market_value_dt FROM tah
          UNION ALL
          SELECT acct_id, market_value, market_value_dt FROM bp
          WHERE acct_id IN (SELECT acct_id FROM base WHERE account_type IN ('VBA', 'VBS')))
        GROUP BY acct_id, market_value_dt)) WHERE rn = 1) x ON x.acct_id = b.acct_id)"""

SQL["account_balance"] = _with(_ACCOUNT_CTES, _PRICES, _TA_HOLDING, _SIGNED, _BALANCE) + "SELECT * FROM bal"

_COLLAPSE = """relab AS (
  SELECT acct_id, last_contact_ts, CASE WHEN contact_type IN ('PHONE', 'CLAM', 'IN_PERSON') THEN 'BASIC'
    WHEN contact_type IN ('TAX_FORM_1099', 'TAX_FORM_1042S') THEN 'TAX_FORM' ELSE contact_type END AS contact_type,
    contact_desc FROM ace),
coll AS (
  SELECT acct_id, last_contact_ts, contact_type, contact_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id, contact_type
      ORDER BY last_contact_ts DESC NULLS LAST, contact_desc ASC) AS rn FROM relab) WHERE rn = 1)"""

SQL["collapse_contact_types"] = _with(_ACCOUNT_EVENTS, _COLLAPSE) + "SELECT * FROM coll"

_PARTY_TO_ACCOUNTS = """p2a AS (
  SELECT DISTINCT o.acct_id, o.po_id, c.last_contact_ts, c.contact_type, c.contact_desc
  FROM own o JOIN cce c ON c.clnt_po_id = o.po_id
  WHERE o.po_role_cd IN (SELECT trim(code) FROM code_rule WHERE trim(rule_set) = 'CONTACT_ROLE'))"""

SQL["party_contacts_to_accounts"] = _with(_ACCOUNT_CTES, _OWN, _CONTACT_EVENTS, _PARTY_TO_ACCOUNTS) + "SELECT * FROM p2a"

_RELATED = """prim AS (SELECT DISTINCT acct_id, po_id FROM own WHERE po_role_cd = 'PRRT'),
relc AS (
  SELECT DISTINCT b.acct_id, c.last_contact_ts, c.contact_type || '_RELATED' AS contact_type, c.contact_desc
  FROM prim a JOIN prim b ON a.po_id = b.po_id AND a.acct_id <> b.acct_id
  JOIN coll c ON c.acct_id = a.acct_id),
rel AS (
  SELECT acct_id, last_contact_ts, contact_type, contact_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id, contact_type
      ORDER BY last_contact_ts DESC NULLS LAST, contact_desc ASC) AS rn FROM relc) WHERE rn = 1)"""

SQL["related_contacts"] = _with(_ACCOUNT_CTES, _OWN, _ACCOUNT_EVENTS, _COLLAPSE, _RELATED) + "SELECT * FROM rel"

_SUMMARY = """summ_in AS (
  SELECT acct_id, last_contact_ts, CASE WHEN contact_type IN ('PHONE', 'CLAM', 'IN_PERSON') THEN 'BASIC'
    WHEN contact_type IN ('TAX_FORM_1099', 'TAX_FORM_1042S') THEN 'TAX_FORM' ELSE contact_type END AS contact_type,
    contact_desc FROM p2a
  UNION ALL SELECT * FROM coll
  UNION ALL SELECT * FROM relc),
summ AS (
  SELECT acct_id, last_contact_ts, contact_type, contact_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY acct_id, contact_type
      ORDER BY last_contact_ts DESC NULLS LAST, contact_desc ASC) AS rn FROM summ_in) WHERE rn = 1)"""

SQL["account_contact_summary"] = _with(_ACCOUNT_CTES, _OWN, _CONTACT_EVENTS, _PARTY_TO_ACCOUNTS, _ACCOUNT_EVENTS,
                                       _COLLAPSE, _RELATED, _SUMMARY) + "SELECT * FROM summ"

SQL["pivot_contacts"] = _with(_ACCOUNT_CTES, _OWN, _CONTACT_EVENTS, _PARTY_TO_ACCOUNTS, _ACCOUNT_EVENTS,
                              _COLLAPSE, _RELATED, _SUMMARY) + """
SELECT r.acct_id,
""" + ",\n".join(
    f"  max(CASE WHEN s.contact_type = '{t}' THEN s.last_contact_ts END) AS dt_contact_{x},\n"
    f"  max(CASE WHEN s.contact_type = '{t}' THEN s.contact_desc END) AS contact_{x}_desc"
    for x, t in (("basic", "BASIC"), ("web", "WEB_LOGON"), ("mail", "MAIL"), ("trans", "NON_RECURRING_TRANS"),
                 ("recurring", "RECURRING_TRANS"), ("taxform", "TAX_FORM"),
                 ("trans_related", "NON_RECURRING_TRANS_RELATED"),
                 ("recurring_related", "RECURRING_TRANS_RELATED"), ("taxform_related", "TAX_FORM_RELATED"))
) + """
FROM res r LEFT JOIN summ s ON s.acct_id = r.acct_id
WHERE r.account_type IN ('TA', 'VBA', 'VBS') GROUP BY r.acct_id"""

_REG = SQL["registration_address"].split("SELECT r.acct_id,", 1)[1]
_ADDRESS_LINES = """reg AS (SELECT r.acct_id,""" + _REG + """),
al AS (
  SELECT r.acct_id, r.account_type, g.rgstrn_no_of_nm_lns AS no_of_nm_lns,
""" + ",\n".join(
    f"    CASE WHEN r.account_type = 'VBS' AND r.ta_acct_id IS NULL THEN {('g.rgstrn_ln_%d_tx' % i) if i <= 6 else 'NULL'}"
    f" WHEN {i} <= coalesce(g.rgstrn_no_of_nm_lns, 0) AND {i} <= 6 THEN "
    f"[g.rgstrn_ln_1_tx, g.rgstrn_ln_2_tx, g.rgstrn_ln_3_tx, g.rgstrn_ln_4_tx, g.rgstrn_ln_5_tx, g.rgstrn_ln_6_tx][{i}]"
    f" WHEN {i} - coalesce(g.rgstrn_no_of_nm_lns, 0) BETWEEN 1 AND 4 THEN "
    f"[s.st_addr_1_tx, s.st_addr_2_tx, s.st_addr_3_tx, s.st_addr_4_tx][{i} - coalesce(g.rgstrn_no_of_nm_lns, 0)]"
    f" END AS addr_ln_{i}" for i in range(1, 8)
) + ",\n" + ",\n".join(
    f"    CASE WHEN r.account_type = 'VBS' AND r.ta_acct_id IS NULL THEN g.rgstrn_{c} ELSE s.{c} END AS {c}"
    for c in ("city_nm", "ste_cd", "zip_cd", "zip_plus_4_cd", "cntry_cd", "fogn_addr_fl")
) + """
  FROM res r JOIN reg g ON g.acct_id = r.acct_id JOIN street s ON s.acct_id = r.acct_id
  WHERE r.account_type IN ('TA', 'VBA', 'VBS'))"""

SQL["address_lines"] = _with(_ACCOUNT_CTES, _STREET_SQL, _ADDRESS_LINES) + "SELECT * EXCLUDE (account_type) FROM al"

_JURISDICTION = """states AS (SELECT DISTINCT trim(code) AS st FROM code_rule WHERE trim(rule_set) = 'STATE'),
lastline AS (
  SELECT acct_id, regexp_replace(regexp_replace(
    CASE WHEN regexp_matches(addr_ln_7, '[^\\x00-\\x20]') THEN addr_ln_7
         WHEN regexp_matches(addr_ln_6, '[^\\x00-\\x20]') THEN addr_ln_6
         WHEN regexp_matches(addr_ln_5, '[^\\x00-\\x20]') THEN addr_ln_5
         WHEN regexp_matches(addr_ln_4, '[^\\x00-\\x20]') THEN addr_ln_4
         WHEN regexp_matches(addr_ln_3, '[^\\x00-\\x20]') THEN addr_ln_3
         WHEN regexp_matches(addr_ln_2, '[^\\x00-\\x20]') THEN addr_ln_2
         WHEN regexp_matches(addr_ln_1, '[^\\x00-\\x20]') THEN addr_ln_1 END,
    '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '') AS line FROM al),
jur AS (
  SELECT al.acct_id, al.zip_cd, al.ste_cd,
    CASE WHEN al.ste_cd IN (SELECT st FROM states) AND regexp_full_match(al.zip_cd, '[0-9]{5}') THEN 1
         WHEN al.fogn_addr_fl = 'Y' OR al.cntry_cd IS DISTINCT FROM 'US' THEN 2
         WHEN regexp_full_match(l.line, '[a-zA-Z''.\\s]+[,\\s]\\s*[A-Z]{2}\\s*[0-9]{5}[0-9\\-\\s]*')
          AND regexp_extract(l.line, '^[a-zA-Z''.\\s]+[,\\s]\\s*([A-Z]{2})\\s*[0-9]{5}[0-9\\-\\s]*$', 1) IN (SELECT st FROM states)
           THEN 3 ELSE 4 END AS rule,
    CASE WHEN al.ste_cd IN (SELECT st FROM states) AND regexp_full_match(al.zip_cd, '[0-9]{5}') THEN al.ste_cd
         WHEN al.fogn_addr_fl = 'Y' OR al.cntry_cd IS DISTINCT FROM 'US' THEN
           CASE WHEN al.account_type = 'TA' THEN 'DE' ELSE 'PA' END
         WHEN regexp_full_match(l.line, '[a-zA-Z''.\\s]+[,\\s]\\s*[A-Z]{2}\\s*[0-9]{5}[0-9\\-\\s]*')
          AND regexp_extract(l.line, '^[a-zA-Z''.\\s]+[,\\s]\\s*([A-Z]{2})\\s*[0-9]{5}[0-9\\-\\s]*$', 1) IN (SELECT st FROM states)
           THEN regexp_extract(l.line, '^[a-zA-Z''.\\s]+[,\\s]\\s*([A-Z]{2})\\s*[0-9]{5}[0-9\\-\\s]*$', 1)
         ELSE 'UNKNOWN' END AS derived_ste_cd
  FROM al JOIN lastline l ON l.acct_id = al.acct_id)"""

SQL["jurisdiction"] = _with(_ACCOUNT_CTES, _STREET_SQL, _ADDRESS_LINES, _JURISDICTION) + \
    "SELECT acct_id, derived_ste_cd FROM jur"

SQL["client_owned_flag"] = SQL["brokerage_number"].replace(
    "SELECT r.acct_id, (SELECT min(", "SELECT acct_id, CASE WHEN account_type = 'TA' THEN 'Y' WHEN regexp_full_match("
    "brokerage_acct_no, '[0-9]+') AND CAST(brokerage_acct_no AS DECIMAL(20, 0)) BETWEEN 10000000 AND 89999999 "
    "THEN 'Y' ELSE 'N' END AS client_owned_flag FROM (SELECT r.acct_id, r.account_type, (SELECT min(", 1
).replace("FROM res r", "FROM res r WHERE r.account_type IN ('TA', 'VBA', 'VBS'))", 1)

_BENEFICIARY_FIELDS = """x.bnfcry_set_id AS bnfcry_set_id, x.bnfcry_id AS bnfcry_id, x.taxpayr_id_no AS taxpayr_id_no,
  trim(x.rlshp_to_ownr_cd) AS rlshp_to_ownr_cd, trim(x.bnfcry_typ_cd) AS bnfcry_typ_cd,
  x.bnfcry_alocn_pc AS bnfcry_alocn_pc, x.brth_dt AS brth_dt, x.trst_dt AS trst_dt, trim(x.bnfcry_nm) AS bnfcry_nm,
  trim(x.bnfcry_dsgn_cd) AS bnfcry_dsgn_cd"""

SQL["account_beneficiary"] = _with(_ACCOUNT_CTES) + f"""
SELECT b.acct_id, b.sag_id, {_BENEFICIARY_FIELDS}
FROM base b JOIN (SELECT sag_id, unnest(beneficiaries) AS x FROM agreement) g ON g.sag_id = b.sag_id
WHERE b.account_type IN ('TA', 'VBA', 'VBS') AND trim(x.bnfcry_coo_fl) = 'N'"""

SQL["expand_beneficiaries"] = _with(_AE) + """
SELECT p.acct_id, p.sag_id, x.bnfcry_set_id, x.bnfcry_id, trim(x.bnfcry_nm) AS bnfcry_nm
FROM (SELECT * FROM ae WHERE acct_id IN (SELECT acct_id FROM account)) p
JOIN (SELECT sag_id, unnest(beneficiaries) AS x FROM agreement) g ON g.sag_id = p.sag_id
WHERE trim(x.bnfcry_coo_fl) = 'N'"""

SQL["balance_by_state"] = _with(_ACCOUNT_CTES, _STREET_SQL, _ADDRESS_LINES, _JURISDICTION, _PRICES, _TA_HOLDING,
                                _SIGNED, _BALANCE, _INDICATORS) + """
SELECT j.derived_ste_cd, r.account_type, count(*) AS accounts,
  CAST(sum(b.total_acct_balance) AS DECIMAL(28, 2)) AS total_balance,
  count(*) FILTER (WHERE i.rpo_indicator = 'Y') AS rpo_accounts,
  count(*) FILTER (WHERE i.escheated_indicator = 'Y') AS escheated_accounts
FROM res r JOIN jur j ON j.acct_id = r.acct_id JOIN bal b ON b.acct_id = r.acct_id
JOIN ind i ON i.acct_id = r.acct_id
WHERE r.account_type IN ('TA', 'VBA', 'VBS') GROUP BY j.derived_ste_cd, r.account_type"""

SQL["accounts_without_recent_contact"] = _with(
    _ACCOUNT_CTES, _OWN, _CONTACT_EVENTS, _PARTY_TO_ACCOUNTS, _ACCOUNT_EVENTS, _COLLAPSE, _RELATED, _SUMMARY,
    _STREET_SQL, _ADDRESS_LINES, _JURISDICTION, _PRICES, _TA_HOLDING, _SIGNED, _BALANCE) + f"""
SELECT r.acct_id, r.account_type, CASE WHEN r.efftv_end_dt > {AS_OF} THEN 'OPEN' ELSE 'CLOSED' END AS open_clsd_cd,
  s.last_any_contact_ts, j.derived_ste_cd, b.total_acct_balance
FROM res r LEFT JOIN (SELECT acct_id, max(last_contact_ts) AS last_any_contact_ts FROM summ GROUP BY acct_id) s
  ON s.acct_id = r.acct_id
LEFT JOIN jur j ON j.acct_id = r.acct_id LEFT JOIN bal b ON b.acct_id = r.acct_id
WHERE r.account_type IN ('TA', 'VBA', 'VBS')
  AND (s.last_any_contact_ts IS NULL OR s.last_any_contact_ts < TIMESTAMPTZ '2021-02-01 00:00:00+00')"""

SQL["predecessor_chain_established_date"] = _with(_ACCOUNT_CTES) + """,
pairs AS (
  SELECT DISTINCT a.acct_id, m.acct_id AS pred FROM agreement_edge e
  JOIN ae m ON m.sag_id = e.from_sag_id JOIN ae a ON a.sag_id = e.to_id
  WHERE trim(e.edge_src) = 'SAG' AND trim(e.rlshp_typ_cd) = '300'),
chain AS (
  WITH RECURSIVE walk(acct_id, pred) AS (
    SELECT acct_id, pred FROM pairs
    UNION
    SELECT w.acct_id, p.pred FROM walk w JOIN pairs p ON p.acct_id = w.pred)
  SELECT DISTINCT acct_id, pred FROM walk WHERE acct_id <> pred),
dates AS (
  SELECT acct_id, efftv_bgn_dt AS d FROM fund_position
  UNION ALL SELECT acct_id, efftv_bgn_dt FROM brokerage_position
  UNION ALL SELECT c.acct_id, f.efftv_bgn_dt FROM chain c JOIN fund_position f ON f.acct_id = c.pred)
SELECT b.acct_id, (SELECT min(d) FROM dates WHERE dates.acct_id = b.acct_id) AS chain_estab_dt,
  (SELECT count(*) FROM chain WHERE chain.acct_id = b.acct_id) AS predecessor_count
FROM base b"""

SQL["shared_owner_groups"] = _with(_ACCOUNT_CTES, _OWN) + """,
prim AS (SELECT DISTINCT acct_id, po_id FROM own WHERE po_role_cd = 'PRRT'),
link AS (SELECT DISTINCT a.acct_id AS x, b.acct_id AS y FROM prim a JOIN prim b ON a.po_id = b.po_id),
comp AS (
  WITH RECURSIVE reach(x, y) AS (
    SELECT x, y FROM link
    UNION
    SELECT r.x, l.y FROM reach r JOIN link l ON l.x = r.y)
  SELECT x AS acct_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT acct_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp"""
