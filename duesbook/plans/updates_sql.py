"""DuckDB reference queries for the jobs in ``updates``."""

from duesbook.plans import rules_sql as sql

_UPDATED_PARTNERS = sql.build_cdc_merge_sql("partners", "partner_changes")
_UPDATED_LINES = sql.build_cdc_merge_sql("membership_lines", "line_changes")
_UPDATED_LEDGER = sql.ledger(partners=_UPDATED_PARTNERS, lines=_UPDATED_LINES)
_TRACKED_COLUMNS = """active, inactive_id, department_id, department_choice_id, recruiting_organisation_id,
    partner_up_id, remittance_exist_member, remittance_new_member"""

CORRECTED_STATEMENT = sql.statement(_UPDATED_LEDGER, partners=_UPDATED_PARTNERS)

MERGE_PARTNER_CHANGES = f"SELECT * FROM {_UPDATED_PARTNERS}"

MERGE_LEDGER_CHANGES = f"""
WITH old_rows AS {sql.LEDGER}, new_rows AS {_UPDATED_LEDGER}
SELECT if(member_id IN (SELECT member_id FROM old_rows), 'update', 'insert') AS action, *
FROM (FROM new_rows EXCEPT FROM old_rows)
UNION ALL
SELECT 'delete', * FROM old_rows ANTI JOIN new_rows USING (member_id)"""

STATEMENT_CORRECTIONS = f"""
SELECT {sql.STATEMENT_COLUMNS},
       if(in_earlier, if(in_later, 'changed', 'removed'), 'added') AS status
FROM {sql.difference(CORRECTED_STATEMENT, sql.STATEMENT)}
WHERE status <> 'changed' OR [members, remittance, recruited, bonus, total] <> [0, 0, 0, 0, 0]"""

PARTNER_HISTORY = f"""
WITH states AS (
    SELECT id, NULL::TIMESTAMP AS valid_from, true AS present, {_TRACKED_COLUMNS} FROM partners
    UNION ALL
    SELECT id, changed_at, op <> 'delete', {_TRACKED_COLUMNS} FROM partner_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT *, struct_pack(present, {_TRACKED_COLUMNS}) AS state FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))
SELECT id, (sum(present::INT) OVER in_time)::INT AS version, valid_from,
       lead(valid_from) OVER in_time AS valid_to, {_TRACKED_COLUMNS}
FROM turns
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
QUALIFY present"""

BRANCH_AT_LINE_CHANGE = """
SELECT DISTINCT l.change_id, l.id AS line_id, l.partner, l.changed_at,
       CASE WHEN c.op <> 'delete' THEN coalesce(c.department_choice_id, c.department_id, 0)
            WHEN c.op IS NULL THEN p.branch END AS branch_id,
       p.branch AS snapshot_branch_id
FROM line_changes l
LEFT JOIN (SELECT id, coalesce(department_choice_id, department_id, 0) AS branch FROM partners) p
       ON p.id = l.partner
ASOF LEFT JOIN (
    SELECT DISTINCT ON (id, changed_at) * FROM partner_changes ORDER BY change_id DESC) c
       ON c.id = l.partner AND c.changed_at <= l.changed_at
WHERE l.op <> 'delete'"""
