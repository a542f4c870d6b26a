"""DuckDB reference queries for the jobs in ``advices``."""

from duesbook.plans import rules_sql as sql

REMITTANCE_ADVICES = f"""
WITH entries AS {sql.LEDGER},
listed AS (FROM {sql.build_roster_sql()} WHERE org_name NOT IN ('unknown', 'no umbrella')),
as_umbrella AS (
    SELECT *, 'umbrella' AS role, umbrella_rate AS amount
    FROM listed JOIN entries ON umbrella_id = org_id WHERE {sql.EARNS_REMITTANCE}),
credited AS (
    FROM as_umbrella
    UNION ALL
    SELECT *, 'branch', branch_rate FROM listed JOIN entries ON branch_id = org_id
    WHERE {sql.EARNS_REMITTANCE} AND tier = 1 AND org_id NOT IN (SELECT org_id FROM as_umbrella)
    UNION ALL
    SELECT *, 'recruiter', bonus_rate FROM listed JOIN entries ON recruiter_name = org_name
    WHERE cohort = 'new')
SELECT org_id, org_name,
       row_number() OVER (PARTITION BY org_id ORDER BY role, member_id) AS line_no,
       role, member_id, cohort, postcode, amount
FROM credited"""
