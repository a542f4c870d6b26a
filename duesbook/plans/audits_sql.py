"""DuckDB reference queries for the jobs in ``audits``."""

from duesbook.plans import members_sql, stages_sql
from duesbook.plans import rules_sql as sql

MEMBER_AUDIT_VIEW = f"""
SELECT l.*, membership_state, coalesce(l.created_date, l.start_date) AS created_or_start,
       membership_start, membership_stop, membership_pay_date, membership_renewal_date,
       membership_end, membership_cancel, cancellation_date, record.active AS partner_active
FROM {sql.LEDGER} l
JOIN ({members_sql.CANCELLATION_DATE}) USING (member_id)
JOIN partners record ON record.id = l.member_id"""

BONUS_WITHOUT_RECRUITER = f"""
SELECT * FROM {sql.LEDGER} WHERE length(recruiter_name) = 0 AND bonus_rate <> 0"""

RECRUITER_DRILLDOWN = f"""
SELECT * FROM {sql.LEDGER} WHERE recruiter_name = 'Velquiras Marsh' AND bonus_rate > 0"""

RECRUITER_NAME_SEARCH = f"""
SELECT * FROM ({stages_sql.RECRUITER_TOTALS}) WHERE contains(recruiter_name, 'Marsh')"""

MEMBER_TRACE = f"""
SELECT * FROM (
    SELECT id AS member_id, 'partner' AS stage, id AS record_id, name AS detail,
           membership_start AS stage_date
    FROM partners
    UNION ALL SELECT partner, 'line', id, state, date_from FROM membership_lines
    UNION ALL SELECT member_id, 'new', member_id, NULL, first_paid FROM ({members_sql.NEW_MEMBERS})
    UNION ALL SELECT member_id, 'candidate', member_id, NULL, NULL
              FROM ({members_sql.RENEWAL_CANDIDATES})
    UNION ALL SELECT member_id, 'ledger', member_id, cohort, pay_date FROM {sql.LEDGER})
WHERE member_id IN (9, 105, 777) OR member_id BETWEEN 1000001 AND 1000010"""

BRANCH_HEADCOUNT = f"""
SELECT sum(members)::BIGINT AS members
FROM {sql.build_roster_totals_sql(*sql.wrap_as_single_run(sql.LEDGER))} WHERE tier = 1"""

STATEMENT_RECONCILIATION = f"""
WITH counted AS (SELECT *, {sql.EARNS_REMITTANCE} AS earns FROM {sql.LEDGER})
SELECT org_id, count(listed) > 0 AS on_statement,
       coalesce(sum(branch_rate), 0)::DECIMAL(18, 1) AS branch_earned,
       coalesce(sum(umbrella_rate), 0)::DECIMAL(18, 1) AS umbrella_earned,
       coalesce(sum(bonus_rate), 0)::DECIMAL(18, 1) AS bonus_earned,
       coalesce(sum(total), 0)::DECIMAL(18, 1) AS stated,
       (stated - branch_earned - umbrella_earned - bonus_earned)::DECIMAL(18, 1) AS difference
FROM (SELECT branch_id AS org_id, branch_rate FROM counted WHERE earns
      UNION ALL BY NAME SELECT umbrella_id AS org_id, umbrella_rate FROM counted WHERE earns
      UNION ALL BY NAME SELECT recruiter_id AS org_id, bonus_rate FROM counted WHERE NOT earns
      UNION ALL BY NAME SELECT org_id, total, true AS listed FROM {sql.STATEMENT})
WHERE org_id <> 0 GROUP BY org_id"""

UNCOUNTED_PAYING_MEMBERS = f"""
SELECT member_id,
       CASE WHEN id IS NULL THEN 'unknown_partner'
            WHEN NOT ({sql.IS_ELIGIBLE}) THEN 'not_eligible'
            WHEN member_id NOT IN ({members_sql.RENEWAL_CANDIDATES}) THEN 'outside_cutoff'
            WHEN membership_start IS NULL THEN 'no_start_date'
            WHEN membership_start >= DATE '2018-07-01' THEN 'short_tenure' END AS reason,
       first_paid
FROM {sql.FIRST_PAID} LEFT JOIN partners ON id = member_id
WHERE member_id NOT IN (SELECT member_id FROM {sql.LEDGER})
  AND member_id IN (
      SELECT partner FROM {sql.PAID} WHERE year(date_from) <= 2019 AND year(date_to) >= 2019)"""

APRIL_RERUN_DRIFT = f"""
SELECT member_id, s.cohort AS stored_cohort, r.cohort AS rerun_cohort,
       branch_id, recruiter_id, bonus_rate
FROM {sql.ledger(new_to="04-30", lines=sql.LINES_AS_OF_APRIL_RUN)} s
FULL JOIN {sql.ledger(new_to="04-30")} r USING (member_id, branch_id, recruiter_id, bonus_rate)
WHERE s.cohort IS DISTINCT FROM r.cohort"""

AUDIT_SAMPLE = f"""
SELECT member_id, branch_id, cohort,
       (row_number() OVER (stratum ORDER BY sha256('2019-DEC:' || member_id)))::INT AS draw,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM {sql.LEDGER}
WINDOW stratum AS (PARTITION BY branch_id, cohort)
QUALIFY draw <= 5"""
