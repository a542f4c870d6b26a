"""DuckDB reference queries for the jobs in ``reports``."""

from duesbook.plans import rules_sql as sql

_LEDGER_ENTRIES = f"(SELECT *, {sql.EARNS_REMITTANCE} AS earns FROM {sql.LEDGER})"

_MONTH_ENDS = """(
    SELECT last_day(make_date(2019, month, 1)) AS run, 2019 AS year, run AS new_to,
           DATE '2018-07-01' AS tenure
    FROM range(1, 13) months(month))"""


def _build_ancestor_paths_sql(start_condition: str) -> str:
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT id AS org_id, id AS ancestor_id, partner_up_id AS parent, [id] AS visited
            FROM partners WHERE {start_condition}
            UNION ALL
            SELECT org_id, id, partner_up_id, list_append(visited, id)
            FROM walk JOIN partners ON id = parent WHERE NOT list_contains(visited, id))
        FROM walk)"""


LEDGER_ROLLUP = f"""
SELECT CASE grouping(umbrella_id, branch_id, cohort)
           WHEN 0 THEN 'cohort' WHEN 1 THEN 'branch' WHEN 3 THEN 'umbrella' ELSE 'all' END AS level,
       umbrella_id, branch_id, cohort, count(*) AS members,
       count(*) FILTER (NOT earns) AS recruited,
       coalesce(sum(branch_rate) FILTER (earns), 0)::DECIMAL(18, 1) AS branch_amount,
       coalesce(sum(umbrella_rate) FILTER (earns), 0)::DECIMAL(18, 1) AS umbrella_amount,
       coalesce(sum(bonus_rate) FILTER (NOT earns), 0)::DECIMAL(18, 1) AS bonus_amount
FROM {_LEDGER_ENTRIES} GROUP BY ROLLUP (umbrella_id, branch_id, cohort)"""

MONTHLY_STATEMENT_ACCRUAL = f"""
SELECT run AS month_end, {sql.STATEMENT_COLUMNS},
       (total - lag(total, 1, 0) OVER (PARTITION BY org_id ORDER BY run))::DECIMAL(18, 1)
           AS total_change
FROM {sql.build_statements_sql(sql.build_ledgers_sql(_MONTH_ENDS), _MONTH_ENDS)}"""

BRANCH_CHOICE_FLOWS = f"""
WITH flows AS (
    SELECT usual.id AS from_branch_id, chosen.id AS to_branch_id, count(*) AS members,
           sum(round(usual.remittance_exist_member, 1)) FILTER (earns) AS lost,
           sum(round(chosen.remittance_exist_member, 1)) FILTER (earns) AS gained
    FROM {_LEDGER_ENTRIES}
    JOIN partners member ON member.id = member_id
    JOIN partners usual ON usual.id = member.department_id
    JOIN partners chosen ON chosen.id = member.department_choice_id AND chosen.id <> usual.id
    GROUP BY ALL)
SELECT f.from_branch_id, f.to_branch_id, f.members,
       f.members - coalesce(back.members, 0) AS net_members,
       coalesce(f.lost, 0)::DECIMAL(18, 1) AS remittance_lost,
       coalesce(f.gained, 0)::DECIMAL(18, 1) AS remittance_gained
FROM flows f
LEFT JOIN flows back
       ON back.from_branch_id = f.to_branch_id AND back.to_branch_id = f.from_branch_id"""

TOP_RECRUITERS = f"""
SELECT year(first_paid)::INT AS year, r.id AS recruiter_id, r.name AS recruiter_name,
       count(*) AS recruits,
       (rank() OVER (PARTITION BY year ORDER BY recruits DESC))::INT AS position,
       recruits / sum(recruits) OVER (PARTITION BY year) AS share
FROM {sql.FIRST_PAID}
JOIN (FROM partners WHERE {sql.IS_ELIGIBLE}) member ON member.id = member_id
JOIN partners r ON r.id = member.recruiting_organisation_id
WHERE first_paid IS NOT NULL
GROUP BY year, r.id, r.name
QUALIFY position <= 10"""

RECRUITMENT_PAYBACK = f"""
SELECT r.id AS recruiter_id, year(first_paid)::INT AS first_year,
       count(DISTINCT member_id) AS recruits,
       count(DISTINCT member_id) FILTER (year(date_from) > year(first_paid)) AS stayed,
       (recruits * coalesce(round(max(r.remittance_new_member), 1), 0))::DECIMAL(18, 1)
           AS bonus_cost,
       coalesce(sum(member_price), 0)::DECIMAL(18, 2) AS fees,
       fees::DOUBLE / nullif(bonus_cost, 0)::DOUBLE AS payback
FROM {sql.PAID}
JOIN {sql.FIRST_PAID} ON member_id = partner
JOIN partners member ON member.id = partner
JOIN partners r ON r.id = member.recruiting_organisation_id
WHERE date_from IS NOT NULL
GROUP BY r.id, first_year"""

ORGANISATION_ANCESTORS = f"""
SELECT org_id, ancestor_id, (len(visited) - 1)::INT AS depth,
       CASE WHEN parent IS NULL THEN 'top'
            WHEN parent NOT IN (SELECT id FROM partners) THEN 'dangling'
            WHEN list_contains(visited, parent) THEN 'cycle' ELSE 'parent' END AS link
FROM {_build_ancestor_paths_sql("organisation_type_id IS NOT NULL")}"""

HIERARCHY_ROLLUP = f"""
WITH counted AS {_LEDGER_ENTRIES}
SELECT ancestor_id AS org_id, count(*) AS members,
       count(*) FILTER (branch_id = ancestor_id) AS direct_members,
       count(DISTINCT branch_id) AS branches,
       coalesce(sum(branch_rate) FILTER (earns), 0)::DECIMAL(18, 1) AS branch_remittance
FROM counted JOIN {_build_ancestor_paths_sql("id IN (SELECT branch_id FROM counted)")} c ON c.org_id = branch_id
GROUP BY ancestor_id"""
