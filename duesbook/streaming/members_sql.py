"""DuckDB reference queries for the final results of the jobs in ``members``."""

from duesbook.plans import members_sql
from duesbook.plans import rules_sql as sql

STREAM_LINE_UPSERTS = (
    f"SELECT * FROM {sql.build_cdc_merge_sql('membership_lines', 'line_changes')}"
)

STREAM_NEW_MEMBERS = f"""
SELECT member_id, first_paid, recruiter_id
FROM ({members_sql.NEW_MEMBERS}) JOIN {sql.ORGANISATIONS} USING (member_id)"""

STREAM_BRANCH_MOVES = """
SELECT change_id, id AS member_id, changed_at,
       coalesce(lag(branch) OVER (PARTITION BY id ORDER BY changed_at, change_id),
                department_choice_id, department_id, 0) AS from_branch_id,
       branch AS to_branch_id
FROM (SELECT DISTINCT change_id, id, changed_at,
             if(op = 'delete', 0, coalesce(department_choice_id, department_id, 0)) AS branch
      FROM partner_changes)
LEFT JOIN partners USING (id)
QUALIFY from_branch_id <> to_branch_id"""

STREAM_RECRUITMENT_WINDOWS = """
SELECT date_trunc('week', create_date)::DATE - days_back AS window_start,
       recruiting_organisation_id AS recruiter_id, count(*) AS signups,
       count(*) FILTER (department_id = recruiting_organisation_id) AS own_branch
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM partners)
WHERE create_date IS NOT NULL AND recruiting_organisation_id IS NOT NULL
GROUP BY ALL"""
