"""DuckDB reference queries for the exact values that the jobs in ``estimates`` approximate."""

from duesbook.plans import rules_sql as sql

EXACT_MEMBERS_TO_DATE = f"""
WITH counted AS (
    SELECT unnest([branch_id, NULL]) AS branch_id, partner, year(date_from)::INT AS year
    FROM {sql.PAID} JOIN {sql.BRANCHES} ON member_id = partner WHERE date_from IS NOT NULL)
SELECT branch_id, year,
       (SELECT count(DISTINCT partner) FROM counted c
        WHERE c.branch_id IS NOT DISTINCT FROM y.branch_id AND c.year <= y.year) AS members,
       line_count
FROM (SELECT branch_id, year, count(*) AS line_count FROM counted GROUP BY ALL) y"""

EXACT_YEAR_OVERLAP = f"""
WITH years AS (SELECT year, list(member_id) AS members FROM {sql.COVERED_YEARS} GROUP BY year)
SELECT a.year AS year_a, b.year AS year_b,
       list_unique(a.members || b.members)::BIGINT AS either_year,
       len(a.members) + len(b.members) - either_year AS both_years
FROM years a JOIN years b ON a.year < b.year"""

SORTED_PAYMENT_DELAYS = f"""
SELECT membership_id, year(date_from)::INT AS year, list_sort(list(day - date_from)) AS delays
FROM {sql.PAID}
JOIN (SELECT line_id, max(last_rec_date) AS day FROM move_lines GROUP BY line_id) ON line_id = id
WHERE day - date_from IS NOT NULL GROUP BY ALL"""
