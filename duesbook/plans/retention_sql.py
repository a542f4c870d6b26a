"""DuckDB reference queries for the jobs in ``retention``."""

from duesbook.plans import rules_sql as sql

_COVERED_YEARS_WITH_BRANCH = (
    f"(FROM {sql.COVERED_YEARS} JOIN {sql.BRANCHES} USING (member_id))"
)

MEMBERSHIP_SPELLS = f"""
WITH reached AS (
    SELECT *, max(date_to) OVER (PARTITION BY partner ORDER BY date_from, id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM {sql.PAID} WHERE partner IS NOT NULL AND date_from <= date_to),
numbered AS (
    SELECT *, count(*) FILTER (covered_to IS NULL OR date_from > covered_to + 1)
                  OVER (PARTITION BY partner ORDER BY date_from, id) AS spell
    FROM reached)
SELECT partner, spell::INT AS spell_no, min(date_from) AS spell_start, max(date_to) AS spell_end,
       count(*) AS line_count,
       (spell_start - lag(spell_end) OVER (PARTITION BY partner ORDER BY spell) - 1)::INT
           AS gap_days
FROM numbered GROUP BY partner, spell"""

MONTHLY_BRANCH_HEADCOUNT = f"""
WITH counts AS (
    SELECT branch_id, last_day(month) AS month_end, count(DISTINCT partner) AS members
    FROM (SELECT *, unnest(generate_series(
              date_trunc('month', date_from), least(date_to, DATE '2019-12-31'), INTERVAL 1 MONTH
          )) AS month FROM {sql.PAID})
    JOIN {sql.BRANCHES} ON member_id = partner
    WHERE month_end BETWEEN date_from AND date_to GROUP BY ALL)
SELECT c.*, c.members - coalesce(earlier.members, 0) AS year_change
FROM counts c LEFT JOIN counts earlier
  ON earlier.branch_id = c.branch_id
 AND earlier.month_end = last_day(c.month_end - INTERVAL 1 YEAR)"""

BRANCH_MEMBER_MOVEMENTS = f"""
WITH cover AS {_COVERED_YEARS_WITH_BRANCH}
SELECT branch_id, year, count(is_first) AS covered,
       count(*) FILTER (is_first IS NOT NULL AND was_covered) AS kept,
       count(*) FILTER (is_first) AS joined,
       covered - kept - joined AS returned,
       count(*) - covered AS lapsed
FROM (SELECT *, year = min(year) OVER (PARTITION BY member_id) AS is_first FROM cover)
FULL JOIN (SELECT * REPLACE (year + 1 AS year), true AS was_covered FROM cover)
    USING (member_id, branch_id, year)
WHERE year <= 2019 GROUP BY branch_id, year"""

COHORT_RETENTION = f"""
WITH followed AS (
    SELECT member_id, year(first_paid)::INT AS first_year,
           coalesce(recruiting_organisation_id IN (SELECT id FROM partners), false) AS recruited,
           unnest(range(first_year + 1, 2020))::INT AS year
    FROM {sql.FIRST_PAID} JOIN partners ON id = member_id),
marked AS (
    SELECT followed.*, c.member_id IS NOT NULL AS covered,
           bool_and(covered) OVER (PARTITION BY followed.member_id ORDER BY followed.year) AS always
    FROM followed LEFT JOIN {sql.COVERED_YEARS} c USING (member_id, year))
SELECT first_year, recruited, year, count(*) AS cohort_size, count(*) FILTER (covered) AS retained,
       count(*) FILTER (always) AS unbroken, retained / cohort_size AS retention
FROM marked GROUP BY first_year, recruited, year"""

MEMBERSHIP_PROJECTION = f"""
WITH RECURSIVE streaks AS (
    SELECT *, least(row_number() OVER (PARTITION BY member_id, spell ORDER BY year), 5) AS streak
    FROM (SELECT *, year - row_number() OVER (PARTITION BY member_id ORDER BY year) AS spell
          FROM {_COVERED_YEARS_WITH_BRANCH})),
rates AS (
    SELECT streak,
           avg((member_id IN (SELECT member_id FROM streaks WHERE year = 2019))::INT) AS rate
    FROM streaks WHERE year = 2018 GROUP BY streak),
aged(branch_id, is_intake, age, streak, members) AS (
    SELECT branch_id, streak = 1, 0, streak, count(*)::DOUBLE
    FROM streaks WHERE year = 2019 GROUP BY branch_id, streak
    UNION ALL
    SELECT branch_id, is_intake, age + 1, least(streak + 1, 5), members * coalesce(rate, 0)
    FROM aged LEFT JOIN rates USING (streak) WHERE age < 5)
SELECT branch_id, (2019 + ahead)::INT AS year, sum(members) AS expected_members
FROM aged JOIN range(1, 6) coming(ahead) ON age = ahead OR (is_intake AND age < ahead)
GROUP BY ALL"""
