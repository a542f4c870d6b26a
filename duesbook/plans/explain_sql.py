"""DuckDB reference queries for the jobs in ``explain``."""

from duesbook.plans import rules_sql as sql

TENURE_DATES = """
SELECT id AS member_id, membership_start,
       (membership_start + INTERVAL 6 MONTH)::DATE AS tenure_reached,
       (year(membership_start) + if(month(membership_start) < 7, 1, 2))::INT AS first_renewal_year
FROM partners WHERE membership_start IS NOT NULL"""

FIRST_COUNTED_PERIODS = f"""
SELECT *,
       if(year(first_paid) = 2019, if(month(first_paid) <= 4, 'APR', 'DEC'), NULL) AS first_period
FROM {sql.FIRST_PAID}"""

LINE_TEST_RESULTS = f"""
SELECT id AS line_id, membership_id IN (2, 5, 6, 7, 205, 206, 207, 208) AS listed_product,
       year(date_from) = 2019 AS starts_in_period, {sql.covers_year(2019)} AS covers_year,
       date_from BETWEEN DATE '2019-05-01' AND DATE '2019-11-30' AS in_renewal_window
FROM {sql.PAID}"""

DEFAULTED_FIELDS = f"""
SELECT member_id, inactive_id, coalesce(inactive_id, 0) AS reason_id,
       create_date, coalesce(create_date::DATE, membership_start) AS created_or_start,
       department_choice_id, department_id, recruiting_organisation_id,
       resolved.* EXCLUDE (member_id)
FROM partners JOIN {sql.ORGANISATIONS} resolved ON member_id = id"""

LEDGER_AS_TEXT = f"""
SELECT * REPLACE (new_member_id::VARCHAR AS new_member_id, active::VARCHAR AS active)
FROM {sql.LEDGER}"""

ROUNDING_GAINS = " UNION ALL ".join(
    f"""SELECT '{role}' AS role, id AS org_id, count(*) AS members, {raw_rate} AS stored_rate,
               sum({rate})::DECIMAL(18, 1) AS amount,
               sum({rate} - {raw_rate})::DECIMAL(18, 2) AS rounding_gain
        FROM {sql.LEDGER} JOIN partners ON id = {role}_id WHERE {predicate} GROUP BY id, {raw_rate}"""
    for role, rate, raw_rate, predicate in [
        ("branch", "branch_rate", "remittance_exist_member", sql.EARNS_REMITTANCE),
        ("umbrella", "umbrella_rate", "remittance_exist_member", sql.EARNS_REMITTANCE),
        ("recruiter", "bonus_rate", "remittance_new_member", "cohort = 'new'"),
    ]
)
