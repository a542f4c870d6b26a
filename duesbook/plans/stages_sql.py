"""DuckDB reference queries for the jobs in ``stages``."""

from duesbook.plans import rules_sql as sql

_ROSTER_TOTALS = sql.build_roster_totals_sql(*sql.wrap_as_single_run(sql.LEDGER))
_PARTNERS_WITH_ORGANISATIONS = f"{sql.ORGANISATIONS} JOIN partners ON id = member_id"

SCAN_PARTNERS = "SELECT * FROM partners"

SCAN_MEMBERSHIP_LINES = "SELECT * FROM membership_lines"

SCAN_PRODUCTS = """
SELECT *, (SELECT count(*) FROM membership_lines WHERE membership_id = p.id) AS used_by
FROM products p"""

SCAN_INACTIVE_REASONS = """
SELECT *, (SELECT count(*) FROM partners WHERE inactive_id = r.id) AS used_by
FROM inactive_reasons r"""

MEMBERSHIP_PRODUCT_LINES = (
    f"SELECT * FROM membership_lines WHERE {sql.IS_MEMBERSHIP_PRODUCT}"
)

LINES_WITH_BOUNDS = f"""
SELECT id AS line_id, date_from, date_to, 2019 AS year, 'DEC' AS period,
       DATE '2019-01-01' AS year_start, DATE '2019-12-31' AS year_end,
       year_start AS new_from, year_end AS new_to,
       DATE '2019-08-31' AS renewal_cutoff, DATE '2018-07-01' AS tenure_cutoff,
       DATE '2019-05-01' AS renewal_from, DATE '2019-11-30' AS renewal_to,
       DATE '2018-06-30' AS prior_midyear
FROM {sql.PAID}"""

COVERING_LINES = f"SELECT * FROM {sql.PAID} WHERE {sql.covers_year(2019)}"

FIRST_PAID_DATE = f"SELECT * FROM {sql.FIRST_PAID}"

FIRST_PAID_IN_WINDOW = f"SELECT * FROM {sql.FIRST_PAID} WHERE year(first_paid) = 2019"

COVERED_MEMBERS = f"""
SELECT partner AS member_id, min(date_from) AS first_from
FROM ({COVERING_LINES}) WHERE partner IS NOT NULL GROUP BY partner"""

ELIGIBLE_MEMBERS = (
    f"SELECT id AS member_id, active, inactive_id FROM partners WHERE {sql.IS_ELIGIBLE}"
)

TENURED_PARTNERS = """
SELECT id AS member_id, membership_start FROM partners WHERE membership_start < DATE '2018-07-01'"""

MEMBER_HISTORIES = f"""
SELECT member_id, active, inactive_id, membership_start, first_paid
FROM {sql.FIRST_PAID} JOIN partners ON id = member_id"""

CANDIDATES_NOT_NEW = f"""
SELECT * FROM ({COVERED_MEMBERS}) ANTI JOIN ({FIRST_PAID_IN_WINDOW}) USING (member_id)
WHERE member_id IN {sql.ELIGIBLE_IDS}"""

COUNTED_MEMBERS = f"SELECT member_id, cohort FROM {sql.LEDGER}"

RESOLVE_BRANCH = f"""
SELECT member_id, department_choice_id, department_id, branch_id, branch_name FROM {_PARTNERS_WITH_ORGANISATIONS}"""

BRANCH_RATE = f"SELECT member_id, branch_id, branch_rate FROM {sql.ORGANISATIONS}"

RESOLVE_RECRUITER = f"""
SELECT member_id, recruiting_organisation_id, recruiter_id, recruiter_name FROM {_PARTNERS_WITH_ORGANISATIONS}"""

BONUS_RATE = f"SELECT member_id, recruiter_id, bonus_rate FROM {sql.ORGANISATIONS}"

_WITHOUT_BRANCHES = """(
    SELECT * REPLACE (NULL::BIGINT AS department_id, NULL::BIGINT AS department_choice_id)
    FROM partners)"""

OWN_PARENTS = f"""
SELECT member_id, umbrella_id, umbrella_name FROM {sql.organisations(_WITHOUT_BRANCHES)}"""

RESOLVE_UMBRELLA = f"""
SELECT member_id, branch_id, umbrella_id, umbrella_name FROM {sql.ORGANISATIONS}"""

UMBRELLA_RATE = f"SELECT member_id, umbrella_id, umbrella_rate FROM {sql.ORGANISATIONS}"

REMITTANCE_BASE = f"SELECT * FROM {sql.LEDGER} WHERE {sql.EARNS_REMITTANCE}"

BRANCH_TOTALS = f"""
SELECT branch_id, count(*) AS members, sum(branch_rate)::DECIMAL(18, 1) AS remittance
FROM ({REMITTANCE_BASE}) GROUP BY ALL"""

UMBRELLA_TOTALS = f"""
SELECT umbrella_id, count(*) AS members, sum(umbrella_rate)::DECIMAL(18, 1) AS remittance
FROM ({REMITTANCE_BASE}) GROUP BY ALL"""

RECRUITER_TOTALS = f"""
SELECT recruiter_name, bonus_rate, count(*) FILTER (cohort = 'new') AS recruited,
       sum(if(cohort = 'new', bonus_rate, 0))::DECIMAL(18, 1) AS bonus
FROM {sql.LEDGER} GROUP BY ALL"""

BRANCH_ROSTER = f"SELECT * FROM {sql.build_roster_sql()} WHERE tier = 1"

UMBRELLA_ROSTER = f"SELECT * FROM {sql.build_roster_sql()} WHERE tier = 2"

PRINTED_ROSTER = f"""
SELECT * FROM {sql.build_roster_sql()} WHERE org_name NOT IN ('unknown', 'no umbrella')"""

ROSTER_REMITTANCES = (
    f"SELECT tier, org_id, org_name, members, remittance FROM {_ROSTER_TOTALS}"
)

ROSTER_BONUSES = (
    f"SELECT tier, org_id, org_name, recruited, bonus FROM {_ROSTER_TOTALS}"
)

TIERED_STATEMENT = f"""
SELECT * EXCLUDE (run) FROM {sql.build_statements_sql(*sql.wrap_as_single_run(sql.LEDGER))}"""

ROW_TOTAL = f"SELECT * FROM ({TIERED_STATEMENT}) WHERE tier < 3"

GRAND_TOTAL = f"SELECT * FROM {sql.STATEMENT} WHERE org_id IS NULL"

STATEMENT_PREVIEW = f"""
SELECT {sql.STATEMENT_COLUMNS} FROM ({TIERED_STATEMENT}) ORDER BY tier, org_name, org_id"""
