"""DuckDB reference queries for the jobs in ``members``."""

from duesbook.plans import rules_sql as sql

LEDGER_PREVIEW = f"SELECT * FROM {sql.LEDGER}"

PAID_MEMBERSHIP_LINES = f"SELECT * FROM {sql.PAID}"

NEW_MEMBERS = f"""
SELECT * FROM {sql.FIRST_PAID} WHERE year(first_paid) = 2019 AND member_id IN {sql.ELIGIBLE_IDS}"""

RENEWAL_CANDIDATES = f"""
SELECT DISTINCT partner AS member_id
FROM {sql.PAID} WHERE {sql.covers_year(2019)} AND partner IN {sql.ELIGIBLE_IDS}"""

RENEWED_MEMBERS = f"""
SELECT id AS member_id FROM partners
WHERE membership_start < DATE '2018-07-01'
  AND id IN ({RENEWAL_CANDIDATES})
  AND id NOT IN (SELECT member_id FROM ({NEW_MEMBERS}))"""

MEMBER_ORGANISATIONS = f"SELECT * FROM {sql.ORGANISATIONS}"

PAYMENT_CUTOFF = f"""
SELECT * FROM {sql.ledger(new_to="04-30")} WHERE pay_date <= DATE '2019-04-30'"""

CANCELLATION_DATE = """
SELECT id AS member_id,
       (SELECT max(date_cancel) FROM membership_lines WHERE partner = p.id) AS cancellation_date
FROM partners p"""
