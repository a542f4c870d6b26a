"""DuckDB reference queries for the jobs in ``books``."""

from duesbook.plans import members_sql
from duesbook.plans import rules_sql as sql

RECONCILIATION_DATE = f"""
SELECT l.id AS line_id, partner, date_from, coalesce(max(last_rec_date), date_from) AS rec_date,
       count(last_rec_date) > 0 AS reconciled
FROM {sql.PAID} l LEFT JOIN move_lines m ON m.line_id = l.id
GROUP BY l.id, partner, date_from"""

RECONCILIATION_CUTOFF = f"""
SELECT * FROM {sql.ledger(new_to="04-30")} JOIN (
    SELECT partner AS member_id, rec_date, reconciled
    FROM ({RECONCILIATION_DATE}) JOIN (
        SELECT id AS line_id, date_to, create_date FROM membership_lines) USING (line_id)
    WHERE ({sql.covers_year(2019)} OR date_from BETWEEN DATE '2019-01-01' AND DATE '2019-04-30')
      AND (reconciled OR coalesce(create_date, date_from) < TIMESTAMP '2017-11-01')
      AND rec_date <= DATE '2019-04-30'
    QUALIFY row_number() OVER (PARTITION BY partner ORDER BY reconciled DESC, rec_date) = 1
) USING (member_id)"""

STATEMENT_AFTER_CUTOFF = f"""
SELECT cut.*, uncut.total AS uncut_total, (uncut.total - cut.total)::DECIMAL(18, 1) AS held_back
FROM (SELECT 'payment' AS basis, * FROM {sql.statement(f"({members_sql.PAYMENT_CUTOFF})")}
      UNION ALL
      SELECT 'reconciliation', * FROM {sql.statement(f"({RECONCILIATION_CUTOFF})")}) cut
JOIN {sql.statement(sql.ledger(new_to="04-30"))} uncut
  ON uncut.org_id IS NOT DISTINCT FROM cut.org_id"""

RENEWAL_INVOICE_RUNS = f"""
WITH advance AS (
    SELECT year(create_date)::INT AS year, create_date::DATE AS day,
           count(*) OVER (PARTITION BY year) AS advance_invoices
    FROM membership_lines
    WHERE {sql.IS_MEMBERSHIP_PRODUCT} AND date_from = make_date(year + 1, 1, 1)
    QUALIFY 50 * count(*) OVER (PARTITION BY day) >= advance_invoices)
SELECT year, advance_invoices, count(*) AS bulk_invoices,
       min(day) AS first_day, max(day) AS last_day, min(day) - 1 AS renewal_to
FROM advance GROUP BY ALL"""

PAYMENT_MATCHING = """
SELECT l.id AS line_id, partner, count(m.id) AS entries,
       coalesce(sum(credit), 0)::DECIMAL(18, 2) AS received,
       if(state = 'paid', member_price, 0)::DECIMAL(18, 2) AS expected,
       CASE WHEN entries = 0 THEN 'no_entries' WHEN expected IS NULL THEN 'no_price'
            ELSE ['short', 'settled', 'excess'][sign(received - expected) + 2] END AS status
FROM membership_lines l LEFT JOIN (SELECT DISTINCT * FROM move_lines) m ON m.line_id = l.id
WHERE m.id IS NOT NULL OR (state = 'paid' AND l.create_date >= TIMESTAMP '2017-11-01')
GROUP BY l.id, partner, state, member_price"""
