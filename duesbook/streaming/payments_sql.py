"""DuckDB reference queries for the final results of the jobs in ``payments``."""

from duesbook.plans import rules_sql as sql

STREAM_DAILY_PAYMENTS = f"""
SELECT m.create_date::DATE AS day, coalesce(b.branch_id, 0) AS branch_id, count(*) AS entries,
       sum(if(credit > 0, credit, 0))::DECIMAL(18, 2) AS received,
       sum(if(credit < 0, -credit, 0))::DECIMAL(18, 2) AS refunded
FROM (SELECT DISTINCT * FROM move_lines) m
LEFT JOIN membership_lines l ON l.id = m.line_id
LEFT JOIN {sql.BRANCHES} b ON b.member_id = l.partner
WHERE m.create_date IS NOT NULL
GROUP BY ALL"""

STREAM_PAYMENT_MATCHES = """
SELECT l.id AS line_id, l.create_date AS billed_at, count(m.id) AS payments,
       coalesce(sum(credit), 0)::DECIMAL(18, 2) AS received, min(m.create_date) AS first_payment,
       payments = 0 AND l.create_date + INTERVAL 1080 HOUR < TIMESTAMP '2020-02-01' AS overdue
FROM membership_lines l
LEFT JOIN (SELECT DISTINCT * FROM move_lines WHERE credit > 0) m
       ON m.line_id = l.id
      AND m.create_date BETWEEN l.create_date AND l.create_date + INTERVAL 1080 HOUR
WHERE l.create_date >= TIMESTAMP '2017-11-01'
GROUP BY l.id, l.create_date"""
