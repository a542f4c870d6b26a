"""DuckDB reference queries for the jobs in ``payouts``."""

from duesbook.plans import rules_sql as sql

_APRIL_STATEMENT_AS_OF_RUN_DAY = sql.statement(
    sql.ledger(new_to="04-30", lines=sql.LINES_AS_OF_APRIL_RUN)
)

_ALL_PERIODS = f"""(
    SELECT year || period AS run, year, period, make_date(year - 1, 7, 1) AS tenure,
           if(period = 'APR', make_date(year, 4, 30), make_date(year, 12, 31)) AS new_to
    FROM (SELECT DISTINCT year(date_from)::INT AS year, unnest(['APR', 'DEC']) AS period
          FROM {sql.PAID} WHERE date_from IS NOT NULL))"""

REMITTANCE_STATEMENT = f"SELECT * FROM {sql.STATEMENT}"

MEMBER_LEDGER = f"SELECT * FROM {sql.LEDGER}"

APRIL_STATEMENT = f"SELECT * FROM {_APRIL_STATEMENT_AS_OF_RUN_DAY}"

SETTLEMENT_DELTA = f"""
SELECT {sql.STATEMENT_COLUMNS} FROM {sql.difference(sql.STATEMENT, _APRIL_STATEMENT_AS_OF_RUN_DAY)}"""

EXPORT_RESULTS = f"""
SELECT 2019 AS year, 'APR' AS period, * FROM {sql.ledger(new_to="04-30")}
UNION ALL
SELECT 2019, 'DEC', * FROM {sql.LEDGER}"""

STATEMENT_BACKFILL = f"""
SELECT year, period, {sql.STATEMENT_COLUMNS}
FROM {sql.build_statements_sql(sql.build_ledgers_sql(_ALL_PERIODS), _ALL_PERIODS)} JOIN {_ALL_PERIODS} USING (run)"""

PERIOD_CALENDAR = """
SELECT year, period,
       make_date(year, 1, 1) AS year_start,
       make_date(year, 12, 31) AS year_end,
       year_start AS new_from,
       if(period = 'APR', make_date(year, 4, 30), year_end) AS new_to,
       make_date(year, 8, 31) AS renewal_cutoff,
       make_date(year - 1, 7, 1) AS tenure_cutoff,
       if(period = 'APR', make_date(year - 1, 9, 1), make_date(year, 5, 1)) AS renewal_from,
       if(period = 'APR', renewal_cutoff, make_date(year, 11, 30)) AS renewal_to,
       make_date(year - 1, 6, 30) AS prior_midyear
FROM (SELECT DISTINCT year(date_from)::INT AS year, unnest(['APR', 'DEC']) AS period
      FROM membership_lines WHERE date_from IS NOT NULL)"""
