"""DuckDB reference queries for the jobs in ``scenarios``."""

from duesbook.plans import rules_sql as sql


def _build_scenario_statement_sql(
    name: str, new_from: str, new_to: str, tenure_cutoff: str, renewal_ids_sql: str
) -> str:
    classified_members = f"""(
        SELECT *, CASE WHEN first_paid BETWEEN DATE '{new_from}' AND DATE '{new_to}' THEN 'new'
                       WHEN membership_start < DATE '{tenure_cutoff}' AND member_id IN ({renewal_ids_sql})
                       THEN 'renewal' END AS cohort
        FROM (SELECT id AS member_id, membership_start FROM partners WHERE {sql.IS_ELIGIBLE})
        LEFT JOIN {sql.FIRST_PAID} USING (member_id)
        JOIN {sql.ORGANISATIONS} USING (member_id))"""
    ledger = f"(FROM {classified_members} WHERE cohort IS NOT NULL)"
    return f"SELECT '{name}' AS scenario, * FROM {sql.statement(ledger)}"


def _build_payers_sql(condition: str) -> str:
    return f"SELECT partner FROM {sql.PAID} WHERE {condition}"


_COMBINED = f"""
    SELECT partner FROM membership_lines
    WHERE {sql.IS_MEMBERSHIP_PRODUCT} AND date_from BETWEEN '2017-06-01' AND '2017-11-30'
      AND (state = 'paid' OR (state = 'canceled' AND year(date_cancel) > 2017))
    GROUP BY partner HAVING min(date_from) <= '2017-08-31'"""

SCENARIO_RUN = " UNION ALL ".join(
    [
        _build_scenario_statement_sql(
            "shifted_year",
            "2018-07-01",
            "2018-10-30",
            "2018-01-01",
            _build_payers_sql("date_from <= '2019-02-28' AND date_to > '2018-07-01'"),
        ),
        _build_scenario_statement_sql(
            "april_range",
            "2017-01-01",
            "2017-04-30",
            "2016-07-01",
            _build_payers_sql("date_from <= '2017-04-30' AND date_to > '2017-01-01'"),
        ),
        _build_scenario_statement_sql(
            "december_range",
            "2017-01-01",
            "2017-12-31",
            "2016-07-01",
            _build_payers_sql("date_from BETWEEN '2017-05-01' AND '2017-11-03'"),
        ),
        _build_scenario_statement_sql(
            "combined", "2017-01-01", "2017-12-31", "2016-07-01", _COMBINED
        ),
    ]
)
