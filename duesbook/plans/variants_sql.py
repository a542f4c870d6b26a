"""DuckDB SQL equivalents of the jobs in ``variants``."""

from duesbook.plans import members_sql
from duesbook.plans import rules_sql as sql

_LATE_CANCELLATION = (
    "state = 'paid' OR (state = 'canceled' AND year(date_cancel) > 2019)"
)
_CREATION_DATE_EXPR = "coalesce(create_date::DATE, membership_start)"


def _build_december_predicate(start_date: str, end_date: str) -> str:
    return f"date_from BETWEEN DATE '{start_date}' AND DATE '{end_date}'"


def _build_april_predicate(year: int, start_date: str) -> str:
    return f"""date_to > DATE '{year}-01-01'
        AND ({_build_december_predicate(start_date, f"{year}-08-31")} OR date_from <= DATE '{year}-01-01')"""


def _build_candidates_sql(predicate: str) -> str:
    return f"""(
        SELECT partner AS member_id, min(date_from) AS first_from
        FROM {sql.PAID} WHERE {predicate} AND partner IN {sql.ELIGIBLE_IDS} GROUP BY partner)"""


_WINDOW_PREDICATES = {
    "APR": _build_april_predicate(2019, "2018-09-01"),
    "DEC": _build_december_predicate("2019-05-01", "2019-11-30"),
}

NEW_MEMBERS_BY_CREATION = f"""
SELECT id AS member_id, {_CREATION_DATE_EXPR} AS joined
FROM partners WHERE {sql.IS_ELIGIBLE} AND year(joined) = 2019"""

RENEWALS_BY_PERIOD_WINDOW = " UNION ALL ".join(
    f"SELECT '{period}' AS period, * FROM {_build_candidates_sql(predicate)}"
    for period, predicate in _WINDOW_PREDICATES.items()
)

PERIOD_OVERRIDES = " UNION ALL ".join(
    f"""SELECT '{scenario}' AS scenario, member_id,
               DATE '{start_date}' AS renewal_from, DATE '{end_date}' AS renewal_to, first_from
        FROM {_build_candidates_sql(predicate or _build_december_predicate(start_date, end_date))}"""
    for scenario, start_date, end_date, predicate in [
        (
            "april_start",
            "2016-11-18",
            "2017-08-31",
            _build_april_predicate(2017, "2016-11-18"),
        ),
        ("december_end", "2017-05-01", "2017-11-03", None),
        ("december_start", "2017-06-01", "2017-11-30", None),
    ]
)

RENEWALS_BY_FIRST_LINE_CUTOFF = f"""
SELECT * FROM {_build_candidates_sql(_WINDOW_PREDICATES["DEC"])} WHERE first_from <= DATE '2019-08-31'"""

RENEWALS_WITH_LATE_CANCELLATIONS = f"""
SELECT partner AS member_id, bool_and(state <> 'paid') AS by_cancellation
FROM membership_lines
WHERE {sql.IS_MEMBERSHIP_PRODUCT} AND {sql.covers_year(2019)} AND ({_LATE_CANCELLATION})
  AND partner IN (SELECT id FROM partners WHERE {sql.IS_ELIGIBLE} AND membership_start < '2018-07-01')
  AND partner NOT IN (SELECT member_id FROM ({members_sql.NEW_MEMBERS}))
GROUP BY partner"""

LINES_BY_PRODUCT_LIST = " UNION ALL ".join(
    f"""SELECT '{period}' AS period, id AS line_id, partner, membership_id, date_from, date_to
        FROM membership_lines
        WHERE state = 'paid' AND membership_id IN (2, 5, 6, 7, 205, 206, 207, 208) AND {predicate}"""
    for period, predicate in _WINDOW_PREDICATES.items()
)

RECRUITER_FALLBACK = f"""
SELECT member_id,
       coalesce((SELECT name FROM partners WHERE id = member.recruiting_organisation_id),
                (SELECT name FROM partners WHERE id = member.department_id),
                'unknown') AS recruiter_name,
       3::DECIMAL(3, 1) AS bonus_rate
FROM ({members_sql.NEW_MEMBERS}) JOIN partners member ON member.id = member_id"""

RENEWAL_ONLY_TOTALS = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {level}_id AS org_id, count(*) AS members,
               sum({level}_rate)::DECIMAL(18, 1) AS remittance
        FROM {sql.LEDGER} WHERE cohort = 'renewal' GROUP BY {level}_id"""
    for level in ("branch", "umbrella")
)

UMBRELLA_BY_MAPPING = f"""
SELECT member_id, branch_id, postcode,
       coalesce((SELECT m.umbrella_name FROM umbrella_mapping m
                 WHERE m.branch_id = l.branch_id
                   AND (m.excluded_postcode IS NULL OR m.excluded_postcode <> l.postcode)
                 ORDER BY m.priority, m.umbrella_name LIMIT 1), 'no umbrella') AS umbrella_name
FROM {sql.LEDGER} l"""

UMBRELLA_ID_BY_NAME = f"""
SELECT umbrella_name, umbrella_id, count(*) AS members, count(DISTINCT branch_id) AS branches
FROM ({UMBRELLA_BY_MAPPING}) LEFT JOIN umbrella_tariff USING (umbrella_name) GROUP BY ALL"""

UMBRELLA_RATE_BY_TARIFF = f"""
SELECT member_id, m.umbrella_name, t.umbrella_id,
       coalesce(t.rate, 0)::DECIMAL(3, 1) AS umbrella_rate,
       l.umbrella_id AS ledger_umbrella_id, l.umbrella_rate AS ledger_umbrella_rate
FROM {sql.LEDGER} l
JOIN ({UMBRELLA_BY_MAPPING}) m USING (member_id)
LEFT JOIN umbrella_tariff t ON t.umbrella_name = m.umbrella_name"""

_MAPPED_LEDGER = f"""(
    FROM (SELECT * EXCLUDE (umbrella_id, umbrella_name, umbrella_rate) FROM {sql.LEDGER})
    JOIN ({UMBRELLA_RATE_BY_TARIFF}) USING (member_id))"""

STATEMENT_WITH_MAPPED_UMBRELLAS = f"SELECT * FROM {sql.statement(_MAPPED_LEDGER)}"

UNKNOWN_BRANCH_BUCKET = f"""
SELECT * FROM {sql.STATEMENT}
UNION ALL
SELECT 0, 'unknown', count(*), 0, 0, 0, 0
FROM {sql.LEDGER} WHERE branch_id = 0 AND {sql.EARNS_REMITTANCE}"""

STATEMENT_BONUS_BY_ID = f"SELECT * FROM {sql.statement(sql.LEDGER, bonus_key='id')}"

_OVERRIDDEN_PARTNERS = """(
    SELECT p.* REPLACE (
        coalesce(o.remittance_exist_member, p.remittance_exist_member) AS remittance_exist_member,
        coalesce(o.remittance_new_member, 3) AS remittance_new_member)
    FROM partners p LEFT JOIN rate_overrides o ON o.org_id = p.id)"""

STATEMENT_WITH_OVERRIDES = f"""
SELECT * FROM {sql.statement(sql.ledger(tenure="09-01", partners=_OVERRIDDEN_PARTNERS))}"""

STATEMENT_BY_TIER = f"""
SELECT 'umbrellas_only' AS variant, * FROM {sql.STATEMENT}
WHERE org_id IN (SELECT id FROM partners WHERE organisation_type_id = 7)
UNION ALL
SELECT 'branch_bonus_only', * FROM {sql.statement(sql.LEDGER, bonus_tiers="1")}"""

_RULE_VERSIONS = " UNION ALL ".join(
    f"SELECT '{rule_name}' AS rule_name, * FROM {statement_sql}"
    for rule_name, statement_sql in {
        "current": sql.STATEMENT,
        "september_tenure": sql.statement(sql.ledger(tenure="09-01")),
        "renewals_only": sql.statement(sql.LEDGER, base="cohort = 'renewal'"),
        "count_twice": sql.statement(sql.LEDGER, base="true"),
        "late_cancellations": sql.statement(
            sql.ledger(renewing_state=_LATE_CANCELLATION)
        ),
        "new_by_creation": sql.statement(sql.ledger(joined=_CREATION_DATE_EXPR)),
    }.items()
)

RULE_VERSION_COMPARISON = f"""
WITH versions AS ({_RULE_VERSIONS})
SELECT v.*, (v.total - c.total)::DECIMAL(18, 1) AS difference
FROM versions v
JOIN versions c ON c.rule_name = 'current' AND c.org_id IS NOT DISTINCT FROM v.org_id"""
