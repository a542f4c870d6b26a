"""DuckDB reference queries for the jobs in ``quality``. Matching uses pairwise comparison."""

from duesbook.plans import rules_sql as sql


def _normalize_text(expr: str) -> str:
    return f"nullif(trim(regexp_replace(lower({expr}), ' +', ' ', 'g'), ' '), '')"


def _unknown(column: str, table: str = "partners") -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {table}))"


_PERSONS = f"""(
    SELECT id, {_normalize_text("name")} AS name, nullif(replace(lower(zip), ' ', ''), '') AS zip,
           if(contains(email, '@'), {_normalize_text("email")}, NULL) AS email
    FROM partners WHERE organisation_type_id IS NULL)"""

_MATCHES = f"""(
    SELECT a.id AS a, b.id AS b FROM {_PERSONS} a JOIN {_PERSONS} b USING (email)
    WHERE a.id <> b.id
    UNION
    SELECT a.id, b.id FROM {_PERSONS} a JOIN {_PERSONS} b USING (name, zip) WHERE a.id <> b.id)"""

_FOREIGN_KEY_COLUMNS = (
    "department_id",
    "department_choice_id",
    "recruiting_organisation_id",
    "partner_up_id",
)

_CHECKS = {
    "partners": {
        "null_active": "active IS NULL",
        "unknown_reason": f"inactive_id <> 0 AND {_unknown('inactive_id', 'inactive_reasons')}",
        "unknown_organisation": " OR ".join(map(_unknown, _FOREIGN_KEY_COLUMNS)),
        "branch_without_rate": "organisation_type_id = 1 AND remittance_exist_member IS NULL",
        "rate_out_of_range": (
            "greatest(abs(remittance_exist_member), abs(remittance_new_member)) >= 99.95"
        ),
    },
    "membership_lines": {
        "no_partner": f"partner IS NULL OR {_unknown('partner')}",
        "no_product": f"membership_id IS NULL OR {_unknown('membership_id', 'products')}",
        "null_date": "date_from IS NULL OR date_to IS NULL",
        "reversed_dates": "date_to < date_from",
        "repeated_line": """id NOT IN (SELECT min(id) FROM membership_lines
            GROUP BY partner, membership_id, state, date_from, date_to)""",
    },
    "products": {"null_flag": "membership_product IS NULL"},
    "inactive_reasons": {"null_name": "name IS NULL"},
}

LOAD_SOURCE_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS rows_checked,
               count(*) FILTER ({failure_condition}) AS rows_failed
        FROM {table}"""
    for table, checks in _CHECKS.items()
    for check_name, failure_condition in checks.items()
)

INACTIVE_REASON_COUNTS = """
WITH archived AS (SELECT coalesce(inactive_id, 0) AS reason FROM partners WHERE NOT active)
SELECT reason_id, name, id IS NOT NULL AS listed,
       (SELECT count(*) FROM archived WHERE reason = reason_id) AS partners,
       reason_id IN (0, 2, 11) AS accepted
FROM (SELECT id AS reason_id FROM inactive_reasons UNION FROM archived)
LEFT JOIN inactive_reasons ON id = reason_id"""

_STORED_AND_DERIVED_DATES = " UNION ALL ".join(
    f"""SELECT id AS member_id, '{field}' AS field, {field} AS stored_date,
               (SELECT {agg_expr} FROM membership_lines
                WHERE partner = p.id AND {sql.IS_MEMBERSHIP_PRODUCT}) AS derived_date
        FROM partners p"""
    for field, agg_expr in {
        "membership_start": "min(date_from) FILTER (state = 'paid')",
        "membership_stop": "max(date_to) FILTER (state = 'paid')",
        "membership_end": "max(date_to)",
        "membership_cancel": "max(date_cancel)",
    }.items()
)

MEMBERSHIP_FIELD_DRIFT = f"""
SELECT *, (stored_date - derived_date)::INT AS days_off
FROM ({_STORED_AND_DERIVED_DATES}) WHERE stored_date IS DISTINCT FROM derived_date"""

OVERLAPPING_PAID_LINES = f"""
WITH usable AS (FROM {sql.PAID} WHERE partner IS NOT NULL AND date_from <= date_to),
spans AS (SELECT partner, date_from, date_to, count(*) AS copies FROM usable GROUP BY ALL),
pairs AS (
    SELECT partner, a.date_from, a.date_to,
           b.copies - (a.date_from = b.date_from AND a.date_to = b.date_to)::INT AS lines,
           greatest(a.date_from, b.date_from) AS since, least(a.date_to, b.date_to) + 1 AS until
    FROM spans a JOIN spans b USING (partner)
    WHERE since < until AND lines > 0),
measured AS (
    SELECT *, greatest(0, until - greatest(since, max(until) OVER (
        PARTITION BY partner, date_from, date_to ORDER BY since, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS further_days
    FROM pairs)
SELECT id AS line_id, partner, date_from, date_to, other_lines, shared_days
FROM usable JOIN (
    SELECT partner, date_from, date_to,
           sum(lines)::BIGINT AS other_lines, sum(further_days)::INT AS shared_days
    FROM measured GROUP BY ALL) USING (partner, date_from, date_to)"""

NAMESAKE_ORGANISATIONS = f"""
SELECT id AS org_id, name AS org_name,
       min(id) OVER (PARTITION BY folded) AS group_id,
       count(*) OVER (PARTITION BY folded) AS group_size,
       count(*) OVER (PARTITION BY name) - 1 AS exact_namesakes
FROM (SELECT *, {_normalize_text("nfc_normalize(name)")} AS folded FROM partners)
WHERE folded IS NOT NULL
  AND (organisation_type_id IS NOT NULL OR id IN (SELECT recruiting_organisation_id FROM partners))
QUALIFY group_size > 1"""

# DuckDB's levenshtein counts bytes, so single-character edits are checked at each position instead.
SIMILAR_MEMBER_PAIRS = f"""
SELECT id_a, id_b, (x <> y)::INT AS distance
FROM (SELECT a.id AS id_a, b.id AS id_b, a.name AS x, b.name AS y
      FROM {_PERSONS} a JOIN {_PERSONS} b USING (zip)
      WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 1
        AND levenshtein(a.name, b.name) <= 4)
WHERE list_bool_or([
    left(x, i) = left(y, i) AND (
        substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
        OR substr(x, i + 1) = substr(y, i + 2))
    FOR i IN range(length(x) + 1)])"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE matched AS MATERIALIZED {_MATCHES},
reach(a, b) AS (
    FROM matched UNION SELECT reach.a, matched.b FROM reach JOIN matched ON matched.a = reach.b)
SELECT a AS member_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a"""

REPEAT_RECRUIT_BONUSES = f"""
SELECT l.member_id, recruiter_id, bonus_rate, count(*) AS matches,
       first(former.member_id ORDER BY first_paid, former.member_id) AS earlier_id,
       min(first_paid) AS earlier_first_paid
FROM {sql.LEDGER} l
JOIN {_MATCHES} m ON m.a = l.member_id
JOIN {sql.FIRST_PAID} former ON former.member_id = m.b
WHERE cohort = 'new' AND bonus_rate > 0 AND year(first_paid) < 2019
GROUP BY ALL"""
