"""DuckDB SQL implementation of the counting rules, shared by the ``*_sql`` modules.

Queries are parenthesised subqueries over views named after the source tables. Dates and codes
are hard-coded rather than imported, so that bugs in the library do not propagate here.
"""

IS_MEMBERSHIP_PRODUCT = (
    "membership_id IN (SELECT id FROM products WHERE membership_product)"
)
IS_ELIGIBLE = "active IS NOT NULL AND (active OR inactive_id IS NULL OR inactive_id IN (0, 2, 11))"
EARNS_REMITTANCE = "(cohort = 'renewal' OR recruiter_name = 'unknown')"
LINES_AS_OF_APRIL_RUN = """(
    FROM membership_lines WHERE create_date IS NULL OR create_date < TIMESTAMP '2019-05-23')"""
STATEMENT_COLUMNS = "org_id, org_name, members, remittance, recruited, bonus, total"


def paid(lines: str = "membership_lines") -> str:
    """Build a subquery that selects paid membership lines."""
    return f"(FROM {lines} WHERE state = 'paid' AND {IS_MEMBERSHIP_PRODUCT})"


def first_paid(lines: str = "membership_lines") -> str:
    """Build a subquery for the start date of each member's earliest paid line."""
    return f"""(
        SELECT partner AS member_id, min(date_from) AS first_paid
        FROM {paid(lines)} WHERE partner IS NOT NULL GROUP BY partner)"""


def covers_year(year: int | str) -> str:
    """Build a predicate that checks whether a line covers ``year``."""
    return (
        f"date_from <= make_date({year}, 8, 31) AND date_to > make_date({year}, 1, 1)"
    )


def _round_rate(rate_expr: str) -> str:
    # Use TRY_CAST: DuckDB may push this below a join and evaluate unused, out-of-range rates.
    return f"TRY_CAST(round({rate_expr}, 1) AS DECIMAL(3, 1))"


def organisations(partners: str = "partners") -> str:
    """Build a subquery for each partner's branch, recruiter and umbrella, with their rates."""
    return f"""(
        WITH everyone AS (FROM {partners}),
        linked AS (
            SELECT member.id AS member_id,
                   coalesce(chosen.id, usual.id) AS branch,
                   coalesce(chosen.name, usual.name, 'unknown') AS branch_name,
                   member.recruiting_organisation_id AS recruiter,
                   if(member.organisation_type_id = 1, member.partner_up_id, NULL) AS own_parent
            FROM everyone member
            LEFT JOIN everyone chosen ON chosen.id = member.department_choice_id
            LEFT JOIN everyone usual ON usual.id = member.department_id)
        SELECT member_id,
               coalesce(b.id, 0) AS branch_id,
               branch_name,
               {_round_rate("if(b.id IS NULL, 0, b.remittance_exist_member)")} AS branch_rate,
               coalesce(r.id, 0) AS recruiter_id,
               coalesce(r.name, 'unknown') AS recruiter_name,
               {_round_rate("coalesce(r.remittance_new_member, 0)")} AS bonus_rate,
               coalesce(b.partner_up_id, u.id, 0) AS umbrella_id,
               coalesce(u.name, if(b.id IS NULL, 'unknown', '')) AS umbrella_name,
               {_round_rate("coalesce(u.remittance_exist_member, 0)")} AS umbrella_rate
        FROM linked
        LEFT JOIN everyone b ON b.id = linked.branch
        LEFT JOIN everyone r ON r.id = linked.recruiter
        LEFT JOIN everyone u ON u.id = if(b.id IS NULL, own_parent, b.partner_up_id))"""


def build_ledgers_sql(
    runs: str,
    partners: str = "partners",
    lines: str = "membership_lines",
    joined: str = "first_paid",
    renewing_state: str = "state = 'paid'",
) -> str:
    """Build a ledger subquery for all ``runs`` (``run``, ``year``, ``new_to``, ``tenure``)."""
    return f"""(
        WITH runs AS (FROM {runs}),
        renewing AS (
            SELECT DISTINCT run, partner AS member_id, true AS renews
            FROM {lines} JOIN runs ON {covers_year("year")}
            WHERE ({renewing_state}) AND {IS_MEMBERSHIP_PRODUCT}),
        classified AS (
            SELECT *, CASE WHEN {joined} BETWEEN make_date(year, 1, 1) AND new_to THEN 'new'
                           WHEN renews AND membership_start < tenure THEN 'renewal' END AS cohort
            FROM (SELECT id AS member_id, * FROM {partners}, runs WHERE {IS_ELIGIBLE})
            LEFT JOIN {first_paid(lines)} USING (member_id)
            LEFT JOIN renewing USING (run, member_id))
        SELECT run, member_id, branch_id, branch_name, branch_rate,
               if(cohort = 'new', member_id, NULL) AS new_member_id,
               recruiter_id, recruiter_name, bonus_rate, umbrella_id, umbrella_name, umbrella_rate,
               zip AS postcode, create_date::DATE AS created_date, membership_start AS start_date,
               membership_pay_date AS pay_date, cohort, active
        FROM classified JOIN {organisations(partners)} USING (member_id)
        WHERE cohort IS NOT NULL)"""


def ledger(
    year: int = 2019, new_to: str = "12-31", tenure: str = "07-01", **rules: str
) -> str:
    """Build a single-run ledger subquery, forwarding ``rules`` to ``build_ledgers_sql``."""
    run_sql = f"""(SELECT 1 AS run, {year} AS year,
        DATE '{year}-{new_to}' AS new_to, DATE '{year - 1}-{tenure}' AS tenure)"""
    return f"(SELECT * EXCLUDE (run) FROM {build_ledgers_sql(run_sql, **rules)})"


def build_roster_sql(partners: str = "partners") -> str:
    """Build a subquery that selects active branches and umbrellas."""
    return f"""(
        SELECT if(organisation_type_id = 7, 2, 1) AS tier, id AS org_id, name AS org_name
        FROM {partners}
        WHERE active
          AND (organisation_type_id = 7 OR (organisation_type_id = 1 AND id <> 254827)))"""


def build_roster_totals_sql(
    entries: str,
    runs: str,
    partners: str = "partners",
    base: str = EARNS_REMITTANCE,
    bonus_key: str = "name",
    bonus_tiers: str = "1, 2",
) -> str:
    """Build a subquery for full-roster totals per run; ``entries`` needs a ``run`` column."""
    return f"""(
        WITH entries AS (FROM {entries}),
        as_branch AS (
            SELECT run, branch_id AS org_id, 1 AS tier, count(*) AS n, sum(branch_rate) AS euros
            FROM entries WHERE {base} GROUP BY run, branch_id),
        as_umbrella AS (
            SELECT run, umbrella_id AS org_id, count(*) AS n, sum(umbrella_rate) AS euros
            FROM entries WHERE {base} GROUP BY ALL),
        as_recruiter AS (
            SELECT run, recruiter_{bonus_key} AS org_{bonus_key},
                   count(*) AS n, sum(bonus_rate) AS euros
            FROM entries WHERE cohort = 'new' GROUP BY ALL)
        SELECT run, tier, org_id, org_name,
               coalesce(u.n, b.n, 0) AS members,
               coalesce(u.euros, if(b.n IS NULL, 0, b.euros))::DECIMAL(18, 1) AS remittance,
               if(tier IN ({bonus_tiers}), coalesce(r.n, 0), 0) AS recruited,
               if(tier IN ({bonus_tiers}), coalesce(r.euros, 0), 0)::DECIMAL(18, 1) AS bonus,
               coalesce(remittance + bonus, 0)::DECIMAL(18, 1) AS total
        FROM (SELECT run, listed.* FROM {build_roster_sql(partners)} listed, {runs})
        LEFT JOIN as_branch b USING (run, org_id, tier)
        LEFT JOIN as_umbrella u USING (run, org_id)
        LEFT JOIN as_recruiter r USING (run, org_{bonus_key}))"""


def build_statements_sql(entries: str, runs: str, **rules: str) -> str:
    """Build a subquery for each run's statement, including ``run`` and ``tier`` columns.

    ``rules`` are forwarded to ``build_roster_totals_sql``.
    """
    return f"""(
        WITH printed AS (
            FROM {build_roster_totals_sql(entries, runs, **rules)}
            WHERE org_name NOT IN ('unknown', 'no umbrella'))
        FROM printed
        UNION ALL BY NAME
        SELECT run, 3 AS tier, 'TOTAL' AS org_name,
               sum(remittance)::DECIMAL(18, 1) AS remittance,
               sum(bonus)::DECIMAL(18, 1) AS bonus, sum(total)::DECIMAL(18, 1) AS total
        FROM {runs} LEFT JOIN printed USING (run) GROUP BY run)"""


def wrap_as_single_run(entries: str) -> tuple[str, str]:
    """Return the ``entries`` and ``runs`` subqueries for a single ledger."""
    return f"(SELECT 1 AS run, * FROM {entries})", "(SELECT 1 AS run)"


def statement(entries: str, **rules: str) -> str:
    """Build the statement subquery for a single ledger."""
    return f"(SELECT {STATEMENT_COLUMNS} FROM {build_statements_sql(*wrap_as_single_run(entries), **rules)})"


def difference(later: str, earlier: str) -> str:
    """Build a subquery subtracting two statements, with ``in_later`` and ``in_earlier`` flags."""
    measure_types = {
        "members": "BIGINT",
        "remittance": "DECIMAL(18, 1)",
        "recruited": "BIGINT",
        "bonus": "DECIMAL(18, 1)",
        "total": "DECIMAL(18, 1)",
    }
    delta_columns = ", ".join(
        f"(coalesce(l.{name}, 0) - coalesce(e.{name}, 0))::{sql_type} AS {name}"
        for name, sql_type in measure_types.items()
    )
    return f"""(
        SELECT coalesce(l.org_id, e.org_id) AS org_id, coalesce(l.org_name, e.org_name) AS org_name,
               {delta_columns}, l.org_name IS NOT NULL AS in_later, e.org_name IS NOT NULL AS in_earlier
        FROM {later} l FULL JOIN {earlier} e ON l.org_id IS NOT DISTINCT FROM e.org_id)"""


def build_cdc_merge_sql(table: str, changes: str) -> str:
    """Build a subquery that applies the latest change per id to ``table``."""
    return f"""(
        FROM {table} WHERE id NOT IN (SELECT id FROM {changes})
        UNION ALL BY NAME
        SELECT DISTINCT * EXCLUDE (change_id, changed_at, op)
        FROM {changes} edit
        WHERE op <> 'delete' AND NOT EXISTS (
            FROM {changes} later
            WHERE later.id = edit.id
              AND (later.changed_at, later.change_id) > (edit.changed_at, edit.change_id)))"""


PAID = paid()
FIRST_PAID = first_paid()
ORGANISATIONS = organisations()
ELIGIBLE_IDS = f"(SELECT id FROM partners WHERE {IS_ELIGIBLE})"
LEDGER = ledger()
STATEMENT = statement(LEDGER)

# Each partner's branch, and each paying member's covered years through 2019.
BRANCHES = f"(SELECT member_id, branch_id FROM {ORGANISATIONS})"
COVERED_YEARS = f"""(
    SELECT DISTINCT partner AS member_id, year::INT AS year
    FROM (SELECT *, unnest(range(year(date_from), 2020)) AS year FROM {PAID})
    WHERE partner IS NOT NULL AND {covers_year("year")})"""
