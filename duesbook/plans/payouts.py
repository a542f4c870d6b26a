"""Jobs that compute payouts and persist the results.

Each job writes to the result store in ``store_dir``, or to a new scratch directory if none is given.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duesbook.operators.changes import apply_diff, latest_per_key
from duesbook.operators.cohorts import paid_lines
from duesbook.operators.ledger import as_groups, build_ledger, build_ledgers
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.runs import build_period_calendar, explode_variants
from duesbook.operators.statement import (
    build_statement,
    build_statements,
    sort_statement,
    statement_from_groups,
    statement_from_ledger,
    subtract_statements,
)
from duesbook.period import APRIL, DECEMBER, PERIODS, REPORT_YEAR, Period
from duesbook.rules import (
    DEFAULT_COUNTING_RULES,
    DEFAULT_STATEMENT_RULES,
    CountingRules,
    Run,
    StatementRules,
)
from duesbook.sources import schemas
from duesbook.sources.exports import ExportFolder
from duesbook.sources.store import ResultStore, StoredTable
from duesbook.sources.tables import (
    SNAPSHOT_TABLES,
    Snapshot,
    read_snapshot,
    read_table,
    compute_source_fingerprint,
)

CALENDAR = StoredTable("calendar", schemas.CALENDAR)
LEDGER = StoredTable("ledger", schemas.LEDGER)
STATEMENT = StoredTable("statement", schemas.TIERED_STATEMENT)

# The other jobs write to separate tables so they cannot overwrite a run that has been paid out.
FIRST_LEDGER = StoredTable("current/ledger", schemas.LEDGER)
LEDGER_CHANGES = StoredTable(
    "current/ledger_changes",
    schemas.prepend_columns(schemas.LEDGER, revision=schemas.INT, action=schemas.TEXT),
    merge=lambda df: latest_per_key(df, ["member_id"], ["revision"]),
)
EXPORTED_LEDGER = StoredTable("export/ledger", schemas.LEDGER)
EXPORTED_STATEMENT = StoredTable("export/statement", schemas.TIERED_STATEMENT)
LEDGER_CSV = StoredTable("export/ledger_csv", schemas.LEDGER, "csv")
STATEMENT_CSV = StoredTable("export/statement_csv", schemas.STATEMENT, "csv")
BACKFILLED_STATEMENT = StoredTable("backfill/statement", schemas.TIERED_STATEMENT)
BACKFILL_PASS = StoredTable("backfill/pass", BACKFILLED_STATEMENT.labelled_schema)


@dataclass(frozen=True)
class StoredRun:
    """The stored results of one period. Reading a missing result raises ``MissingResultError``.

    Attributes:
        advance: whether this is the April advance that was paid out. It uses separate tables so
            that recomputing April cannot change the baseline for the December settlement.
    """

    store: ResultStore
    period: Period
    advance: bool = False

    def table(self, table: StoredTable) -> StoredTable:
        """Return the table to use for this run, prefixed with ``advance/`` for an advance."""
        return replace(table, name=f"advance/{table.name}") if self.advance else table

    @property
    def calendar(self) -> DataFrame:
        """A single row with the run's date bounds and its run day, if any."""
        return self.store.read_runs(self.table(CALENDAR), [self.period])

    @property
    def ledger(self) -> DataFrame:
        """The members counted in this run."""
        return self.store.read(self.table(LEDGER), self.period)

    @property
    def statement(self) -> DataFrame:
        """The amount owed to each organisation, in display order."""
        return sort_statement(self.store.read(self.table(STATEMENT), self.period))


def run_period(
    snapshot: Snapshot,
    run: StoredRun,
    counting: CountingRules = DEFAULT_COUNTING_RULES,
    rules: StatementRules = DEFAULT_STATEMENT_RULES,
) -> StoredRun:
    """Publish a run's calendar, ledger and statement together, overwriting any previous results.

    The statement is built from the persisted ledger, so the two are always consistent.
    """
    period = run.period
    partner_lookup = PartnerLookup(snapshot.partners)
    calendar = explode_variants(
        run.store.spark.range(1, numPartitions=1), [period.calendar]
    )
    ledger = build_ledgers(snapshot, [Run(period, counting)], directory=partner_lookup)
    with run.store.publish() as staging:
        staging.write(run.table(CALENDAR), calendar, period)
        staging.write(run.table(LEDGER), ledger, period)
        staged_ledger = staging.read(run.table(LEDGER), period)
        statement = statement_from_ledger(
            staged_ledger, partner_lookup.partners, counting, rules
        )
        staging.write(run.table(STATEMENT), statement, period)
    return run


def remittance_statement(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the amount owed to each branch and umbrella for a period, with a grand total.

    The calendar, ledger and statement are persisted and can be read through ``StoredRun``. An April
    run of this job has no run-day cutoff and does not modify the ``april_statement`` advance.
    """
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir, check=True)
    return run_period(
        snapshot, StoredRun(ResultStore(spark, store_dir), bounds)
    ).statement


def write_current_ledger(
    snapshot: Snapshot, period: Period, store: ResultStore
) -> DataFrame:
    """Overwrite the period's current ledger, clear its change log and return the stored ledger."""
    with store.publish() as staging:
        staging.write(FIRST_LEDGER, build_ledger(snapshot, period), period)
        staging.versions.pop(LEDGER_CHANGES.location(period), None)
    return store.read(FIRST_LEDGER, period)


def read_current_ledger(store: ResultStore, period: Period) -> DataFrame:
    """Read the base ledger written by ``member_ledger`` and apply all changes merged since."""
    base_ledger = store.read(FIRST_LEDGER, period)
    changes = store.read(LEDGER_CHANGES, period)
    return apply_diff(base_ledger, changes, "member_id")


def member_ledger(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str = DECEMBER,
    store_dir: str | None = None,
) -> DataFrame:
    """Build a period's ledger, which lists the members each branch is paid for.

    It is stored as the period's current ledger, which ``merge_ledger_changes`` keeps up to date.
    """
    bounds = Period.of(year, period)
    snapshot = read_snapshot(spark, data_dir, check=True)
    return write_current_ledger(snapshot, bounds, ResultStore(spark, store_dir))


def get_april_period_as_of(year: int, run_day: date | None = None) -> Period:
    """Return the April period as of ``run_day``, which defaults to 22 May."""
    return Period.of(year, APRIL, run_day or date(year, 5, 22))


def april_statement(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    run_day: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the April advance from lines entered by the run day and store it for settlement."""
    snapshot = read_snapshot(spark, data_dir, check=True)
    advance_run = StoredRun(
        ResultStore(spark, store_dir),
        get_april_period_as_of(year, run_day),
        advance=True,
    )
    return run_period(snapshot, advance_run).statement


def settle_december(snapshot: Snapshot, year: int, store: ResultStore) -> DataFrame:
    """Subtract the stored April advance from the full-year statement; fail if none is stored.

    April is never recomputed here, because late-arriving lines would overstate the amount paid.
    """
    april_run = StoredRun(store, Period.of(year, APRIL), advance=True)
    advance = store.read(april_run.table(STATEMENT), april_run.period)
    full_year = build_statement(snapshot, Period.of(year, DECEMBER))
    return sort_statement(subtract_statements(full_year, advance)).select(
        schemas.STATEMENT.names
    )


def settlement_delta(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the December payout: the full-year amount minus the April advance in ``store_dir``.

    If ``store_dir`` is omitted, April is first computed as of its run day into a new store.
    """
    snapshot = read_snapshot(spark, data_dir, check=True)
    store = ResultStore(spark, store_dir)
    if store_dir is None:
        run_period(
            snapshot, StoredRun(store, get_april_period_as_of(year), advance=True)
        )
    return settle_december(snapshot, year, store)


def export_results(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    period: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export the ledger and statement as Parquet and CSV, and return the ledger read from the CSV.

    Both periods are exported unless ``period`` is given. Files are partitioned by year and period
    in plain directories under ``<store_dir>/export``, so external tools can read them.
    """
    periods = [
        Period.of(year, name) for name in (PERIODS if period is None else [period])
    ]
    runs = [Run.for_period(bounds) for bounds in periods]
    snapshot = read_snapshot(spark, data_dir, check=True)
    export = ExportFolder(spark, store_dir)
    partner_lookup = PartnerLookup(snapshot.partners)
    ledgers = build_ledgers(snapshot, runs, directory=partner_lookup)
    with export.publish() as staging:
        staging.write_runs(EXPORTED_LEDGER, ledgers, periods)
        staged_ledgers = staging.read_runs(EXPORTED_LEDGER, periods)
        staging.write_runs(LEDGER_CSV, staged_ledgers, periods)

        labels = [run.labels for run in runs]
        statements = statement_from_groups(
            as_groups(staged_ledgers), partner_lookup.partners, labels=labels
        )
        staging.write_runs(EXPORTED_STATEMENT, statements, periods)
        for bounds in periods:
            staging.write(
                STATEMENT_CSV,
                sort_statement(staging.read(EXPORTED_STATEMENT, bounds)),
                bounds,
            )
    return export.read_runs(LEDGER_CSV, periods)


def _get_start_years(lines: DataFrame) -> DataFrame:
    return (
        lines.filter("date_from IS NOT NULL")
        .selectExpr("year(date_from) AS year")
        .distinct()
    )


def _build_periods(*years: int) -> list[Period]:
    return [Period.of(year, name) for year in years for name in PERIODS]


def statement_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    years_per_pass: int = 16,
) -> DataFrame:
    """Backfill statements for all past periods under the current rules, so years are comparable.

    Years are computed in batches, with one scan of the lines per batch. Each batch is persisted and
    then published year by year. An interrupted backfill skips completed batches and published years
    when it resumes. If any source file has changed, all years are recomputed.
    """
    snapshot = read_snapshot(spark, data_dir, check=True)
    store = ResultStore(spark, store_dir)
    fingerprint = compute_source_fingerprint(spark, data_dir, SNAPSHOT_TABLES)
    progress = store.notes.get("backfill")
    if not progress or progress["source"] != fingerprint:
        year_rows = _get_start_years(
            paid_lines(snapshot.lines, snapshot.products)
        ).collect()
        years = sorted(row.year for row in year_rows)
        progress = {"source": fingerprint, "years": years, "counted": 0, "published": 0}

    years = progress["years"]
    while (offset := progress["published"]) < len(years):
        with store.publish() as staging:
            if offset == progress["counted"]:
                runs = list(
                    map(
                        Run.for_period,
                        _build_periods(*years[offset : offset + years_per_pass]),
                    )
                )
                staging.write(BACKFILL_PASS, build_statements(snapshot, runs))
                progress = progress | {"counted": offset + years_per_pass}
            else:
                statements = staging.read(BACKFILL_PASS).filter(
                    col("year") == years[offset]
                )
                staging.write_runs(
                    BACKFILLED_STATEMENT, statements, _build_periods(years[offset])
                )
                progress = progress | {"published": offset + 1}
            staging.notes["backfill"] = progress
    return store.read_runs(BACKFILLED_STATEMENT, _build_periods(*years)).drop("tier")


def period_calendar(
    spark: SparkSession, data_dir: str, period: str | None = None
) -> DataFrame:
    """Return the date bounds of one or both periods for every year in which a line starts."""
    years = _get_start_years(read_table(spark, data_dir, "membership_lines"))
    return build_period_calendar(years, PERIODS if period is None else [period])
