"""What-if runs with a custom year, date bounds and rules, stored separately from payout runs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duesbook.operators.ledger import as_groups, build_ledgers
from duesbook.operators.organisations import PartnerLookup
from duesbook.operators.runs import explode_variants
from duesbook.operators.statement import sort_statement, statement_from_groups
from duesbook.period import APRIL, DECEMBER, REPORT_YEAR, Period, add_months
from duesbook.rules import (
    BRANCH_TIER,
    DEFAULT_COUNTING_RULES,
    DEFAULT_STATEMENT_RULES,
    BonusMatch,
    CountingRules,
    NewMemberBasis,
    RemittanceBase,
    RenewalCriterion,
    Run,
    StatementRules,
)
from duesbook.sources import schemas
from duesbook.sources.schemas import INT, TEXT, prepend_columns, build_schema
from duesbook.sources.store import ResultStore, StoredTable
from duesbook.sources.tables import Snapshot, read_snapshot

# Legacy and experimental rule names, mapped to their counting or statement rule overrides.
COUNTING_TRIALS = {
    "period_window": {"renewal_test": RenewalCriterion.PERIOD_WINDOW},
    "late_cancellations": {"late_cancellations": True},
    "first_line_cutoff": {"first_line_cutoff": True},
    "new_by_creation": {"new_by": NewMemberBasis.CREATION},
    "renewals_only": {"remittance_base": RemittanceBase.RENEWALS},
    "count_twice": {"remittance_base": RemittanceBase.EVERYBODY},
}
STATEMENT_TRIALS = {
    "bonus_by_id": {"bonus_match": BonusMatch.ID},
    "branch_bonus_only": {"bonus_tiers": (BRANCH_TIER,)},
    "unknown_branch_row": {"unknown_branch_row": True},
}

_BY_NAME = build_schema(scenario=TEXT)
SCENARIO_LEDGER = StoredTable("scenarios/ledger", schemas.LEDGER, labels=_BY_NAME)
SCENARIO_STATEMENT = StoredTable(
    "scenarios/statement", schemas.TIERED_STATEMENT, labels=_BY_NAME
)
SCENARIO_SETTINGS = StoredTable(
    "scenarios/settings",
    prepend_columns(schemas.CALENDAR, rules=TEXT, year=INT, period=TEXT),
    labels=_BY_NAME,
)


@dataclass(frozen=True)
class Scenario:
    """A named run configuration: a period with its counting and statement rules."""

    name: str
    period: Period
    counting: CountingRules = DEFAULT_COUNTING_RULES
    statement: StatementRules = DEFAULT_STATEMENT_RULES

    def __post_init__(self):
        if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            raise ValueError(
                f"Scenario {self.name!r} must be named by letters, digits, _ and -"
            )

    def with_rules(self, *names: str) -> Scenario:
        """Return a copy with the named ``COUNTING_TRIALS`` and ``STATEMENT_TRIALS`` enabled."""
        valid_names = [*COUNTING_TRIALS, *STATEMENT_TRIALS]
        counting = self.counting
        statement = self.statement
        for name in names:
            if name not in valid_names:
                raise ValueError(
                    f"Unknown rule {name!r}: expected one of {', '.join(valid_names)}"
                )
            counting = replace(counting, **COUNTING_TRIALS.get(name, {}))
            statement = replace(statement, **STATEMENT_TRIALS.get(name, {}))
        return replace(self, counting=counting, statement=statement)

    @property
    def run(self) -> Run:
        """The ``Run`` used to compute and store this scenario."""
        return Run(self.period, self.counting, {"scenario": self.name})


# A July-to-June reporting year, and the renewal windows trialled in 2017.
TRIED_SCENARIOS = (
    Scenario(
        "shifted_year", Period.spanning(date(2018, 7, 1), date(2019, 6, 30), APRIL)
    ),
    Scenario(
        "april_range", Period.of(2017, APRIL).with_bounds(renewal_to=date(2017, 4, 30))
    ).with_rules("period_window"),
    Scenario(
        "december_range",
        Period.of(2017, DECEMBER).with_bounds(renewal_to=date(2017, 11, 3)),
    ).with_rules("period_window"),
    Scenario(
        "combined", Period.of(2017, DECEMBER).with_bounds(renewal_from=5)
    ).with_rules("period_window", "late_cancellations", "first_line_cutoff"),
)


def run_scenarios(
    snapshot: Snapshot, scenarios: Sequence[Scenario], store: ResultStore
) -> DataFrame:
    """Store each scenario's settings, ledger and statement, scanning the lines only once."""
    runs = [scenario.run for scenario in scenarios]
    lookup = PartnerLookup(snapshot.partners)
    settings = explode_variants(
        store.spark.range(1, numPartitions=1),
        list(map(_get_scenario_settings, scenarios)),
    )
    with store.publish() as txn:
        txn.write_runs(SCENARIO_SETTINGS, settings, runs)
        txn.write_runs(
            SCENARIO_LEDGER, build_ledgers(snapshot, runs, directory=lookup), runs
        )

        runs_by_rules, statements = defaultdict(list), []
        for scenario in scenarios:
            runs_by_rules[scenario.counting.remittance_base, scenario.statement].append(
                scenario.run
            )
        for (_, rules), run_batch in runs_by_rules.items():
            groups = as_groups(
                txn.read_runs(SCENARIO_LEDGER, run_batch), run_batch[0].rules
            )
            labels = [run.labels for run in run_batch]
            statements.append(
                statement_from_groups(groups, lookup.partners, rules, labels)
            )
        txn.write_runs(
            SCENARIO_STATEMENT, reduce(DataFrame.unionByName, statements), runs
        )
    return sort_statement(store.read_runs(SCENARIO_STATEMENT, runs), ["scenario"])


def scenario_run(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    period: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    bounds: Sequence[str] = (),
    rules: Sequence[str] = (),
    store_dir: str | None = None,
) -> DataFrame:
    """Run a scenario and return its stored statement; without a name, run ``TRIED_SCENARIOS``.

    Period bounds are derived from ``first_day`` (default: the start of the report year) and
    ``last_day`` (default: the end of the 12 months from ``first_day``). Each entry in ``bounds``
    overrides one bound with a date (``renewal_to=2017-11-03``) or a month offset
    (``renewal_from=5``). Valid ``rules`` are period_window, late_cancellations,
    first_line_cutoff, new_by_creation, renewals_only, count_twice, bonus_by_id, branch_bonus_only
    and unknown_branch_row.
    """
    scenarios = TRIED_SCENARIOS
    if name is not None:
        first_day = first_day or date(REPORT_YEAR, 1, 1)
        last_day = last_day or add_months(first_day, 12) - timedelta(days=1)
        base_period = Period.spanning(
            first_day, last_day, DECEMBER if period is None else period
        )
        adjusted_period = base_period.with_bounds(**dict(map(_parse_bound, bounds)))
        scenarios = [Scenario(name, adjusted_period).with_rules(*rules)]
    elif period or first_day or last_day or bounds or rules:
        raise ValueError("A scenario of your own needs a name to be stored under")
    snapshot = read_snapshot(spark, data_dir, check=True)
    return run_scenarios(snapshot, scenarios, ResultStore(spark, store_dir))


def _parse_bound(setting: str) -> tuple[str, date | int]:
    bound, _, value = setting.partition("=")
    return bound, (
        int(value)
        if re.fullmatch(r"[-+]?\d{1,3}", value)
        else date.fromisoformat(value)
    )


def _get_scenario_settings(scenario: Scenario) -> dict[str, object]:
    rules = asdict(scenario.counting) | asdict(scenario.statement)
    rules_json = json.dumps(rules, default=lambda enum_member: enum_member.value)
    return {**scenario.run.labels, "rules": rules_json, **scenario.period.calendar}
