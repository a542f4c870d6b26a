"""Add the constants of one or more runs as literal columns, avoiding a join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get, inline, lit, struct

from duesbook.period import BOUNDS, FIRST_DAY, PERIODS, Period, validate_period
from duesbook.rules import Run


def label_names(runs: Sequence[Run]) -> list[str]:
    """Return the label column names, validating that they uniquely identify each run."""
    names = list(runs[0].labels)
    if any(list(run.labels) != names for run in runs):
        raise ValueError("Runs that share a pass must use the same label names")
    if len({tuple(run.labels.values()) for run in runs}) < len(runs):
        raise ValueError("Runs that share a pass must have different labels")
    return names


def with_labels(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Add the label columns of the run identified by each row's ``run_index``."""
    labels = {
        name: _as_column([run.labels[name] for run in runs])
        for name in label_names(runs)
    }
    return df.withColumns(
        {name: get(values, "run_index") for name, values in labels.items()}
    )


def _as_column(value: object) -> Column:
    # PySpark cannot convert a Python date before the year 1000, which a mistyped year can produce.
    return expr(f"DATE '{value}'") if isinstance(value, date) else lit(value)


def explode_variants(
    df: DataFrame, variants: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Repeat each row once per variant, adding that variant's constants or expressions."""
    if len(variants) == 1:
        return df.withColumns(
            {name: _as_column(value) for name, value in variants[0].items()}
        )
    structs = [
        struct(*(_as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    passthrough_columns = [name for name in df.columns if name not in variants[0]]
    return df.select(*passthrough_columns, inline(array(*structs)))


def with_period_columns(df: DataFrame, period: Period) -> DataFrame:
    """Add the period's year, name and bounds to every row."""
    bounds = {bound: getattr(period, bound) for bound in BOUNDS}
    return explode_variants(df, [period.labels | bounds])


def build_period_calendar(
    years: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return one row per ``year`` and period, with that period's date bounds."""

    def build_bound_column(name: str, period: str) -> Column:
        anchor, offsets = BOUNDS[name]
        anchor_date = (
            "make_date(year, 1, 1)"
            if anchor == FIRST_DAY
            else "make_date(year, 12, 31)"
        )
        return expr(f"add_months({anchor_date}, {offsets[period]})")

    return explode_variants(
        years,
        [
            {
                "period": validate_period(period),
                **{name: build_bound_column(name, period) for name in BOUNDS},
            }
            for period in periods
        ],
    )
