"""The two reporting periods of a year and their date bounds."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import date

REPORT_YEAR = 2019
APRIL = "APR"
DECEMBER = "DEC"
PERIODS = (APRIL, DECEMBER)

FIRST_DAY, LAST_DAY = "year_start", "year_end"

# Maps each bound to its anchor date (year start or end) and its offset in months for each period.
BOUNDS = {
    FIRST_DAY: (FIRST_DAY, {APRIL: 0, DECEMBER: 0}),
    LAST_DAY: (LAST_DAY, {APRIL: 0, DECEMBER: 0}),
    "new_from": (FIRST_DAY, {APRIL: 0, DECEMBER: 0}),
    "new_to": (LAST_DAY, {APRIL: -8, DECEMBER: 0}),
    "renewal_cutoff": (LAST_DAY, {APRIL: -4, DECEMBER: -4}),
    "tenure_cutoff": (FIRST_DAY, {APRIL: -6, DECEMBER: -6}),
    "renewal_from": (FIRST_DAY, {APRIL: -4, DECEMBER: 4}),
    "renewal_to": (LAST_DAY, {APRIL: -4, DECEMBER: -1}),
    "prior_midyear": (LAST_DAY, {APRIL: -18, DECEMBER: -18}),
}


def validate_period(name: str) -> str:
    """Validate and return a period name, so a typo raises instead of silently yielding no members."""
    if name not in PERIODS:
        raise ValueError(
            f"Unknown period {name!r}: expected one of {', '.join(PERIODS)}"
        )
    return name


def add_months(day: date, months: int) -> date:
    """Add whole months to a date, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    # In a backfill, a placeholder date such as 0001-01-01 can push the result below date.min.
    if year < date.min.year:
        return date.min
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


@dataclass(frozen=True)
class Period:
    """A reporting period. Both periods are year-to-date, so December includes April.

    Attributes:
        new_from, new_to: a member whose first paid line starts in this range is new.
        renewal_cutoff: the latest start date for a line to count as a renewal for the year.
        tenure_cutoff: only members who joined before this date can count as renewed.
        renewal_from, renewal_to: the date range used by the legacy renewal rule.
        run_day: if set, lines entered after this date are ignored.
    """

    year: int
    name: str
    year_start: date
    year_end: date
    new_from: date
    new_to: date
    renewal_cutoff: date
    tenure_cutoff: date
    renewal_from: date
    renewal_to: date
    prior_midyear: date
    run_day: date | None = None

    @classmethod
    def of(cls, year: int, name: str = DECEMBER, run_day: date | None = None) -> Period:
        """Create the April or December period of a calendar year."""
        return replace(
            cls.spanning(date(year, 1, 1), date(year, 12, 31), name), run_day=run_day
        )

    @classmethod
    def spanning(cls, year_start: date, year_end: date, name: str = DECEMBER) -> Period:
        """Create a period, deriving all bounds from the reporting year's start and end dates."""
        validate_period(name)
        if year_end < year_start:
            raise ValueError(
                f"The year cannot end on {year_end}, before its first day {year_start}"
            )
        anchor_dates = {FIRST_DAY: year_start, LAST_DAY: year_end}
        bounds = {
            bound: add_months(anchor_dates[anchor], offsets[name])
            for bound, (anchor, offsets) in BOUNDS.items()
        }
        return cls(year=year_start.year, name=name, **bounds)

    @property
    def labels(self) -> dict[str, int | str]:
        """The label columns and values that identify this period's rows."""
        return {"year": self.year, "period": self.name}

    @property
    def calendar(self) -> dict[str, int | str | date | None]:
        """The period's labels, date bounds and run day, keyed by name."""
        return self.labels | {
            name: getattr(self, name) for name in (*BOUNDS, "run_day")
        }

    @property
    def is_advance(self) -> bool:
        """Whether this is the April period, whose payout is an advance settled in December."""
        return self.name == APRIL

    def with_bounds(self, **bounds: date | int) -> Period:
        """Return a period with the given bounds overridden by fixed dates or month offsets.

        Start bounds are offset from the year's first day and end bounds from its last:
        ``renewal_from=5`` is 1 June and ``renewal_to=-2`` is 31 October. Overriding ``year_start``
        or ``year_end`` recomputes the bounds anchored to it.
        """
        for bound in bounds:
            if bound not in BOUNDS:
                raise ValueError(
                    f"Unknown bound {bound!r}: expected one of {', '.join(BOUNDS)}"
                )
        period = self
        for bound, (anchor, offsets) in BOUNDS.items():
            if bound in bounds or anchor in bounds:
                value = bounds.get(bound, offsets[self.name])
                if not isinstance(value, date):
                    value = add_months(getattr(period, anchor), value)
                period = replace(period, **{bound: value})
        return period

    def __str__(self) -> str:
        return f"{self.year}-{self.name}"
