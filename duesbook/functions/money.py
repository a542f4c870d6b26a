"""Exact decimal euro amounts. Rates are rounded to one decimal place before aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

RATE = "decimal(3,1)"
AMOUNT = "decimal(18,1)"
CENTS = "decimal(18,2)"

# The smallest absolute value that overflows the RATE type after rounding.
RATE_LIMIT = "99.95"


def rate_out_of_range(column: str) -> Column:
    """Match stored rates that would overflow the ledger's rate type."""
    return expr(f"abs({column}) >= {RATE_LIMIT}")


def to_ledger_rate(column: str, member_column: str | None = None) -> Column:
    """Cast a stored rate to the ledger type, rounding half away from zero to one decimal place.

    An out-of-range rate fails the job. A plain cast would return null outside ANSI mode, and the
    organisation would silently go unpaid.

    The error message includes the value of ``member_column``. That reference also blocks predicate
    pushdown: Spark would otherwise push a rate filter below the lookup and fail on an unused rate.
    """
    error_context = f", ' for member ', {member_column}" if member_column else ""
    return expr(f"""CASE WHEN abs({column}) >= {RATE_LIMIT}
                 THEN raise_error(concat('Rate out of range: ', {column}{error_context}))
                 ELSE CAST({column} AS {RATE}) END""")


def rounded_rate(column: str) -> Column:
    """Round a rate to one decimal place for reporting, with null as 0 and no range check."""
    return expr(f"round(coalesce({column}, 0), 1)")


def sum_or_zero(value: Column | str, data_type: str = AMOUNT) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)
