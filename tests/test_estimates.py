"""Sketches stay within their error bounds, including on tables large enough to need estimation."""

import math

import pytest

from duesbook.plans import estimates, estimates_sql
from tests.tables import rows_of, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimated_with_exact(result_df, data_dir, query):
    """Return (estimated, exact) value pairs, matching rows on their first two columns."""
    estimated = {row[:2]: row[2:] for row in rows_of(result_df)}
    rows = (tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())
    exact = {row[:2]: row[2:] for row in rows}
    assert exact and estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_members_to_date(spark, data_dir):
    result_df = estimates.approx_members_to_date(spark, data_dir)
    for estimated, exact in pair_estimated_with_exact(
        result_df, data_dir, estimates_sql.EXACT_MEMBERS_TO_DATE
    ):
        assert estimated == (pytest.approx(exact[0], rel=0.05, abs=2), exact[1])


def test_year_overlap(spark, data_dir):
    result_df = estimates.approx_year_overlap(spark, data_dir)
    for (union_size, intersection_size), exact in pair_estimated_with_exact(
        result_df, data_dir, estimates_sql.EXACT_YEAR_OVERLAP
    ):
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 3)
        )
        assert 0 <= intersection_size <= union_size


def test_payment_delay_quantiles(spark, data_dir):
    result_df = estimates.approx_payment_delay_quantiles(spark, data_dir)
    for (count, *estimated_delays), (delays,) in pair_estimated_with_exact(
        result_df, data_dir, estimates_sql.SORTED_PAYMENT_DELAYS
    ):
        assert count == len(delays)
        assert estimated_delays == sorted(estimated_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated_delays):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate in delays[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )
