"""Test sweep-line interval operators against brute-force, day-by-day calculations."""

import random
from itertools import groupby

import pytest

from duesbook.operators.intervals import merge_intervals, overlapping_intervals
from tests.tables import collect_by_key, rows_of


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(3)
    owners = [rng.choice([0, rng.randrange(25)]) for _ in range(150)]
    starts = [(owner, rng.randrange(-30, 60)) for owner in owners]
    return [
        (interval_id, key, start, start + rng.choice([1, 1, 2, 3, 25]))
        for interval_id, (key, start) in enumerate(starts + starts[:10])
    ]


@pytest.fixture(scope="module")
def intervals(spark, spans):
    return spark.createDataFrame(spans, "id long, owner long, start int, stop int")


def test_merged_intervals_match_consecutive_covered_days(spans, intervals):
    expected = []
    for owner in {span[1] for span in spans}:
        owner_ranges = [
            range(start, stop) for _, key, start, stop in spans if key == owner
        ]
        days = sorted(set().union(*owner_ranges))
        islands = groupby(enumerate(days), key=lambda pair: pair[1] - pair[0])
        stop = None
        for island_number, (_, pairs) in enumerate(islands, start=1):
            island = [day for _, day in pairs]
            gap = None if stop is None else island[0] - stop
            stop = island[-1] + 1
            expected.append(
                (
                    owner,
                    island_number,
                    island[0],
                    stop,
                    sum(r.start in island for r in owner_ranges),
                    gap,
                )
            )
    assert sorted(rows_of(merge_intervals(intervals, "owner"))) == sorted(expected)


def test_overlaps_match_pairwise_comparison(spans, intervals):
    expected = {}
    for interval_id, owner, start, stop in spans:
        overlaps = [
            set(range(start, stop)) & set(range(other_start, other_stop))
            for other_id, key, other_start, other_stop in spans
            if key == owner and other_id != interval_id
        ]
        if any(overlaps):
            expected[interval_id] = (
                sum(map(bool, overlaps)),
                len(set().union(*overlaps)),
            )
    result_df = overlapping_intervals(intervals, "owner", identity="id")
    assert collect_by_key(result_df, "id", "others", "shared") == expected
