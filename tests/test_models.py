"""Models beat simple baselines on held-out data, without target leakage."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from duesbook.catalog import JOBS_BY_TOPIC
from duesbook.models.anomalies import recruitment_anomalies
from duesbook.models.communities import branch_communities
from duesbook.models.forecast import branch_budget_forecast
from duesbook.models.lapse import lapse_risk
from duesbook.models.segments import branch_segments
from duesbook.models.suggestion import branch_suggestion
from duesbook.plans import rules_sql as sql
from tests import association, odd_rows
from tests.association import line
from tests.tables import (
    assert_matches_sql,
    collect_by_key,
    rows_of,
    run_sql,
    write_tables,
)

COVERAGE_SQL = f"{sql.COVERED_YEARS} JOIN {sql.BRANCHES} USING (member_id)"
PRODUCTS = association.tables()["products"]


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_lapse_risk_beats_tenure_and_constant_baselines(spark, medium_dir):
    result_df = lapse_risk(spark, medium_dir)
    reference_sql = f"""
        SELECT member_id, (count(*) FILTER (year <= 2018))::INT AS years_covered,
               max(year) < 2019 AS lapsed
        FROM {COVERAGE_SQL} GROUP BY member_id HAVING bool_or(year = 2018)"""
    assert_matches_sql(result_df.drop("risk"), medium_dir, reference_sql)
    members = result_df.toPandas()
    assert members.risk.between(0, 1).all()
    tenure_auc = area_under_curve(-members.years_covered, members.lapsed)
    assert area_under_curve(members.risk, members.lapsed) > tenure_auc + 0.05
    assert ((members.risk - members.lapsed) ** 2).mean() < members.lapsed.var(ddof=0)


def test_forecast_beats_previous_year_baseline(spark, medium_dir):
    result_df = branch_budget_forecast(spark, medium_dir)
    reference_sql = f"""
        SELECT branch_id, count(*) FILTER (year = 2018) AS members_2018,
               count(*) FILTER (year = 2019) AS members_2019
        FROM {COVERAGE_SQL} WHERE branch_id <> 0 GROUP BY branch_id HAVING members_2018 > 0"""
    assert_matches_sql(result_df.drop("forecast", "budget"), medium_dir, reference_sql)
    rates_sql = (
        "SELECT id AS branch_id, remittance_exist_member::DOUBLE AS rate FROM partners"
    )
    branches = result_df.toPandas().merge(
        run_sql(medium_dir, rates_sql).to_pandas().fillna(0)
    )
    naive_error = (branches.members_2018 - branches.members_2019).abs().sum()
    assert (branches.forecast - branches.members_2019).abs().sum() <= 0.9 * naive_error
    assert list(branches.budget) == pytest.approx(
        list(branches.forecast * branches.rate)
    )


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (lapse_risk, "member_id", "risk"),
        (branch_budget_forecast, "branch_id", "forecast"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, key, prediction
):
    tables = odd_rows.tables()
    tables["membership_lines"] = [
        row | {"date_cancel": None}
        for row in tables["membership_lines"]
        if row["date_from"] and row["date_from"] <= date(2018, 8, 31)
    ]
    tables["partners"] = [row | {"active": None} for row in tables["partners"]]
    without_future_data = collect_by_key(
        job(spark, write_tables(tmp_path, **tables)), key, prediction
    )
    assert collect_by_key(job(spark, odd_dir), key, prediction) == pytest.approx(
        without_future_data, abs=1e-4
    )


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (lapse_risk, "member_id", "risk"),
        (branch_budget_forecast, "branch_id", "forecast"),
    ],
)
def test_oldest_history_affects_predictions(
    spark, odd_dir, tmp_path, job, key, prediction
):
    tables = odd_rows.tables()
    for member_id in range(9_000_000, 9_000_300):
        tables["partners"].append({"id": member_id, "department_id": 9_000_000})
        tables["membership_lines"].append(
            line(
                member_id,
                member_id,
                "2004-01-01",
                "2004-12-31",
                membership_id=9_000_000,
            )
        )
    tables["products"].append({"id": 9_000_000, "membership_product": True})
    baseline = collect_by_key(job(spark, odd_dir), key, prediction)
    with_old_history = collect_by_key(
        job(spark, write_tables(tmp_path, **tables)), key, prediction
    )
    assert (
        with_old_history.keys() == baseline.keys()
        and with_old_history != pytest.approx(baseline, abs=1e-3)
    )


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Models"].values())
def test_model_results_match_with_and_without_broadcasts(
    spark, spark_without_broadcasts, odd_dir, job
):
    broadcast_df, no_broadcast_df = (
        job(session, odd_dir) for session in (spark, spark_without_broadcasts)
    )
    sort_columns = [name for name, dtype in broadcast_df.dtypes if dtype != "double"]
    expected = [
        pytest.approx(row, abs=1e-3)
        for row in rows_of(broadcast_df.orderBy(sort_columns))
    ]
    assert rows_of(no_broadcast_df.orderBy(sort_columns)) == expected


def test_branch_suggestions_match_or_beat_postcode_mode_baseline(spark, medium_dir):
    query = "SELECT id AS member_id, nullif(replace(lower(zip), ' ', ''), '') AS zip FROM partners"
    persons = branch_suggestion(spark, medium_dir).toPandas()
    persons = persons.merge(run_sql(medium_dir, query).to_pandas())
    train = persons[persons.role == "train"]
    test = persons[persons.role == "test"]
    mode_by_zip = train.groupby("zip").known_branch_id.agg(
        lambda branches: branches.mode().min()
    )
    baseline_accuracy = (test.zip.map(mode_by_zip) == test.known_branch_id).mean()
    assert (
        test.suggested_branch_id == test.known_branch_id
    ).mean() >= baseline_accuracy
    assert persons.suggested_branch_id.isin(train.known_branch_id).all()
    assert persons.confidence.between(0, 1).all()
    assert ((persons.role == "unassigned") == persons.known_branch_id.isna()).all()


def test_branch_suggestions_ignore_held_out_labels(spark, odd_dir, tmp_path):
    partners = [
        row | {"department_id": 2} if row["id"] % 5 == 0 else row
        for row in odd_rows.tables()["partners"]
    ]
    columns = ("member_id", "suggested_branch_id", "confidence")
    relabelled_df = branch_suggestion(spark, write_tables(tmp_path, partners=partners))
    assert collect_by_key(relabelled_df, *columns) == collect_by_key(
        branch_suggestion(spark, odd_dir), *columns
    )


def test_segments_separate_large_established_from_small_recruiting_branches(
    spark, tmp_path
):
    partners, lines = [], []
    for branch_id in range(1, 9):
        is_established = branch_id > 4
        rate = Decimal(branch_id)
        partners.append(
            {
                "id": branch_id,
                "organisation_type_id": 1,
                "remittance_exist_member": rate,
            }
        )
        for member_id in range(
            branch_id * 1000, branch_id * 1001 + (200 if is_established else 20)
        ):
            recruiter_id, start = (
                (None, "2010-01-01") if is_established else (branch_id, "2019-01-01")
            )
            partners.append(
                {
                    "id": member_id,
                    "department_id": branch_id,
                    "recruiting_organisation_id": recruiter_id,
                }
            )
            lines.append(line(member_id, member_id, start, "2019-12-31"))
    data_dir = write_tables(
        tmp_path, partners=partners, membership_lines=lines, products=PRODUCTS
    )
    result_df = branch_segments(spark, data_dir, segments=2)
    assert collect_by_key(
        result_df, "branch_id", "segment", "segment_size", "rate_gap"
    ) == {
        branch_id: (2, 4, branch_id - 6.5) if branch_id > 4 else (1, 4, branch_id - 2.5)
        for branch_id in range(1, 9)
    }


def test_flags_spikes_and_unpaid_recruits_but_not_seasonal_peaks(spark, tmp_path):
    steady_id = 1
    spiking_id = 2
    unpaid_id = 3
    anomaly_month = date(2019, 10, 1)
    partners = [
        {"id": recruiter_id, "organisation_type_id": 9} for recruiter_id in (1, 2, 3)
    ]
    lines, entries = [], []
    for month in (
        date(year, month_number, 1)
        for year in (2018, 2019)
        for month_number in range(1, 13)
    ):
        seasonal_factor = 5 if month.month == 4 else 1
        recruit_counts = Counter(
            {
                None: 20 * seasonal_factor,
                steady_id: 4 * seasonal_factor,
                spiking_id: 2,
                unpaid_id: 12,
            }
        )
        if month == anomaly_month:
            recruit_counts[spiking_id] = 25
        for recruiter_id in recruit_counts.elements():
            member_id = len(partners) + 1
            partners.append(
                {
                    "id": member_id,
                    "active": True,
                    "recruiting_organisation_id": recruiter_id,
                }
            )
            billed_at = datetime(month.year, month.month, 2)
            lines.append(
                line(
                    member_id,
                    member_id,
                    str(month),
                    "2019-12-31",
                    create_date=billed_at,
                )
            )
            if (recruiter_id, month) != (unpaid_id, anomaly_month) and member_id % 50:
                entries.append(
                    {"id": member_id, "line_id": member_id, "credit": Decimal(30)}
                )
    data_dir = write_tables(
        tmp_path,
        partners=partners,
        membership_lines=lines,
        move_lines=entries,
        products=PRODUCTS,
    )
    flagged_df = recruitment_anomalies(spark, data_dir).where("flagged")
    expected = [(spiking_id, anomaly_month), (unpaid_id, anomaly_month)]
    assert sorted(rows_of(flagged_df, "recruiter_id", "month")) == expected


def test_communities_have_high_cohesion_and_bounded_size(spark, medium_dir):
    branches = branch_communities(spark, medium_dir).toPandas()
    assert branches.branch_id.is_unique
    assert (branches.cohesion * branches.movers).sum() > 0.75 * branches.movers.sum()
    assert branches.community_size.max() < len(branches) / 3


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Models"].values())
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_models_handle_missing_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        partners=[{"id": 1, "organisation_type_id": 1}, {"id": 5, "department_id": 1}],
        membership_lines=[line(1, 5, "2018-01-01", "2019-12-31")],
        products=PRODUCTS,
    )
    assert rows_of(lapse_risk(spark, data_dir)) == [(5, 1, False, pytest.approx(0.5))]
    assert rows_of(branch_budget_forecast(spark, data_dir)) == [(1, 1, 1, 1.0, 0.0)]
    assert rows_of(branch_suggestion(spark, data_dir)) == [(5, "test", 1, None, 0.0)]
    assert rows_of(branch_segments(spark, data_dir), "branch_id", "segment") == [(1, 1)]
