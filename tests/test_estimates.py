"""Tests for sketches and samples against exact results, and for models against held-out data."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fieldcost.analytics.payroll import sample_shifts_for_audit
from fieldcost.analytics.sketches import (
    find_frequent_parts,
    estimate_distinct_counts,
    build_hll_sketches,
)
from fieldcost.models.pace import estimate_engineer_pace
from fieldcost.models.recall_risk import predict_recall_risk
from fieldcost.models.visit_hours import predict_visit_hours
from fieldcost.plans import estimates
from fieldcost.plans.inputs import Inputs
from fieldcost.plans.payroll import payroll_audit_sample
from tests.builders import run_reference_sql, make_visit_line, write_tables


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def visits(data_dir) -> pd.DataFrame:
    return load_plausible_visits(data_dir)


def load_plausible_visits(data_dir: str) -> pd.DataFrame:
    timed_visits = run_reference_sql("timed_visits", data_dir).to_pandas()
    return timed_visits.assign(hours=timed_visits.on_site_seconds / 3600).query(
        "hours <= 16"
    )


def test_approx_distinct_counts_are_within_three_percent(spark, odd_dir):
    lines = (
        run_reference_sql("clean_visits", odd_dir)
        .to_pandas()
        .dropna(subset="job_travel")
    )
    months = (
        run_reference_sql("pay_months", odd_dir)
        .to_pandas()
        .set_index("calendar_date")
        .pay_month
    )
    keys = lines[["job_number", "customer_name", "site_name"]].apply(
        lambda column: column.str.strip()
    )
    keys = keys.mask(keys == "")
    groups = {
        "all": keys,
        **dict(list(keys.groupby(lines.job_travel.dt.date.map(months)))),
    }
    actual = estimates.approx_monthly_reach(spark, odd_dir).collect()
    line_counts = {month: len(group) for month, group in groups.items()}
    assert {row.pay_month: row.total_lines for row in actual} == line_counts
    for row in actual:
        group = groups[row.pay_month]
        num_sites = len(
            group[["customer_name", "site_name"]].dropna().drop_duplicates()
        )
        exact_counts = (
            group.job_number.nunique(),
            num_sites,
            group.customer_name.nunique(),
        )
        assert (row.jobs, row.sites, row.customers) == pytest.approx(
            exact_counts, rel=0.03
        )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(21_000, numPartitions=1).selectExpr(
        "make_timestamp_ntz(2025, least(1 + id % 4, 2), 10, 8, 0, 0) AS job_travel",
        "string(id) AS job_number",
        "string(id % 3500) AS customer_name",
        "string(id % 7000) AS site_name",
    )
    baseline, with_duplicates = (
        sorted(
            estimate_distinct_counts(build_hll_sketches(df))
            .drop("total_lines")
            .collect()
        )
        for df in (lines_df, lines_df.union(lines_df).repartition(17))
    )
    assert baseline == with_duplicates
    assert [row.jobs for row in baseline] == pytest.approx(
        [5250, 15_750, 21_000], rel=0.02
    )


def test_finds_frequent_parts_in_high_cardinality_data(spark):
    part_expr = """CASE WHEN id % 200 = 0 THEN ' A' WHEN id % 3 = 1 THEN 'B'
                   WHEN id % 300 = 2 THEN 'rare' ELSE string(id) END"""
    actual = find_frequent_parts(
        spark.range(600_000).selectExpr(f"{part_expr} AS part_number")
    ).collect()
    assert {row.part_number: row.estimated_lines for row in actual} == pytest.approx(
        {"A": 3000, "B": 199_000}, abs=600
    )
    assert {row.total_lines for row in actual} == {600_000}


def fit_pace_with_dense_ridge(visits: pd.DataFrame) -> dict[str, float]:
    visits = visits.dropna(subset="engineer")
    engineer_dummies = pd.get_dummies(visits.engineer)
    job_dummies = pd.get_dummies(
        visits.job_type.map(repr) + visits.job_category.map(repr)
    )
    design = np.hstack([engineer_dummies, job_dummies]).astype(float)
    centred = np.log(visits.hours) - np.log(visits.hours).mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ centred
    )
    return dict(zip(engineer_dummies.columns, np.exp(effects)))


def test_pace_matches_dense_ridge_regression(spark, odd_dir):
    actual = {
        row.engineer: row.pace
        for row in estimates.engineer_pace(spark, odd_dir).collect()
    }
    assert actual == pytest.approx(
        fit_pace_with_dense_ridge(load_plausible_visits(odd_dir)), rel=1e-10
    )


def test_pace_converges_in_two_iterations_with_one_job_type_per_engineer(spark):
    engineer_ids = np.arange(300).repeat(2000)
    names = engineer_ids.astype(str)
    minutes = 30 + engineer_ids + np.arange(len(engineer_ids)) % 7
    start = pd.Timestamp("2025-06-03")
    visits = pd.DataFrame(
        {"engineer": names, "job_type": names, "job_category": "Gas"}
    ).assign(time_on_site=start, time_off_site=start + pd.to_timedelta(minutes, "min"))
    paces = estimate_engineer_pace(
        spark.createDataFrame(pa.table(visits)), most_steps=2
    ).collect()
    # Engineer and job type effects split the deviation from the mean, shrunk by the ridge penalty.
    centred = (np.log(minutes) - np.log(minutes).mean()).reshape(300, 2000)
    expected = dict(zip(names[::2000], np.exp(centred.sum(axis=1) / (2 * 2000 + 5))))
    assert {row.engineer: row.pace for row in paces} == pytest.approx(
        expected, rel=1e-10
    )


def test_pace_raises_if_not_converged(spark, odd_dir):
    with pytest.raises(ArithmeticError):
        estimate_engineer_pace(Inputs(spark, odd_dir).history(), most_steps=1)


def test_forecast_includes_category_with_only_old_visits(spark, tmp_path):
    mondays = {"Old": "06/01/2025", "New": "05/01/2026"}
    batch_metadata = {"received_at": datetime(2026, 1, 9)}
    lines = [
        make_visit_line("Ann", day, "- 9:00 17:30", job_category=x, **batch_metadata)
        for x, day in mondays.items()
    ]
    forecast_df = estimates.forecast_daily_hours(
        spark, write_tables(tmp_path, visit_rows=lines)
    )
    monday_df = forecast_df.where("calendar_date = '2026-01-12'").select(
        "job_category", "forecast_hours"
    )
    assert dict(monday_df.collect()) == {"OLD": 0.5, "NEW": 8}


def test_visit_hours_model_beats_median_baseline(spark, data_dir, visits):
    is_train = visits.time_on_site < "2026-01-05"
    predictions = estimates.predict_visit_hours(spark, data_dir).toPandas()
    assert dict(zip(predictions.row_id, predictions.actual_hours)) == dict(
        zip(visits.row_id[~is_train], visits.hours[~is_train])
    )
    baseline_mae = (
        (predictions.actual_hours - visits.hours[is_train].median()).abs().mean()
    )
    assert (
        predictions.actual_hours - predictions.predicted_hours
    ).abs().mean() < 0.8 * baseline_mae


@pytest.mark.parametrize(
    ("model", "score"),
    [(predict_visit_hours, "predicted_hours"), (predict_recall_risk, "risk")],
)
def test_scores_are_independent_of_other_post_cutoff_visits_and_row_order(
    spark, odd_dir, model, score
):
    history_df = Inputs(spark, odd_dir).history()
    cutoff = datetime(2025, 12, 8)
    subset_df = history_df.where(
        "time_on_site < '2025-12-08' OR job_type IS DISTINCT FROM 'RECALL'"
    ).repartition(3)
    full_scores, subset_scores = (
        dict(model(df, cutoff).select("row_id", score).collect())
        for df in (history_df, subset_df)
    )
    assert subset_scores
    assert subset_scores.items() <= full_scores.items()


def test_forecast_beats_daily_average_baseline(spark, data_dir, visits):
    visits = visits.dropna(subset="job_category")
    train = visits[visits.time_on_site < "2026-01-12"]
    num_days = (pd.Timestamp("2026-01-12") - train.time_on_site.min().normalize()).days
    forecast = estimates.forecast_daily_hours(spark, data_dir).toPandas()
    baseline = forecast.job_category.map(
        train.groupby("job_category").hours.sum() / num_days
    )
    assert len(forecast) == 14 * train.job_category.nunique()
    assert forecast.actual_hours.sum() == pytest.approx(
        visits.hours.sum() - train.hours.sum()
    )
    error = (forecast.forecast_hours - forecast.actual_hours).abs().sum()
    assert error < 0.8 * (baseline - forecast.actual_hours).abs().sum()


def test_segments_are_compact_and_deterministic(spark, data_dir, visits):
    site_key = ["customer_name", "site_name"]
    sites, rerun_sites = (
        estimates.segment_sites(spark, data_dir)
        .toPandas()
        .set_index(site_key)
        .sort_index()
        for _ in range(2)
    )
    assert sites.equals(rerun_sites)
    assert sites.mean_hours.to_dict() == pytest.approx(
        visits.groupby(site_key).hours.mean().to_dict()
    )
    features = sites.drop(columns="segment").assign(visits=np.log(sites.visits))
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(sites.segment).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == sites.segment).mean() > 0.97
    assert (
        distances[range(len(sites)), sites.segment].sum()
        < 0.45 * (scaled.values**2).sum()
    )


@pytest.mark.parametrize("lengths", [[], [1, 1], [1, 2, 1], [1, 2, 3, 4, 4]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, tmp_path, lengths
):
    lines = [
        make_visit_line(
            "Ann",
            "03/06/2025",
            f"- 0:00 {hours}:00",
            site,
            customer_name="Acme",
            site_name=site,
        )
        for site, hours in zip("01234", lengths)
    ]
    sites = estimates.segment_sites(
        spark, write_tables(tmp_path, visit_rows=lines)
    ).collect()
    assert len(sites) == len(lengths)
    assert len({site.segment for site in sites}) == len(set(lengths))
