"""Test approximation error bounds and model accuracy against baselines on held-out data."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from signalbox.plans.ridership import models, reports
from signalbox.plans.ridership import sql as ridership_sql
from signalbox.plans.risk import assessments, cohorts, trends
from signalbox.plans.risk import sql as risk_sql
from signalbox.plans.trains import predictions
from signalbox.plans.trains import sql as trains_sql
from signalbox.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql, sample_folder
from tests.odd_rows import (
    FRIDAY,
    change_event,
    make_edge_case_tables,
    read_rows,
    write_tables,
)


def is_sample(folder: str) -> bool:
    """Return whether this is the sample dataset; the edge-case data has no signal to learn."""
    return folder == sample_folder("sf0.01")


def mean_absolute_error(actual, predicted) -> float:
    return float(np.abs(np.asarray(actual) - np.asarray(predicted)).mean())


def assert_near_rank(
    sorted_values: list, estimates: list, quantiles: list, slack: float
) -> None:
    count = len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for value, quantile in zip(estimates, quantiles, strict=True):
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert min(abs(rank - quantile * count) for rank in ranks) <= slack * count + 1


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    exact = collect_sorted_rows(run_sql(risk_sql.EXACT_ACTIVE_CUSTOMERS, folder))
    estimated = collect_sorted_rows(cohorts.approx_active_customers(spark, folder))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_score_quantiles_are_within_rank_tolerance(spark, folder):
    exact = collect_sorted_rows(run_sql(risk_sql.SORTED_SCORES_PER_COHORT, folder))
    estimated = collect_sorted_rows(cohorts.approx_score_quantiles(spark, folder))
    for estimated_row, (decade, month, scores) in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == (decade, month, len(scores))
        assert_near_rank(scores, estimated_row[3:], [0.1, 0.5, 0.9], slack=0.01)


def test_delivery_lag_quantiles_are_within_rank_tolerance(spark, folder):
    exact = collect_sorted_rows(run_sql(ridership_sql.SORTED_DELIVERY_LAGS, folder))
    estimated = collect_sorted_rows(reports.approx_delivery_lag(spark, folder))
    for estimated_row, (feed, hour, lags) in zip(estimated, exact, strict=True):
        assert estimated_row[:4] == (feed, hour, len(lags), lags[-1])
        assert_near_rank(lags, estimated_row[4:], [0.5, 0.95, 0.99], slack=0.002)


def test_entry_forecast(spark, folder):
    held_out = collect_sorted_rows(run_sql(ridership_sql.HELD_OUT_HOURS, folder))
    forecast = collect_sorted_rows(models.forecast_station_entries(spark, folder))
    assert [row[:3] for row in forecast] == [row[:3] for row in held_out]
    *_, actual, predicted = zip(*forecast)
    assert np.isfinite(predicted).all() and min(predicted) >= 0
    if is_sample(folder):
        baseline = [row[3] for row in held_out]
        assert mean_absolute_error(actual, predicted) <= 0.7 * mean_absolute_error(
            actual, baseline
        )


def test_entry_forecast_does_not_leak_held_out_day(spark, odd_folder, tmp_path):
    entries = make_edge_case_tables()["turnstile_entries"]
    last_day = max(row[1] for row in entries).date()
    inflated_entries = (
        entries + [row for row in entries if row[1].date() == last_day] * 9
    )
    folders = odd_folder, write_tables(
        tmp_path, {"turnstile_entries": inflated_entries}
    )
    original_df, inflated_df = (
        models.forecast_station_entries(spark, path).drop("actual") for path in folders
    )
    assert_rows_equal(inflated_df, collect_sorted_rows(original_df))


def test_run_time_predictions(spark, folder):
    result = predictions.predict_run_times(spark, folder).toArrow()
    assert_rows_equal(
        result.drop_columns("predicted_s"),
        collect_sorted_rows(run_sql(trains_sql.HELD_OUT_RUNS, folder)),
    )
    _, actual, predicted = zip(*collect_sorted_rows(result))
    assert np.isfinite(predicted).all() and min(predicted) >= 0
    if is_sample(folder):
        [(baseline,)] = collect_sorted_rows(
            run_sql(trains_sql.MEAN_TRAINING_RUN, folder)
        )
        assert mean_absolute_error(actual, predicted) <= 0.7 * mean_absolute_error(
            actual, baseline
        )


def test_breakdown_predictions(spark, folder):
    result = predictions.predict_breakdowns(spark, folder).toArrow()
    held_out = collect_sorted_rows(run_sql(trains_sql.HELD_OUT_BREAKDOWNS, folder))
    assert_rows_equal(result.drop_columns("probability"), held_out)
    _, labels, probabilities = map(np.array, zip(*collect_sorted_rows(result)))
    assert probabilities.min() >= 0 and probabilities.max() <= 1
    if is_sample(folder):
        area_under_roc = (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2
        assert area_under_roc >= 0.75


@pytest.mark.parametrize(
    "job", [predictions.predict_run_times, predictions.predict_breakdowns]
)
def test_train_predictions_do_not_leak_future_arrivals(
    spark, odd_folder, tmp_path, job
):
    arrivals = make_edge_case_tables()["train_arrivals"]
    cutoff = max(row[1] for row in arrivals).replace(hour=12)
    truncated_folder = write_tables(
        tmp_path, {"train_arrivals": [r for r in arrivals if r[1] < cutoff]}
    )
    early_predictions = set(collect_sorted_rows(job(spark, truncated_folder)))
    assert early_predictions and early_predictions <= set(
        collect_sorted_rows(job(spark, odd_folder))
    )


def test_next_score_predictions(spark, folder):
    histories = defaultdict(list)
    for customer, _, seq, score in collect_sorted_rows(
        run_sql(risk_sql.DATED_SCORES, folder)
    ):
        histories[customer].append((seq, score))
    result = trends.predict_next_risk_score(spark, folder).toArrow()
    held_out = [
        (name, *scores[-1]) for name, scores in histories.items() if len(scores) >= 5
    ]
    assert_rows_equal(result.drop_columns("predicted"), held_out)
    *_, actual, predicted = zip(*collect_sorted_rows(result))
    assert np.isfinite(predicted).all()
    if is_sample(folder):
        baseline = np.mean(
            [score for scores in histories.values() for _, score in scores[:-1]]
        )
        assert mean_absolute_error(actual, predicted) <= 0.6 * mean_absolute_error(
            actual, baseline
        )


def make_score_event(seq: int, customer: str, day: float, score: float) -> tuple:
    ts = FRIDAY + timedelta(day)
    return (
        seq,
        ts,
        json.dumps({"customer": customer, "score": score, "riskDate": ts.isoformat()}),
    )


def test_next_score_extrapolates_trend_and_ignores_held_out_score(spark, tmp_path):
    events = [
        make_score_event(day, "a", day, score)
        for day, score in enumerate([1, 2, 3, 4, -50])
    ]
    folder = write_tables(tmp_path, {"risk_events": events})
    assert_rows_equal(
        trends.predict_next_risk_score(spark, folder), [("a", 4, -50.0, 5.0)]
    )


def test_station_clusters(spark, folder):
    counts = defaultdict(lambda: np.zeros(24, int))
    for station, hour, riders in collect_sorted_rows(
        run_sql(ridership_sql.WEEKDAY_HOUR_COUNTS, folder)
    ):
        counts[station][hour] = riders
    result = models.cluster_stations_by_demand(spark, folder).toArrow()
    expected = [
        (key, hourly.sum(), hourly.argmax())
        for key, hourly in counts.items()
        if hourly.sum() >= 50
    ]
    assert_rows_equal(result.drop_columns("cluster_no"), expected)
    stations, *_, cluster_ids = map(np.array, zip(*collect_sorted_rows(result)))
    assert set(cluster_ids) <= {0, 1, 2, 3}
    if is_sample(folder):
        shares = np.array(
            [counts[station] / counts[station].sum() for station in stations]
        )
        clusters = [
            shares[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)
        ]
        within_cluster_sse = sum(
            len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
        )
        assert within_cluster_sse <= 0.4 * len(shares) * shares.var(axis=0).sum()


def test_weather_model_matches_least_squares_with_one_hot_fixed_effects(spark, folder):
    def truncate_to_hour(row):
        return row["ts"].replace(minute=0, second=0, microsecond=0)

    readings = sorted(
        read_rows(folder, "weather_readings"), key=lambda r: (r["ts"], r["seq"])
    )
    weather = {
        truncate_to_hour(row): (row["temperature"], row["status"] == "precipitation")
        for row in readings
        if None not in (row["status"], row["temperature"])
        and np.isfinite(row["temperature"])
    }
    levels = [hour.hour + 24 * (hour.weekday() >= 5) for hour in weather]
    design_matrix = np.hstack([list(weather.values()), np.eye(48)[levels]])
    counts = Counter(
        (r["station_id"], truncate_to_hour(r))
        for r in read_rows(folder, "turnstile_entries")
    )
    expected = [
        (
            key,
            len(weather),
            *np.linalg.lstsq(design_matrix, [counts[key, hour] for hour in weather])[0][
                :2
            ],
        )
        for key in {station for station, _ in counts} - {None}
    ]
    assert_rows_equal(models.weather_demand_model(spark, folder), expected)


@pytest.mark.parametrize(
    "cold_sky", ["cloudy", "precipitation"], ids=["never wet", "wet when cold"]
)
def test_weather_effects_are_null_unless_both_are_identifiable(
    spark, tmp_path, cold_sky
):
    days = [FRIDAY + timedelta(weeks=week) for week in range(3)]
    weather = [(30.1, cold_sky), (55.7, "sunny"), (55.7, "sunny")]
    tables = {
        "weather_readings": [
            (seq, day, day, *weather[seq]) for seq, day in enumerate(days)
        ],
        "turnstile_entries": [(1, FRIDAY, FRIDAY, 1, "Elm", "red")],
    }
    coefficients_df = models.weather_demand_model(spark, write_tables(tmp_path, tables))
    assert_rows_equal(coefficients_df, [(1, 3, None, None)])


def step_test(day, customer, step_millis, steps=30):
    ts = FRIDAY + timedelta(day)
    assessment = {"customer": customer, "startTime": int(ts.timestamp()) * 1000}
    return (
        day,
        ts,
        change_event("Assessment", assessment | {"stepMillis": [step_millis] * steps}),
    )


def test_scores_are_recalculated_from_four_complete_step_tests(spark, tmp_path):
    step_tests = [
        step_test(day, "a", millis)
        for day, millis in enumerate([1000, 1000, 900, 900, 600])
    ]
    step_tests += [
        step_test(5, "a", 100, steps=29),
        *(step_test(day, "b", 900) for day in (6, 7, 8, 8)),
    ]
    published = [("a", 2.5, 0), ("a", 3, -5), ("a", 3.5, 9), ("a", 9, -9), ("b", 9, 0)]
    scores = [make_score_event(seq, *event) for seq, event in enumerate(published)]
    folder = write_tables(
        tmp_path, {"store_changes": step_tests, "risk_events": scores}
    )

    current_scores_df = assessments.risk_score_calculation(spark, folder)
    assert_rows_equal(current_scores_df.drop("risk_ts"), [("a", 3.0, 25.5, 6.0)])
    assert_rows_equal(
        assessments.risk_score_quality(spark, folder).select(
            "seq", "recalculated_score", "verdict"
        ),
        [
            (0, None, "unverifiable"),
            (1, -3.0, "confirmed"),
            (2, -3.0, "too_high"),
            (3, 3.0, "too_low"),
            (4, None, "unverifiable"),
        ],
    )


def test_score_validation_is_calibrated_on_earlier_weeks(spark, tmp_path):
    durations = {f"c{n}": 24 + 0.75 * n for n in range(30)}
    step_tests = [
        step_test(day, c, seconds * 1000 / 30)
        for c, seconds in durations.items()
        for day in range(4)
    ]
    step_tests = [(seq, *row[1:]) for seq, row in enumerate(step_tests)]
    faulty_week = 4
    published = [
        (customer, 7 * week, 200 - 4 * seconds + 20 * (week == faulty_week))
        for week in range(1, 6)
        for customer, seconds in durations.items()
    ]
    scores = [make_score_event(seq, *event) for seq, event in enumerate(published)]
    folder = write_tables(
        tmp_path, {"store_changes": step_tests, "risk_events": scores}
    )

    quality_rows = assessments.risk_score_quality(spark, folder).collect()
    assert {
        (1 + row.seq // 30, row.calibrated, row.verdict) for row in quality_rows
    } == {
        (1, False, "too_high"),
        (2, True, "confirmed"),
        (3, True, "confirmed"),
        (faulty_week, True, "too_high"),
        (5, True, "confirmed"),
    }


def test_long_step_test_duration_uses_all_steps(spark, tmp_path):
    assessment = {
        "customer": "a",
        "startTime": 0,
        "stepMillis": [1000] * 30 + [2000] * 30,
    }
    tables = {"store_changes": [(1, FRIDAY, change_event("Assessment", assessment))]}
    changes_df = read_table(spark, write_tables(tmp_path, tables), "store_changes")
    assert assessments.parse_step_tests(changes_df).first().seconds == 45
