"""Test fitted models against reference implementations, injected effects and holdout data."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellfade.analysis import capacity
from cellfade.analysis.queries import smoothed_capacity
from cellfade.models import (
    anomalies,
    band_effects,
    clusters,
    fade,
    queries,
    regression,
    signal_influence,
)
from cellfade.operators.rates import banded_rates
from cellfade.schema import CHARGE, ENERGY, TEMPERATURE, TIME
from cellfade.sources.tables import load_readings
from tests.helpers import (
    DAY,
    assert_same_rows,
    history,
    logged_events,
    make_reading,
    sorted_rows,
)


def daily_series(warehouse):
    for unit, unit_pdf in (
        warehouse.frame("daily").sort_values("epoch_day").groupby("unitid")
    ):
        yield unit, unit_pdf.epoch_day.to_numpy(), unit_pdf.capacity.to_numpy()


def make_daily_readings(unit: int, capacities) -> list[dict]:
    return [
        make_reading(unit, day * DAY + 1, round(50 * value))
        for day, value in enumerate(capacities)
    ]


def compute_reference_ewma(readings_pdf: pd.DataFrame, half_life: int) -> list[tuple]:
    rows = []
    for unit, series in readings_pdf.sort_values(TIME).groupby("unitid"):
        ewma, prev_time = 0.0, None
        for time, value in zip(series[TIME], series.capacity):
            weight = (
                0.0 if prev_time is None else 0.5 ** ((time - prev_time) / half_life)
            )
            ewma = weight * ewma + (1 - weight) * value
            prev_time = time
            rows.append((unit, time, value, ewma))
    return rows


def test_smoothing_matches_reference_ewma(warehouse):
    assert_same_rows(
        warehouse.run(smoothed_capacity),
        compute_reference_ewma(warehouse.frame("kept"), 3_600),
        1e-11,
    )


@pytest.mark.parametrize("half_life", [20, 30 * DAY])
def test_smoothing_with_custom_half_life(awkward_tables, half_life):
    result = capacity.smoothed(awkward_tables.run(load_readings), half_life)
    assert_same_rows(
        result, compute_reference_ewma(awkward_tables.frame("kept"), half_life)
    )


def test_linear_model(warehouse):
    rates = warehouse.frame("rated")
    design = np.column_stack([np.ones(len(rates)), rates.temperature, rates.m_vs])
    coefficients, (squared_residuals,), *_ = np.linalg.lstsq(design, rates.velocity)
    std_errors = np.sqrt(
        np.linalg.inv(design.T @ design).diagonal()
        * squared_residuals
        / (len(rates) - 3)
    )
    expected = zip(
        ["intercept", "temperature", "m_vs"], coefficients, std_errors, [len(rates)] * 3
    )
    assert_same_rows(warehouse.run(queries.rate_regression), expected)


@pytest.mark.parametrize(
    "n_readings, m_vs",
    [
        (4, lambda step: step**2 / 7),
        (30, lambda step: 0.1),
        (30, lambda step: 0.3 * step + 0.1),
    ],
)
def test_linear_model_is_empty_for_insufficient_or_collinear_data(
    spark, n_readings, m_vs
):
    steps = range(1, n_readings + 1)
    readings = (
        make_reading(1, step, 30_000 - step**3, temperature=step / 3, m_vs=m_vs(step))
        for step in steps
    )
    assert regression.fit_linear_model(history(spark, readings)).isEmpty()


def compute_reference_band_effects(rates: pd.DataFrame) -> list[tuple]:
    bands = pd.get_dummies(rates.band, dtype=float)
    units = pd.get_dummies(rates.unitid, dtype=float)
    effects = np.linalg.lstsq(np.hstack([bands, units]), rates.velocity)[0][
        : bands.shape[1]
    ]
    incidence = bands.T.to_numpy() @ units.to_numpy() > 0
    weights = (
        np.linalg.matrix_power(incidence @ incidence.T, len(effects))
        * bands.sum().to_numpy()
    )
    summary = rates.groupby("band").velocity.agg(["size", "mean"])
    return list(
        zip(
            summary.index,
            summary["size"],
            summary["mean"],
            effects - weights @ effects / weights.sum(axis=1),
        )
    )


def test_band_effects(warehouse):
    result = warehouse.run(queries.unit_adjusted_temperature_effect)
    assert_same_rows(
        result, compute_reference_band_effects(warehouse.frame("rated")), abs_tol=1e-9
    )


def make_temperature_band_readings(spark, bands_per_unit):
    rng = np.random.default_rng(4)
    return history(
        spark,
        (
            make_reading(
                unit,
                time,
                int(rng.integers(20_000, 30_000)),
                temperature=5.0 * band + 1,
            )
            for unit, bands in enumerate(bands_per_unit, start=1)
            for time, band in enumerate([*bands] * 3, start=1)
        ),
    )


def assert_band_effects_are_least_squares(readings, result) -> None:
    assert_same_rows(
        result,
        compute_reference_band_effects(banded_rates(readings).toPandas()),
        abs_tol=1e-8,
    )


def test_band_effects_query_count_is_independent_of_chain_length(spark, tmp_path):
    query_counts = []
    for n_bands in (5, 140):
        readings = make_temperature_band_readings(
            spark, [(band, band + 1) for band in range(n_bands - 1)]
        )
        with logged_events(spark, tmp_path / str(n_bands)) as events:
            result = band_effects.fit_band_effects(readings).collect()
        assert_band_effects_are_least_squares(readings, result)
        query_counts.append(
            sum(event["Event"].endswith("SQLExecutionStart") for event in events)
        )
    assert 0 < query_counts[0] == query_counts[1]


def test_band_effects_match_reference_with_faulty_temperature_sensors(spark):
    readings = make_temperature_band_readings(
        spark,
        [
            range(90),
            range(20, 120),
            (1, 2, 30),
            (2, 200),
            (300, 301),
            (301, 302),
            (400, 401),
        ],
    )
    assert_band_effects_are_least_squares(
        readings, band_effects.fit_band_effects(readings)
    )


def test_large_graph_fit_collects_at_most_one_row_per_band(spark, tight_limits):
    faulty_bands = [range(start, start + 55) for start in range(-3, 9)]
    readings = make_temperature_band_readings(
        spark,
        [*faulty_bands, (1, 2, 30), (2, 200), (300, 301), (300, 301, 302), (400, 401)],
    )
    to_arrow = type(readings).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    with patch.object(type(readings), "toArrow", spy_to_arrow):
        result = band_effects.fit_band_effects(readings).collect()
    assert_band_effects_are_least_squares(readings, result)
    assert max(map(len, collected_tables)) <= len(result)


def test_disconnected_bands_have_zero_effect(spark):
    readings = (
        make_reading(unit, 7 * step, 30_000 - unit * step**2, 49.0, 7.0 * unit)
        for unit in (1, 2)
        for step in range(50)
    )
    effects = band_effects.fit_band_effects(history(spark, readings))
    assert [row.effect for row in effects.collect()] == [0, 0]


def test_robust_trends(warehouse):
    expected = []
    for unit, days, values in daily_series(warehouse):
        if len(days) >= 5 and np.median(values) > 0:
            age = days - days[0]
            tolerance = 0.01 * np.median(values)
            coefficients = np.polyfit(age, values, 1)
            for _ in range(20):
                weights = tolerance / np.maximum(
                    np.abs(values - np.polyval(coefficients, age)), tolerance
                )
                coefficients = np.polyfit(age, values, 1, w=np.sqrt(weights))
            expected.append((unit, len(days), *coefficients))
    assert_same_rows(warehouse.run(queries.robust_fade_trend), expected, rel_tol=1e-7)


def test_change_points_match_reference_binary_segmentation(warehouse):
    def segment(days, values):
        def cost(split):
            return values[:split].var() * split + values[split:].var() * (
                len(values) - split
            )

        split = min(range(3, len(values) - 2), key=cost, default=None)
        if split and abs(values[:split].mean() - values[split:].mean()) > 0.05 * abs(
            values.mean()
        ):
            return segment(days[:split], values[:split]) + segment(
                days[split:], values[split:]
            )
        return [(days[0], days[-1], len(days), values.mean())]

    expected = [
        (unit, *stats)
        for unit, days, values in daily_series(warehouse)
        for stats in segment(days, values)
    ]
    assert_same_rows(warehouse.run(queries.capacity_change_points), expected)


def test_segmentation_breaks_ties_by_earliest_split(spark):
    readings = history(
        spark, make_daily_readings(1, [700, 700, 700, 600, 500, 500, 500])
    )
    assert sorted_rows(fade.segment_by_capacity_level(readings)) == [
        (1, 0, 2, 3, 700.0),
        (1, 3, 6, 4, 525.0),
    ]


def test_remaining_life_is_estimated_only_for_declining_capacity(spark):
    readings = make_daily_readings(1, [600, 590, 580, 570, 560]) + make_daily_readings(
        2, [600.1] * 7
    )
    assert_same_rows(
        fade.days_left(history(spark, readings)),
        [(1, 5, -10.0, 600.0, 8.0), (2, 7, 0.0, 600.1, None)],
    )
    assert sorted_rows(fade.fit_arrhenius_law(history(spark, readings))) == [
        (1, None, None, None)
    ]


def test_forecast_covers_holdout_days(warehouse):
    result = warehouse.run(queries.capacity_forecast).toPandas()
    expected = [
        (unit, days[index], values[index], values[:-2].mean())
        for unit, days, values in daily_series(warehouse)
        for index in (-2, -1)
        if len(days) >= 6
    ]
    assert_same_rows(result.drop(columns="predicted"), expected)
    assert np.isfinite(result.predicted).all()


def test_forecast_beats_the_baseline(sample_tables):
    result = sample_tables.run(queries.capacity_forecast).toPandas()
    assert (result.predicted - result.actual).abs().median() <= 0.5 * (
        result.baseline - result.actual
    ).abs().median()


def test_forecast_has_no_holdout_leakage(spark):
    training = [600, 598, 596, 594]
    readings = history(
        spark,
        make_daily_readings(1, [*training, 592, 590])
        + make_daily_readings(2, [*training, 9, 9_000]),
    )
    predictions = fade.backtest_forecast(readings).select(
        "unitid", "epoch_day", "predicted"
    )
    assert_same_rows(
        predictions, [(1, 4, 592.0), (1, 5, 590.0), (2, 4, 592.0), (2, 5, 590.0)]
    )


def test_clusters_are_a_deterministic_k_means_solution(warehouse):
    result = warehouse.run(queries.unit_usage_clusters).toPandas()
    units = warehouse.frame("cleaned").groupby("unitid")
    features = units.agg({"temperature": "median", "charge": "median", "m_vs": "mean"})[
        units.size() >= 20
    ]
    assert_same_rows(result.drop(columns="cluster"), features.reset_index())

    points = result[list(clusters.FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest == result.cluster).mean() >= 0.95
    assert_same_rows(
        clusters.cluster_units_by_usage(warehouse.run(load_readings).repartition(5)),
        result,
    )


@pytest.mark.parametrize(
    "temperatures", [[5], [5, 5, 5], [5, 5, 20], [5] * 30 + [5.001, 5.002, 40]]
)
def test_up_to_k_distinct_points_each_get_a_cluster(spark, temperatures):
    readings = (
        make_reading(unit, time, temperature=float(value), m_vs=0.1)
        for unit, value in enumerate(temperatures, start=1)
        for time in range(1, 21 + unit)
    )
    result = (
        clusters.cluster_units_by_usage(history(spark, readings))
        .select("cluster", "median_temperature")
        .distinct()
    )
    assert sorted_rows(result) == list(enumerate(sorted(set(temperatures))))


def make_speed_loss_readings(spark, loss_at_speed):
    rng, readings = np.random.default_rng(2), []
    for unit in range(1, 161):
        energy = 90_000
        for time in range(1, 16):
            speed = int(rng.integers(0, 100))
            energy -= loss_at_speed(speed) + int(rng.integers(1, 10))
            noise = {
                "temperature": rng.uniform(1, 30),
                "m_vs": rng.uniform(1, 9),
                "altitude": str(rng.integers(500)),
            }
            readings.append(
                make_reading(unit, time, energy, vehicle_speed_kph=str(speed), **noise)
            )
    return history(spark, readings)


def test_injected_nonlinear_effect_ranks_first(spark):
    ranked = signal_influence.rank_signals(
        make_speed_loss_readings(spark, lambda speed: abs(speed - 50) * 4)
    )
    best, *others = ranked.orderBy("rank").collect()
    assert best.signal == "vehicle_speed_kph" and best.is_influential
    assert (
        best.rmse
        < 0.7 * best.baseline_rmse
        < (best.rmse**2 + best.error_increase) ** 0.5
    )
    assert not any(row.is_influential for row in others)


def test_no_signal_is_influential_in_pure_noise(spark):
    ranked = signal_influence.rank_signals(
        make_speed_loss_readings(spark, lambda speed: 0)
    ).collect()
    assert not any(row.is_influential for row in ranked) and any(
        row.std_error > 0 for row in ranked
    )


def test_ranking_includes_all_signals_and_uses_all_rates(warehouse):
    result = warehouse.run(queries.rate_model_by_signals).toPandas().sort_values("rank")
    assert sorted(result.signal) == sorted(signal_influence.SIGNALS)
    sort_keys = list(zip(result.is_influential, result.error_increase))
    assert sort_keys == sorted(sort_keys, reverse=True)
    assert (
        result.n_training + result.n_held_out == len(warehouse.defined("rated"))
    ).all()


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    rng = np.random.default_rng(3)

    def simulate(
        time: int,
        ambient: float,
        charge: float,
        scale: float = 1.0,
        pack_temp: float | None = None,
    ) -> dict:
        unit = 1 + time % 3
        cell_temp = (ambient + 6 if pack_temp is None else pack_temp) + rng.normal()
        energy = round(300 * unit * scale * charge * rng.normal(1, 0.01))
        signals = {
            "hvbatt_max_cell_temp_c": f"{cell_temp + rng.uniform(0, 2):.0f}",
            "hvbatt_min_cell_temp_c": f"{cell_temp:.0f}",
        }
        return make_reading(
            unit, time, energy, charge, ambient, **({} if time % 10 == 0 else signals)
        )

    normal = [
        simulate(time, rng.uniform(-15, 35), rng.uniform(20, 90))
        for time in range(100, 3_100)
    ]
    faults = [
        simulate(1, -273.0, 50.0, pack_temp=20),
        simulate(2, 10.0, 50.0, scale=0.6),
        simulate(3, -12.0, 50.0, pack_temp=35),
    ]
    flagged = anomalies.score_anomalies(history(spark, normal + faults)).where(
        "is_anomaly"
    )
    assert sorted_rows(flagged.select(TIME, "suspect")) == [
        (1, TEMPERATURE),
        (2, ENERGY),
        (3, TEMPERATURE),
    ]


def test_every_clean_reading_is_scored_and_fault_codes_are_flagged(warehouse):
    scores = warehouse.run(queries.reading_anomaly_scores).toPandas()
    assert len(scores) == len(warehouse.defined("cleaned"))
    assert np.isfinite(scores.score).all()
    assert scores.is_anomaly[scores[TEMPERATURE] == -273].all()
    assert scores.is_anomaly[scores[CHARGE].isin([-1, 102, 127.5])].all()
    assert scores.is_anomaly.mean() < 0.05


def test_single_reading_has_zero_anomaly_score(spark):
    assert sorted_rows(
        anomalies.score_anomalies(history(spark, [make_reading(1, 1)])).select(
            F.col("score")
        )
    ) == [(0.0,)]
