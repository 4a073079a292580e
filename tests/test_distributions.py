"""Tests comparing approximate, sampled and iterative rate statistics with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from cellfade.analysis import clipping, distributions, queries, usage
from cellfade.quality import audits
from cellfade.quality.queries import approx_heavy_units
from cellfade.sources.tables import load_readings
from tests.helpers import assert_same_rows, history, make_reading, sorted_rows


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(warehouse):
    rates_by_band = dict(list(warehouse.frame("rated").groupby("band").velocity))
    result = warehouse.run(queries.approx_rate_quantiles).toPandas()
    assert len(result) == len(rates_by_band) * len(distributions.PERCENTS)
    for row in result.itertuples():
        rates = rates_by_band[row.band]
        min_rank = (rates < row.velocity).sum() + 1
        max_rank = (rates <= row.velocity).sum()
        tolerance = 0.005 * len(rates) + 1
        assert row.n_rates == len(rates) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(rates) * row.percent / 100
            <= max_rank + tolerance
        )
    assert (
        result.sort_values("percent")
        .groupby("band")
        .velocity.is_monotonic_increasing.all()
    )


def test_approx_unit_counts_are_within_tolerance_per_week_and_overall(warehouse):
    cleaned = warehouse.frame("cleaned")
    exact = (
        pd.concat([cleaned, cleaned.assign(week=np.nan)])
        .groupby(["band", "week"], dropna=False)
        .unitid
    )
    exact = exact.agg(["size", "nunique"]).reset_index()
    joined = exact.merge(
        warehouse.run(queries.approx_units_per_band).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (joined.n_readings == joined["size"]).all()
    assert (joined.approx_units >= 1).all()
    assert (
        (joined.approx_units - joined["nunique"]).abs()
        <= np.maximum(2, 0.05 * joined["nunique"])
    ).all()


def test_merged_sketches_count_overlapping_units_once(spark):
    unit_ranges = range(1, 40_001), range(20_001, 60_001)
    first_df, second_df = (
        history(spark, (make_reading(unit, 1) for unit in unit_range))
        for unit_range in unit_ranges
    )
    merged_df = usage.estimate_units_per_band(
        usage.build_unit_sketches(first_df).union(usage.build_unit_sketches(second_df))
    )
    assert [row.approx_units for row in merged_df.collect()] == pytest.approx(
        [60_000] * 2, rel=0.05
    )


def test_heavy_hitters_include_frequent_units_and_exclude_rare_units(warehouse):
    counts = (
        warehouse.defined("align_columns")["unitid"]
        .drop_null()
        .to_pandas()
        .value_counts()
    )
    result = warehouse.run(approx_heavy_units).toPandas().set_index("unitid")
    frequencies = counts / counts.sum()
    assert (
        set(frequencies.index[frequencies >= 0.01])
        <= set(result.index)
        <= set(frequencies.index[frequencies >= 0.005])
    )
    assert (result.total_rows == counts.sum()).all()
    assert (
        (result.approx_rows - counts[result.index]).abs() <= 0.005 * counts.sum()
    ).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    unit_expr = "CASE WHEN id % 100 = 0 THEN 0 WHEN id % 250 = 1 THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS unitid"
    approx_counts = {
        row.unitid: row.approx_rows
        for row in audits.find_heavy_hitter_units(
            spark.range(500_000).selectExpr(unit_expr)
        ).collect()
    }
    assert approx_counts == pytest.approx({0: 5_000, -2: 164_333}, abs=500)


def test_stratified_sample_is_uniform_within_bands_and_deterministic(warehouse):
    rates = warehouse.frame("rated")[["unitid", "rpttimestamp", "band", "velocity"]]
    sample = warehouse.run(queries.sample_rates_by_band).toPandas()
    assert len(sample.merge(rates, validate="1:1")) == len(sample)
    for band, band_rates in rates.groupby("band").velocity:
        band_sample = sample[sample.band == band]
        assert len(band_sample) == min(200, len(band_rates))
        assert np.allclose(band_sample.weight, len(band_rates) / len(band_sample))
        ecdfs = [
            np.searchsorted(np.sort(values), band_rates) / len(values)
            for values in (band_sample.velocity, band_rates)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2
    repartitioned_df = load_readings(warehouse.spark, warehouse.folder).repartition(5)
    assert_same_rows(distributions.stratified_sample(repartitioned_df), sample)


def test_bootstrap_intervals_match_large_simulation(warehouse):
    rng = np.random.default_rng(1)
    result = warehouse.run(queries.bootstrap_rate_intervals).toPandas()
    rates_by_band = warehouse.frame("rated").groupby("band")
    assert len(result) == len(rates_by_band)
    for row in result.itertuples():
        unit_stats = (
            rates_by_band.get_group(row.band)
            .groupby("unitid")
            .velocity.agg(["sum", "size"])
            .to_numpy()
        )
        sums, counts = (rng.poisson(1, (40_000, len(unit_stats))) @ unit_stats).T
        quantiles = np.quantile(
            sums[counts > 0] / counts[counts > 0], [0.005, 0.05, 0.95, 0.995]
        )
        tolerance = 1e-9 * np.abs(quantiles).max()
        assert (row.n_units, row.avg_velocity) == (
            len(unit_stats),
            pytest.approx(unit_stats[:, 0].sum() / unit_stats[:, 1].sum()),
        )
        assert quantiles[0] - tolerance <= row.low <= quantiles[1] + tolerance
        assert quantiles[2] - tolerance <= row.high <= quantiles[3] + tolerance
    assert_same_rows(warehouse.run(queries.bootstrap_rate_intervals), result)


def expected_clipped_rates(rates: pd.DataFrame) -> list[tuple]:
    rows = []
    for band, values in rates.groupby("band").velocity:
        inliers, n_rounds = values.to_numpy(), 0
        while (
            np.ptp(inliers) > 0
            and (
                is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        rows.append((band, len(values), len(inliers), n_rounds, inliers.mean()))
    return rows


def test_sigma_clipped_means_match_brute_force(warehouse):
    assert_same_rows(
        warehouse.run(queries.clipped_mean_rate),
        expected_clipped_rates(warehouse.frame("rated")),
    )


def test_sigma_clipping_is_exact_with_coarse_bins(awkward_tables):
    result_df = clipping.compute_sigma_clipped_means(
        awkward_tables.run(load_readings), cells=3
    )
    assert_same_rows(result_df, expected_clipped_rates(awkward_tables.frame("rated")))


def test_constant_rates_are_not_clipped_and_have_null_correlations(spark):
    constant_rate_df = history(
        spark,
        (
            make_reading(1, 3 * step, 30_000 - 50 * step, m_vs=float(step))
            for step in range(1, 41)
        ),
    )
    assert_same_rows(
        clipping.compute_sigma_clipped_means(constant_rate_df),
        [(10.0, 39, 39, 0, 1 / 3)],
    )
    assert sorted_rows(distributions.compute_correlations(constant_rate_df)) == [
        ("m_vs", 39, None, None),
        ("temperature", 39, None, None),
    ]
    assert distributions.find_outliers(constant_rate_df).isEmpty()
