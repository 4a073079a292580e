"""Sigma clipping: the mean rate per temperature band after iterative outlier removal.

A band's remaining rates always lie in a single interval. Each pass over the rates summarises that interval as a
histogram of bounded size, with exact moments, minimum and maximum per bin. Clipping then iterates on the histogram as
long as the bounds fall between bins; another pass is needed only when a bound splits a bin. A small band has one bin
per distinct value, so it converges in the first pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.columns import union_by_name
from cellfade.operators.rates import banded_rates
from cellfade.operators.skew import skew_aware_join
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.workspace import materialize

_CLIPPING_STATE_SCHEMA = "band double, n_rates long, n_kept long, n_rounds int, clipped_mean double, low double, high double"


def compute_sigma_clipped_means(
    readings: DataFrame, n_sigma: float = 4, cells: int | None = None
) -> DataFrame:
    """Compute each band's mean rate, dropping rates over ``n_sigma`` standard deviations from it until convergence.

    ``cells`` is the number of histogram bins and defaults to the per-task row limit. Fewer bins can require more
    passes but do not reduce precision.
    """
    cells = cells or MAX_GROUP_ROWS.of(readings.sparkSession)
    rates = materialize(banded_rates(readings).select("band", "velocity"))
    pending = materialize(
        rates.groupBy("band").agg(
            F.count("*").alias("n_rates"),
            F.lit(0).alias("n_rounds"),
            F.min("velocity").alias("low"),
            F.max("velocity").alias("high"),
        )
    )

    def clip_band(histogram: pd.DataFrame) -> pd.DataFrame:
        return _clip_histogram(histogram, n_sigma)

    converged = []
    while True:
        band_states = materialize(
            _build_histograms(rates, pending, cells)
            .groupBy("band")
            .applyInPandas(clip_band, _CLIPPING_STATE_SCHEMA)
        )
        converged.append(band_states.where(F.isnotnull("n_kept")).drop("low", "high"))
        pending = band_states.where(F.isnull("n_kept"))
        if pending.isEmpty():
            return union_by_name(*converged)


def _build_histograms(
    rates: DataFrame, band_states: DataFrame, cells: int
) -> DataFrame:
    velocity = F.col("velocity")
    normalized_rate = F.try_divide(
        velocity - F.col("low"), F.col("high") - F.col("low")
    )
    bin_key = F.when(F.col("n_rates") <= cells, velocity).otherwise(
        F.floor(normalized_rate * cells)
    )
    return (
        skew_aware_join(rates, band_states, ["band"], "inner")
        .where(velocity.between(F.col("low"), F.col("high")))
        .groupBy("band", "n_rates", "n_rounds", bin_key.alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.avg(velocity).alias("mean"),
            F.var_pop(velocity).alias("variance"),
            F.min(velocity).alias("least"),
            F.max(velocity).alias("greatest"),
        )
    )


def _clip_histogram(histogram: pd.DataFrame, n_sigma: float) -> pd.DataFrame:
    """Sigma-clip one band's histogram. Return the final result if it converges, or the bounds for the next pass."""
    state = histogram.iloc[:1][["band", "n_rates"]].assign(
        n_kept=None, clipped_mean=None, low=None, high=None
    )
    n_rounds = histogram["n_rounds"].iloc[0]
    bins = histogram.sort_values("least")[
        ["n", "mean", "variance", "least", "greatest"]
    ].to_numpy(float)
    while True:
        counts, bin_mean, bin_variance, bin_min, bin_max = bins.T
        mean = np.average(bin_mean, weights=counts)
        max_deviation = n_sigma * np.sqrt(
            np.average(bin_variance + (bin_mean - mean) ** 2, weights=counts)
        )
        low = mean - max_deviation
        high = mean + max_deviation
        has_outliers = (bin_min < low) | (bin_max > high)
        if bin_min[0] == bin_max[-1] or not has_outliers.any():
            return state.assign(
                n_rounds=n_rounds, n_kept=int(counts.sum()), clipped_mean=mean
            )
        n_rounds += 1
        if (has_outliers & (bin_max >= low) & (bin_min <= high)).any():
            return state.assign(
                n_rounds=n_rounds, low=max(low, bin_min[0]), high=min(high, bin_max[-1])
            )
        bins = bins[~has_outliers]
