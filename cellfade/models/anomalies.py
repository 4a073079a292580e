"""Multivariate anomaly detection for readings."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.battery import capacity
from cellfade.functions.numbers import decimal_value
from cellfade.operators.cleaning import clean
from cellfade.operators.ranking import exact_medians
from cellfade.operators.skew import join_group_stats
from cellfade.schema import (
    CHARGE,
    ENERGY,
    REQUIRED_NAMES,
    SOURCE_FILE,
    TEMPERATURE,
    UNIT,
)
from cellfade.workspace import materialize

OPTIONAL_SIGNALS = (
    "hvbatt_max_cell_temp_c",
    "hvbatt_min_cell_temp_c",
    "vehicle_speed_kph",
)
SIGNALS = (CHARGE, ENERGY, TEMPERATURE, *OPTIONAL_SIGNALS)

# Batteries differ in size, so energy is replaced by capacity relative to the unit's median.
_FEATURES = tuple(
    "relative_capacity" if signal == ENERGY else signal for signal in SIGNALS
)
# A feature's normal range is its 5th to 95th percentile interval, extended by that interval's width on each side.
_NORMAL_RANGE_QUANTILES = (0.05, 0.95)
# Eigenvalue floor for the correlation matrix, so it stays invertible when signals are nearly collinear.
_MIN_VARIANCE = 1e-3
_MIN_STDDEV = 1e-6
_MAX_MAGNITUDE = 1e100


def score_anomalies(readings: DataFrame, threshold: float = 8) -> DataFrame:
    """Return each clean reading with its ``score``, an ``is_anomaly`` flag and the most ``suspect`` signal.

    The score is the Mahalanobis distance under a Gaussian fitted to values within their normal ranges. It is high for
    extreme values and for unusual combinations of normal values, such as hot cells in freezing weather. Missing
    signals are excluded from a reading's score. The suspect is the signal least well predicted by the others.

    A reading is an anomaly if its score exceeds ``threshold`` or its charge is outside the range 0 to 100.
    """
    cleaned = clean(readings).withColumn("capacity", capacity())
    unit_medians = exact_medians(
        cleaned,
        [UNIT],
        {"typical": "capacity"},
        F.count("*").alias("n_readings"),
        superset=readings,
    )
    features_df = materialize(
        join_group_stats(cleaned, unit_medians, [UNIT], "n_readings").select(
            SOURCE_FILE,
            *REQUIRED_NAMES,
            *(decimal_value(signal).alias(signal) for signal in OPTIONAL_SIGNALS),
            F.try_divide("capacity", "typical").alias("relative_capacity"),
        )
    )
    mean, stddev, correlation = _fit_gaussian(features_df)

    @F.arrow_udf("score double, suspect string")
    def score_batch(*features: pa.Array) -> pa.Array:
        values = np.column_stack(
            [feature.to_numpy(zero_copy_only=False) for feature in features]
        )
        score, suspect = _mahalanobis_distances(
            np.clip((values - mean) / stddev, -_MAX_MAGNITUDE, _MAX_MAGNITUDE),
            correlation,
        )
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array(SIGNALS).take(suspect)], ["score", "suspect"]
        )

    is_invalid_charge = ~F.col(CHARGE).between(0, 100)
    return (
        features_df.withColumn("verdict", score_batch(*_FEATURES))
        .select(SOURCE_FILE, *REQUIRED_NAMES, "verdict.*")
        .withColumn(
            "suspect",
            F.when(is_invalid_charge, F.lit(CHARGE)).otherwise(F.col("suspect")),
        )
        .withColumn("is_anomaly", is_invalid_charge | (F.col("score") > threshold))
    )


def _fit_gaussian(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate the features' means, standard deviations and correlation matrix from values in their normal ranges."""
    quantiles = df.agg(
        *(
            F.percentile_approx(name, _NORMAL_RANGE_QUANTILES, 1_000)
            for name in _FEATURES
        )
    ).first()
    inliers = [
        F.when(F.col(name).between(2 * low - high, 2 * high - low), F.col(name))
        for name, (low, high) in zip(
            _FEATURES, (bounds or (0.0, 0.0) for bounds in quantiles)
        )
    ]
    covariances = (
        F.covar_pop(*pair) for pair in combinations_with_replacement(inliers, 2)
    )
    moments = df.agg(F.array(*map(F.avg, inliers)), F.array(*covariances)).first()
    mean, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )

    covariance = np.zeros((len(_FEATURES),) * 2)
    covariance[np.triu_indices_from(covariance)] = upper_triangle
    stddev = np.maximum(np.sqrt(covariance.diagonal()), _MIN_STDDEV)
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddev, stddev), UPLO="U"
    )
    return (
        mean,
        stddev,
        (eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE)) @ eigenvectors.T,
    )


def _mahalanobis_distances(
    standardised: np.ndarray, correlation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance over its non-missing features, and the index of its most extreme conditional z-score."""
    score = np.zeros(len(standardised))
    suspect = np.zeros(len(standardised), dtype=int)
    is_observed = ~np.isnan(standardised)
    patterns = np.packbits(is_observed, axis=1)[:, 0]
    for pattern in np.unique(patterns):
        row_indices = np.flatnonzero(patterns == pattern)
        feature_indices = np.flatnonzero(is_observed[row_indices[0]])
        precision = np.linalg.inv(correlation[np.ix_(feature_indices, feature_indices)])
        values = standardised[np.ix_(row_indices, feature_indices)]
        scaled_residuals = values @ precision
        score[row_indices] = np.sqrt((values * scaled_residuals).sum(axis=1))
        suspect[row_indices] = feature_indices[
            (scaled_residuals**2 / precision.diagonal()).argmax(axis=1)
        ]
    return score, suspect
