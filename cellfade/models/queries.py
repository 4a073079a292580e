"""Queries that fit the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.models import (
    anomalies,
    band_effects,
    clusters,
    fade,
    regression,
    signal_influence,
)
from cellfade.sources.tables import load_readings


def rate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear model of the loss rate on temperature and m_vs."""
    return regression.fit_linear_model(load_readings(spark, tables_dir))


def unit_adjusted_temperature_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect of temperature on the loss rate, controlling for differences between vehicles."""
    return band_effects.fit_band_effects(load_readings(spark, tables_dir))


def robust_fade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each battery's capacity trend, downweighting outliers caused by gauge faults."""
    return fade.fit_robust_trends(load_readings(spark, tables_dir))


def capacity_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment each battery's history at its capacity change points."""
    return fade.segment_by_capacity_level(load_readings(spark, tables_dir))


def remaining_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the days left until each battery reaches 80 percent of its starting capacity."""
    return fade.days_left(load_readings(spark, tables_dir))


def fade_temperature_law(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit an Arrhenius law relating long-term capacity fade to temperature."""
    return fade.fit_arrhenius_law(load_readings(spark, tables_dir))


def capacity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest a forecast of each battery's daily capacity on its latest days."""
    return fade.backtest_forecast(load_readings(spark, tables_dir))


def rate_model_by_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the declared signals by random forest permutation importance on held-out loss rates."""
    return signal_influence.rank_signals(load_readings(spark, tables_dir))


def unit_usage_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster vehicles by their operating conditions."""
    return clusters.cluster_units_by_usage(load_readings(spark, tables_dir))


def reading_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute an anomaly score for every clean reading, to catch faults that the null and zero filters miss."""
    return anomalies.score_anomalies(load_readings(spark, tables_dir))
