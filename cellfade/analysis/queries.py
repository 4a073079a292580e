"""Queries that run the descriptive analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.analysis import breakdowns, capacity, clipping, distributions, usage
from cellfade.sources.stored_table import StoredTable
from cellfade.sources.tables import load_readings
from cellfade.workspace import work_folder


def time_weighted_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return total capacity loss divided by total time, by temperature and by m_vs."""
    return breakdowns.compute_time_weighted_rates(load_readings(spark, tables_dir))


def rate_by_temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean loss rate per five-degree band, with counts, standard deviation and standard error."""
    return breakdowns.aggregate_by_temperature_band(load_readings(spark, tables_dir))


def rate_by_m_vs_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean loss rate per m_vs decile."""
    return breakdowns.aggregate_by_m_vs_decile(load_readings(spark, tables_dir))


def rate_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean loss rate per temperature band and m_vs band, with marginal and overall means."""
    return breakdowns.build_rate_grid(load_readings(spark, tables_dir))


def rate_by_fleet_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each fleet's weekly and cumulative mean loss rates."""
    return breakdowns.aggregate_by_fleet_week(load_readings(spark, tables_dir))


def rate_by_other_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean loss rate by speed, cell temperatures, altitude and HVAC energy."""
    return breakdowns.aggregate_by_signal_bands(load_readings(spark, tables_dir))


def robust_rate_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact quartiles and a trimmed mean of the loss rate per temperature band."""
    return distributions.compute_robust_summary(load_readings(spark, tables_dir))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate loss rate percentiles per temperature band, including the tails."""
    return distributions.compute_approx_quantiles(load_readings(spark, tables_dir))


def rate_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Pearson and Spearman correlations of the loss rate with temperature and with m_vs."""
    return distributions.compute_correlations(load_readings(spark, tables_dir))


def rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's outlier rates, which suggest gauge faults."""
    return distributions.find_outliers(load_readings(spark, tables_dir))


def sample_rates_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible sample of rates, stratified by band so that rare temperatures are represented."""
    return distributions.stratified_sample(load_readings(spark, tables_dir))


def bootstrap_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for each band's mean loss rate, clustered by unit."""
    return distributions.compute_bootstrap_intervals(load_readings(spark, tables_dir))


def clipped_mean_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sigma-clipped mean loss rate per temperature band."""
    return clipping.compute_sigma_clipped_means(load_readings(spark, tables_dir))


def unit_daily_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's daily capacity, 30-day moving average and loss per day since the previous observed day."""
    return capacity.compute_daily_trend(load_readings(spark, tables_dir))


def smoothed_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's capacity, exponentially smoothed with a one-hour half-life to reduce noise."""
    return capacity.smoothed(load_readings(spark, tables_dir))


def unit_state_of_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each battery's current capacity as a fraction of its initial observed capacity."""
    return capacity.compute_state_of_health(load_readings(spark, tables_dir))


def fastest_fading_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten batteries with the fastest capacity fade in each fleet."""
    return capacity.find_fastest_fading_units(load_readings(spark, tables_dir))


def capacity_by_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the median capacity retention per 10,000 km odometer band."""
    return capacity.compute_retention_by_mileage(load_readings(spark, tables_dir))


def temperature_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each battery's observed time and mean state of charge per temperature band."""
    return usage.compute_temperature_exposure(load_readings(spark, tables_dir))


def loss_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's capacity loss per observed equivalent full cycle."""
    return usage.compute_loss_per_cycle(load_readings(spark, tables_dir))


def charge_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's charging sessions, with capacity estimated as energy gained per percentage point of charge."""
    return usage.detect_charging_sessions(load_readings(spark, tables_dir))


def trip_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each unit's trips, with energy consumption per kilometre and mean temperature."""
    return usage.detect_trips(load_readings(spark, tables_dir))


def approx_units_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct vehicle counts per temperature band, weekly and overall, from stored sketches."""
    sketches = usage.build_unit_sketches(load_readings(spark, tables_dir))
    table = StoredTable(spark, work_folder(spark, "sketches"), sketches.schema)
    table.append(sketches)
    return usage.estimate_units_per_band(table.read())
