"""Additional breakdowns of the mean loss rate, beyond the standard results by temperature and m_vs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.battery import (
    epoch_week,
    normalized_fleet_name,
    temperature_band,
)
from cellfade.functions.numbers import band, decimal_value, difference, floor_div
from cellfade.operators.means import unpivot_dimensions
from cellfade.operators.ranking import with_rank
from cellfade.operators.rates import (
    PREV_CAPACITY,
    PREV_TIME,
    banded_rates,
    compute_intervals,
    rated,
)
from cellfade.schema import M_VS, TIME, UNIT

# Band width for each optional signal that the loss rate is broken down by.
SIGNAL_BANDS = {
    "vehicle_speed_kph": 10,
    "hvbatt_max_cell_temp_c": 5,
    "hvbatt_min_cell_temp_c": 5,
    "altitude": 100,
    "hvac_cycle_wh": 1000,
}


def _aggregate_rate_subtotals(rates: DataFrame, *keys) -> DataFrame:
    return rates.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("velocity").alias("total")
    )


def compute_time_weighted_rates(readings: DataFrame) -> DataFrame:
    """Compute total capacity loss divided by total time, by temperature and by m_vs.

    Weighting by duration keeps short, noisy intervals from outweighing long ones.
    """
    loss = F.col(PREV_CAPACITY) - F.col("capacity")
    intervals = (
        compute_intervals(readings)
        .filter(F.isnotnull(PREV_TIME))
        .withColumn("loss", loss)
    )
    return (
        unpivot_dimensions(intervals, TIME, PREV_TIME, "loss")
        .groupBy("dimension", "key")
        .agg(
            F.count("*").alias("n_intervals"),
            F.try_sum(F.try_subtract(TIME, PREV_TIME)).alias("total_seconds"),
            (F.sum("loss") / F.sum(difference(TIME, PREV_TIME))).alias(
                "weighted_velocity"
            ),
        )
    )


def aggregate_by_temperature_band(readings: DataFrame) -> DataFrame:
    """Compute the mean loss rate per five-degree band, with counts, standard deviation and standard error."""
    stddev = F.stddev_samp("velocity")
    return (
        banded_rates(readings)
        .groupBy("band")
        .agg(
            F.count("*").alias("n_rates"),
            F.count_distinct(UNIT).alias("n_units"),
            F.avg("velocity").alias("avg_velocity"),
            stddev.alias("stddev_velocity"),
            (stddev / F.sqrt(F.count("*"))).alias("std_error"),
            (F.count_if(F.col("velocity") > 0) / F.count("*")).alias("share_losing"),
        )
    )


def aggregate_by_m_vs_decile(readings: DataFrame) -> DataFrame:
    """Compute the mean loss rate per m_vs decile. Ties fall in the same decile, so a decile can be empty."""
    subtotals = _aggregate_rate_subtotals(rated(readings), M_VS).withColumn(
        "dimension", F.lit(M_VS)
    )
    decile = floor_div(10 * F.col("n_below"), F.col("n_total")) + 1
    return (
        with_rank(subtotals, ["dimension"], [M_VS], weight="n")
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            F.min(M_VS).alias("min_m_vs"),
            F.max(M_VS).alias("max_m_vs"),
            F.sum("n").alias("n_rates"),
            (F.sum("total") / F.sum("n")).alias("avg_velocity"),
        )
    )


def build_rate_grid(readings: DataFrame, m_vs_width: float = 10) -> DataFrame:
    """Cube the mean loss rate by temperature band and m_vs band. A null band marks a subtotal or the grand total."""
    bands = temperature_band().alias("temperature_band"), band(M_VS, m_vs_width).alias(
        "m_vs_band"
    )
    return (
        _aggregate_rate_subtotals(rated(readings), *bands, UNIT)
        .cube("temperature_band", "m_vs_band")
        .agg(
            F.sum("n").alias("n_rates"),
            F.count_distinct(UNIT).alias("n_units"),
            (F.sum("total") / F.sum("n")).alias("avg_velocity"),
        )
    )


def aggregate_by_fleet_week(readings: DataFrame) -> DataFrame:
    """Compute each fleet's weekly mean loss rate and its cumulative mean through that week."""
    rates = rated(
        readings.withColumn("fleet", normalized_fleet_name()), {"fleet": "max"}
    )
    cumulative_window = Window.partitionBy("fleet").orderBy("week")
    return _aggregate_rate_subtotals(rates, "fleet", epoch_week().alias("week")).select(
        "fleet",
        "week",
        F.col("n").alias("n_rates"),
        (F.col("total") / F.col("n")).alias("avg_velocity"),
        (
            F.sum("total").over(cumulative_window) / F.sum("n").over(cumulative_window)
        ).alias("avg_to_date"),
    )


def get_rates_with_signals(readings: DataFrame, signals: list[str]) -> DataFrame:
    """Return loss rates with ``signals`` parsed as numbers: the maximum across duplicate readings, or null if none."""
    parsed = readings.withColumns({signal: decimal_value(signal) for signal in signals})
    return rated(parsed, dict.fromkeys(signals, "max"))


def aggregate_by_signal_bands(
    readings: DataFrame, band_widths: Mapping[str, float] = SIGNAL_BANDS
) -> DataFrame:
    """Compute the mean loss rate per signal band. Rows with no numeric value are skipped for that signal only."""
    bands = [band(signal, width).alias(signal) for signal, width in band_widths.items()]
    return (
        get_rates_with_signals(readings, list(band_widths))
        .unpivot("velocity", bands, "signal", "band")
        .filter(F.isnotnull("band"))
        .groupBy("signal", "band")
        .agg(F.count("*").alias("n_rates"), F.avg("velocity").alias("avg_velocity"))
    )
