"""The declared telemetry schema: table column names, CSV header names and data types."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CHARGE = "battery_state_of_charge_pct"
TEMPERATURE = "ambient_air_temperature_degc"
UNIT = "unitid"
TIME = "rpttimestamp"
M_VS = "m_vs"
ENERGY = "battery_available_energy_wh"

SOURCE_FILE = "source_file"
LOADED_AT = "loaded_at"
DAY = "epoch_day"


class ColumnSpec(NamedTuple):
    """A column that loggers are known to export."""

    name: str
    header: str
    data_type: DataType


# The six analysed columns, in canonical order. A file must have all of them.
REQUIRED_COLUMNS = (
    ColumnSpec(CHARGE, CHARGE, DoubleType()),
    ColumnSpec(TEMPERATURE, TEMPERATURE, DoubleType()),
    ColumnSpec(UNIT, "unitID", LongType()),
    ColumnSpec(TIME, "RptTimestamp", LongType()),
    ColumnSpec(M_VS, M_VS, DoubleType()),
    ColumnSpec(ENERGY, ENERGY, LongType()),
)

# Optional columns: row indexes added by exporters, location, and additional vehicle signals.
OPTIONAL_COLUMNS = (
    ColumnSpec("c0", "_c0", LongType()),
    ColumnSpec("unnamed_0", "Unnamed: 0", StringType()),
    ColumnSpec("unnamed_0_1", "Unnamed: 0.1", StringType()),
    ColumnSpec("latitude", "Latitude", StringType()),
    ColumnSpec("longitude", "Longitude", StringType()),
    ColumnSpec("altitude", "Altitude", StringType()),
    ColumnSpec("odometer_distance_m", "odometer_distance_m", StringType()),
    ColumnSpec("hvbatt_max_cell_temp_c", "hvbatt_max_cell_temp_c", StringType()),
    ColumnSpec("hvbatt_min_cell_temp_c", "hvbatt_min_cell_temp_c", StringType()),
    ColumnSpec("fleet", "fleet", StringType()),
    ColumnSpec("mil_v", "mil_V", StringType()),
    ColumnSpec("battery_regen_lifetime_wh", "battery_regen_lifetime_wh", StringType()),
    ColumnSpec("hvac_cycle_wh", "hvac_cycle_wh", StringType()),
    ColumnSpec("vehicle_speed_kph", "vehicle_speed_kph", StringType()),
)

DECLARED_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
REQUIRED_NAMES = tuple(column.name for column in REQUIRED_COLUMNS)

# Readings with the same unit and timestamp are sorted by these columns, so results never depend on row order.
TIEBREAK_COLUMNS = (ENERGY, CHARGE, TEMPERATURE, M_VS)

READING_SCHEMA = StructType(
    [StructField(column.name, column.data_type) for column in REQUIRED_COLUMNS]
)
HISTORY_SCHEMA = StructType(
    [StructField(SOURCE_FILE, StringType()), StructField(LOADED_AT, TimestampNTZType())]
    + [StructField(column.name, column.data_type) for column in DECLARED_COLUMNS]
)
