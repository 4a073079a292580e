"""Streaming jobs that maintain monitoring tables: hourly metrics, each unit's latest state, and capacity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.analysis.capacity import find_low_capacity_onsets
from cellfade.functions.battery import HOUR_SECONDS, capacity, epoch_day
from cellfade.operators.cleaning import clean
from cellfade.operators.ranking import exact_medians
from cellfade.operators.scopes import filter_to_units, filter_to_matching_days
from cellfade.schema import CHARGE, DAY, TEMPERATURE, TIEBREAK_COLUMNS, TIME, UNIT
from cellfade.sources.stored_table import StoredTable
from cellfade.sources.tables import empty_table
from cellfade.streaming.job import StreamJob

_HOURLY_KEYS = (DAY, UNIT, "hour_start")
# Maps each hourly metric to the function that merges its partial aggregates.
_METRIC_AGGREGATES = {
    "n_readings": F.sum,
    "total_capacity": F.sum,
    "min_capacity": F.min,
    "max_capacity": F.max,
    "min_temperature": F.min,
    "max_temperature": F.max,
}


class HourlyCapacityStream(StreamJob):
    """Aggregate capacity and temperature metrics per unit and hour.

    Hourly windows are never finalized, so streaming state would grow without bound. Instead, each batch's metrics are
    merged with the stored aggregates for the affected days.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = self._by_hour(self.prepare(empty_table(spark))).schema
        self.table = StoredTable(
            spark,
            f"{location}/table",
            schema,
            key=(UNIT, "hour_start"),
            sort_by=_HOURLY_KEYS,
        )
        self.tables = (self.table,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream).select(
            epoch_day().alias(DAY),
            UNIT,
            (F.col(TIME) - F.pmod(TIME, HOUR_SECONDS)).alias("hour_start"),
            F.lit(1).alias("n_readings"),
            *(
                capacity().alias(name)
                for name in ("total_capacity", "min_capacity", "max_capacity")
            ),
            *(
                F.col(TEMPERATURE).alias(name)
                for name in ("min_temperature", "max_temperature")
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(batch_id - 1, filter_to_matching_days(batch_df))
        self.table.merge(
            existing_df, self._by_hour(batch_df.unionByName(existing_df)), batch_id
        )

    def result(self) -> DataFrame:
        hourly_df = (
            self.table.read()
            .drop(DAY)
            .withColumnRenamed("total_capacity", "avg_capacity")
        )
        return hourly_df.withColumn(
            "avg_capacity", F.col("avg_capacity") / F.col("n_readings")
        )

    @staticmethod
    def _by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOURLY_KEYS).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _METRIC_AGGREGATES.items())
        )


class LatestStateStream(StreamJob):
    """Track the latest row per unit in streaming state. Late or duplicate readings never overwrite newer values."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = self.prepare(empty_table(spark)).schema
        self.table = StoredTable(spark, f"{location}/table", schema, key=(UNIT,))
        self.tables = (self.table,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max(F.struct(TIME, *TIEBREAK_COLUMNS))
        return (
            clean(stream)
            .groupBy(UNIT)
            .agg(
                latest[TIME].alias(TIME),
                latest[CHARGE].alias("charge"),
                latest[TEMPERATURE].alias("temperature"),
                capacity(latest).alias("capacity"),
                F.min(TIME).alias("first_time"),
                F.count("*").alias("n_readings"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # Force evaluation of a replayed batch; otherwise Spark won't commit its aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CapacityAlertStream(StreamJob):
    """Alert when a unit's daily capacity first drops 10% below its peak, and retract alerts invalidated by late data.

    An exact median needs all of a day's values, so they are stored in a table rather than in streaming state. Each
    batch recomputes the affected days and the alerts for their units. ``alerts.changes`` reports the alerts that a
    batch raised and retracted.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        daily_schema = f"{UNIT} long, {DAY} long, capacity double"
        key = (UNIT, DAY)
        self.capacities = StoredTable(
            spark, f"{location}/capacities", daily_schema, sort_by=(DAY, UNIT)
        )
        self.daily = StoredTable(spark, f"{location}/daily", daily_schema, key, key)
        self.alerts = StoredTable(
            spark, f"{location}/alerts", f"{daily_schema}, peak double", key, key
        )
        self.tables = (self.capacities, self.daily, self.alerts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream).select(
            UNIT, epoch_day().alias(DAY), capacity().alias("capacity")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.capacities.append(batch_df, batch_id)
        capacities_df = self.capacities.read(
            batch_id,
            filter_to_matching_days(
                self.capacities.added(batch_id), may_be_crowded=True
            ),
        )
        self.daily.upsert(
            exact_medians(capacities_df, [UNIT, DAY], {"capacity": "capacity"}),
            batch_id,
        )
        unit_filter = filter_to_units(self.daily.added(batch_id))
        self.alerts.merge(
            self.alerts.read(batch_id - 1, unit_filter),
            find_low_capacity_onsets(self.daily.read(batch_id, unit_filter)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
