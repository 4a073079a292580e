"""Streaming jobs that maintain the rate table and the published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.operators.cleaning import clean
from cellfade.operators.rates import PREV_TIME
from cellfade.plans.incremental import RateStore
from cellfade.plans.landing import FileCatalog
from cellfade.schema import M_VS, REQUIRED_NAMES, SOURCE_FILE, TEMPERATURE, TIME, UNIT
from cellfade.sources import csv_files, results
from cellfade.streaming.job import StreamJob


class RateStream(StreamJob):
    """Maintain the rate table from a stream of readings, recomputing any rate that follows a late-arriving reading."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.store = RateStore(spark, location)
        self.tables = self.store.tables

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean(stream).select(SOURCE_FILE, *REQUIRED_NAMES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        temperature = F.col(TEMPERATURE).alias("temperature")
        return self.store.rates.read().select(
            UNIT, TIME, temperature, M_VS, PREV_TIME, "velocity"
        )


class ReportStream(RateStream):
    """Publish both result tables to ``<location>/results`` after every batch of readings."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.result_root = f"{location}/results"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add(batch_df, batch_id)
        self.store.publish(self.result_root)

    def result(self) -> DataFrame:
        return results.fetch(self.spark, self.result_root).select(
            "dimension", "key", "n_rates", "avg_velocity"
        )


class UploadReportStream(ReportStream):
    """Publish both result tables from a stream of uploads. A new file version retracts the previous version's rates."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.catalog = FileCatalog(spark, f"{location}/files")
        self.tables = (*self.store.tables, self.catalog.table)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        file_changes = self.catalog.consider(batch_df)
        self.store.deliver(
            csv_files.filter_valid_rows(
                csv_files.read_typed_rows(file_changes.winners)
            ),
            file_changes.winners,
            batch_id,
        )
        self.catalog.record(file_changes, batch_id)
        self.store.publish(self.result_root)
