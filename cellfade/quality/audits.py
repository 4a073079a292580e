"""Audits of the landed history: column profiles, rows dropped by cleaning, and diffs against incoming deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from cellfade.functions.numbers import decimal_value, is_finite
from cellfade.operators.cleaning import is_clean, is_complete
from cellfade.operators.rates import PREV_CAPACITY, PREV_TIME, compute_intervals
from cellfade.operators.skew import skew_aware_join
from cellfade.schema import (
    DECLARED_COLUMNS,
    LOADED_AT,
    REQUIRED_NAMES,
    SOURCE_FILE,
    UNIT,
    ColumnSpec,
)
from cellfade.workspace import materialize

_VALUE_COLUMN_TYPES = {"text": StringType(), "real": DoubleType(), "whole": LongType()}
_SKETCH_GROUPS = 256


def build_cleaning_funnel(readings: DataFrame) -> DataFrame:
    """Count, per file, the rows dropped by each rule of the analysis and the rows that produced a rate."""
    cleaning_counts = readings.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_complete(readings)).alias("n_missing"),
        F.count_if(is_clean(readings)).alias("n_clean"),
    )
    interval_counts = (
        compute_intervals(readings, {SOURCE_FILE: "min"})
        .groupBy(SOURCE_FILE)
        .agg(
            F.count_if(F.isnull(PREV_TIME)).alias("n_first"),
            F.count_if(F.col("capacity") == F.col(PREV_CAPACITY)).alias("n_unchanged"),
            F.count_if(F.col("capacity") != F.col(PREV_CAPACITY)).alias("n_rated"),
        )
    )
    return (
        cleaning_counts.join(interval_counts, SOURCE_FILE, "left")
        .fillna(0)
        .selectExpr(
            SOURCE_FILE,
            "n_rows",
            "n_missing",
            "n_rows - n_missing - n_clean AS n_zero",
            "n_first",
            "n_clean - n_first - n_unchanged - n_rated AS n_tied",
            "n_unchanged",
            "n_rated",
        )
    )


def monthly_profile(readings: DataFrame) -> DataFrame:
    """Profile declared columns by load month: null, numeric, zero and other counts, range and exact distinct count.

    Values are counted first, so that each distinct string is parsed only once.
    """

    def build_stack_args(column: ColumnSpec) -> list[Column]:
        typed_values = (
            F.col(column.name) if data_type == column.data_type else F.lit(None)
            for data_type in _VALUE_COLUMN_TYPES.values()
        )
        return [F.lit(column.name), *typed_values]

    unpivoted = F.stack(
        F.lit(len(DECLARED_COLUMNS)),
        *(arg for column in DECLARED_COLUMNS for arg in build_stack_args(column)),
    )
    month = F.date_format(F.to_date(LOADED_AT), "yyyy-MM")
    numeric_value = F.coalesce(
        decimal_value("text"),
        F.when(is_finite("real"), F.col("real")),
        F.col("whole").cast("double"),
    )
    is_null = F.isnull("text") & F.isnull("real") & F.isnull("whole")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        readings.withColumn("load_month", month)
        .select("load_month", unpivoted.alias("column_name", *_VALUE_COLUMN_TYPES))
        .groupBy("load_month", "column_name", *_VALUE_COLUMN_TYPES)
        .count()
        .withColumn("number", numeric_value + 0.0)
        .groupBy("load_month", "column_name")
        .agg(
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(F.isnotnull("number")).alias("n_numbers"),
            count_rows_where(~is_null & F.isnull("number")).alias("n_other"),
            count_rows_where(F.col("number") == 0).alias("n_zero"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def diff_delivery(readings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Count the rows each delivered file would add and remove, comparing the required columns and counting duplicates."""
    existing = skew_aware_join(
        readings,
        materialize(delivery.select(SOURCE_FILE).distinct()),
        [SOURCE_FILE],
        "left_semi",
    )

    def tag_rows(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(SOURCE_FILE, *REQUIRED_NAMES, F.lit(is_new).alias("is_new"))

    count_delta = F.col("new") - F.col("old")
    status = F.when(F.col("n_old") == 0, "new").when(
        F.col("n_added") + F.col("n_removed") == 0, "unchanged"
    )
    return (
        tag_rows(existing, False)
        .unionByName(tag_rows(delivery, True))
        .groupBy(SOURCE_FILE, *REQUIRED_NAMES)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("n_removed"),
        )
        .select(
            SOURCE_FILE,
            status.otherwise("changed").alias("status"),
            "n_old",
            "n_new",
            "n_added",
            "n_removed",
        )
    )


def find_heavy_hitter_units(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find, in one pass, every unit with at least ``min_share`` of the rows, and none with less than half that share.

    Only fixed-size frequent-items sketches are shuffled. They are sized to keep the error below a tenth of
    ``min_share``, and merged in two levels so that no task receives a sketch from every input split.
    """
    max_items_tracked = round(40 / min_share)
    top_k = round(2 / min_share)
    sketches = (
        readings.filter(F.isnotnull(UNIT))
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(
            F.expr(f"approx_top_k_accumulate({UNIT}, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant to keep empty partitions out of the sketch merge, which fails on them.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("n_rows").alias("total_rows"),
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .select(
            F.col("item").alias(UNIT), F.col("count").alias("approx_rows"), "total_rows"
        )
    )
