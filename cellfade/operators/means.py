"""The two standard reports: the mean loss rate by m_vs and by ambient temperature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.ranking import with_rank
from cellfade.schema import M_VS, TEMPERATURE

# Maps each report dimension to the column whose exact values are its grouping keys.
DIMENSIONS = {"m_vs": M_VS, "temperature": TEMPERATURE}


def unpivot_dimensions(rates: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the two dimensions into ``dimension`` and ``key``, so one pass over the rates serves both reports."""
    keys = [F.col(column).alias(dimension) for dimension, column in DIMENSIONS.items()]
    return rates.unpivot(list(id_cols), keys, "dimension", "key")


def mean_rate(rates: DataFrame, *keys: str) -> DataFrame:
    """Compute the count and mean of the rates per key. The mean is not weighted by interval length."""
    return rates.groupBy(*keys).agg(
        F.count("*").alias("n_rates"), F.avg("velocity").alias("avg_velocity")
    )


def health_report(rates: DataFrame) -> DataFrame:
    """Return both reports in one table: ``dimension``, ``key``, ``n_rates`` and ``avg_velocity``."""
    return mean_rate(unpivot_dimensions(rates, "velocity"), "dimension", "key")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by dimension, then by key in ascending numeric order."""
    return report.orderBy("dimension", "key")


def ranked_dimension_report(rates: DataFrame, dimension: str) -> DataFrame:
    """Return one dimension's report, sorted by key, with each row's 1-based ``position``."""
    key = DIMENSIONS[dimension]
    means = mean_rate(rates, key).withColumn("dimension", F.lit(dimension))
    return (
        with_rank(means, ["dimension"], [key])
        .select(
            key, "avg_velocity", "n_rates", (F.col("n_below") + 1).alias("position")
        )
        .orderBy(key)
    )
