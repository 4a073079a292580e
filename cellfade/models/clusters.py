"""Cluster vehicles by their operating conditions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.cleaning import clean
from cellfade.operators.ranking import exact_medians
from cellfade.schema import CHARGE, M_VS, TEMPERATURE, UNIT
from cellfade.workspace import materialize

FEATURES = ("median_temperature", "median_charge", "avg_m_vs")

_UNITS_PER_TASK = 100_000
_N_RESTARTS = 25
# Floating-point means depend on summation order, so features are rounded to this many digits before comparison.
_ROUNDING_DIGITS = 9


def cluster_units_by_usage(
    readings: DataFrame, n_clusters: int = 4, min_readings: int = 20, seed: int = 0
) -> DataFrame:
    """Return each unit's usage features and k-means ``cluster``, with clusters numbered from coldest to warmest.

    Features are standardised for fitting. Units are partitioned and sorted deterministically first, because k-means
    initialisation depends on row order.
    """
    unit_stats = exact_medians(
        clean(readings),
        [UNIT],
        {"median_temperature": TEMPERATURE, "median_charge": CHARGE},
        F.avg(M_VS).alias("avg_m_vs"),
        F.count("*").alias("n_readings"),
        superset=readings,
    )
    units = materialize(
        unit_stats.filter(F.col("n_readings") >= min_readings).select(UNIT, *FEATURES)
    )
    moment_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    n_units, *moments = units.agg(F.count("*"), *moment_exprs).first()
    standardised = [
        F.round((F.col(name) - mean) / stddev, _ROUNDING_DIGITS)
        for name, (mean, stddev) in zip(FEATURES, moments)
        if n_units and stddev > abs(mean) * 10.0**-_ROUNDING_DIGITS
    ]
    k = (
        units.select(standardised).distinct().limit(n_clusters).count()
        if standardised
        else 1
    )
    if k == 1:
        return units.withColumn("cluster", F.lit(0))

    features_df = units.withColumn("features", array_to_vector(F.array(*standardised)))
    sorted_df = features_df.repartition(
        1 + n_units // _UNITS_PER_TASK, UNIT
    ).sortWithinPartitions(UNIT)
    for attempt in range(_N_RESTARTS):
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, maxIter=100
        ).fit(sorted_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            centroids = [tuple(centroid) for centroid in model.clusterCenters()]
            cluster_ids = F.lit(
                [sorted(centroids).index(centroid) for centroid in centroids]
            )
            return model.transform(features_df).select(
                UNIT, *FEATURES, cluster_ids[F.col("prediction")].alias("cluster")
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_N_RESTARTS} attempts"
    )
