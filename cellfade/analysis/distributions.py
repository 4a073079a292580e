"""Loss rate distributions: quantiles, correlations, outliers, samples and confidence intervals."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.numbers import floor_div
from cellfade.operators.cleaning import clean, drop_zero_or_null_rates
from cellfade.operators.means import DIMENSIONS, unpivot_dimensions
from cellfade.operators.ranking import exact_medians, quantile, ranked_values, with_rank
from cellfade.operators.rates import banded_rates, compute_intervals_from_clean, rated
from cellfade.operators.series import SeriesSize, transform_by_series_size
from cellfade.operators.skew import join_group_stats
from cellfade.schema import TIME, UNIT
from cellfade.workspace import materialize

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_CELLS_PER_MATMUL = 1_024
_RESAMPLED_SUMS_SCHEMA = (
    "band double, n_units long, resample long, n double, total double"
)


def _deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1) that is stable across task retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2.0**53


def compute_robust_summary(readings: DataFrame) -> DataFrame:
    """Compute exact rate quartiles and a trimmed mean (5% off each tail) per temperature band."""
    n_trim = floor_div("n_total", 20)
    n_retained = F.least(
        F.col("n_below") + F.col("n_equal"), F.col("n_total") - n_trim
    ) - F.greatest("n_below", n_trim)
    weight = F.when(n_retained > 0, n_retained)
    return (
        ranked_values(banded_rates(readings), ["band"], "velocity")
        .groupBy("band")
        .agg(
            F.sum("n_equal").alias("n_rates"),
            *(
                quantile("velocity", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ),
            (F.sum(weight * F.col("velocity")) / F.sum(weight)).alias("trimmed_mean"),
        )
    )


def compute_approx_quantiles(
    readings: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate rate percentiles per temperature band, with relative rank error at most 1/``accuracy``."""
    percentiles = F.percentile_approx(
        "velocity", [percent / 100 for percent in percents], accuracy
    )
    return (
        banded_rates(readings)
        .groupBy("band")
        .agg(F.count("*").alias("n_rates"), percentiles.alias("velocity"))
        .withColumn("percent", F.lit(list(percents)))
        .select("band", "n_rates", F.inline(F.arrays_zip("percent", "velocity")))
        .select("band", "percent", "n_rates", "velocity")
    )


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the rate's Pearson and Spearman correlations with m_vs and temperature; null for a constant variable.

    Rate ranks are summed per key before the keys are ranked, which avoids joining key ranks back to the rates.
    """
    rates = materialize(rated(readings).select(*DIMENSIONS.values(), "velocity"))
    centred_rank = F.col("n_below") + (F.col("n_equal") - F.col("n_total")) / 2
    rate_ranks = ranked_values(
        rates.withColumn("of", F.lit("velocity")), ["of"], "velocity"
    ).select("velocity", "n_equal", centred_rank.alias("rank"))
    key_stats = (
        unpivot_dimensions(
            join_group_stats(rates, rate_ranks, ["velocity"], "n_equal"), "rank"
        )
        .groupBy("dimension", "key")
        .agg(
            F.count("*").alias("n_equal"),
            F.sum("rank").alias("ranks"),
            F.sum(F.col("rank") ** 2).alias("squares"),
        )
    )
    denominator = F.sqrt(F.sum(F.col("n_equal") * centred_rank**2)) * F.sqrt(
        F.sum("squares")
    )
    spearman_stats = (
        with_rank(key_stats, ["dimension"], ["key"], weight="n_equal")
        .groupBy("dimension")
        .agg(
            F.try_divide(F.sum(centred_rank * F.col("ranks")), denominator).alias(
                "spearman"
            )
        )
    )
    pearson = F.try_divide(
        F.covar_pop("key", "velocity"), F.stddev_pop("key") * F.stddev_pop("velocity")
    )
    pearson_stats = (
        unpivot_dimensions(rates, "velocity")
        .groupBy("dimension")
        .agg(F.count("*").alias("n"), pearson.alias("pearson"))
    )
    return (
        readings.sparkSession.range(1)
        .select(F.explode(F.lit(list(DIMENSIONS))).alias("dimension"))
        .join(pearson_stats, "dimension", "left")
        .join(spearman_stats, "dimension", "left")
        .select(
            "dimension",
            F.coalesce("n", F.lit(0)).alias("n_rates"),
            "pearson",
            "spearman",
        )
    )


def find_outliers(
    readings: DataFrame, max_score: float = 10, min_rates: int = 10
) -> DataFrame:
    """Return rates more than ``max_score`` median absolute deviations from their unit's median."""
    deviation = F.col("velocity") - F.col("unit_median")

    def compute_rates_with_mad(df: DataFrame, size: SeriesSize) -> DataFrame:
        rates = drop_zero_or_null_rates(
            compute_intervals_from_clean(clean(df), size)
        ).select(UNIT, TIME, "velocity")
        abs_deviations = _with_unit_median(
            rates, size, "unit_median", "velocity"
        ).withColumn("distance", F.abs(deviation))
        return _with_unit_median(
            abs_deviations.drop("n_rates"), size, "unit_mad", "distance"
        )

    return (
        transform_by_series_size(readings, compute_rates_with_mad)
        .withColumn("score", F.try_divide(deviation, "unit_mad"))
        .filter((F.col("n_rates") >= min_rates) & (F.abs("score") > max_score))
        .select(UNIT, TIME, "velocity", "unit_median", "unit_mad", "score")
    )


def _with_unit_median(
    rates: DataFrame, size: SeriesSize, output_col: str, value_col: str
) -> DataFrame:
    """Add the per-unit median of ``value_col`` as ``output_col`` and the per-unit row count as ``n_rates``."""
    if size is SeriesSize.SHORT:
        window = Window.partitionBy(UNIT)
        return rates.withColumns(
            {
                output_col: F.median(value_col).over(window),
                "n_rates": F.count("*").over(window),
            }
        )
    rates = materialize(rates)
    return join_group_stats(
        rates,
        exact_medians(
            rates, [UNIT], {output_col: value_col}, F.count("*").alias("n_rates")
        ),
        [UNIT],
        "n_rates",
    )


def stratified_sample(
    readings: DataFrame, n_per_band: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of up to ``n_per_band`` rates per temperature band, with sampling weights.

    Each band keeps the rows with the smallest pseudorandom values. Spark applies the limit within each task before the
    shuffle, as long as ``n_per_band`` does not exceed ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rates = materialize(banded_rates(readings))
    band_counts = rates.groupBy("band").agg(F.count("*").alias("n_rates"))
    return (
        rates.withColumn("draw", _deterministic_uniform(UNIT, TIME, F.lit(seed)))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("band").orderBy("draw", UNIT, TIME)),
        )
        .filter(F.col("place") <= n_per_band)
        .join(band_counts, "band")
        .select(
            UNIT,
            TIME,
            "band",
            "velocity",
            F.greatest(F.col("n_rates") / n_per_band, F.lit(1.0)).alias("weight"),
        )
    )


def compute_bootstrap_intervals(
    readings: DataFrame, resamples: int = 2_000, seed: int = 0
) -> DataFrame:
    """Compute a 95% confidence interval for each band's mean rate using a Poisson(1) bootstrap clustered by unit.

    Only the subtotals per band and unit are resampled, and the replicates are pre-aggregated within each task. The
    shuffle and the percentiles therefore work on one row per band and resample. Resample 0 is the original data.
    """
    resample_means = (
        banded_rates(readings)
        .groupBy("band", UNIT)
        .agg(F.count("*").alias("n"), F.sum("velocity").alias("total"))
        .sortWithinPartitions(UNIT)
        .select("band", "n", "total", F.xxhash64(UNIT, F.lit(seed)).alias("seed"))
        .mapInArrow(
            partial(_compute_resampled_sums, resamples=resamples),
            _RESAMPLED_SUMS_SCHEMA,
        )
        .groupBy("band", "resample")
        .agg(
            F.sum("n_units").alias("n_units"),
            F.expr("try_divide(sum(total), sum(n))").alias("mean"),
        )
    )

    def bootstrap_percentile(fraction: float) -> Column:
        return F.expr(
            f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY mean) FILTER (WHERE resample > 0)"
        )

    return resample_means.groupBy("band").agg(
        F.max("n_units").alias("n_units"),
        F.max(F.when(F.col("resample") == 0, F.col("mean"))).alias("avg_velocity"),
        bootstrap_percentile(0.025).alias("low"),
        bootstrap_percentile(0.975).alias("high"),
    )


def _compute_resampled_sums(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted sums per band and resample. Weights are seeded per unit, so they are identical across tasks."""
    for batch in batches:
        bands, band_idx = np.unique(batch["band"], return_inverse=True)
        subtotals = np.stack([batch["n"], batch["total"]])
        sums = np.zeros((2, len(bands), resamples + 1))
        for offset in range(0, batch.num_rows, _CELLS_PER_MATMUL):
            chunk = slice(offset, offset + _CELLS_PER_MATMUL)
            seeds, unit_idx = np.unique(batch["seed"][chunk], return_inverse=True)
            weights = np.ones((len(seeds), resamples + 1))
            weights[:, 1:] = [
                np.random.default_rng(seed).poisson(1, resamples)
                for seed in seeds.view(np.uint64)
            ]
            chunk_band_idx, row_idx = np.unique(band_idx[chunk], return_inverse=True)
            unit_subtotals = np.zeros((2, len(chunk_band_idx), len(seeds)))
            unit_subtotals[:, row_idx, unit_idx] = subtotals[:, chunk]
            sums[:, chunk_band_idx] += unit_subtotals @ weights
        row_idx, resample_idx = np.indices(sums.shape[1:]).reshape(2, -1)
        n, total = sums.reshape(2, -1)
        n_units = np.bincount(band_idx)[row_idx]
        yield pa.record_batch(
            {
                "band": bands[row_idx],
                "n_units": n_units,
                "resample": resample_idx,
                "n": n,
                "total": total,
            }
        )
