"""Permutation importance of the signals in a random forest model of the loss rate, evaluated on held-out days."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellfade.analysis.breakdowns import get_rates_with_signals
from cellfade.functions.battery import epoch_day
from cellfade.functions.numbers import difference, is_finite
from cellfade.operators.rates import PREV_TIME
from cellfade.schema import M_VS, TEMPERATURE, TIME, UNIT
from cellfade.sources.tables import empty_table
from cellfade.workspace import materialize

OPTIONAL_SIGNALS = (
    "vehicle_speed_kph",
    "hvbatt_max_cell_temp_c",
    "hvbatt_min_cell_temp_c",
    "hvac_cycle_wh",
    "mil_v",
    "odometer_distance_m",
    "battery_regen_lifetime_wh",
    "altitude",
    "latitude",
    "longitude",
)
# Exclude charge and energy to avoid target leakage: the rate is computed from them.
SIGNALS = (TEMPERATURE, M_VS, *OPTIONAL_SIGNALS)

_RESULT_SCHEMA = (
    "signal string, rank int, error_increase double, std_error double, is_influential boolean, "
    "rmse double, baseline_rmse double, n_training long, n_held_out long"
)
_N_FOLDS = 5
_TAIL_FRACTION = 0.01
_NO_SIGNAL = -1
_N_QUANTILES = 101
# Gauge noise in a rate is divided by the interval length, so rates are weighted by that length, capped at a day.
_MAX_WEIGHT_SECONDS = 86_400
_MIN_LEAF_PARAMS = {"minInstancesPerNode": 20, "minWeightFractionPerNode": 0.02}
# In standard errors. High enough to keep false positives rare when a dozen signals are tested at once.
_SIGNIFICANCE_THRESHOLD = 3


def rank_signals(
    readings: DataFrame, n_trees: int = 20, max_depth: int = 6, seed: int = 0
) -> DataFrame:
    """Return one row per signal, ranked by permutation importance on held-out rates.

    A fifth of the unit-days is held out. On those, ``rmse`` is the forest's error and ``baseline_rmse`` that of the
    training mean. ``error_increase`` is the increase in mean squared error when a signal is replaced by random draws
    from its own distribution, which is zero on average for an uninformative signal. Its ``std_error`` treats each
    unit-day as one observation. A signal ``is_influential`` if the increase exceeds three standard errors; these rank
    first, and the order of the others means little.

    Rates are winsorized at the 1st and 99th percentiles so that a few gauge faults don't dominate every split. Missing
    signal values are imputed with the median.
    """
    spark = readings.sparkSession
    rates = materialize(
        get_rates_with_signals(readings, list(OPTIONAL_SIGNALS))
        .filter(is_finite("velocity") & is_finite(TEMPERATURE) & is_finite(M_VS))
        .withColumn("unit_day", F.xxhash64(UNIT, epoch_day(TIME), F.lit(seed)))
        .withColumn(
            "weight", F.least(difference(TIME, PREV_TIME), F.lit(_MAX_WEIGHT_SECONDS))
        )
        .select(
            *SIGNALS,
            TIME,
            "velocity",
            "weight",
            "unit_day",
            (F.pmod("unit_day", _N_FOLDS) == 0).alias("held_out"),
        )
    )
    probabilities = [(i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES)]
    n_training, clip_bounds, *quantiles = (
        rates.filter("NOT held_out")
        .agg(
            F.count("*"),
            F.percentile_approx("velocity", [_TAIL_FRACTION, 1 - _TAIL_FRACTION]),
            *(
                F.percentile_approx(signal, F.lit(np.array(probabilities)), 1_000)
                for signal in SIGNALS
            ),
        )
        .first()
    )
    if not n_training:
        return empty_table(spark, StructType.fromDDL(_RESULT_SCHEMA))
    quantiles = np.array(
        [signal_quantiles or [0.0] * _N_QUANTILES for signal_quantiles in quantiles]
    )

    imputed = (
        F.coalesce(signal, F.lit(median))
        for signal, median in zip(SIGNALS, quantiles[:, _N_QUANTILES // 2])
    )
    label = F.least(
        F.greatest("velocity", F.lit(clip_bounds[0])), F.lit(clip_bounds[1])
    )
    examples = rates.withColumns({"values": F.array(*imputed), "label": label})
    training = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("values")
    )
    forest = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        weightCol="weight",
        seed=seed,
        **_MIN_LEAF_PARAMS,
    )
    training_mean = training.agg(F.expr("sum(weight * label) / sum(weight)")).first()[0]
    predictions = forest.fit(training).transform(
        _build_permutation_trials(examples.filter("held_out"), quantiles)
    )
    scores = {
        row.scrambled: row
        for row in _compute_holdout_errors(predictions, training_mean).collect()
    }

    overall = scores.get(_NO_SIGNAL)
    summary = (
        (overall.rmse, overall.baseline_rmse, n_training, overall.n)
        if overall
        else (None, None, n_training, 0)
    )
    results = []
    for idx, signal in enumerate(SIGNALS):
        increase, std_error = (
            (scores[idx].increase, scores[idx].std_error) if overall else (None, None)
        )
        results.append(
            (
                signal,
                increase,
                std_error,
                std_error is not None
                and increase > _SIGNIFICANCE_THRESHOLD * std_error,
            )
        )
    results.sort(key=lambda result: (not result[3], -(result[1] or 0)))
    rows = [
        (signal, rank, *stats, *summary)
        for rank, (signal, *stats) in enumerate(results, start=1)
    ]
    return spark.createDataFrame(rows, _RESULT_SCHEMA)


def _build_permutation_trials(held_out: DataFrame, quantiles: np.ndarray) -> DataFrame:
    """Emit each example once unchanged, and once per signal with that signal replaced by a random quantile.

    ``scrambled`` holds the index of the replaced signal, or ``_NO_SIGNAL`` for the unchanged example.
    """
    sample_idx = F.col("scrambled") * _N_QUANTILES + F.pmod(
        F.xxhash64("unit_day", TIME, "scrambled"), _N_QUANTILES
    )
    replacement = F.get(F.lit(quantiles.ravel()), sample_idx.cast("int"))
    values = F.transform(
        "values",
        lambda value, idx: F.when(idx == F.col("scrambled"), replacement).otherwise(
            value
        ),
    )
    trials = held_out.withColumn(
        "scrambled", F.explode(F.lit([_NO_SIGNAL, *range(len(SIGNALS))]))
    )
    return trials.withColumn("features", array_to_vector(values))


def _compute_holdout_errors(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Compute each trial's error metrics, and its MSE ``increase`` over the unpermuted trial with a standard error."""
    original_error = F.max(
        F.when(F.col("scrambled") == _NO_SIGNAL, F.col("error"))
    ).over(Window.partitionBy("unit_day"))
    return (
        predictions.groupBy("unit_day", "scrambled")
        .agg(
            F.count("*").alias("n"),
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * (F.col("label") - F.col("prediction")) ** 2).alias(
                "error"
            ),
            F.sum(F.col("weight") * (F.col("label") - training_mean) ** 2).alias(
                "baseline"
            ),
        )
        .withColumn("rise", F.col("error") - original_error)
        .groupBy("scrambled")
        .agg(
            F.sum("n").alias("n"),
            F.expr("sqrt(sum(error) / sum(weight)) AS rmse"),
            F.expr("sqrt(sum(baseline) / sum(weight)) AS baseline_rmse"),
            F.expr("sum(rise) / sum(weight) AS increase"),
            F.expr("stddev(rise) * sqrt(count(*)) / sum(weight) AS std_error"),
        )
    )
