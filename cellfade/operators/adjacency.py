"""History of adjacent reading pairs and their validity intervals, for series that arrive out of order.

Readings arrive in numbered stages. A pair is valid from the stage in which both readings are present until the first
stage that inserts a reading between them. There are fewer than two such pairs per reading, however many stages there
are, so every past state of the rate table can be derived in one pass.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.functions.battery import capacity, epoch_day
from cellfade.operators.rates import PREV_CAPACITY, PREV_TIME
from cellfade.operators.skew import skewed_group_predicate
from cellfade.schema import DAY, TEMPERATURE, TIEBREAK_COLUMNS, TIME, UNIT

OPEN_ENDED_STAGE = 2**31 - 1

_PAIRS_SCHEMA = (
    f"{PREV_TIME} long, {PREV_CAPACITY} double, "
    f"{TIME} long, capacity double, {TEMPERATURE} double, since int, until int"
)


def build_predecessor_history(clean_df: DataFrame) -> DataFrame:
    """Pair each reading with every predecessor it has had, valid from stage ``since`` to ``until`` (exclusive).

    ``clean_df`` needs an integer ``stage``. Pairs within a day are found day by day. Pairs across days depend only on
    each day's first and last reading of each stage, so only those are shuffled by unit. Likewise, if any unit-day is
    too large for one task, the within-day input is reduced to the first and last reading of each second and stage.
    """
    dated_df = clean_df.withColumn(DAY, epoch_day())
    is_skewed = skewed_group_predicate(dated_df, [UNIT, DAY]) is not None
    within_days = _pair_adjacent_readings(
        _get_boundary_readings(dated_df, DAY, TIME) if is_skewed else dated_df,
        F.col(DAY),
    )
    across_days = _pair_adjacent_readings(
        _get_boundary_readings(dated_df, DAY), F.lit(0)
    ).where(epoch_day(PREV_TIME) != epoch_day())
    return within_days.unionByName(across_days)


def _get_boundary_readings(dated_df: DataFrame, *period_cols: str) -> DataFrame:
    reading = F.struct(TIME, *TIEBREAK_COLUMNS)
    return (
        dated_df.groupBy(*period_cols, UNIT, "stage")
        .agg(F.array_distinct(F.array(F.min(reading), F.max(reading))).alias("ends"))
        .select(UNIT, DAY, "stage", F.inline("ends"))
    )


def _pair_adjacent_readings(readings: DataFrame, partition_key: Column) -> DataFrame:
    return (
        readings.withColumn("slice", partition_key)
        .repartition(UNIT, "slice")
        .sortWithinPartitions("slice", UNIT, TIME, *TIEBREAK_COLUMNS, "stage")
        .select(UNIT, "slice", "stage", TIME, TEMPERATURE, capacity().alias("capacity"))
        .mapInPandas(_pair_sorted_batches, _PAIRS_SCHEMA)
    )


def _pair_sorted_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's pairs, carrying over only candidate predecessors of later rows: at most one per stage."""
    carryover = None
    for batch in batches:
        rows = pd.concat([carryover, batch], ignore_index=True)
        stage = rows["stage"].to_numpy()
        series_keys = rows[[UNIT, "slice"]].to_numpy()
        is_same_series = np.r_[False, (series_keys[1:] == series_keys[:-1]).all(axis=1)]
        lag_idx = np.where(is_same_series, np.arange(len(rows)) - 1, -1)
        prior_arrival = _nearest_earlier_arrival(stage, lag_idx)

        row_idx = np.arange(len(rows) - len(batch), len(rows))
        prev_idx, row_idx, until = _trace_predecessors(
            stage, prior_arrival, lag_idx[row_idx], row_idx
        )
        yield rows.iloc[row_idx][[TIME, "capacity", TEMPERATURE]].assign(
            **{
                PREV_TIME: rows[TIME].to_numpy()[prev_idx],
                PREV_CAPACITY: rows["capacity"].to_numpy()[prev_idx],
            },
            since=np.maximum(stage[prev_idx], stage[row_idx]),
            until=until,
        )

        chain = [len(rows) - 1]
        while prior_arrival[chain[-1]] >= 0:
            chain.append(prior_arrival[chain[-1]])
        carryover = rows.iloc[chain[::-1]]


def _nearest_earlier_arrival(stage: np.ndarray, lag_idx: np.ndarray) -> np.ndarray:
    """For each row, return the index of the nearest preceding row in its series with a strictly lower stage, or -1."""
    prior_arrival = lag_idx.copy()
    pending = np.arange(len(stage))
    while pending.size:
        pending = pending[
            (prior_arrival[pending] >= 0)
            & (stage[prior_arrival[pending]] >= stage[pending])
        ]
        prior_arrival[pending] = prior_arrival[prior_arrival[pending]]
    return prior_arrival


def _trace_predecessors(
    stage: np.ndarray,
    prior_arrival: np.ndarray,
    prev_idx: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Walk from each row's final predecessor through those it superseded, until one arrived no later than the row."""
    pairs = np.stack([prev_idx, row_idx, np.full(len(row_idx), OPEN_ENDED_STAGE)])[
        :, prev_idx >= 0
    ]
    all_pairs = [pairs]
    while pairs.size:
        prev_idx, row_idx, _ = pairs
        has_older_pair = (stage[prev_idx] > stage[row_idx]) & (
            prior_arrival[prev_idx] >= 0
        )
        pairs = np.stack([prior_arrival[prev_idx], row_idx, stage[prev_idx]])[
            :, has_older_pair
        ]
        all_pairs.append(pairs)
    return np.concatenate(all_pairs, axis=1)
