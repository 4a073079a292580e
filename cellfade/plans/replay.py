"""Backfill past refresh runs: compute each run's temperature result from the rows loaded as of its trigger time."""

from itertools import batched

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellfade.operators import exact_sums
from cellfade.operators.adjacency import OPEN_ENDED_STAGE, build_predecessor_history
from cellfade.operators.cleaning import clean, drop_zero_or_null_rates
from cellfade.operators.rates import with_velocity
from cellfade.schema import LOADED_AT, TEMPERATURE
from cellfade.sources.stored_table import StoredTable

_RUN_RESULTS_SCHEMA = (
    "run_id long, temperature double, n_rates long, avg_velocity double"
)


class RunHistory:
    """The stored temperature result of every replayed run."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(
            spark,
            location,
            _RUN_RESULTS_SCHEMA,
            key=("run_id",),
            sort_by=("run_id", "temperature"),
        )

    def replay(
        self, readings: DataFrame, runs: DataFrame, instants_per_pass: int = 5_000
    ) -> None:
        """Compute the runs' results and replace their stored rows, ``instants_per_pass`` trigger times per pass."""
        trigger_micros = _to_epoch_micros("triggered_at")
        triggers = (
            runs.select(trigger_micros.alias("instant")).distinct().orderBy("instant")
        )
        for cutoffs in batched(
            (row.instant for row in triggers.toLocalIterator()), instants_per_pass
        ):
            batch_runs = _with_stage(
                runs.filter(trigger_micros >= cutoffs[0]), "triggered_at", cutoffs
            )
            stage_results = _results_by_stage(
                _with_stage(clean(readings), LOADED_AT, cutoffs), len(cutoffs)
            )
            self.table.replace(batch_runs, stage_results.join(batch_runs, "stage"))

    def read(self, run_id: int | None = None) -> DataFrame:
        """Read the results of all runs, or of one. Rows are stored in run order, so reading one run skips the others."""
        return self.table.read(
            narrow=(
                None
                if run_id is None
                else lambda df: df.filter(F.col("run_id") == run_id)
            )
        )


def _to_epoch_micros(timestamp_column: str) -> Column:
    since_epoch = F.col(timestamp_column) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(20,6)") * 1_000_000).cast("long")


def _with_stage(
    df: DataFrame, timestamp_column: str, cutoffs: tuple[int, ...]
) -> DataFrame:
    """Add ``stage``, the index of the first cutoff at or after the row's timestamp. Drop rows after the last cutoff."""
    splits = [float("-inf"), *(float(cutoff + 1) for cutoff in cutoffs), float("inf")]
    in_range = df.withColumn("instant", _to_epoch_micros(timestamp_column)).filter(
        F.col("instant") <= cutoffs[-1]
    )
    bucketed = Bucketizer(
        splits=splits, inputCol="instant", outputCol="stage"
    ).transform(in_range)
    return bucketed.select(
        *df.columns, F.col("stage").cast("int").alias("stage", metadata={})
    )


def _results_by_stage(cleaned: DataFrame, n_stages: int) -> DataFrame:
    """Compute the mean rate per temperature at each stage, using running sums.

    A rate is added to its temperature's sum when it appears, and retracted when a late-arriving reading splits its
    interval.
    """
    rates = drop_zero_or_null_rates(with_velocity(build_predecessor_history(cleaned)))
    events = rates.select(
        F.col(TEMPERATURE).alias("temperature"),
        "velocity",
        F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias("stage", "sign"),
    ).filter(F.col("stage") != OPEN_ENDED_STAGE)
    keys = ["temperature", "stage"]
    deltas = exact_sums.add_up(exact_sums.as_terms(events, keys, F.col("sign")), keys)

    running_window = Window.partitionBy("temperature", "step").orderBy("stage")
    running_sums = deltas.withColumns(
        {
            "steps": F.sum("steps").over(running_window),
            "n_rates": F.sum("n_rates").over(running_window),
            "next_change": F.lead("stage", default=n_stages).over(running_window),
        }
    )
    forward_filled = running_sums.filter("n_rates > 0").withColumn(
        "stage", F.explode(F.sequence("stage", F.col("next_change") - 1))
    )
    return exact_sums.means_of(forward_filled, keys)
