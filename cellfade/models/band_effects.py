"""Fixed-effects model of loss rate by temperature, controlling for the vehicle: rate = unit effect + band effect.

A band observed for only one unit is fitted exactly regardless of the other effects, so it is solved last, in closed
form. For shared bands, each unit contributes pairwise differences: how much faster it lost capacity in one band than
in another. One pass aggregates these into a sparse graph, and the least-squares fit to its differences is found by
conjugate gradients. A small graph is collected to the driver. A large one stays distributed, and only vectors over the
shared bands are held in driver memory.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.operators.components import connected_components, to_star_edges
from cellfade.operators.rates import banded_rates
from cellfade.operators.skew import join_group_stats, exceeds_row_count, skew_aware_join
from cellfade.schema import UNIT
from cellfade.settings import MAX_GROUP_ROWS
from cellfade.workspace import materialize

_RELATIVE_RESIDUAL_TOLERANCE = 1e-14
# A unit in more bands than this (only possible with a faulty sensor) becomes a graph node instead of adding an edge
# for every pair of its bands.
_MAX_PAIRED_BANDS = 48


def fit_band_effects(readings: DataFrame) -> DataFrame:
    """Fit band effects by least squares. In each connected component, effects weighted by ``n_rates`` sum to zero."""
    unit_band_stats = materialize(
        banded_rates(readings)
        .groupBy(UNIT, "band")
        .agg(F.count("*").alias("n"), F.avg("velocity").alias("mean"))
    )
    bands = materialize(
        unit_band_stats.groupBy("band").agg(
            F.sum("n").alias("n_rates"),
            F.expr(
                "if(count(*) = 1, max(mean), sum(n * mean) / sum(n)) AS avg_velocity"
            ),
            F.count("*").alias("n_units"),
            F.min(UNIT).alias(UNIT),
        )
    )
    shared_stats = join_group_stats(
        unit_band_stats,
        bands.select("band", "n_units").filter("n_units > 1"),
        ["band"],
        "n_units",
    )
    spark = readings.sparkSession
    edges = materialize(_build_difference_edges(shared_stats.filter("n_units > 1")))
    is_large = exceeds_row_count(edges, MAX_GROUP_ROWS.of(spark))
    solution = spark.createDataFrame(
        _solve_distributed(edges) if is_large else _solve_on_driver(edges.toArrow())
    )

    # A shared band without edges forms its own component, as does a unit without shared bands.
    shared_bands = (
        bands.filter("n_units > 1")
        .withColumn("node", F.expr("string(band)"))
        .join(solution, "node", "left")
    )
    shared_bands = materialize(
        shared_bands.withColumn("set", F.coalesce("set", "node"))
        .fillna({"level": 0})
        .drop("node")
    )
    unit_effects = (
        join_group_stats(
            unit_band_stats,
            shared_bands.select("band", "n_units", "level", "set"),
            ["band"],
            "n_units",
        )
        .groupBy(UNIT)
        .agg(
            F.expr(
                "coalesce(sum(n * (mean - level)) / sum(n) FILTER (WHERE level IS NOT NULL), min(mean)) AS own"
            ),
            F.coalesce(F.min("set"), F.min("band").cast("string")).alias("set"),
        )
    )
    single_unit_bands = (
        bands.filter("n_units = 1")
        .join(unit_effects, UNIT)
        .withColumn("level", F.expr("avg_velocity - own"))
    )
    levels = materialize(shared_bands.unionByName(single_unit_bands.drop("own")))
    component_stats = levels.groupBy("set").agg(
        F.expr("sum(n_rates * level) / sum(n_rates) AS centre"), F.count("*").alias("n")
    )
    return join_group_stats(levels, component_stats, ["set"], "n").selectExpr(
        "band", "n_rates", "avg_velocity", "level - centre AS effect"
    )


def _build_difference_edges(unit_band_stats: DataFrame) -> DataFrame:
    """Build the graph's edges, each with a ``weight`` and the ``difference`` in level: node ``one`` minus ``other``.

    Eliminating a unit's fixed effect leaves an edge between each pair of its bands. Keeping the unit as a node with an
    edge to each band gives the same fit.
    """
    units = unit_band_stats.groupBy(UNIT).agg(
        F.collect_list(F.struct("band", "n", "mean")).alias("cells"),
        F.sum("n").alias("n"),
    )
    is_paired = f"size(cells) <= {_MAX_PAIRED_BANDS}"
    return (
        units.selectExpr(
            UNIT,
            "n",
            f"if({is_paired}, cells, NULL) AS partners",
            "explode(cells) AS a",
        )
        .selectExpr(UNIT, "n", "a", "explode_outer(partners) AS b")
        .filter("b IS NULL OR a.band < b.band")
        .withColumn("weight", F.expr("a.n * coalesce(b.n / n, 1)"))
        .groupBy(
            F.expr("a.band AS one"),
            F.expr("b.band AS other"),
            F.expr(f"if(b IS NULL, {UNIT}, NULL) AS unit"),
        )
        .agg(
            F.sum("weight").alias("total"),
            F.expr("sum(weight * (a.mean - coalesce(b.mean, 0))) AS weighted"),
        )
        .selectExpr(
            "string(one)",
            "coalesce(string(other), 'unit ' || unit)",
            "total",
            "weighted / total",
        )
        .toDF("one", "other", "weight", "difference")
    )


def _solve_on_driver(edges: pa.Table) -> pa.Table:
    """Solve for node levels, up to a constant per component (``set``), by preconditioned conjugate gradients."""
    endpoints = pa.concat_arrays(
        [edges[name].combine_chunks() for name in ("one", "other")]
    ).dictionary_encode()
    src, dst = endpoints.indices.to_numpy().reshape(2, -1)
    weight = edges["weight"].to_numpy()
    difference = edges["difference"].to_numpy()
    n_nodes = len(endpoints.dictionary)

    def compute_divergence(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(src, weight * edge_values, n_nodes) - np.bincount(
            dst, weight * edge_values, n_nodes
        )

    star_edges = to_star_edges(pa.array(src), pa.array(dst))
    component_ids = np.arange(n_nodes)
    component_ids[star_edges["node"].to_numpy()] = star_edges["other"].to_numpy()
    # Fix the first node of each component at zero to make the solution unique.
    preconditioner = (component_ids != np.arange(n_nodes)) / np.bincount(
        endpoints.indices, np.tile(weight, 2), n_nodes
    )
    levels = _conjugate_gradients(
        lambda x: compute_divergence(x[src] - x[dst]),
        compute_divergence(difference),
        preconditioner,
    )
    return pa.table(
        {
            "node": endpoints.dictionary,
            "level": levels,
            "set": endpoints.dictionary.take(component_ids),
        }
    )


def _solve_distributed(edges: DataFrame) -> pa.Table:
    """Compute the same band levels as ``_solve_on_driver`` without collecting edges or units to the driver.

    Each band is connected to hub nodes, whose level is the weighted mean of their bands. Every unit node is a hub. An
    edge between two bands is split at a midpoint hub into two half-edges, each with twice the original weight.
    """
    spark = edges.sparkSession
    is_unit = F.col("other").startswith("unit ")
    unit_edges = edges.filter(is_unit).select("other", "weight", "one", "difference")
    split_expr = "stack(2, one, difference, other, 0D)"
    half_edges = edges.filter(~is_unit).selectExpr(
        "one || ' ' || other", "2 * weight", split_expr
    )
    hub_edges = materialize(
        unit_edges.union(half_edges).toDF("hub", "weight", "node", "difference")
    )

    degrees = hub_edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    nodes = degrees.join(
        connected_components(edges.select("one", "other")), "node", "left"
    )
    # Fix the smallest node of each component at zero. It is always a band, since bands sort before units.
    bands = nodes.selectExpr(
        "node",
        "coalesce(least, node) AS set",
        "if(least IS NULL, 0, 1 / degree) AS scale",
    )
    bands = bands.toArrow().sort_by("node")

    def compute_divergence(df: DataFrame, value_col: str) -> np.ndarray:
        weight = F.col("weight")
        hub_window = Window.partitionBy("hub")
        hub_mean = F.sum(weight * F.col(value_col)).over(hub_window) / F.sum(
            weight
        ).over(hub_window)
        flows = df.select(
            "node", (weight * (F.col(value_col) - hub_mean)).alias("flow")
        )
        return (
            flows.groupBy("node")
            .agg(F.sum("flow").alias("flow"))
            .toArrow()
            .sort_by("node")["flow"]
            .to_numpy()
        )

    def apply_laplacian(x: np.ndarray) -> np.ndarray:
        vector_df = spark.createDataFrame(pa.table({"node": bands["node"], "level": x}))
        return compute_divergence(
            skew_aware_join(hub_edges, vector_df, ["node"], "inner"), "level"
        )

    levels = _conjugate_gradients(
        apply_laplacian,
        compute_divergence(hub_edges, "difference"),
        bands["scale"].to_numpy(),
    )
    return pa.table({"node": bands["node"], "level": levels, "set": bands["set"]})


def _conjugate_gradients(
    matvec: Callable, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``. A zero in the diagonal ``preconditioner`` fixes that entry of the solution at zero."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = preconditioner * residual
    error = residual @ direction
    tolerance = _RELATIVE_RESIDUAL_TOLERANCE**2 * error
    while error > tolerance:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (preconditioner * residual), error
        direction = preconditioner * residual + error / previous_error * direction
    return solution
