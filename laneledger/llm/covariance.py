"""Minimum covariance determinant (MCD) estimates for many groups at once, in Spark SQL.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is approximated with concentration steps (Rousseeuw and Van Driessen, "A Fast
Algorithm for the Minimum Covariance Determinant Estimator", 1999): select the nearest half under
the current estimate, then re-estimate.

Each step is one scan. Points are pre-aggregated by group and narrow distance band before the
shuffle, so a group of any size reduces to a few hundred rows without sorting or sampling points.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    median,
    rint,
    struct,
    transform,
    when,
)

from laneledger.llm.frames import stored
from laneledger.operators.joins import broadcast_if_small

_BANDS_PER_DOUBLING = 16

# On this grid, sums are order-independent and a median needs only a small frequency table.
_GRID_RESOLUTION = 1024


def snap_to_grid(value: Column) -> Column:
    """Round a coordinate of moderate magnitude to the grid that ``fit_mcd`` expects."""
    return rint(value * _GRID_RESOLUTION) / _GRID_RESOLUTION


def fit_mcd(
    points: DataFrame,
    min_scales: Sequence[float],
    max_iterations: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Estimate each ``group``'s ``centre`` and ``precision`` matrix, and count its ``members``.

    Iteration starts from the coordinate-wise median. The standard final reweighting step includes
    all inliers under the raw estimate, to improve statistical efficiency.

    Args:
        points: A non-null ``group``, and ``point``, an array of coordinates from ``snap_to_grid``.
        min_scales: A regularization scale per coordinate, whose square is added to the variance.
            Without it, a coordinate constant across half a group makes the covariance singular.
        tolerance: Iteration stops when no group's log determinant decreases by more than this.
    """
    width = len(min_scales)
    medians = (median(col("point")[axis]) for axis in range(width))
    initial_precision = [
        scale**-2 if row == column else 0.0
        for row, scale in enumerate(min_scales)
        for column in range(width)
    ]
    estimates = stored(
        points.groupBy("group")
        .agg(count("*").alias("members"), array(*medians).alias("centre"))
        .withColumns(
            {"precision": lit(initial_precision), "log_det": lit(float("inf"))}
        )
    )
    for _ in range(max_iterations):
        estimates = stored(
            _estimate_parameters(
                _weight_nearest_half(_bands(points, estimates, width), width),
                min_scales,
            )
        )
        if estimates.filter(col("gain") > tolerance).isEmpty():
            break
    is_inlier = col("band") <= _distance_band(lit(chi_squared_quantile(width, 0.025)))
    bands = _weight_nearest_half(_bands(points, estimates, width), width)
    bands = bands.withColumn("weight", when(is_inlier, 1.0).otherwise(col("weight")))
    return stored(_estimate_parameters(bands, min_scales).drop("log_det", "gain"))


def squared_distance(width: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``centre`` and ``precision``."""
    deltas = [f"(point[{axis}] - centre[{axis}])" for axis in range(width)]
    terms = (
        f"{1 + (row != column)} * precision[{row * width + column}]"
        f" * {deltas[row]} * {deltas[column]}"
        for row, column in _upper_triangle_indices(width)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_squared_quantile(dof: int, tail_probability: float) -> float:
    """Approximate the upper-tail chi-squared quantile with the Wilson-Hilferty formula."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance - NormalDist().inv_cdf(tail_probability) * variance**0.5) ** 3
    )


def _upper_triangle_indices(width: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(width), 2))


def _moment_expressions(width: int) -> dict[str, str]:
    first_moments = {f"m_{axis}": f"point[{axis}]" for axis in range(width)}
    return first_moments | {
        f"m_{a}_{b}": f"point[{a}] * point[{b}]"
        for a, b in _upper_triangle_indices(width)
    }


def _distance_band(distance: Column) -> Column:
    return floor(log2(distance + 1e-4) * _BANDS_PER_DOUBLING)


def _bands(points: DataFrame, estimates: DataFrame, width: int) -> DataFrame:
    sums = (
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_expressions(width).items()
    )
    return (
        points.join(broadcast_if_small(estimates), "group")
        .groupBy(
            "group",
            "members",
            "log_det",
            _distance_band(squared_distance(width)).alias("band"),
        )
        .agg(count("*").alias("rows"), *sums)
    )


def _weight_nearest_half(bands: DataFrame, width: int) -> DataFrame:
    """Give bands in the nearest half a weight of 1, and the boundary band a proportional weight."""
    support_size = floor((col("members") + width + 1) / 2)
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("group").orderBy("band")
    ) - col("rows")
    fraction = (support_size - preceding_rows) / col("rows")
    return bands.withColumn("weight", greatest(lit(0.0), least(lit(1.0), fraction)))


def _estimate_parameters(bands: DataFrame, min_scales: Sequence[float]) -> DataFrame:
    width = len(min_scales)
    means = (
        expr(f"sum(weight * {m}) / sum(weight * rows) AS {m}")
        for m in _moment_expressions(width)
    )
    cov_exprs = (
        f"m_{min(a, b)}_{max(a, b)} - m_{a} * m_{b} + {scale**2 * (a == b)}D"
        for a, scale in enumerate(min_scales)
        for b in range(width)
    )
    return (
        bands.groupBy("group", "members", "log_det")
        .agg(*means)
        .withColumn(
            "inverted", _invert_matrix(expr(f"array({', '.join(cov_exprs)})"), width)
        )
        .select(
            "group",
            "members",
            array(*(f"m_{axis}" for axis in range(width))).alias("centre"),
            col("inverted.cells").alias("precision"),
            (col("log_det") - col("inverted.log_det")).alias("gain"),
            "inverted.log_det",
        )
    )


def _invert_matrix(matrix: Column, width: int) -> Column:
    """Compute a positive definite matrix's inverse and log determinant using Gauss-Jordan."""

    def eliminate(state: Column, axis: Column) -> Column:
        cells = state["cells"]
        pivot = cells[axis * (width + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / width).cast("int")
            column = index % width
            return (
                when((row == axis) & (column == axis), 1 / pivot)
                .when(row == axis, cell / pivot)
                .when(column == axis, -cell / pivot)
                .otherwise(
                    cell
                    - cells[row * width + axis] * cells[axis * width + column] / pivot
                )
            )

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(cells, update_cell).alias("cells"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("cells"), lit(0.0).alias("log_det"))
    return aggregate(lit(list(range(width))), initial_state, eliminate)
