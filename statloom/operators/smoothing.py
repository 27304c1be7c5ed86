"""Linear trends and LOESS curves, evaluated on an evenly spaced grid over each group's x range."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.numeric import grid_point, steps
from statloom.functions.probability import t_critical_column
from statloom.functions.values import ColumnLike, nan_to_null
from statloom.operators.apply import apply_to_groups
from statloom.operators.joins import join_group_summary
from statloom.plans.lineage import truncate_lineage

# Maximum width of an x bin (cell), as a fraction of the IQR or of its distance from the median, whichever is larger.
CELL_WIDTH = 1 / 16_384
_CELL_MOMENTS = {
    "n": "count(*)",
    "low": "min(x)",
    "high": "max(x)",
    "x": "avg(x)",
    "y": "avg(y)",
    "x_variance": "var_pop(x)",
    "y_variance": "var_pop(y)",
    "covariance": "covar_pop(x, y)",
}


def _complete_pairs(
    df: DataFrame, x: ColumnLike, y: ColumnLike, by: Sequence[str]
) -> DataFrame:
    return df.select(*by, nan_to_null(x).alias("x"), nan_to_null(y).alias("y")).dropna(
        subset=["x", "y"]
    )


def linear_trend(
    df: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    by: Sequence[str] = (),
    points: int = 80,
    level: float = 0.95,
) -> DataFrame:
    """Fit a least-squares line per group, with a confidence band for the mean, in a single aggregation.

    Columns: ``step``, ``n``, ``x``, ``fit``, ``std_error``, ``ci_low``, ``ci_high``. Groups with fewer than three rows
    or fewer than two distinct x values are dropped.
    """
    moments = {
        "n": "count(*)",
        "low": "min(x)",
        "high": "max(x)",
        "mean_x": "avg(x)",
        "mean_y": "avg(y)",
        "sxx": "regr_sxx(y, x)",
        "sxy": "regr_sxy(y, x)",
        "syy": "regr_syy(y, x)",
    }
    margin_of_error = F.col("t") * F.col("std_error")
    return (
        _complete_pairs(df, x, y, by)
        .groupBy(*by)
        .agg(*(F.expr(sql_expr).alias(name) for name, sql_expr in moments.items()))
        .filter("n >= 3 AND high > low AND sxx > 0")
        .withColumns(
            {
                "t": t_critical_column(F.col("n") - 2, level),
                "noise": F.expr("(syy - sxy * sxy / sxx) / (n - 2)"),
            }
        )
        .withColumn("step", F.explode(steps(points)))
        .withColumn("x", grid_point("low", "high", "step", points))
        .withColumn("fit", F.expr("mean_y + sxy / sxx * (x - mean_x)"))
        .withColumn(
            "std_error",
            F.expr(
                "sqrt(greatest(noise, 0) * (1 / n + (x - mean_x) * (x - mean_x) / sxx))"
            ),
        )
        .withColumns(
            {
                "ci_low": F.col("fit") - margin_of_error,
                "ci_high": F.col("fit") + margin_of_error,
            }
        )
        .select(*by, "step", "n", "x", "fit", "std_error", "ci_low", "ci_high")
    )


def loess(
    df: DataFrame,
    x: ColumnLike,
    y: ColumnLike,
    by: Sequence[str] = (),
    points: int = 80,
    span: float = 0.75,
) -> DataFrame:
    """Fit a local quadratic regression with tricube weights on the nearest fraction ``span`` of each group's rows.

    Columns: ``step``, ``x``, ``fit``, ``std_error``; the last two are null where fewer than three distinct x values
    have non-zero weight. The residual variance is estimated from the curve interpolated between grid points.

    Rows are binned into narrow cells along x, and the curve is fitted to the per-cell moments. The number of cells
    grows only logarithmically with the range. Neighbourhood boundaries are accurate to within one cell, and exact where
    cells contain at most three rows.
    """
    if not 0 < span <= 1:
        raise ValueError(f"The span is a share of the rows, not {span}.")
    pairs = truncate_lineage(_complete_pairs(df, x, y, by))
    quartiles = pairs.groupBy(*by).agg(
        F.percentile_approx("x", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q")
    )
    scale_expr = (
        "coalesce(nullif(q[3] - q[1], 0), nullif(q[4] - q[0], 0) * 1e-6, 1) AS scale"
    )
    cells = (
        join_group_summary(
            pairs, quartiles.selectExpr(*by, "q[2] AS middle", scale_expr), by
        )
        .groupBy(
            *by,
            F.floor(F.expr("asinh((x - middle) / scale)") / CELL_WIDTH).alias("cell"),
        )
        .agg(
            *(F.expr(sql_expr).alias(name) for name, sql_expr in _CELL_MOMENTS.items())
        )
    )
    fit_group = partial(_fit_cells, points=points, span=span)
    schema = "step int, x double, fit double, std_error double"
    return apply_to_groups(
        cells.withColumn("_all", F.lit(True)), [*by, "_all"], fit_group, schema
    ).drop("_all")


def _representative_points(
    cells: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Approximate each cell by up to three weighted points on its own regression line.

    The points lie at the minimum x, the maximum x and the mean x of the remaining rows. Returns their x, y and row
    counts, and the residual sum of squares about the per-cell lines.
    """
    has_spread = cells.high > cells.low
    slope = (cells.covariance / cells.x_variance).where(
        has_spread & (cells.x_variance > 0), 0
    )
    n_inner = (cells.n - 2).where(has_spread, 0)
    inner_x = (
        cells.x + (2 * cells.x - cells.low - cells.high) / n_inner.clip(lower=1)
    ).clip(cells.low, cells.high)
    x = np.array([cells.low, inner_x, cells.high])
    counts = np.array([cells.n.where(~has_spread, 1), n_inner, has_spread])
    y = cells.y.to_numpy() + slope.to_numpy() * (x - cells.x.to_numpy())
    within_cell_rss = cells.n @ (cells.y_variance - slope * cells.covariance).clip(
        lower=0
    )
    return x[counts > 0], y[counts > 0], counts[counts > 0], within_cell_rss


def _fit_cells(cells: pd.DataFrame, points: int, span: float) -> pd.DataFrame:
    x, y, counts, within_cell_rss = _representative_points(cells.sort_values("cell"))
    grid, (fits, variance_factors) = np.linspace(x.min(), x.max(), points), np.full(
        (2, points), np.nan
    )
    for step, centre in enumerate(grid):
        nearest = np.argsort(np.abs(x - centre), kind="stable")
        bandwidth = abs(
            x[
                nearest[
                    np.searchsorted(
                        counts[nearest].cumsum(), max(int(counts.sum() * span), 1)
                    )
                ]
            ]
            - centre
        )
        in_window = np.abs(x - centre) < bandwidth
        if len(np.unique(x[in_window])) >= 3:
            design = np.vander((x[in_window] - centre) / bandwidth, 3, increasing=True)
            weights = (1 - np.abs(design[:, 1]) ** 3) ** 3
            smoother_weights = weights * (
                design
                @ np.linalg.pinv(design.T * (weights * counts[in_window]) @ design)[0]
            )
            fits[step], variance_factors[step] = counts[
                in_window
            ] * smoother_weights @ y[in_window], counts[in_window] @ np.square(
                smoother_weights
            )
    has_fit = ~np.isnan(fits)
    residuals = (
        y - np.interp(x, grid[has_fit], fits[has_fit]) if has_fit.any() else 0 * y
    )
    variance = (within_cell_rss + counts @ np.square(residuals)) / counts.sum()
    return pd.DataFrame(
        {
            "step": range(points),
            "x": grid,
            "fit": fits,
            "std_error": np.sqrt(variance_factors * variance),
        }
    )
