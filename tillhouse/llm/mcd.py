"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). A concentration step (C-step) refits a group to the points nearest its previous fit, which
lowers the determinant. To avoid sorting or collecting a group, each task sums the moments of its
points in narrow distance bins (shells). A group's few hundred bins are then summed, nearest first.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    hypot,
    lit,
    log1p,
    min_by,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.batches import ship_package_to_workers
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize, replace_materialized

_FIT_SCHEMA = (
    "group string, start int, size long, centre array<double>, whitening array<double>, "
    "log_det double, settled boolean"
)
_SHELLS_PER_LOG = 32
# A fit has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 0.01
_GRID_PER_FLOOR = 8
_IQR_PER_STDDEV = 1.349


def fit_groups(
    points: DataFrame, stddev_floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate each group's ``centre`` and ``whitening`` matrix, and report its total ``size``.

    Two initial fits, based on the medians and on the means, are refined until they converge. The
    one with the smaller determinant is returned.

    Args:
        points: Rows with a ``group`` name and a ``vector``. They are scanned once per step.
        stddev_floors: A standard deviation added to each coordinate. It keeps the covariance
            non-singular when most points have identical values, and bounds the number of steps.
        support: The fraction of a group that the estimate describes. The rest may be outliers.
    """
    num_dims = len(stddev_floors)
    upper = np.triu_indices(num_dims)
    # Consistency factor: corrects for the lower variance of a truncated normal distribution.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, num_dims), num_dims + 2
    )
    products = [f"vector[{i}] * vector[{j}]" for i, j in zip(*upper, strict=True)]
    terms = ["1D", *(f"vector[{i}]" for i in range(num_dims)), *products]
    moments = expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS moments")

    def refit(shells: pd.DataFrame) -> pd.DataFrame:
        sums = np.stack(shells.sort_values("shell")["moments"].to_list())
        sizes = sums[:, 0]
        remaining_support = math.ceil(support * sizes.sum()) - (sizes.cumsum() - sizes)
        totals = np.clip(remaining_support / sizes, 0, 1) @ sums
        centre = totals[1 : num_dims + 1] / totals[0]
        second_moment = np.zeros((num_dims, num_dims))
        second_moment[upper] = second_moment.T[upper] = (
            totals[num_dims + 1 :] / totals[0]
        )
        scatter = consistency * (second_moment - np.outer(centre, centre)) + np.diag(
            np.square(stddev_floors)
        )
        cholesky = np.linalg.cholesky(scatter)
        log_det = 2 * np.log(cholesky.diagonal()).sum()
        previous = shells.iloc[0]
        fit = [
            previous["group"],
            previous["start"],
            int(sizes.sum()),
            centre,
            np.linalg.inv(cholesky).ravel(),
        ]
        return pd.DataFrame(
            [[*fit, log_det, log_det > previous["log_det"] - _TOLERANCE]]
        )

    ship_package_to_workers(points.sparkSession)
    fits = materialize(_compute_initial_fits(points, stddev_floors))
    while not (unconverged := fits.where("NOT settled")).isEmpty():
        shell = floor(log1p(squared_mahalanobis(num_dims)) * _SHELLS_PER_LOG).alias(
            "shell"
        )
        with_fits = null_safe_join(points, unconverged, ["group"], "inner")
        shells = with_fits.groupBy("group", "start", "log_det", shell).agg(moments)
        refitted = shells.groupBy("group", "start").applyInPandas(refit, _FIT_SCHEMA)
        fits = replace_materialized(fits, refitted.unionByName(fits.where("settled")))
    best_fit = min_by(struct("size", "centre", "whitening"), struct("log_det", "start"))
    return fits.groupBy("group").agg(best_fit.alias("best")).select("group", "best.*")


def squared_mahalanobis(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` under ``centre`` and ``whitening``."""
    offsets = [f"(vector[{j}] - centre[{j}])" for j in range(num_dims)]
    rows = (
        " + ".join(
            f"whitening[{i * num_dims + j}] * {offsets[j]}" for j in range(i + 1)
        )
        for i in range(num_dims)
    )
    return expr(" + ".join(f"pow({row}, 2)" for row in rows))


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using its power series."""
    shape, half_x = dof / 2, x / 2
    total = term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    for step in count(1):
        term *= half_x / (shape + step)
        total += term
        if term <= 1e-16 * total:
            return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _compute_initial_fits(
    points: DataFrame, stddev_floors: Sequence[float]
) -> DataFrame:
    """Compute two diagonal fits per group: from quartiles, and from mean and standard deviation.

    Values are first binned on a grid much finer than ``stddev_floors``, to avoid collecting a group.
    """
    stddev_floor = lit(list(stddev_floors))[col("axis")]
    bin_width = stddev_floor / _GRID_PER_FLOOR
    counts = (
        points.select("group", posexplode("vector").alias("axis", "value"))
        .groupBy(
            "group", "axis", (rint(col("value") / bin_width) * bin_width).alias("value")
        )
        .count()
    )
    axis_stats = (
        counts.repartition("group")
        .groupBy("group", "axis")
        .agg(
            expr("sum(count) AS size"),
            expr("percentile(value, array(0.25, 0.5, 0.75), count) AS quartiles"),
            expr("sum(count * value) / sum(count) AS mean"),
            expr("sum(count * value * value) / sum(count) AS mean_square"),
        )
    )
    robust = f"0, quartiles[1], (quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV}"
    classical = "1, mean, sqrt(abs(mean_square - mean * mean))"
    estimates = axis_stats.selectExpr(
        "*", f"stack(2, {robust}, {classical}) AS (start, centre, spread)"
    )
    scale = 1 / hypot("spread", stddev_floor)
    row = array(
        *(
            when(col("axis") == i, scale).otherwise(0.0)
            for i in range(len(stddev_floors))
        )
    )
    sorted_axes = sort_array(collect_list(struct("axis", "centre", row.alias("row"))))
    return estimates.groupBy("group", "start", "size").agg(
        sorted_axes["centre"].alias("centre"),
        flatten(sorted_axes["row"]).alias("whitening"),
        lit(math.inf).alias("log_det"),
        lit(False).alias("settled"),
    )
