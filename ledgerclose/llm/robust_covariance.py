"""Distributed minimum covariance determinant (MCD) estimation for any number and size of groups.

Runs the concentration steps of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999), initialised at the medians and with ridge regularisation
as in Boudt et al. (2020). Each step aggregates moments into narrow bins ("shells") by distance from
the group's centre, so no task has to hold a group's points, then re-estimates from the nearest bins.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.llm.tasks import ship_library
from ledgerclose.sources.folders import materialize

# Shells are log-spaced: each is about 1/32 wider than the previous one, and the last is unbounded.
_SHELLS_PER_LOG_UNIT = 32
_MAX_SHELL = 400

_NORMAL_IQR = 1.349


def fit_per_group(
    points: DataFrame,
    min_spread: Sequence[float],
    min_group: int,
    coverage: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit ``centre`` and ``whitening`` to the most concentrated ``coverage`` fraction of each group.

    ``points`` needs a non-null ``group`` and a ``point`` array of finite numbers, scaled so that
    0.001 is negligible; it is scanned once per step. Groups with fewer than ``min_group`` points are
    omitted. The squares of ``min_spread`` are added to the variances. Iteration stops when no
    group's log determinant changes by more than ``tolerance``, or after ``max_steps``.
    """
    ship_library(points.sparkSession)
    n_dims = len(min_spread)
    ridge = np.diag(np.square(min_spread))
    products = [
        f"point[{row}] * point[{column}]"
        for row, column in zip(*np.tril_indices(n_dims))
    ]
    terms = ["1D", *(f"point[{axis}]" for axis in range(n_dims)), *products]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    shell = F.least(
        F.floor(F.log1p(squared_distance(n_dims)) * _SHELLS_PER_LOG_UNIT),
        F.lit(_MAX_SHELL),
    )

    @F.pandas_udf(
        "centre array<double>, whitening array<double>, log_determinant double"
    )
    def update_estimates(shells: pd.Series) -> pd.DataFrame:
        rows = [
            _estimate_trimmed_moments(np.stack(group), coverage, ridge)
            for group in shells
        ]
        return pd.DataFrame(rows, columns=["centre", "whitening", "log_determinant"])

    estimates_df = materialize(_start(points, min_spread, min_group))
    for _ in range(max_steps):
        estimates_df = materialize(
            points.join(estimates_df, "group")
            .groupBy(
                "group", F.col("log_determinant").alias("before"), shell.alias("shell")
            )
            .agg(moments.alias("moments"))
            .groupBy("group", "before")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
            .select(
                "group", "before", update_estimates("shells.moments").alias("estimate")
            )
            .select("group", "before", "estimate.*")
        )
        if estimates_df.where(
            F.abs(F.col("before") - F.col("log_determinant")) > tolerance
        ).isEmpty():
            break
    return estimates_df.select("group", "centre", "whitening")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``centre`` and ``whitening``."""
    whitened = (
        " + ".join(
            f"whitening[{row * n_dims + axis}] * (point[{axis}] - centre[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _start(points: DataFrame, min_spread: Sequence[float], min_group: int) -> DataFrame:
    """Compute initial estimates from each group's medians and interquartile ranges.

    Values are rounded to keep the aggregation state of the exact percentiles small.
    """
    axes = range(len(min_spread))
    quartiles = (
        F.expr(
            f"percentile(rint(1000 * point[{axis}]) / 1000, array(.25, .5, .75)) as q{axis}"
        )
        for axis in axes
    )
    whitening = (
        (
            f"1 / hypot((q{row}[2] - q{row}[0]) / {_NORMAL_IQR}, {min_spread[row]})"
            if row == axis
            else "0D"
        )
        for row in axes
        for axis in axes
    )
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("size"), *quartiles)
        .where(F.col("size") >= min_group)
        .selectExpr(
            "group",
            f"array({', '.join(f'q{axis}[1]' for axis in axes)}) as centre",
            f"array({', '.join(whitening)}) as whitening",
            "double('inf') as log_determinant",
        )
    )


def _estimate_trimmed_moments(
    shells: np.ndarray, coverage: float, ridge: np.ndarray
) -> tuple:
    """Estimate the centre, whitening matrix and log determinant from the innermost shells.

    The shell at the ``coverage`` boundary gets a fractional weight.
    """
    n_dims, counts = len(ridge), shells[:, 0]
    support_size = coverage * counts.sum()
    means = (
        np.clip((support_size - np.cumsum(counts) + counts) / counts, 0, 1)
        @ shells
        / support_size
    )
    centre = means[1 : n_dims + 1]
    products = np.zeros((n_dims, n_dims))
    products[np.tril_indices(n_dims)] = means[n_dims + 1 :]
    covariance = products + np.tril(products, -1).T - np.outer(centre, centre)
    cholesky = np.linalg.cholesky(
        _consistency_factor(coverage, n_dims) * covariance + ridge
    )
    return (
        centre,
        np.linalg.inv(cholesky).ravel(),
        2 * np.log(cholesky.diagonal()).sum(),
    )


def _consistency_factor(coverage: float, n_dims: int) -> float:
    """Correct for trimming normal data, using the Wilson-Hilferty chi-squared approximation."""
    quantile_var = 2 / (9 * n_dims)
    cdf_var = 2 / (9 * (n_dims + 2))
    cutoff = (
        n_dims * NormalDist(1 - quantile_var, quantile_var**0.5).inv_cdf(coverage) ** 3
    )
    return coverage / NormalDist(1 - cdf_var, cdf_var**0.5).cdf(
        (cutoff / (n_dims + 2)) ** (1 / 3)
    )
