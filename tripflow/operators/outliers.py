"""Score multivariate outliers by Mahalanobis distance, which accounts for correlated columns.

Inliers are modelled by a mean and a covariance. To keep outliers from biasing these estimates, the
initial fit uses only rows within Tukey's fences in every column, and each refit uses the inliers of
the previous fit. Each pass is a single aggregation over the whole table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.common import sum_columns, all_of, all_not_null
from tripflow.operators.columns import compute_once

_REFITS = 2
# Inlier scores have a mean square of 1. Rows above this threshold are excluded from the next fit.
_MAX_INLIER_SCORE = 2.5
# Tukey's outer fences lie this many interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 3
_QUANTILE_ACCURACY = 1000
# Keeps the covariance invertible when columns are constant or collinear.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class InlierProfile:
    """Mean and covariance of the inlier rows over a small number of double columns."""

    columns: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``oddest``, computed from each row's non-null profile columns.

        ``score`` is the Mahalanobis distance divided by the square root of the non-null count.
        ``oddest`` names the column with the largest standardized residual given the others. Both are
        null if all profile columns are null.
        """
        indices = range(len(self.columns))
        non_null_flags = [F.isnotnull(name).cast("int") for name in self.columns]
        deviations = [
            F.zeroifnull(F.col(name) - mean)
            for name, mean in zip(self.columns, self.mean.tolist())
        ]
        precisions = self._precisions()

        def get_precision(i: int, j: int) -> Column:
            by_pattern = ", ".join(
                f"{value!r}D" for value in precisions[:, i, j].tolist()
            )
            return F.expr(f"array({by_pattern})[pattern]")

        with_pattern = compute_once(
            df, pattern=sum_columns(non_null_flags[i] * (1 << i) for i in indices)
        )
        gradients = {
            f"pull_{i}": sum_columns(
                get_precision(i, j) * deviations[j] for j in indices
            )
            for i in indices
        }
        squared_distance = sum_columns(
            F.col(gradient) * deviation
            for gradient, deviation in zip(gradients, deviations)
        )
        squared_residuals = [
            F.struct(
                F.try_divide(F.col(gradient) ** 2, get_precision(i, i)).alias("size"),
                F.lit(name).alias("name"),
            )
            for i, (gradient, name) in enumerate(zip(gradients, self.columns))
        ]
        return compute_once(with_pattern, **gradients).select(
            *df.columns,
            F.sqrt(
                F.try_divide(F.abs(squared_distance), sum_columns(non_null_flags))
            ).alias("score"),
            F.when(
                F.col("pattern") > 0, F.array_max(F.array(*squared_residuals))["name"]
            ).alias("oddest"),
        )

    def _precisions(self) -> np.ndarray:
        """Return the zero-padded precision (inverse covariance) matrix for each bitmask of non-null columns."""
        num_columns = len(self.columns)
        precisions = np.zeros((1 << num_columns, num_columns, num_columns))
        for pattern in range(1, 1 << num_columns):
            non_null_indices = [i for i in range(num_columns) if pattern >> i & 1]
            block = np.ix_(non_null_indices, non_null_indices)
            precisions[pattern][block] = np.linalg.inv(self.covariance[block])
        return precisions


def fit_inlier_profile(df: DataFrame, columns: Sequence[str]) -> InlierProfile | None:
    """Fit a profile on the rows with no nulls in ``columns``. Return None if none of them are inliers."""
    complete_rows = df.select(*columns).filter(all_not_null(*columns))
    bounds = compute_outlier_bounds(complete_rows, columns)
    if not bounds:
        return None
    profile = _compute_moments(
        complete_rows.filter(
            all_of(F.col(name).between(*bounds[name]) for name in columns)
        )
    )
    for _ in range(_REFITS if profile else 0):
        inliers = profile.score(complete_rows).filter(
            F.col("score") <= _MAX_INLIER_SCORE
        )
        profile = _compute_moments(inliers.select(*columns))
    return profile


def compute_outlier_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return Tukey's outer fences as ``(lower, upper)`` for each column that has non-null values."""
    quartiles_df = df.agg(
        *[
            F.percentile_approx(name, [0.25, 0.75], _QUANTILE_ACCURACY)
            for name in columns
        ]
    )
    bounds = {}
    for name, quartiles in zip(columns, quartiles_df.first()):
        if quartiles:
            q1, q3 = quartiles
            bounds[name] = (
                q1 - _IQR_MULTIPLIER * (q3 - q1),
                q3 + _IQR_MULTIPLIER * (q3 - q1),
            )
    return bounds


def _compute_moments(df: DataFrame) -> InlierProfile | None:
    columns = df.columns
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, mean, pair_covariances = df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in columns]),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()
    if not count:
        return None
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    return InlierProfile(
        columns, np.array(mean), covariance + _MIN_VARIANCE * np.eye(len(columns))
    )
