"""Per-group minimum covariance determinant (MCD) estimation using column expressions.

Each group is initialized from its medians and quartiles. Concentration steps (Rousseeuw and Van
Driessen, 1999) then refit the centre and covariance to the rows nearest the previous fit, lowering
the determinant each time. A step aggregates moments by group and narrow distance bucket ("shell").
No rows are sampled out, but each task shuffles only a few hundred partial sums per group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartledger.llm.corpus import store

# Number of buckets per doubling of the squared distance.
_SHELLS = 16
# The interquartile range of a standard normal variable.
_NORMAL_IQR = 1.349
# Reweighting uses the rows within this quantile of the raw fit to recover statistical efficiency.
_REWEIGHTED_SHARE = 0.975


@dataclass(frozen=True)
class McdEstimator:
    """MCD estimator for the feature columns in ``floors``, grouped by the ``stratum`` column.

    ``floors`` maps each column to its minimum standard deviation. This keeps the covariance
    invertible when most values are identical, as with duplicates or mostly zero counts. ``support``
    is the fraction of rows used in the fit. Iteration stops once every log-determinant changes by
    less than ``tolerance``.
    """

    floors: Mapping[str, float]
    support: float = 0.6
    most_steps: int = 20
    tolerance: float = 0.05

    @property
    def fit_bytes(self) -> int:
        """Estimated in-memory size of one stratum's fit, in bytes."""
        return 8 * (len(self.floors) + 3) ** 2

    def fit(
        self, df: DataFrame, join_hint: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Estimate each stratum's ``centre`` and ``precision``. Joins apply ``join_hint`` to fits."""
        fits_df = store(self._start(df))
        for _ in range(self.most_steps):
            fits_df = store(
                self._refit(
                    df.join(join_hint(fits_df), "stratum"), self.support, self.support
                )
            )
            if fits_df.filter(F.abs("change") >= self.tolerance).isEmpty():
                break
        is_inlier = self.squared_distance() <= chi_square_quantile(
            _REWEIGHTED_SHARE, len(self.floors)
        )
        inliers_df = df.join(join_hint(fits_df), "stratum").filter(is_inlier)
        return store(self._refit(inliers_df, 1.0, _REWEIGHTED_SHARE))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for rows joined with their stratum's fit."""
        n_features = len(self.floors)
        deviations = [
            F.col(name) - F.col("centre")[i] for i, name in enumerate(self.floors)
        ]
        return sum(
            deviations[i]
            * deviations[j]
            * F.col("precision")[i * n_features + j]
            * (1 if i == j else 2)
            for i, j in combinations_with_replacement(range(n_features), 2)
        )

    def _start(self, df: DataFrame) -> DataFrame:
        quartiles = [
            F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in self.floors
        ]
        columns = [F.col(name) for name in self.floors]
        variances = [((column[2] - column[0]) / _NORMAL_IQR) ** 2 for column in columns]
        return self._fits(
            df.groupBy("stratum").agg(*quartiles, F.lit(math.inf).alias("log_det")),
            [column[1] for column in columns],
            lambda i, j: variances[i] if i == j else F.lit(0.0),
        )

    def _refit(
        self, joined_df: DataFrame, fraction: float, coverage: float
    ) -> DataFrame:
        """Refit on the nearest ``fraction`` of rows, taken as the central ``coverage`` of a Gaussian."""
        features = [F.col(name) for name in self.floors]
        moments = {"n": F.lit(1.0)} | {
            f"x{i}": feature for i, feature in enumerate(features)
        }
        for i, j in combinations_with_replacement(range(len(features)), 2):
            moments[f"x{i}_{j}"] = features[i] * features[j]
        bucket = F.floor(F.log2(1 + self.squared_distance()) * _SHELLS).alias("shell")
        buckets_df = joined_df.groupBy("stratum", "log_det", bucket).agg(
            *(F.sum(expr).alias(name) for name, expr in moments.items())
        )

        # The bucket that straddles the cutoff gets a fractional weight.
        window = Window.partitionBy("stratum")
        n = F.col("n")
        remaining = F.sum(n).over(window) * fraction - (
            F.sum(n).over(window.orderBy("shell")) - n
        )
        sums_df = (
            buckets_df.withColumn(
                "part", F.greatest(F.least(remaining / n, F.lit(1.0)), F.lit(0.0))
            )
            .groupBy("stratum", "log_det")
            .agg(*(F.sum(F.col(name) * F.col("part")).alias(name) for name in moments))
        )
        means = [F.col(f"x{i}") / n for i in range(len(features))]
        # Consistency correction: trimming a Gaussian shrinks its covariance by a known factor.
        cutoff = chi_square_quantile(coverage, len(features))
        correction = coverage / _chi_square_cdf(cutoff, len(features) + 2)
        return self._fits(
            sums_df,
            means,
            lambda i, j: (F.col(f"x{i}_{j}") / n - means[i] * means[j]) * correction,
        )

    def _fits(
        self,
        strata_df: DataFrame,
        centre: Sequence[Column],
        covariance: Callable[[int, int], Column],
    ) -> DataFrame:
        floors = list(self.floors.values())
        entries = [
            covariance(min(i, j), max(i, j)) + (floor**2 if i == j else 0.0)
            for i, floor in enumerate(floors)
            for j in range(len(floors))
        ]
        inverted_df = strata_df.withColumn(
            "inverted", _invert_matrix(F.array(*entries), len(floors))
        )
        return inverted_df.select(
            "stratum",
            F.array(*centre).alias("centre"),
            F.col("inverted.matrix").alias("precision"),
            "inverted.log_det",
            (F.col("inverted.log_det") - F.col("log_det")).alias("change"),
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        if _chi_square_cdf(mid, dof) < probability:
            low = mid
        else:
            high = mid
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF using the power series of the regularized lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(int(value) + 60)
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse ``matrix`` and the ``log_det`` of a row-major positive definite matrix.

    Uses in-place Gauss-Jordan elimination. Positive definite matrices need no pivoting.
    """

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * size + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, entry / pivot)
                .when(j == k, -entry / pivot)
                .otherwise(
                    entry - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        log_det = acc["log_det"] + F.log(pivot)
        return F.struct(
            F.transform(entries, update_entry).alias("matrix"), log_det.alias("log_det")
        )

    initial = F.struct(matrix, F.lit(0.0)).cast(
        "struct<matrix: array<double>, log_det: double>"
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial, eliminate)
