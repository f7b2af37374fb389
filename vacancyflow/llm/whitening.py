"""PCA whitening of embeddings, using a covariance matrix that is exact up to the final division.

Vectors are quantized to an integer grid. Tasks then accumulate only sums of squares: one for each centred
dimension and one for each pairwise sum of dimensions. The polarisation identity

    2 Cov(a, b) = Var(a + b) - Var(a) - Var(b)

recovers the cross-covariances. In floating point this would cause catastrophic cancellation. Integer arithmetic
is exact, and makes the totals independent of partitioning and task retries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.functions.evaluation import with_pushdown_barrier
from vacancyflow.storage import materialize_iteration

NUM_COMPONENTS = 16
STEPS_PER_UNIT = 64
GRID_ORIGIN = 1_000_000

_CELLS_PER_BATCH = 64 * 1024
# Each task's total is split into high and low parts so that the global sums fit in 38 digits.
_LOW_PART_MODULUS = 10**18
# Exact totals are stored as decimal strings because they can exceed 38 digits.
_DIMENSIONS_SCHEMA = (
    "dimension int, total string, scatter array<string>, axes array<double>"
)
_FIT_SCHEMA = "points long, steps_per_unit long, variances array<double>"


def quantize_vector(
    vector: Column, steps_per_unit: int = STEPS_PER_UNIT, origin: int = GRID_ORIGIN
) -> Column:
    """Quantize each element x to `floor(steps_per_unit * x) + origin`.

    Return null unless all elements are finite and within 2^61 steps of 0.
    """
    limit = 2.0**61 / steps_per_unit
    values = vector.cast("array<double>")
    # A null element makes the NaN check evaluate to null, so those vectors are rejected too.
    is_valid = (
        ~F.array_contains(values, math.nan)
        & (F.array_max(values) < limit)
        & (F.array_min(values) > -limit)
    )
    return F.when(
        is_valid, F.transform(values, lambda x: F.floor(x * steps_per_unit) + origin)
    )


def _distinct_points(df: DataFrame, vector_col: str, steps_per_unit: int) -> DataFrame:
    quantized_df = df.select(
        with_pushdown_barrier(quantize_vector(F.col(vector_col), steps_per_unit)).alias(
            "point"
        )
    )
    return quantized_df.where(F.size("point") > 0).distinct()


def _to_matrix(points: pa.Array, num_dims: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, num_dims)


def _widen_if_overflow(
    values: np.ndarray, upper_bound_fn: Callable[[int], int]
) -> np.ndarray:
    """Cast to arbitrary-precision integers if `upper_bound_fn` of the largest magnitude would overflow int64."""
    return (
        values
        if upper_bound_fn(int(np.abs(values).max(initial=0))) < 2**63
        else values.astype(object)
    )


def _column_sums(points: np.ndarray) -> np.ndarray:
    return _widen_if_overflow(points, lambda max_abs: max_abs * len(points)).sum(axis=0)


def _squared_pair_sums(centred: np.ndarray) -> np.ndarray:
    """Return the row-major upper triangle with sums of a^2 on the diagonal and sums of (a + b)^2 off it."""
    dimensions = np.ascontiguousarray(
        _widen_if_overflow(centred, lambda max_abs: 4 * max_abs**2 * len(centred)).T
    )
    totals = []
    for index, dimension in enumerate(dimensions):
        sums = dimensions[index:] + dimension
        sums[0] = dimension
        totals.append((sums * sums).sum(axis=1))
    return np.concatenate(totals)


def _compute_exact_totals(
    points: DataFrame, num_dims: int, agg_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `agg_fn` over all batches of `point`, as Python integers. Each task emits one row per output element."""
    batch_size = max(1, _CELLS_PER_BATCH // num_dims)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                subtotals = agg_fn(
                    _to_matrix(batch["point"].slice(start, batch_size), num_dims)
                ).astype(object)
                totals = subtotals if totals is None else totals + subtotals
        if totals is not None:
            parts = (
                pa.array(part, pa.decimal128(38))
                for part in (totals // _LOW_PART_MODULUS, totals % _LOW_PART_MODULUS)
            )
            yield pa.record_batch(
                [pa.array(np.arange(len(totals))), *parts], ["place", "high", "low"]
            )

    partial_sums = points.mapInArrow(
        sum_partition, "place long, high decimal(38, 0), low decimal(38, 0)"
    )
    totals_df = partial_sums.groupBy("place").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")
    )
    _, high_parts, low_parts = totals_df.toArrow().sort_by("place").to_pydict().values()
    return np.array(
        [
            int(high) * _LOW_PART_MODULUS + int(low)
            for high, low in zip(high_parts, low_parts)
        ],
        object,
    )


@dataclass(frozen=True)
class Moments:
    """Exact point count, per-dimension sums and covariance matrix scaled by `count` squared."""

    count: int
    sums: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, count: int, num_dims: int) -> "Moments":
        """Compute the moments of `count` integer points of length `num_dims` in two passes: mean, then squares."""
        if not count:
            return cls(0, np.empty(0, object), np.empty((0, 0), object))
        sums = _compute_exact_totals(points, num_dims, _column_sums)
        # Centre on the integer part of the mean, then correct exactly for the fractional part.
        centre = (sums // count).astype(np.int64)
        remainder = sums % count
        squares = _compute_exact_totals(
            points, num_dims, lambda batch: _squared_pair_sums(batch - centre)
        )
        i, j = np.triu_indices(num_dims)
        is_diagonal = i == j
        variances = (
            count * squares
            - np.where(is_diagonal, remainder[i], remainder[i] + remainder[j]) ** 2
        )
        diagonal = variances[is_diagonal]
        scatter = np.empty((num_dims, num_dims), object)
        upper_triangle = np.where(
            is_diagonal, variances, (variances - diagonal[i] - diagonal[j]) // 2
        )
        scatter[i, j] = scatter[j, i] = upper_triangle
        return cls(count, sums, scatter)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments. The result is identical to computing them over the combined points."""
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        sums = self.sums + other.sums
        products = sum(
            (part.scatter + np.outer(part.sums, part.sums)) // part.count
            for part in (self, other)
        )
        return Moments(count, sums, count * products - np.outer(sums, sums))

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (divisor `count`), with each entry rounded only once."""
        return (self.scatter / self.count**2).astype(np.float64)

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean from the points, scaling by `count` so that they remain integers."""
        shifted = points - (self.sums // self.count).astype(np.int64)
        shifted = _widen_if_overflow(
            shifted, lambda max_abs: (self.count * (max_abs + 1)) ** 2 * len(self.sums)
        )
        return shifted * self.count - (self.sums % self.count).astype(shifted.dtype)


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model: the principal axes, stored as columns, and the variance along each."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray
    points: DataFrame
    steps_per_unit: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector_col: str = "embedding",
        num_components: int = NUM_COMPONENTS,
        steps_per_unit: int = STEPS_PER_UNIT,
    ) -> "Whitening":
        """Fit up to `num_components` principal axes to the quantized, deduplicated vectors in `df`.

        Vectors are skipped if they are null or empty, contain a null or non-finite element, or do not have the most
        common length (ties go to the longer one). Zero-variance axes cannot be scaled and are dropped, so empty
        input or a single point gives no axes. Axes with equal variance are in arbitrary order, and each axis is
        signed so that its largest-magnitude element is positive. Other columns are ignored. One value per pair of
        dimensions is collected to the driver.
        """
        distinct_df = materialize_iteration(
            _distinct_points(df, vector_col, steps_per_unit), "grid-points"
        )
        length_counts = distinct_df.groupBy(F.size("point").alias("width")).count()
        count, num_dims = length_counts.agg(F.max(F.struct("count", "width"))).first()[
            0
        ] or (0, 0)
        points = distinct_df.where(F.size("point") == num_dims)
        return cls._along_axes(
            Moments.of(points, count, num_dims), points, num_components, steps_per_unit
        )

    @classmethod
    def _along_axes(
        cls,
        moments: Moments,
        points: DataFrame,
        num_components: int,
        steps_per_unit: int,
    ) -> "Whitening":
        variances, axes = np.linalg.eigh(moments.covariance)
        tolerance = variances.max(initial=0) * len(axes) * np.finfo(np.float64).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:num_components]
        signs = [math.copysign(1, max(axis, key=abs)) for axis in axes.T[top_indices]]
        return cls(
            moments,
            axes[:, top_indices] * signs,
            variances[top_indices],
            points,
            steps_per_unit,
        )

    def extended(
        self,
        df: DataFrame,
        vector_col: str = "embedding",
        num_components: int = NUM_COMPONENTS,
    ) -> "Whitening":
        """Return a model incrementally updated with `df`, computing moments only for unseen points.

        All totals are exact, so the update is idempotent and equivalent to a `fit` on all rows, with one exception:
        the original vector length is retained even if another length has become more common.
        """
        if not self.moments.count:
            return self.fit(df, vector_col, num_components, self.steps_per_unit)
        batch_points = _distinct_points(df, vector_col, self.steps_per_unit).where(
            F.size("point") == len(self.axes)
        )
        new_points = materialize_iteration(
            batch_points.join(self.points, "point", "left_anti"), "grid-points"
        )
        moments = self.moments + Moments.of(
            new_points, new_points.count(), len(self.axes)
        )
        return self._along_axes(
            moments, self.points.union(new_points), num_components, self.steps_per_unit
        )

    def save(self, path: str) -> None:
        """Save the model and its training points to a new directory. Fails if a model already exists there."""
        spark = self.points.sparkSession
        moments = self.moments
        dimensions = [
            (index, str(total), list(map(str, scatter)), axes)
            for index, (total, scatter, axes) in enumerate(
                zip(moments.sums, moments.scatter, self.axes.tolist())
            )
        ]
        self.points.write.parquet(f"{path}/points")
        spark.createDataFrame(dimensions, _DIMENSIONS_SCHEMA).write.parquet(
            f"{path}/dimensions"
        )
        # Write the metadata last so that an interrupted save cannot be loaded.
        metadata = moments.count, self.steps_per_unit, self.variances.tolist()
        spark.createDataFrame([metadata], _FIT_SCHEMA).write.parquet(f"{path}/fit")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model. It projects new vectors into the same space and can be updated with `extended`."""
        count, steps_per_unit, variances = spark.read.parquet(f"{path}/fit").first()
        dimensions = sorted(spark.read.parquet(f"{path}/dimensions").collect())
        num_dims = len(dimensions)
        sums = np.array([int(row.total) for row in dimensions], object)
        scatter = np.array(
            [list(map(int, row.scatter)) for row in dimensions], object
        ).reshape(num_dims, num_dims)
        axes = np.array([row.axes for row in dimensions]).reshape(
            num_dims, len(variances)
        )
        points = spark.read.parquet(f"{path}/points")
        return cls(
            Moments(count, sums, scatter),
            axes,
            np.array(variances),
            points,
            steps_per_unit,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)

    def _measured(self, point: Column) -> Column:
        moments = replace(self.moments, scatter=None)
        scaled_axes = self.axes / np.sqrt(self.variances)

        @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
        def whiten(points: pa.Array) -> pa.Array:
            centred = moments.centred(_to_matrix(points, len(scaled_axes)))
            values = np.einsum(
                "pd,dc->pc", (centred / moments.count).astype(np.float64), scaled_axes
            )
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            squared_norms = (centred * centred).sum(axis=1)
            deviations = pa.array(
                (squared_norms * (squared_norms < 2**63)).astype(np.int64),
                mask=squared_norms >= 2**63,
            )
            whitened = pa.ListArray.from_arrays(offsets, values.ravel())
            return pa.StructArray.from_arrays(
                [whitened, deviations], ["whitened", "deviation"]
            )

        return whiten(point)

    def transform(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add the quantized `point`, `whitened` and `deviation` columns, dropping vectors that `fit` would skip.

        `deviation` is the squared distance from the mean times the squared number of training points. It is an
        integer, or null on int64 overflow. Rows are transformed independently, so duplicates are preserved.
        Existing columns with these three names are overwritten.
        """
        quantized_df = df.withColumn(
            "point",
            with_pushdown_barrier(
                quantize_vector(F.col(vector_col), self.steps_per_unit)
            ),
        )
        valid_df = quantized_df.where(
            F.nullif(F.size("point"), F.lit(0)) == len(self.axes)
        )
        outputs = self._measured(F.col("point"))
        return valid_df.withColumns(
            {name: outputs[name] for name in ("whitened", "deviation")}
        )

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        This runs a separate pass over the training points.
        """
        num_components = len(self.variances)
        if not num_components:
            return 0.0

        def sum_outer_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((num_components, num_components))
            for batch in batches:
                values = _to_matrix(batch["whitened"], num_components)
                totals += np.einsum("pa,pb->ab", values, values)
            yield pa.record_batch(
                {"place": np.arange(totals.size), "total": totals.ravel()}
            )

        whitened = self.points.select(
            self._measured(F.col("point"))["whitened"].alias("whitened")
        )
        entries = whitened.mapInArrow(
            sum_outer_products, "place long, total double"
        ).groupBy("place")
        error = F.sum("total") / self.moments.count - (
            F.col("place") % (num_components + 1) == 0
        ).cast("double")
        return entries.agg(F.abs(error).alias("gap")).agg(F.max("gap")).first()[0]
