"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the subset of a group's vectors with the smallest
covariance determinant. It is found by concentration steps, or C-steps (Rousseeuw and Van Driessen,
1999): select the vectors nearest to the current estimate and refit on them. C-steps first run
within each block. For multi-block groups they then continue over all vectors from the best block's
estimate, shuffling only partial sums per narrow distance bucket.

Every covariance is regularized by adding the identity matrix (Boudt et al., 2020), so constant
features cannot make it singular. Scale each feature so that a difference of 1 is always within
normal variation.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import row_sums, run_offsets
from cardloom.llm.bounds import broadcast_if_small
from cardloom.llm.tasks import map_batches
from cardloom.runtime.scratch import materialize

BLOCK_VECTORS = 4096
# Vectors are far smaller than their texts, so they need far fewer partitions than a shuffle creates.
_VECTORS_PER_TASK = 1 << 16
_BANDS_PER_DOUBLING = 32
_MAX_STEPS = 30
# C-steps have converged once the log determinant decreases by less than this.
_TOLERANCE = 0.01
_ORIGIN = "group long, before double"
_ESTIMATE = "center array<double>, whitening array<double>, log_determinant double"


class CovarianceEstimate(NamedTuple):
    center: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        whitening = np.reshape(self.whitening, (vectors.shape[1], -1))
        return np.square((vectors - self.center) @ whitening.T).sum(axis=1)


def fit_mcd(
    points_df: DataFrame, dimensions: int, support: float, min_vectors: int
) -> DataFrame:
    """Fit (group, center, whitening) from rows of `group` (long) and `vector` (array<double>).

    Vectors are deduplicated so that a heavily repeated one cannot dominate the estimate. Groups
    with fewer than `min_vectors` distinct vectors are omitted.
    """
    counts_df = points_df.groupBy("group").count().filter(F.col("count") >= min_vectors)
    sizes_df = materialize(
        counts_df.withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS))
    )
    num_vectors = sizes_df.agg(F.sum("count")).first()[0] or 1
    num_partitions = math.ceil(num_vectors / _VECTORS_PER_TASK)

    block_id = F.pmod(F.xxhash64("vector"), "blocks").alias("block")
    vectors = F.flatten(F.sort_array(F.collect_set("vector"))).alias("vectors")
    by_block = points_df.join(broadcast_if_small(sizes_df), "group").groupBy(
        "group", "blocks", block_id
    )
    blocks = materialize(by_block.agg(vectors).coalesce(num_partitions))

    initial_df = _best_block_estimates(blocks, dimensions, support, min_vectors)
    initial_df = materialize(initial_df.coalesce(num_partitions))
    converged_df = initial_df.filter("blocks = 1")
    active_df = initial_df.filter("blocks > 1")
    # Reset the determinant, since a single block's is not comparable to the whole group's.
    active_df = active_df.withColumn("log_determinant", F.lit(np.inf))
    for _ in range(_MAX_STEPS):
        if active_df.isEmpty():
            break
        active_blocks_df = blocks.filter("blocks > 1").join(
            active_df.select("group", *CovarianceEstimate._fields), "group"
        )
        updated_df = materialize(
            _concentration_step(active_blocks_df, dimensions, support).coalesce(
                num_partitions
            )
        )
        has_improved = F.col("before") - F.col("log_determinant") > _TOLERANCE
        converged_df = converged_df.unionByName(
            updated_df.filter(~has_improved), allowMissingColumns=True
        )
        active_df = updated_df.filter(has_improved)
    estimates_df = converged_df.unionByName(active_df, allowMissingColumns=True)
    return estimates_df.select("group", "center", "whitening")


def mahalanobis_distance(vector: Column, center: Column, whitening: Column) -> Column:
    def array_sum(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def whitened_norm(centered: Column) -> Column:
        def squared_component(_: Column, row: Column) -> Column:
            weights = F.slice(whitening, row * F.size(centered) + 1, F.size(centered))
            return array_sum(F.zip_with(weights, centered, lambda a, b: a * b)) ** 2

        return F.sqrt(array_sum(F.transform(centered, squared_component)))

    # A single-element array binds the centered vector to a lambda variable, so it is computed once.
    return F.transform(
        F.array(F.zip_with(vector, center, lambda a, b: a - b)), whitened_norm
    )[0]


def fit_block_mcd(vectors: np.ndarray, support: float) -> CovarianceEstimate:
    """Run C-steps from three initial estimates and return the fit with the smallest determinant.

    The initial estimates are the median with and without MAD scaling, and a fit to all vectors.
    """
    moments = _moments(vectors)
    median = np.median(vectors, axis=0)
    scale = 1 + np.median(np.abs(vectors - median), axis=0)
    initial_estimates = (
        CovarianceEstimate(median, np.eye(len(median)), np.inf),
        CovarianceEstimate(median, np.diag(1 / scale), np.inf),
        _estimate_from_nearest(moments, 1.0)._replace(log_determinant=np.inf),
    )
    results = []
    for estimate in initial_estimates:
        for _ in range(_MAX_STEPS):
            nearest_first = np.argsort(
                estimate.squared_distances(vectors), kind="stable"
            )
            previous = estimate
            estimate = _estimate_from_nearest(moments[nearest_first], support)
            if previous.log_determinant - estimate.log_determinant <= _TOLERANCE:
                break
        results.append(estimate)
    return min(results, key=lambda result: result.log_determinant)


def _best_block_estimates(
    blocks: DataFrame, dimensions: int, support: float, min_vectors: int
) -> DataFrame:
    def fit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, vectors in _iter_row_matrices(batches, "vectors", dimensions):
            estimate = fit_block_mcd(vectors, support)._asdict()
            yield pa.RecordBatch.from_pylist(
                [{**row, "size": len(vectors), **estimate}]
            )

    schema = f"group long, blocks long, block long, size long, {_ESTIMATE}"
    sort_key = F.struct(F.col("size") < min_vectors, "log_determinant", "block")
    best_fields = [
        F.min_by(field, sort_key).alias(field) for field in CovarianceEstimate._fields
    ]
    by_group = map_batches(blocks, fit_blocks, schema).groupBy("group", "blocks")
    return by_group.agg(F.sum("size").alias("size"), *best_fields).filter(
        F.col("size") >= min_vectors
    )


def _concentration_step(
    blocks: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Run one C-step from the estimates in `blocks`. `before` is the previous `log_determinant`."""
    width = (dimensions + 1) * (dimensions + 2) // 2

    def sum_moments_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, vectors in _iter_row_matrices(batches, "vectors", dimensions):
            estimate = CovarianceEstimate(
                *(row[field] for field in CovarianceEstimate._fields)
            )
            log_distances = _BANDS_PER_DOUBLING * np.log2(
                estimate.squared_distances(vectors) + 0.01
            )
            order = np.argsort(log_distances)
            buckets = np.floor(log_distances[order]).astype(np.int64)
            offsets = run_offsets(buckets)
            sums = row_sums(_moments(vectors[order]), offsets, np.float64)
            group_fields = {"group": row["group"], "before": estimate.log_determinant}
            yield pa.RecordBatch.from_pylist(
                [
                    {**group_fields, "band": buckets[start], "sums": bucket_sums}
                    for start, bucket_sums in zip(offsets, sums)
                ]
            )

    def refit_estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, sums in _iter_row_matrices(batches, "sums", width):
            estimate = _estimate_from_nearest(sums, support)
            yield pa.RecordBatch.from_pylist([row | estimate._asdict()])

    partial_sums_df = map_batches(
        blocks, sum_moments_by_bucket, f"{_ORIGIN}, band long, sums array<double>"
    )
    totals = F.expr(
        f"array({', '.join(f'sum(sums[{index}])' for index in range(width))}) AS sums"
    )
    sorted_sums = F.flatten(
        F.sort_array(F.collect_list(F.struct("band", "sums")))["sums"]
    )
    buckets_df = partial_sums_df.groupBy("group", "before", "band").agg(totals)
    groups_df = buckets_df.groupBy("group", "before").agg(sorted_sums.alias("sums"))
    return map_batches(groups_df, refit_estimates, f"{_ORIGIN}, {_ESTIMATE}")


def _iter_row_matrices(
    batches: Iterator[pa.RecordBatch], column: str, width: int
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each row's other fields and its `column` reshaped to a matrix of the given width."""
    for batch in batches:
        for row, values in zip(batch.drop_columns(column).to_pylist(), batch[column]):
            yield row, values.values.to_numpy().reshape(-1, width)


def _moments(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's moment terms: 1, its components and their pairwise products."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    left, right = np.triu_indices(augmented.shape[1])
    return augmented[:, left] * augmented[:, right]


def _estimate_from_nearest(moments: np.ndarray, support: float) -> CovarianceEstimate:
    """Fit an estimate to the nearest `support` fraction of the vectors.

    `moments` must be sorted by distance. The row at the cutoff gets a fractional weight.
    """
    counts = moments[:, 0]
    remaining = support * counts.sum() - (np.cumsum(counts) - counts)
    sums = np.clip(remaining / counts, 0, 1) @ moments
    size = int(np.sqrt(2 * len(sums)))
    means = np.zeros((size, size))
    means[np.triu_indices(size)] = means.T[np.triu_indices(size)] = sums / sums[0]
    center = means[0, 1:]
    scatter = (means[1:, 1:] - np.outer(center, center)) * _consistency_factor(
        size - 1, support
    )
    cholesky = np.linalg.cholesky(scatter + np.eye(size - 1))
    return CovarianceEstimate(
        center, np.linalg.inv(cholesky).ravel(), 2 * np.log(np.diag(cholesky)).sum()
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the factor that corrects a Gaussian covariance for trimming bias.

    Uses the Wilson-Hilferty approximation of the chi-square distribution.
    """
    if support == 1:
        return 1.0

    def cube_root_of_chi_square(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5) * dof ** (1 / 3)

    cutoff = cube_root_of_chi_square(dimensions).inv_cdf(support)
    return support / cube_root_of_chi_square(dimensions + 2).cdf(cutoff)
