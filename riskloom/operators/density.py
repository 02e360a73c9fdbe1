"""Per-class Gaussian kernel density estimation (KDE), evaluated on a grid without sampling.

Bandwidths follow Scott's rule: the sample standard deviation times ``n ** (-1 / (dimensions + 4))``.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators.columns import (
    drop_incomplete_rows,
    melt,
    name_at,
    nonfinite_to_null,
)
from riskloom.sources.tables import create_small_dataframe

_NORMAL_SCALE = math.sqrt(2 * math.pi)
_NEGLIGIBLE_DENSITY = 1e-12


def class_densities(
    df: DataFrame, columns: Sequence[str], label: str, n_points: int = 100
) -> DataFrame:
    """Estimate the density of each ``feature`` per class, from three bandwidths below its min to three above its max.

    Feature/class combinations with fewer than two distinct values are omitted.
    """
    long_df = _melt_finite_values(df, columns, label)
    bandwidths = _compute_bandwidths(long_df, label, dimensions=1)
    grid_params = create_small_dataframe(
        df.sparkSession, bandwidths.collect(), bandwidths.schema
    )
    x_expr = f"(low - 3 * bandwidth + (high - low + 6 * bandwidth) * point_no / {n_points - 1})"
    kernel_sums = (
        long_df.join(F.broadcast(grid_params), ["position", label])
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn("z", F.expr(f"({x_expr} - value) / bandwidth"))
        .groupBy("position", label, "point_no")
        .agg(F.expr("sum(exp(-z * z / 2)) AS kernels"))
    )
    return kernel_sums.join(F.broadcast(grid_params), ["position", label]).select(
        name_at(columns).alias("feature"),
        label,
        "point_no",
        "bandwidth",
        F.expr(x_expr).alias("x"),
        (F.col("kernels") / (F.col("n") * F.col("bandwidth") * _NORMAL_SCALE)).alias(
            "density"
        ),
    )


def pair_densities(
    df: DataFrame, columns: Sequence[str], label: str, n_points: int = 20
) -> DataFrame:
    """Estimate the joint density of each feature pair per class, using rows with no missing values in ``columns``.

    Each feature's grid spans its minimum to its maximum within the class. Negligible densities are set to 0.
    """
    columns = sorted(columns)
    valid_df = drop_incomplete_rows(
        nonfinite_to_null(df.select(F.col(label).cast("int"), *columns)),
        [label, *columns],
    )
    bandwidths = _compute_bandwidths(
        _melt_finite_values(valid_df, columns, label), label, dimensions=2
    ).collect()
    axes = {
        (row[label], columns[row.position]): (
            np.linspace(row.low, row.high, n_points),
            row.bandwidth,
            row.n,
        )
        for row in bandwidths
    }
    point_a, point_b = (
        index.ravel().astype(np.int32) for index in np.indices((n_points, n_points))
    )

    # The kernel is separable, so one matrix product of the per-axis kernels gives a batch's sums for the entire grid.
    def compute_partial_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernels = {}
            for (class_label, name), (grid, bandwidth, _) in axes.items():
                values = batch[name].to_numpy()[batch[label].to_numpy() == class_label]
                distances = (grid - values[:, None]) / bandwidth
                kernels[class_label, name] = np.exp(-(distances**2) / 2) / (
                    bandwidth * _NORMAL_SCALE
                )
            for key_a, key_b in combinations(sorted(axes), 2):
                if key_a[0] == key_b[0]:
                    yield pa.record_batch(
                        {
                            "feature_a": [key_a[1]] * len(point_a),
                            "feature_b": [key_b[1]] * len(point_a),
                            label: np.full_like(point_a, key_a[0]),
                            "point_a": point_a,
                            "point_b": point_b,
                            "x_a": axes[key_a][0][point_a],
                            "x_b": axes[key_b][0][point_b],
                            "density": (kernels[key_a].T @ kernels[key_b]).ravel()
                            / axes[key_a][2],
                        }
                    )

    grid_schema = f"feature_a string, feature_b string, {label} int, point_a int, point_b int, x_a double, x_b double"
    partials_df = valid_df.mapInArrow(
        compute_partial_densities, f"{grid_schema}, density double"
    )
    total_density = F.when(F.sum("density") < _NEGLIGIBLE_DENSITY, 0.0).otherwise(
        F.sum("density")
    )
    return partials_df.groupBy(*partials_df.columns[:-1]).agg(
        total_density.alias("density")
    )


def _melt_finite_values(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    labelled_df = df.withColumn(label, F.col(label).cast("int")).where(
        F.col(label).isin(0, 1)
    )
    return melt(labelled_df, [label], columns).where(sql.is_finite("value"))


def _compute_bandwidths(long_df: DataFrame, label: str, dimensions: int) -> DataFrame:
    """Compute the count, range and bandwidth of each non-constant column per class (at most two rows per column)."""
    return (
        long_df.groupBy("position", label)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -1 / (dimensions + 4))).alias(
                "bandwidth"
            ),
        )
        .where("low < high")
    )
