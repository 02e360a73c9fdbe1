"""Statistics that require globally sorted columns: exact quantiles, class medians and class separation.

Spark's exact ``percentile`` and per-column windows both process an entire column in a single task. This module
computes partial statistics per value range and merges them, so it scales to any number of rows.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.sql import quoted
from riskloom.functions.statistics import constant_moments, pooled_moments
from riskloom.operators.columns import column_groups, pad_positions
from riskloom.operators.ordering import add_rank
from riskloom.operators.packed import arrays_to_matrix
from riskloom.operators.value_ranges import Series, ValueRange

_MOMENTS_TYPE = "struct<n: double, mean: double, squares: double>"
_PARTIAL_STATISTICS_SCHEMA = f"""
    rows array<bigint>, present array<bigint>, picks array<struct<lower: double, upper: double, fraction: double>>,
    negatives {_MOMENTS_TYPE}, positives {_MOMENTS_TYPE}, inside {_MOMENTS_TYPE}, n_low bigint, n_high bigint,
    gap decimal(38, 0), gap_present decimal(38, 0), auc double
"""

# Indices into each range's ``picks``: the two clipping bounds, the class medians, then the requested quantiles.
_LOW, _HIGH, _MEDIAN_NEGATIVE, _MEDIAN_POSITIVE, _FIRST_QUANTILE = range(5)


def column_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    probabilities: Sequence[float] = (),
    clip_at: tuple[float, float] = (0, 1),
    decimals: int | None = None,
    error: float | None = None,
    packed: str | None = None,
) -> DataFrame:
    """Compute statistics per ``feature`` in one scan and one shuffle, treating null, NaN and infinities as missing.

    - ``n_rows``, ``n_values``, ``mean`` and the sample ``std``.
    - ``quantiles`` at ``probabilities``, linearly interpolated, and ``lower_quantiles``, which are observed values.
    - ``low`` and ``high``, the quantiles at ``clip_at``, and ``clipped``, the moments after clipping to those bounds.
    - With a binary label: ``n_negative``, ``n_positive``, ``median_negative``, ``median_positive``, Pearson's ``r``,
      ``auc``, and the two-sample Kolmogorov-Smirnov statistic after clipping. ``ks`` treats missing values as a single
      value that sorts last; ``ks_present`` excludes them. ``ks_gap`` is the integer numerator of ``ks``.

    If ``decimals`` is set, values are rounded first. If ``error`` is set, each task shuffles only a sketch: counts stay
    exact, and ranks, ``ks`` and ``auc`` are guaranteed to be within that error. If ``packed`` is set, ``columns`` names
    the elements of that array column.
    """
    if not all(0 <= probability <= 1 for probability in (*probabilities, *clip_at)):
        raise ValueError(
            f"Probabilities must lie between 0 and 1: {[*probabilities, *clip_at]}"
        )
    label_expr = f"int({quoted(label) if label else 0}) AS _label"
    if packed:
        scans = [
            (
                rows.selectExpr(label_expr, quoted(packed)),
                partial(_read_cells, len(columns), decimals),
            )
        ]
    else:
        scans = [
            (
                rows.selectExpr(
                    label_expr,
                    *(
                        f"double({quoted(name)}) AS _{i}"
                        for i, name in enumerate(names)
                    ),
                ),
                partial(_read_columns, start, decimals),
            )
            for start, names in column_groups(columns)
        ]
    series = Series(scans, len(columns), rows.count())
    partials_df = series.measure(
        partial(_compute_partial_statistics, probabilities, clip_at),
        _PARTIAL_STATISTICS_SCHEMA,
        error,
    )
    return _merge_partial_statistics(
        pad_positions(partials_df, len(columns)), columns, len(probabilities)
    )


def quantiles(
    rows: DataFrame, columns: Sequence[str], *probabilities: float
) -> dict[str, list[float | None]]:
    """Return the exact, interpolated quantiles of each column. All quantiles are None for a column with no values."""
    result = dict(
        column_statistics(rows, columns, probabilities=probabilities)
        .select("feature", "quantiles")
        .collect()
    )
    return {name: result[name] for name in columns}


def rank_by_ks(stats_df: DataFrame) -> DataFrame:
    """Add each feature's rank by descending ``ks`` as ``place``. Comparison is exact, and ties are broken by name."""
    return add_rank(stats_df, [F.desc_nulls_last("ks_gap"), "feature"])


def select_top_by_ks(
    rows: DataFrame, columns: Sequence[str], label: str, top_n: int, **options
) -> list[str]:
    """Return the ``top_n`` column names by descending KS statistic. ``options`` are passed to ``column_statistics``."""
    ranked_df = rank_by_ks(column_statistics(rows, columns, label, **options)).where(
        F.col("place") <= top_n
    )
    return [name for _, name in sorted(ranked_df.select("place", "feature").collect())]


def _read_columns(first: int, decimals: int | None, chunk: pa.Table):
    labels = chunk["_label"].to_numpy()
    for position, column in enumerate(chunk.columns[1:], first):
        yield position, _round_values(column.to_numpy(), decimals), labels


def _read_cells(width: int, decimals: int | None, chunk: pa.Table):
    labels = chunk["_label"].to_numpy()
    for position, values in enumerate(arrays_to_matrix(chunk.column(1), width)):
        yield position, _round_values(values, decimals), labels


def _round_values(values: np.ndarray, decimals: int | None) -> np.ndarray:
    if decimals is None:
        return values
    scaled = np.minimum(np.abs(values), 2.0**52) * 10.0**decimals
    rounded = np.copysign(np.floor(scaled + 0.5), values) / 10.0**decimals
    return np.where(np.abs(values) < 2.0**52, rounded, values)


def _compute_partial_statistics(
    probabilities: Sequence[float], clip_at: tuple[float, float], part: ValueRange
) -> dict:
    """Compute the partial statistics for one value range of a column."""
    class_cum_counts = part.upto()
    counts = part.counts.sum(axis=0)
    cum_counts = class_cum_counts.sum(axis=0)
    n_values = int(part.present.sum())

    def compute_rank(probability: float, size: int) -> Fraction:
        return Fraction(str(probability)) * (int(size) - 1)

    def find_bounds(rank: Fraction, n_below: int, cumulative: np.ndarray) -> tuple:
        def get_value_at(int_rank: int) -> float | None:
            index = np.searchsorted(cumulative, int_rank, "right")
            return (
                float(part.values[index])
                if int_rank >= n_below and index < len(cumulative)
                else None
            )

        return (
            get_value_at(math.floor(rank)),
            get_value_at(math.ceil(rank)),
            float(rank % 1),
        )

    low_rank, high_rank = (
        compute_rank(probability, n_values) for probability in clip_at
    )
    quantile_bounds = [
        *(
            find_bounds(rank, part.below.sum(), cum_counts)
            for rank in (low_rank, high_rank)
        ),
        *(
            find_bounds(
                compute_rank(0.5, part.present[label]),
                part.below[label],
                class_cum_counts[label],
            )
            for label in (0, 1)
        ),
        *(
            find_bounds(compute_rank(prob, n_values), part.below.sum(), cum_counts)
            for prob in probabilities
        ),
    ]

    # Clipping maps out-of-bounds values to the bounds, merging their empirical CDF steps into the first and last step.
    clipped_low = np.clip(math.ceil(low_rank) - (cum_counts - counts), 0, counts)
    clipped_high = np.clip(cum_counts - math.floor(high_rank) - 1, 0, counts)
    cdf_steps = class_cum_counts[
        :,
        (cum_counts == n_values)
        | ((cum_counts > math.floor(low_rank)) & (cum_counts <= math.ceil(high_rank))),
    ]
    return {
        "rows": part.rows,
        "present": part.present,
        "picks": quantile_bounds,
        "negatives": _moments(part.values, part.counts[0]),
        "positives": _moments(part.values, part.counts[1]),
        "inside": _moments(part.values, counts - clipped_low - clipped_high),
        "n_low": clipped_low.sum(),
        "n_high": clipped_high.sum(),
        "gap": _scaled_ks_statistic(cdf_steps, *map(int, part.rows)),
        "gap_present": _scaled_ks_statistic(cdf_steps, *map(int, part.present)),
        "auc": part.auc_share(),
    }


def _moments(values: np.ndarray, counts: np.ndarray) -> tuple[float, float, float]:
    """Return the count, mean and sum of squared deviations. Centring on the mode keeps constant input exact."""
    if not counts.any():
        return 0.0, 0.0, 0.0
    mode = values[counts.argmax()]
    mean = mode + np.average(values - mode, weights=counts)
    return (
        float(counts.sum()),
        float(mean),
        float(np.sum(counts * (values - mean) * (values - mean))),
    )


def _scaled_ks_statistic(
    cdf_steps: np.ndarray, n_negative: int, n_positive: int
) -> Decimal:
    """Return the maximum distance between the class CDFs, multiplied by both class sizes to give an integer."""
    if not cdf_steps.size:
        return Decimal(0)
    cum_neg, cum_pos = cdf_steps[
        :,
        np.abs(
            cdf_steps[0] * float(n_positive) - cdf_steps[1] * float(n_negative)
        ).argmax(),
    ]
    return Decimal(abs(int(cum_neg) * n_positive - int(cum_pos) * n_negative))


def _merge_partial_statistics(
    partials_df: DataFrame, columns: Sequence[str], n_quantiles: int
) -> DataFrame:
    def build_lower_expr(index: int) -> str:
        return f"max(picks[{index}].lower)"

    def build_quantile_expr(index: int) -> str:
        return f"{build_lower_expr(index)} + (max(picks[{index}].upper) - {build_lower_expr(index)}) * max(picks[{index}].fraction)"

    quantile_indices = range(_FIRST_QUANTILE, _FIRST_QUANTILE + n_quantiles)
    output_aggs = {
        "n_rows": "coalesce(max(rows[0] + rows[1]), 0)",
        "n_negative": "coalesce(max(present[0]), 0)",
        "n_positive": "coalesce(max(present[1]), 0)",
        "quantiles": f"CAST({sql.array(map(build_quantile_expr, quantile_indices))} AS array<double>)",
        "lower_quantiles": f"CAST({sql.array(map(build_lower_expr, quantile_indices))} AS array<double>)",
        "low": build_quantile_expr(_LOW),
        "high": build_quantile_expr(_HIGH),
        "median_negative": build_quantile_expr(_MEDIAN_NEGATIVE),
        "median_positive": build_quantile_expr(_MEDIAN_POSITIVE),
        "ks_gap": "max(gap)",
        "ks": "try_divide(double(max(gap)), max(double(rows[0]) * rows[1]))",
        "ks_present": "try_divide(double(max(gap_present)), max(double(present[0]) * present[1]))",
        "auc": "sum(auc)",
    }
    # The number of ranges per column is bounded, so the collected lists are bounded too.
    moment_aggs = {
        name: pooled_moments(f"collect_list({name})")
        for name in ("negatives", "positives", "inside")
    }
    moment_aggs |= {name: f"coalesce(sum({name}), 0)" for name in ("n_low", "n_high")}
    merged_df = partials_df.groupBy("position").agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in (output_aggs | moment_aggs).items()
        )
    )

    r_numerator = "(positives.mean - negatives.mean) * sqrt(try_divide(positives.n * negatives.n, whole.n))"
    tail_moments = constant_moments("n_low", "low"), constant_moments("n_high", "high")
    return merged_df.selectExpr(
        "*", f"{pooled_moments('array(negatives, positives)')} AS whole"
    ).selectExpr(
        f"string({sql.lookup(columns, 'position')}) AS feature",
        *output_aggs,
        "n_negative + n_positive AS n_values",
        "IF(whole.n > 0, whole.mean, NULL) AS mean",
        "IF(whole.n > 1, sqrt(try_divide(whole.squares, whole.n - 1)), NULL) AS std",
        f"IF(n_negative > 0 AND n_positive > 0, try_divide({r_numerator}, sqrt(whole.squares)), NULL) AS r",
        f"{pooled_moments(sql.array(['inside', *tail_moments]))} AS clipped",
    )
