"""Aggregate child rows to one row per key.

All aggregates here support partial aggregation: each task combines its rows before the shuffle, so a heavily skewed
key costs no more than any other. Rows with a null key are dropped.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import array, literal, quoted
from riskloom.functions.statistics import statistic
from riskloom.operators.columns import melt
from riskloom.operators.encoding import count_levels

AggregationSpec = Mapping[str, Sequence[str]]


def build_aggregates(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Build SQL aggregates from ``{column: [statistic, ...]}``, named ``<prefix>_<column>_<statistic>``.

    ``where`` restricts them to matching rows, so statistics of several subsets can share one pass and one shuffle.
    """
    return {
        "_".join(filter(None, (prefix, column, name))): statistic(
            name, quoted(column), where
        )
        for column, names in spec.items()
        for name in names
    }


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates, returning one row per key."""
    columns = [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in aggregates.items()
    ]
    valid_df = df.dropna(subset=list(keys))
    return (
        valid_df.groupBy(*keys).agg(*columns)
        if columns
        else valid_df.select(*keys).distinct()
    )


def level_frequencies(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``occurrences``, ``group_size`` and their ratio ``share`` per key and observed level, including null.

    Group sizes are summed from the counts, so the window processes one row per level however many rows a key has.
    """
    counts_df = count_levels(
        df.dropna(subset=list(keys)), columns, keys
    ).withColumnRenamed("n_rows", "occurrences")
    with_totals_df = counts_df.withColumn(
        "group_size",
        F.sum("occurrences").over(Window.partitionBy(*keys, "column_name")),
    )
    return with_totals_df.withColumn(
        "share", F.col("occurrences") / F.col("group_size")
    )


def level_labels() -> Column:
    """Label ``level_frequencies`` rows as ``column=level``, or with just the column name for a null level."""
    return F.concat_ws("=", "column_name", "category")


def group_modes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the mode of each column per key, ignoring nulls. Ties are broken by the lowest ``order_by`` value."""
    counts_df = (
        melt(df, [*keys, order_by], columns, "string")
        .groupBy(*keys, "position", "value")
        .agg(F.count("*").alias("n_rows"), F.min(order_by).alias("first_seen"))
    )
    mode_template = "min(IF(position = {} AND value IS NOT NULL, struct(-n_rows, first_seen, value), NULL)).value"
    return aggregate(
        counts_df,
        keys,
        {name: mode_template.format(position) for position, name in enumerate(columns)},
    )


def group_slopes(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Return ``n_rows`` and the least-squares ``slope`` of y on x per key, imputing nulls with the group means.

    An undefined slope is returned as 0. Imputation is implicit: an imputed value has zero deviation from its mean, so
    the co-moment of the imputed data equals that of the complete rows, recentred on the column means.
    """
    x = f"double({quoted(x)})"
    y = f"double({quoted(y)})"
    mean_correction = f"regr_count({y}, {x}) * (regr_avgx({y}, {x}) - avg({x})) * (regr_avgy({y}, {x}) - avg({y}))"
    slope = (
        f"try_divide(regr_sxy({y}, {x}) + {mean_correction}, var_pop({x}) * count({x}))"
    )
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return aggregate(
        df,
        keys,
        {
            "n_rows": "count(1)",
            "slope": f"coalesce(IF({has_variance}, {slope}, NULL), 0D)",
        },
    )


def estimate_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Return ``n_values`` and ``median_estimate`` per key and ``column_name``.

    The estimate's rank error is at most ``relative_error``. Spark's mergeable quantile sketch is configured with a
    quarter of that error, which leaves room for rounding ranks to whole rows in small groups.
    """
    accuracy = math.ceil(4 / relative_error)
    estimates = array(
        f"struct({literal(name)} AS column_name, count({quoted(name)}) AS n_values,"
        f" percentile_approx(double({quoted(name)}), 0.5, {accuracy}) AS median_estimate)"
        for name in columns
    )
    return aggregate(df, keys, {"estimates": estimates}).select(
        *keys, F.inline("estimates")
    )
