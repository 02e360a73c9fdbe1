"""Running totals, order statistics and rankings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.folders import checkpoint_dataframe


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_upto``, the cumulative sum ordered by ``order_by``, and ``<col>_total`` within each group.

    Scales to groups of any size. Rows are range-partitioned by ``(group_by, order_by)``, each partition is summed
    independently, and only one subtotal per partition goes through the group-wide window. Equal values cannot be split
    across partitions, so aggregate by ``(group_by, order_by)`` first. Grouping and summed columns must not be null.
    """
    # Range bounds are sampled, so checkpoint to ensure that both downstream branches see the same partitioning.
    ranged = checkpoint_dataframe(
        df.repartitionByRange(*group_by, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    if ranged.rdd.getNumPartitions() <= 1:
        return add_window_running_totals(
            ranged.drop("_slice"), group_by, order_by, sum_cols
        )

    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = ranged.groupBy("_slice", *group_by).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = subtotals.select(
        "_slice",
        *group_by,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_upto"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sum_cols),
    )
    local_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_upto": F.col(f"{name}_upto") + F.sum(name).over(local_window)
        for name in sum_cols
    }
    return (
        ranged.join(offsets, ["_slice", *group_by])
        .withColumns(running_totals)
        .drop("_slice")
    )


def add_window_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``add_running_totals`` using a plain window, for groups known to fit in one task."""
    group_window = Window.partitionBy(*group_by).orderBy(order_by)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(F.sum(name).over(running_window).alias(f"{name}_upto") for name in sum_cols),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in sum_cols),
    )


def median(weight: str = "n") -> Column:
    """Return an aggregate for the exact weighted median of ``value``. Requires the running totals of ``weight``."""
    lower = (
        f"min(IF({weight} > 0 AND 2 * {weight}_upto >= {weight}_total, value, NULL))"
    )
    upper = f"min(IF({weight} > 0 AND 2 * {weight}_upto > {weight}_total, value, NULL))"
    return F.expr(f"{lower} / 2 + {upper} / 2")


def weighted_stats_exprs() -> Mapping[str, Column]:
    """Return aggregates for the count, mean, std, max, min and sum of ``value``, weighted by the frequency ``n``.

    Requires ``n_total`` and ``mass_total``, the group's sum of ``n * value``. Deviations are computed from that
    precomputed mean, which is more numerically stable than a difference of sums of squares.
    """
    sum_sq = "sum(n * pow(value - try_divide(mass_total, n_total), 2))"
    return {
        "count": F.expr("sum(n)"),
        "mean": F.expr(
            "IF(min(value) = max(value), min(value), try_divide(sum(mass), sum(n)))"
        ),
        "std": F.expr(
            f"IF(sum(n) > 1, sqrt(try_divide({sum_sq}, sum(n) - 1)) * int(min(value) < max(value)), NULL)"
        ),
        "max": F.expr("max(value)"),
        "min": F.expr("min(value)"),
        "sum": F.expr("sum(mass)"),
    }


def add_rank(
    report: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based row number. Intended for small reports with one row per column, feature or setting."""
    return report.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )


def flag_extremes(
    report: DataFrame, score_col: str, name_col: str, n_lowest: int, n_highest: int
) -> DataFrame:
    """Add the rank ``place`` and the flags ``among_lowest`` and ``among_highest``.

    Rows are ranked by ascending score, with ties broken by name. Rows with a null score get a null rank.
    """
    has_score = F.col(score_col).isNotNull()
    return add_rank(report, [F.asc_nulls_last(score_col), name_col]).withColumns(
        {
            "place": F.when(has_score, F.col("place")),
            "among_lowest": has_score & (F.col("place") <= n_lowest),
            "among_highest": has_score
            & (
                F.col("place")
                > F.count(score_col).over(Window.partitionBy()) - n_highest
            ),
        }
    )


def filter_rank_range(ranking: DataFrame, min_rank: int, max_rank: int) -> DataFrame:
    """Return the rows ranked from ``min_rank`` to ``max_rank``, inclusive."""
    if not 1 <= min_rank <= max_rank:
        raise ValueError(f"Places run upwards from 1, unlike {min_rank} to {max_rank}")
    return ranking.where(F.col("place").between(min_rank, max_rank))
