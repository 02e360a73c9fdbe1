"""Cohort keys and imputation. A cohort is a group of rows with the same categorical values (null-safe equality)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.functions.statistics import stable_mean
from riskloom.operators.aggregation import aggregate
from riskloom.operators.columns import with_expressions
from riskloom.operators.encoding import Levels, level_code
from riskloom.operators.skew import select_hot_keys, salted_join
from riskloom.sources.folders import checkpoint_dataframe

COHORT_KEY = "cohort_key"
COHORT_SIZE = "cohort_size"


def cohort_key(levels: Levels) -> Column:
    """Build a key by concatenating each column's one-hot bit string. Null is encoded as all zeros."""
    one_hot_exprs = (
        f"rpad(coalesce(repeat('0', {level_code(column, column_levels, None)}) || '1', ''), {len(column_levels)}, '0')"
        for column, column_levels in levels.items()
    )
    return F.concat(F.lit(""), *map(F.expr, one_hot_exprs))


def fill_by_cohort(
    df: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add ``cohort_size`` and impute nulls in ``columns`` with the mean per ``cohort_key``, where available.

    Means are aggregated and joined back because a window would shuffle an entire cohort to one task. Large cohorts
    are salted with a hash of the ``spread_by`` columns to distribute them across tasks.
    """
    mean_exprs = {
        f"_mean_{index}": stable_mean(quoted(name))
        for index, name in enumerate(columns)
    }
    stats_df = checkpoint_dataframe(
        aggregate(df, [COHORT_KEY], {COHORT_SIZE: "count(1)", **mean_exprs})
    )
    hot_keys = select_hot_keys(stats_df, [COHORT_KEY], COHORT_SIZE)
    fill_exprs = {
        name: f"coalesce(double({quoted(name)}), {mean_col})"
        for name, mean_col in zip(columns, mean_exprs)
    }
    return with_expressions(
        salted_join(df, stats_df, [COHORT_KEY], hot_keys, spread_by),
        fill_exprs,
        drop=mean_exprs,
    )
