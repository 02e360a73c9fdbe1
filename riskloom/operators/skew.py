"""Task sizing, hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import create_small_dataframe

ROWS_PER_TASK_CONF = "spark.riskloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
_MAX_TASKS = 200_000

# Caps the number of keys collected and broadcast. A key outside the top N holds less than 1/N of the rows, which is
# too little to skew a shuffle partition, so it needs no special handling.
_MAX_HOT_KEYS = 65_536


def get_rows_per_task(df: DataFrame) -> int:
    """Return the configured maximum number of rows from one group that a single task may process."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )


def estimate_num_tasks(df: DataFrame, n_cells: int, least: int, most: int) -> int:
    """Estimate the task count for at most ``most`` cells per task, using spare cores if each gets ``least`` cells.

    Adaptive query execution sizes tasks by shuffle bytes, which is a poor proxy when the cost is per cell.
    """
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, n_cells // least
    )
    return min(max(math.ceil(n_cells / most), usable_cores, 1), _MAX_TASKS)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Count the rows per key and return the hot keys as determined by ``select_hot_keys``."""
    return select_hot_keys(
        df.groupBy(*keys).agg(F.count("*").alias("_size")), keys, "_size"
    )


def measure_key_skew(
    df: DataFrame, keys: Sequence[str], cells_per_row: int
) -> tuple[DataFrame | None, int]:
    """Return the keys with too many cells for one task (or None) and the total cell count of the rest, in one query."""
    key_sizes = df.groupBy(*keys).agg((F.count("*") * cells_per_row).alias("_size"))
    hot_key = F.when(F.col("_size") > get_rows_per_task(df), F.struct(*keys)).alias(
        "key"
    )
    totals = key_sizes.groupBy(hot_key).agg(F.sum("_size").alias("size"))
    hot_keys = dict(
        totals.orderBy(F.col("key").isNotNull(), F.desc("size"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    n_cells = hot_keys.pop(None, 0)
    return (
        create_small_dataframe(df.sparkSession, hot_keys, df.select(*keys).schema)
        if hot_keys
        else None
    ), n_cells


def select_hot_keys(
    key_sizes: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame | None:
    """Return a broadcastable table of the keys too large for one task and the ``_n_tasks`` each needs, or None."""
    limit = get_rows_per_task(key_sizes)
    oversized = key_sizes.where(F.col(size_col) > limit).select(
        *keys, F.ceil(F.col(size_col) / limit).alias("_n_tasks")
    )
    hot_keys = oversized.orderBy(F.desc("_n_tasks")).limit(_MAX_HOT_KEYS).collect()
    return (
        create_small_dataframe(key_sizes.sparkSession, hot_keys, oversized.schema)
        if hot_keys
        else None
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot_keys: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting hot keys to distribute their rows across tasks.

    The salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
    """
    join_keys = list(join_keys)
    if hot_keys is None:
        return df.join(lookup, join_keys, "left")
    n_tasks = F.coalesce("_n_tasks", F.lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.join(F.broadcast(hot_keys), join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_n_tasks")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), n_tasks))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_tasks - 1)))
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
