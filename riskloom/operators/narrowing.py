"""Type inference and downcasting for compact column storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.operators.columns import (
    melt,
    numeric_columns,
    text_columns,
    with_expressions,
)
from riskloom.operators.encoding import count_levels

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def infer_downcast_types(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Infer the downcast type of each column from the full dataset.

    Non-key strings with fewer distinct values than rows become ``category``. Non-key numeric columns with no nulls and
    exactly the values 0 and 1 become ``boolean``. Non-key doubles become ``float``, and integers ``int`` if they fit.
    """
    source_types = dict(df.dtypes)
    numeric_cols = numeric_columns(df)
    stats_df = (
        melt(df, [], numeric_cols)
        .groupBy("position")
        .agg(
            F.expr(
                "coalesce(min(value) >= -2147483648D AND max(value) <= 2147483647D, true) AS fits_int"
            ),
            F.expr(
                "every(value <=> 0 OR value <=> 1) AND min(value) < max(value) AS is_flag"
            ),
        )
    )
    stats_by_column = {numeric_cols[row.position]: row for row in stats_df.collect()}
    level_counts = count_levels(df, text_columns(df))
    categorical_df = (
        level_counts.where("n_rows > 1 OR category IS NULL")
        .select("column_name")
        .distinct()
    )

    target_types = source_types | {
        row.column_name: "category"
        for row in categorical_df.collect()
        if row.column_name not in keys
    }
    for name in numeric_cols:
        stats = stats_by_column.get(name, Row(fits_int=True, is_flag=False))
        if name not in keys and stats.is_flag:
            target_types[name] = "boolean"
        elif name not in keys and source_types[name] == "double":
            target_types[name] = "float"
        elif source_types[name] in _INTEGER_TYPES:
            target_types[name] = "int" if stats.fits_int else "bigint"
    return target_types


def downcast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``target_types``. Categories remain strings, which Parquet dictionary-encodes automatically."""
    casts = {
        name: f"CAST({quoted(name)} AS {dtype})"
        for name, dtype in target_types.items()
        if dtype != "category"
    }
    return with_expressions(df, casts)
