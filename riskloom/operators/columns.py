"""Column selection, reshaping and schema alignment."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from riskloom.functions import sql
from riskloom.functions.sql import quoted

ORIGIN = "origin"

# Spark uses vectorized reads and whole-stage codegen for up to 100 columns. Wider scans are several times slower.
_COLUMNS_PER_SCAN = 80


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Booleans are treated as numeric (0/1)."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN or infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Add or replace columns using SQL expressions and remove the ``drop`` columns in a single projection."""
    drop_cols = set(drop)
    passthrough_exprs = {
        name: quoted(name) for name in df.columns if name not in drop_cols
    }
    computed_exprs = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(*(passthrough_exprs | computed_exprs).values())


def nonfinite_to_null(df: DataFrame) -> DataFrame:
    """Replace all NaN and infinite values with null."""
    return with_expressions(
        df, {name: sql.finite_or_null(quoted(name)) for name in floating_columns(df)}
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.dropna(subset=list(columns))


def as_array(columns: Sequence[str], data_type: str = "double") -> Column:
    """Combine the columns into a single array with elements of type ``data_type``."""
    return F.expr(
        sql.array(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    ).cast(f"array<{data_type}>")


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, the source column's ``position`` in ``columns``, and its ``value``.

    Prefer this format for per-column statistics on wide tables. A few aggregates grouped by position can use
    whole-stage codegen, unlike hundreds of separate aggregate expressions, and values are partially aggregated before
    any shuffle.
    """
    packed_df = df.select(*id_cols, as_array(columns, data_type).alias("_cells"))
    # For a non-outer explode, Catalyst pushes down an empty-array filter. This builds every array twice, and the
    # number of inferred constraints doubles with each computed column.
    explode = F.posexplode_outer if columns else F.posexplode
    return packed_df.select(*id_cols, explode("_cells").alias("position", "value"))


def column_groups(columns: Sequence[str]) -> list[tuple[int, Sequence[str]]]:
    """Split columns into evenly sized groups narrow enough for fast scans, as ``(start position, names)`` pairs.

    With columnar files, column pruning ensures that each group is read only once. Materialize a derived wide table
    first to avoid recomputing it for every group.
    """
    if len(columns) <= _COLUMNS_PER_SCAN:
        return [(0, columns)]
    group_size = math.ceil(len(columns) / math.ceil(len(columns) / _COLUMNS_PER_SCAN))
    return [
        (start, columns[start : start + group_size])
        for start in range(0, len(columns), group_size)
    ]


def pad_positions(df: DataFrame, n_positions: int) -> DataFrame:
    """Append a row of nulls for each ``position`` so that reports include every position, even for empty input."""
    padding_df = df.sparkSession.range(n_positions, numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the column name for a position produced by ``melt``."""
    return F.expr(sql.lookup(names, position_col)).cast("string")


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by name, recording the source in ``origin``. Missing columns are filled with null."""
    return train_df.withColumn(ORIGIN, F.lit("train")).unionByName(
        test_df.withColumn(ORIGIN, F.lit("test")), allowMissingColumns=True
    )


def split_labelled(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled and unlabelled rows, dropping the label column from the latter."""
    return df.where(F.col(label).isNotNull()), df.where(F.col(label).isNull()).drop(
        label
    )


def align_to_train(train_df: DataFrame, test_df: DataFrame, label: str) -> DataFrame:
    """Align test to the training columns and their order, excluding the label. Missing columns are filled with 0."""
    test_cols = set(test_df.columns)
    missing = [field for field in train_df.schema if field.name not in test_cols]
    filled = with_expressions(
        test_df,
        {
            field.name: f"CAST(0 AS {field.dataType.simpleString()})"
            for field in missing
        },
    )
    return select_columns(filled, (name for name in train_df.columns if name != label))


def align_common(
    train_df: DataFrame, test_df: DataFrame, label: str
) -> tuple[DataFrame, DataFrame]:
    """Restrict both DataFrames to their common columns, in training order. ``train_df`` retains its label."""
    test_cols = set(test_df.columns) - {label}
    common_cols = [name for name in train_df.columns if name in test_cols]
    return select_columns(train_df, [*common_cols, label]), select_columns(
        test_df, common_cols
    )
