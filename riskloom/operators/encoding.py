"""Categorical encoding. Strings are always compared exactly and sorted by code point."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.names import indicator_names, level_label
from riskloom.functions.sql import literal, quoted
from riskloom.operators.columns import melt, name_at, with_expressions
from riskloom.operators.fitted import FittedTransformer

Levels = Mapping[str, Sequence[str]]

# Each level becomes a column or a literal in the query plan. Exceeding this limit raises an error, never truncates.
MAX_LEVELS = 20_000

# Placeholder level for null in label encoding.
NULL_LEVEL = "nan"


class TooManyLevels(ValueError):
    """Raised when the columns contain more than ``MAX_LEVELS`` levels in total."""


def count_levels(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n_rows``, grouped by ``keys``, ``column_name`` and ``category``, including null categories."""
    counts = (
        melt(df, keys, columns, "string")
        .groupBy(*keys, "position", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.select(
        *keys,
        name_at(columns).alias("column_name"),
        F.col("value").alias("category"),
        "n_rows",
    )


def learn_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the sorted non-null levels of each column in a single scan."""
    if not columns:
        return {}
    level_rows = _collect_levels(melt(df, [], columns, "string").distinct(), columns)
    return _group_by_column(sorted(level_rows, key=lambda row: row.value), columns)


def learn_common_levels(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the sorted non-null levels present in both DataFrames. Only these count towards ``MAX_LEVELS``."""
    left_levels, right_levels = (
        melt(df, [], columns, "string").distinct() for df in (left_df, right_df)
    )
    level_rows = _collect_levels(
        left_levels.join(right_levels, ["position", "value"], "semi"), columns
    )
    return _group_by_column(sorted(level_rows, key=lambda row: row.value), columns)


def learn_levels_in_order(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column]
) -> dict[str, list[str]]:
    """Collect non-null levels by first appearance, sorting on the minimum of each ``order_by`` column, nulls last."""
    order_cols = [f"_order_{index}" for index in range(len(order_by))]
    long_df = melt(
        df.withColumns(dict(zip(order_cols, order_by))), order_cols, columns, "string"
    )
    first_seen_df = long_df.groupBy("position", "value").agg(
        *(F.min(name).alias(name) for name in order_cols)
    )

    def get_sort_key(row: Row) -> list:
        return [*((row[name] is None, row[name]) for name in order_cols), row.value]

    return _group_by_column(
        sorted(_collect_levels(first_seen_df, columns), key=get_sort_key), columns
    )


def _collect_levels(levels: DataFrame, columns: Sequence[str]) -> list[Row]:
    level_rows = levels.where("value IS NOT NULL").limit(MAX_LEVELS + 1).collect()
    if len(level_rows) > MAX_LEVELS:
        raise TooManyLevels(
            f"{list(columns)} hold over {MAX_LEVELS} levels; leave out identifiers and free text"
        )
    return level_rows


def _group_by_column(
    level_rows: Iterable[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    levels = {name: [] for name in columns}
    for row in level_rows:
        levels[columns[row.position]].append(row.value)
    return levels


class OneHot(FittedTransformer):
    """Replaces string columns with 0/1 indicators. State: ``{column: [[level, indicator name], ...]}``.

    Unseen levels are encoded as all zeros.
    """

    @classmethod
    def of(
        cls,
        levels: Levels,
        reserved_names: Iterable[str] = (),
        with_null: bool = False,
        drop_first: bool = False,
    ):
        """Create an encoder with one indicator per level, avoiding collisions with ``reserved_names``.

        ``with_null`` adds an indicator for null, and ``drop_first`` omits the first level's indicator.
        """
        pairs = [
            (column, level)
            for column, column_levels in levels.items()
            for level in [
                *column_levels[int(drop_first) :],
                *([None] if with_null else []),
            ]
        ]
        indicators = {column: [] for column in levels}
        for (column, level), name in zip(pairs, indicator_names(pairs, reserved_names)):
            indicators[column].append([level, name])
        return cls(indicators)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        with_null: bool = False,
        drop_first: bool = False,
    ):
        """Fit a one-hot encoder on the levels in ``df``."""
        return cls.of(learn_levels(df, columns), df.columns, with_null, drop_first)

    @property
    def labels(self) -> dict[str, str]:
        """Mapping of indicator column names to ``column=level`` labels, in schema order."""
        return {
            name: level_label(column, level)
            for column, pairs in self.learned.items()
            for level, name in pairs
        }

    @property
    def names(self) -> list[str]:
        """Names of the indicator columns."""
        return list(self.labels)

    def active_labels(self) -> Column:
        """Return an array column with the sorted labels of the indicators set to 1 in each encoded row."""
        sorted_pairs = sorted((label, name) for name, label in self.labels.items())
        labels_expr = sql.array(
            f"IF({quoted(name)} = 1, {literal(label)}, NULL)"
            for label, name in sorted_pairs
        )
        return F.array_compact(F.expr(labels_expr).cast("array<string>"))

    def _transform(self, df: DataFrame) -> DataFrame:
        indicator_exprs = {
            name: f"int({quoted(column)} <=> {literal(level)})"
            for column, pairs in self.learned.items()
            for level, name in pairs
        }
        return with_expressions(df, indicator_exprs, drop=self.learned)


def level_code(column: str, levels: Sequence[str], null_code: int | None) -> str:
    """Build SQL for a value's zero-based index in ``levels``. Nulls map to ``null_code`` and unseen levels to null."""
    position_expr = f"array_position(CAST({sql.array(map(literal, levels))} AS array<string>), {quoted(column)})"
    return f"int(IF({quoted(column)} IS NULL, {literal(null_code)}, nullif({position_expr}, 0) - 1))"


class LevelCodes(FittedTransformer):
    """Replaces string columns with integer codes. State: ``{column: {"levels": [...], "null_code": code}}``.

    Unseen levels are encoded as null.
    """

    @classmethod
    def of(cls, levels: Levels):
        """Create an encoder that assigns codes 0, 1, ... in the given level order, and -1 to null."""
        return cls(
            {
                column: {"levels": list(values), "null_code": -1}
                for column, values in levels.items()
            }
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]):
        """Fit a label encoder that assigns codes in sorted order, treating null as the level ``nan``."""
        levels = learn_levels(df.fillna(NULL_LEVEL, list(columns)), columns)
        return cls(
            {
                column: {
                    "levels": values,
                    "null_code": (
                        values.index(NULL_LEVEL) if NULL_LEVEL in values else None
                    ),
                }
                for column, values in levels.items()
            }
        )

    def unseen_levels(self, df: DataFrame) -> DataFrame:
        """Return ``column_name``, ``category`` and ``n_rows`` for each level in ``df`` that has no code."""
        unseen_exprs = {
            column: f"IF({code_expr} IS NULL, coalesce({quoted(column)}, {literal(NULL_LEVEL)}), NULL)"
            for column, code_expr in self._codes().items()
        }
        return count_levels(
            with_expressions(df, unseen_exprs), list(unseen_exprs)
        ).where("category IS NOT NULL")

    def _codes(self) -> dict[str, str]:
        return {
            column: level_code(column, **encoding)
            for column, encoding in self.learned.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, self._codes())
