"""Imputation, clipping and scaling using statistics fitted on training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.sql import literal, quoted
from riskloom.functions.statistics import stable_mean
from riskloom.operators.columns import melt, with_expressions
from riskloom.operators.distributions import quantiles
from riskloom.operators.encoding import count_levels
from riskloom.operators.fitted import FittedTransformer


class Fill(FittedTransformer):
    """Imputes nulls. State: ``{column: value}``; a column with no training values maps to None and keeps its nulls."""

    @classmethod
    def with_medians(cls, df: DataFrame, columns: Sequence[str]):
        """Fit an imputer that casts numeric columns to double and fills nulls with the exact median."""
        return cls(
            {name: median for name, (median,) in quantiles(df, columns, 0.5).items()}
        )

    @classmethod
    def with_modes(cls, df: DataFrame, columns: Sequence[str]):
        """Fit an imputer that fills string columns with their mode, breaking ties by ascending code point order."""
        counts = count_levels(df, columns).where("category IS NOT NULL")
        modes = counts.groupBy("column_name").agg(
            F.min(F.struct(-F.col("n_rows"), "category"))["category"]
        )
        return cls(dict(modes.collect()))

    def _transform(self, df: DataFrame) -> DataFrame:
        def build_fill_expr(name: str, value: str | float | None) -> str:
            column = (
                quoted(name) if isinstance(value, str) else f"double({quoted(name)})"
            )
            return f"coalesce({column}, {literal(value)})"

        return with_expressions(
            df,
            {
                name: build_fill_expr(name, value)
                for name, value in self.learned.items()
            },
        )


class Clip(FittedTransformer):
    """Replaces NaN and infinities with null and clips other values to the bounds. State: ``{column: [low, high]}``."""

    @classmethod
    def to_quantiles(
        cls, df: DataFrame, columns: Sequence[str], low: float, high: float
    ):
        """Winsorize at two exact quantiles. A column without training values is not clipped."""
        return cls(quantiles(df, columns, low, high))

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            df,
            {
                name: sql.clipped(quoted(name), *map(literal, bounds))
                for name, bounds in self.learned.items()
            },
        )


class Scale(FittedTransformer):
    """Computes ``(value - offset) / scale``, treating a scale of 0 as 1. State: ``{column: [offset, scale]}``."""

    @classmethod
    def to_range(cls, df: DataFrame, columns: Sequence[str]):
        """Fit a min-max scaler that maps the training range to [0, 1]. Out-of-range values are not clipped."""
        return cls._learn(df, columns, "min(value)", "max(value) - min(value)")

    @classmethod
    def to_standard(cls, df: DataFrame, columns: Sequence[str]):
        """Fit a scaler that standardizes the training data to mean 0 and population standard deviation 1."""
        return cls._learn(
            df,
            columns,
            stable_mean("value"),
            "stddev_pop(value) * int(min(value) < max(value))",
        )

    @classmethod
    def _learn(
        cls, df: DataFrame, columns: Sequence[str], offset_expr: str, scale_expr: str
    ):
        stats = (
            melt(df, [], columns)
            .groupBy("position")
            .agg(F.expr(f"array({offset_expr}, {scale_expr})"))
            .collect()
        )
        stats_by_position = dict(stats)
        return cls(
            {
                name: stats_by_position.get(position, [None, None])
                for position, name in enumerate(columns)
            }
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"(double({quoted(name)}) - {literal(offset)}) / {literal(scale or 1.0)}"
            for name, (offset, scale) in self.learned.items()
        }
        return with_expressions(df, scaled_exprs)


class Drop(FittedTransformer):
    """Drops columns. State: the names of the columns to drop."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(df, {}, drop=self.learned)
