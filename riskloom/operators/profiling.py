"""Frequencies, histograms, label rates and correlations for exploratory data analysis."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.scalars import right_closed_bin
from riskloom.functions.sql import quoted
from riskloom.functions.statistics import pearson
from riskloom.operators.columns import (
    as_array,
    melt,
    name_at,
    numeric_columns,
    pad_positions,
    with_expressions,
)
from riskloom.operators.encoding import count_levels
from riskloom.operators.ordering import add_running_totals
from riskloom.sources.tables import create_small_dataframe


def value_counts(tables: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Count the non-null values in the given columns of each table, ranked in ``place`` by frequency, then by text."""
    counts = count_levels(*tables[0])
    for df, columns in tables[1:]:
        counts = counts.unionByName(count_levels(df, columns))
    with_sort_key = counts.where("category IS NOT NULL").withColumns(
        {"order": F.struct(-F.col("n_rows"), "category"), "one": F.lit(1)}
    )
    ranked = add_running_totals(with_sort_key, ["column_name"], "order", ["one"])
    return ranked.select(
        "column_name",
        "category",
        "n_rows",
        F.col("one_upto").cast("int").alias("place"),
    )


@dataclass(frozen=True)
class HistogramSpec:
    """A histogram's value expression and bin count. Reported edges are divided by ``unit``, e.g. days per year."""

    value: Column
    bins: int = 10
    unit: float = 1.0


def histograms(df: DataFrame, specs: Mapping[str, HistogramSpec]) -> DataFrame:
    """Compute an equal-width histogram of each series from its minimum to its maximum, including empty bins.

    Bins are left-closed, and the last one also includes its upper edge. A constant series spans one unit centered on
    its value. Values are binned before unit conversion, so binning is exact for integers.
    """
    names = list(specs)
    values = melt(
        df.select(*(specs[name].value.alias(name) for name in names)), [], names
    )
    values = values.where(sql.is_finite("value"))
    ranges = []
    for position, low, high in (
        values.groupBy("position").agg(F.min("value"), F.max("value")).collect()
    ):
        spec = specs[names[position]]
        margin = spec.unit / 2 if low == high else 0.0
        ranges.append(
            (position, low - margin, high + margin, spec.bins, float(spec.unit))
        )
    schema = "position int, low double, high double, bins int, unit double"
    bin_params = F.broadcast(create_small_dataframe(df.sparkSession, ranges, schema))

    binned = values.join(bin_params, "position").selectExpr(
        "position",
        "int(least(floor((value - low) * bins / (high - low)) + 1, bins)) AS bin_no",
        "1 AS n_rows",
    )
    empty_bins = bin_params.selectExpr(
        "position", "explode(sequence(1, bins)) AS bin_no", "0 AS n_rows"
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy("position", "bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts.join(bin_params, "position").select(
        name_at(names).alias("series"),
        "bin_no",
        F.expr("(low + (high - low) * (bin_no - 1) / bins) / unit AS lower_edge"),
        F.expr("(low + (high - low) * bin_no / bins) / unit AS upper_edge"),
        "n_rows",
    )


def label_rate_by_flag(df: DataFrame, flag: Column, label: str) -> DataFrame:
    """Return ``n_rows``, row ``share`` and mean label (``rate``) by ``flag``, treating a null flag as false."""
    flag_values = create_small_dataframe(
        df.sparkSession, [(True,), (False,)], "flag boolean"
    )
    flagged = df.select(
        flag.eqNullSafe(True).alias("flag"),
        F.col(label).cast("double"),
        F.lit(1).alias("row"),
    )
    stats = (
        flagged.unionByName(flag_values, allowMissingColumns=True)
        .groupBy("flag")
        .agg(F.count("row").alias("n_rows"), F.avg(label).alias("rate"))
    )
    share = F.coalesce(
        F.try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy())), F.lit(0.0)
    )
    return stats.select("flag", "n_rows", share.alias("share"), "rate")


def label_rate_by_band(
    df: DataFrame, value: Column, edges: Sequence[float], label: str
) -> DataFrame:
    """Return ``n_rows``, ``mean_value`` and mean label (``rate``) per band ``(low, high]``, including empty bands."""
    bounds = [
        (band, float(low), float(high))
        for band, (low, high) in enumerate(pairwise(edges))
    ]
    bands = create_small_dataframe(
        df.sparkSession, bounds, "band int, low double, high double"
    )
    stats = df.groupBy(right_closed_bin(value, edges).alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg(value).alias("mean_value"),
        F.avg(F.col(label).cast("double")).alias("rate"),
    )
    return bands.join(stats, "band", "left").fillna(0, ["n_rows"]).drop("band")


def label_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each ``feature``'s Pearson correlation ``r`` with the label, over ``n_rows`` pairwise-complete rows."""
    melted = melt(df.where(F.col(label).isNotNull()), [label], columns)
    pairs = melted.selectExpr(
        "position",
        f"{sql.finite_or_null('value')} AS a",
        f"double({sql.quoted(label)}) AS b",
    )
    return _compute_correlations(pairs, len(columns)).select(
        name_at(columns).alias("feature"), "n_rows", "r"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over ``n_rows`` pairwise-complete rows."""
    a_indices, b_indices = zip(*combinations_with_replacement(range(len(columns)), 2))
    pairs = df.select(
        as_array(columns).alias("cells"),
        F.explode(F.sequence(F.lit(0), F.lit(len(a_indices) - 1))).alias("position"),
    ).selectExpr(
        "position",
        sql.finite_or_null(f"cells[{sql.lookup(a_indices, 'position')}]") + " AS a",
        sql.finite_or_null(f"cells[{sql.lookup(b_indices, 'position')}]") + " AS b",
    )
    name_a, name_b = (
        name_at([columns[index] for index in indices])
        for indices in (a_indices, b_indices)
    )
    name_pairs = F.array_distinct(
        F.array(F.array(name_a, name_b), F.array(name_b, name_a))
    )
    return (
        _compute_correlations(pairs, len(a_indices))
        .withColumn("names", F.explode(name_pairs))
        .selectExpr("names[0] AS column_a", "names[1] AS column_b", "n_rows", "r")
    )


def _compute_correlations(pairs: DataFrame, n_positions: int) -> DataFrame:
    grouped = pad_positions(pairs, n_positions).groupBy("position")
    return grouped.agg(
        F.expr("count(a, b)").alias("n_rows"), F.expr(pearson("a", "b")).alias("r")
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling two copies of a table.

    Returns ``n_rows`` and ``n_missing``, plus ``n_chars`` for text or ``abs_sum`` of the finite values for numbers.
    """
    numeric_cols = set(numeric_columns(df))
    dtypes = [dtype for _, dtype in df.dtypes]
    size_exprs = {name: f"length({quoted(name)})" for name in df.columns}
    size_exprs |= {name: f"abs(double({quoted(name)}))" for name in numeric_cols}
    melted = melt(with_expressions(df, size_exprs), [], df.columns).withColumn(
        "is_cell", F.lit(True)
    )
    is_numeric = F.expr(
        sql.lookup((name in numeric_cols for name in df.columns), "position")
    )
    totals = (
        pad_positions(melted, len(dtypes))
        .groupBy("position")
        .agg(
            F.count("is_cell").alias("n_rows"),
            (F.count("is_cell") - F.count("value")).alias("n_missing"),
            F.sum(
                F.when(~is_numeric, F.coalesce("value", F.lit(0)).cast("bigint"))
            ).alias("n_chars"),
            F.sum(
                F.when(
                    is_numeric, F.expr(f"coalesce({sql.finite_or_null('value')}, 0D)")
                )
            ).alias("abs_sum"),
        )
    )
    report = totals.select(
        name_at(df.columns).alias("column_name"),
        name_at(dtypes).alias("column_type"),
        "*",
    )
    return report.drop("position")
