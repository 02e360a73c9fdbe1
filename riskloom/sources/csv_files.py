"""Read well-formed CSV files with headers as typed DataFrames. Use ``deliveries`` for files that may be malformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.names import slug
from riskloom.functions.sql import literal, quoted
from riskloom.operators.columns import melt, with_expressions
from riskloom.sources.schemas import NULL_VALUES

# Ordered from narrowest to widest.
_INFERRED_TYPES = ("bigint", "double", "string")


def read_csv(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read the CSV files at a path, normalizing column names to lowercase.

    Quoted fields may contain commas, doubled quotes and line breaks; backslashes are literal. The strings in
    ``NULL_VALUES`` are read as null in every column. Column types are looked up by name in ``schema_ddl``, and any
    remaining types are inferred from all rows, which costs an extra scan. A malformed line, or a value that cannot be
    cast to its column's type, raises an error.
    """
    options = {
        "escape": '"',
        "mode": "FAILFAST",
        "multiLine": _has_quoted_line_break(spark, path),
    }
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, **options)
    raw_df = raw_df.toDF(*map(slug, raw_df.columns))
    null_literals = ", ".join(map(literal, NULL_VALUES))
    nullify_exprs = {
        name: f"IF({quoted(name)} IN ({null_literals}), NULL, {quoted(name)})"
        for name in raw_df.columns
    }
    df = with_expressions(raw_df, nullify_exprs)
    types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema_ddl)
        }
        if schema_ddl
        else {}
    )
    types |= _infer_types(df, [name for name in df.columns if name not in types])
    return with_expressions(
        df, {name: _cast_sql(quoted(name), types[name]) for name in df.columns}
    )


def _has_quoted_line_break(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unclosed quote. Only files without such lines can be split across tasks."""
    return (
        not spark.read.text(path)
        .where("""(length(value) - length(replace(value, '"'))) % 2 = 1""")
        .isEmpty()
    )


def _infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    castable_ranks = (
        F.when(F.col("value").try_cast(data_type).isNotNull(), rank)
        for rank, data_type in enumerate(_INFERRED_TYPES)
    )
    type_ranks = dict(
        melt(df, [], columns, "string")
        .groupBy("position")
        .agg(F.max(F.coalesce(*castable_ranks)))
        .collect()
    )
    return {
        name: (
            "double"
            if type_ranks.get(position) is None
            else _INFERRED_TYPES[type_ranks[position]]
        )
        for position, name in enumerate(columns)
    }


def _cast_sql(expr: str, data_type: str) -> str:
    # Tools without nullable integers write 3 as "3.0" when the column contains nulls.
    integer_expr = (
        f"IF(endswith({expr}, '.0'), left({expr}, length({expr}) - 2), {expr})"
    )
    return f"CAST({integer_expr if data_type.endswith('int') else expr} AS {data_type})"
