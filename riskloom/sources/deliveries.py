"""Parse and validate potentially malformed CSV deliveries, represented as one row per line.

The input has ``line_id``, ``file_name``, ``line_no`` (1 is the header) and ``line_text``. Spark's CSV reader is not
suitable for these files: it uses one header for all of them, supports only one null marker, parses ``1.5f`` as a number
and does not report unclosed quotes. Here each line is validated independently with built-in string functions, so a
malformed line cannot corrupt adjacent records and a large file can be split across many tasks.
"""

from collections import defaultdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from riskloom.functions import sql
from riskloom.functions.sql import literal, quoted
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.sources.folders import checkpoint_dataframe
from riskloom.sources.schemas import NULL_VALUES

_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf',((?:{_QUOTED_PREFIX_PATTERN}"?)?+[^,]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at a path as numbered lines, with each file's full path as its ``file_name``.

    Large files are read in parallel blocks, and only per-block line counts are combined to number the lines.
    """
    lines_df = checkpoint_dataframe(
        spark.read.text(str(path), lineSep="\n").selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "value AS line_text",
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.max("line_id").alias("last_id"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "block"])
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "line_text"
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, required_column: str
) -> DataFrame:
    """Parse each non-empty data line into ``line_id``, ``file_name``, the schema columns, ``reason`` and ``line_text``.

    Columns are matched case-insensitively against each file's header; columns missing from a file are null. ``reason``
    is null for valid lines. Only invalid lines keep their ``line_text``.
    """
    header_names = F.transform(
        "header",
        lambda name: F.translate(
            name, ascii_uppercase + _BYTE_ORDER_MARK, ascii_lowercase
        ),
    )
    layouts_df = _parse_headers(lines_df).select(
        "file_name",
        F.size("header").alias("width"),
        F.array(
            *(
                F.array_position(header_names, field.name.lower()).cast("int")
                for field in schema
            )
        ).alias("positions"),
    )
    aligned_fields = F.expr(
        "transform(positions, position -> get(fields, position - 1))"
    )
    records_df = _parse_records(lines_df, layouts_df).withColumn(
        "texts", F.transform(aligned_fields, _normalize_field)
    )

    # Share one cast expression per data type. Casting per column generates more code than the JVM will compile.
    indices_by_type = defaultdict(list)
    for index, field in enumerate(schema):
        indices_by_type[field.dataType].append(index)
    typed_arrays, value_exprs = {}, {}
    for data_type, indices in indices_by_type.items():
        texts = F.expr(sql.array(f"texts[{index}]" for index in indices))
        typed_arrays[f"_{data_type.typeName()}"] = F.transform(
            texts, partial(_try_cast, data_type)
        )
        value_exprs |= {
            index: f"_{data_type.typeName()}[{array_index}]"
            for array_index, index in enumerate(indices)
        }

    error_exprs = [
        f"IF(texts[{index}] IS NOT NULL AND {value_exprs[index]} IS NULL, {literal('unreadable number in ' + name)}, NULL)"
        for index, name in enumerate(schema.names)
    ]
    error_exprs.append(
        f"IF({value_exprs[schema.names.index(required_column)]} IS NULL, {literal('no ' + required_column)}, NULL)"
    )
    validated_df = records_df.withColumns(typed_arrays).selectExpr(
        "line_id",
        "file_name",
        *(
            f"{value_exprs[index]} AS {quoted(name)}"
            for index, name in enumerate(schema.names)
        ),
        f"coalesce(reason, {', '.join(error_exprs)}) AS reason",
        "line_text",
    )
    return validated_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type (bigint, double or string) for its values.

    Lines with an unclosed quote or extra fields are ignored. A column with no non-null values defaults to double.
    """
    headers_df = _parse_headers(lines_df)
    records_df = _parse_records(
        lines_df, headers_df.select("file_name", F.size("header").alias("width"))
    ).where("reason IS NULL")
    fields_df = records_df.select(
        "file_name", F.posexplode("fields").alias("position", "field")
    )
    text = F.col("text")
    # 0 = null, 1 = integer, 2 = decimal, 3 = anything else. The highest rank in a column determines its type.
    type_rank = (
        F.when(text.isNull(), 0)
        .when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(_DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    file_stats_df = (
        fields_df.withColumn("text", _normalize_field(F.col("field")))
        .groupBy("file_name", "position")
        .agg(
            F.max(type_rank).alias("kind"),
            F.count("text").alias("n_values"),
            F.count("*").alias("n_fields"),
        )
        .groupBy("file_name")
        .agg(
            F.max("n_fields").alias("n_rows"),
            F.sort_array(
                F.collect_list(F.struct("position", "kind", "n_values"))
            ).alias("seen"),
        )
    )
    columns_df = headers_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "seen",
        F.posexplode("header").alias("position", "column_name"),
    )
    column_stats = F.get("seen", F.col("position"))
    return columns_df.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.when(column_stats["kind"] == 1, "bigint")
        .when(column_stats["kind"] == 3, "string")
        .otherwise("double")
        .alias("inferred_type"),
        "n_rows",
        (F.col("n_rows") - F.coalesce(column_stats["n_values"], F.lit(0))).alias(
            "n_missing"
        ),
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, still quoted. An unclosed quote makes the rest of the line one field."""
    text = F.col("line_text")
    fields = F.when(
        text.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN), 1),
    )
    trimmed = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines_df.withColumn("line_text", trimmed).withColumn(
        "fields", fields.otherwise(F.split(text, ","))
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return _split_fields(lines_df.where("line_no = 1")).select(
        "file_name", F.transform("fields", _unquote).alias("header")
    )


def _parse_records(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return non-empty data lines with their fields, their file's layout and any structural error in ``reason``."""
    data_df = lines_df.where(
        (F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r")
    )
    joined_df = salted_join(
        data_df,
        layouts_df,
        ["file_name"],
        find_hot_keys(lines_df, ["file_name"]),
        spread_by=["line_id"],
    )
    has_unclosed_quote = F.element_at("fields", -1).rlike(
        rf"\A{_QUOTED_PREFIX_PATTERN}\z"
    )
    error_reason = F.when(has_unclosed_quote, "unclosed quote").when(
        F.size("fields") > F.col("width"), "more fields than the header"
    )
    return _split_fields(joined_df).withColumn("reason", error_reason)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf'\A{_QUOTED_PREFIX_PATTERN}"\z'), unquoted
    ).otherwise(field)


def _normalize_field(field: Column) -> Column:
    return F.when(
        ~field.isin(*NULL_VALUES, *(f'"{null_value}"' for null_value in NULL_VALUES)),
        _unquote(field),
    )


def _try_cast(data_type: DataType, text: Column) -> Column:
    """Cast the text to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        number = text.try_cast("double")
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).when(
            text.rlike(_DECIMAL_PATTERN),
            _parse_integral_decimal(text).try_cast(data_type),
        )
    raise ValueError(
        f"Deliveries hold text, integers and doubles, not {data_type.simpleString()}"
    )


def _parse_integral_decimal(text: Column) -> Column:
    """Parse text such as ``-12.0`` or ``1.5e3`` if it is integral. Checks the digits because a cast would round."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    n_significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    n_integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    is_in_range = F.abs(text.try_cast("double")) < 1e20
    return F.when(n_significant_digits == 0, 0).when(
        (n_significant_digits <= n_integer_digits) & is_in_range,
        text.try_cast("decimal(38,0)"),
    )
