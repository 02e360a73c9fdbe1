"""Boilerplate removal: drop lines that appear on many distinct sites.

Distinct sites per line are counted with HyperLogLog sketches, which are built map-side and merged in the aggregation,
so a line on a million sites costs no more than a rare one. Only lines whose estimate is within the error margin of the
threshold get an exact distinct count. Everything here runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    HOT_KEYS,
    join_lookup,
    row_key,
    temp_column_name,
    materialize,
)

MIN_SITES = 8
SKETCH_BITS = 10

# A sketch of m registers has a relative standard error of 1.04 / sqrt(m). Estimates within six standard errors of the
# threshold are recounted exactly.
_SKETCH_ERROR_FACTOR = 6 * 1.04
_WHITE_SPACE = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``line_hash``, ``occurrences``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites."""
    lines = materialize(_explode_lines(docs, site_col), "lines")
    return _find_candidate_lines(lines, min_sites, sketch_bits).where(
        F.col("n_sites") >= min_sites
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and compared by a 64-bit hash of their trimmed content. Blank lines are preserved.
    Null sites do not count towards ``min_sites``, but their documents are still cleaned. Null text stays null and has
    zero lines, text that is all boilerplate becomes empty, and duplicate rows get the same result. Other columns pass
    through.
    """
    lines = materialize(_explode_lines(docs, site_col), "lines")
    candidates = materialize(
        _find_candidate_lines(lines, min_sites, sketch_bits), "line-spread"
    )
    lines_with_counts = join_lookup(
        lines.drop("site"), candidates, "line_hash", "n_sites", weight="occurrences"
    )
    key_col = temp_column_name("key")
    removed_col = temp_column_name("cuts")
    removals_by_doc = (
        lines_with_counts.where(F.col("n_sites") >= min_sites)
        .groupBy(F.col("doc").alias(key_col))
        .agg(F.collect_set("line_no").alias(removed_col))
    )
    docs_with_removals = docs.withColumn(key_col, row_key()).join(
        removals_by_doc, key_col, "left"
    )
    return docs_with_removals.withColumns(
        {
            "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
                _remove_lines(F.col(removed_col))
            ),
            "n_lines": F.coalesce(F.array_size(_split_lines()), F.lit(0)).cast("long"),
            "n_removed_lines": F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(key_col, removed_col)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda variable so the text is split once rather than once per remaining line.
    return F.transform(F.array(_split_lines()), join_remaining_lines)[0]


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed_docs = docs.select(row_key().alias("doc"), site_hash.alias("site"), "text")
    lines = keyed_docs.select(
        "doc", "site", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.where(trimmed_line != "").select(
        "doc", "line_no", "site", F.xxhash64(trimmed_line).alias("line_hash")
    )


def _find_candidate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return boilerplate candidates, plus any lines frequent enough to need salting in a join."""
    margin = min_sites * _SKETCH_ERROR_FACTOR / math.sqrt(2**sketch_bits)
    n_sites = F.col("n_sites")
    estimates = lines.groupBy("line_hash").agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
    )
    is_hot_key = F.col("occurrences") > lines.count() // HOT_KEYS
    candidates = materialize(
        estimates.where((n_sites >= min_sites - margin) | is_hot_key), "line-estimates"
    )
    is_near_threshold = F.abs(n_sites - min_sites) <= margin
    exact_counts = (
        join_lookup(lines, candidates, "line_hash", "n_sites", weight="occurrences")
        .where(is_near_threshold)
        .groupBy("line_hash")
        .agg(
            F.count("*").alias("occurrences"), F.count_distinct("site").alias("n_sites")
        )
        .withColumn("is_exact", F.lit(True))
    )
    return (
        candidates.where(~is_near_threshold)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )
