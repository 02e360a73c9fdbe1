"""Detect documents contaminated with verbatim or lightly edited benchmark items.

A document matches an item if it contains a span whose word-level edit distance from the item is at most
``max_edit_ratio`` times the item's length, ignoring case and punctuation. Verbatim matches are always found, and matches
at the edit limit are found with probability ``recall``. Every candidate is verified by an exact comparison. The
benchmark is broadcast, so the search does not shuffle the documents.
"""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.benchmark_index import BenchmarkIndex
from riskloom.llm.frames import (
    limit_arrow_batch_size,
    row_key,
    temp_column_name,
    materialize,
)
from riskloom.llm.texts import per_text

MAX_EDIT_RATIO = 0.2
RECALL = 0.99
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int64()}))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per match: ``doc`` (the document key, which contains ``doc_id``), ``item_id`` and ``edits``.

    The benchmark needs an integer ``item_id`` and a ``text`` column. It is indexed in blocks of about ``block_bytes``
    to bound the data collected and broadcast; each block requires one scan of the documents. Items that are null or
    have no words never match. Items with a null id are still matched, and duplicate items are counted once.
    """
    if not 0 <= max_edit_ratio < 0.5:
        raise ValueError(
            "The share of edited words must be at least 0 and below one half"
        )
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    n_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
        1,
    )
    block_results = []
    for block_id in range(n_blocks):
        block = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        block = block.sort_by([("text", "ascending"), ("item_id", "ascending")])
        index = BenchmarkIndex(block["text"].combine_chunks(), max_edit_ratio, recall)
        search = partial(_search, index, block["item_id"].to_pylist())
        matches_col = per_text(search, "array<struct<item_id: long, edits: long>>")
        matches = docs.select(
            row_key().alias("doc"), matches_col.alias("matches")
        ).select("doc", F.inline("matches"))
        block_results.append(materialize(matches, "leaks"))
    return reduce(DataFrame.union, block_results)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and ``fewest_edits`` across matches.

    Null or empty text is never flagged. Each row is evaluated on its own text, even if ids are null or duplicated.
    """
    per_doc = matches.groupBy("doc").agg(
        F.collect_set("item_id").alias("item_ids"), F.min("edits").alias("fewest_edits")
    )
    return (
        docs.select(row_key().alias("doc"))
        .join(per_doc, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("fewest_edits").isNotNull().alias("contaminated"),
            F.array_sort(F.coalesce("item_ids", F.array())).alias("item_ids"),
            "fewest_edits",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows with no benchmark matches, unchanged."""
    join_key = temp_column_name("key")
    return docs.join(
        matches.select(F.col("doc").alias(join_key)),
        row_key() == F.col(join_key),
        "left_anti",
    )


def _search(
    index: BenchmarkIndex, item_ids: list[int | None], texts: pa.Array
) -> pa.Array:
    matches = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), edits in index.search(texts).items():
        matches[text_idx].append((item_ids[item_idx], edits))
    return pa.array(matches, _MATCHES_TYPE)
