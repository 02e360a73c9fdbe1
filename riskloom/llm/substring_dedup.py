"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

The full suffix array of the corpus is never materialized. Suffixes are bucketed by anchor (see ``anchors``), and each
bucket is sorted locally with a deep-shallow sort:

1. Count anchors across the corpus. A bucket with a single span is already sorted, so most text is never shuffled.
2. Sort the remaining suffixes within each block. Duplicates inside a block are resolved locally, so a passage that
   occurs throughout the corpus is emitted only once per block.
3. Shuffle the remaining spans to shards by bucket, and sort them together with those of all other blocks. Windows in
   skewed buckets are partitioned individually, by a hash of all their bytes.
4. Keep the first occurrence in each run of equal suffixes. Route the rest to their source blocks as spans to remove.

Hashes are used only for partitioning. Suffix equality is determined by comparing bytes.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm import anchors, blocks
from riskloom.llm.anchors import Stretches
from riskloom.llm.arrays import (
    lengths_to_offsets,
    flag_run_starts,
    lengths_to_segment_ids,
    segment_sums,
    concat_ranges,
    find_runs,
)
from riskloom.llm.blocks import PartitionConfig
from riskloom.llm.frames import select_id_and_text
from riskloom.llm.parcels import (
    Route,
    apply_by_destination,
    groups,
    pack,
    materialize_payloads,
    unpack_all,
)
from riskloom.llm.suffix_sort import KEY_BYTES
from riskloom.llm.texts import numbers

MIN_BYTES = 100

# A span and its text use as much shard memory as this many counted keys.
_KEYS_PER_SPAN = 8
_SPANS_PER_BATCH = 2**17
_MESSAGE_SCHEMA = pa.schema(
    {"stop": pa.int64(), "stretches": pa.binary(), "repeats": pa.binary()}
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


class _Block(NamedTuple):
    """Concatenated documents, sorted by deduplication precedence."""

    doc_ids: np.ndarray
    id_is_null: np.ndarray
    checksums: np.ndarray
    lengths: np.ndarray
    text: np.ndarray


class _SpanBatch(NamedTuple):
    """Spans being shuffled. ``at`` is each span's offset in ``text``; ``start`` is its offset in the source block."""

    text: np.ndarray
    at: np.ndarray
    homes: np.ndarray
    doc_ids: np.ndarray
    checksums: np.ndarray
    stretches: Stretches


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Matches may overlap but never cross
    documents. Null ids sort as the largest id, and rows that share an id are ordered by the CRC-32 of their text, so
    one of several identical rows keeps its text. Null text is treated as empty, and other columns are ignored.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans), ``kept`` (the remaining bytes) and
    ``text`` (``kept`` as a string, with a replacement character wherever a removal split a character).
    """
    if not KEY_BYTES <= min_bytes <= anchors.MAX_LENGTH:
        raise ValueError(
            f"min_bytes must be between {KEY_BYTES} and {anchors.MAX_LENGTH}"
        )
    spans_per_shard = layout.keys_per_shard // _KEYS_PER_SPAN
    windows_per_span = anchors.windows_per_span(min_bytes)
    skew_threshold = spans_per_shard // 2

    def estimate_shuffled_spans(totals: np.ndarray) -> int:
        return (
            totals[totals > 1].sum()
            + windows_per_span * totals[totals > skew_threshold].sum()
        )

    checksummed_df = select_id_and_text(docs).withColumn("checksum", F.crc32("text"))
    corpus = blocks.stage_blocks(checksummed_df, _to_block, "n_bytes long", layout)
    count_fn = partial(_count_anchors, min_bytes)
    n_anchors = blocks.total(corpus, "n_bytes") // windows_per_span
    bucket_sizes, n_shuffled = blocks.aggregate_key_counts(
        corpus, count_fn, n_anchors, layout, estimate_shuffled_spans
    )
    shard_route, return_route = (
        Route.to(n_destinations, layout.fan_out)
        for n_destinations in (math.ceil(n_shuffled / spans_per_shard), corpus.count())
    )

    emit_fn = partial(_emit_spans, min_bytes, skew_threshold, shard_route)
    messages = blocks.map_blocks_with_responses(
        corpus, bucket_sizes, emit_fn, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    for hop in range(2, shard_route.hops + 1):
        messages = apply_by_destination(
            messages,
            partial(_forward_spans, min_bytes, shard_route, hop),
            _MESSAGE_SCHEMA,
        )
    messages = apply_by_destination(
        messages,
        partial(_find_shard_duplicates, min_bytes, return_route),
        _MESSAGE_SCHEMA,
    )
    for hop in range(2, return_route.hops + 1):
        messages = apply_by_destination(
            messages, partial(_forward_duplicates, return_route, hop), _MESSAGE_SCHEMA
        )
    deduplicated_df = blocks.map_blocks_with_responses(
        corpus,
        materialize_payloads(messages, "repeats"),
        partial(_deduplicate_block, min_bytes),
        _RESULT_SCHEMA,
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _to_block(docs: pa.RecordBatch) -> dict:
    doc_ids = numbers(docs["doc_id"].fill_null(np.iinfo(np.int64).max))
    checksums = numbers(docs["checksum"])
    order = np.lexsort([checksums, doc_ids])
    texts = docs["text"].cast(pa.binary()).take(order)
    block = _Block(
        doc_ids[order],
        numbers(docs["doc_id"].is_null())[order],
        checksums[order].astype(np.uint32),
        numbers(pc.binary_length(texts)).astype(np.int64),
        np.frombuffer(b"".join(numbers(texts)), np.uint8),
    )
    return {"content": pack(*block), "n_bytes": len(block.text)}


def _count_anchors(
    length: int, content: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    block = _Block(*content)
    return np.unique(
        anchors.find_anchor_spans(block.text, block.lengths, length).bucket,
        return_counts=True,
    )


def _emit_spans(
    length: int,
    crowded: int,
    route: Route,
    number: int,
    content: list[np.ndarray],
    answers: pa.Table,
) -> pa.Table:
    block = _Block(*content)
    spans = anchors.find_anchor_spans(block.text, block.lengths, length)
    bucket_sizes = blocks.unpack_totals(answers)[
        np.unique(spans.bucket, return_inverse=True)[1]
    ]
    candidate_indices = np.flatnonzero(bucket_sizes > 1)
    messages = []
    for batch_start in range(0, len(candidate_indices), _SPANS_PER_BATCH):
        batch_indices = candidate_indices[batch_start : batch_start + _SPANS_PER_BATCH]
        batch_spans = spans.take(batch_indices)
        is_duplicate = anchors.flag_duplicate_windows(block.text, batch_spans, length)
        # Locally resolved duplicates pass through an arbitrary shard and are returned with that shard's results.
        local_duplicates = pack(
            *_find_duplicate_runs(
                np.full(len(batch_indices), number), batch_spans, is_duplicate
            )
        )
        messages.append(
            {"stop": number % route.width**route.hops, "repeats": local_duplicates}
        )
        candidates = _select_candidate_spans(
            block.text,
            batch_spans,
            is_duplicate,
            bucket_sizes[batch_indices] > crowded,
            length,
        )
        doc_indices = np.searchsorted(
            np.cumsum(block.lengths), candidates.start, "right"
        )
        source_fields = (
            np.full(len(doc_indices), number),
            block.doc_ids[doc_indices],
            block.checksums[doc_indices],
        )
        messages += _serialize_spans(
            length,
            route,
            1,
            number,
            _SpanBatch(block.text, candidates.start, *source_fields, candidates),
        )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _select_candidate_spans(
    text: np.ndarray,
    spans: Stretches,
    is_duplicate: np.ndarray,
    is_skewed: np.ndarray,
    length: int,
):
    """Return spans containing a block-local first occurrence. For skewed buckets, return only those windows."""
    full_spans = spans.take(
        (segment_sums(is_duplicate, spans.n_windows) < spans.n_windows) & ~is_skewed
    )
    starts = concat_ranges(spans.start[is_skewed], spans.n_windows[is_skewed])[
        ~is_duplicate[np.repeat(is_skewed, spans.n_windows)]
    ]
    starts = starts.astype(np.int32)
    buckets = anchors.hash_substrings(text, starts, length)
    single_windows = Stretches(
        buckets, starts, np.ones_like(starts), np.zeros_like(starts)
    )
    return Stretches(*map(np.concatenate, zip(full_spans, single_windows)))


def _serialize_spans(
    length: int, route: Route, hop: int, sender: int, batch: _SpanBatch
) -> list[dict]:
    text = memoryview(batch.text)
    ends = batch.at + batch.stretches.n_windows + length - 1
    fields = (batch.homes, batch.doc_ids, batch.checksums, *batch.stretches)
    messages = []
    for destination, indices in route.deal(hop, sender, batch.stretches.bucket):
        # Spans in the same bucket are similar, so sorting by bucket improves compression.
        indices = indices[np.argsort(batch.stretches.bucket[indices])]
        span_bytes = b"".join(
            [
                text[start:end]
                for start, end in zip(
                    batch.at[indices].tolist(), ends[indices].tolist()
                )
            ]
        )
        payload = pack(
            np.frombuffer(span_bytes, np.uint8), *(field[indices] for field in fields)
        )
        messages.append({"stop": destination, "stretches": payload})
    return messages


def _deserialize_spans(length: int, parcels: pa.Table) -> _SpanBatch | None:
    if not (arrays := unpack_all(parcels["stretches"])):
        return None
    text, block_ids, doc_ids, checksums, *fields = arrays
    spans = Stretches(*fields)
    return _SpanBatch(
        text,
        lengths_to_offsets(spans.n_windows + length - 1)[:-1],
        block_ids,
        doc_ids,
        checksums,
        spans,
    )


def _forward_spans(
    length: int, route: Route, hop: int, stop: int, parcels: pa.Table
) -> list[dict]:
    batch = _deserialize_spans(length, parcels)
    local_duplicates = parcels.select(["stop", "repeats"]).drop_null().to_pylist()
    return local_duplicates + (
        _serialize_spans(length, route, hop, stop, batch) if batch else []
    )


def _find_shard_duplicates(
    length: int, home: Route, stop: int, parcels: pa.Table
) -> list[dict]:
    responses = _forward_duplicates(home, 1, stop, parcels)
    if batch := _deserialize_spans(length, parcels):
        order = np.lexsort(
            [batch.stretches.start, batch.homes, batch.checksums, batch.doc_ids]
        )
        spans = batch.stretches.take(order)
        is_duplicate = anchors.flag_duplicate_windows(
            batch.text, spans._replace(start=batch.at[order]), length
        )
        responses += _route_to_source_blocks(
            home,
            1,
            stop,
            *_find_duplicate_runs(batch.homes[order], spans, is_duplicate),
        )
    return responses


def _find_duplicate_runs(
    block_ids: np.ndarray, spans: Stretches, is_duplicate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the source block, start offset in that block and window count of each run of duplicate windows."""
    window_offsets = lengths_to_offsets(spans.n_windows)[:-1]
    is_run_start = flag_run_starts(is_duplicate)
    is_run_start[window_offsets] = True
    run_starts, run_lengths = find_runs(is_run_start)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    span_indices = np.searchsorted(window_offsets, run_starts, "right") - 1
    starts = spans.start[span_indices] + run_starts - window_offsets[span_indices]
    return (
        block_ids[span_indices],
        starts.astype(np.int32),
        run_lengths.astype(np.int32),
    )


def _route_to_source_blocks(
    route: Route, hop: int, sender: int, block_ids: np.ndarray, *fields: np.ndarray
) -> list[dict]:
    partitions = (
        groups(block_ids)
        if hop == route.hops
        else route.deal(hop, sender, block_ids.view(np.uint64))
    )
    return [
        {
            "stop": destination,
            "repeats": pack(*(field[indices] for field in (block_ids, *fields))),
        }
        for destination, indices in partitions
    ]


def _forward_duplicates(
    route: Route, hop: int, stop: int, parcels: pa.Table
) -> list[dict]:
    duplicates = unpack_all(parcels["repeats"])
    return _route_to_source_blocks(route, hop, stop, *duplicates) if duplicates else []


def _deduplicate_block(
    length: int, _number: int, content: list[np.ndarray], replies: pa.Table
) -> pa.Table:
    block = _Block(*content)
    doc_starts = lengths_to_offsets(block.lengths)
    _, starts, run_lengths = unpack_all(replies["repeats"]) or np.zeros(
        (3, 0), np.int32
    )
    # Runs never share a window, so their starts and ends have the same order and can be sorted independently.
    starts, ends = np.sort([starts, starts + run_lengths + length - 1]).astype(np.int64)
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    group_starts, group_sizes = find_runs(
        flag_run_starts(doc_indices) | (starts > np.roll(ends, 1))
    )
    doc_indices = doc_indices[group_starts]
    starts = starts[group_starts]
    ends = ends[group_starts + group_sizes - 1]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.text)
    )
    retained_bytes = block.text[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_spans = np.bincount(doc_indices, minlength=len(block.lengths))
    retained_offsets = lengths_to_offsets(
        block.lengths - segment_sums(ends - starts, n_spans)
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts[lengths_to_segment_ids(n_spans)], ends - starts],
        ["start", "length"],
    )
    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, mask=block.id_is_null),
            "n_bytes": block.lengths,
            "removed": pa.ListArray.from_arrays(
                lengths_to_offsets(n_spans).astype(np.int32), spans
            ),
            "kept": pa.Array.from_buffers(
                pa.binary(),
                len(n_spans),
                [None, *map(pa.py_buffer, (retained_offsets, retained_bytes))],
            ),
        }
    )
