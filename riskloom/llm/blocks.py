"""Exact corpus-wide counts for keys too numerous to store one per row, such as every n-gram of every document.

The corpus is staged as blocks of whole documents, a few megabytes each. Each block pre-aggregates its keys and routes
them to shards by hash (see ``parcels``), with further aggregation at every hop. Totals return along the same route, in
request order. Even a hot key takes only one entry per payload, and no text is shuffled to count it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.frames import BATCH_BYTES, limit_arrow_batch_size
from riskloom.llm.parcels import (
    Route,
    apply_by_destination,
    pack,
    materialize_payloads,
    unpack,
)
from riskloom.llm.texts import split_batches

_REQUEST_SCHEMA = pa.schema(
    {"sender": pa.int64(), "stop": pa.int64(), "keys": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "stop": pa.int64(),
        "totals": pa.binary(),
        "measured": pa.int64(),
    }
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings that bound per-task memory without affecting results."""

    # Sized so that an Arrow batch fits in two blocks, avoiding a tiny third block.
    block_bytes: int = 5 * BATCH_BYTES // 8
    keys_per_shard: int = 2**20
    fan_out: int = 1024


def stage_blocks(
    docs: DataFrame,
    to_block: Callable[[pa.RecordBatch], dict],
    stats_schema: str,
    config: PartitionConfig,
) -> DataFrame:
    """Materialize one row per block, with a hashed ``block`` ID and the ``content`` and stats from ``to_block``."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, config.block_bytes):
            yield pa.RecordBatch.from_pylist([to_block(chunk)])

    limit_arrow_batch_size(docs.sparkSession)
    blocks = docs.mapInArrow(build_blocks, f"content binary, {stats_schema}")
    # XXH64 is collision-free on 64-bit integers, so block IDs stay unique.
    return materialize_payloads(
        blocks.withColumn("block", F.xxhash64(F.monotonically_increasing_id())),
        "blocks",
    )


def aggregate_key_counts(
    blocks: DataFrame,
    count_keys: Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]],
    n_keys: int,
    config: PartitionConfig,
    measure: Callable[[np.ndarray], int] = np.count_nonzero,
) -> tuple[DataFrame, int]:
    """Compute the corpus-wide count of each block's keys.

    ``count_keys`` returns a block's sorted distinct hashes and their local counts; ``n_keys`` estimates how many it
    returns across all blocks. Returns the responses and the sum of ``measure`` over the totals of all distinct keys.
    """
    route = Route.to(math.ceil(n_keys / config.keys_per_shard), config.fan_out)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                yield pa.RecordBatch.from_pylist(
                    _build_requests(route, 1, block_id, *count_keys(unpack(content))),
                    _REQUEST_SCHEMA,
                )

    requests = blocks.select("block", "content").mapInArrow(
        emit_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    requests_by_hop = []
    for hop in range(2, route.hops + 1):
        requests_by_hop.append(materialize_payloads(requests, "requests"))
        requests = apply_by_destination(
            requests_by_hop[-1], partial(_forward_requests, route, hop), _REQUEST_SCHEMA
        )
    responses = materialize_payloads(
        apply_by_destination(
            requests, partial(_reduce_requests, measure), _RESPONSE_SCHEMA
        ),
        "counts",
    )
    measure_total = total(responses, "measured")
    for requests in reversed(requests_by_hop):
        cogrouped = requests.groupBy("stop").cogroup(responses.groupBy("stop"))
        responses = materialize_payloads(
            cogrouped.applyInArrow(
                _forward_responses, from_arrow_schema(_RESPONSE_SCHEMA)
            ),
            "counts",
        )
    return responses, measure_total


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Unpack the responses to one requester into a single array of totals, in key order."""
    arrays = [
        unpack(payload)[0].astype(np.int64)
        for payload in answers.sort_by("sender")["totals"]
    ]
    return np.concatenate([np.zeros(0, np.int64), *arrays])


def map_blocks_with_responses(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[int, list[np.ndarray], pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block's ID, its unpacked content and the responses whose ``stop`` matches that ID."""

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return func(block["block"][0].as_py(), unpack(block["content"][0]), responses)

    grouped_blocks = blocks.select("block", "content").groupBy("block")
    return grouped_blocks.cogroup(answers.groupBy("stop")).applyInArrow(
        process_block, schema
    )


def total(df: DataFrame, column: str) -> int:
    """Return the sum of an integer column, or 0 for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0


def _build_requests(
    route: Route, hop: int, sender: int, keys: np.ndarray, counts: np.ndarray
) -> list[dict]:
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return [
        {
            "sender": sender,
            "stop": stop,
            "keys": pack(
                np.diff(keys[key_slice], prepend=np.uint64(0)), counts[key_slice]
            ),
        }
        for stop, key_slice in route.deal(hop, sender, keys)
    ]


def _sum_by_key(
    requests: pa.Table, in_order: bool
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    key_deltas, counts = zip(*map(unpack, requests["keys"]))
    codes, keys = pd.factorize(
        np.concatenate([np.cumsum(deltas, out=deltas) for deltas in key_deltas]),
        sort=in_order,
    )
    totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
    return (
        keys,
        totals,
        np.split(codes, np.cumsum([len(deltas) for deltas in key_deltas])[:-1]),
    )


def _build_responses(
    stop: int, requests: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray
) -> list[dict]:
    totals = totals.astype(np.min_scalar_type(totals.max()))
    return [
        {"sender": stop, "stop": sender, "totals": pack(totals[indices])}
        for sender, indices in zip(requests["sender"].to_pylist(), key_indices)
    ]


def _forward_requests(
    route: Route, hop: int, stop: int, requests: pa.Table
) -> list[dict]:
    keys, totals, _ = _sum_by_key(requests, in_order=True)
    return _build_requests(route, hop, stop, keys, totals)


def _reduce_requests(
    measure: Callable[[np.ndarray], int], stop: int, requests: pa.Table
) -> list[dict]:
    _, totals, key_indices = _sum_by_key(requests, in_order=False)
    first, *rest = _build_responses(stop, requests, key_indices, totals)
    return [first | {"measured": int(measure(totals))}, *rest]


def _forward_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    *_, key_indices = _sum_by_key(requests, in_order=True)
    return pa.Table.from_pylist(
        _build_responses(
            requests["stop"][0].as_py(), requests, key_indices, unpack_totals(answers)
        ),
        _RESPONSE_SCHEMA,
    )
