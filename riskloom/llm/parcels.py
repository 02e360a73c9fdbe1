"""Shuffle small records in bulk as compressed array payloads (parcels).

With an all-to-all shuffle, payloads would shrink to single records as the corpus grows. Each sender therefore writes to
a bounded number of destinations, which merge their input and forward it, as in a butterfly network. A corpus of a few
gigabytes needs one hop; a hundred terabytes needs three.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import run_slices
from riskloom.llm.frames import materialize

# Rows are large and already compressed, so flush row groups early and disable compression and dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


class Route(NamedTuple):
    """A plan of ``hops`` shuffles, each with a fan-out of ``width``. Equal keys reach the same final destination."""

    hops: int
    width: int

    @classmethod
    def to(cls, n_shards: int, fan_out: int) -> "Route":
        """Return the route with the fewest hops that reaches at least ``n_shards`` shards."""
        hops = 1
        while fan_out**hops < n_shards:
            hops += 1
        return cls(hops, max(math.ceil(n_shards ** (1 / hops)), 1))

    def deal(
        self, hop: int, sender: int, keys: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Range-partition 64-bit hash keys for a 1-based ``hop``, yielding ``(destination, key indices)`` pairs.

        Higher hashes map to higher destinations. Each hop narrows a destination's hash range by a factor of ``width``
        and grows its group of original senders by the same factor.
        """
        n_sender_groups = self.width ** (self.hops - hop)
        for hash_range, indices in groups(
            (keys >> np.uint64(32)) * np.uint64(self.width**hop) >> np.uint64(32)
        ):
            yield hash_range * n_sender_groups + sender % n_sender_groups, indices


def groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(value, indices)`` for each distinct integer, in ascending order."""
    sort_order = np.argsort(values, kind="stable")
    return ((value, sort_order[run]) for value, run in run_slices(values[sort_order]))


def apply_by_destination(
    payloads: DataFrame, func: Callable[[int, pa.Table], list[dict]], schema: pa.Schema
) -> DataFrame:
    """Group by destination (the ``stop`` column) and apply ``func(destination, rows)`` to each group."""

    def apply_group(key, table):
        return pa.Table.from_pylist(func(key[0].as_py(), table), schema)

    return payloads.groupBy("stop").applyInArrow(apply_group, from_arrow_schema(schema))


def materialize_payloads(df: DataFrame, label: str) -> DataFrame:
    """Call ``materialize`` with Parquet options tuned for compressed payloads."""
    return materialize(df, label, _PARQUET_OPTIONS)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into one payload. Values are split into byte planes so small numbers compress well."""
    header = np.array(
        [
            len(arrays),
            *(n for array in arrays for n in (ord(array.dtype.char), len(array))),
        ],
        np.uint32,
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(array.nbytes for array in arrays)
    )
    parts = [header.tobytes()]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(parcel: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize a payload into its arrays."""
    buffer = memoryview(parcel.as_buffer())
    header = np.frombuffer(
        buffer, np.uint32, 1 + 2 * int(np.frombuffer(buffer, np.uint32, 1)[0])
    )
    planes = np.frombuffer(zstandard.decompress(buffer[header.nbytes :]), np.uint8)
    arrays = []
    for type_code, length in header[1:].reshape(-1, 2).tolist():
        dtype = np.dtype(chr(type_code))
        array_planes, planes = np.split(planes, [length * dtype.itemsize])
        arrays.append(
            np.stack(array_planes.reshape(dtype.itemsize, length), 1)
            .view(dtype)
            .ravel()
        )
    return arrays


def unpack_all(payloads: pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize payloads with the same layout and concatenate their corresponding arrays.

    Nulls are skipped. Returns an empty list if there are no payloads.
    """
    return [np.concatenate(parts) for parts in zip(*map(unpack, payloads.drop_null()))]
