"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard is the set of documents that share a hash prefix. All documents start in one bucket, and a bucket splits on its
next bit only if it exceeds the byte limit. A shard's id and document assignments therefore stay stable as the corpus
grows, until that shard overflows.

The directory is indexed by hash prefix and has multiple levels, so one deep bucket does not double the size of the
whole directory. Each level costs one aggregation of ``(hash, bytes)`` pairs.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import eager_shuffle_cleanup, materialize

SHARD_BYTES = 64 * 2**20
MAX_SLOTS_PER_LEVEL = 2**22

_HASH_BITS = 63
_SPARE_BITS = 3
_UNDECIDED = -1


class DirectoryLevel(NamedTuple):
    """A directory level with one page per oversized bucket at ``depth``, indexed by the next ``bits`` hash bits.

    Each slot holds its bucket's local depth, or ``_UNDECIDED`` if the lookup continues at the next level.
    """

    depth: int
    bits: int
    prefixes: np.ndarray
    pages: np.ndarray


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of the text), ``shard`` and ``shard_depth`` to each row.

    In binary, a shard id is a leading 1 followed by its ``shard_depth``-bit hash prefix. The hash covers both id and
    text, so neither duplicate ids nor duplicate texts cause skew, and nulls are hashed like any other value. A shard
    exceeds the limit only if it cannot be split: it holds one oversized document, or duplicates of a single row.
    """
    sizes = materialize(
        docs.select(_hash().alias("hash"), _size().alias("n_bytes")), "shard-sizes"
    )
    directory = build_directory(sizes, max_bytes)

    def lookup_depths(hashes: pa.Array) -> pa.Array:
        return pa.array(local_depths(directory, hashes.to_numpy()), pa.int32())

    sharded_docs = docs.withColumns({"n_bytes": _size(), "shard": _hash()})
    sharded_docs = sharded_docs.withColumn(
        "shard_depth", F.arrow_udf(lookup_depths, "int")("shard")
    )
    shard_id = F.expr(
        f"shiftleft(1L, shard_depth) | shiftright(shard, {_HASH_BITS} - shard_depth)"
    )
    return sharded_docs.withColumn("shard", shard_id)


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in ``<output_dir>/shard=<id>`` and return the written rows."""
    sharded_docs = assign_shards(docs, max_bytes)
    with eager_shuffle_cleanup(docs.sparkSession):
        sharded_docs.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output_dir)


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the directory from rows of ``hash`` and ``n_bytes``. It is empty if everything fits in one shard."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    largest_bytes, min_hash, max_hash = sizes.agg(
        F.sum("n_bytes"), F.min("hash"), F.max("hash")
    ).first()
    oversized = np.zeros(
        int(min_hash != max_hash and largest_bytes > max_bytes), np.int64
    )
    directory, depth = [], 0
    while len(oversized):
        max_bits = (MAX_SLOTS_PER_LEVEL // len(oversized)).bit_length() - 1
        if max_bits < 1:
            raise ValueError(
                f"Shards of {max_bytes} bytes would number over {MAX_SLOTS_PER_LEVEL}; raise the limit"
            )
        bits = min(
            math.ceil(math.log2(largest_bytes / max_bytes)) + _SPARE_BITS,
            max_bits,
            _HASH_BITS - depth,
        )
        n_bytes, n_hashes = _aggregate_slots(sizes, oversized, depth, bits)
        pages = _split_pages(n_bytes, n_hashes, depth, bits, max_bytes)
        directory.append(DirectoryLevel(depth, bits, oversized, pages))
        page, slot = np.nonzero(pages == _UNDECIDED)
        oversized = oversized[page] << bits | slot
        largest_bytes = n_bytes[page, slot].max(initial=0)
        depth = depth + bits
    return directory


def local_depths(directory: list[DirectoryLevel], hashes: np.ndarray) -> np.ndarray:
    """Return the local depth (prefix length in bits) of each hash's bucket."""
    depths = np.zeros(len(hashes), np.int32)
    pending = np.arange(len(hashes))
    for level in directory:
        prefixes = hashes[pending] >> (_HASH_BITS - level.depth - level.bits)
        page = np.searchsorted(level.prefixes, prefixes >> level.bits)
        depths[pending] = level.pages[page, prefixes & (2**level.bits - 1)]
        pending = pending[depths[pending] == _UNDECIDED]
    return depths


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _aggregate_slots(
    sizes: DataFrame, prefixes: np.ndarray, depth: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total bytes and distinct hash count (capped at 2) for each slot of the new pages."""
    pages = sizes.sparkSession.createDataFrame(
        pa.table({"page": np.arange(len(prefixes)), "prefix": prefixes})
    )
    slot = F.shiftright("hash", _HASH_BITS - depth - bits).bitwiseAND(2**bits - 1)
    totals = (
        sizes.join(
            F.broadcast(pages),
            F.shiftright("hash", _HASH_BITS - depth) == F.col("prefix"),
        )
        .groupBy("page", slot.alias("slot"))
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            (F.min("hash") < F.max("hash")).alias("is_mixed"),
        )
        .toArrow()
    )
    occupied = totals["page"].to_numpy(), totals["slot"].to_numpy()
    n_bytes, n_hashes = np.zeros((2, len(prefixes), 2**bits), np.int64)
    n_bytes[occupied], n_hashes[occupied] = (
        totals["n_bytes"].to_numpy(),
        1 + totals["is_mixed"].to_numpy(),
    )
    return n_bytes, n_hashes


def _split_pages(
    n_bytes: np.ndarray, n_hashes: np.ndarray, depth: int, bits: int, max_bytes: int
) -> np.ndarray:
    """Split buckets one bit at a time, recording the depth at which each first fits or holds a single hash."""
    pages = np.full(n_bytes.shape, _UNDECIDED, np.int8)
    for used_bits in range(1, bits + 1):
        bucket_shape = (len(pages), 2**used_bits, -1)
        is_leaf = (n_bytes.reshape(bucket_shape).sum(2) <= max_bytes) | (
            n_hashes.reshape(bucket_shape).sum(2) <= 1
        )
        pages[
            np.repeat(is_leaf, 2 ** (bits - used_bits), 1) & (pages == _UNDECIDED)
        ] = (depth + used_bits)
    return pages
