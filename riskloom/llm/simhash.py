"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. They are sharded under several bit
masks, chosen so that any two within the Hamming radius share at least one shard (Manku, Jain and Das Sarma, 2007).
Each shard is indexed in a BK-tree and queried with its own fingerprints. Oversized shards are split into slices of
bounded size, and each slice's tree is broadcast to the other slices; above ``BROADCAST_NODES`` a shuffle join is used.
Each task emits a spanning forest of the matches it finds rather than all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import bk_trees
from riskloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)
from riskloom.llm.components import UnionFind, connected_components
from riskloom.llm.frames import (
    limit_arrow_batch_size,
    join_lookup,
    row_key,
    temp_column_name,
    materialize,
)
from riskloom.llm.texts import numbers, per_text, split_words

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TREE_NODES = 1024
# At 24 bytes per node, this caps the broadcast trees at 24 MB.
BROADCAST_NODES = 1_000_000

_TYPICAL_SHARD_SIZE = 64
_MAX_MASKS = 64
_BATCH_SIZE = 2**17
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_EDGE_SCHEMA = "node long, other long"


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text`` as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are ASCII-lowercased word
    n-grams joined by spaces, including duplicates. Text with fewer than ``shingle_words`` words is a single shingle,
    and text with no words has fingerprint zero.
    """
    return per_text(partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``radius``, including those of null and empty texts.
    Rows with a null id are matched like any other, and a component with only null ids has a null ``component_id``.
    Other columns are ignored.
    """
    fingerprints, representatives = _find_representatives(docs, shingle_words, radius)
    joined = join_lookup(
        fingerprints, representatives, "fingerprint", "leader", weight="n_docs"
    )
    return joined.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, ties broken by hash."""
    key = temp_column_name("key")
    rank = temp_column_name("rank")
    keep_keys = (
        _find_representatives(docs, shingle_words, radius)[1]
        .where("leads")
        .select(F.col("leader").alias(key))
    )
    window = Window.partitionBy(key).orderBy(
        F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    )
    deduped = (
        docs.withColumn(key, row_key())
        .withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) == 1)
    )
    return deduped.join(keep_keys, key, "left_semi").drop(key, rank)


def find_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tree_nodes: int = TREE_NODES,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in shard_masks(fingerprints.count(), radius)
        )
    )
    sharded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    sharded = sharded.select(
        "fingerprint", F.xxhash64("mask", F.expr("fingerprint & mask")).alias("shard")
    )
    oversized = sharded.groupBy("shard").count().where(F.col("count") > tree_nodes)
    oversized = materialize(
        oversized.withColumn("n_slices", F.ceil(F.col("count") / tree_nodes)),
        "crowded-shards",
    )
    slices = (
        join_lookup(sharded, oversized, "shard", "n_slices", weight="count")
        .groupBy("shard", F.pmod(F.xxhash64("fingerprint"), "n_slices").alias("slice"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    slices = materialize(
        slices.where("size(members) > 1 OR slice IS NOT NULL"), "slices"
    )
    edges = slices.select("members").mapInArrow(
        partial(_search_within_slices, radius), _EDGE_SCHEMA
    )

    n_oversized_nodes = oversized.agg(F.sum("count")).first()[0]
    if not n_oversized_nodes:
        return edges
    slices = slices.where("slice IS NOT NULL")
    tree_columns = ", ".join(
        f"{field} array<long>" for field in bk_trees.Forest._fields
    )
    trees = slices.mapInArrow(_build_trees, f"shard long, tree long, {tree_columns}")
    probes = slices.where("slice > 0").select(
        "shard", F.expr("explode(sequence(0, slice - 1)) AS tree"), "members"
    )
    trees = (
        F.broadcast(trees)
        if n_oversized_nodes <= broadcast_nodes
        else trees.hint("shuffle_merge")
    )
    slice_pairs = probes.repartition("shard", "tree").join(trees, ["shard", "tree"])
    return edges.union(
        slice_pairs.mapInArrow(partial(_search_across_slices, radius), _EDGE_SCHEMA)
    )


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed-integer bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into bands, and each mask excludes ``radius`` bands. Larger inputs use more bands, which keeps
    shards small without affecting the result.
    """
    if not 0 <= radius < bk_trees.BITS:
        raise ValueError(f"The radius must be between 0 and {bk_trees.BITS - 1}")
    n_bands = radius + 1
    while n_fingerprints > _TYPICAL_SHARD_SIZE * 2 ** (
        bk_trees.BITS * (1 - radius / n_bands)
    ):
        if math.comb(n_bands + 1, radius) > _MAX_MASKS:
            break
        n_bands += 1
    bands = [
        sum(1 << bit for bit in range(start, bk_trees.BITS, n_bands))
        for start in range(n_bands)
    ]
    return (
        np.array(
            [sum(combo) for combo in combinations(bands, n_bands - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a lookup from each distinct fingerprint to its group's representative row key."""
    limit_arrow_batch_size(docs.sparkSession)
    hashed = materialize(
        docs.select(
            row_key().alias("doc"), fingerprint(shingle_words).alias("fingerprint")
        ),
        "prints",
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc")
    distinct = hashed.groupBy("fingerprint").agg(
        F.count("*").alias("n_docs"), F.min(sort_key).alias("first")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = connected_components(find_edges(distinct, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted-fingerprints")
    groups = with_roots.groupBy("root").agg(
        F.count("*").alias("size"), F.min("first")["doc"].alias("leader")
    )
    joined = join_lookup(
        with_roots,
        materialize(groups.where("size > 1"), "groups"),
        "root",
        "leader",
        weight="size",
    )
    rep_key = F.coalesce("leader", "first.doc")
    lookup = joined.select(
        "fingerprint",
        "n_docs",
        rep_key.alias("leader"),
        (rep_key == F.col("first.doc")).alias("leads"),
    )
    return hashed, materialize(lookup, "leaders")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    delimited = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.binary()), b"", b" "
    ).take(words.codes)
    word_starts = lengths_to_offsets(numbers(pc.binary_length(delimited)))
    buffer = bytes(delimited.buffers()[2] or b"")
    span = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(span > 0, words.per_text - span + 1, 0)
    first_words = concat_ranges(lengths_to_offsets(words.per_text)[:-1], n_shingles)
    text_ids = lengths_to_segment_ids(n_shingles)

    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(text_ids), _BATCH_SIZE):
        word_idx = first_words[start : start + _BATCH_SIZE]
        text_idx = text_ids[start : start + _BATCH_SIZE]
        slices = map(
            slice,
            word_starts[word_idx].tolist(),
            (word_starts[word_idx + span[text_idx]] - 1).tolist(),
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(buffer.__getitem__, slices),
                repeat(HASH_SEED),
            ),
            "<u8",
        )
        batch_counts = bit_counts[text_idx[0] : text_idx[-1] + 1]
        bin_offsets = (text_idx - text_idx[0]) * 256
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                bin_offsets + values, minlength=256 * len(batch_counts)
            ).reshape(-1, 256)
            batch_counts[:, byte_idx] += byte_counts @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, bk_trees.BITS) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _search_within_slices(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = numbers(batch["members"].value_lengths())
        for part in slice_by_size(sizes, _BATCH_SIZE):
            members = numbers(batch["members"][part].flatten())
            roots = np.repeat(lengths_to_offsets(sizes[part])[:-1], sizes[part])
            union_find = UnionFind(len(members))
            for queries, nodes in bk_trees.search(
                bk_trees.build_forest(members, sizes[part]), members, roots, radius
            ):
                union_find.unite(queries, nodes)
            yield union_find.stars(members)


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, slice_id, members in zip(
            batch["shard"].to_pylist(), batch["slice"].to_pylist(), batch["members"]
        ):
            tree = bk_trees.build_forest(
                numbers(members.values), np.array([len(members)])
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "tree": slice_id, **tree._asdict()}]
            )


def _search_across_slices(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.select(["members", *bk_trees.Forest._fields]).columns):
            members, *fields = (numbers(field.values) for field in row)
            tree = bk_trees.Forest(*fields)
            union_find = UnionFind(len(tree.nodes) + len(members))
            for queries, nodes in bk_trees.search(
                tree, members, np.zeros(len(members), np.int64), radius
            ):
                union_find.unite(len(tree.nodes) + queries, nodes)
            yield union_find.stars(np.concatenate([tree.nodes, members]))
