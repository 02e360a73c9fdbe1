from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import Doc, to_multiset, with_conflicting_columns


def reference_shard_split(rows, max_bytes, shard=1, depth=0):
    if (
        sum(row.n_bytes for row in rows) <= max_bytes
        or len({row.bits for row in rows}) == 1
    ):
        return Counter((row.bits, shard, depth) for row in rows)
    halves = (
        [row for row in rows if row.bits >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    low, high = (
        reference_shard_split(half, max_bytes, 2 * shard + bit, depth + 1)
        for bit, half in enumerate(halves)
    )
    return low + high


@pytest.mark.parametrize("max_bytes", [1, 4000, 300_000, 10**9])
def test_splits_only_oversized_shards(corpus, odd_docs, max_bytes):
    docs = [*odd_docs, *(Doc(1000 + n, "one of many copies") for n in range(600))]
    sharded_df = assign_shards(
        with_conflicting_columns(corpus(docs), "shard", "hash", "n_bytes"), max_bytes
    )
    rows = sharded_df.withColumn("bits", F.xxhash64("doc_id", "text")).collect()
    assert len(rows) == len(docs) and all(
        row.n_bytes == len((row.text or "").encode()) for row in rows
    )
    assert Counter(
        (row.bits, row.shard, row.shard_depth) for row in rows
    ) == reference_shard_split(rows, max_bytes)


def test_writes_one_file_per_shard_and_preserves_all_rows(corpus, odd_docs, tmp_path):
    written_df = write_shards(corpus(odd_docs), str(tmp_path / "shards"), 20_000)
    assert to_multiset(written_df, *Doc._fields) == Counter(odd_docs)
    for shard, n_bytes, n_docs in (
        written_df.groupBy("shard").agg(F.sum("n_bytes"), F.count("*")).collect()
    ):
        assert n_bytes <= 20_000 or n_docs == 1
        assert len(list((tmp_path / f"shards/shard={shard}").glob("*.parquet"))) == 1


def test_empty_corpus(corpus, tmp_path):
    assert write_shards(corpus([]), str(tmp_path / "shards")).count() == 0
