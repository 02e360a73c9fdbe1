from collections import defaultdict

import numpy as np
import pytest

from riskloom.llm.frames import join_lookup
from riskloom.llm.parcels import Route
from riskloom.session import configured


@pytest.mark.parametrize("n_shards, hops", [(0, 1), (5, 1), (20, 2), (100, 3)])
def test_routing_colocates_equal_keys_with_bounded_fan_out(n_shards, hops):
    route = Route.to(n_shards, fan_out=5)
    keys = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    keys_by_shard = dict.fromkeys(range(-20, 20), set(keys))
    for hop in range(1, route.hops + 1):
        keys_by_destination = defaultdict(set)
        for source, source_keys in keys_by_shard.items():
            source_keys = np.array(sorted(source_keys))
            assignments = list(route.deal(hop, source, source_keys))
            assert len(assignments) <= 5
            for destination, selection in assignments:
                keys_by_destination[destination].update(source_keys[selection])
        keys_by_shard = keys_by_destination
    assert (
        route.hops == hops
        and len(keys_by_shard) >= n_shards
        and sum(map(len, keys_by_shard.values())) == len(keys)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.frames.HOT_KEYS", 2)
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = (
        skewed_df.groupBy("key")
        .count()
        .where("key < 2000")
        .selectExpr("*", "key + 1 AS value")
        .cache()
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result = join_lookup(
            skewed_df, lookup_df, "key", "value", weight="count"
        ).selectExpr("*", "spark_partition_id() AS task")
        result = result.toPandas()
    assert (
        len(result) == 3000
        and result.value.fillna(0).tolist()
        == ((result.key + 1) * (result.key < 2000)).tolist()
    )
    assert result.task.value_counts().max() < 750
