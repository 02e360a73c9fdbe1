import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import bk_trees, simhash
from riskloom.llm.components import connected_components
from tests.llm.corpora import (
    Doc,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return {members for members in components.values() if len(members) > 1}


def generate_clustered_fingerprints(rng, n_clusters, cluster_size, n_variable_bits):
    centres = [rng.getrandbits(64) - 2**63 for _ in range(n_clusters)]
    bit_flips = (
        rng.sample(range(n_variable_bits), rng.randint(0, 5))
        for _ in range(n_clusters * cluster_size)
    )
    return sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def test_bk_tree_search_matches_brute_force():
    rng = random.Random(6)
    nodes = np.array(rng.sample(generate_clustered_fingerprints(rng, 8, 60, 12), 300))
    sizes = np.array([199, 1, 100])
    roots = np.repeat([0, 199, 200], sizes)
    forest = bk_trees.build_forest(nodes, sizes)
    assert (
        bk_trees.hamming_distances(nodes[forest.edges // 65], nodes[forest.children])
        == forest.edges % 65
    ).all()
    actual = [
        pair
        for queries, hits in bk_trees.search(forest, nodes, roots, 3)
        for pair in zip(queries, hits)
    ]
    is_neighbour = (bk_trees.hamming_distances(nodes[:, None], nodes) <= 3) & (
        roots[:, None] == roots
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_neighbour)))


@pytest.mark.parametrize("n_fingerprints", [10, 10**8, 10**11])
def test_any_three_bits_are_excluded_by_at_least_one_shard_mask(n_fingerprints):
    masks = simhash.shard_masks(n_fingerprints, 3)
    assert all(
        any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)
        for a, b, c in combinations(range(64), 3)
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_skewed_shards_preserve_connected_components(table, broadcast_nodes):
    fingerprints = generate_clustered_fingerprints(random.Random(7), 3, 150, 24)
    df = table("fingerprint long", *([value] for value in fingerprints))
    edges_df = simhash.find_edges(df, tree_nodes=8, broadcast_nodes=broadcast_nodes)
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_handles_path_and_star_graphs(table):
    edges = [
        *((n, n + 1) for n in range(60)),
        *((1000, 1001 + n) for n in range(200)),
        (-5, -6),
        (-6, -5),
        (-9, -9),
    ]
    roots = connected_components(
        table("node long, other long", *edges), links_per_task=20
    ).collect()
    assert find_connected_components(roots) == find_connected_components(edges)
    assert len({row.root for row in roots}) == 3 and len(
        {row.node for row in roots}
    ) == len(roots)


def test_near_duplicate_groups_match_brute_force(corpus, odd_docs):
    rng = random.Random(8)
    original = generate_text(rng, 1500)
    docs = [
        *odd_docs,
        *(Doc(1000 + n, f"{original} {generate_text(rng, 3 * n)}") for n in range(20)),
    ]
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    components = {
        value: members
        for members in find_connected_components(
            find_near_duplicate_pairs(fingerprints)
        )
        for value in members
    }
    assert components

    def get_min_doc_id(value):
        ids = (
            doc.doc_id
            for doc, other in zip(docs, fingerprints)
            if other in components.get(value, [value])
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    df = with_conflicting_columns(corpus(docs), "fingerprint", "doc", "leader")
    expected = Counter(
        (doc.doc_id, value, get_min_doc_id(value))
        for doc, value in zip(docs, fingerprints)
    )
    assert to_multiset(simhash.find_near_duplicates(df)) == expected
    deduped_df = simhash.keep_one_per_group(df)
    assert deduped_df.columns == df.columns
    canonical_ids = {
        components.get(value, value): get_min_doc_id(value) for value in fingerprints
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        canonical_ids.values()
    )


def test_empty_corpus_and_null_or_blank_text(corpus):
    assert simhash.find_near_duplicates(corpus([])).count() == 0
    assert to_multiset(
        simhash.find_near_duplicates(corpus([Doc(2, None), Doc(1, " ")]))
    ) == {(2, 0, 1): 1, (1, 0, 1): 1}
