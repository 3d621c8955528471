"""Tests for SimHash connected components, validated against a brute-force reference."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import index_by_key, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS
from tillhouse.llm import queries, simhash
from tillhouse.llm.bk_trees import BkForest, hamming_distance


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_near_duplicates(texts: dict) -> dict:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = reference_components(
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ]
    )
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }


def generate_nearby_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of earlier ones, starting from 64-bit boundary values."""
    rng = np.random.default_rng(0)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.choice(64, rng.integers(1, 8), replace=False).tolist()
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 4, 9, 64])
def test_bk_forest_finds_exactly_the_same_key_nodes_within_radius(radius):
    fingerprints = generate_nearby_fingerprints(900)
    keys = fingerprints % 5
    forest = BkForest.build(keys[keys > 0], fingerprints[keys > 0])
    matches = forest.search(keys, fingerprints, radius)
    actual = [
        pair
        for query_idx, nodes in matches
        for pair in zip(fingerprints[query_idx], forest.fingerprints[nodes])
    ]
    left_idx, right_idx = np.nonzero(
        (hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        & (keys[:, None] == keys)
        & (keys > 0)
    )
    assert sorted(actual) == sorted(
        zip(fingerprints[left_idx], fingerprints[right_idx])
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**10, 10**12])
def test_four_bit_flips_leave_at_least_one_band_unchanged(count):
    masks = simhash.band_masks(count, 4)
    rng = np.random.default_rng(0)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.choice(64, 4, replace=False).tolist())
        assert any(mask & flip_mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_shard_splitting_preserves_connected_components(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_limit)
    fingerprints = np.union1d(generate_nearby_fingerprints(500), np.arange(512) << 20)
    assignments = simhash.cluster_fingerprints(
        create_df(spark, fingerprint=fingerprints.tolist()), 4, nodes_per_shard=8
    ).collect()
    edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 4)
    ].tolist()
    assert sorted(assignments) == sorted(
        (node, root)
        for node, root in reference_components(edges).items()
        if node != root
    )


def test_sample_data_matches_brute_force(spark, sample_dir, sample_texts):
    actual = index_by_key(
        queries.near_duplicates(spark, sample_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == brute_force_near_duplicates(sample_texts)


def test_finds_and_drops_near_duplicates_in_edge_case_rows(odd_docs):
    components_df = simhash.find_near_duplicates(odd_docs)
    assert index_by_key(
        components_df, "doc_id", "fingerprint", "component_id"
    ) == brute_force_near_duplicates(EDGE_CASE_TEXTS)
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert index_by_key(
        deduplicated_df, "doc_id", "text"
    ).keys() == EDGE_CASE_TEXTS.keys() - {2, 3, 6}


def test_empty_input(no_docs):
    assert simhash.find_near_duplicates(no_docs).isEmpty()
