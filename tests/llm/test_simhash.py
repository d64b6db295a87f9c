"""Test SimHash fingerprints, Golay keys and near-duplicate groups against brute-force references."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest
import xxhash

from tallymill.llm.components import connected_components
from tallymill.llm.golay import fuzzy_keys
from tallymill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def group_fingerprints(fingerprints) -> dict[int, set[int]]:
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= 4 and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_fingerprints_share_a_key_for_up_to_four_bit_flips_across_segments():
    rng = Random(5)
    segments = [range(0, 22), range(22, 43), range(43, 64)]
    flip_distributions = [
        flip_counts
        for flip_counts in product(range(5), repeat=3)
        if sum(flip_counts) <= 4
    ]
    for flip_counts in flip_distributions * 100:
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        )
        left_keys, right_keys = [
            set(fuzzy_keys(np.array([to_signed_int64(value)]))[0])
            for value in (fingerprint, fingerprint ^ flip_mask)
        ]
        assert left_keys & right_keys


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, row_indices = fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    order = np.argsort(keys, kind="stable")
    collisions = np.flatnonzero(np.diff(keys[order]) == 0)
    assert (
        len(
            set(zip(row_indices[order][collisions], row_indices[order][collisions + 1]))
        )
        < 20_000**2 / 2 / 1_000_000
    )


def test_tiling_a_dense_cluster_preserves_connectivity_with_few_edges(spark):
    rng = Random(6)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(1, 7)) for _ in range(900)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    edges_df = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"),
        max_distance=4,
        lane_size=32,
    )
    expected = [
        (fingerprint, min(group))
        for fingerprint, group in group_fingerprints(fingerprints).items()
        if fingerprint != min(group)
    ]
    assert_same_rows(connected_components(edges_df), expected)
    assert len(expected) < len(fingerprints) - 50 and edges_df.count() < 30 * len(
        fingerprints
    )


def test_long_shuffled_chain_forms_one_component(spark, many_hot_keys):
    nodes = Random(7).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 70), (81, 80)], "left bigint, right bigint"
    )
    assert_same_rows(
        connected_components(edges_df),
        [*[(node, 0) for node in range(1, 40)], (81, 80)],
    )


def test_groups_match_reference_and_deduplication_keeps_one_row_per_group(spark):
    rng, rows = Random(8), []
    for words in [generate_text(rng, 400).split() for _ in range(12)]:
        for _ in range(5):
            rows.append((rng.randrange(10**12), " ".join(words)))
            words[rng.randrange(400)] = "changed"
    rows += [
        (1, None),
        (2, " \n"),
        (3, "Two\tWORDS"),
        (None, "two words"),
        (4, "É"),
        (5, "é"),
        (5, "é"),
        (5, "other"),
    ]
    rows += [(6, generate_text(rng, 20_000)), (None, "alone")]

    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_fingerprints(fingerprint for _, fingerprint in doc_fingerprints)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    docs_df = create_documents_df(spark, rows)
    groups_df = group_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        groups_df,
        [
            (doc_id, fingerprint, get_min_doc_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )
    assert any(len(group) > 2 for group in groups.values())

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (get_min_doc_id(fingerprint), "key")
        for fingerprint in set(map(min, groups.values()))
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "key"), expected)


def test_rejects_max_distance_beyond_golay_key_coverage(spark):
    with pytest.raises(ValueError, match="distance"):
        group_near_duplicates(create_documents_df(spark, []), max_distance=5)
