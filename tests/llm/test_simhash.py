"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random

import pytest
import xxhash

from cabtally.llm import simhash
from cabtally.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.shuffles import collect_shuffle_row_counts


def compute_reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_groups(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def compute_reference_groups(fingerprints, radius: int) -> dict[int, frozenset]:
    return find_connected_groups(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_sample_corpus_matches_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: compute_reference_fingerprint(row.text)
        for row in read_documents(spark, small_dir).collect()
    }
    groups = compute_reference_groups(set(fingerprints.values()), 3)
    component_ids = {
        value: min(doc_id for doc_id in fingerprints if fingerprints[doc_id] in group)
        for value, group in groups.items()
    }
    expected = [
        (doc_id, f"{value:016x}", component_ids[value])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash.near_duplicates_query(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 65_536), (3, 2), (1, 3), (5, 50)]
)
def test_tile_pruning_preserves_connected_components(
    spark, monkeypatch, many_tasks, radius, tile_size
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    monkeypatch.setattr(simhash, "PAIRS_PER_STEP", 8)
    monkeypatch.setattr(simhash, "LINKS_PER_FOREST", 20)
    rng, fingerprints = random.Random(radius), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(20):
            fingerprints.add(signed(value))
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius, radius + 1))
            )
    edges = simhash.build_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), radius
    ).collect()
    assert find_connected_groups(fingerprints, edges) == compute_reference_groups(
        fingerprints, radius
    )


def test_dense_component_has_bounded_edges_per_node(spark):
    fingerprints = {1 << low | 1 << high for low in range(40) for high in range(40)}
    edges = simhash.build_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), 4
    ).collect()
    assert len(set(find_connected_groups(fingerprints, edges).values())) == 1 and len(
        edges
    ) <= 8 * len(fingerprints)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} more"),
        (3, "one"),
        (None, "ONE"),
        (None, "all alone"),
    ]
    component_ids = [0, 0, 0, *range(3, len(EDGE_CASE_TEXTS)), 20, 20, 3, 3, None]
    docs_df = with_conflicting_columns(documents(spark, rows), "key copy fingerprint")
    expected = [
        (doc_id, signed(compute_reference_fingerprint(text)), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert_same_rows(simhash.near_duplicate_groups(docs_df), expected)
    expected_deduped = {
        (doc_id, text, "key", "copy", "fingerprint")
        for (doc_id, text), component_id in zip(rows, component_ids)
        if doc_id == component_id
    }
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected_deduped)


def test_drop_near_duplicates_shuffles_texts_once(spark, small_dir, many_tasks):
    docs_df = read_documents(spark, small_dir)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    # One shuffle for the texts and two for the group representatives: by group, then by key.
    assert (
        len(collect_shuffle_row_counts(deduped_df)) == 3
        and deduped_df.columns == docs_df.columns
    )


def test_isolated_fingerprints_get_component_ids_without_extra_shuffle(
    spark, many_tasks
):
    # Synthetic data: one-word texts with no edges, two long near-duplicates, a duplicate row and null IDs.
    long_text = " ".join(f"w{i}" for i in range(1_000))
    variants = (f"{long_text} x{i}" for i in range(100))
    near_duplicate = next(
        text
        for text in variants
        if 0
        < (
            compute_reference_fingerprint(text)
            ^ compute_reference_fingerprint(long_text)
        ).bit_count()
        <= 3
    )
    rows = [
        *((doc_id, f"w{doc_id}") for doc_id in range(200)),
        (7, "w7"),
        (None, "w8"),
        (None, None),
        (None, long_text),
        (300, near_duplicate),
    ]
    groups_df = simhash.near_duplicate_groups(documents(spark, rows))
    # The only large shuffles are the two sides of the join that assigns each row its component ID.
    assert (
        sum(row_count >= 200 for row_count in collect_shuffle_row_counts(groups_df))
        == 2
    )
    expected = zip([doc_id for doc_id, _ in rows], [*range(200), 7, 8, None, 300, 300])
    assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
