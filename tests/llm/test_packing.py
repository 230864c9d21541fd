"""Tests that sequence packing preserves all tokens, respects capacity limits and leaves little unused space."""

from __future__ import annotations

import math
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm import packing
from cabtally.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_chunks,
)
from cabtally.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def compute_reference_chunks(reference_tokenizer, rows, max_length: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            chunk = ids[max(end - max_length, 0) : end]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    end - len(chunk),
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return chunks


def collect_contiguous_sequences(rows, max_tokens: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= max_tokens - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def test_sample_corpus_packing_is_near_optimal(spark, medium_dir, library_tokenizer):
    plan_rows = packing.packing_plan_query(spark, medium_dir).collect()
    chunks = compute_reference_chunks(
        library_tokenizer,
        read_documents(spark, medium_dir).select("doc_id", "text").collect(),
        1024,
    )
    assert_same_rows(
        [row[:5] for row in plan_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    assert len(collect_contiguous_sequences(plan_rows, 1024)) <= 1.01 * math.ceil(
        sum(row.length for row in plan_rows) / 1024
    )


def test_packs_and_assembles_edge_case_rows_across_buckets(
    spark, monkeypatch, tokenizer, library_tokenizer, small_batches
):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "long text " * 9000),
    ]
    rows += [(100 + num_words, " a" * num_words) for num_words in (6, 7, 8, 15, 16)]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows), "pieces cut length"),
        tokenizer,
        8,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "number lot offset"),
        SequenceCapacity(tokens=8),
    ).checkpoint()
    assert_same_rows(
        packed_df.select(chunks_df.columns),
        compute_reference_chunks(library_tokenizer, rows, 8),
    )
    expected = [
        (
            sequence_id,
            b"".join(row.ids for row in chunks),
            [row.doc_id for row in chunks],
            [row.length for row in chunks],
        )
        for sequence_id, chunks in collect_contiguous_sequences(
            packed_df.collect(), 8
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 12), max_size=40),
    st.integers(12, 40),
    st.integers(1, 6),
    st.integers(144, 400),
)
def test_best_fit_respects_limits_and_opens_sequences_only_when_needed(
    lengths, max_tokens, max_chunks, max_attention
):
    def fits(sizes):
        return (
            sum(sizes) <= max_tokens
            and len(sizes) <= max_chunks
            and sum(size**2 for size in sizes) <= max_attention
        )

    sequence_ids, _ = pack_best_fit(
        np.array(lengths, np.int64),
        SequenceCapacity(max_tokens, max_chunks, max_attention),
    )
    bins = [
        [n for n, sequence_id in zip(lengths, sequence_ids) if sequence_id == i]
        for i in range(len(set(sequence_ids)))
    ]
    assert all(map(fits, bins))
    assert not any(
        fits([*earlier_bin, max(sizes)])
        for i, sizes in enumerate(bins)
        for earlier_bin in bins[:i]
    )


def test_weights_determine_best_fit_sequence():
    lengths = np.array([15, 9, 9, 1])
    assert pack_best_fit(lengths, SequenceCapacity(20, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(20, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_ties_prefer_earlier_sequence_and_oversized_chunk_is_rejected():
    assert pack_best_fit(np.array([6, 6, 2]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="from 1 to 5 tokens"):
        pack_best_fit(np.array([6]), SequenceCapacity(10, attention=35))
