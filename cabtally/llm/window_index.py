"""An index of every word window (n-gram) in a corpus, used to locate text shared between documents.

Occurrences of a window are chained by `doc_id`, each linking to an earlier one. This avoids skew: even
if a third of the corpus shares a passage, no document is its source more than a few times. Each batch
links its duplicates locally and shuffles only its first occurrences, at about ten bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cabtally.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    positions_within_segments,
    to_struct_array,
)
from cabtally.llm.parcels import RECORD_BLOCK_SCHEMA, RecordShuffler
from cabtally.session import default_settings, get_shuffle_partitions
from cabtally.workspace import store

# Approximate amount of input text per index bucket.
BUCKET_BYTES = 4 * 2**20
# Buckets skewed by a frequent window are linked in chunks of this many occurrences.
OCCURRENCES_PER_STEP = 2**21
# Lets Spark detect a retried task that produces different shuffle output, so attempts are never mixed.
SHUFFLE_CHECKSUM_CONFIG = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

RUNS_SCHEMA = (
    "source bigint, runs array<struct<target: bigint, start: bigint, windows: bigint>>"
)

_OCCURRENCE_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc", "<i8"), ("place", "<u4"), ("bucket", "<u4")]
)
_LINK_DTYPE = np.dtype(
    [("source", "<i8"), ("target", "<i8"), ("place", "<u4"), ("bucket", "<u4")]
)
# Odd multipliers with well-distributed bits. One hash fingerprints a window and an independent one selects
# its bucket, so the collision probability does not grow with the corpus.
_NAMING = np.uint64(0x9E3779B97F4A7C15)
_ROUTING = np.uint64(0xD1342543DE82EF95)


def find_shared_runs(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each `source` document's `runs` of consecutive windows that also occur in a later `target`.

    `texts_df` must have a non-null bigint `doc_id` and non-null binary `text`. Every distinct window that a
    target shares with a smaller-id document is covered by one of its runs. A run's `start` is a word offset.

    File-based input is batched identically on every attempt. Other input may not be; if an executor
    is then lost, Spark retries or fails the whole stage rather than silently dropping a link.
    """
    spark = texts_df.sparkSession
    limit_arrow_batch_size(spark)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(get_shuffle_partitions(spark), total_bytes // BUCKET_BYTES)
    shuffler = RecordShuffler.to_buckets(buckets, (_OCCURRENCE_DTYPE, _LINK_DTYPE))

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in map(
            partial(_extract_occurrences, window=window, buckets=buckets), batches
        ):
            yield from map(shuffler.pack, _link_occurrences(occurrences, buckets))

    def link_bucket(
        record_blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            shuffler.pack, _bucket_links(shuffler.unpack(record_blocks), buckets)
        )

    def merge_links(record_blocks: pa.Table) -> pa.Table:
        return _links_to_runs(
            np.concatenate(list(shuffler.unpack(record_blocks.to_batches())))
        )

    # The source a target links to depends on arrival order, so persist the links before the next shuffle.
    with default_settings(spark, SHUFFLE_CHECKSUM_CONFIG):
        links_df = store(
            shuffler.deliver(
                texts_df.mapInArrow(index_batches, RECORD_BLOCK_SCHEMA)
            ).applyInArrow(link_bucket, RECORD_BLOCK_SCHEMA)
        )
    return shuffler.deliver(links_df).applyInArrow(merge_links, RUNS_SCHEMA)


def _extract_occurrences(
    batch: pa.RecordBatch, window: int, buckets: int
) -> np.ndarray:
    hashes_per_doc = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    word_counts = np.array([len(doc_hashes) for doc_hashes in hashes_per_doc])
    word_hashes = np.concatenate(hashes_per_doc)
    window_counts = np.maximum(word_counts - window + 1, 0)
    positions = positions_within_segments(window_counts)
    starts = np.repeat(sizes_to_offsets(word_counts)[:-1], window_counts) + positions
    fingerprints, routing_hashes = (
        _window_hashes(word_hashes, window, multiplier)[starts]
        for multiplier in (_NAMING, _ROUTING)
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
    return _build_records(
        _OCCURRENCE_DTYPE,
        fingerprints,
        doc_ids,
        positions,
        _assign_buckets(routing_hashes, buckets),
    )


def _window_hashes(
    word_hashes: np.ndarray, window: int, multiplier: np.uint64
) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window + 1, 0), np.uint64)
    for offset in range(window):
        hashes ^= hashes >> 29
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


def _assign_buckets(routing_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets using the high bits, which multiplicative hashing mixes best."""
    return (routing_hashes >> 32) * buckets >> 32


def _link_occurrences(
    occurrences: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first occurrence and the links between its documents, bucketed by source."""
    hashes = np.ascontiguousarray(occurrences["hash"])
    order = np.argsort(hashes)
    equal_pair_starts = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_first = np.ones(len(occurrences), bool)
    is_first[order[equal_pair_starts]] = is_first[order[equal_pair_starts + 1]] = False

    duplicate_indices = np.flatnonzero(~is_first)
    duplicate_indices = duplicate_indices[
        np.lexsort((occurrences["doc"][duplicate_indices], hashes[duplicate_indices]))
    ]
    doc_ids = occurrences["doc"][duplicate_indices]
    is_same_hash = np.diff(hashes[duplicate_indices]) == 0
    is_first[duplicate_indices[:1]] = is_first[duplicate_indices[1:][~is_same_hash]] = (
        True
    )

    link_indices = np.flatnonzero(is_same_hash & (doc_ids[:-1] != doc_ids[1:]))
    sources = doc_ids[link_indices]
    targets = doc_ids[link_indices + 1]
    positions = occurrences["place"][duplicate_indices[link_indices]]
    links = _build_records(
        _LINK_DTYPE,
        sources,
        targets,
        positions,
        _assign_buckets(sources.astype(np.uint64) * _ROUTING, buckets),
    )
    return occurrences.compress(is_first), _sort_links(links)


def _bucket_links(
    record_arrays: Iterator[np.ndarray], buckets: int
) -> Iterator[np.ndarray]:
    """Yield the links between a bucket's occurrences, passing through any links computed upstream."""
    occurrence_buffer = [np.empty(0, _OCCURRENCE_DTYPE)]
    n_new_records = 0
    upstream_links = []
    for records in record_arrays:
        (upstream_links if records.dtype == _LINK_DTYPE else occurrence_buffer).append(
            records
        )
        n_new_records += len(records)
        if n_new_records >= OCCURRENCES_PER_STEP:
            first_occurrences, links = _link_occurrences(
                np.concatenate(occurrence_buffer), buckets
            )
            yield np.concatenate([links, *upstream_links])
            occurrence_buffer = [first_occurrences]
            n_new_records = 0
            upstream_links = []
    _, links = _link_occurrences(np.concatenate(occurrence_buffer), buckets)
    yield np.concatenate([links, *upstream_links])


def _links_to_runs(links: np.ndarray) -> pa.Table:
    links = _sort_links(links)
    sources = links["source"]
    targets = links["target"]
    positions = links["place"].astype(np.int64)
    is_run_boundary = (
        (np.diff(sources) != 0) | (np.diff(targets) != 0) | (np.diff(positions) > 1)
    )
    run_starts = np.flatnonzero(np.r_[True, is_run_boundary])
    run_ends = np.flatnonzero(np.r_[is_run_boundary, True])
    runs = to_struct_array(
        target=targets[run_starts],
        start=positions[run_starts],
        windows=positions[run_ends] - positions[run_starts] + 1,
    )
    unique_sources, run_counts = np.unique(sources[run_starts], return_counts=True)
    return pa.table(
        {
            "source": unique_sources,
            "runs": pa.ListArray.from_arrays(sizes_to_offsets(run_counts), runs),
        }
    )


def _build_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields):
        records[name] = values
    return records


def _sort_links(links: np.ndarray) -> np.ndarray:
    """Sort links by source, target and position, which keeps runs contiguous and compresses well."""
    return links.take(np.lexsort((links["place"], links["target"], links["source"])))
