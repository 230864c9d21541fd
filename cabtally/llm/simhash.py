"""SimHash near-duplicate detection using an exact, tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. This also
holds per 16-bit quarter, so fingerprints with the same four popcounts form a tile, and two tiles are
compared only if their total popcount difference is within the radius. At radius 3 this prunes about 96%
of pairs with no false negatives. Within a task, large tiles are split further by per-byte popcount,
which prunes over 90% of the pairs between two full tiles. Exact duplicates share one fingerprint, and
tasks emit spanning trees instead of all edges.

Corpus-wide tiles would grow linearly with the corpus and their pairs quadratically, so tiles are built
within buckets (`lot`), whose number grows instead. Fingerprints within the radius match on at least one
of any radius + 1 disjoint bit bands, so assigning each to one bucket per band still finds every edge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabtally.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    apply_arrow_udf,
)
from cabtally.llm.columns import document_key, unique_column_name, sanitize_text
from cabtally.llm.tables import read_documents
from cabtally.operators.graphs import connected_components, label_components
from cabtally.operators.lookups import salted_join
from cabtally.workspace import store

SHINGLE_SEED = 42
TILE_SIZE = 65_536
# Target number of fingerprints per shard when hash-partitioning a band's values.
SHARE_SIZE = 2**15
# Pairs compared per step, sized to fit in the CPU cache.
PAIRS_PER_STEP = 2**16
# Up to this many pairs, comparing two tiles directly is faster than splitting them.
PAIRS_WORTH_A_CUT = 2**18
# Call overhead dominates for small tiles, so batch up to this many adjacent tiles per call.
TILES_PER_RUN = 16
LINKS_PER_FOREST = 2**19

_NUM_QUARTERS = 4
# A tile key encodes four popcounts as digits in this base, large enough that adding an offset never carries.
_POPCOUNT_BASE = 128


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the 64-bit SimHash of the full `text`, lowercasing only A-Z.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, including duplicates.
    Text shorter than `shingle_words` words is one shingle. Null text or text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    text = sanitize_text().cast("binary")
    return docs.withColumn(
        "fingerprint",
        apply_arrow_udf(docs.sparkSession, compute_fingerprints, "bigint", text),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row, ignoring other columns.

    Fingerprints within Hamming distance `radius` are connected, and each connected component is
    identified by its smallest `doc_id`. Duplicate rows are preserved. Rows with a null id are matched
    normally, and a component containing only such rows has a null id. Null and empty texts share
    fingerprint 0. Empty input produces empty output.
    """
    fingerprints, components = _find_duplicate_components(docs, shingle_words, radius)
    linked = components.where("is_linked")
    component_ids = linked.groupBy("component").agg(
        F.min("first.id").alias("component_id")
    )
    grouped = salted_join(
        linked.select("fingerprint", "component"), component_ids, ["component"]
    ).drop("component")
    # A fingerprint with no edges is its own component, so assigning its id needs no shuffle.
    singletons = components.where("NOT is_linked").select(
        "fingerprint", F.col("first.id").alias("component_id")
    )
    labelled = grouped.unionByName(singletons)
    members = fingerprints.select(F.col("key.id").alias("doc_id"), "fingerprint")
    return salted_join(members, labelled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each of the `near_duplicate_groups`."""
    _, components = _find_duplicate_components(docs, shingle_words, radius)
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    canonical_keys = components.groupBy("component").agg(F.min("first").alias(key_col))
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    numbered = docs.withColumn(key_col, document_key()).withColumn(row_num_col, row_num)
    return (
        numbered.where(F.col(row_num_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def build_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges over distinct `fingerprint` values that give the same components as all pairs within `radius`."""
    if radius < 0:
        raise ValueError(f"the radius must not be negative, but is {radius}")
    limit_arrow_batch_size(fingerprints.sparkSession)
    buckets = _bucket_fingerprints(fingerprints, radius)
    split_buckets = buckets.where("parts > 1")
    earlier_part = F.expr("explode(sequence(0, part - 1))").alias("part")
    probes = split_buckets.where("part > 0").select(
        "lot", earlier_part, F.col("members").alias("visitors")
    )
    cross_part_pairs = probes.join(split_buckets.hint("shuffle_hash"), ["lot", "part"])
    # Tile offsets cover only one direction, so compare each pair of parts in both orders.
    symmetric_pairs = cross_part_pairs.selectExpr(
        "stack(2, visitors, members, members, visitors) AS (visitors, members)"
    )
    pairs = buckets.select(F.col("members").alias("visitors"), "members").union(
        symmetric_pairs
    )
    # A retried task may pick different spanning trees, and mixing attempts could break connectivity, so materialize the output.
    return store(
        pairs.mapInArrow(
            partial(_link_tiles, radius=radius), "node bigint, neighbour bigint"
        )
    )


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each fingerprint's `first` key, `component` and `is_linked`."""
    fingerprints = store(
        with_fingerprint(docs, shingle_words).select(
            document_key().alias("key"), "fingerprint"
        )
    )
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    # Materialize so the planner sees the actual size and avoids shuffling all fingerprints when there are few edges.
    linked = store(
        connected_components(build_near_duplicate_edges(distinct, radius))
    ).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(linked, "fingerprint", "left").withColumn(
        "is_linked", F.isnotnull("component")
    )
    return fingerprints, store(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _bucket_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Collect `members` by bucket (`lot`) and `part`. Only buckets larger than `TILE_SIZE` have multiple `parts`."""
    num_shards = fingerprints.count() // SHARE_SIZE + 1
    bands = (F.col("fingerprint").bitwiseAND(mask) for mask in _band_masks(radius))
    # Split each shard into one bucket per band popcount to reduce the number of tile pairs.
    bucket_keys = [
        _encode_digits((band, F.bit_count(bits), F.pmod(F.xxhash64(bits), num_shards)))
        for band, bits in enumerate(bands)
    ]
    bucket_sizes = (
        fingerprints.select(F.explode(F.array(bucket_keys)).alias("lot"))
        .groupBy("lot")
        .count()
    )
    # Usually empty, and bounded by the number of distinct band values.
    oversized_buckets = bucket_sizes.select(
        "lot", F.ceil(F.col("count") / TILE_SIZE).alias("parts")
    ).where("parts > 1")
    # Process one band per task, so no task sorts more rows than it reads.
    bucketed = reduce(
        DataFrame.union,
        (fingerprints.select("fingerprint", key.alias("lot")) for key in bucket_keys),
    )
    with_part_counts = bucketed.join(
        F.broadcast(oversized_buckets), "lot", "left"
    ).fillna({"parts": 1})
    part = F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    return store(
        with_part_counts.groupBy("lot", part, "parts").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )


def _band_masks(radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one."""
    num_bands = radius + 1
    if num_bands >= 2 ** (64 / num_bands):
        # Bands this narrow would duplicate more pairs than they prune.
        return [0]
    bounds = (64 * band // num_bands for band in range(num_bands + 1))
    return (
        np.array([2**high - 2**low for low, high in pairwise(bounds)], np.uint64)
        .astype(np.int64)
        .tolist()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def _encode_digits(
    digits: Iterable[Column | np.ndarray | int],
) -> Column | np.ndarray | int:
    return sum(
        digit * _POPCOUNT_BASE**position for position, digit in enumerate(digits)
    )


def _neighbour_tile_offsets(radius: int) -> list[int]:
    """Return the offsets from a tile key to the keys within the radius, covering each pair in one direction only."""
    max_delta = min(radius, 16)
    deltas = product(range(-max_delta, max_delta + 1), repeat=_NUM_QUARTERS)
    return [
        _encode_digits(delta)
        for delta in deltas
        if sum(map(abs, delta)) <= radius and _encode_digits(delta) >= 0
    ]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_buffered = [], 0
    for probe_tile, member_tile in candidate_tile_pairs(batches, radius):
        for edges in find_tile_links(probe_tile, member_tile, radius):
            edge_buffer.append(edges)
            num_buffered += edges.shape[1]
            if num_buffered >= LINKS_PER_FOREST:
                yield from _spanning_forest(edge_buffer)
                edge_buffer, num_buffered = [], 0
    if edge_buffer:
        yield from _spanning_forest(edge_buffer)


def candidate_tile_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile pairs from each row's `visitors` and `members` that cannot be pruned by popcount."""
    tile_offsets = np.array(_neighbour_tile_offsets(radius))
    for batch in batches:
        for probes, members in zip(
            *(
                map(_group_by_popcounts, column.to_numpy(zero_copy_only=False))
                for column in batch.columns
            )
        ):
            for run in batched(probes.items(), TILES_PER_RUN):
                yield from _pair_run_with_tiles(run, members, tile_offsets)


def _group_by_popcounts(prints: np.ndarray) -> dict[int, np.ndarray]:
    """Group fingerprints by tile key (their encoded popcounts), in ascending key order."""
    quarters = ((prints >> 16 * i) & 0xFFFF for i in range(_NUM_QUARTERS))
    tile_keys = _encode_digits(
        np.bitwise_count(quarter).astype(np.int64) for quarter in quarters
    )
    unique_keys, sizes = np.unique(tile_keys, return_counts=True)
    sorted_fingerprints = prints[np.argsort(tile_keys)]
    bounds = pairwise(sizes_to_offsets(sizes).tolist())
    return {
        key: sorted_fingerprints[start:end]
        for key, (start, end) in zip(unique_keys.tolist(), bounds)
    }


def _pair_run_with_tiles(
    run: Sequence[tuple[int, np.ndarray]],
    members: dict[int, np.ndarray],
    tile_offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair a run of adjacent tiles with their candidates in `members`, concatenating small tiles into one pair."""
    tile_keys, tiles = zip(*run)
    candidates = [
        members[key]
        for key in members.keys()
        & np.add.outer(tile_keys, tile_offsets).ravel().tolist()
    ]
    if not candidates:
        return
    # Tiles with different popcounts can only be concatenated if the result is too small to be split later.
    if sum(map(len, tiles)) * sum(map(len, candidates)) <= PAIRS_WORTH_A_CUT:
        yield np.concatenate(tiles), np.concatenate(candidates)
    elif len(run) == 1:
        yield from product(tiles, candidates)
    else:
        yield from _pair_run_with_tiles(run[: len(run) // 2], members, tile_offsets)
        yield from _pair_run_with_tiles(run[len(run) // 2 :], members, tile_offsets)


def find_tile_links(
    probe_tile: np.ndarray, member_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all edges between two tiles as endpoint arrays of shape (2, n)."""
    for left, right in candidate_part_pairs(probe_tile, member_tile, radius):
        rows_per_step = max(1, PAIRS_PER_STEP // len(right))
        for start in range(0, len(left), rows_per_step):
            differences = (left[start : start + rows_per_step, None] ^ right).view(
                np.uint64
            )
            matches = np.flatnonzero(np.bitwise_count(differences) <= radius)
            if len(matches):
                yield np.stack(
                    [left[start + matches // len(right)], right[matches % len(right)]]
                )


def candidate_part_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, quarter: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split two tiles into pairs of parts that cover each edge exactly once.

    A quarter's popcount is constant within a tile, so splitting on its low byte's popcount also
    determines that of its high byte. The quarters before `quarter` have already been split.
    """
    if quarter == _NUM_QUARTERS or len(left) * len(right) <= PAIRS_WORTH_A_CUT:
        yield left, right
        return
    (left_parts, left_popcounts), (right_parts, right_popcounts) = _split_tile(
        left, quarter
    ), _split_tile(right, quarter)
    min_distances = np.abs(left_popcounts[:, None] - right_popcounts).sum(axis=2)
    for row, column in np.argwhere(min_distances <= radius).tolist():
        yield from candidate_part_pairs(
            left_parts[row], right_parts[column], radius, quarter + 1
        )


def _split_tile(tile: np.ndarray, quarter: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Split a tile by the popcount of the quarter's low byte, returning the parts and each part's shared popcounts."""
    byte_popcounts = np.bitwise_count((tile >> 16 * quarter).astype(np.uint8))
    parts = [
        tile[byte_popcounts == popcount]
        for popcount in np.flatnonzero(np.bincount(byte_popcounts)).tolist()
    ]
    representatives = np.array([part[:1] for part in parts], "<i8")
    fields = np.hstack(
        [
            representatives.view(np.uint8)[:, : 2 * quarter + 2],
            representatives.view("<u2")[:, quarter + 1 :],
        ]
    )
    return parts, np.bitwise_count(fields).astype(np.int8)


def _spanning_forest(edges: list[np.ndarray]) -> list[pa.RecordBatch]:
    node, neighbour = np.hstack(edges)
    not_self_loop = node != neighbour
    forest = label_components(
        pa.table({"node": node[not_self_loop], "neighbour": neighbour[not_self_loop]})
    )
    return forest.rename_columns(["node", "neighbour"]).to_batches()


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, using three-word shingles and radius 3."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
