"""Sequence packing of training documents using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, document chunks, and attention cost (the sum of squared
chunk lengths). Chunks are placed longest first. Among the sequences that can fit a chunk, the one left
with the smallest weighted norm of remaining capacity is chosen. Chunks are hashed evenly into buckets
that are packed independently, so a large source or group of duplicates cannot cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    apply_arrow_udf,
    positions_within_segments,
    to_struct_array,
)
from cabtally.llm.bpe import ID_TYPE, Tokenizer, read_tokenizer
from cabtally.llm.columns import unique_column_name, sanitize_text
from cabtally.llm.tables import read_documents
from cabtally.workspace import store

DEFAULT_EOS_ID = 2
PIECES_PER_LOT = 2**15

_CHUNKS_SCHEMA = "array<struct<start: bigint, length: bigint, ids: binary>>"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the `weights` of the three normalized remaining capacities in the best-fit norm.

    `pieces` (the chunk count) and `attention` default to the maximum that `tokens` allows. These
    defaults still affect which sequence is chosen, but never force a new one to be opened.
    """

    tokens: int = 1024
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.001)

    def __post_init__(self) -> None:
        if self.limits().min() < 1 or min(self.weights) < 0:
            raise ValueError(
                f"limits must be positive and weights not negative: {self}"
            )

    def limits(self) -> np.ndarray:
        max_chunks = self.tokens if self.pieces is None else self.pieces
        return np.array(
            [
                self.tokens,
                max_chunks,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits()[2]))


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int, end_id: int = DEFAULT_EOS_ID
) -> DataFrame:
    """Tokenize and chunk documents, returning `doc_id`, `piece`, `start`, `length` and packed `ids` per chunk.

    A document consists of the token ids of its `text` (none if null) followed by `end_id`. It is split
    only if it exceeds `max_length`, and only its first chunk may be shorter than that. Each row is a
    separate document, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """

    def chunk_batch(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype(ID_TYPE)
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        chunk_counts = -(-doc_lengths // max_length)
        starts = np.maximum(
            positions_within_segments(chunk_counts) * max_length
            - np.repeat(-doc_lengths % max_length, chunk_counts),
            0,
        )
        bounds = np.append(
            np.repeat(sizes_to_offsets(doc_lengths)[:-1], chunk_counts) + starts,
            len(ids),
        )
        chunks = to_struct_array(
            start=starts, length=np.diff(bounds), ids=to_binary_array(ids, bounds)
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(chunk_counts), chunks)

    chunks = apply_arrow_udf(
        docs.sparkSession, chunk_batch, _CHUNKS_SCHEMA, sanitize_text()
    )
    chunked = docs.select("doc_id", chunks.alias("pieces"))
    return chunked.select(
        "doc_id", F.posexplode("pieces").alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


def pack_chunks(pieces: DataFrame, capacity: SequenceCapacity) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk of `length` tokens, replacing those columns if present.

    Chunks are contiguous from offset 0, and sequence ids are not consecutive. Ties go to the earliest
    sequence. A chunk too long for any sequence raises an error; `SequenceCapacity.longest_piece` is the limit.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "number")
    # Materialize the row ids so they stay stable across task retries.
    indexed = store(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    num_buckets = max(1, math.ceil(indexed.count() / PIECES_PER_LOT))

    def pack_bucket(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(row_id_col)
        sequence_ids, offsets = pack_best_fit(rows["length"].to_numpy(), capacity)
        return pa.table(
            {
                row_id_col: rows[row_id_col],
                "sequence_id": sequence_ids * num_buckets + key[0].as_py(),
                "offset": offsets,
            }
        )

    bucketed = indexed.select(
        row_id_col,
        "length",
        F.pmod(F.xxhash64(row_id_col), F.lit(num_buckets)).alias("lot"),
    )
    assignments = bucketed.groupBy("lot").applyInArrow(
        pack_bucket, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based sequence id and the offset of each chunk in one bucket."""
    if not ((lengths >= 1) & (lengths <= capacity.longest_piece())).all():
        raise ValueError(
            f"every piece must have from 1 to {capacity.longest_piece()} tokens"
        )
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    order = np.argsort(-lengths, kind="stable")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)

    num_full = np.count_nonzero(lengths == capacity.tokens)
    sequence_ids[order[:num_full]] = np.arange(num_full)
    remaining = np.repeat(limits[:, None], len(lengths) - num_full, axis=1)
    num_open = 0
    for chunk_idx, length in zip(
        order[num_full:].tolist(), lengths[order[num_full:]].tolist()
    ):
        demand = np.array([[length], [1], [length**2]])
        candidates = np.flatnonzero((remaining[:, :num_open] >= demand).all(axis=0))
        if len(candidates):
            target = candidates[
                np.argmin(
                    weights
                    @ np.square(
                        remaining.take(candidates, axis=1) - demand, dtype=float
                    )
                )
            ]
        else:
            target, num_open = num_open, num_open + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            num_full + target,
            capacity.tokens - remaining[0, target],
        )
        remaining[:, target] -= demand[:, 0]
    return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the packed `ids` per `sequence_id`, with the `doc_ids` and `lengths` needed for attention masks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.ids))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: SequenceCapacity,
    end_id: int = DEFAULT_EOS_ID,
) -> DataFrame:
    """Run `chunk_documents` then `pack_chunks`, returning each chunk with its token ids, sequence id and offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer, capacity.longest_piece(), end_id), capacity
    )


def packing_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best fit, with a checksum of each chunk's token ids."""
    capacity = SequenceCapacity(tokens=1024)
    chunks = chunk_documents(
        read_documents(spark, data_dir), read_tokenizer(), capacity.longest_piece()
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
