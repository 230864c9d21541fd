"""Shuffling of many small records in compressed blocks, which is much cheaper than one row per record.

Records are NumPy structured arrays with a `bucket` field. Each batch produces at most `FAN_OUT` blocks,
to avoid nearly empty ones. With more buckets than that, each block covers a range of buckets and is
repartitioned into narrower ranges, adding one shuffle per factor of `FAN_OUT`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cabtally.llm.batches import sizes_to_offsets

FAN_OUT = 2**14
RECORD_BLOCK_SCHEMA = "address int, kind int, size int, records binary"


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records with the dtypes in `kinds`, in blocks that each cover `span` consecutive buckets."""

    kinds: tuple[np.dtype, ...]
    span: int

    @classmethod
    def to_buckets(cls, buckets: int, dtypes: tuple[np.dtype, ...]) -> RecordShuffler:
        return cls(dtypes, math.ceil(buckets / FAN_OUT))

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Encode records as `RECORD_BLOCK_SCHEMA` rows, transposing them into byte planes for better compression."""
        addresses = records["bucket"] // self.span
        order = np.argsort(
            addresses.astype(np.min_scalar_type(addresses.max(initial=0))),
            kind="stable",
        )
        record_bytes = (
            records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        )
        unique_addresses, sizes = np.unique(addresses, return_counts=True)
        bounds = sizes_to_offsets(sizes)
        codec = pa.Codec("zstd")
        payloads = (
            record_bytes[start:end].T.tobytes()
            for start, end in zip(bounds, bounds[1:])
        )
        return pa.record_batch(
            {
                "address": unique_addresses.astype(np.int32),
                "kind": np.full(
                    len(unique_addresses), self.kinds.index(records.dtype), np.int32
                ),
                "size": sizes.astype(np.int32),
                "records": pa.array(
                    [codec.compress(payload, asbytes=True) for payload in payloads],
                    pa.binary(),
                ),
            }
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Decompress each block and yield its array of records."""
        codec = pa.Codec("zstd")
        for batch in batches:
            for block in batch.to_pylist():
                dtype = self.kinds[block["kind"]]
                byte_planes = np.frombuffer(
                    codec.decompress(block["records"], block["size"] * dtype.itemsize),
                    np.uint8,
                )
                yield np.frombuffer(
                    byte_planes.reshape(dtype.itemsize, -1).T.tobytes(), dtype
                )

    def repack(self, arrived: pa.Table) -> pa.Table:
        """Repack blocks that cover wider bucket ranges into blocks with this shuffler's span.

        A block's bytes determine its next shuffle partition, so they must not depend on input order.
        """
        unpacked = list(self.unpack(arrived.sort_by("records").to_batches()))
        by_dtype = (
            [records for records in unpacked if records.dtype == dtype]
            for dtype in self.kinds
        )
        return pa.Table.from_batches(
            self.pack(np.concatenate(arrays)) for arrays in by_dtype if arrays
        )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle and group the blocks so that each group contains one complete bucket."""
        if self.span == 1:
            return blocks.groupBy("address")
        next_shuffler = self.to_buckets(self.span, self.kinds)

        def repack(arrived: pa.Table) -> pa.Table:
            return next_shuffler.repack(arrived)

        # Use as many salt values as the span has buckets, so each task gets about one bucket's worth of data.
        salted = blocks.withColumn(
            "share", F.pmod(F.xxhash64("records"), F.lit(self.span))
        )
        return next_shuffler.deliver(
            salted.groupBy("address", "share").applyInArrow(repack, RECORD_BLOCK_SCHEMA)
        )
