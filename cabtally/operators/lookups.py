"""Joins between a large DataFrame and a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cabtally.session import get_shuffle_partitions
from cabtally.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
# Bloom filter size in 64-bit words, giving a false positive rate of about 10% at 50 million keys.
BLOOM_FILTER_WORDS = 2**22


class LookupTable:
    """A materialized lookup table that chooses its join strategy from its estimated size in bytes."""

    def __init__(self, df: DataFrame, join_keys: Sequence[str]) -> None:
        self.rows = materialize(df)
        self.keys = list(join_keys)
        self.is_small = estimate_table_bytes(self.rows) <= BROADCAST_BYTES

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` with the lookup table, using a broadcast join if the table is small and `salted_join` otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(df, self.rows, self.keys, how)

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join `df` with the lookup table, shuffling few unmatched rows. Assumes keys in `df` rarely repeat."""
        keys_df = self.rows.select(*self.keys)
        if self.is_small:
            return df.join(F.broadcast(keys_df), self.keys, "left_semi")
        return apply_bloom_filter(df, keys_df).join(keys_df, self.keys, "left_semi")


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a bounded-size Bloom filter of `keys_df`, keeping all matches and some false positives."""
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _bloom_bit_index(key_hash, i)
        )
        for i in range(3)
    )
    bloom_cols = {
        "_word": word_index,
        "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    bloom_filter = (
        keys_df.withColumns(bloom_cols)
        .groupBy(F.col("_word").alias("_word_no"))
        .agg(F.bit_or("_mask").alias("_bits"))
    )
    might_contain = F.expr("_word = _word_no AND _bits & _mask = _mask")
    return (
        df.withColumns(bloom_cols)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop(*bloom_cols)
    )


def _bloom_bit_index(key_hash: Column, hash_index: int) -> Column:
    return F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the skewed keys of `df` and replicates only their rows in `lookup_df`.

    Detecting the skewed keys takes an extra pass over `df`.
    """
    join_keys = list(join_keys)
    skewed_keys = F.broadcast(materialize(find_skewed_keys(df, join_keys)))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(skewed_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.hash(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(skewed_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the number of `_salts` each needs.

    There are fewer such keys than partitions, so the result can always be broadcast.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupingSets([join_keys, []], *join_keys).agg(
        F.count("*").alias("_rows"), F.grouping_id().alias("_level")
    )
    # The grand total row is always among the top counts, so take one extra row.
    top_counts = key_counts.orderBy(F.desc("_rows")).limit(num_partitions + 1)
    num_salts = F.ceil(
        F.col("_rows") / F.max("_rows").over(Window.partitionBy()) * num_partitions
    ).cast("int")
    return (
        top_counts.withColumn("_salts", num_salts)
        .where("_level = 0 AND _salts > 1")
        .select(*join_keys, "_salts")
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` in bytes when broadcast."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct(*df.columns), df.schema))).first()[
            0
        ]
        or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            2 * slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return slot_bytes
