"""Encode and decode a corpus with a byte-level BPE tokenizer, matching the tokenizers library exactly."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.llm.batches import to_binary_array, flatten_bytes, apply_arrow_udf
from cabtally.llm.columns import sanitize_text
from cabtally.llm.last_tokens import MergeTable
from cabtally.llm.pretokens import pretoken_offsets
from cabtally.llm.tables import read_documents

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Bytes that vocabulary files store as their own code point. All others are mapped to U+0100 and above.
_PRINTABLE_BYTES = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]


class Tokenizer:
    """A byte-level BPE tokenizer.

    `vocabulary` maps token bytes to ids, `merges` is in rank order, and `added_tokens` are matched first.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int],
    ) -> None:
        ranks = {bytes([byte]): byte for byte in range(256)}
        for left, right in merges:
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge of {left} and {right} must make a new token of two earlier ones"
                )
            ranks[left + right] = len(ranks)
        if missing := ranks.keys() - vocabulary.keys():
            raise ValueError(f"the vocabulary lacks the token {min(missing)}")
        self._table = MergeTable(
            [(ranks[left], ranks[right]) for left, right in merges]
        )
        self._added = list(added_tokens)
        self._ids = np.array(
            [*map(vocabulary.get, ranks), *added_tokens.values()], np.int32
        )
        self._sizes = np.array([len(token) for token in [*ranks, *added_tokens]])
        id_to_token = {
            token_id: token
            for token, token_id in [*vocabulary.items(), *added_tokens.items()]
        }
        # The extra last entry is empty; all unknown ids map to it.
        self._spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts to token ids. Each distinct pretoken is encoded only once."""
        data, offsets = flatten_bytes(texts)
        word_offsets = pretoken_offsets(data, offsets, self._added)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        encoded = (
            self._encode_words(words.dictionary.take(order))
            .take(pc.sort_indices(order))
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        last_tokens = self._table.last_tokens(data, offsets)
        starts, positions = offsets[:-1], offsets[1:] - 1
        added_idx = (
            pc.index_in(words, pa.array(self._added, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        last_tokens[positions[added_idx >= 0]] = (
            len(self._ids) - len(self._added) + added_idx[added_idx >= 0]
        )

        # Backtrack through each word: subtracting a token's length gives the end of the previous token.
        is_token_end = np.zeros(len(data), bool)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        token_ends = np.flatnonzero(is_token_end)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets), self._ids[last_tokens[token_ends]]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        clipped_ids = np.minimum(
            ids.values.fill_null(-1).to_numpy().astype(np.uint64),
            len(self._spellings) - 1,
        )
        data, offsets = flatten_bytes(self._spellings.take(clipped_ids))
        texts = to_binary_array(data, offsets[ids.offsets.to_numpy()])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def read_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a tokenizers JSON file.

    `path` defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`. The file is read on the driver and
    its lookup tables are shipped with the tasks. Unsupported options that would change the token ids,
    such as normalizers, raise ValueError.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER_FILE}"
        )
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_bytes()
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
    )
    token_bytes = {
        token: token.translate(codepoint_to_byte).encode("latin-1")
        for token in model["vocab"]
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Tokenizer(
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        [(token_bytes[left], token_bytes[right]) for left, right in merges],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize the full `text` of each row into an `ids` column, replacing any existing one.

    `ids` is an array or, if `packed`, a binary of little-endian uint32 values as used in training shards.
    Null or empty text yields no ids. Special tokens are never inserted, but any that appear in the text
    are encoded. Rows are encoded independently, so duplicates are kept and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return (
            to_binary_array(
                ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
            )
            if packed
            else ids
        )

    ids = apply_arrow_udf(
        docs.sparkSession,
        encode_batch,
        "binary" if packed else "array<int>",
        sanitize_text(),
    )
    return docs.withColumn("ids", ids)


def decode_ids(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode array or packed `ids` into a `text` column, keeping special tokens. Null decodes to empty text."""

    def decode_batch(ids: pa.Array) -> pa.Array:
        if not pa.types.is_list(ids.type):
            data, offsets = flatten_bytes(ids.fill_null(b""))
            ids = pa.ListArray.from_arrays(
                offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int64)
            )
        return tokenizer.decode(ids)

    return docs.withColumn(
        "text", apply_arrow_udf(docs.sparkSession, decode_batch, "string", "ids")
    )


def round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and the SHA-256 digests of both results."""
    tokenizer = read_tokenizer()
    encoded = encode_texts(
        read_documents(spark, data_dir), tokenizer, packed=True
    ).select("doc_id", "ids")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
