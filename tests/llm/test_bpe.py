"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import sys

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cabtally.llm import last_tokens
from cabtally.llm.bpe import decode_ids, encode_texts, read_tokenizer, round_trip_query
from cabtally.llm.tables import read_documents
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"' \n\t\x1c\x85 　stremvldS1²é漢!<",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def assert_same_ids(tokenizer, reference_tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    for text, ids, expected in zip(
        texts,
        encoded.to_pylist(),
        reference_tokenizer.encode_batch(texts, add_special_tokens=False),
    ):
        assert ids == expected.ids, text[:200]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=8,
    )
)
def test_encodes_whitespace_apostrophes_and_special_tokens(
    tokenizer, library_tokenizer, texts
):
    assert_same_ids(tokenizer, library_tokenizer, texts)


def test_encodes_characters_across_unicode_range(tokenizer, library_tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 61),
    ]
    assert_same_ids(
        tokenizer,
        library_tokenizer,
        [f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points],
    )


@pytest.mark.parametrize("fewest_together", [1, 10**9], ids=["together", "one by one"])
@pytest.mark.parametrize("seed", range(4))
def test_random_merge_order_matches_reference(
    monkeypatch, tmp_path, seed, fewest_together
):
    monkeypatch.setattr(last_tokens, "FEWEST_TOGETHER", fewest_together)
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 60:
        left, right = rng.choices(tokens, k=2)
        if len(left + right) < 7 and left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = sorted({*tokenizers.pre_tokenizers.ByteLevel.alphabet(), *tokens})
    reference_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: i for i, token in enumerate(vocab)}, merges)
    )
    reference_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    reference_tokenizer.save(f"{tmp_path}/made_up.json")
    texts = ["".join(rng.choices("aabc", k=rng.randrange(30))) for _ in range(500)]
    assert_same_ids(
        read_tokenizer(f"{tmp_path}/made_up.json"), reference_tokenizer, texts + tokens
    )


def test_encodes_very_long_words_and_character_runs(tokenizer, library_tokenizer):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=50_000))
    assert_same_ids(
        tokenizer,
        library_tokenizer,
        [long_word, "a" * 30_001, "-" * 9_999, " " * 20_000 + "x", "漢" * 5000],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, small_batches, packed):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "long text " * 50_000),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows), "ids"), tokenizer, packed
    ).drop("text")
    assert_same_rows(
        decode_ids(encoded_df, tokenizer).drop("ids"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library_tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 50_257, 10**6], k=rng.randrange(8))
        for _ in range(500)
    ]
    ids_df = spark.createDataFrame(
        zip([*id_lists, None, [None, -1, 64]]), "ids array<int>"
    )
    expected = [
        *library_tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]
    assert [row.text for row in decode_ids(ids_df, tokenizer).collect()] == expected


def test_sample_corpus_digests_match_reference(spark, medium_dir, library_tokenizer):
    expected = []
    for row in read_documents(spark, medium_dir).collect():
        ids = library_tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(round_trip_query(spark, medium_dir), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
