"""Test byte-pair encoding against the ``tokenizers`` library and a naive merge loop."""

import hashlib
import json
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacegrid.llm import jobs
from pacegrid.llm.bpe import BytePairCodec, apply_merges, get_tokenizer_path
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import DOCS_SCHEMA, get_physical_plan, prose, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows

# Synthetic texts that exercise casing, normalization, whitespace and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's ΟΔΟΣ İstanbul STRASSE ß é ́ ǅ 12.5% we'LL 'sx a꟎b aꟜb",
    "a\x1cb \x1f\x85c\xa0  d ​﻿\x00 \r\n\r\n  e   ",
    "<|endoftext|>x<|ENDOFTEXT|> <|startoftext|><|endoftext|",
    "日本語 👩‍👩‍👧 한국어 한",
    "a  \n ".join(map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x300)])),
    "a" * 100_000,
    prose(1, 50_000),
    "twice",
    "twice",
]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30))
def test_apply_merges_matches_naive_implementation(symbols):
    pairs = [(0, 0), (0, 1), (3, 3), (1, 2), (4, 2), (3, 4), (2, 2), (5, 0)]
    merges = {pair: (rank, rank + 3) for rank, pair in enumerate(pairs)}
    word = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(zip(word, word[1:])) if p in merges
    ]:
        (_, merged_id), i = min(candidates)
        word[i : i + 2] = [merged_id]
    assert apply_merges(symbols, merges) == word


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_matches_reference_tokenizer_on_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[2:7]))) + [" "] * 12
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    path = get_tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    codec = BytePairCodec(spark, path)
    docs_df = create_local_df(spark, enumerate(texts), DOCS_SCHEMA).selectExpr(
        "*", "0 as token_ids"
    )
    encoded_df = docs_df.withColumn("token_ids", codec.encode("text"))
    for doc_id, token_ids, decoded in sorted_rows(
        encoded_df.select("doc_id", "token_ids", codec.decode("token_ids"))
    ):
        assert (
            token_ids
            == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == reference.decode(token_ids, skip_special_tokens=False)
        assert reference.decoder is None or decoded == (texts[doc_id] or "")


def test_token_digests_match_reference_on_sample_documents(spark, sample_tables):
    reference = Tokenizer.from_file(get_tokenizer_path(jobs.VOCABULARY_FILE))
    expected = []
    for doc_id, text in read_parquet_rows(sample_tables, "documents", "doc_id", "text"):
        token_ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(token_ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(x).hexdigest() for x in (packed, decoded)),
            )
        )
    result_df = jobs.token_digests(spark, sample_tables)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows_equal(sorted_rows(result_df), expected)


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    codec = BytePairCodec(spark, get_tokenizer_path(jobs.VOCABULARY_FILE))
    ids_df = create_local_df(
        spark, enumerate([None, [], [0, None, -5, 10**6, 1]]), "n int, ids array<int>"
    )
    assert sorted_rows(ids_df.select("n", codec.decode("ids"))) == [
        (0, ""),
        (1, ""),
        (2, '! "'),
    ]
    assert (
        create_local_df(spark, [], DOCS_SCHEMA)
        .select(codec.round_trip("text"))
        .collect()
        == []
    )


def test_rejects_unsupported_options(spark, tmp_path):
    spec = {
        "model": {"dropout": 0.1},
        "added_tokens": [],
        "normalizer": None,
        "decoder": None,
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(spark, tmp_path / "other.json")
