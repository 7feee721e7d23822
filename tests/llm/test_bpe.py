from __future__ import annotations

import os
import struct
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.bpe import Vocabulary, decode, encode
from blotter.llm.frames import read_corpus
from blotter.llm.lexicon import encode_varints, decode_varints
from blotter.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset, configured, get_physical_plan, sample_dir

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u180e\u200b\ufeff\x00'!<|",
    *"aZé²٣7中😀\u0301",
    "'s",
    "'ll",
    "'S",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    rng = Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    chars = [
        chr(code_point)
        for code_point in range(0, 0x34000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += ["'s".join(chars[i : i + 500]) for i in range(0, len(chars), 500)] + [
        "!" * 50_000,
        " " * 50_000 + "a",
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}):
        encoded_df = encode(documents(spark, texts), vocabulary)
        token_ids = encoded_df.toArrow().sort_by("doc_id")["ids"].to_pylist()
        decoded_texts = (
            decode(encoded_df, vocabulary)
            .toArrow()
            .sort_by("doc_id")["text"]
            .to_pylist()
        )
    assert [
        text
        for text, ids in zip(texts, token_ids)
        if ids != library.encode(text, add_special_tokens=False).ids
    ] == []
    assert decoded_texts == texts


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = Random(5)
    id_lists = [
        [rng.choice([rng.randrange(400), 50256, 60000]) for _ in range(i % 9)]
        for i in range(500)
    ]
    ids_df = spark.createDataFrame(
        [*enumerate(id_lists), (500, None), (501, [None, 64])],
        "number int, ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert to_multiset(decode(ids_df, vocabulary)) == to_multiset(
        enumerate([*expected, "", "a"])
    )


def test_sample_corpus_checksums_match_reference_tokenizer(spark, library):
    expected = []
    for row in read_corpus(spark, sample_dir("sf0.001")).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(token_round_trip(spark, sample_dir("sf0.001"))) == to_multiset(
        expected
    )


def test_shuffles_only_words_and_token_ids(spark, vocabulary):
    plan = get_physical_plan(
        decode(encode(documents(spark, ["a b"]), vocabulary), vocabulary)
    )
    assert plan.count(
        "Exchange hashpartitioning"
    ) == 2 and not spark.catalog.listTables(pattern="blotter*")


def test_varint_round_trip():
    values = np.array([0, 127, 128, 16383, 16384, 2**31 - 1])
    assert decode_varints(
        encode_varints(values, np.array([0, 0, 6, 6]))
    ).to_pylist() == [[], values.tolist(), []]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary("word_bpe_49k.json")


def test_edge_cases(odd_docs, no_docs, vocabulary, library):
    encoded_df = encode(odd_docs, vocabulary)
    expected = (
        (row[0], tuple(library.encode(row[1] or "").ids)) for row in EDGE_CASE_ROWS
    )
    assert to_multiset(
        (row.doc_id, tuple(row.ids)) for row in encoded_df.collect()
    ) == to_multiset(expected)
    expected_df = odd_docs.fillna("", ["text"]).drop("ids")
    assert to_multiset(
        decode(encoded_df, vocabulary).select(expected_df.columns)
    ) == to_multiset(expected_df)
    assert decode(encode(no_docs.select("text"), vocabulary), vocabulary).isEmpty()
