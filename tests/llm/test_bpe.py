import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playgauge.llm import bpe
from playgauge.llm.merge_trees import MergeTable
from playgauge.llm.pieces import resolve_tokenizer_path
from playgauge.llm.queries import byte_pair_digests
from playgauge.operators.rows import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, values


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def reference_bpe_merge(word, merges):
    symbols = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:], strict=False))
        if pair in merges
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@pytest.mark.parametrize("count", [0, 5, 500])
def test_merge_table_matches_reference_bpe(count):
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "aa"),
        ("a", "b"),
        ("ba", "b"),
        ("aa", "a"),
        ("b", "aa"),
    ]
    tokens = ["a", "b", "c", *map("".join, merges)]
    rng = random.Random(count)
    words = ["".join(rng.choices("aaabbc", k=rng.randint(1, 40))) for _ in range(count)]
    symbols = np.array(list(map(tokens.index, "".join(words))), int)
    lengths = np.array(list(map(len, words)), int)
    actual = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    ).apply(symbols, lengths)
    assert [[tokens[token_id] for token_id in ids] for ids in actual.to_pylist()] == [
        reference_bpe_merge(word, merges) for word in words
    ]


def test_encode_and_decode_match_reference_tokenizer(path, library):
    vocabulary = bpe._Vocabulary(path.read_text())
    edge_case_strategy = st.lists(
        st.sampled_from([*"aZ1.É ß\n\u0301Σİ\u2003", "'s", "'LL", "<|endoftext|>"])
    ).map("".join)

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.text() | edge_case_strategy, min_size=1, max_size=4))
    def check_generated_texts(texts):
        assert_matches_reference(texts)

    def assert_matches_reference(texts):
        (encoded,) = vocabulary.encode(pa.array(texts))
        assert encoded.to_pylist() == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert vocabulary.decode(encoded).to_pylist() == library.decode_batch(
            encoded.to_pylist(), skip_special_tokens=False
        )

    check_generated_texts()
    assert_matches_reference(
        [
            f"a{chr(codepoint)}b {chr(codepoint)}{chr(codepoint)}.{chr(codepoint)}1"
            for codepoint in range(0x250)
        ]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(0, 100_000),
            generate_text(1, 4000).replace(" ", ""),
        ],
        [],
    ],
)
def test_byte_pair_digests_match_reference_tokenizer(spark, tmp_path, library, texts):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents(spark, texts).withColumn("result", lit(0)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in enumerate(encoded)
    ]
    assert sorted(byte_pair_digests(spark, str(tmp_path)).collect()) == expected


def test_encode_and_decode_work_as_separate_expressions(spark, path):
    codec = bpe.BytePairCodec(spark, path)
    assert values(documents(spark, ["A cat", None]), codec.decode(codec.encode())) == [
        "a</w> cat</w>",
        "",
    ]
    invalid_ids_df = create_literal_df(
        spark, enumerate([None, [None, -1, 320, 10**6]]), "doc_id long, ids array<int>"
    )
    assert values(invalid_ids_df, codec.decode("ids")) == ["", "a</w>"]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="end-of-word"):
        bpe.BytePairCodec(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
