import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playgauge.llm import token_files
from playgauge.llm.pieces import resolve_tokenizer_path
from playgauge.llm.queries import token_stream
from playgauge.llm.rans import RansCoder, CorruptBlockError
from playgauge.llm.token_files import TokenFiles
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_ids(path):
    reference_tokenizer = Tokenizer.from_file(str(path))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def skewed():
    symbols = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    return symbols, RansCoder.from_counts(np.bincount(symbols, minlength=50_001))


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_decodes_block_ranges_from_checkpoints(skewed, size):
    symbols = np.append(skewed[0][:size], [50_000] * (size > 1)).astype(int)
    coder = skewed[1]
    stream, checkpoints = coder.encode(symbols, max_lanes=3)
    for start, stop in [(0, len(symbols)), (size // 3, size // 2)]:
        np.testing.assert_array_equal(
            coder.decode(stream, checkpoints, start, stop), symbols[start:stop]
        )


def test_encoded_block_size_is_close_to_entropy(skewed):
    symbols, coder = skewed
    stream, checkpoints = coder.encode(symbols)
    entropy_bytes = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum() / 8
    assert (
        len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.04 * entropy_bytes
    )


def test_corruption_is_detected_and_isolated_to_its_segment(skewed):
    symbols, coder = skewed[0][:10_000], skewed[1]
    stream, checkpoints = coder.encode(symbols, max_lanes=8)
    # Deliberately corrupt the stream by flipping bits or truncating it.
    flipped = bytes([stream[0] ^ 0xFF, stream[1] ^ 0xFF]) + stream[2:]
    truncated = stream[:-40]
    for corrupt_stream, corrupt_index, intact_index in [
        (flipped, 0, 1),
        (truncated, -1, 1),
    ]:
        with pytest.raises(CorruptBlockError):
            coder.decode_segment(corrupt_stream, checkpoints[corrupt_index])
        np.testing.assert_array_equal(
            coder.decode_segment(corrupt_stream, checkpoints[intact_index]),
            symbols[2048:4096],
        )


def test_piecewise_tokenization_matches_whole_text_tokenization(path, library_ids):
    tokenizer = token_files._Tokenizer(path.read_text())
    edge_case_fragments = st.lists(
        st.sampled_from(
            [
                *"ab1.é ß\n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000",
                "  ",
                "'s",
                "<|endoftext|>",
            ]
        )
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.text() | edge_case_fragments.map("".join), min_size=1, max_size=4)
    )
    def assert_matches_reference(texts):
        assert [
            ids
            for batch in tokenizer.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ] == list(map(library_ids, texts))

    assert_matches_reference()


def test_token_files_round_trip_in_id_order_and_support_range_reads(
    spark, tmp_path, path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        "x" * 20_000,
        *[generate_text(seed, 80) for seed in range(40)],
    ]
    doc_ids = [None, *range(len(texts) - 1, 0, -1)]
    docs = documents(spark, [*texts, texts[4]], [*doc_ids, doc_ids[4]]).withColumns(
        {"parcel": lit(1), "start": lit(1)}
    )
    files = TokenFiles(spark, str(tmp_path))
    files.write(docs, path, end_id=70_000, block_tokens=1000)

    actual = files.read().orderBy("start").collect()
    offset = 0
    for row, (doc_id, text) in zip(
        actual, docs.orderBy("doc_id").select("doc_id", "text").collect(), strict=True
    ):
        expected = [*library_ids(text), 70_000]
        assert (
            row[:3] == (doc_id, offset, len(expected))
            and np.frombuffer(row["ids"], "<u4").tolist() == expected
        )
        offset += len(expected)
    assert (
        files.blocks().count() > 5
        and json.loads((tmp_path / "header.json").read_text())["part_starts"][-1]
        == offset
    )
    assert (
        files.read(actual[3]["start"], actual[20]["start"] - 1)
        .orderBy("start")
        .collect()
        == actual[3:20]
    )


def test_falls_back_to_whole_texts_when_tokenizer_cannot_split_on_spaces():
    tokenizer = token_files._Tokenizer(
        resolve_tokenizer_path("word_bpe_49k.json").read_text()
    )
    (actual,) = tokenizer.encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert actual.to_pylist() == [
        tokenizer.library.encode(text).ids for text in EDGE_CASE_TEXTS[1:]
    ]


@pytest.mark.parametrize("texts", [[None, "Some words."], []])
def test_report_lists_token_offsets_counts_and_checksums(
    spark, tmp_path, library_ids, texts
):
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    tokenized_docs = [np.array([*library_ids(text), 0], "<u4") for text in texts]
    expected = [
        (doc_id, doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in enumerate(tokenized_docs)
    ]
    assert sorted(token_stream(spark, str(tmp_path)).collect()) == expected
