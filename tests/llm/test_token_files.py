import json
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from monthwise.llm import jobs, rans
from monthwise.llm.corpus import read_documents
from monthwise.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from monthwise.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm import slow
from tests.llm.build import EDGE_CASE_TEXTS, INVALID_ID_DOCUMENTS, corpus
from tests.support.compare import assert_rows_equal

BYTE_BPE = "byte_bpe_50k.json"


def id_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(tokenizer_json: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = TextEncoder(tokenizer_json).encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    spaces = [
        *"   \n\t\xa0\x85\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{BYTE ORDER MARK}\N{ZERO WIDTH SPACE}",
        "\r\n",
    ]
    non_spaces = [
        *"aZ'~.,!/@éİΣ漢😀\N{COMBINING ACUTE ACCENT}",
        "The",
        "'s",
        "ll",
        "12",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(spaces + non_spaces, rng.integers(14))) for _ in range(5000)
    ] + EDGE_CASE_TEXTS[1:]
    actual = encode_to_lists(
        Path(resolve_tokenizer_path(name)).read_text("utf-8"), texts
    )
    assert [[*ids, 0] for ids in actual] == slow.encode_texts(name, texts, 0)


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one\ntwo three", ""]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert encode_to_lists(json.dumps(config), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=1500))
def test_rans_block_round_trips(values):
    ids = np.array(values)
    coder = rans.RansCoder(rans.quantize_frequencies(np.bincount(ids)))
    assert coder.decode(coder.encode(ids)).tolist() == values


@pytest.fixture(scope="module")
def large_block() -> tuple:
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 1_200_001), 5000)
    coder = rans.RansCoder(rans.quantize_frequencies(np.bincount(ids)))
    return ids, coder, coder.encode(ids)


def test_compressed_size_is_within_three_percent_of_entropy(large_block):
    ids, _, block = large_block
    counts = np.unique(ids, return_counts=True)[1]
    size_bytes = len(block["words"]) + sum(
        len(checkpoint["states"]) for checkpoint in block["checkpoints"]
    )
    assert 8 * size_bytes < 1.03 * -(counts * np.log2(counts / len(ids))).sum()


def test_corruption_is_detected_and_isolated_by_checkpoints(large_block):
    ids, coder, block = large_block
    # These blocks are deliberately corrupted for the test.
    garbled, truncated = (
        {**block, "words": words}
        for words in (b"oops" + block["words"][4:], block["words"][:-400])
    )
    assert np.array_equal(
        coder.decode(garbled, 600_000, 1_100_000), ids[600_000:1_100_000]
    )
    for corrupt_block in (garbled, truncated):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(corrupt_block)


def test_token_stream_contains_all_documents_in_id_order(spark, corpus_dir, texts):
    ids = slow.encode_texts(BYTE_BPE, list(texts.values()), 2)
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        texts,
        starts,
        map(len, ids),
        (zlib.crc32(id_bytes(text_ids)) for text_ids in ids),
        strict=False,
    )
    assert_rows_equal(jobs.token_stream(spark, corpus_dir), expected)


def test_token_files_are_ordered_and_support_range_reads(
    spark, corpus_dir, texts, tmp_path
):
    write_token_files(
        read_documents(spark, corpus_dir),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE),
        70_000,
        block_ids=999,
    )
    files = sorted(tmp_path.glob("blocks/*.parquet"))
    assert [
        i
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for i in block
    ] == list(texts)
    stream = list(
        chain.from_iterable(slow.encode_texts(BYTE_BPE, list(texts.values()), 70_000))
    )
    start = len(stream) - 30_001
    stop = len(stream) - 17
    chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
    assert chunks[0].start == start
    assert b"".join(chunk.ids for chunk in chunks) == id_bytes(stream[start:stop])


@pytest.mark.parametrize("rows", [INVALID_ID_DOCUMENTS, []])
def test_duplicate_rows_null_ids_and_empty_input_round_trip(spark, tmp_path, rows):
    write_token_files(
        corpus(spark, rows), str(tmp_path), resolve_tokenizer_path(BYTE_BPE), 2
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    ids = slow.encode_texts(BYTE_BPE, [row[1] for row in rows], 2)
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert sorted(bytes(row.ids) for row in actual) == sorted(map(id_bytes, ids))
