"""Test operators on a text larger than their chunk size, placed between two short texts that repeat its suffix."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from monthwise.llm import jobs
from monthwise.llm.arrays import CHUNK_BYTES
from monthwise.sources.inputs import table_path
from tests.llm import slow
from tests.llm.build import DOCUMENT_SCHEMA, make_document, make_huge_text
from tests.support.build import make_arrow_table
from tests.support.compare import assert_rows_equal

HUGE_TEXT = make_huge_text("huge")
TEXTS = [HUGE_TEXT[-300:], HUGE_TEXT, HUGE_TEXT[-200:] + " and more"]


@pytest.fixture(scope="module")
def huge_dir(spark, tmp_path_factory) -> str:
    assert len(HUGE_TEXT) > CHUNK_BYTES
    data_dir = tmp_path_factory.mktemp("huge")
    rows = [
        make_document(n, text, "en" if n == 0 else None) for n, text in enumerate(TEXTS)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), table_path(data_dir, "documents")
    )
    return str(data_dir)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_round_trips_through_token_files(spark, huge_dir):
    expected = enumerate(
        map(checksum, slow.encode_texts("byte_bpe_50k.json", TEXTS, 2))
    )
    assert_rows_equal(
        jobs.token_stream(spark, huge_dir).select("doc_id", "ids_crc32"), expected
    )


def test_packing_includes_all_pieces(spark, huge_dir):
    documents = enumerate(slow.encode_texts("word_bpe_49k.json", TEXTS, 0))
    expected = [
        (n, pos, checksum(ids[pos : pos + 2048]))
        for n, ids in documents
        for pos in range(0, len(ids), 2048)
    ]
    assert_rows_equal(
        jobs.packed_sequences(spark, huge_dir).select("doc_id", "start", "ids_crc32"),
        expected,
    )


def test_source_mix_and_line_rules_count_all_words(spark, huge_dir):
    statistics = [(n, *slow.text_statistics(text)) for n, text in enumerate(TEXTS)]
    assert_rows_equal(
        jobs.source_mix(spark, huge_dir).select("doc_id", "size"),
        [row[:2] for row in statistics],
    )
    assert_rows_equal(
        [row[:6] for row in jobs.line_rule_verdicts(spark, huge_dir).collect()],
        statistics,
    )


def test_language_detection_scores_all_bytes(spark, huge_dir):
    coder = slow.fit_ppm_coder([TEXTS[0].encode()], 3)
    expected = [(n, coder(text.encode()) / len(text)) for n, text in enumerate(TEXTS)]
    assert_rows_equal(
        jobs.document_languages(spark, huge_dir).select("doc_id", "bits_per_byte"),
        expected,
    )


def test_digest_and_fingerprint_cover_full_text(spark, huge_dir):
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in TEXTS]
    assert_rows_equal(
        jobs.exact_duplicate_groups(spark, huge_dir).select("doc_id", "text_sha256"),
        enumerate(digests),
    )
    fingerprints = [f"{slow.simhash(text):016x}" for text in TEXTS]
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, huge_dir).select("doc_id", "fingerprint"),
        enumerate(fingerprints),
    )


def test_removes_duplicate_spans_at_end_of_text(spark, huge_dir):
    digests = [
        hashlib.sha256(kept_bytes).hexdigest()
        for _, kept_bytes in slow.remove_duplicate_spans(TEXTS, 50)
    ]
    assert_rows_equal(
        jobs.repeated_span_removal(spark, huge_dir).select("doc_id", "kept_sha256"),
        enumerate(digests),
    )
