import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthwise.llm import jobs
from monthwise.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from monthwise.llm.tokens import tokenize, resolve_tokenizer_path
from tests.llm import slow
from tests.llm.build import INVALID_ID_DOCUMENTS, corpus
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal

WORD_BPE = "word_bpe_49k.json"


def check_sequence_fills(placements) -> list[int]:
    """Assert that `(sequence_id, offset, length)` placements have no overlaps or gaps and return sorted fill levels."""
    fills = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_run_based_packing_matches_per_piece_packing(case):
    capacity, lengths = case
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in best_fit_decreasing(Counter(lengths), capacity)
        for n in range(run.stop - run.first)
    ]
    assert check_sequence_fills(placements) == slow.best_fit_decreasing(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = {length: 10**11 // length + length for length in range(1, 2049)}
    plan = list(best_fit_decreasing(counts, 2048))
    assert sum(run.stop - run.first for run in plan) == sum(counts.values())
    assert len(plan) < 20_000


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        list(best_fit_decreasing({9: 1}, 8))


def test_distributed_packing_matches_reference(spark, corpus_dir, texts):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, ids in zip(
            texts, slow.encode_texts(WORD_BPE, list(texts.values()), 0), strict=True
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    actual = jobs.packed_sequences(spark, corpus_dir).collect()
    assert_rows_equal([row[:5] for row in actual], expected)
    fills = check_sequence_fills(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert fills == slow.best_fit_decreasing([row.length for row in actual], 2048)


@pytest.mark.parametrize("rows", [INVALID_ID_DOCUMENTS, []])
def test_sequences_contain_token_ids_of_every_row(spark, rows):
    pieces_df = tokenize(
        corpus(spark, rows), resolve_tokenizer_path(WORD_BPE), 0, piece_length=32
    )
    actual = []
    for sequence in assemble_sequences(pack_pieces(pieces_df, 32)).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sum(sequence.lengths) <= 32
        parts = np.split(ids, np.cumsum(sequence.lengths)[:-1])
        actual += zip(sequence.doc_ids, (part.tolist() for part in parts), strict=True)
    encoded_rows = zip(
        rows, slow.encode_texts(WORD_BPE, [row[1] for row in rows], 0), strict=True
    )
    assert_rows_equal(
        actual,
        [
            (row[0], ids[i : i + 32])
            for row, ids in encoded_rows
            for i in range(0, len(ids), 32)
        ],
    )


def test_packing_is_deterministic_and_colocates_duplicates_only_by_chance(spark):
    pieces_df = spark.range(8000).selectExpr(
        "id % 4000 AS doc_id", "0 AS piece", "10 + id % 4 AS length"
    )
    packed_pdf = pack_pieces(pieces_df, 100).toPandas()
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(3), 100), packed_pdf.values.tolist()
    )
    assert check_sequence_fills(
        packed_pdf[["sequence_id", "offset", "length"]].values.tolist()
    )
    # Each piece shares its sequence with about 8 of the 1,999 other pieces of the same length,
    # so about 16 duplicate pairs are expected to land in the same sequence by chance.
    assert packed_pdf.duplicated(["doc_id", "sequence_id"]).sum() < 32


def test_pack_pieces_preserves_extra_columns(spark):
    schema = (
        "doc_id long, piece int, length int, first string, draw string, offset string"
    )
    packed_df = pack_pieces(
        make_df(
            spark, schema, [(1, 0, 3, "a", "b", "old"), (2, 0, 5, None, "c", "old")]
        ),
        8,
    )
    assert_rows_equal(
        packed_df, [(1, 0, 3, "a", "b", 0, 5), (2, 0, 5, None, "c", 0, 0)]
    )
