"""Test sequence packing plans, and check packed token ids against the reference tokenizer."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrisk.llm.packing import assemble_sequences, pack_documents
from panelrisk.llm.packing_plan import best_fit_decreasing, plan_packing
from panelrisk.llm.queries import packed_pieces
from panelrisk.llm.tokens import default_vocabulary, load_encoder
from tests.llm.samples import corpus, make_edge_case_rows, read_table_rows
from tests.support import force_multi_partition_shuffles, collect_sorted_rows


def n_sequences(patterns):
    return sum(pattern.n_sequences for pattern in patterns)


def assert_patterns_match_counts(patterns, counts):
    packed_counts = np.zeros_like(counts)
    for runs, n_repeats in patterns:
        assert n_repeats > 0 and 0 < sum(
            length * n_pieces for length, n_pieces in runs
        ) < len(counts)
        for length, n_pieces in runs:
            packed_counts[length] += n_pieces * n_repeats
    assert packed_counts.tolist() == counts.tolist()


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece_index, max(end - capacity, 0), tuple(
                ids[max(end - capacity, 0) : end]
            )


def assert_contiguous(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=40),
    st.integers(1, 12),
)
def test_plan_packs_every_piece_exactly_once(counts, n_groups):
    counts = np.array([0, *counts])
    assert_patterns_match_counts(
        plan_packing(counts, n_groups, small_share=0.2), counts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        bin_loads = sorted([*filter(None, bin_loads), 0], reverse=True)
        bin_loads[
            next(i for i, load in enumerate(bin_loads) if load + length <= 30)
        ] += length
    patterns = best_fit_decreasing([], np.bincount(lengths, minlength=31))
    actual = [
        sum(length * n_pieces for length, n_pieces in runs)
        for runs, n_repeats in patterns
        for _ in range(n_repeats)
    ]
    assert sorted(actual) == sorted(filter(None, bin_loads))


def test_plan_reaches_optimum_where_best_fit_does_not():
    counts = np.bincount(
        [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200, minlength=1001
    )
    assert (
        n_sequences(best_fit_decreasing([], counts)),
        n_sequences(plan_packing(counts, 5, small_share=0.1)),
    ) == (1100, 900)


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    counts = (
        np.bincount(
            np.random.default_rng(0).lognormal(6.5, 1, 10**6).astype(int) % 2048 + 1
        )
        * 10_000
    )
    patterns = plan_packing(counts, n_groups=512, small_share=0.25)
    assert_patterns_match_counts(patterns, counts)
    assert (
        n_sequences(patterns) < 1.002 * (counts @ np.arange(2049)) / 2048
        and len(patterns) < 10_000
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_packing_preserves_all_tokens_and_is_independent_of_partitioning(spark, rows):
    docs = corpus(spark, rows)
    encoder = load_encoder(spark, end_id=0)
    packed_df = pack_documents(docs, encoder, capacity=256)
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    piece_tokens = [
        np.frombuffer(sequences[row.sequence_id], encoder.dtype)[row.offset :][
            : row.length
        ]
        for row in pieces
    ]
    actual = Counter(
        (*row[:3], tuple(ids.tolist())) for row, ids in zip(pieces, piece_tokens)
    )
    assert actual == Counter(expected_pieces(rows, 256))
    assert_contiguous(pieces, 256)
    with force_multi_partition_shuffles(spark):
        assert collect_sorted_rows(
            pack_documents(docs.repartition(5), encoder, capacity=256)
        ) == collect_sorted_rows(packed_df)


def test_query_reports_checksums_and_packs_near_lower_bound(spark, small):
    pieces = packed_pieces(spark, small.path).collect()
    expected = expected_pieces(read_table_rows(small.path), 2048)
    assert {row[:5] for row in pieces} == {
        (*key, len(ids), zlib.crc32(np.array(ids, "<u4"))) for *key, ids in expected
    }
    assert_contiguous(pieces, 2048)
    assert (
        len({row.sequence_id for row in pieces})
        <= sum(row.length for row in pieces) / 2048 + 2
    )
