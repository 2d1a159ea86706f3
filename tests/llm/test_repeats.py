"""Test byte- and passage-level deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm import queries, queries_sql, repeats
from panelrisk.llm.arrays import Ragged, lengths_to_offsets
from panelrisk.llm.census import BLOCK_BYTES_SETTING
from panelrisk.llm.phrase_dedup import (
    locate_passages,
    find_repeated_passages,
    remove_repeated_passages,
)
from panelrisk.llm.suffix_dedup import (
    longest_previous_factors,
    previous_smaller,
    remove_repeated_bytes,
)
from tests import support
from tests.llm.brute_force import bytes_of, remove_duplicate_spans, words_of
from tests.llm.samples import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)


def make_skewed_rows():
    """Build rows where a third are near-duplicates of one text and another third share a line."""
    base_text = generate_prose(0, 200)
    shared_line = generate_prose(1, 55)
    texts = [apply_random_edits(base_text, seed, seed % 3) for seed in range(100)]
    texts += [
        f"{generate_prose(seed, 9)} {shared_line} {generate_prose(-seed, 9)}"
        for seed in range(2, 102)
    ]
    texts += [generate_prose(seed, 60) for seed in range(200, 300)]
    return list(zip(random.Random(0).sample(range(1000), 300), texts))


def make_two_letter_rows():
    rng = random.Random(1)
    return [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(30))))
        for _ in range(50)
    ]


CASES = {
    "odd": (make_edge_case_rows(), 50),
    "none": ([], 50),
    "crowded": (make_skewed_rows(), 50),
    "overlapping": (make_two_letter_rows(), 9),
    "single symbols": ([(2, "a b"), (1, "b c"), (3, "d")], 1),
}


@pytest.fixture
def tiny_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_GROUP_BYTES", 8_000)
    with support.settings(spark, {BLOCK_BYTES_SETTING: "20000"}):
        yield


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=70))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"abc" * 4]), max_size=25).map(
        b"".join
    ),
    st.integers(1, 20),
)
def test_longest_previous_factors_and_their_sources(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    factors, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, depth
    )
    for start in starts:
        prefix_lengths = [
            len(commonprefix([data[start:][:depth], data[prev_start:]]))
            for prev_start in range(start)
        ]
        assert factors[start] == max(prefix_lengths, default=0)
        assert (
            prefix_lengths[sources[start]] == factors[start]
            if factors[start]
            else sources[start] == start
        )


def test_passages_end_at_divergence_and_all_occurrences_are_located():
    texts = [
        [1, 2, 3, 4, 5, 6],
        [9, 1, 2, 3, 4, 5, 6],
        [4, 5, 6, 7, 4, 5],
        [6, 8, 8, 8, 8, 8],
    ]
    words = Ragged(
        np.array(sum(texts, [])), lengths_to_offsets([len(text) for text in texts])
    )
    starts, sizes = find_repeated_passages(words, np.arange(4), length=3)
    passages = [
        words.values[start:][:size].tolist() for start, size in zip(starts, sizes)
    ]
    actual = [
        (passages[passage_idx], position)
        for passage_idx, position in zip(*locate_passages(words, starts, sizes))
    ]
    prefix, suffix = [1, 2, 3, 4, 5], [4, 5, 6]
    assert sorted(actual) == [
        (prefix, 0),
        (prefix, 7),
        (suffix, 3),
        (suffix, 10),
        (suffix, 13),
    ]


@pytest.mark.parametrize("case", CASES)
def test_byte_deduplication_keeps_first_occurrence(spark, tiny_shards, case):
    rows, length = CASES[case]
    expected = [
        (doc_id, len(data), len(data) - len(deduped), spans, bytes(deduped))
        for doc_id, data, spans, deduped in remove_duplicate_spans(
            rows, bytes_of, length
        )
    ]
    actual = remove_repeated_bytes(corpus(spark, rows), length).collect()
    support.assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), row.kept) for row in actual], expected
    )


@pytest.mark.parametrize("case", CASES)
def test_passage_deduplication_keeps_first_occurrence(spark, tiny_shards, case):
    rows, length = CASES[case]
    expected = [
        (doc_id, len(words), len(words) - len(deduped), spans, " ".join(deduped))
        for doc_id, words, spans, deduped in remove_duplicate_spans(
            rows, words_of, length
        )
    ]
    actual = remove_repeated_passages(corpus(spark, rows), length).collect()
    support.assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), row.text) for row in actual], expected
    )


def test_queries_report_counts_and_digests(spark, small):
    rows = read_table_rows(small.path)
    expected_byte_rows = [
        (
            doc_id,
            len(data),
            len(data) - len(deduped),
            len(spans),
            sha256(bytes(deduped)).hexdigest(),
        )
        for doc_id, data, spans, deduped in remove_duplicate_spans(rows, bytes_of, 50)
    ]
    expected_word_rows = [
        (
            doc_id,
            len(words),
            len(words) - len(deduped),
            sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for doc_id, words, _, deduped in remove_duplicate_spans(rows, words_of, 50)
    ]
    for query, expected in (
        (queries.repeated_bytes, expected_byte_rows),
        (queries.repeated_passages, expected_word_rows),
    ):
        actual_df = query(spark, small.path)
        support.assert_same_rows(actual_df.collect(), expected)
        support.assert_matches_sql(
            actual_df, getattr(queries_sql, query.__name__.upper()), small.path
        )
