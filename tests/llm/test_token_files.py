"""Test tokenization, Huffman coding and token file round trips."""

import heapq
import zlib
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrisk.errors import ConfigurationError, MissingInputError, WriteRejectedError
from panelrisk.llm.arrays import Ragged, lengths_to_offsets
from panelrisk.llm.huffman import HuffmanCode, compute_code_lengths
from panelrisk.llm.queries import huffman_token_files
from panelrisk.llm.token_files import read_token_files, write_token_files
from panelrisk.llm.tokens import CachingTokenizer, default_vocabulary, load_encoder
from tests.llm.samples import corpus, make_edge_case_rows, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\x85\xa0 ᠎  　\x1c\x00aZé9.'漢😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name):
    definition = Path(default_vocabulary()).with_name(name).read_text("utf-8")
    reference = Tokenizer.from_str(definition)
    caching_tokenizer = CachingTokenizer(definition, "<u2")

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
        )
    )
    def assert_same_ids(texts):
        actual = caching_tokenizer.encode(
            Ragged.from_arrow(pa.array(texts, pa.string()))
        )
        assert [row.tolist() for row in actual] == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_ids()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    choices = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(sorted(counts, reverse=True), choice)
        for choice in choices
        if sum(2.0**-bits for bits in choice) <= 1
    ]
    assert (
        lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
        and lengths @ counts == min(costs)
    )


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 3000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 25) @ counts == cost
    with pytest.raises(ConfigurationError, match="11 bits"):
        compute_code_lengths(counts, 11)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block_tokens=2)
    data, checkpoints = code.encode(Ragged(np.array([0, 1, 3, 4, 1]), np.array([0, 5])))
    assert data.values.tolist() == [
        0b10_0_110_11,
        0b1_0_000000,
    ] and checkpoints.values.tolist() == [0, 3, 9]
    assert code.decode(
        data, checkpoints.values[1:2], np.array([2])
    ).values.tolist() == [3, 4]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=40), max_size=6), st.integers(1, 9)
)
def test_encode_decode_round_trip(rows, block_tokens):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 18), block_tokens)
    ids = Ragged(
        np.array(sum(rows, []), int), lengths_to_offsets([len(row) for row in rows])
    )
    data, checkpoints = code.encode(ids)
    assert [
        row.tolist() for row in code.decode(data, checkpoints.values, ids.lengths)
    ] == rows


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "")], [(None, "a")], []],
    ids=["odd", "blank", "nameless", "none"],
)
def test_token_files_round_trip_all_rows_in_doc_id_order(
    spark, library, tmp_path, rows
):
    write_token_files(
        corpus(spark, rows),
        str(tmp_path),
        load_encoder(spark, end_id=2),
        block_tokens=64,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()

    sorted_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    files = sorted(
        tmp_path.glob("shards/*/*.parquet"),
        key=lambda file: int(file.parent.name.partition("=")[2]),
    )
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == sorted_ids
    assert [row.doc_id for row in actual] == sorted_ids


def test_write_rejects_existing_output_and_read_requires_manifest(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    with pytest.raises(WriteRejectedError):
        write_token_files(
            corpus(spark, []), str(tmp_path), load_encoder(spark, end_id=2)
        )
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))


def test_query_reports_offsets_and_checksums(spark, small, library):
    expected, start = [], 0
    for doc_id, text in sorted(read_table_rows(small.path)):
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_sorted_rows(huffman_token_files(spark, small.path))) == expected
    )
