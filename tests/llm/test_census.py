"""Test distributed key frequency counts against a local count, using both direct and relayed shuffles."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest

from panelrisk.llm.arrays import Ragged
from panelrisk.llm.census import (
    BLOCK_BYTES_SETTING,
    partition_into_blocks,
    map_blocks_with_frequencies,
)
from panelrisk.llm.execution import select_keyed_texts
from panelrisk.llm.words import word_hashes
from tests.llm.samples import corpus
from tests.support import executed_plan, settings


@pytest.mark.parametrize(
    ("block_bytes", "n_shuffles"),
    [("1000000", 3), ("1500", 5)],
    ids=["direct", "relayed"],
)
def test_each_key_gets_its_frequency_and_a_single_owner(spark, block_bytes, n_shuffles):
    rng = random.Random(0)
    random_texts = (" ".join(map(str, rng.sample(range(9000), 20))) for _ in range(300))
    rows = [
        (doc_id, f"hot a{doc_id // 2} b{doc_id // 2} {text}")
        for doc_id, text in enumerate(random_texts)
    ]

    def extract_keys(block):
        hashes = word_hashes(Ragged.from_arrow(block["text"]))
        return SimpleNamespace(keys=hashes.values, holders=hashes.owners())

    def emit_frequencies(block, block_keys, frequencies):
        yield block["doc_id"].take(block_keys.holders), block_keys.keys.view(
            np.int64
        ), *frequencies

    with settings(spark, {BLOCK_BYTES_SETTING: block_bytes}):
        blocks = partition_into_blocks(
            select_keyed_texts(corpus(spark, [*rows, (-1, None)]))
        )
        frequencies_df = map_blocks_with_frequencies(
            blocks,
            extract_keys,
            emit_frequencies,
            "doc_id long, key long, n long, owner long",
            keys_per_byte=1 / 6,
        )
    actual = frequencies_df.collect()
    doc_ids_by_key = defaultdict(set)
    owners_by_doc_ids = defaultdict(set)
    key_counts = Counter(row.key for row in actual)
    assert len(actual) == 300 * 23 and all(
        row.n == (key_counts[row.key] > 1) * key_counts[row.key] for row in actual
    )
    for row in actual:
        doc_ids_by_key[row.key].add(row.doc_id)
    for row in actual:
        owners_by_doc_ids[frozenset(doc_ids_by_key[row.key])].add(row.owner)
    assert all(
        len(owners) == 1 and (owners == {0}) == (len(doc_ids) == 1)
        for doc_ids, owners in owners_by_doc_ids.items()
    )
    assert (
        executed_plan(frequencies_df)
        .split("== Initial Plan ==")[0]
        .count("- Exchange ")
        == n_shuffles
    )
