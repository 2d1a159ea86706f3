"""Test the prefix-tree similarity join and connected components against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.arrays import Ragged, lengths_to_offsets
from panelrisk.llm.components import connected_components
from panelrisk.llm.near_duplicates import group_near_duplicates
from panelrisk.llm.prefix_tree import build_tree, find_similar_sets
from panelrisk.llm.queries import near_duplicate_groups
from panelrisk.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from panelrisk.runtime import create_local_df, materialize
from tests.llm import brute_force
from tests.llm.samples import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    force_multi_partition_shuffles,
)


def make_near_duplicate_rows():
    """Build rows around the similarity threshold.

    Includes variants of one text, a chain of cumulative edits, truncated copies and exact duplicates.
    """
    base_text = generate_prose(0, 150)
    edit_chain = [generate_prose(1, 120)]
    for seed in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 1 + seed % 3))
    texts = (
        [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(150)]
        + edit_chain
        + edit_chain[:3] * 10
    )
    texts += [" ".join(base_text.split(" ")[start:]) for start in range(5, 100, 9)] + [
        generate_prose(seed, 40) for seed in range(9, 50)
    ]
    return list(zip(random.Random(0).sample(range(5000), len(texts)), texts))


def make_short_text_rows():
    rng = random.Random(2)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(1, 9))))
        for doc_id in range(150)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.integers(1, 100),
)
def test_prefix_tree_finds_exactly_the_pairs_meeting_jaccard_threshold(
    set_specs, percent
):
    token_sets = [tokens for tokens, _ in set_specs]
    sizes = np.array([len(tokens) + n_unshared for tokens, n_unshared in set_specs])
    ragged_sets = Ragged(
        np.concatenate([sorted(tokens) for tokens in token_sets]),
        lengths_to_offsets([len(tokens) for tokens in token_sets]),
    )
    actual = {
        (a, b)
        for a, probes in find_similar_sets(
            build_tree(ragged_sets, sizes), ragged_sets, sizes, 10, percent
        )
        for b in probes
    }
    overlaps = {
        (a, b): len(left & right)
        for a, left in enumerate(token_sets)
        for b, right in enumerate(token_sets)
    }
    assert actual == {
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (sizes[a] + sizes[b] - n)
    }


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(1000), 24)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(4800, 5300)),
        (7000, 7000),
    ]
    find_root = brute_force.find_connected_components(edges)
    with force_multi_partition_shuffles(spark):
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), materialize
        ).collect()
    assert_same_rows(
        actual,
        {
            (node, find_root(node))
            for edge in edges
            for node in edge
            if find_root(node) != node
        },
    )


@pytest.mark.parametrize(
    ("rows", "width", "percent", "cell_weight"),
    [
        (make_edge_case_rows(), 4, 85, 400_000),
        ([], 4, 85, 400_000),
        (make_near_duplicate_rows(), 4, 85, 12_000),
        (make_short_text_rows(), 1, 60, 12_000),
    ],
    ids=["odd", "none", "families", "few words"],
)
def test_groups_match_brute_force(spark, rows, width, percent, cell_weight):
    actual = group_near_duplicates(
        corpus(spark, rows), width, percent, cell_weight
    ).collect()
    assert_same_rows(
        actual, brute_force.find_near_duplicate_groups(rows, width, percent)
    )


def test_query_matches_brute_force_and_sql_on_sample_documents(spark, sample):
    groups_df = near_duplicate_groups(spark, sample.path)
    assert_same_rows(
        groups_df.collect(),
        brute_force.find_near_duplicate_groups(read_table_rows(sample.path), 4, 85),
    )
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS, sample.path)
