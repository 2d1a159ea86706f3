"""Test the latent space against a full SVD, and detection of benchmark leaks injected into synthetic documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.decontamination import (
    LeakRules,
    find_leaks,
    flag_contaminated,
    weighted_lcs,
)
from panelrisk.llm.latent import N_COLUMNS, fit_latent_space, hash_normalised_words
from panelrisk.llm.queries import benchmark_contamination
from panelrisk.runtime import create_local_df
from tests.llm.brute_force import find_verbatim_leaks
from tests.llm.samples import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows

ITEMS = [
    (item_id, generate_prose(1000 + item_id, 15 + item_id)) for item_id in range(45)
]


def make_benchmark(spark, items=ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def embed_in_prose(seed, passage):
    return f"{generate_prose(seed, seed % 37)} {passage} {generate_prose(5000 + seed, seed % 23)}"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=7), st.lists(st.integers(1, 4), max_size=10)
)
def test_weighted_lcs_matches_brute_force(item, text):
    def is_subsequence(words):
        text_iter = iter(text)
        return all(word in text_iter for word in words)

    expected = max(
        sum(words)
        for size in range(len(item) + 1)
        for words in combinations(item, size)
        if is_subsequence(words)
    )
    assert weighted_lcs(np.array(item), np.array(item), np.array(text)) == expected


def test_word_hashes_ignore_case_and_punctuation():
    plain_hashes, formatted_hashes = hash_normalised_words(
        pa.array(["été à 漢 字 x1", "«ÉTÉ»—À漢字, X1!"])
    )
    assert plain_hashes.tolist() == formatted_hashes.tolist() and len(plain_hashes) == 5


def test_randomised_svd_matches_full_svd(spark):
    rows = [(doc_id, generate_prose(doc_id**2 % 23, 16)) for doc_id in range(60)]
    latent_space = fit_latent_space(corpus(spark, rows), rank=8, power_iterations=1)
    matrix = np.zeros((len(rows), N_COLUMNS))
    for row, hashes in zip(
        matrix, hash_normalised_words(pa.array([text for _, text in rows]))
    ):
        np.add.at(
            row,
            hashes % N_COLUMNS,
            latent_space.weights(hashes) * np.where(hashes.astype(np.int32) < 0, -1, 1),
        )
        row /= np.linalg.norm(row)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:8]
    assert latent_space.singular_values == pytest.approx(singular_values, rel=1e-4)
    assert np.linalg.norm(matrix @ latent_space.basis, axis=0) == pytest.approx(
        singular_values, rel=1e-4
    )


def test_leak_search_has_high_recall_against_exhaustive_alignment(spark):
    verbatim_rows = [
        (item_id, embed_in_prose(item_id, text.upper())) for item_id, text in ITEMS
    ]
    edited_rows = [
        (
            100 + seed,
            embed_in_prose(
                seed, apply_random_edits(text, seed, len(text.split()) // 5)
            ),
        )
        for seed, text in ITEMS
    ]
    docs = corpus(
        spark,
        verbatim_rows
        + edited_rows
        + [(seed, generate_prose(seed, 80)) for seed in range(200, 260)],
    )
    latent_space = fit_latent_space(docs)
    leaks, exhaustive_leaks = (
        set(
            find_leaks(docs, make_benchmark(spark), rules, latent_space, part_bytes)
            .select("doc_id", "item_id")
            .collect()
        )
        for rules, part_bytes in (
            (LeakRules(), 5_000),
            (LeakRules(min_cosine=-1), 2**20),
        )
    )
    assert {(item_id, item_id) for item_id, _ in ITEMS} <= leaks <= exhaustive_leaks
    assert all(
        doc_id % 100 == item_id and doc_id < 200 for doc_id, item_id in exhaustive_leaks
    )
    assert len(exhaustive_leaks) >= 88 and len(leaks) >= 0.97 * len(exhaustive_leaks)


def test_partial_match_is_flagged_only_with_answer_or_long_verbatim_run(spark):
    words = [f"word{number}" for number in range(40)]
    paraphrase = " ".join(
        word if i % 5 < 3 else f"other{i}" for i, word in enumerate(words)
    )
    rows = [
        (1, paraphrase),
        (2, f"{paraphrase} So: Forty-two."),
        (3, " ".join(words[8:24])),
        (4, "forty two"),
    ]
    docs = corpus(
        spark, rows + [(seed, generate_prose(seed, 50)) for seed in range(10, 210)]
    )
    benchmark_df = create_local_df(
        spark,
        [(7, " ".join(words), "forty two")],
        "item_id long, text string, answer string",
    )
    actual = (
        find_leaks(docs, benchmark_df, LeakRules(min_cosine=0.3))
        .select("doc_id", "has_answer", "has_run")
        .collect()
    )
    assert_same_rows(actual, [(2, True, False), (3, False, True)])


def test_edge_case_rows_are_flagged_by_their_own_text(spark):
    contaminated_rows = [
        (None, ITEMS[3][1]),
        (14, ITEMS[3][1]),
        (30, f"{generate_prose(9, 20_000)} {ITEMS[3][1]}"),
    ]
    items = [
        *ITEMS[:5],
        (99, ITEMS[3][1]),
        (50, None),
        (51, ""),
        (52, "spam spam"),
        (None, ITEMS[9][1]),
    ]
    actual = flag_contaminated(
        corpus(spark, make_edge_case_rows() + contaminated_rows),
        make_benchmark(spark, items),
    ).collect()
    expected_clean = [
        (doc_id, False, None, None) for doc_id, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        actual,
        expected_clean + [(doc_id, True, 3, 1.0) for doc_id, _ in contaminated_rows],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(corpus(spark, []), make_benchmark(spark)).isEmpty()
    assert (
        not flag_contaminated(corpus(spark, ITEMS[:1]), make_benchmark(spark, []))
        .first()
        .contaminated
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample):
    rows = read_table_rows(sample.path)
    actual = benchmark_contamination(spark, sample.path).collect()
    expected = find_verbatim_leaks(
        rows, read_table_rows(sample.path, "benchmark", ["item_id", "text"])
    )
    assert (
        len(actual) == len(rows)
        and expected
        and {row.doc_id for row in actual if row.contaminated} == expected
    )
