"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrisk.llm.personal_data import (
    DETECTORS,
    detect_pii,
    find_spans,
    mask_pii,
    mask_spans,
)
from panelrisk.llm.queries import personal_data_spans
from panelrisk.llm.transducers import normalise
from tests.llm.brute_force import find_plain_identifiers
from tests.llm.samples import corpus, make_edge_case_rows, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *"@.-_+ ()a10é​",
    "255",
    "256",
    ".1",
    "b.c",
    "4111 1111 ",
    "1111",
    " dot ",
    "[at]",
    "two ",
    "＠",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_plain_pii_matches_reference_regexes_and_offsets_are_monotonic(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_plain_identifiers(text)
    normalised = normalise(text)
    offsets = [
        offset
        for i in range(len(normalised.text))
        for offset in normalised.source_span(i, i + 1)
    ]
    assert [0, *offsets, len(text)] == sorted([0, *offsets, len(text)])


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)example(.)org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo AT example.org"),
        ("email", "jo @ example . org"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jоe@exаmple.org"),
        ("email", "jo​@exam­ple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–1111"),
        ("phone", "Plus one two zero two five five five zero one zero nine"),
        ("phone", "+49 drei null fünf fünf fünf 0100"),
    ],
)
def test_obfuscated_pii_maps_back_to_source_offsets(kind, disguise):
    text = f"😀 İ​ (at) six seven; write: {disguise}; thanks"
    spans = find_spans(text)
    assert [
        (span.kind, text[span.start : span.end]) for span in spans if span.disguised
    ] == [(kind, disguise)]
    assert mask_spans(text, spans) == text.replace(disguise, f"[{kind.upper()}]")


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "at this point in time",
        "one or two, then three",
        "un 4111111111111112",
        "v1.2.3 at 4.5",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "@", "a@", "1.", "+1(", " ", "one ", " at a"]
)
def test_long_repetitive_text_is_fully_scanned_in_linear_time(unit):
    text = unit * 100_000 + "; jo@example.org"
    assert ("email", len(text) - 14, len(text), False) in find_spans(text)


def test_preserves_edge_case_rows_and_other_columns(spark):
    rows = [*make_edge_case_rows(), (None, "ask jo@example.org")]
    docs = corpus(spark, rows)
    assert collect_sorted_rows(mask_pii(docs)) == collect_sorted_rows(
        docs.replace("ask jo@example.org", "ask [EMAIL]")
    )
    actual = (
        detect_pii(docs.withColumnRenamed("kept", "pii_spans"))
        .select("pii_spans")
        .collect()
    )
    assert [row.pii_spans for row in actual] == [[]] * len(make_edge_case_rows()) + [
        [("email", 4, 18, False)]
    ]
    assert detect_pii(corpus(spark, [])).isEmpty()


def test_query_returns_pii_spans_for_sample_documents(spark, sample):
    expected = []
    for doc_id, text in read_table_rows(sample.path):
        spans = find_plain_identifiers(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in DETECTORS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert_same_rows(personal_data_spans(spark, sample.path).collect(), expected)
