"""Test the byte-level CNN's gradients and its language identification accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from panelrisk.llm.arrays import Ragged
from panelrisk.llm.convnet import (
    PADDING_BYTE,
    WINDOW_BYTES,
    ByteConvNet,
    split_into_windows,
    train_network,
)
from panelrisk.llm.language import fit_language_model, identify_languages
from panelrisk.llm.queries import predicted_languages
from panelrisk.runtime import create_local_df
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_prose(seed, 60, lang), lang)
        for seed in range(40)
        for lang in ("en", "ru")
    ]
    rows += [
        (generate_prose(0, 300, "fi"), "fi"),
        (None, "de"),
        ("123", "de"),
        (generate_prose(0, 9), None),
    ]
    return create_local_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_windows=90, steps=150)


def test_windows_cover_every_byte_once():
    texts = Ragged.from_arrow(pa.array([text for _, text in make_edge_case_rows()]))
    windows, row_indices = split_into_windows(texts)
    assert np.array_equal(windows[windows != PADDING_BYTE], texts.values)
    assert np.array_equal(
        row_indices.repeat((windows != PADDING_BYTE).sum(axis=1)), texts.owners()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 250, (6, WINDOW_BYTES), np.uint8)
    labels = np.arange(6) % 3
    network = ByteConvNet(
        *(
            weights.astype(float)
            for weights in train_network(windows, labels, 3, steps=1)
        )
    )
    for name, gradient in zip(network._fields, network.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * perturbation})
            for sign in (1, -1)
        )
        loss_delta = np.log(
            network_minus.probabilities(windows) / network_plus.probabilities(windows)
        )[np.arange(6), labels].mean()
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    extra_rows = [
        (30, f"{generate_prose(90, 500)} {generate_prose(91, 5000, 'fi')}"),
        (31, "12 34 -- 😀"),
    ]
    docs = corpus(spark, make_edge_case_rows() + extra_rows)
    predictions = identify_languages(docs, model).collect()
    languages = {row.doc_id: row.lang_pred for row in predictions}
    assert len(predictions) == docs.count() and all(
        0 <= row.lang_score <= 1 and row.score == "clash" for row in predictions
    )
    assert [languages[doc_id] for doc_id in (5, 6, 7, 31, 16, 22, 30)] == [
        "und"
    ] * 4 + ["en", "ru", "fi"]
    assert model.languages == ("en", "fi", "ru")


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_model(
        labelled.repartition(5), max_windows=90, steps=150
    )
    assert all(map(np.array_equal, refitted_model.network, model.network))


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(corpus(spark, []))
    assert identify_languages(corpus(spark, [(1, "words")]), model).first()[-2:] == (
        "und",
        0.0,
    )
    assert identify_languages(corpus(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_sample_documents(spark, sample):
    expected_languages = dict(read_table_rows(sample.path, columns=["doc_id", "lang"]))
    predictions = predicted_languages(spark, sample.path).collect()
    assert len(predictions) == len(expected_languages)
    assert (
        np.mean(
            [
                row.lang_pred == expected_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
