"""Tests for the language identification network's gradients and accuracy on held-out texts."""

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tidebook.llm.byte_network import WINDOW_BYTES, ByteNetwork
from tidebook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 900 + ["bb"] * 100 + ["cc"] * 12
    rows = [
        (100 + n, generate_text(n, lang=lang), lang) for n, lang in enumerate(languages)
    ]
    train_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows() + rows), "label"
    )
    return fit_language_model(train_df, max_documents=100, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, 4, seed=0)
    network.weights = {
        name: values.astype("f8") for name, values in network.weights.items()
    }
    windows = rng.integers(257, size=(5, WINDOW_BYTES))
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(network.classify_windows(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        network.weights[name] += delta
        assert delta.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_texts_including_rare_language(spark, model):
    rows = [
        (n, generate_text(5000 + n, 3 + n, lang), lang)
        for n in range(40)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_scores_full_text_and_drops_text_without_dominant_language(spark, model):
    mostly_aa_text = generate_text(1, 2000, "bb") + generate_text(2, 9000, "aa")
    segments = (generate_text(3, 400, lang).encode()[:2000] for lang in SYLLABLES)
    multilingual_text = b"".join(segments).decode(errors="ignore")
    input_df = create_documents_df(
        spark, [(1, mostly_aa_text, "bb"), (2, multilingual_text), (3, "1234")]
    )
    prediction = identify_languages(input_df, model).first()
    aa_fraction = len(generate_text(2, 9000, "aa")) / len(mostly_aa_text.encode())
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(aa_fraction, abs=0.02),
    )
    assert collect_tuples(filter_by_language_score(input_df, model)) == [
        (1, mostly_aa_text, "bb", None)
    ]


def test_handles_edge_case_rows(spark, model):
    input_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "score", "best"
    )
    predictions = identify_languages(input_df, model).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert_extra_columns_preserved(row)
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    input_df = create_documents_df(spark, [(1, "words"), (2, "!")])
    untrained_model = fit_language_model(input_df)
    assert (
        collect_tuples(
            identify_languages(input_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_tuples(
        filter_by_language_score(input_df, untrained_model), "doc_id"
    ) == [(1,)]
