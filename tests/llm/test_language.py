"""Tests for language identification on held-out texts. All languages are synthetic."""

import random

import numpy as np
import pytest

from tests.builders import collect_rows
from tests.llm import plain
from voltledger.llm.language import identify_languages, learn_languages

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = [consonant + vowel for consonant in "bdklmnrsж" for vowel in "aeioü"]


def generate_text(language, seed, count):
    return " ".join(
        plain.generate_words(seed, count, random.Random(language).sample(SYLLABLES, 15))
    )


def collect_predictions(documents, model, texts):
    predictions_df = identify_languages(documents(enumerate(texts)), model)
    return [
        row[1:]
        for row in sorted(
            collect_rows(predictions_df, "doc_id", "lang_pred", "score", "ambiguous")
        )
    ]


@pytest.fixture(scope="module", params=[4, 9])
def model(frames, request):
    languages = [f"l{index}" for index in range(request.param)]
    rows = [
        (generate_text(lang, seed, 80), lang)
        for lang in languages
        for seed in range(30)
    ]
    rows += [(None, "l0"), ("1 2", "digits"), ("unlabelled", None), rows[0]]
    return learn_languages(frames.of(LABELLED_SCHEMA, rows), max_examples=20)


def test_classifies_held_out_texts_regardless_of_length_and_case(documents, model):
    cases = [(lang, count) for lang in model.languages for count in (15, 200, 30_000)]
    predictions = collect_predictions(
        documents, model, [generate_text(lang, -n, n).upper() for lang, n in cases]
    )
    assert [lang for lang, _, _ in predictions] == [lang for lang, _ in cases]
    assert all(
        0.8 < score <= 1 and not ambiguous for _, score, ambiguous in predictions
    )


def test_prediction_uses_full_text(documents, model):
    text = generate_text("l0", 1, 2000) + " " + generate_text("l1", 2, 8000)
    assert collect_predictions(documents, model, [text])[0][0] == "l1"


def test_texts_without_letters_or_in_unknown_scripts_are_ambiguous(documents, model):
    *no_letter_preds, unknown_script_pred = collect_predictions(
        documents, model, [None, None, "", "12 + 3 😀", "語"]
    )
    assert no_letter_preds == [("und", 0.0, True)] * 4
    assert unknown_script_pred[0] in model.languages and unknown_script_pred[2]


def test_decode_corrects_single_bit_errors(model):
    for bit in range(model.codes.shape[1]):
        margins = 5.0 * model.codes
        margins[:, bit] *= -1
        assert np.array_equal(model.decode(margins)[0], np.arange(len(model.languages)))


@pytest.mark.parametrize("rows, name", [([], "und"), ([("abc", "only")], "only")])
def test_zero_or_one_training_language(documents, frames, rows, name):
    model = learn_languages(frames.of(LABELLED_SCHEMA, rows))
    assert collect_predictions(documents, model, ["text"]) == [(name, 1.0, False)]
    assert collect_predictions(documents, model, []) == []
