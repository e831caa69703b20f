"""Test language identification on synthetic languages, each with its own syllable set."""

import random
from collections import Counter

import numpy as np
import pytest

from postmill.llm.language import (
    LanguageFilters,
    drop_unidentified,
    identify_language,
    train_filters,
)
from tests.llm.corpus import make_documents_df, check_passthrough_and_collect

# More languages than fit in a one-byte bitmask, including two with non-Latin scripts.
ALPHABETS = {f"l{n}": "abcdefghijklmnop" for n in range(9)} | {
    "ru": "абвгдежз",
    "zh": "山水火木人口",
}


def random_sentence(rng, lang, n_words):
    lang_rng = random.Random(lang)
    syllables = ["".join(lang_rng.choices(ALPHABETS[lang], k=2)) for _ in range(12)]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_sentence(rng, lang, 200)) for lang in ALPHABETS for _ in range(20)
    ]
    rows += [(None, "ξψω ξψω"), ("l0", None), ("digits", "123"), *rows[:1] * 200]
    return train_filters(make_labelled_df(spark, rows), sample_bytes=60_000)


def predict_languages(spark, filters, texts):
    predictions = check_passthrough_and_collect(
        identify_language(make_documents_df(spark, enumerate(texts)), filters)
    )
    return [(row.lang_pred, row.score) for row in sorted(predictions)]


def test_identifies_language_of_unseen_sentences(spark, filters):
    rng = random.Random(2)
    languages = list(ALPHABETS) * 20
    predictions = predict_languages(
        spark, filters, (random_sentence(rng, lang, 8).upper() for lang in languages)
    )
    assert filters.languages == tuple(ALPHABETS)
    assert [lang for lang, _ in predictions] == languages
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_scores_full_text_and_returns_undetermined_without_letters(spark, filters):
    rng = random.Random(3)
    long_text = (
        f"{random_sentence(rng, 'l1', 20_000)} {random_sentence(rng, 'l2', 40_000)}"
    )
    predictions = predict_languages(
        spark, filters, [long_text, "я", None, "", "12 ½ _ 😀"]
    )
    assert predictions[0][0] == "l2"
    assert predictions[1][0] in ALPHABETS
    assert predictions[2:] == [("und", 0)] * 3


def test_corrects_for_false_positives_in_saturated_filter(spark, filters):
    noise = np.random.default_rng(4).random(filters.planes.shape[1]) < 0.93
    planes = np.stack([filters.planes[0] | noise, filters.planes[1]])
    saturated_filters = LanguageFilters(filters.languages, planes)
    rng = random.Random(4)
    text = random_sentence(rng, "l5", 300) + "".join(rng.choices("qrstuvwxyz", k=1000))
    assert saturated_filters.hit_shares([text]).argmax() == 0
    assert predict_languages(spark, saturated_filters, [text])[0][0] == "l5"


def test_drops_unknown_scripts_and_preserves_duplicate_rows(spark, filters):
    valid_row = (None, random_sentence(random.Random(5), "ru", 5))
    input_df = make_documents_df(
        spark, [valid_row, valid_row, (1, "ξψω ξψω"), (2, None)]
    )
    actual = check_passthrough_and_collect(drop_unidentified(input_df, filters))
    assert Counter(row[:2] for row in actual) == {valid_row: 2}


def test_breaks_ties_alphabetically(spark):
    identical_filters = train_filters(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")]), 1
    )
    assert predict_languages(spark, identical_filters, ["same words"]) == [("a", 1)]


def test_returns_undetermined_without_training_data(spark):
    untrained_filters = train_filters(make_labelled_df(spark, []))
    assert predict_languages(spark, untrained_filters, ["words"]) == [("und", 0)]
    assert predict_languages(spark, untrained_filters, []) == []
