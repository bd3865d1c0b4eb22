"""Tests for language identification on held-out texts and edge cases."""

import random

import pytest

from heliospark.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_labelled_documents(seed, num_docs, num_words):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), weights=(1, 12, 2, 1), k=num_docs)
    return [
        (doc_id, generate_text(rng, num_words, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "en"), (1, "", "fr"), (2, "unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(
            documents(spark, make_labelled_documents(1, 200, 40) + edge_cases), "count"
        )
    )


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = identify_languages(
        documents(spark, make_labelled_documents(2, 300, 4)), model, ["lang"]
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 297
    assert all(0.25 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 9000, 'en')} {generate_text(rng, 30_000, 'de')}"
    rows = [
        (1, long_text, "en"),
        (2, generate_text(rng, 9, "fr").upper(), "ru"),
        (None, "ка ни"),
    ]
    rows += [(3, None), (4, ""), (5, "12 !? \0"), (5, "12 !? \0")]
    docs = with_conflicting_columns(documents(spark, rows), "score lang_pred")
    predictions = collect_sorted_rows(
        identify_languages(docs, model, ["doc_id", "score"])
    )
    assert [row[:2] for row in predictions[:3]] == [(None, "ru"), (1, "de"), (2, "fr")]
    assert predictions[3:] == [
        (3, "und", 0),
        (4, "und", 0),
        (5, "und", 0),
        (5, "und", 0),
    ]


def test_unknown_language_scores_near_zero(spark, model):
    rng = random.Random(4)
    texts = ["Μια πρόταση σε άλλη γλώσσα", "これは別の言語で書かれた文です"]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)))
    docs = documents(spark, [*enumerate(texts), *make_labelled_documents(5, 50, 20)])
    predictions = identify_languages(docs, model, ["lang"], unknown_odds=0.01).collect()
    assert all(row.lang_pred in SYLLABLES for row in predictions)
    assert all(
        row.score > 0.99 if row.lang else row.score < 0.01 for row in predictions
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "nn"), (2, "same words", "nb")])
    predictions = identify_languages(docs, train_language_model(docs))
    assert collect_sorted_rows(predictions) == [(1, "nb", 0.5), (2, "nb", 0.5)]


def test_predicts_undetermined_without_training_labels(spark, model):
    empty_df = documents(spark, [])
    empty_model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "a")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(empty_df, model).collect() == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(
            documents(spark, make_labelled_documents(1, 200, 1)), max_languages=3
        )
