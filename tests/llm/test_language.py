"""Tests for language identification on held-out texts and rejection of low-margin predictions."""

from __future__ import annotations

import pytest

from rxbeat.llm.corpus import read_table
from rxbeat.llm.language import identify_language, train_dictionaries
from rxbeat.llm.queries import document_languages
from tests.llm.corpora import SYLLABLES, TextGenerator, create_corpus

LICENCE = "Shared under a made up licence"


@pytest.fixture(scope="module")
def training(spark):
    langs = ["south"] * 150 + ["north"] * 60 + ["east"] * 40
    generators = {lang: TextGenerator(1, lang) for lang in SYLLABLES}
    texts = [f"{LICENCE}\n{generators[lang].prose()}" for lang in langs]
    return create_corpus(
        spark, [*texts, "unlabelled", None, "123"], lang=[*langs, None, "west", "west"]
    )


@pytest.fixture(scope="module")
def dictionaries(training):
    return train_dictionaries(training, 8000)


def test_dictionaries_are_bounded_deterministic_and_exclude_boilerplate(
    training, dictionaries
):
    assert list(dictionaries) == ["south", "north", "east"]
    assert all(
        7000 < len(content) <= 8002 and b"licence" not in content
        for content in dictionaries.values()
    )
    assert train_dictionaries(training.repartition(3), 8000) == dictionaries


def test_identifies_unseen_texts_regardless_of_case_punctuation_or_label(
    spark, dictionaries
):
    cases = [
        (lang, TextGenerator(9, lang).prose(length))
        for lang in SYLLABLES
        for length in (2, 10, 300)
    ]
    cases += [(lang, text.upper().replace(" ", "!! ")) for lang, text in cases]
    docs = create_corpus(spark, [text for _, text in cases], lang=["east"] * len(cases))
    assert [
        row.detected_lang for row in identify_language(docs, dictionaries).collect()
    ] == [lang for lang, _ in cases]


def test_long_text_prediction_is_not_biased_towards_its_start(spark, dictionaries):
    text = f"{TextGenerator(2).prose(300)} {TextGenerator(2, 'south').prose(3000)}"
    assert (
        identify_language(create_corpus(spark, [text]), dictionaries).first().best_lang
        == "south"
    )


def test_language_is_undetermined_for_low_margin_or_text_without_letters(
    spark, dictionaries
):
    def predict(lang_dictionaries):
        docs = create_corpus(
            spark, [TextGenerator(3).prose(), None, "", "12 + 30 = 42 🙂"]
        )
        return (
            identify_language(docs, lang_dictionaries)
            .select("best_lang", "margin", "detected_lang")
            .collect()
        )

    undetermined = ("und", 0, "und")
    assert predict(dictionaries | {"twin": dictionaries["north"]}) == [
        ("north", 0, "und"),
        *[undetermined] * 3,
    ]
    assert predict({"only": b" a "}) == [("only", 1, "only"), *[undetermined] * 3]
    assert predict({}) == [undetermined] * 4


def test_held_out_accuracy_on_the_sample(spark, sample):
    result = (
        document_languages(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .filter("held_out")
    )
    assert result.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
