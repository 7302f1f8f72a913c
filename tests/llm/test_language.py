"""Test language identification on synthetic languages that share most syllables within each language family."""

from __future__ import annotations

import random

from tests.llm.corpora import (
    collect_by_id,
    documents,
    create_df,
    with_conflicting_columns,
)
from topicloom.llm.language import fit_languages, identify_languages

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "da": "sk en er hv ig øj",
    "no": "sk en er hv ig øy",
    "sv": "sk en er hv ig öj",
    "es": "la de os ra ión",
    "pt": "la de os ra ão",
    "xx": "ка ро ми ну",
}


def generate_text(rng, lang, n_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


def test_distinguishes_related_languages_despite_class_imbalance(spark):
    rng = random.Random(1)
    langs = [*SYLLABLES] * 60 + ["es"] * 2000
    rows = [
        (doc_id, generate_text(rng, lang), lang) for doc_id, lang in enumerate(langs)
    ]
    rows += [
        rows[0],
        (None, "sk", "da"),
        (-1, None, "zz"),
        (-2, "123", "zz"),
        (-3, "abc", None),
    ]
    model = fit_languages(
        with_conflicting_columns(create_df(spark, LABELLED_DOCS_SCHEMA, rows)),
        max_examples=150,
    )
    assert (
        model.families == [["da", "no", "sv"], ["es", "pt"], ["xx"]]
        and len(model.weights) == 3 + 3 + 1
    )

    expected_langs = [*SYLLABLES] * 20
    mixed_language_text = (
        f"{generate_text(rng, 'da', 2000)} {generate_text(rng, 'pt', 50_000)}"
    )
    texts = [
        *(generate_text(rng, lang).upper() for lang in expected_langs),
        mixed_language_text,
        None,
        "",
        "12 😀 ?",
    ]
    predictions = collect_by_id(
        identify_languages(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(len(texts))] == [
        *expected_langs,
        "pt",
        "und",
        "und",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions.values()
    )


def test_handles_single_language_and_empty_inputs(spark):
    single_language_model, untrained_model = (
        fit_languages(create_df(spark, LABELLED_DOCS_SCHEMA, rows))
        for rows in ([(1, "abc", "en")], [])
    )
    assert identify_languages(documents(spark, ["xyz"]), single_language_model).first()[
        -2:
    ] == ("en", 1)
    assert identify_languages(documents(spark, [None]), single_language_model).first()[
        -2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, ["xyz"]), untrained_model).first()[
        -2:
    ] == ("und", 0)
    assert (
        identify_languages(documents(spark, []), single_language_model).collect() == []
    )
