"""Test language identification on synthetic languages and check accuracy on held-out corpus documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlight.llm import language, queries

# Use ten synthetic languages so the bitmask spans more than one byte. Each has its own consonants.
SYLLABLES = {
    f"l{index}": " ".join(
        consonant + vowel for consonant in consonants for vowel in "aeiou"
    )
    for index, consonants in enumerate(
        ["bc", "df", "gh", "jk", "lm", "np", "qr", "st", "vw", "жш"]
    )
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    quotation = generate_text(rng, 3, SYLLABLES["l0"])
    rows = [
        (lang, f"{generate_text(rng, 150, syllables)} {quotation}")
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    rows += [
        ("l3", generate_text(rng, 900, SYLLABLES["l3"])),
        (None, "xyz xyz"),
        ("digits", "123"),
        ("l1", None),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(list(zip(*rows)), ["lang", "text"]))
    )


@pytest.fixture(scope="module")
def filters(labelled):
    return language.train_filters(labelled)


def test_identifies_each_language_even_when_it_starts_late_in_long_text(spark, filters):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 5, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(rng, 50_000, SYLLABLES['l1'])} {generate_text(rng, 80_000, SYLLABLES['l9'])}"
    )
    predictions = language.identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts)), filters
    ).orderBy("doc_id")
    assert [
        row.language for row in predictions.select("identified.language").collect()
    ] == [*SYLLABLES, "l9"]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    spark, filters
):
    predictions = language.identify_languages(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, (50, "ξψω"), (50, "ξψω")]),
        filters,
    ).collect()
    for row in predictions:
        assert (row.identified.language == "und") == (
            not any(map(str.isalpha, row.text or ""))
        )
        assert 0 <= row.identified.score <= 1
    assert [tuple(row.identified) for row in predictions if row.doc_id == 50] == [
        ("l3", 0.0)
    ] * 2


def test_coverage_equals_fraction_of_known_ngrams(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        return [
            word[i : i + n]
            for word in padded
            for n in (2, 3, 4)
            for i in range(len(word) - n + 1)
        ]

    training_text = "a stitch in time saves nine"
    text = "nine times a switch i"
    filters = language.train_filters(
        create_documents_df(spark, [training_text]).withColumn("lang", lit("en"))
    )
    coverage, ngram_counts = filters.coverage(pa.array(["", text.replace(" ", ", 1 ")]))
    assert ngram_counts.tolist() == [0, len(extract_ngrams(text))]
    assert coverage[1, 0] == pytest.approx(
        np.mean(
            [ngram in extract_ngrams(training_text) for ngram in extract_ngrams(text)]
        )
    )


def test_coverage_corrects_for_false_positives_in_undersized_filters(labelled):
    undersized_filters = language.train_filters(labelled, cell_bits=10)
    unseen_text = "".join(
        random.Random(3).choices(
            [chr(code) for code in range(0x4E00, 0x4F00)], k=20_000
        )
    )
    assert undersized_filters.false_positive_rates.min() > 0.1
    assert undersized_filters.coverage(pa.array([unseen_text]))[0].max() < 0.03


def test_filter_drops_only_unknown_scripts_and_texts_without_letters(spark, filters):
    docs = create_documents_df(
        spark,
        [generate_text(random.Random(4), 20, SYLLABLES["l2"]), "ξψω ωψξ", "123", None],
    )
    assert [
        row.doc_id for row in language.drop_unidentified(docs, filters).collect()
    ] == [0]


@pytest.mark.parametrize("unlearned", ["de", "en"])
def test_filter_drops_unseen_language_with_same_script(spark, corpus_dir, unlearned):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    is_known_language = col("lang") != unlearned
    filtered_df = language.drop_unidentified(
        docs,
        language.train_filters(docs.filter(is_known_language & ~queries.is_held_out())),
    )
    assert (
        filtered_df.filter(~is_known_language).count()
        <= 0.1 * docs.filter(~is_known_language).count()
    )
    assert (
        filtered_df.filter(is_known_language).count()
        == docs.filter(is_known_language).count()
    )


def test_filter_keeps_known_language_with_typically_low_scores(spark):
    # Use a synthetic language with an alphabet so large that most longer n-grams are unseen in training.
    rng = random.Random(5)
    alphabet = [chr(code) for code in range(0x4E00, 0x4E40)]
    docs = create_documents_df(
        spark, ["".join(rng.choices(alphabet, k=1000)) for _ in range(60)]
    )
    filters = language.train_filters(
        docs.filter("doc_id < 50").withColumn("lang", lit("xx"))
    )
    assert (
        language.identify_languages(docs, filters)
        .filter("identified.score < 0.45")
        .count()
        == 10
    )
    assert language.drop_unidentified(docs, filters).count() == 60


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(
    spark, labelled
):
    filters = language.train_filters(labelled.limit(0))
    docs = create_documents_df(spark, ["some words", "123"])
    assert {
        tuple(row.identified)
        for row in language.identify_languages(docs, filters).collect()
    } == {("und", 0.0)}
    assert language.drop_unidentified(docs, filters).count() == 1
    assert (
        language.identify_languages(create_documents_df(spark, []), filters).collect()
        == []
    )


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, corpus_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
