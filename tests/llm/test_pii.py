"""Test PII detection with regex patterns and a CRF tagger. All names, numbers and secrets are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wardlight.llm import crf, pii, queries
from wardlight.llm.pii_examples import generate_synthetic_examples

PII_TYPES = ["email", "ip", "card", "phone"]


def compute_expected_matches(text):
    def is_valid_card_number(match):
        digits = [int(digit) for digit in reversed(re.sub(r"\D", "", match))]
        luhn_digits = [
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(digits)
        ]
        return 14 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(re.findall("[0-9]", match)) <= 15,
        ),
    ]
    matches = [
        (match.start(), i, match.end())
        for i, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(PII_TYPES[i], start, end) for start, i, end in sorted(matches)]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_synthetic_examples(spark))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 2, 2, 7, 8, 12])
    tags = crf.viterbi_decode(emissions, transitions, offsets)
    marginals, transition_counts = crf.compute_marginals(
        emissions, transitions, offsets
    )
    for start, end in [(0, 2), (2, 7), (7, 8), (8, 12)]:
        paths = np.array(list(product(range(3), repeat=end - start)))
        previous_tags = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        path_weights = np.exp(
            (
                emissions[np.arange(start, end), paths]
                + transitions[previous_tags, paths]
            ).sum(axis=1)
        )
        assert tags[start:end].tolist() == paths[path_weights.argmax()].tolist()
        assert np.allclose(
            marginals[start:end, 1], path_weights @ (paths == 1) / path_weights.sum()
        )
        np.subtract.at(
            transition_counts,
            (previous_tags, paths),
            np.broadcast_to(path_weights[:, None] / path_weights.sum(), paths.shape),
        )
    assert np.allclose(transition_counts, 0)


def test_patterns_match_reference_regexes():
    rng = random.Random(1)
    fragments = ["a", "_", "@", "b.c", ".", "-", " ", "+", "(", "😀", "٣"]
    fragments += ["1", "0255", "256", "1.2.3", "4111111111111111", "555 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        sorted(span[:3] for span in spans)
        for spans in pii.match_patterns(pa.array(texts))
    ]
    assert actual == [sorted(compute_expected_matches(text)) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(PII_TYPES)


def test_crf_held_out_precision_and_recall_meet_threshold(spark, tagger):
    held_out = generate_synthetic_examples(spark, 500, seed=1).toArrow()
    expected = {
        (row_index, *span.values())
        for row_index, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = {
        (row_index, *span[:3])
        for row_index, spans in enumerate(tagger.tag(held_out["text"]))
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_crf_detects_pii_missed_by_patterns(spark, tagger):
    cases = {
        "Ask Dr. Ada Quill or call (202) 555-0143 today.": "Ask Dr. [PERSON] or call [PHONE] today.",
        "write to ada [at] example [dot] org or ada@example.org": "write to [EMAIL] or [EMAIL]",
        "she lives at 12 Quill Street and has SSN 000-12-3456": "she lives at [ADDRESS] and has SSN [NATIONAL_ID]",
        "😀 use password=hunter2024 on 10.0.0.1": "😀 use password=[SECRET] on [IP]",
        "so +1 (202) 555-0143 4111111111111111 it is": "so [PHONE] [CARD] it is",
        "Apache License, Version 2.0 of 2004-01-30": "Apache License, Version 2.0 of 2004-01-30",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_conflicting_columns(create_documents_df(spark, cases))
    redacted_df = pii.redact_personal_data(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_long_texts_are_fully_scanned_in_linear_time(spark, tagger):
    text = (
        f"{'a' * 300_000} {generate_text(random.Random(2), 100_000)} to ada@example.org"
    )
    result_df = pii.find_personal_data(
        with_conflicting_columns(
            create_documents_df(spark, [(None, text)] * 2 + [None])
        ),
        tagger,
    )
    spans = sorted(
        [tuple(span) for span in row.spans]
        for row in result_df.select("spans").collect()
    )
    assert spans == [[], *[[("email", len(text) - 15, len(text), True)]] * 2]
    assert pii.match_patterns(pa.array([f"{'9' * 300_000} {'0' * 5000}.1.1.1"]))[0] == [
        ("ip", 300_001, 305_007, True)
    ]


def test_spans_are_not_lost_or_duplicated_at_window_boundaries(tagger):
    sentence = "ask for Dr. Ada Quill or call (202) 555-0143 today and "
    text = sentence * 12_000
    (spans,) = tagger.find(pa.array([text]))
    assert [text[span.start : span.end] for span in spans] == [
        "Ada Quill",
        "(202) 555-0143",
    ] * 12_000


def test_spans_are_independent_of_other_texts_in_batch(tagger):
    texts = ["signed by", "Ada Quill", "", "call (202)", "555-0143", "Dr. Ada"]
    assert tagger.find(pa.array(texts)) == [
        tagger.find(pa.array([text]))[0] for text in texts
    ]


def test_untrained_tagger_returns_only_pattern_matches(spark):
    examples = generate_synthetic_examples(spark, 5)
    for unusable_examples in (
        examples.limit(0),
        examples.selectExpr("string(NULL) AS text", "if(false, spans, NULL) AS spans"),
    ):
        untrained_tagger = pii.train_tagger(unusable_examples)
        assert untrained_tagger.find(pa.array(["Dr. Ada at 10.0.0.1"])) == [
            [("ip", 11, 19, True)]
        ]
    assert (
        pii.find_personal_data(
            create_documents_df(spark, []), untrained_tagger
        ).collect()
        == []
    )


def test_corpus_spans_include_all_pattern_matches_and_exclude_plain_prose(
    spark, corpus_dir
):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    texts = dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = compute_expected_matches(texts[row.doc_id])
        serialized_matches = [":".join(map(str, match)) for match in matches]
        assert row[1:5] == tuple(
            sum(match[0] == pii_type for match in matches) for pii_type in PII_TYPES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_matches).encode()).hexdigest()
        )
        assert set(serialized_matches) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"\d", texts[row.doc_id])
