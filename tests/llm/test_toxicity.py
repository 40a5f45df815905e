"""Tests for text deobfuscation and toxicity detection. The insults and their obfuscations are synthetic."""

import random
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from wardlight.llm import deobfuscation, queries, toxicity

INSULTS = ["idiot", "loser", "stupid", "moron"]
NEUTRAL_WORDS = "you are a good friend and i will see all the little rooms soon in this street of our town".split()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            rng.choices(NEUTRAL_WORDS, k=20) + [INSULTS[i // 4 % 4]] * (i % 4 == 0)
        )
        for i in range(400)
    ]
    docs_df = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, (0, texts[0]), (None, "no id")]
    )
    labels_df = spark.range(420).selectExpr(
        "id AS doc_id", "if(id = 7, NULL, int(id % 4 = 0 AND id < 400)) AS toxic"
    )
    return toxicity.train_toxicity_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df.union(labels_df)),
    )


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("you 1d10t", "you idiot"),
        ("A L0$3R!", "a loser!"),
        ("stuuuuupid moooron", "stupid moron"),
        ("the i d i o t will", "the idiot will"),
        ("m.o.r.o.n and s-t-u-p-1-d", "moron and stupid"),
        ("st*pid lo​ser іdіоt ｍｏｒｏｎ", "stupid loser idiot moron"),
        ("goooood little rooms", "good little rooms"),
        ("see you in 2025, at 10.30 (soon)!", "see you in 2025, at 10.30 (soon)!"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, plain):
    assert model.characters.restore(
        pa.array(["", written, "x"])
    ).texts().to_pylist() == ["", plain, "x"]
    assert (model.score(pa.array([written]))[0].as_py() >= 0.5) == any(
        insult in plain for insult in INSULTS
    )


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(path):
        total = context = 0
        for candidate, channel_cost in path:
            total += int(channel_cost * 16)
            if candidate:
                symbol = ord(candidate) - ord("a") + 1 if candidate.isalpha() else 0
                total += int(model.characters.costs[context, symbol])
                context = (context * 28 + symbol) % 28**3 if symbol else 0
        return total

    rng = random.Random(2)
    words = ["".join(rng.sample("o1l0s$3!t*", 5)) + "r" for _ in range(60)]
    for word, restored in zip(
        words, model.characters.restore(pa.array(words)).texts().to_pylist()
    ):
        lattice = [
            deobfuscation.get_candidate_costs(
                char, deobfuscation.CharacterContext(0)
            ).items()
            for char in word + " "
        ]
        costs = {
            "".join(candidate for candidate, _ in path).strip(): compute_path_cost(path)
            for path in product(*lattice)
        }
        assert costs[restored] == min(costs.values())


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    long_text = " ".join(NEUTRAL_WORDS * 8000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "a" * 100_000, "a b " * 20_000]),
        *[(99, f"{long_text} l0ser")] * 2,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scores = (
        toxicity.score_toxicity(docs_df, model).select("doc_id", "toxicity").collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [99, 99]
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == len(rows) - 2
    )


def test_deobfuscation_preserves_rows_and_converts_null_to_empty_string(spark, model):
    restored_df = deobfuscation.deobfuscate_texts(
        create_documents_df(spark, [None, "M0R0N"]), model.characters
    )
    assert sorted(row.restored for row in restored_df.collect()) == ["", "moron"]


def test_stem_shared_with_benign_words_is_toxic_only_when_repeated(spark):
    rng = random.Random(3)
    stem_words = [
        ["grub" + "".join(rng.choices("bcdfghklmnprstvw", k=4)) for _ in range(i % 3)]
        for i in range(300)
    ]
    docs_df = create_documents_df(
        spark,
        [" ".join(rng.choices(NEUTRAL_WORDS, k=20) + words) for words in stem_words],
    )
    classifier = toxicity.train_toxicity_model(
        docs_df, spark.range(300).selectExpr("id AS doc_id", "id % 3 = 2 AS toxic")
    )
    scores = classifier.score(
        pa.array(["a grubby street", "a grubby grubber", "grubs"])
    ).to_numpy()
    assert (scores >= 0.5).tolist() == [False, True, False]


def test_learns_other_insults_despite_near_duplicates_of_long_toxic_text(spark):
    # The long text and its near-duplicates are synthetic, generated from random letters.
    rng = random.Random(4)
    texts = [
        " ".join(
            rng.choices(NEUTRAL_WORDS, k=20) + [INSULTS[i // 4 % 4]] * (i % 4 == 0)
        )
        for i in range(400)
    ]
    toxic_words = ["".join(rng.sample("bcdfghklmnprstvw", 9)) for _ in range(1500)]
    near_duplicates = [
        " ".join(word for word in toxic_words if rng.random() < 0.98)
        for _ in range(300)
    ]
    labels_df = spark.range(700).selectExpr(
        "id AS doc_id", "id % 4 = 0 OR id >= 400 AS toxic"
    )
    classifier = toxicity.train_toxicity_model(
        create_documents_df(spark, [*texts, *near_duplicates]), labels_df
    )
    scores = classifier.score(
        pa.array(
            [
                *(f"you {insult}" for insult in INSULTS),
                " ".join(toxic_words),
                " ".join(NEUTRAL_WORDS),
            ]
        )
    )
    assert (scores.to_numpy() >= 0.5).tolist() == [True] * 5 + [False]


def test_learns_thousands_of_distinct_insults(spark):
    insults = ["".join(letters) for letters in permutations("bcdfghjklmnprstvwz", 3)]
    texts = [f"{prefix} {insult}" for prefix in NEUTRAL_WORDS[:5] for insult in insults]
    non_toxic_df = spark.range(len(texts), 2 * len(texts)).selectExpr(
        "id AS doc_id", "concat('you are a good friend ', id)"
    )
    labels_df = spark.range(2 * len(texts)).selectExpr(
        "id AS doc_id", f"id < {len(texts)} AS toxic"
    )
    classifier = toxicity.train_toxicity_model(
        create_documents_df(spark, texts).select("doc_id", "text").union(non_toxic_df),
        labels_df,
    )
    assert (classifier.score(pa.array(insults)).to_numpy() >= 0.5).sum() == len(insults)
    assert classifier.score(pa.array(["you are a good friend"]))[0].as_py() < 0.5


def test_predicts_non_toxic_with_empty_training_set(spark):
    untrained_model = toxicity.train_toxicity_model(
        create_documents_df(spark, []), spark.sql("SELECT 1L AS doc_id, 1 AS toxic")
    )
    assert np.all(untrained_model.score(pa.array(["", "1d10t"])).to_numpy() < 0.5)
    assert (
        toxicity.score_toxicity(
            create_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )


def test_meets_precision_and_recall_targets_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    precision, recall = (
        predictions_df.filter("held_out")
        .selectExpr(
            "avg(toxic) FILTER (WHERE predicted = 1)",
            "avg(predicted) FILTER (WHERE toxic = 1)",
        )
        .first()
    )
    assert precision >= 0.95 and recall >= 0.8
