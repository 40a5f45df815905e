"""Score texts for toxicity after deobfuscation.

The classifier is a sparse logistic regression on the words and stems of the deobfuscated text.
A repeated word or stem adds a second term, which helps separate abuse from a benign word with the same stem.
Weights are non-negative and are summed rather than averaged, so benign padding cannot mask an insult.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from wardlight.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    apply_text_udf,
    ranges,
    iter_row_slices,
    broadcast_model,
)
from wardlight.llm.characters import Characters, SpanHasher, find_true_runs
from wardlight.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_texts,
    train_character_model,
)
from wardlight.llm.samples import hash_sample
from wardlight.scaling.scratch import materialize, scratch_scope
from wardlight.scaling.skew import join_small_table

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Bit set in a term hash when its word or stem occurs more than once in the text.
_REPEATED_TERM_FLAG = 1
# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 4
_L1_PENALTY = 0.6
_MAX_SWEEPS = 200
# Convergence tolerance for the margins, and hence for the gradients relative to the penalty.
_TOLERANCE = 0.01
# Maximum number of terms added to the active set per pass. The rest are re-evaluated in the next pass.
_TERMS_PER_PASS = 1024
# Residuals are summed in fixed point with this unit, so gradients do not depend on row order.
_RESIDUAL_UNIT = 2.0**-32
_COUNT_SLICE_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression with one weight per term."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        term_indices = _find_term_indices(self.terms, self.characters.restore(texts))
        text_indices = pc.list_parent_indices(term_indices).to_numpy()
        weights = self.weights[term_indices.values.to_numpy()]
        return pa.array(
            _sigmoid(self.intercept + np.bincount(text_indices, weights, len(texts)))
        )


@scratch_scope()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the character model on all texts and the classifier on the labelled ones.

    The classifier is fitted on at most `max_examples` labelled ids, sampled by hash. There is no cap
    on the number of discriminative terms. Null labels and labels without a document are ignored. An
    id with several labels is toxic if any of them is. Duplicate rows and identical texts with the
    same label count once. With no toxic examples, every text scores below 0.5.
    """
    character_model = train_character_model(docs, text_column)
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    binary_labels = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") > 0).alias("toxic")
    )
    labels_by_id = (
        binary_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = materialize(
        labels_by_id.join(texts.select("id").distinct(), "id", "left_semi")
    )
    sample = hash_sample(matched_labels, max_examples, "id")
    deobfuscated = deobfuscate_texts(
        texts.join(broadcast(sample), "id").drop("id").distinct(), character_model
    )
    examples = materialize(
        deobfuscated.select(
            xxhash64("text", "toxic").alias("example"), "toxic", "restored"
        )
    )
    exploded = examples.mapInArrow(_explode_terms, "example long, term long")
    example_terms = materialize(
        join_small_table(
            exploded,
            materialize(_select_discriminative_terms(examples)),
            ["term"],
            "left_semi",
        )
    )
    terms, weights, intercept = _fit_in_passes(
        example_terms, examples.select("example", "toxic").toArrow().sort_by("example")
    )
    return ToxicityModel(
        character_model, terms[weights > 0], weights[weights > 0], intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    result_column: str = "toxicity",
) -> DataFrame:
    """Add or replace `result_column` with the document-level toxicity probability.

    The score depends only on the text. Null and empty texts get the model's minimum score. All rows
    and other columns are preserved.
    """
    return docs.withColumn(result_column, _predict_toxicity(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged, including null and empty texts."""
    return docs.filter(_predict_toxicity(docs, model, text_column) < threshold)


def _predict_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return apply_text_udf(
        lambda texts: model_broadcast.value.score(texts), "double", text_column
    )


def _hash_words_and_stems(text: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and each of its stems (proper prefixes)."""
    starts, ends = find_true_runs(text.translate(str.isalpha, bool))
    hasher = SpanHasher(text.codes)
    text_indices = text.text_of(starts)
    chunks = [(text_indices, hasher(starts, ends))]
    for stem_length in _STEM_LENGTHS:
        long_words = np.flatnonzero(ends - starts > stem_length)
        chunks.append(
            (
                text_indices[long_words],
                ~hasher(starts[long_words], starts[long_words] + stem_length),
            )
        )
    text_indices, hashes = map(np.concatenate, zip(*chunks))
    return text_indices, hashes.view(np.int64) & ~_REPEATED_TERM_FLAG


def _extract_terms(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the hashes within each text, adding a flagged copy of each hash that repeats."""
    encoded = pa.array(hashes).dictionary_encode()
    pairs, counts = np.unique(
        text_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    repeats = np.minimum(counts, 2)
    text_indices, hash_indices = np.divmod(np.repeat(pairs, repeats), 1 << 32)
    return text_indices, encoded.dictionary.to_numpy()[
        hash_indices
    ] | _REPEATED_TERM_FLAG * ranges(np.zeros_like(repeats), repeats)


def _find_term_indices(vocabulary: np.ndarray, text: Characters) -> pa.ListArray:
    """Return the `vocabulary` indices of the terms in each text."""
    text_indices, hashes = _hash_words_and_stems(text)
    matches = pc.indices_nonzero(
        pc.is_in(hashes, pa.array(vocabulary & ~_REPEATED_TERM_FLAG))
    ).to_numpy()
    text_indices, terms = _extract_terms(text_indices[matches], hashes[matches])
    term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return to_list_array(
        term_indices[term_indices >= 0],
        sizes_to_offsets(
            np.bincount(text_indices[term_indices >= 0], minlength=len(text))
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_row_slices(batch["restored"], _COUNT_SLICE_BYTES):
            text_indices, terms = _extract_terms(
                *_hash_words_and_stems(Characters.of(batch["restored"][rows]))
            )
            terms = pa.array(terms).dictionary_encode()
            term_indices = terms.indices.to_numpy()
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_indices]
            toxic_counts = np.bincount(
                term_indices[is_toxic], minlength=len(terms.dictionary)
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary,
                    "toxic": toxic_counts,
                    "n": np.bincount(term_indices),
                }
            )


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_row_slices(batch["restored"]):
            text_indices, terms = _extract_terms(
                *_hash_words_and_stems(Characters.of(batch["restored"][rows]))
            )
            yield pa.record_batch(
                {"example": batch["example"][rows].take(text_indices), "term": terms}
            )


def _select_discriminative_terms(examples: DataFrame) -> DataFrame:
    """Return all terms that occur in at least two toxic texts and meet the minimum lift."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    partial_counts = examples.mapInArrow(_count_terms, "term long, toxic long, n long")
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    lift = (col("toxic") / max(n_toxic, 1)) / (
        (col("n") - col("toxic") + 0.5) / (n_clean + 0.5)
    )
    return counts.filter((col("toxic") >= 2) & (lift >= _MIN_LIFT)).select("term")


def _fit_in_passes(
    example_terms: DataFrame, labels: pa.Table
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on all (example, term) rows with an active-set method and return (terms, weights, intercept).

    `labels` must be sorted by example. A term whose gradient does not exceed the L1 penalty has zero
    weight, so it need not be collected to the driver. Each pass computes the gradients of all inactive
    terms and activates those with the largest, until none exceeds the penalty.
    """
    spark = example_terms.sparkSession
    example_ids = labels["example"].to_numpy()
    # Two clean pseudo-examples with no terms, together with the penalty, keep the intercept finite.
    is_toxic = np.append(labels["toxic"].to_numpy(), [False, False])
    terms = row_indices = term_indices = np.zeros(0, np.int64)
    weights, intercept = np.zeros(0), 0.0
    while True:
        weights, intercept, residuals = _fit_logistic_regression(
            row_indices, term_indices, is_toxic, weights, intercept
        )
        quantized = np.rint(residuals[: len(example_ids)] / _RESIDUAL_UNIT).astype(
            np.int64
        )
        inactive = example_terms.join(
            _create_broadcast_df(spark, term=terms), "term", "left_anti"
        )
        new_terms = _select_terms_by_gradient(
            inactive.join(
                _create_broadcast_df(spark, example=example_ids, residual=quantized),
                "example",
            )
        )
        if not len(new_terms):
            return terms, weights, intercept
        indexed_terms = _create_broadcast_df(
            spark, term=new_terms, place=len(terms) + np.arange(len(new_terms))
        )
        entries = (
            example_terms.join(indexed_terms, "term")
            .select("place", "example")
            .toArrow()
        )
        entries = entries.sort_by([("place", "ascending"), ("example", "ascending")])
        row_indices = np.append(
            row_indices, np.searchsorted(example_ids, entries["example"].to_numpy())
        )
        term_indices = np.append(term_indices, entries["place"].to_numpy())
        terms = np.append(terms, new_terms)
        weights = np.append(weights, np.zeros(len(new_terms)))


def _create_broadcast_df(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    return broadcast(spark.createDataFrame(pa.table(columns)))


def _select_terms_by_gradient(residuals: DataFrame) -> np.ndarray:
    """Select the next terms for the active set, given one (term, residual) row per example with the term."""
    gradients = residuals.groupBy("term").agg(
        (F.sum("residual") * _RESIDUAL_UNIT).alias("slope")
    )
    candidates = gradients.filter(col("slope") > _L1_PENALTY * (1 + _TOLERANCE))
    return (
        candidates.orderBy(desc("slope"), "term")
        .limit(_TERMS_PER_PASS)
        .toArrow()["term"]
        .to_numpy()
    )


def _fit_logistic_regression(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    intercept: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit an L1-penalized logistic regression with non-negative weights by warm-started coordinate descent.

    Example `row_indices[i]` contains term `term_indices[i]`, and `term_indices` must be sorted ascending.
    Returns (weights, intercept, residuals).
    """
    weights, n_terms = weights.copy(), len(weights)
    rows_by_term = np.split(
        row_indices, np.searchsorted(term_indices, np.arange(1, n_terms))
    )
    margins = intercept + np.bincount(row_indices, weights[term_indices], len(is_toxic))

    def newton_step(rows: np.ndarray | slice, penalty: float) -> float:
        predicted = _sigmoid(margins[rows])
        gradient = (is_toxic[rows] - predicted).sum() - penalty
        return float(np.clip(gradient / (predicted @ (1 - predicted) + 0.01), -1, 1))

    for _ in range(_MAX_SWEEPS):
        previous_margins = margins.copy()
        step = newton_step(slice(None), -_L1_PENALTY)
        intercept += step
        margins += step
        gradients = np.bincount(
            term_indices, (is_toxic - _sigmoid(margins))[row_indices], n_terms
        )
        for term in np.flatnonzero((weights > 0) | (gradients > _L1_PENALTY)):
            step = max(newton_step(rows_by_term[term], _L1_PENALTY), -weights[term])
            weights[term] += step
            margins[rows_by_term[term]] += step
        if np.abs(margins - previous_margins).max() < _TOLERANCE:
            break
    return weights, intercept, is_toxic - _sigmoid(margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
