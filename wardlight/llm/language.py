"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, one bit per language
in each cell, so a few lookups return the bitmask of all languages that contain an n-gram. A text is
assigned the language with the most hits, after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardlight.llm.batches import (
    apply_text_udf,
    iter_row_slices,
    broadcast_model,
    sanitize_text,
)
from wardlight.llm.characters import Characters, extend_hashes, lower_letter, mix64
from wardlight.scaling.scratch import materialize, scratch_scope
from wardlight.scaling.skew import join_small_table

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_HASHES = 3
# Lookup table: row v holds the eight bits of byte value v.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language, with the most frequent language first.

    Bit i % 8 of `cells[i // 8]` is the filter for language i. `usual_scores` holds the expected
    coverage of an unseen text in each language.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    usual_scores: np.ndarray

    def masks(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages that may contain it."""
        probed = [
            self.cells.take(indices, axis=1)
            for indices in _iter_bloom_indices(ngram_hashes, self.cells.shape[1])
        ]
        return np.bitwise_and.reduce(probed)

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the coverage per text and language, and the n-gram count per text.

        Coverage is the fraction of a text's n-grams found in a filter, corrected for false positives.
        """
        characters = Characters.of(texts)
        histograms = np.zeros((len(self.cells), len(texts) * 256))
        ngram_counts = np.zeros(len(texts))
        for positions, ngram_hashes in _iter_ngram_hashes(characters):
            text_indices = characters.text_of(positions)
            ngram_counts += np.diff(np.searchsorted(positions, characters.offsets))
            for histogram, masks in zip(histograms, self.masks(ngram_hashes)):
                histogram += np.bincount(
                    text_indices * 256 + masks, minlength=len(histogram)
                )
        popcounts = histograms.reshape(len(self.cells), len(texts), 256) @ _BYTE_TO_BITS
        hits = popcounts.transpose(1, 0, 2).reshape(len(texts), -1)[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (
            np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1),
            ngram_counts,
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the top-scoring language and its coverage for each text."""
        coverage, ngram_counts = self.coverage(texts)
        coverage = np.column_stack([coverage, np.zeros(len(texts))])
        best_indices = np.where(
            ngram_counts > 0, coverage.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, coverage.max(axis=1)], ["language", "score"]
        )

    def recognizes(
        self, texts: pa.Array, min_score: float, min_relative_score: float
    ) -> pa.Array:
        """Return whether each text has letters and meets both thresholds for its top-scoring language."""
        coverage, ngram_counts = self.coverage(texts)
        # Two standard errors of a proportion over n n-grams are at most 1 / sqrt(n).
        error_margins = 1 / np.sqrt(np.maximum(ngram_counts, 1))
        thresholds = (
            min_relative_score * self.usual_scores[coverage.argmax(axis=1)]
            - error_margins
        )
        return pa.array(
            (ngram_counts > 0)
            & (coverage.max(axis=1) >= np.maximum(thresholds, min_score))
        )


@scratch_scope()
def train_filters(
    docs: DataFrame,
    min_rate: float = 4e-6,
    min_relative_rate: float = 0.2,
    cell_bits: int = 21,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageBloomFilters:
    """Build one Bloom filter per language from the 2- to 4-grams of the labelled documents.

    A filter includes n-grams whose relative frequency in the language is at least `min_rate`, which
    caps it at 1 / `min_rate` entries. To exclude quotations from other languages, that frequency must
    also be at least `min_relative_rate` times the n-gram's highest frequency in any language. Each
    filter uses 2 ** `cell_bits` bits. Rows are not deduplicated. If no labelled text contains
    letters, the model has no languages.
    """
    language = col(language_column).cast("string").alias("language")
    labelled_df = docs.select(
        language, sanitize_text(text_column).alias("text")
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "language string, gram long, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = materialize(
        counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    )
    rate = col("n") / col("total")
    frequent_df = join_small_table(counts_df, totals_df, ["language"]).filter(
        rate >= min_rate
    )
    selected_df = frequent_df.withColumn(
        "highest", F.max(rate).over(Window.partitionBy("gram"))
    ).filter(rate >= min_relative_rate * col("highest"))

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << cell_bits, bool)
        for indices in _iter_bloom_indices(
            ngrams["gram"].to_numpy().view(np.uint64), len(bits)
        ):
            bits[indices] = True
        # Leave-one-out estimate: an n-gram seen only once would be unknown if its text were held out.
        counts = ngrams["n"].to_numpy()
        summary = (
            ngrams[:1]
            .select(["language", "total"])
            .append_column("known", [[counts[counts > 1].sum()]])
        )
        return summary.append_column("bits", [[np.packbits(bits).tobytes()]])

    filters_df = selected_df.groupBy("language").applyInArrow(
        build_bloom_filter, "language string, total long, known long, bits binary"
    )
    filters = sorted(filters_df.collect(), key=lambda row: (-row.total, row.language))
    cells = np.zeros((-(-len(filters) // 8), 1 << cell_bits), np.uint8)
    false_positive_rates = np.zeros(len(filters))
    for i, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        cells[i // 8] |= bits << i % 8
        false_positive_rates[i] = bits.mean() ** _NUM_HASHES
    expected_scores = np.array([row.known / row.total for row in filters])
    return LanguageBloomFilters(
        tuple(row.language for row in filters),
        cells,
        false_positive_rates,
        expected_scores,
    )


def identify_languages(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    text_column: str = "text",
    result_column: str = "identified",
) -> DataFrame:
    """Add or replace `result_column` with a (language, score) struct computed over each full text.

    The score is the fraction of the text's n-grams found in the language's filter, so it is low for
    languages not seen in training. Ties go to the language with more training text. Texts that are
    null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    All rows and other columns are preserved.
    """
    return docs.withColumn(result_column, _predict_language(docs, filters, text_column))


def drop_unidentified(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    min_score: float = 0.3,
    text_column: str = "text",
    min_relative_score: float = 0.55,
) -> DataFrame:
    """Return the rows written in a language the model was trained on, unchanged.

    Languages with the same script share enough n-grams to reach `min_score`, so a text must also reach
    `min_relative_score` times its language's expected score, with a wider tolerance for shorter texts.
    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not filters.languages:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return docs.filter(
        apply_text_udf(
            lambda texts: broadcast_filters.value.recognizes(
                texts, min_score, min_relative_score
            ),
            "boolean",
            text_column,
        )
    )


def _predict_language(
    docs: DataFrame, filters: LanguageBloomFilters, text_column: str
) -> Column:
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return apply_text_udf(
        lambda texts: broadcast_filters.value.identify(texts),
        "language string, score double",
        text_column,
    )


def _iter_ngram_hashes(
    characters: Characters,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (end positions, hashes) for each n-gram length, over words padded with both boundaries."""
    letters = np.append(np.uint32(0), characters.translate(lower_letter, np.uint32))
    is_letter = letters != 0
    hashes = mix64(letters + np.uint64(1))
    within_word = np.ones(len(letters) - 1, bool)
    for end_offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = extend_hashes(hashes[:-1], letters[end_offset:])
        starts = np.flatnonzero(
            is_letter[:-1] | is_letter[1:] if end_offset == 1 else within_word
        )
        yield starts + (end_offset - 1), hashes[starts]
        within_word = within_word[:-1] & is_letter[end_offset:-1]


def _iter_bloom_indices(
    ngram_hashes: np.ndarray, num_cells: int
) -> Iterator[np.ndarray]:
    """Yield the n-grams' Bloom filter indices for each hash function, using double hashing."""
    base_hash, step = mix64(ngram_hashes).view(np.uint32).reshape(-1, 2).T
    return (
        (base_hash + np.uint32(i) * step) & np.uint32(num_cells - 1)
        for i in range(_NUM_HASHES)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            partial_counts = [
                pc.value_counts(ngram_hashes.view(np.int64))
                for row_slice in iter_row_slices(texts)
                for _, ngram_hashes in _iter_ngram_hashes(
                    Characters.of(texts[row_slice])
                )
            ]
            grouped = pa.Table.from_struct_array(
                pa.concat_arrays(partial_counts)
            ).group_by("values", use_threads=False)
            sums = grouped.aggregate([("counts", "sum")])
            columns = {
                "language": pa.repeat(language, len(sums)),
                "gram": sums["values"],
                "n": sums["counts_sum"],
            }
            yield from pa.table(columns).to_batches()
