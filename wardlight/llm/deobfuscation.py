"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

The channel model gives each observed character a set of candidates with costs: `1` may become `i` or
`l`, and a repeated letter or a separator between single letters may be deleted. The candidates form a
lattice. A character language model scores its paths, and Viterbi finds the lowest-cost one.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntFlag

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    ranges,
    iter_row_slices,
    find_run_starts,
    broadcast_model,
    sanitize_text,
)
from wardlight.llm.characters import Characters, find_true_runs

# Digits and symbols that rarely appear in a word except as substitutes for these letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "£": "l",
}
# Punctuation that may also replace or mask a letter.
PUNCTUATION = {"!": "il", "|": "li", "+": "t", "(": "c", "#": "h", "*": "aeiou"}
# Cyrillic letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
}

# The vocabulary is the word boundary, the letters a to z, and one symbol for all other letters.
_BORDER, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)
# Costs are negative natural log probabilities, scaled by this factor and stored as integers.
_COST_SCALE = 16
_COST_BITS = 20
# Longer words are split into segments to bound the number of Viterbi steps.
_MAX_SEGMENT_LENGTH = 96


class CharacterContext(IntFlag):
    """Flags describing the context of an observed character."""

    REPEATED = 1
    DRAWN_OUT = 2
    BETWEEN_SINGLES = 4
    INSIDE_WORD = 8


# Cost of deleting a character in each context.
_SKIP_COSTS = {
    CharacterContext.REPEATED: 6,
    CharacterContext.DRAWN_OUT: 0.5,
    CharacterContext.BETWEEN_SINGLES: 0.5,
    CharacterContext.INSIDE_WORD: 3,
}


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model.

    `costs[context, symbol]` is the cost of a symbol given the previous three in the same word.
    """

    costs: np.ndarray

    def restore(self, texts: pa.Array) -> Characters:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        chars = Characters.of(texts)
        chars = _drop_zero_codes(
            chars.translate(_normalize_character, np.uint32), chars.offsets
        )
        starts, sizes, context_flags = _find_ambiguous_segments(chars)
        positions = ranges(starts, sizes)
        codes = chars.codes.copy()
        codes[positions] = self._viterbi(
            _Lattice(codes[positions], context_flags[positions]), sizes
        )
        return _drop_zero_codes(codes, chars.offsets)

    def _viterbi(self, lattice: "_Lattice", sizes: np.ndarray) -> np.ndarray:
        """Return the code point at each position on the lowest-cost path through its segment.

        All segments are decoded as a batch. Only the best path per segment and context is kept.
        """
        offsets = sizes_to_offsets(sizes)
        segment = np.arange(len(sizes))
        context, cost, backpointers = np.zeros((3, len(sizes)), np.int64)
        steps = []
        while len(segment):
            position = offsets[segment] + len(steps)
            path, arc = lattice.arcs_at(position)
            segment = segment[path]
            context = context[path]
            position = position[path]
            symbol = lattice.symbols[arc]
            is_skip = lattice.codes[arc] == 0
            is_last = position + 1 == offsets[segment + 1]
            cost = (
                cost[path]
                + lattice.costs[arc]
                + np.where(is_skip, 0, self.costs[context, symbol])
            )
            context = np.where(
                is_skip,
                context,
                (context * _SYMBOLS + symbol) % _NUM_CONTEXTS * (symbol != _BORDER),
            )
            state = segment * _NUM_CONTEXTS + np.where(is_last, 0, context)
            order = np.argsort(state << _COST_BITS | cost, kind="stable")
            best = order[find_run_starts(state[order])]
            steps.append(
                (position[best], arc[best], backpointers[path[best]], is_last[best])
            )
            backpointers = np.flatnonzero(~is_last[best])
            segment = segment[best[backpointers]]
            context = context[best[backpointers]]
            cost = cost[best[backpointers]]
        decoded = np.zeros(offsets[-1], np.uint32)
        best_paths = np.zeros(0, np.int64)
        for position, arc, backpointers, is_last in reversed(steps):
            best_paths = np.concatenate([best_paths, np.flatnonzero(is_last)])
            decoded[position[best_paths]] = lattice.codes[arc[best_paths]]
            best_paths = backpointers[best_paths]
        return decoded


def train_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Train a character 4-gram model with Witten-Bell smoothing.

    The model has a fixed size of about 1 MB. An empty corpus gives a uniform distribution.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    totals = (
        texts.mapInArrow(_count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    costs = (
        np.rint(-_COST_SCALE * np.log(probabilities))
        .astype(np.int16)
        .reshape(_NUM_CONTEXTS, _SYMBOLS)
    )
    costs[0, _BORDER] = 0
    return CharacterModel(costs)


def deobfuscate_texts(
    docs: DataFrame,
    model: CharacterModel,
    text_column: str = "text",
    result_column: str = "restored",
) -> DataFrame:
    """Add or replace `result_column` with the full deobfuscated, lowercase text.

    Null texts become empty strings. All rows and other columns are preserved.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    restored = apply_text_udf(
        lambda texts: model_broadcast.value.restore(texts).texts(),
        "string",
        text_column,
    )
    return docs.withColumn(result_column, restored)


class _Lattice:
    """Candidate arcs for each position, shared by positions with the same character and context flags."""

    def __init__(self, codes: np.ndarray, context_flags: np.ndarray):
        keys = pa.array(codes << 8 | context_flags).dictionary_encode()
        candidates_by_key = [
            get_candidate_costs(chr(key >> 8), CharacterContext(key & 0xFF))
            for key in keys.dictionary.to_pylist()
        ]
        arcs = [arc for candidates in candidates_by_key for arc in candidates.items()]
        self._kinds = keys.indices.to_numpy()
        self._offsets = sizes_to_offsets(
            [len(candidates) for candidates in candidates_by_key]
        )
        self.codes = np.array(
            [ord(candidate or "\0") for candidate, _ in arcs], np.uint32
        )
        self.symbols = np.array(
            [_to_symbol_id(candidate or " ") for candidate, _ in arcs], np.int64
        )
        self.costs = np.array([cost * _COST_SCALE for _, cost in arcs], np.int64)

    def arcs_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all arcs at the given positions as (indices into `positions`, arc indices)."""
        key_indices = self._kinds[positions]
        counts = self._offsets[key_indices + 1] - self._offsets[key_indices]
        return np.repeat(np.arange(len(positions)), counts), ranges(
            self._offsets[key_indices], counts
        )


def get_candidate_costs(
    character: str, context_flags: CharacterContext
) -> dict[str, float]:
    """Return the channel cost of each candidate for a character. An empty string means deletion."""
    candidates = {
        character: (
            2
            if character in LOOKALIKES
            and CharacterContext.REPEATED not in context_flags
            else 0
        )
    }
    for table, cost in ((LOOKALIKES, 1), (PUNCTUATION, 4), (HOMOGLYPHS, 4)):
        candidates |= dict.fromkeys(table.get(character, ""), cost)
    if context_flags:
        candidates[""] = min(
            cost for flag, cost in _SKIP_COSTS.items() if flag in context_flags
        )
    return candidates


def _find_ambiguous_segments(
    chars: Characters,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and sizes of ambiguous word segments, and every character's context flags.

    Segments include the word's trailing delimiter. Outside them, the lattice has only one path.
    """
    codes = chars.codes
    is_letter = chars.translate(str.isalpha, bool)
    is_substitute = chars.translate(
        lambda char: char in LOOKALIKES or char in PUNCTUATION or char in HOMOGLYPHS,
        bool,
    )
    is_word_char = is_letter | is_substitute
    is_repeated = is_word_char & (codes == np.roll(codes, 1))
    is_elongated = is_repeated & (np.roll(is_repeated, 1) | np.roll(is_repeated, -1))
    context_flags = is_repeated * np.uint8(
        CharacterContext.REPEATED
    ) | is_elongated * np.uint8(CharacterContext.DRAWN_OUT)

    starts, ends = find_true_runs(is_word_char)
    gap_starts = ends[:-1]
    gap_widths = starts[1:] - ends[:-1]
    is_single_char = ends - starts == 1
    is_same_line = (
        np.diff(np.searchsorted(np.flatnonzero(codes == ord("\n")), starts)) == 0
    )
    context_flags[
        gap_starts[is_same_line & (gap_widths == 1) & (codes[gap_starts] != ord(" "))]
    ] = CharacterContext.INSIDE_WORD
    is_spaced = np.pad(
        is_same_line & (gap_widths <= 3) & is_single_char[:-1] & is_single_char[1:], 1
    )
    is_spelled_out = is_spaced[1:-1] & (is_spaced[:-2] | is_spaced[2:])
    context_flags[ranges(gap_starts[is_spelled_out], gap_widths[is_spelled_out])] = (
        CharacterContext.BETWEEN_SINGLES
    )

    is_ambiguous = is_substitute | (context_flags > 0)
    starts, ends = find_true_runs(is_word_char | is_ambiguous)
    needs_decoding = np.logical_or.reduceat(
        is_ambiguous, starts
    ) & np.logical_or.reduceat(is_letter, starts)
    starts = starts[needs_decoding]
    ends = ends[needs_decoding] + 1
    n_segments = -((starts - ends) // _MAX_SEGMENT_LENGTH)
    starts = (
        np.repeat(starts, n_segments)
        + ranges(np.zeros_like(n_segments), n_segments) * _MAX_SEGMENT_LENGTH
    )
    return (
        starts,
        np.minimum(np.repeat(ends, n_segments) - starts, _MAX_SEGMENT_LENGTH),
        context_flags,
    )


def _normalize_character(character: str) -> int:
    """Return the normalized lowercase code point, or 0 for format characters and combining accents."""
    if unicodedata.category(character) == "Cf" or "̀" <= character <= "ͯ":
        return 0
    if character.isspace() and character != "\n":
        return ord(" ")
    normalized = unicodedata.normalize("NFKC", character)
    return ord((normalized if len(normalized) == 1 else character).lower()[0])


def _to_symbol_id(character: str) -> int:
    if not character.isalpha():
        return _BORDER
    base = unicodedata.normalize("NFKD", character).lower()[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else _OTHER_LETTER


def _drop_zero_codes(codes: np.ndarray, offsets: np.ndarray) -> Characters:
    return Characters(
        codes[codes != 0],
        offsets - np.searchsorted(np.flatnonzero(codes == 0), offsets),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in batches:
        for rows in iter_row_slices(batch["text"]):
            ngrams = symbols = Characters.of(batch["text"][rows]).translate(
                _to_symbol_id, np.int32
            )
            for _ in range(_NGRAM_ORDER - 1):
                ngrams = np.roll(ngrams * (symbols != _BORDER), 1) * _SYMBOLS + symbols
            counts += np.bincount(ngrams, minlength=len(counts))
    counts[_BORDER] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})
