"""Tokenize text and extract word-shape features: case, digits, length, punctuation and spacing.

Apart from a few cue words, there are no lexical features. A model therefore needs few examples,
is language-independent, and cannot leak the personal data that it was trained on.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.characters import (
    Characters,
    SpanHasher,
    extend_hashes,
    find_true_runs,
    mix64,
)

FEATURE_BITS = 17

# Words that signal personal data or are part of it. Words on the same line share one feature.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau mme monsieur madame sra señor señora",
    "name named patient signed author nom nombre",
    "password passwd pwd secret token key apikey bearer passwort contraseña",
    "phone tel telephone fax mobile call telefon téléphone teléfono",
    "ssn security",
    "street avenue road lane boulevard drive",
    "at",
    "dot",
    "com org net edu gov",
    "version commit checksum sha md5 sha256 isbn order invoice",
)

_DIGIT, _LOWER, _UPPER, _SIGN = 1, 2, 4, 8
# Bucket boundaries for token length, which is more informative for numbers than for words.
_NUMBER_LENGTHS = (2, 3, 4, 5, 6, 9, 13, 20, 32)
_WORD_LENGTHS = (2,)
_CONTEXT_RADIUS = 4
# Each template combines the shapes at these offsets from the token. The token's own shape appears three
# times, so it is learned faster than the many ordinary context tokens that weigh against any span.
_FEATURE_TEMPLATES = (
    *[(offset,) for offset in (*range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1), 0, 0)],
    (-1, 0),
    (0, 1),
    (-2, -1, 0),
    (-1, 0, 1),
    (0, 1, 2),
)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric runs, single symbols and line breaks. Text i starts at token `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def tokenize(text: Characters) -> Tokens:
    """Tokenize all texts and compute hashed features. Context windows never cross text boundaries."""
    char_classes = text.translate(_classify_character, np.uint8)
    is_symbol = char_classes == _SIGN
    in_word = (char_classes > 0) & ~is_symbol
    starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
    ends = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1
    positions = np.arange(len(starts)) + _CONTEXT_RADIUS * text.text_of(starts)
    padded = np.zeros(len(starts) + _CONTEXT_RADIUS * (len(text) + 2), np.uint64)
    padded[positions + _CONTEXT_RADIUS] = _compute_shapes(
        text, char_classes, starts, ends
    )
    features = np.empty((len(_FEATURE_TEMPLATES), len(starts)), np.int64)
    for template_index, template in enumerate(_FEATURE_TEMPLATES):
        hashes = np.full(1, template_index + 1, np.uint64)
        for offset in template:
            hashes = extend_hashes(
                hashes,
                padded[
                    _CONTEXT_RADIUS + offset : len(padded) - _CONTEXT_RADIUS + offset
                ],
            )
        features[template_index] = (mix64(hashes) >> np.uint64(64 - FEATURE_BITS))[
            positions
        ]
    return Tokens(starts, ends, np.searchsorted(starts, text.offsets), features)


def _classify_character(character: str) -> int:
    if character.isalnum():
        return (
            _UPPER if character.isupper() else _LOWER if character.isalpha() else _DIGIT
        )
    return 0 if character.isspace() and character != "\n" else _SIGN


def _compute_shapes(
    text: Characters, char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    class_mask = np.bitwise_or.reduceat(char_classes, starts)
    lengths = ends - starts
    length_bucket = np.where(
        class_mask & _DIGIT,
        np.digitize(lengths, _NUMBER_LENGTHS),
        np.digitize(lengths, _WORD_LENGTHS),
    )
    symbol_code = np.where(class_mask == _SIGN, np.minimum(text.codes[starts], 128), 0)
    is_capitalized = (char_classes[starts] == _UPPER) & (class_mask & _DIGIT == 0)
    follows_space = char_classes[starts - 1] == 0
    shapes = np.zeros(len(starts), np.uint64)
    for field in (
        class_mask,
        length_bucket,
        symbol_code,
        is_capitalized,
        follows_space,
        _lookup_cue_groups(text, starts, ends),
    ):
        shapes = shapes << np.uint64(8) | field.astype(np.uint64)
    return shapes


def _lookup_cue_groups(
    text: Characters, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each token's 1-based group index in `CUE_WORDS`, or 0 if it is not a cue word."""
    cues = Characters.of(pa.array(CUE_WORDS))
    cue_starts, cue_ends = find_true_runs(cues.translate(str.isalnum, bool))
    token_hashes = SpanHasher(
        text.translate(lambda character: ord(character.lower()[0]), np.uint32)
    )(starts, ends)
    cue_indices = pc.index_in(
        token_hashes, pa.array(SpanHasher(cues.codes)(cue_starts, cue_ends))
    )
    return np.append(cues.text_of(cue_starts) + 1, 0)[
        cue_indices.fill_null(-1).to_numpy()
    ]
