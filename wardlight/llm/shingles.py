"""Word shingling, MinHash signatures and pairwise similarity within a bounded block of texts.

Candidates are pruned as in Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from wardlight.llm.batches import sizes_to_offsets, ranges, find_run_starts
from wardlight.llm.characters import (
    Characters,
    SpanHasher,
    extend_hashes,
    find_true_runs,
    mix64,
)

VALUE_BYTES = 2

_VALUES_PER_STEP = 32
_ROW_BLOCK_SIZE = 64
_COLUMN_BLOCK_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH parameters for finding near-duplicate pairs.

    Texts are lowercased and split on whitespace. A text with fewer than `words` words forms a single
    shingle. With the defaults, a pair exactly at the threshold shares no band with probability 3e-6
    and is pruned with a probability of the same order. Both drop quickly above the threshold.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    band_width: int = 5
    tolerance: float = 1e-6

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature (16 bits per value), or null if it has no words."""
        tokenized = _TokenizedTexts(texts, self.words)
        hashes = tokenized.shingle_hashes().astype(np.uint32)
        has_words = tokenized.shingle_counts > 0
        starts = sizes_to_offsets(tokenized.shingle_counts)[:-1][has_words]
        seeds = mix64(
            np.arange(1, self.bands * self.band_width + 1, dtype=np.uint64)
        ).view(np.uint32)
        minhashes = np.zeros((len(texts), len(seeds) // 2), np.uint64)
        for i, (factor, addend) in enumerate(seeds.reshape(-1, 2)):
            minhashes[has_words, i] = np.minimum.reduceat(
                hashes * (factor | 1) + addend, starts
            )
        return pa.array(
            [row.tobytes() for row in mix64(minhashes).astype("<u2")],
            pa.binary(),
            mask=~has_words,
        )

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) given the observed match count, assuming a uniform prior."""
        n, t = num_compared + 1, self.threshold
        return sum(
            math.comb(n, i) * t**i * (1 - t) ** (n - i) for i in range(matches + 1)
        )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared so far."""
        num_hashes = self.bands * self.band_width
        return {
            num_compared: next(
                (
                    m
                    for m in range(num_compared)
                    if self.posterior(m, num_compared) >= self.tolerance
                ),
                num_compared,
            )
            for num_compared in [
                *range(_VALUES_PER_STEP, num_hashes, _VALUES_PER_STEP),
                num_hashes,
            ]
        }

    def prune(
        self, minhashes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare MinHash values incrementally, dropping pairs once they are unlikely to reach the threshold."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.fewest_matches.items():
            matches += (minhashes[left, start:end] == minhashes[right, start:end]).sum(
                axis=1
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            start = end
        return left, right

    def links(
        self, texts: pa.Array, signatures: pa.Array, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the near-duplicate pairs allowed by the `pair_mask` matrix, with their exact similarity."""
        minhashes = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
            len(texts), -1
        )
        band_keys = np.zeros(1, np.uint64)
        for i in range(self.band_width):
            band_keys = extend_hashes(band_keys, minhashes[:, i :: self.band_width])
        candidates = []
        for start in range(0, len(texts), _ROW_BLOCK_SIZE):
            left, right = np.nonzero(pair_mask[start : start + _ROW_BLOCK_SIZE])
            shares_band = (band_keys[left + start] == band_keys[right]).any(axis=1)
            candidates.append(
                self.prune(minhashes, left[shares_band] + start, right[shares_band])
            )
        left, right = np.concatenate(candidates, axis=1)
        similarities = self.jaccard(texts, left, right) if len(left) else np.zeros(0)
        is_match = similarities >= self.threshold
        return left[is_match], right[is_match], similarities[is_match]

    def jaccard(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of texts from their word shingles.

        Shingles that occur in the same set of texts are merged into one weighted column. Near-duplicates
        have few such columns, so one matrix product gives all their intersection sizes.
        """
        is_paired = np.zeros(len(texts), bool)
        is_paired[left] = is_paired[right] = True
        tokenized = _TokenizedTexts(texts.filter(is_paired), self.words)
        shingle_ids, text_indices = tokenized.holdings(tokenized.shingle_numbers())
        text_indices = np.flatnonzero(is_paired)[text_indices]
        starts = find_run_starts(shingle_ids)
        doc_freqs = np.diff(starts, append=len(shingle_ids))
        fingerprints = np.add.reduceat(
            mix64(text_indices.astype(np.uint64) + 1), starts
        )
        _, unique_indices, weights = np.unique(
            fingerprints[doc_freqs > 1], return_index=True, return_counts=True
        )
        starts = starts[doc_freqs > 1][unique_indices]
        doc_freqs = doc_freqs[doc_freqs > 1][unique_indices]
        intersections = np.zeros(len(left))
        for offset in range(0, len(weights), _COLUMN_BLOCK_SIZE):
            columns = slice(offset, offset + _COLUMN_BLOCK_SIZE)
            counts = doc_freqs[columns]
            incidence = np.zeros((len(texts), len(counts)))
            incidence[
                text_indices[ranges(starts[columns], counts)],
                np.repeat(np.arange(len(counts)), counts),
            ] = 1
            shared_counts = (
                incidence[: left.max() + 1]
                * weights[columns]
                @ incidence[right.min() :].T
            )
            intersections += shared_counts[left, right - right.min()]
        sizes = np.bincount(text_indices, minlength=len(texts))
        return intersections / (sizes[left] + sizes[right] - intersections)

    def centre(self, texts: pa.Array) -> bytes:
        """Return the hashes of the shingles that occur in more than half of the texts."""
        tokenized = _TokenizedTexts(texts, self.words)
        hashes, shingle_ids = np.unique(tokenized.shingle_hashes(), return_inverse=True)
        return hashes[
            2 * np.bincount(tokenized.holdings(shingle_ids)[0]) > len(texts)
        ].tobytes()

    def is_near(self, texts: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the texts within half the maximum allowed Jaccard distance of `centre`.

        By the triangle inequality, any two such texts meet the similarity threshold.
        """
        tokenized = _TokenizedTexts(texts, self.words)
        hashes, inverse = np.unique(tokenized.shingle_hashes(), return_inverse=True)
        (shingle_ids, text_indices), centre_hashes = tokenized.holdings(
            inverse
        ), np.frombuffer(centre, np.uint64)
        intersections = np.bincount(
            text_indices, np.isin(hashes, centre_hashes)[shingle_ids], len(texts)
        )
        unions = (
            np.bincount(text_indices, minlength=len(texts))
            + len(centre_hashes)
            - intersections
        )
        return 2 * intersections > (1 + self.threshold) * unions


class _TokenizedTexts:
    """A batch of texts split into words and grouped into shingles."""

    def __init__(self, texts: pa.Array, size: int):
        characters = Characters.of(texts)
        self.codes = characters.translate(
            lambda c: 0 if c.isspace() else ord(c.lower()[0]) + 1, np.uint32
        )
        self.starts, self.ends = find_true_runs(self.codes != 0)
        self._size, self._offsets = size, np.searchsorted(
            self.starts, characters.offsets
        )
        word_counts = np.diff(self._offsets)
        self.shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)

    def by_shingle(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Gather `word_values` into one array per shingle position, zero-padded past the end of a text."""
        shingle_starts = ranges(self._offsets[:-1], self.shingle_counts)
        remaining_words = (
            np.repeat(self._offsets[1:], self.shingle_counts) - shingle_starts
        )
        return [
            word_values.take(shingle_starts + i, mode="clip") * (i < remaining_words)
            for i in range(self._size)
        ]

    def shingle_hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each shingle."""
        hashes = np.zeros(1, np.uint64)
        for word_hashes in self.by_shingle(
            SpanHasher(self.codes)(self.starts, self.ends)
        ):
            hashes = extend_hashes(hashes, word_hashes)
        return mix64(hashes)

    def holdings(self, shingle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs in ascending order, given one id per shingle."""
        text_indices = np.repeat(
            np.arange(len(self.shingle_counts)), self.shingle_counts
        )
        pairs = np.sort(shingle_ids.astype(np.int64) << 32 | text_indices)
        return np.divmod(pairs[find_run_starts(pairs)], 1 << 32)

    def shingle_numbers(self) -> np.ndarray:
        """Dictionary-encode the shingles into collision-free integer ids."""
        char_codes = self.codes[self.codes != 0]
        buffers = [
            None,
            pa.py_buffer(
                char_codes.itemsize * sizes_to_offsets(self.ends - self.starts)
            ),
            pa.py_buffer(char_codes),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        word_ids = np.column_stack(self.by_shingle(words.indices.to_numpy() + 1))
        shingles = pa.Array.from_buffers(
            pa.binary(word_ids.itemsize * self._size),
            len(word_ids),
            [None, pa.py_buffer(word_ids)],
        )
        return shingles.dictionary_encode().indices.to_numpy()
