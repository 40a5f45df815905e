"""Represent a batch of texts as a single code point array for vectorized NumPy operations."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlight.llm.batches import sizes_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class Characters:
    """Code points of concatenated, newline-terminated texts. Text i starts at `offsets[i]`."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, sizes_to_offsets([len(text) + 1 for text in strings]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> pa.Array:
        """Convert back to an Arrow string array, dropping the newline terminators."""
        joined = self.codes.tobytes().decode("utf-32-le")
        offsets = self.offsets.tolist()
        return pa.array(
            [joined[start : end - 1] for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )

    def translate(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map each character through `func`, calling it once per distinct character."""
        is_present = np.zeros(int(self.codes.max(initial=0)) + 1, bool)
        is_present[self.codes] = True
        lookup = np.zeros(len(is_present), dtype)
        lookup[is_present] = [func(chr(code)) for code in np.flatnonzero(is_present)]
        return lookup.take(self.codes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )


def lower_letter(character: str) -> int:
    """Return the lowercase code point of a letter, or 0 for any other character."""
    return ord(character.lower()[0]) if character.isalpha() else 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the rolling hashes after appending one value to each sequence."""
    return hashes * np.uint64(_HASH_BASE) + values


class SpanHasher:
    """Compute the 64-bit hash of any span of a sequence in constant time using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
        np.cumsum(powers * values + powers, out=self._sums[1:])
        self._inverse_powers = np.full(
            len(values) + 1, _INVERSE_HASH_BASE, np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
