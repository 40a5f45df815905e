"""Encode and decode Arrow arrays with a tokenizer file, matching the output of the tokenizers library."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlight.llm.batches import to_list_array

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger batches contain more repeated words, so deduplication saves more work.
ENCODE_BATCH_BYTES = 4 * 1024 * 1024

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 500


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TokenizerCodec:
    """Encodes without special tokens, truncation or padding, and preserves special tokens when decoding.

    The tokenizer file is read once and the codec is broadcast to tasks. If the tokenizer discards
    whitespace, words are independent of each other and each distinct word is encoded only once.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._word_separator()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)
        vocab_size = self._tokenizer.get_vocab_size()
        self._spellings = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text into token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. The texts must not be null."""
        if self._separator is None:
            return self._encode_each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text. The lists must not be null."""
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False)
            )
        offsets = ids.offsets.to_numpy()
        return pc.binary_join(
            to_list_array(self._spellings.take(ids.flatten()), offsets - offsets[0]),
            " ",
        )

    def _word_separator(self) -> int | None:
        """Return an added token's id to use as a separator, or None if words cannot be encoded independently."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        per_word_ids = np.concatenate(
            [self.encode_one(word) for word in ("One", "word,", "2")]
        )
        drops_whitespace = np.array_equal(
            self.encode_one(" One\n\tword, \r\v\f2 "), per_word_ids
        )
        all_single_word = all(
            token.content.split() == [token.content] for token in added_tokens.values()
        )
        return (
            min(added_tokens, default=None)
            if drops_whitespace and all_single_word
            else None
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words using a cache of the first words seen, which tend to include the frequent ones."""
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        is_new = np.ones(len(words), bool)
        is_new[input_positions[cache_hits]] = False
        new_words = words.filter(is_new)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_joined(new_words[i : i + _WORDS_PER_CALL].to_pylist())
            for i in batch_starts
        ]
        ids = pa.concat_arrays([self._word_ids.take(cache_hits), *new_ids])
        if (
            len(self._words) < _WORD_CACHE_SIZE
            and self._words.nbytes < 32 * _WORD_CACHE_SIZE
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([input_positions[cache_hits], np.flatnonzero(is_new)])
            )
        )

    def _encode_joined(self, words: Sequence[str]) -> pa.ListArray:
        """Encode the words as one joined string, which is twice as fast as encoding them individually."""
        joined = self._tokenizer.id_to_token(self._separator).join(words)
        ids = self._encode_each([joined]).values.to_numpy()
        separator_positions = np.flatnonzero(ids == self._separator)
        if len(separator_positions) != len(words) - 1:
            return self._encode_each(words)
        ends = np.append(separator_positions, len(ids)) - np.arange(len(words))
        return to_list_array(np.delete(ids, separator_positions), np.append(0, ends))

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
