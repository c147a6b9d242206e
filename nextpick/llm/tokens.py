"""Batch tokenisation of texts.

A byte-level tokenizer never merges across the start of a word, so each distinct word in a block is
encoded once and each text is assembled from those token ids. The output matches calling the tokenizer
directly, at a fraction of the cost. Other tokenizer types fall back to encoding each text in full.
"""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from nextpick.llm.texts import pack_binary, concat_ranges, unpack_binary
from nextpick.operators.batches import to_numpy

_WORDS_PER_CALL = 256
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BlockTokenizer:
    """Encodes texts without adding special tokens. Disables truncation and padding on the wrapped tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._is_wordwise = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
            and all(
                token.content.split() == [token.content] and not token.rstrip
                for token in added_tokens.values()
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
            self._is_wordwise &= not token.lstrip

    def encode(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in a binary column of valid UTF-8."""
        data, bounds = unpack_binary(texts)
        if not self._is_wordwise or not len(data):
            yield from (self._ids(data[start:end]) for start, end in pairwise(bounds))
            return
        word_bounds = self._word_cuts(data, bounds)
        words = pack_binary(data, word_bounds).dictionary_encode()
        ids, id_bounds = self._encode_words(*unpack_binary(words.dictionary))
        word_codes = to_numpy(words.indices, np.int32)
        id_counts = np.diff(id_bounds)
        for start, end in pairwise(np.searchsorted(word_bounds, bounds)):
            text_codes = word_codes[start:end]
            yield ids[concat_ranges(id_bounds[text_codes], id_counts[text_codes])]

    def _ids(self, data: np.ndarray) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [data.tobytes().decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: spaces or newlines followed by a word in the same text."""
        is_safe = np.zeros(len(data) + 1, bool)
        is_safe[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & self._starts_word[data[1:]]
        is_safe[bounds - 1] = False
        return is_safe

    def _word_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_boundary = self._safe_cuts(data, bounds)
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and their bounds. Words starting at a safe split point are encoded in batches."""
        is_batch_start = ~self._safe_cuts(data, bounds)[bounds]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = np.concatenate(
            [
                self._ids(data[start:end])
                for start, end in pairwise(bounds[is_batch_start])
            ]
        )
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )
