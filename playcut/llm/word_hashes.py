"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcut.llm.batches import sizes_to_offsets, concat_ranges

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


class TokenizedTexts:
    """Non-null texts split into ASCII-lowercased words, indexed consecutively across the batch.

    Attributes:
        counts: The word count of each text.
        firsts: The index of each text's first word.
    """

    def __init__(self, texts: pa.Array, pattern: str) -> None:
        """Tokenize `texts`. `pattern` must match runs of one character class that includes all non-ASCII characters."""
        is_word_char = re.compile(pattern).match
        byte_table = bytes(
            byte if is_word_char(chr(byte)) else _SPACE
            for byte in bytes(range(256)).lower()
        )
        self._bytes = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).translate(byte_table)
        word_mask = np.frombuffer(self._bytes, np.uint8) != _SPACE
        word_bounds = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self._starts = word_bounds[0::2]
        self._ends = word_bounds[1::2]
        text_bounds = np.searchsorted(
            self._starts, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        lengths = self._ends - self._starts
        hashes = (
            self._eight_bytes(self._starts, lengths) + lengths.astype(np.uint64) * _STEP
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = self._eight_bytes(
            self._starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            hashes, word_idx, mix64(extra_blocks + offsets.astype(np.uint64) * _STEP)
        )
        return mix64(hashes)

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each word n-gram and the n-gram count per text. N-grams never span texts."""
        n_ngrams = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.firsts, n_ngrams), n_ngrams

    def run_hashes(
        self, ngram_size: int, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Hash the word n-grams at `starts`, defaulting to every position in the batch where a full n-gram fits."""
        n_ngrams = (
            max(len(self.hashes) - ngram_size + 1, 0) if starts is None else len(starts)
        )
        acc = np.zeros(n_ngrams, np.uint64)
        for offset in range(ngram_size):
            acc *= _STEP
            acc += (
                self.hashes[offset : offset + n_ngrams]
                if starts is None
                else self.hashes[starts + offset]
            )
        return mix64(acc)

    def _eight_bytes(self, offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        """Read eight bytes at each offset as a uint64, shifting out any bytes past the end of the word."""
        windows = np.ndarray((len(self._bytes) - 7,), "<u8", self._bytes, strides=(1,))
        return windows[offsets] << (8 * np.maximum(8 - n_remaining, 0)).astype(
            np.uint64
        )
