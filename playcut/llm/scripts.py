"""Word tokenization by Unicode script, and hashed character n-gram features."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playcut.llm.batches import sizes_to_offsets, parent_indices, concat_ranges
from playcut.llm.word_hashes import mix64

# Unicode blocks of widely used scripts. Letters outside these ranges map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
N_FEATURES = 2**FEATURE_BITS


def build_script_table() -> np.ndarray:
    """Map each code point to a script id. Letters and the marks of listed scripts get an id; all others get 0."""
    is_letter = np.char.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    table = np.where(is_letter, OTHER_SCRIPT, 0).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[
                [
                    code_point
                    for code_point in range(first, last + 1)
                    if unicodedata.category(chr(code_point))[0] in "LM"
                ]
            ] = script_id
    return table


class ScriptWords:
    """The lowercased words of a batch of non-null texts, in input order.

    A word is a run of letters in a single script. A text without letters has no words.

    Attributes:
        text_no: Index of the text that contains each word.
        starts: Start offset of each word within its text, in code points.
        lengths: Length of each word.
        spelling: Dictionary index of each word, so that only distinct words need to be scored.
        scripts: Script id of each distinct word.
        n_grams: Number of n-grams of each length per distinct word: one ends at each letter and one at the word's end.
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        lowercased = [
            text if any(map(str.isalpha, text)) else ""
            for text in pc.utf8_lower(texts).to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
        )
        script_ids = script_table.take(code_points)
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        word_run_idx = np.flatnonzero(script_ids[boundaries])
        starts = boundaries[word_run_idx]
        self.lengths = boundaries[word_run_idx + 1] - starts

        text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in lowercased])) + 1
        )
        self.text_no = parent_indices(np.diff(np.searchsorted(starts, text_starts)))
        self.starts = starts - text_starts[self.text_no]

        buffers = [
            None,
            pa.py_buffer(4 * sizes_to_offsets(self.lengths)),
            pa.py_buffer(code_points.compress(script_ids > 0)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        representative_idx = np.zeros(len(encoded.dictionary), np.int64)
        representative_idx[self.spelling] = np.arange(len(starts))
        self.scripts, self.n_grams = (
            script_ids[starts[representative_idx]],
            self.lengths[representative_idx] + 1,
        )
        self._letters = code_points[
            concat_ranges(starts[representative_idx], self.n_grams)
        ].astype(np.uint64)
        self._letters[sizes_to_offsets(self.n_grams)[1:] - 1] = ord(" ")

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the concatenated n-gram hashes of all distinct words, one array per n-gram length."""
        positions = concat_ranges(0, self.n_grams)
        hashes = np.zeros(len(self._letters), np.uint64)
        for lag in range(MAX_NGRAM_LENGTH):
            hashes = mix64(
                hashes
                + np.where(positions >= lag, np.roll(self._letters, lag), ord(" "))
            )
            yield (hashes >> (64 - FEATURE_BITS)).view(np.int64)
