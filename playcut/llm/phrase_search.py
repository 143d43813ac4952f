"""Where patterns and values may stand in a text, told by short hashes that are computed for all places at once.

The hashes are a sieve of bounded size. It lets every true place through and a few others, which a join then removes.
Only the places that pass are looked at one by one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise

import numpy as np

from playcut.llm.batches import sizes_to_offsets
from playcut.llm.identifiers import (
    CONTEXT_CHARS,
    LEARNED_KIND,
    Span,
    find_base_spans,
    find_candidate_spans,
    find_remaining_spans,
    patterns_around,
)
from playcut.llm.word_hashes import mix64

# No token or pattern reaches across this, so texts that are joined by it can be searched as one.
SEPARATOR = "\n" * CONTEXT_CHARS

_KEY_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B1
# A character's code is multiplied by the upper bits of the one before, which tells anagrams apart.
_TIE_SHIFT = 16
# The classes of characters. Those from `_DIGIT` on make up words, which a well-formed entity splits only between two.
_SIGN, _DIGIT, _ASCII_LETTER, _UNDERSCORE, _OTHER_LETTER = range(1, 6)
_CHAR_CLASSES = {
    r"\w": _OTHER_LETTER,
    "_": _UNDERSCORE,
    "[A-Za-z]": _ASCII_LETTER,
    "[0-9]": _DIGIT,
    "[+@]": _SIGN,
}
# Only the first two planes of Unicode have letters with a case.
_N_CASED = 2**17
_WORD = re.compile(r"\w+")
_IDENTIFIER_HINT_CHAR = re.compile(r"[0-9@]")
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# Filled on first use. Unlike a function under `functools.cache`, a list can be sent along with a task.
_ALPHABET: list[np.ndarray] = []


class _PhraseHasher:
    """The `_phrase_key` of any stretches of a text, from running sums over its characters."""

    def __init__(self, text: str) -> None:
        self.points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        codes, self.classes = (table.take(self.points) for table in _get_alphabet())
        self.in_word = self.classes >= _DIGIT
        self._through = np.cumsum(
            codes * (1 + (np.roll(codes, 1) >> _TIE_SHIFT)), dtype=np.uint32
        )
        self._before = self._through - codes

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The key of each stretch, none of which may be empty."""
        return (
            self._through.take(ends - 1) - self._before.take(starts)
        ) * _HASH_MULTIPLIER >> (32 - _KEY_BITS)


def pattern_key(pattern: str) -> int:
    """The key of the words and punctuation beside a pattern's slot, and of the side on which they stand."""
    return (
        _phrase_key(pattern[:-2])
        if pattern.endswith(" _")
        else _phrase_key(pattern[2:]) ^ 1
    )


def outline(value: str) -> tuple[int, int, int | None, int]:
    """Enough to find a value without keeping it: its key, the key and start of any first word, and its length."""
    word = _WORD.search(value)
    key = _add_length_to_keys(_phrase_key(value), len(value))
    return key, _phrase_key(word[0]) if word else key, word and word.start(), len(value)


def find_slot_fillers(text: str, keys: Collection[int]) -> set[tuple[str, str]]:
    """`(pattern, token)` for the patterns with these keys and the tokens that are neither seeds nor candidates."""
    text, sieve = f"{SEPARATOR}{text}{SEPARATOR}", _build_key_bitmap(keys)
    phrases = _PhraseHasher(text.encode().translate(_DIGITS_TO_ZERO).decode())
    return {
        (pattern, text[span.start : span.end])
        for span in _find_tokens_at(
            text, phrases, *_find_slot_boundaries(phrases, sieve)
        )
        for pattern in patterns_around(text, span)
        if sieve[pattern_key(pattern)]
    }


def find_spans_by_outline(
    texts: Sequence[str],
    keys: Collection[int],
    shapes: Collection[tuple[int | None, int]],
) -> list[list[Span]]:
    """Per text, the spans of one `(lead, length)` that split no word and lie in no well-formed entity.

    Both the span and its first word must have one of the keys.
    """
    phrases = _PhraseHasher("\n".join(["", *texts, ""]))
    sieve = _build_key_bitmap(keys)
    offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    in_word = phrases.in_word
    edges = np.flatnonzero(in_word != np.roll(in_word, 1))
    words = edges[0::2][sieve.take(phrases.keys(edges[0::2], edges[1::2]))]
    stretches: list[set[tuple[int, int]]] = [set() for _ in texts]
    for lead, length in shapes:
        starts = np.flatnonzero(~in_word) if lead is None else words - lead
        starts = starts[(starts > 0) & (starts + length < len(in_word))]
        ends = starts + length
        passes = sieve.take(_add_length_to_keys(phrases.keys(starts, ends), length))
        starts = starts[passes & ~(in_word[ends - 1] & in_word[ends])]
        owners = np.searchsorted(offsets, starts, "right") - 1
        for owner, start in zip(
            owners.tolist(), (starts - offsets[owners]).tolist(), strict=True
        ):
            if start + length <= len(texts[owner]):
                stretches[owner].add((start, start + length))
    return [
        _exclude_entity_spans(text, found) if found else []
        for text, found in zip(texts, stretches, strict=True)
    ]


def _find_slot_boundaries(
    phrases: _PhraseHasher, sieve: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where a token may start after one or two words that pass the sieve, and where it may end before two."""
    classes = phrases.classes
    in_word = phrases.in_word
    changes = classes != np.roll(classes, 1)
    after_word = np.roll(in_word, 1)

    starts = np.flatnonzero(changes & in_word | (classes == _SIGN))
    opens_word = (in_word & ~after_word).take(starts)
    word_starts = np.concatenate([[0, 0], starts[opens_word]])
    n_earlier = np.cumsum(opens_word) - opens_word
    reaches = (
        np.maximum(word_starts[skipped:].take(n_earlier), starts - CONTEXT_CHARS)
        for skipped in (0, 1)
    )
    after_two, after_one = (
        sieve.take(phrases.keys(reach, starts)) for reach in reaches
    )

    ends = np.flatnonzero(changes & after_word)
    closes_word = ~in_word.take(ends)
    word_ends = np.concatenate([ends[closes_word], [len(classes)] * 2])
    reach = np.minimum(word_ends[1:].take(np.cumsum(closes_word)), ends + CONTEXT_CHARS)
    # A pattern whose last word is an underscore looks as if that were its slot, so its key tells nothing here.
    before_two = sieve.take(phrases.keys(ends, reach) ^ 1) | (
        phrases.points.take(reach - 1) == ord("_")
    )
    return starts[after_one | after_two], ends[before_two]


def _find_tokens_at(
    text: str, phrases: _PhraseHasher, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Span]:
    """The `other_spans` with one of these starts or ends.

    No token or entity holds a line break, or a space after a letter, so only the stretches between those are read.
    """
    after_letter = np.roll(phrases.classes, 1) > _DIGIT
    breaks = np.flatnonzero(
        (phrases.points == ord("\n")) | (phrases.points == ord(" ")) & after_letter
    )
    numbers = np.unique(np.searchsorted(breaks, np.concatenate([starts, ends])))
    wanted_starts = set(starts.tolist())
    wanted_ends = set(ends.tolist())
    for offset, limit in zip(
        breaks[numbers - 1].tolist(), breaks[numbers].tolist(), strict=True
    ):
        stretch, taken = text[offset:limit], []
        if _IDENTIFIER_HINT_CHAR.search(stretch):
            seeds = find_base_spans(stretch)
            taken = [*seeds, *find_candidate_spans(stretch, seeds)]
        for kind, start, end in find_remaining_spans(stretch, taken):
            if offset + start in wanted_starts or offset + end in wanted_ends:
                yield Span(kind, offset + start, offset + end)


def _exclude_entity_spans(
    text: str, stretches: Collection[tuple[int, int]]
) -> list[Span]:
    is_taken = bytearray(len(text))
    for _, start, end in find_base_spans(text):
        is_taken[start:end] = b"\1" * (end - start)
    return [
        Span(LEARNED_KIND, start, end)
        for start, end in sorted(stretches)
        if not all(is_taken[start:end])
    ]


def _build_key_bitmap(keys: Collection[int]) -> np.ndarray:
    passes = np.zeros(2**_KEY_BITS, bool)
    passes[np.fromiter(keys, np.intp)] = True
    return passes


def _add_length_to_keys(keys: int | np.ndarray, length: int) -> int | np.ndarray:
    return (keys + length) % 2**_KEY_BITS


def _phrase_key(phrase: str) -> int:
    """A hash that ignores case and the amount of white space."""
    codes = map(_get_alphabet()[0].item, map(ord, phrase))
    total = sum(
        code * (1 + (before >> _TIE_SHIFT)) for before, code in pairwise([0, *codes])
    )
    return total * _HASH_MULTIPLIER % 2**32 >> (32 - _KEY_BITS)


def _get_alphabet() -> list[np.ndarray]:
    if not _ALPHABET:
        _ALPHABET[:] = _build_char_tables()
    return _ALPHABET


def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point a hash that is the same for both cases and 0 for white space, and its class."""
    everything = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    folded = np.arange(len(everything), dtype=np.uint64)
    folded[:_N_CASED] = [ord(char.casefold()[0]) for char in everything[:_N_CASED]]
    codes = mix64(folded + 1).astype(np.uint32)
    classes = np.zeros(len(folded), np.uint8)
    # The lower case of İ is i and a combining dot, so that dot counts as nothing and i is not tied to what follows.
    codes[folded == ord("i")] %= 2**_TIE_SHIFT
    codes[[blank.start() for blank in re.finditer(r"[\ṡ]", everything)]] = 0
    for members, number in _CHAR_CLASSES.items():
        for run in re.finditer(f"{members}+", everything):
            classes[run.start() : run.end()] = number
    return codes, classes
