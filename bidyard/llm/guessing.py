"""Estimate password guess counts, based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).

A password is modeled as a sequence of words, dates, repeats, keyboard walks and brute-force spans. Each
segment's cost is the logarithm of its guess count, and a value is scored by its minimum-cost
segmentation, which dynamic programming finds in time linear in its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from math import inf, log2
from typing import NamedTuple

# Placeholder secrets and common passwords, in guess order.
COMMON_WORDS = """
    password secret token key your my the here example test sample dummy changeme change me placeholder redacted
    hidden none null true false required optional string empty unknown undefined incorrect invalid wrong correct
    missing expired not too case sensitive stored protected enter insert new old default api user admin root login
    pass welcome letmein monkey dragon master hunter shadow sunshine princess football baseball superman iloveyou
    trustno freedom whatever hello love summer winter spring autumn michael jordan charlie
""".split()

# Unshifted and shifted US keyboard rows. Each row begins half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row, column, shifted)
    for shifted, rows in enumerate((KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak digits and symbols back to letters.
LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
DATE_PATTERN = re.compile(
    rf"{_DAY}([./-]?){_MONTH}\1{_YEAR}|{_MONTH}([./-]?){_DAY}\2{_YEAR}|{_YEAR}([./-]?){_MONTH}\3{_DAY}"
    r"|(?P<year>(?:19|20)[0-9]{2})"
)
DATE_LENGTHS = (4, 6, 8, 10)
LIKELY_YEARS = 100

# Character classes and their sizes. Brute force tries every class that occurs in the value.
CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}

WORD_LENGTHS = range(2, 21)
MAX_PERIOD = 16

# Cost in bits of choosing one of the five patterns, and of extending a repeat or a straight keyboard walk.
SEGMENT_BITS, GOING_ON_BITS = log2(5), 0.25


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int


class GuessEstimate(NamedTuple):
    """The base-2 logarithm of the number of guesses, and the segmentation that achieves it."""

    bits: float
    segments: list[Segment]


def rank_words(words: Iterable[str] = ()) -> dict[str, int]:
    """Map each lowercased word to its 1-based guess rank, ranking `COMMON_WORDS` ahead of `words`."""
    unique_words = dict.fromkeys(word.lower() for word in (*COMMON_WORDS, *words))
    return {word: rank for rank, word in enumerate(unique_words, 1)}


def estimate_guesses(value: str, ranks: Mapping[str, int]) -> GuessEstimate:
    """Find the minimum-cost segmentation of `value` using the dictionary `ranks`. An empty value costs 0 bits.

    Words and dates are short, so all matches ending at each position are checked. Brute-force spans, walks and
    repeats are unbounded but have a per-character cost, so only the cheapest active run of each is tracked.
    """
    bits_per_char = brute_force_bits(value)
    best = [(0.0, 0, "")]
    runs: dict[tuple[str, int], tuple[float, int]] = {}
    for index in range(len(value)):
        new_segment_bits = best[index][0] + SEGMENT_BITS
        prev_runs, runs = runs, {}
        for run, first_bits, next_bits in iter_run_costs(value, index, bits_per_char):
            bits, start = prev_runs.get(run, (inf, 0))
            runs[run] = min(
                (bits + next_bits, start), (new_segment_bits + first_bits, index)
            )
        candidates = [
            (bits, start, pattern) for (pattern, _), (bits, start) in runs.items()
        ]
        for pattern, start, bits in match_words_and_dates(value, index + 1, ranks):
            candidates.append((best[start][0] + SEGMENT_BITS + bits, start, pattern))
        best.append(min(candidates))

    segments, end = [], len(value)
    while end:
        _, start, pattern = best[end]
        segments.append(Segment(pattern, start, end))
        end = start
    return GuessEstimate(best[-1][0], segments[::-1])


def brute_force_bits(value: str) -> float:
    return log2(
        sum(
            size
            for char_class, size in CHARSET_SIZES.items()
            if re.search(char_class, value)
        )
        or 1
    )


def iter_run_costs(
    value: str, index: int, bits_per_char: float
) -> Iterator[tuple[tuple[str, int], float, float]]:
    """Yield ((pattern, period), cost to start, cost to extend) for each run that can include `value[index]`."""
    yield ("brute_force", 0), bits_per_char, bits_per_char
    if value[index] in KEY_POSITIONS:
        yield ("walk", 0), log2(len(KEY_POSITIONS)), _keyboard_walk_bits(value, index)
    for period in range(1, min(index, MAX_PERIOD) + 1):
        if value[index] == value[index - period]:
            yield ("repeat", period), log2(period) + GOING_ON_BITS, GOING_ON_BITS


def match_words_and_dates(
    value: str, end: int, ranks: Mapping[str, int]
) -> Iterator[tuple[str, int, float]]:
    """Yield the pattern, start and cost of each word and date that ends at `end`."""
    for length in WORD_LENGTHS:
        if length > end:
            return
        token = value[end - length : end]
        lower = token.lower()
        if rank := ranks.get(lower) or 4 * ranks.get(
            lower.translate(LEET_SUBSTITUTIONS), 0
        ):
            yield "word", end - length, log2(rank) + _case_bits(token)
        if length in DATE_LENGTHS and (date_match := DATE_PATTERN.fullmatch(token)):
            guesses_per_year = (
                1 if date_match["year"] else 366 if token.isdigit() else 3 * 366
            )
            yield "date", end - length, log2(LIKELY_YEARS * guesses_per_year)


def _case_bits(word: str) -> float:
    if word == word.lower():
        return 0
    return 1 if word in (word.upper(), word.capitalize()) else len(word)


def _keyboard_walk_bits(value: str, index: int) -> float:
    offset = _key_offset(value, index)
    if offset not in ADJACENT_KEY_OFFSETS:
        return inf
    shift_changed = KEY_POSITIONS[value[index]][2] != KEY_POSITIONS[value[index - 1]][2]
    return shift_changed + (
        GOING_ON_BITS
        if offset == _key_offset(value, index - 1)
        else log2(len(ADJACENT_KEY_OFFSETS))
    )


def _key_offset(value: str, index: int) -> tuple[int, int] | None:
    """Return the (row, column) offset from the previous character's key, or None if either key is missing."""
    prev_key = KEY_POSITIONS.get(value[index - 1])
    key = KEY_POSITIONS.get(value[index])
    return (
        (key[0] - prev_key[0], key[1] - prev_key[1])
        if index and prev_key and key
        else None
    )
