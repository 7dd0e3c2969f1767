"""Column expression helpers that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# `FENCE` delimits matches. Any existing occurrences in the text are first replaced with `FENCE_STAND_IN`.
FENCE, FENCE_STAND_IN = "\x01", "\x02"

# Number of context characters captured before a match.
CONTEXT_LENGTH = 40

# Prefix sums are stored per block of this many elements, since appending one per element would be quadratic.
BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_all(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match control characters.

    Each match is a struct of its `start` and `end` in code points, its `value`, the context `before` it and
    the character `after` it. Context stops at adjacent matches. Spark's regex functions do not return
    offsets for all matches, so they are computed by splitting at the matches and summing the part lengths.
    """
    delimited = F.regexp_replace(
        F.replace(text, F.lit(FENCE), F.lit(FENCE_STAND_IN)),
        pattern,
        f"{FENCE}$0{FENCE}",
    )

    def build_matches(parts: Column, offsets: Column) -> Column:
        def build_match(index: Column) -> Column:
            return F.struct(
                offsets[index].alias("start"),
                offsets[index + 1].alias("end"),
                parts[index].alias("value"),
                F.right(parts[index - 1], F.lit(CONTEXT_LENGTH)).alias("before"),
                F.left(parts[index + 1], F.lit(1)).alias("after"),
            )

        return F.transform(
            F.filter(
                F.sequence(F.lit(0), F.size(parts) - 1), lambda index: index % 2 == 1
            ),
            build_match,
        )

    def locate_matches(parts: Column) -> Column:
        offsets = let(
            F.transform(parts, lambda part: F.length(part)), _exclusive_prefix_sums
        )
        return let(offsets, lambda bound_offsets: build_matches(parts, bound_offsets))

    return let(F.split(delimited, FENCE), locate_matches)


def _exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of a non-empty array."""

    def sum_slice(start: Column, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(numbers, start + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    def scan_blocks(offsets: Column) -> Column:
        return F.transform(
            numbers,
            lambda _, index: offsets[(index / BLOCK_SIZE).cast("int")]
            + sum_slice(index - index % BLOCK_SIZE, index % BLOCK_SIZE),
        )

    block_offsets = F.aggregate(
        F.sequence(F.lit(0), F.size(numbers) - 1, F.lit(BLOCK_SIZE)),
        F.array(F.lit(0)),
        lambda acc, start: F.array_append(
            acc, F.element_at(acc, -1) + sum_slice(start, BLOCK_SIZE)
        ),
    )
    return let(block_offsets, scan_blocks)
