"""Bloom-style prefiltering of rows against a set of keys, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidyard.scratch import materialize

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 1 << 19


class KeyBitmapFilter:
    """A bitmap of hashed integer keys, equivalent to a Bloom filter with one hash function.

    It has no false negatives and a false positive rate of about 3% per million keys. An exact join
    is still required, but only the candidate rows have to be shuffled for it.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        key_hash = F.xxhash64(F.col(key).cast("long"))
        self._word = F.pmod(F.shiftright(key_hash, 6), MAX_WORDS)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bit).alias("_bits")
            )
        )

    def is_empty(self) -> bool:
        return self._words.isEmpty()

    def catch(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        """Return the rows that may match a key or that satisfy `also`, which must never evaluate to null."""
        return self.split(df, also)[0]

    def split(
        self, df: DataFrame, also: Column | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the candidate rows that `catch` returns and the remaining rows."""
        joined = df.join(F.broadcast(self._words), self._word == F.col("_word"), "left")
        is_hit = F.coalesce("_bits", F.lit(0)).bitwiseAND(self._bit) != 0
        is_candidate = is_hit if also is None else is_hit | also
        return joined.where(is_candidate).drop("_word", "_bits"), joined.where(
            ~is_candidate
        ).drop("_word", "_bits")
