"""Bloom filtering to avoid shuffling rows that cannot match."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.functions.sql import holds, comma_separated, aliased_columns
from costloom.sources.workspace import materialize

_BITS_PER_KEY = 16
_WORDS_PER_BLOCK = 16
# Caps the filter at 32 MB. Beyond that, more keys increase the false positive rate.
_MAX_BLOCKS = 2**18

# `_spot` holds 28 bits of the key's hash, which select one word in the block and four bits in that word.
_WORD = "shiftright(_spot, 24)"
_MASK = (
    "("
    + " | ".join(
        f"shiftleft(1L, shiftright(_spot, {shift}) & 63)" for shift in (0, 6, 12, 18)
    )
    + ")"
)


class BloomFilter:
    """A Bloom filter over the rows of `keys_df` that can be broadcast even when the keys are too large to.

    False positives are possible but false negatives are not, so an exact join or aggregation must follow.
    `keys_df` is read twice, so it should be materialized.
    """

    def __init__(self, keys_df: DataFrame):
        self._types = [dtype for _, dtype in keys_df.dtypes]
        self._size = min(
            math.ceil((keys_df.count() + 1) * _BITS_PER_KEY / (64 * _WORDS_PER_BLOCK)),
            _MAX_BLOCKS,
        )
        word_exprs = ", ".join(
            f"bit_or(if({_WORD} = {word_index}, {_MASK}, 0L))"
            for word_index in range(_WORDS_PER_BLOCK)
        )
        hash_positions = (
            keys_df.selectExpr(*self._place(keys_df.columns))
            .distinct()
            .repartition("_block")
        )
        self._blocks = materialize(
            hash_positions.groupBy("_block").agg(
                *aliased_columns(_words=f"array({word_exprs})")
            )
        ).rows

    def marked(self, rows: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
        """Add the boolean column `flag`, which is false only if the row's `keys` are definitely not in the filter."""
        if [dtype for _, dtype in rows.select(*keys).dtypes] != self._types:
            raise TypeError(
                f"keys must have the same types as the sieve's: {', '.join(keys)}"
            )
        probed = rows.selectExpr("*", *self._place(keys)).join(
            F.broadcast(self._blocks), "_block", "left"
        )
        might_contain = holds(f"(_words[{_WORD}] & {_MASK}) = {_MASK}")
        return probed.selectExpr(
            "* EXCEPT (_block, _spot, _words)", f"{might_contain} AS {flag}"
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        flagged = self.marked(rows, keys, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")

    def passing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.split(rows, keys)[0]

    def _place(self, keys: Sequence[str]) -> list[str]:
        key_hash = f"xxhash64({comma_separated(keys)})"
        return [
            f"pmod(shiftright({key_hash}, 28), {self._size}) AS _block",
            f"int({key_hash} & {2**28 - 1}) AS _spot",
        ]
