"""Join wide rows to a narrow lookup table without shuffling the rows that cannot match.

A blocked Bloom filter (Putze, Sanders and Singler, 2007) stores all bits for a key in one block of
eight words, so it can be an ordinary table, built by an aggregation and probed with one equi-join.
Rows that pass the filter go through an exact hash join, which removes the false positives.

Only the filter is broadcast, and it never exceeds ``max_blocks``. Exceeding its capacity raises the
false positive rate but does not change the result. The cost of avoiding the shuffle is that the
input is scanned twice: once for the rows that pass the filter and once for those that do not.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.columns import unique_column_name
from signalbox.session import materialize

WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class BloomFilterConfig:
    """Filter sizing. The defaults give 0.1% false positives for up to 33 million keys in 64 MB."""

    bits_per_key: float = 16
    max_blocks: int = 1 << 20

    def blocks_for(self, num_keys: int) -> int:
        """Return the number of blocks to allocate for ``num_keys`` keys."""
        required_blocks = math.ceil(
            num_keys * self.bits_per_key / (64 * WORDS_PER_BLOCK)
        )
        return min(max(required_blocks, 1), self.max_blocks)


class BloomFilteredTable:
    """A materialized lookup table with a Bloom filter on its unique ``key`` column."""

    def __init__(
        self, entries: DataFrame, size: BloomFilterConfig = BloomFilterConfig()
    ) -> None:
        self.entries = materialize(entries)
        self.block_count = size.blocks_for(self.entries.count())

    def probe(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the table and rows whose key is absent."""
        hash_col = unique_column_name(df, "key_hash")
        block_col = unique_column_name(df, "filter_block")
        probed_df = df.withColumn(hash_col, F.xxhash64(self._typed(key))).join(
            F.broadcast(self._blocks().select(F.struct("*").alias(block_col))),
            F.pmod(hash_col, F.lit(self.block_count)) == F.col(block_col)["number"],
            "left",
        )
        bit_checks = (
            F.col(block_col)[word].bitwiseAND(mask) != 0
            for word, mask in _bits(F.col(hash_col)).items()
        )
        might_contain = F.coalesce(reduce(operator.and_, bit_checks), F.lit(False))
        candidates_df = probed_df.filter(might_contain)
        unmatched_df = probed_df.filter(~might_contain)
        return candidates_df.drop(hash_col, block_col), unmatched_df.drop(
            hash_col, block_col
        )

    def attach(self, df: DataFrame, key: Column, entry_col: str) -> DataFrame:
        """Left join ``df`` to the table, adding the entry or null as the struct ``entry_col``."""
        candidates_df, unmatched_df = self.probe(df, key)
        null_padded_df = unmatched_df.withColumn(
            entry_col, F.lit(None).cast(self.entries.schema)
        )
        return self._join(candidates_df, key, entry_col, "left").union(null_padded_df)

    def matches(self, df: DataFrame, key: Column, entry_col: str) -> DataFrame:
        """Inner join ``df`` to the table, adding the entry as the struct ``entry_col``."""
        return self._join(self.probe(df, key)[0], key, entry_col, "inner")

    def without(self, df: DataFrame, key: Column) -> DataFrame:
        """Anti join ``df`` to the table, keeping only rows with no matching entry."""
        candidates_df, unmatched_df = self.probe(df, key)
        return self._join(
            candidates_df, key, unique_column_name(df, "entry"), "left_anti"
        ).union(unmatched_df)

    def _blocks(self) -> DataFrame:
        key_hash = F.xxhash64("key")
        return self.entries.groupBy(
            F.pmod(key_hash, F.lit(self.block_count)).alias("number")
        ).agg(*(F.bit_or(mask).alias(word) for word, mask in _bits(key_hash).items()))

    def _join(self, df: DataFrame, key: Column, entry_col: str, how: str) -> DataFrame:
        entries = self.entries.select(F.struct("*").alias(entry_col)).hint(
            "shuffle_hash"
        )
        return df.join(entries, self._typed(key) == F.col(entry_col)["key"], how)

    def _typed(self, key: Column) -> Column:
        """Cast to the table's key type, since equal values of different types hash differently."""
        return key.cast(self.entries.schema["key"].dataType)


def _bits(key_hash: Column) -> dict[str, Column]:
    """Return the single-bit mask that a key sets in each word of its block."""
    position_hash = F.xxhash64(key_hash)
    one = F.lit(1).cast("long")
    return {
        f"word_{word}": F.call_function(
            "shiftleft",
            one,
            F.shiftright(position_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(WORDS_PER_BLOCK)
    }
