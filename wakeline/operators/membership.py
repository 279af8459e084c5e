"""Filter a large table by membership in a large key set, without shuffling the table."""

import math
import operator
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.values import holds
from wakeline.operators.joins import Lookup
from wakeline.session import get_broadcast_threshold
from wakeline.sources.scratch import checkpoint

WORDS_PER_BLOCK = 4
BLOCK_BYTES = 8 * (WORDS_PER_BLOCK + 2)

# The false positive rate is about 1 in 300 at this load, and about 1 in 35 at twice this load.
KEYS_PER_BLOCK = 16


class BloomFilter:
    """A split-block Bloom filter stored as a broadcast table, using about three bytes per key.

    Each key sets one bit in each word of one block. Rows are tested on the columns of `keys`, which
    must have the same types in both DataFrames.
    """

    def __init__(self, keys: DataFrame, n_keys: int):
        n_blocks = max(
            1,
            min(
                math.ceil(n_keys / KEYS_PER_BLOCK),
                _max_broadcast_blocks(keys.sparkSession),
            ),
        )
        self._hash = F.xxhash64(*keys.columns).alias("_hash")
        self._block = F.shiftrightunsigned("_hash", 6 * WORDS_PER_BLOCK) % n_blocks
        self._bits = {
            f"_word_{i}": F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
            for i in range(WORDS_PER_BLOCK)
        }
        words = [F.bit_or(mask).alias(word) for word, mask in self._bits.items()]
        self._blocks = checkpoint(
            keys.select(self._hash).groupBy(self._block.alias("_block")).agg(*words)
        )

    @staticmethod
    def has_room(spark: SparkSession, n_keys: int) -> bool:
        """Return whether a broadcastable filter can hold `n_keys` with a low false positive rate."""
        return n_keys <= 2 * KEYS_PER_BLOCK * _max_broadcast_blocks(spark)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches."""
        joined = df.select("*", self._hash).join(
            F.broadcast(self._blocks), self._block == F.col("_block"), "left"
        )
        might_match = holds(
            reduce(
                operator.and_,
                [
                    F.col(word).bitwiseAND(mask) != 0
                    for word, mask in self._bits.items()
                ],
            )
        )
        temp_columns = ["_hash", *self._blocks.columns]
        return joined.filter(might_match).drop(*temp_columns), joined.filter(
            ~might_match
        ).drop(*temp_columns)


class KeySet(Lookup):
    """A key-only `Lookup`. If it is too large to broadcast, a Bloom filter prunes most rows before the join."""

    def __init__(self, keys: DataFrame):
        super().__init__(keys, keys.columns)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidates that need an exact join with `hinted`, and definite non-matches.

        Both results read `df`, so it should be materialized or cached.
        """
        key_types_match = df.select(*self.keys).dtypes == self.table.dtypes
        if (
            self.is_small
            or not key_types_match
            or not BloomFilter.has_room(df.sparkSession, self.n_rows)
        ):
            return df, df.limit(0)
        return self._sieve.split(df)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in this set. Null keys never match."""
        candidates, _ = self.split(df)
        return candidates.join(self.hinted, self.keys, "left_semi")

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.table, self.n_rows)


def _max_broadcast_blocks(spark: SparkSession) -> int:
    return get_broadcast_threshold(spark) // BLOCK_BYTES
