"""Bloom filter for pruning rows with no matching join key before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import temp_column_name
from lineloom.plans.staging import stage

_BITS_PER_KEY = 3
_KEYS_PER_WORD = 8


class BloomFilter:
    """A blocked Bloom filter over one column, capped at ``max_words`` 64-bit words so it is safe to broadcast.

    It has no false negatives and a false positive rate of about 4%. Beyond ``8 * max_words`` distinct keys, the
    filter stops growing and the false positive rate increases.
    """

    def __init__(self, keys_df: DataFrame, max_words: int = 1 << 21):
        (num_keys,) = keys_df.select(
            F.approx_count_distinct(F.xxhash64(keys_df[0]))
        ).first()
        self._words = min(num_keys // _KEYS_PER_WORD + 1, max_words)
        self._word = temp_column_name()
        self._bits = temp_column_name()
        word_index, mask = self._place(keys_df[0])
        self._table = stage(
            keys_df.groupBy(word_index.alias(self._word)).agg(
                F.bit_or(mask).alias(self._bits)
            )
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        digest = F.xxhash64(key)
        shifts = (
            F.shiftrightunsigned(digest, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        )
        return F.pmod(digest, self._words), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``column``, without a shuffle."""
        word_index, mask = self._place(F.col(column))
        joined_df = df.join(
            F.broadcast(self._table), word_index == F.col(self._word), "left"
        )
        might_match = F.col(self._bits).bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.where(might_match).drop(
            self._word, self._bits
        ), joined_df.where(~might_match).drop(self._word, self._bits)
