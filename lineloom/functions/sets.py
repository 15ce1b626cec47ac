"""Compare sets that are stored as one row per member."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FINGERPRINT_WORDS = 3


def set_fingerprint(member_col: str) -> Column:
    """Aggregate a group's non-null members into a 192-bit fingerprint. Members must already be distinct.

    The result is order-independent and partially aggregated before the shuffle, so no task holds a whole set.
    """
    hashes = (
        F.when(F.isnotnull(member_col), F.xxhash64(F.lit(seed), member_col))
        for seed in range(_FINGERPRINT_WORDS)
    )
    return F.array(*map(F.bit_xor, hashes))
