"""Join and union helpers for skewed tables, where one key can account for a third of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed join only when both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. A regular join with a side just grouped by the same keys meets neither condition
    and leaves the hot key in one task. Null-safe join keys are partitioned differently from grouping keys, so
    both conditions are met.

    Outer, semi and anti joins can split only their left side, so put the skewed table there. Do not directly
    chain these joins on the same keys. Use a regular join when both sides have one row per key.
    """
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys_df``, using all of its columns as null-safe join keys."""
    return join_on(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, using all of its columns as null-safe join keys."""
    return join_on(df, keys_df, keys_df.columns, "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def quoted(column: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + column.replace("`", "``") + "`"
