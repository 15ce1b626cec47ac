"""Move run timestamps between DataFrames and the driver. There is one per run, regardless of catalog size."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.stamps import as_utc, from_micros


def collect_distinct_times(
    df: DataFrame, column: str, newest: int | None = None
) -> list[datetime]:
    """Collect a column's distinct timestamps in UTC, oldest first. ``newest`` limits the result to the latest N."""
    times = df.select(F.unix_micros(column).alias("micros")).distinct()
    if newest:
        times = times.orderBy(F.desc("micros")).limit(newest)
    return sorted(from_micros(row.micros) for row in times.collect())


def aggregate_by_time(
    df: DataFrame, column: str, aggregate: Column
) -> dict[datetime, object]:
    """Collect one aggregate value per distinct timestamp in ``column``, oldest first."""
    results = df.groupBy(F.unix_micros(column)).agg(aggregate).collect()
    return {from_micros(micros): value for micros, value in sorted(results)}


def lookup_by_time(column: str, values: Mapping[datetime, object]) -> Column:
    """Look up the timestamp from ``column`` in ``values``, returning null if it is not found."""
    map_literals = (
        F.lit(item) for time, value in values.items() for item in (as_utc(time), value)
    )
    return (
        F.try_element_at(F.create_map(*map_literals), column) if values else F.lit(None)
    )


def create_times_table(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[datetime]]
) -> DataFrame:
    """Create a DataFrame of timestamp columns from tuples of run times."""
    fields = ", ".join(f"{column}: timestamp" for column in columns)
    literals = F.array(
        *(F.struct(*(F.lit(as_utc(time)) for time in row)) for row in rows)
    )
    return spark.tvf.inline(literals.cast(f"array<struct<{fields}>>"))
