"""Erase departed people from stored snapshots, leaving all other data unchanged.

An archive references a person in three places: as the id of a ``users`` row (``role:address``), in the same format in a
workspace's relatives, and as a plain email address in a dataset's relatives. Addresses are compared in lowercase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.links import SEPARATOR, unquote_id
from lineloom.operators.snapshots import filter_snapshots
from lineloom.plans.joins import anti_join, semi_join
from lineloom.plans.run_times import collect_distinct_times
from lineloom.plans.staging import stage


def _strip_role_prefix(node_id: Column) -> Column:
    return F.when(node_id.contains(":"), F.substr(node_id, F.instr(node_id, ":") + 1))


def extract_person_mentions(snapshots: DataFrame) -> DataFrame:
    """Return ``snapshot_ts, row_id, position, person`` for each mention of a person. ``users`` rows use position 0."""
    node_type = F.col("type")
    entries = F.when(node_type == "users", F.array(unquote_id(F.col("id")))).otherwise(
        F.split("relatives", SEPARATOR)
    )
    address = F.when(node_type == "datasets", F.col("text")).otherwise(
        _strip_role_prefix(F.col("text"))
    )
    return (
        snapshots.where(node_type.isin("users", "workspaces", "datasets"))
        .select(
            "snapshot_ts",
            "row_id",
            "type",
            F.posexplode(entries).alias("position", "text"),
        )
        .where(address.contains("@"))
        .select("snapshot_ts", "row_id", "position", F.lower(address).alias("person"))
    )


def find_departed_people(
    snapshots: DataFrame, min_absent_snapshots: int = 2
) -> DataFrame:
    """Return each ``person`` missing from the latest ``min_absent_snapshots`` snapshots. A single one may be incomplete."""
    if min_absent_snapshots < 1:
        raise ValueError("People can only be absent from one snapshot or more.")
    recent_snapshots = filter_snapshots(
        snapshots,
        collect_distinct_times(snapshots, "snapshot_ts", newest=min_absent_snapshots),
    )
    return anti_join(
        extract_person_mentions(snapshots).select("person").distinct(),
        extract_person_mentions(recent_snapshots).select("person").distinct(),
    )


def erase_people(snapshots: DataFrame, people: DataFrame) -> DataFrame:
    """Return all rows with the entries matching a ``person`` removed, and the number removed as ``erased``.

    Matching ``users`` rows are flagged as ``dropped``. The remaining entries keep their order and formatting, and
    a list that ends up empty becomes null. Only the positions to erase are shuffled, unless there are too many to
    broadcast.
    """
    matched_mentions = semi_join(
        extract_person_mentions(snapshots),
        people.select(F.lower("person").alias("person")).distinct(),
    )
    positions_to_erase = stage(
        matched_mentions.groupBy("row_id").agg(
            F.collect_list("position").alias("_hits")
        )
    )
    has_match = F.col("_hits").isNotNull()
    is_user_row = F.col("type") == "users"
    needs_update = has_match & ~is_user_row
    remaining_relatives = F.expr(
        f"""transform(array(split(relatives, '{SEPARATOR}')), entries -> IF(size(entries) > size(_hits), array_join(
            transform(array_except(sequence(0, size(entries) - 1), _hits), position -> entries[position]), '{SEPARATOR}'
        ), NULL))[0]"""
    )
    column_updates = {
        "relatives": F.when(needs_update, remaining_relatives).otherwise(
            F.col("relatives")
        ),
        "erased": F.when(needs_update, F.size("_hits")).otherwise(0),
        "dropped": has_match & is_user_row,
    }
    return (
        snapshots.join(positions_to_erase, "row_id", "left")
        .withColumns(column_updates)
        .select(*snapshots.columns, "erased", "dropped")
    )
