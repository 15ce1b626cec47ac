"""Registry of all nodes that have appeared in any snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators.snapshots import node_merge_aggregates, one_link_per_row
from lineloom.plans.joins import join_on
from lineloom.plans.run_times import collect_distinct_times, create_times_table
from lineloom.schemas import NODE_KEY_COLUMNS, NODE_VALUE_COLUMNS, build_string_schema
from lineloom.sinks.batches import AppendTable
from lineloom.streaming.job import StreamJob

_SCHEMA = f"{build_string_schema([*NODE_KEY_COLUMNS, *NODE_VALUE_COLUMNS])}, last_seen timestamp, seen array<timestamp>, deleted boolean"


class NodeRegistry(StreamJob):
    """Tracks each node's latest values and snapshot history, soft-deleting nodes missing from the latest snapshot.

    A snapshot's rows may arrive out of order and across batches; an older snapshot never overwrites newer values.
    """

    name = "node-registry"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._registry = self.table("registry", _SCHEMA, NODE_KEY_COLUMNS)
        self._newest = AppendTable(
            spark, f"{output_dir}/registry_newest", "last_seen timestamp"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            *NODE_KEY_COLUMNS, *NODE_VALUE_COLUMNS, "snapshot_ts AS last_seen"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_latest = collect_distinct_times(
            self._newest.read(before=batch_id), "last_seen", newest=1
        )
        latest = max(
            previous_latest, collect_distinct_times(batch_df, "last_seen", newest=1)
        )
        if not latest:
            return
        is_missing = F.col("last_seen") < latest[0]
        # Only the first batch of a newer snapshot can soft-delete other nodes, so only it needs a full table scan.
        if latest == previous_latest:
            stored = self._registry.lookup(batch_df, before=batch_id)
        else:
            stored = self._registry.read(before=batch_id)
            self._newest.append(
                create_times_table(self.spark, ["last_seen"], [latest]), batch_id
            )

        incoming_keys = batch_df.select(
            *NODE_KEY_COLUMNS, F.lit(True).alias("arrived")
        ).distinct()
        affected = join_on(stored, incoming_keys, NODE_KEY_COLUMNS, "left").where(
            F.col("arrived") | (is_missing & ~F.col("deleted"))
        )
        snapshot_times = F.array_distinct(F.flatten(F.collect_set("seen"))).alias(
            "seen"
        )
        merged = (
            affected.drop("arrived", "deleted")
            .unionByName(batch_df.withColumn("seen", F.array("last_seen")))
            .transform(one_link_per_row)
            .groupBy(*NODE_KEY_COLUMNS, "last_seen")
            .agg(F.struct(*node_merge_aggregates()).alias("values"), snapshot_times)
            .groupBy(*NODE_KEY_COLUMNS)
            .agg(
                F.max_by("values", "last_seen").alias("values"),
                F.max("last_seen").alias("last_seen"),
                snapshot_times,
            )
            .select(
                *NODE_KEY_COLUMNS,
                "values.*",
                "last_seen",
                "seen",
                is_missing.alias("deleted"),
            )
        )
        self._registry.upsert(merged, batch_id)

    def read(self) -> DataFrame:
        return self._registry.read().select(
            *NODE_KEY_COLUMNS,
            *NODE_VALUE_COLUMNS,
            F.array_min("seen").alias("first_seen"),
            "last_seen",
            F.size("seen").cast("bigint").alias("snapshots"),
            "deleted",
        )
