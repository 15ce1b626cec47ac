"""Parquet tables that are written in numbered batches.

Each batch is a folder and is committed only once its success marker exists. Reusing a batch id overwrites
that batch, so a job that replays its last step after a restart neither loses nor duplicates rows.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import exists, list_names, make_empty_file, make_folder
from lineloom.plans.joins import anti_join, semi_join, union_all
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.sinks.outputs import SUCCESS_MARKER, create_overwrite_writer, write_table
from lineloom.sources.tables import read_folders

BUCKETS_SETTING = "spark.lineloom.table.buckets"

_BATCH_FOLDER = re.compile(r"batch=(\d+)")
_BUCKET_FOLDER = re.compile(r"bucket=(\d+)-of-(\d+)")


class _BatchDirectories:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, or None if there is none."""
        return next((batch_id for batch_id, _ in self._newest_first()), None)

    def next_batch(self) -> int:
        """Return the id following the latest committed batch, or 0 if there is none."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def _newest_first(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        names = [
            name
            for name in list_names(self._spark, self._path)
            if not name.startswith((".", "_"))
        ]
        if invalid_names := [
            name for name in names if not _BATCH_FOLDER.fullmatch(name)
        ]:
            raise ValueError(
                f"{self._path} holds {min(invalid_names)}, which is no batch; use a new output folder."
            )
        for batch_id in sorted(
            (int(name.partition("=")[2]) for name in names), reverse=True
        ):
            folder = f"{self._path}/batch={batch_id}"
            if (before is None or batch_id < before) and exists(
                self._spark, f"{folder}/{SUCCESS_MARKER}"
            ):
                yield batch_id, folder


class AppendTable(_BatchDirectories):
    """An append-only table written in batches."""

    def append(self, df: DataFrame, batch: int, **options: str) -> DataFrame:
        """Write ``df`` as the given batch and read it back. ``options`` are passed to ``write_table``."""
        return write_table(df, f"{self._path}/batch={batch}", **options)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an id lower than ``before``."""
        return read_folders(
            self._spark,
            [folder for _, folder in self._newest_first(before)],
            self._schema,
        )


class UpsertTable(_BatchDirectories):
    """A table in which each batch atomically replaces all rows for the keys it contains.

    Data is stored as plain Parquet, hash-bucketed by ``lookup_by`` (some or all of the keys). Each batch rewrites the
    affected buckets to ``batch=<n>/bucket=<b>-of-<count>``, and reads use the latest folder of each bucket.

    The first batch fixes the bucket count: ``spark.lineloom.table.buckets`` if set, otherwise one bucket per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_by: Sequence[str] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._lookup_by = list(lookup_by or keys)

    def upsert(
        self, updates_df: DataFrame, batch: int, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``updates_df`` by key. Keys in ``replaced`` that are absent from ``updates_df`` are deleted."""
        bucket_folders = self._bucket_folders(batch)
        if not bucket_folders:
            count = int(
                self._spark.conf.get(BUCKETS_SETTING, None)
                or self._spark.sparkContext.defaultParallelism
            )
            self._write(updates_df, batch, range(count), count)
            return
        with short_lived_stages(self._spark):
            updates_df = stage(updates_df)
            keys_df = union_all(
                df.select(*self._keys)
                for df in (updates_df, replaced)
                if df is not None
            ).distinct()
            affected_buckets = self._buckets_of(keys_df, len(bucket_folders))
            unchanged_df = anti_join(
                self._read([bucket_folders[bucket] for bucket in affected_buckets]),
                keys_df,
            )
            self._write(
                unchanged_df.unionByName(updates_df),
                batch,
                affected_buckets,
                len(bucket_folders),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state before the given batch."""
        return self._read(self._bucket_folders(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df`` on ``lookup_by``, using bucket pruning."""
        bucket_folders = self._bucket_folders(before)
        keys_df = keys_df.select(*self._lookup_by)
        buckets = (
            self._buckets_of(keys_df, len(bucket_folders)) if bucket_folders else []
        )
        return semi_join(
            self._read([bucket_folders[bucket] for bucket in buckets]),
            keys_df.distinct(),
        )

    def superseded(self) -> list[str]:
        """List the bucket folders eligible for cleanup: those not needed by reads or a replay of the last batch."""
        retained_folders = {
            *self._bucket_folders(),
            *self._bucket_folders(self.last_batch()),
        }
        folders = (
            f"{folder}/{match[0]}"
            for _, folder in self._newest_first()
            for match in self._buckets_in(folder)
        )
        return sorted(set(folders) - retained_folders)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self._spark, folders, self._schema)

    def _bucket(self, count: int) -> Column:
        """Build the bucket id expression. Keys are cast to the table's types because hashes are type-dependent."""
        schema = self._read([]).schema
        return F.pmod(
            F.xxhash64(
                *(F.col(key).cast(schema[key].dataType) for key in self._lookup_by)
            ),
            count,
        )

    def _buckets_of(self, keys: DataFrame, count: int) -> list[int]:
        return [
            bucket
            for (bucket,) in keys.select(self._bucket(count)).distinct().collect()
        ]

    def _write(
        self, df: DataFrame, batch: int, buckets: Iterable[int], count: int
    ) -> None:
        """Write a batch partitioned by bucket, committing it only after creating folders for the empty buckets."""
        folder = f"{self._path}/batch={batch}"
        bucketed_df = df.withColumn(
            "bucket", F.format_string(f"%d-of-{count}", self._bucket(count))
        )
        writer = create_overwrite_writer(
            bucketed_df.hint("rebalance", "bucket"), folder
        ).partitionBy("bucket")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder)
        for bucket in set(buckets) - {
            int(match[1]) for match in self._buckets_in(folder)
        }:
            make_folder(self._spark, f"{folder}/bucket={bucket}-of-{count}")
        make_empty_file(self._spark, f"{folder}/{SUCCESS_MARKER}")

    def _buckets_in(self, batch: str) -> Iterator[re.Match]:
        return filter(
            None, map(_BUCKET_FOLDER.fullmatch, list_names(self._spark, batch))
        )

    def _bucket_folders(self, before: int | None = None) -> list[str]:
        """Return the latest folder of each bucket, indexed by bucket id, or an empty list before the first batch."""
        latest_folders = {}
        for _, batch_folder in self._newest_first(before):
            for match in self._buckets_in(batch_folder):
                latest_folders.setdefault(int(match[1]), f"{batch_folder}/{match[0]}")
                if len(latest_folders) == int(match[2]):
                    return [latest_folders[bucket] for bucket in sorted(latest_folders)]
        if latest_folders:
            raise FileNotFoundError(f"Some buckets of {self._path} are missing.")
        return []
