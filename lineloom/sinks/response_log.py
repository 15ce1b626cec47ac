"""An append-only log of a job's parsed responses, so that each payload is parsed only once."""

from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.folders import exists
from lineloom.functions.stamps import snapshot_id_of, to_micros
from lineloom.operators.crawl_history import (
    runs_within_allowed_lateness,
    parse_distinct_responses,
)
from lineloom.plans.joins import anti_join, semi_join
from lineloom.plans.run_times import collect_distinct_times, aggregate_by_time
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.schemas import TABLE_SCHEMAS
from lineloom.sinks.batches import AppendTable
from lineloom.sinks.outputs import SUCCESS_MARKER, write_table
from lineloom.sources.responses import RECORD_TYPE, REQUEST_KEY_COLUMNS
from lineloom.sources.tables import read_folders

_SCHEMA = f"{TABLE_SCHEMAS['api_responses']}, elements array<{RECORD_TYPE}>, valid boolean, load int"


class ResponseLog:
    """Stores parsed responses under ``<root>/parsed_responses``, each with the id of the ``load`` that ingested it.

    A response of any age may still be the latest valid one for its request. The latest valid responses are
    checkpointed to ``<root>/last_good_answers`` every ``settle_every`` crawls, so the cost of processing a new crawl
    does not grow with the history.
    """

    def __init__(self, spark: SparkSession, root: str, settle_every: int = 8):
        self._spark = spark
        self._root = root
        self._settle_every = settle_every
        self._table = AppendTable(spark, f"{root}/parsed_responses", _SCHEMA)

    def read(self) -> DataFrame:
        """Read all logged responses."""
        return self._table.read()

    def add(self, responses: DataFrame) -> None:
        """Parse and append responses with a new ``response_id``, reading payloads only for the affected crawls."""
        with short_lived_stages(self._spark):
            if load_id := self._table.next_batch():
                new_ids = stage(
                    anti_join(
                        responses.select("response_id", "crawl_ts"),
                        self.read().select("response_id"),
                    )
                )
                if not (crawls := collect_distinct_times(new_ids, "crawl_ts")):
                    return
                responses = semi_join(
                    responses.where(F.col("crawl_ts").isin(crawls)),
                    new_ids.select("response_id"),
                )
            self._table.append(
                parse_distinct_responses(responses).withColumn("load", F.lit(load_id)),
                load_id,
                compression="zstd",
            )

    def newest_loads(self) -> dict[datetime, int]:
        """Map each crawl, oldest first, to the latest load containing a response for it or for an earlier crawl."""
        load_ids = aggregate_by_time(self.read(), "crawl_ts", F.max("load"))
        return dict(zip(load_ids, accumulate(load_ids.values(), max)))

    def punctual_loads(
        self, runs: list[datetime], allowed_lateness: timedelta
    ) -> dict[datetime, int]:
        """Like :meth:`newest_loads`, but ignore responses that landed more than ``allowed_lateness`` after a run began.

        A run with no qualifying responses maps to -1.
        """
        responses = self.read().withColumn(
            "first_run",
            F.array_min(runs_within_allowed_lateness(runs, allowed_lateness)),
        )
        load_ids = aggregate_by_time(
            responses.where("first_run IS NOT NULL"), "first_run", F.max("load")
        )
        return dict(zip(runs, accumulate((load_ids.get(run, -1) for run in runs), max)))

    def needed_for(self, run: datetime, load_ids: dict[datetime, int]) -> DataFrame:
        """Return the responses needed to build the crawl before ``run`` and all later ones.

        ``load_ids`` is the result of :meth:`newest_loads`. Writes a new checkpoint if one is due.
        """

        def get_checkpoint_path(crawl: datetime) -> str:
            # A late response increases the load id, which invalidates checkpoints written without it.
            return f"{self._root}/last_good_answers/{snapshot_id_of(crawl)}-{load_ids[crawl]}"

        def read_from_checkpoint(crawl: datetime) -> DataFrame:
            checkpointed = read_folders(
                self._spark, [get_checkpoint_path(crawl)], _SCHEMA
            )
            return checkpointed.unionByName(
                self.read().where(F.col("crawl_ts") > crawl)
            )

        due_checkpoints = [crawl for crawl in load_ids if crawl < run][
            self._settle_every - 1 :: self._settle_every
        ]
        last_checkpoint = next(
            (
                crawl
                for crawl in due_checkpoints[::-1]
                if exists(self._spark, f"{get_checkpoint_path(crawl)}/{SUCCESS_MARKER}")
            ),
            None,
        )
        responses = (
            read_from_checkpoint(last_checkpoint) if last_checkpoint else self.read()
        )
        if not due_checkpoints or due_checkpoints[-1] == last_checkpoint:
            return responses
        valid_responses = responses.where(
            F.col("valid") & (F.col("crawl_ts") <= due_checkpoints[-1])
        )
        latest_keys = valid_responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
            F.max("crawl_ts").alias("crawl_ts")
        )
        write_table(
            semi_join(valid_responses, latest_keys),
            get_checkpoint_path(due_checkpoints[-1]),
        )
        return read_from_checkpoint(due_checkpoints[-1])

    def needed_when_due(
        self, run: datetime, load_ids: dict[datetime, int], allowed_lateness: timedelta
    ) -> DataFrame:
        """Like :meth:`needed_for`, for runs limited to responses landed within ``allowed_lateness`` of their start.

        Checkpoints are only usable before the first crawl that was still incomplete at that cutoff.
        """
        if len(load_ids) <= self._settle_every:
            return self.read()
        last_landed = aggregate_by_time(
            self.read(), "crawl_ts", F.max(F.unix_micros("landed_at"))
        )
        incomplete_crawls = [
            crawl
            for crawl, micros in last_landed.items()
            if micros > to_micros(run + allowed_lateness)
        ]
        return self.needed_for(min([run, *incomplete_crawls]), load_ids)
