"""Tests for tables written in numbered batches."""

import random
from pathlib import Path

from lineloom.sinks.batches import BUCKETS_SETTING, AppendTable, UpsertTable
from tests.support import assert_same_rows, make_df, count_scanned_rows

SCHEMA = "key string, value int"


def test_upserts_and_deletes_match_dict_model(spark, output_dir):
    table, model, rng = (
        UpsertTable(spark, output_dir, SCHEMA, ["key"]),
        {},
        random.Random(0),
    )
    for batch in range(8):
        updates = {
            key: [batch] * rng.randrange(3)
            for key in rng.sample(["a", "b", "c", "", None], 3)
        }
        updates_df = make_df(
            spark,
            SCHEMA,
            [(key, value) for key, values in updates.items() for value in values],
        )
        table.upsert(
            updates_df,
            batch,
            replaced=make_df(spark, "key string", [(key,) for key in updates]),
        )
        assert_same_rows(
            table.read(before=batch),
            [(key, value) for key, values in model.items() for value in values],
        )
        model |= updates
        assert_same_rows(
            table.read(),
            [(key, value) for key, values in model.items() for value in values],
        )


def test_append_is_idempotent_and_incomplete_batches_are_ignored(spark, output_dir):
    table = AppendTable(spark, output_dir, SCHEMA)
    for batch in (0, 1, 1):
        table.append(make_df(spark, SCHEMA, [("a", batch)]), batch)
    writer = make_df(spark, SCHEMA, [("a", 2)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{output_dir}/batch=2"
    )
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert table.next_batch() == 2


def test_single_key_upsert_and_lookup_touch_one_bucket(spark, output_dir):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 16)
    table = UpsertTable(session, output_dir, SCHEMA, ["key"])
    table.upsert(
        session.range(400_000).selectExpr("string(id) AS key", "0 AS value"), 0
    )
    for batch, value in ((1, 1), (2, -1), (2, 2)):
        table.upsert(make_df(session, SCHEMA, [("7", value)]), batch)
    (rewritten_bucket,) = Path(output_dir).glob("batch=2/bucket=*")
    assert session.read.parquet(str(rewritten_bucket)).columns == ["key", "value"]
    assert table.read().count() == 400_000
    assert table.superseded() == [f"{output_dir}/batch=0/{rewritten_bucket.name}"]

    lookup_df = table.lookup(make_df(session, "key string", [("7",)]))
    assert lookup_df.collect() == [("7", 2)]
    assert 0 < count_scanned_rows(lookup_df) <= 400_000 // 10


def test_upsert_without_commit_marker_leaves_table_unchanged(
    spark, output_dir, monkeypatch
):
    table = UpsertTable(spark, output_dir, SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [("a", 0), ("b", 0)]), 0)
    with monkeypatch.context() as patch:
        patch.setattr("lineloom.sinks.batches.make_empty_file", lambda *_: None)
        table.upsert(
            make_df(spark, SCHEMA, [("a", 1), ("c", 1)]),
            1,
            replaced=make_df(spark, "key string", [("b",)]),
        )
    assert_same_rows(table.read(), [("a", 0), ("b", 0)])
    table.upsert(make_df(spark, SCHEMA, [("d", 1)]), table.next_batch())
    assert_same_rows(table.read(), [("a", 0), ("b", 0), ("d", 1)])
