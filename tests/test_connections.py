"""Tests for deriving source IDs and hosts from connection details, regardless of JSON formatting."""

import json
from dataclasses import replace

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lineloom import lineage_nodes, read_table
from lineloom.functions.canonical_json import canonical_text
from lineloom.operators.connections import (
    find_details_needing_fallback,
    stage_connection_hosts,
    stage_connection_keys,
    with_connection_host,
    with_connection_key,
)
from lineloom.operators.impact import source_readers
from lineloom.operators.workspaces import with_content_counts
from lineloom.queries import lineage
from lineloom.sources.catalog import CATALOG_TABLES, Catalog
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    to_tuples,
    write_tables,
)


def sources(spark, details):
    return make_df(spark, "connection_details string", zip(details))


def assert_maps(spark, operator, expected):
    assert dict(to_tuples(operator(sources(spark, expected)))) == expected


def test_connection_key_preserves_malformed_json(spark):
    # These inputs are intentionally malformed.
    malformed = [
        "",
        "NaN",
        '{"a": "cut',
        '{"a": "1"} more',
        '{"a": "1"}{"b": "2"}',
        '{"a": "1"}, 2',
        "{'a': '1'}",
    ]
    assert_maps(
        spark, with_connection_key, {None: "{}", **{text: text for text in malformed}}
    )
    assert not any(map(canonical_text, malformed))


_TEXT = st.text(st.sampled_from('aB ż日😀Ａ"\\/\n\t,:{}'), max_size=5)
_DETAILS = st.dictionaries(
    _TEXT, st.recursive(_TEXT, lambda inner: st.dictionaries(_TEXT, inner, max_size=3))
)


@hypothesis.settings(max_examples=8, deadline=None, database=None)
@hypothesis.given(st.lists(_DETAILS, min_size=5, max_size=20))
def test_connection_key_ignores_json_formatting(spark, connections):
    options = {"sort_keys": True, "ensure_ascii": False, "separators": (",", ":")}
    assert_maps(
        spark,
        with_connection_key,
        {json.dumps(c, indent=2): json.dumps(c, **options) for c in connections},
    )


def test_connection_key_keeps_last_duplicate_json_key_and_sorts_by_code_point(spark):
    expected = {
        '{"b":"1", "a":"x","a":"x"}': '{"a":"x","b":"1"}',
        '{"a": {"gone": [1]}, "\\u0061": [{"z": null, "z": true}, [], {}, "}", -1.5]}': (
            '{"a":[{"z":true},[],{},"}",-1.5]}'
        ),
        '{"😀": {"\\ud83d\\ude00": "", "Ａ": ""}, "Ａ": "\\/"}': '{"Ａ":"/","😀":{"Ａ":"","😀":""}}',
        '{"😀": "", "ż": ""}': '{"ż":"","😀":""}',
        '{"a": "1", "a": "2"} more': '{"a": "1", "a": "2"} more',
        '{"a": "1" "a": "2"}': '{"a": "1" "a": "2"}',
        "[" * 600 + '{"a": 1, "a": 2}' + "]" * 600: "[" * 600 + '{"a":2}' + "]" * 600,
    }
    assert_maps(spark, with_connection_key, expected)


def test_primary_and_fallback_parsers_serialize_values_identically(spark):
    values = [
        "1.50",
        "1e3",
        "-0",
        "1" + "0" * 45,
        "1E-7",
        "true",
        "null",
        '"\\u001f\\u007f\\b\\u2028"',
        '"\\ud800"',
    ]
    json_pairs = [
        (f'{{"v": {value}}}', f'{{"v": 0, "v": {value}}}') for value in values
    ]
    keys = dict(
        to_tuples(
            with_connection_key(
                sources(spark, [text for pair in json_pairs for text in pair])
            )
        )
    )
    assert [keys[duplicated] for _, duplicated in json_pairs] == [
        keys[plain] for plain, _ in json_pairs
    ]


def test_fallback_parser_receives_only_distinct_unsupported_inputs(spark):
    unsupported = ['{"a": "1", "a": "2"}', '{"😀": "", "Ａ": ""}']
    mixed_df = sources(
        spark, [*unsupported * 500, '{"a": "2"}', '{"a": "😀"}', '{"a": "cut', None]
    ).repartition(4)
    assert_same_rows(find_details_needing_fallback(mixed_df), zip(unsupported))
    assert (
        with_connection_key(mixed_df).where("""source = '{"a":"2"}'""").count() == 501
    )
    assert find_details_needing_fallback(
        read_table(spark, get_data_dir("sf0.01"), "datasources")
    ).isEmpty()


def test_stage_connection_keys_preserves_rows_from_both_parsers(spark):
    expected = {
        '{"a": "1", "a": "2"}': '{"a":"2"}',
        '{"😀": "", "Ａ": ""}': '{"Ａ":"","😀":""}',
        '{ "a": "2" }': '{"a":"2"}',
        '{"a": "cut': '{"a": "cut',
        "": "",
        None: "{}",
    }
    df = make_df(
        spark, "row int, connection_details string", [*enumerate(expected)] * 2
    )
    assert_same_rows(stage_connection_keys(df), [*enumerate(expected.values())] * 2)
    assert stage_connection_keys(df.limit(0)).collect() == []


def source_counts(catalog):
    return with_content_counts(
        catalog.workspaces.selectExpr("id AS workspace_id"), catalog, ["sources"]
    )


@pytest.mark.parametrize(
    ("build", "wanted"),
    [
        (lineage_nodes, "datasource_type IS NOT NULL"),
        (source_counts, "true"),
        (source_readers, "true"),
    ],
)
def test_each_connection_is_read_once(spark, build, wanted):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda details: read_count.add(1) or details)
    catalog = Catalog(
        *(read_table(spark, get_data_dir("sf0.001"), table) for table in CATALOG_TABLES)
    )
    instrumented_df = catalog.datasources.withColumn(
        "connection_details", counting_udf("connection_details")
    )
    assert build(replace(catalog, datasources=instrumented_df)).collect()
    assert read_count.value == catalog.datasources.where(wanted).count()


@pytest.mark.parametrize(
    ("category", "query"),
    [
        ("dataflows", lineage.dataflow_source_nodes),
        ("datasets", lineage.dataset_source_nodes),
    ],
)
def test_equivalent_connection_details_deduplicate_to_one_node(
    spark, tmp_path, category, query
):
    details_by_reader = {
        "r1": '{"server": "old", "database": "sales", "server": "db"}',
        "r2": '{ "\\u0064atabase" : "sales",\n"server":"db" }',
        "r3": '{"database":"sales","database":"sales","server":"d\\u0062"}',
        "r4": '{"server": "db", "database": "sales", "server": "old"}',
        "r5": '{"options": {"😀": "1", "Ａ": "2"}}',
        "r6": '{"options": {"\\uff21": "2", "\\ud83d\\ude00": "1"}}',
    }
    data_dir = write_tables(
        tmp_path,
        workspaces=[("w", "Sales")],
        workspace_users=[("w", "Admin", "app", None)],
        datasources=[
            (reader, "w", category, "Sql", details)
            for reader, details in details_by_reader.items()
        ],
    )
    readers_by_key = {
        '{"database":"sales","server":"db"}': "r1,r2,r3",
        '{"database":"sales","server":"old"}': "r4",
        '{"options":{"Ａ":"2","😀":"1"}}': "r5,r6",
    }
    expected = [
        ("w", key, "Sql", f"{category}_datasources", readers, "")
        for key, readers in readers_by_key.items()
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_host_is_extracted_from_first_string_field(spark):
    expected = {
        '{"server": "DB,1433", "url": "https://other"}': "db,1433",
        '{"server": {"a": "b"}, "url": "https://Site:80/a"}': "site",
        '{"server": "", "url": "https://hidden"}': None,
        '{"server": "first", "server": "Last"}': "last",
        '{"url": "no scheme", "path": "\\\\\\\\hidden"}': None,
        '{"path": "\\\\\\\\Files\\\\share"}': "files",
        '{"server": "cut': None,
        None: None,
    }
    assert_maps(spark, with_connection_host, expected)
    df = make_df(
        spark, "row int, connection_details string", [*enumerate(expected)] * 2
    )
    assert_same_rows(stage_connection_hosts(df), [*enumerate(expected.values())] * 2)
    assert stage_connection_hosts(df.limit(0)).collect() == []
