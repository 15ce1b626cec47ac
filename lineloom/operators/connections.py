"""Derive data source node ids from connection details, regardless of their JSON formatting.

Spark's variant parser handles nearly all values. The few it rejects are deduplicated, processed by a fallback
parser, and joined back. If none need the fallback, the plan contains neither that join nor a Python UDF.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.canonical_json import canonical_json
from lineloom.functions.connections import (
    EMPTY_DETAILS,
    connection_host,
    host_named_in,
    try_connection_key,
)
from lineloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_complete_json,
    try_parse_variant,
)
from lineloom.plans.joins import join_on
from lineloom.plans.staging import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
)

_DETAILS_COLUMN = "connection_details"
_EXACT_KEY_COLUMN = "_exact_key"
_PARSED_COLUMN = "_parsed"
_NEEDS_FALLBACK_COLUMN = "_refused"


def find_details_needing_fallback(sources: DataFrame) -> DataFrame:
    """Return the distinct ``connection_details`` that are valid JSON but need the fallback parser."""
    details = F.col(_DETAILS_COLUMN)
    needs_fallback = F.when(
        try_connection_key(details).isNull(), is_complete_json(details)
    )
    return sources.where(needs_fallback).select(_DETAILS_COLUMN).distinct()


def _with_exact_keys(sources: DataFrame) -> DataFrame:
    fallback_details, fallback_count = stage_and_count(
        find_details_needing_fallback(sources)
    )
    if not fallback_count:
        release_staged(fallback_details)
        return sources.withColumn(_EXACT_KEY_COLUMN, F.lit(None).cast("string"))
    # With duplicate keys removed, Spark can format numbers as in all other ids. That reorders the keys, so sort again.
    deduplicated_json = canonical_json(F.col(_DETAILS_COLUMN))
    normalized_json = F.to_json(
        F.from_json(deduplicated_json, "variant", STRICT_JSON_OPTIONS)
    )
    exact_keys = stage(
        fallback_details.withColumn(
            _EXACT_KEY_COLUMN,
            canonical_json(F.coalesce(normalized_json, deduplicated_json)),
        )
    )
    release_staged(fallback_details)
    return join_on(sources, exact_keys, [_DETAILS_COLUMN], "left")


def with_connection_key(sources: DataFrame, name: str = "source") -> DataFrame:
    """Add the node id derived from ``connection_details``: compact JSON with keys sorted by code point.

    Duplicate keys keep their last value. Missing details become ``{}``, and invalid JSON is passed through unchanged.
    """
    key = F.coalesce(
        _EXACT_KEY_COLUMN,
        try_connection_key(F.col(_DETAILS_COLUMN)),
        _DETAILS_COLUMN,
        F.lit(EMPTY_DETAILS),
    )
    return _with_exact_keys(sources).withColumn(name, key).drop(_EXACT_KEY_COLUMN)


def _stage_with_fallback_parser(
    parsed: DataFrame, name: str, fallback_parser: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Stage the variant parser's output. Only rejected rows keep their details, for the fallback parser to reparse."""
    parsed = parsed.withColumn(
        _DETAILS_COLUMN, F.when(F.col(_NEEDS_FALLBACK_COLUMN), F.col(_DETAILS_COLUMN))
    ).drop(_NEEDS_FALLBACK_COLUMN)
    parsed, fallback_count = stage_and_measure(parsed, F.count(_DETAILS_COLUMN))
    if not fallback_count:
        return parsed.drop(_DETAILS_COLUMN)
    reparsed = stage(
        fallback_parser(parsed.where(F.isnotnull(_DETAILS_COLUMN)), name).drop(
            _DETAILS_COLUMN
        )
    )
    return (
        parsed.where(F.isnull(_DETAILS_COLUMN))
        .drop(_DETAILS_COLUMN)
        .unionByName(reparsed)
    )


def stage_connection_keys(sources: DataFrame, name: str = "source") -> DataFrame:
    """Replace the details with the key from :func:`with_connection_key`, staged in one scan that parses each row once.

    Reading the result never triggers reparsing, and only rows that need the fallback parser go through a join. All
    other columns are staged too, so pass only those that are needed.
    """
    details = F.col(_DETAILS_COLUMN)
    result_columns = {
        name: F.coalesce(name, details, F.lit(EMPTY_DETAILS)),
        _NEEDS_FALLBACK_COLUMN: F.when(F.isnull(name), is_complete_json(details)),
    }
    parsed = sources.withColumn(name, try_connection_key(details)).withColumns(
        result_columns
    )
    return _stage_with_fallback_parser(parsed, name, with_connection_key)


def with_connection_host(sources: DataFrame, name: str = "host") -> DataFrame:
    """Add the lowercase server or site from ``connection_details``, or null if there is none."""
    return (
        _with_exact_keys(sources)
        .withColumn(
            name, connection_host(F.coalesce(_EXACT_KEY_COLUMN, _DETAILS_COLUMN))
        )
        .drop(_EXACT_KEY_COLUMN)
    )


def stage_connection_hosts(sources: DataFrame, name: str = "host") -> DataFrame:
    """Replace the details with the host from :func:`with_connection_host`, staged like :func:`stage_connection_keys`."""
    details = F.col(_DETAILS_COLUMN)
    result_columns = {
        name: host_named_in(F.col(_PARSED_COLUMN)),
        _NEEDS_FALLBACK_COLUMN: F.when(
            F.isnull(_PARSED_COLUMN), is_complete_json(details)
        ),
    }
    parsed = (
        sources.withColumn(_PARSED_COLUMN, try_parse_variant(details))
        .withColumns(result_columns)
        .drop(_PARSED_COLUMN)
    )
    return _stage_with_fallback_parser(parsed, name, with_connection_host)
