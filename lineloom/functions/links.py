"""Helpers for link lists and node ids. Links are stored as comma-separated strings for the diagram tool."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","


def distinct_list(value: Column | str) -> Column:
    """Aggregate a group's distinct non-null values into an array, sorted for deterministic output."""
    return F.sort_array(F.collect_set(value))


def drop_null_links(*links: Column | str) -> Column:
    """Combine individual links into an array, dropping nulls instead of propagating them."""
    return F.array_compact(F.array(*links))


def link_list(*parts: Column | str) -> Column:
    """Join links and link arrays into a comma-separated string, skipping nulls. Return ``''`` for no links."""
    return F.concat_ws(SEPARATOR, *parts)


def default_parent(links: Column, workspace_id: Column) -> Column:
    """Join parent links into a string, falling back to the owning workspace if the array is null or empty."""
    return F.when(F.size(links) > 0, link_list(links)).otherwise(workspace_id)


def split_links(links: Column) -> Column:
    """Split a link list into distinct non-empty entries. Null input gives an empty array."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(links, F.lit("")), SEPARATOR), "")
    )


def quote_id(node_id: Column) -> Column:
    """Wrap an id in literal double quotes to match the legacy snapshot format."""
    return F.concat(F.lit('"'), node_id, F.lit('"'))


def unquote_id(node_id: Column) -> Column:
    """Strip one pair of enclosing double quotes from an id, if present."""
    return F.when(
        node_id.like('"%"'), node_id.substr(F.lit(2), F.length(node_id) - 2)
    ).otherwise(node_id)
