"""Extract a data source's key and host from its JSON connection details."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.functions.json_text import evaluate_once, try_parse_variant, string_member

EMPTY_DETAILS = "{}"

# Variants sort keys by UTF-16 code unit, which puts the first of these ranges before the second.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
_ABOVE_SURROGATES = r"[\x{E000}-\x{FFFF}]"
_URL_HOST = r"://([^/:?#]*)"
_SHARE_HOST = r"\A\\\\([^\\]*)"


def try_connection_key(details: Column) -> Column:
    """Return the details as compact JSON with sorted keys; null if the variant parser rejects or may missort them."""

    def null_if_sort_unsafe(text: Column) -> Column:
        is_ascii = F.octet_length(text) == F.length(text)
        return F.when(
            is_ascii | ~text.rlike(_SUPPLEMENTARY) | ~text.rlike(_ABOVE_SURROGATES),
            text,
        )

    return evaluate_once(F.to_json(try_parse_variant(details)), null_if_sort_unsafe)


def parse_legacy_details(node_id: Column) -> Column:
    """Convert a legacy source id such as ``{'server': 'a'}`` to JSON. Return null for any other text."""
    return F.when(node_id.like("{%}"), F.to_json(F.from_json(node_id, "variant")))


def host_named_in(parsed: Column) -> Column:
    """Return the lowercase host from a variant's first string among ``server``, ``url`` and ``path``, or null."""
    host = F.coalesce(
        string_member(parsed, "server"),
        F.regexp_extract(string_member(parsed, "url"), _URL_HOST, 1),
        F.regexp_extract(string_member(parsed, "path"), _SHARE_HOST, 1),
    )
    return F.lower(F.when(host != "", host))


def connection_host(details: Column) -> Column:
    """Parse the details and apply :func:`host_named_in`. Return null if the variant parser rejects them."""
    return evaluate_once(try_parse_variant(details), host_named_in)
