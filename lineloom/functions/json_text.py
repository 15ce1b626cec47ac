"""Strict JSON parsing with Spark's built-in parsers.

The variant parser is fast, but it rejects some valid JSON: objects with duplicate keys, and very long strings
and documents. :func:`is_complete_json` distinguishes these from malformed JSON, so only valid input falls back
to :mod:`lineloom.functions.canonical_json`. As in most parsers, nesting is limited to 1,000 levels.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

_END_SENTINEL = "end of text 5c1f7a90"
_CONTAINERS = {"array": ("[", "array<string>"), "object": ("{", "map<string, string>")}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in an array with a sentinel to detect trailing content, which Spark's parsers ignore."""
    return F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))


def try_parse_variant(text: Column) -> Column:
    """Parse the text as a variant. Return null unless it is exactly one JSON value that the parser accepts."""
    return evaluate_once(
        F.try_parse_json(_wrap_with_sentinel(text)),
        lambda wrapped: F.when(
            F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(wrapped, "$[0]", "variant"),
        ),
    )


def is_complete_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, allowing any length and duplicate keys."""
    return F.get(
        F.from_json(_wrap_with_sentinel(text), "array<string>", STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_END_SENTINEL)


def is_json_object(text: Column) -> Column:
    """Check whether the text is a JSON object that passes :func:`is_complete_json`."""
    return text.rlike(r"\A\s*+\{") & is_complete_json(text)


def member_text(text: Column, key: str, only: str | None = None) -> Column:
    """Return an object's last value for ``key`` as text. Strings are unquoted, and JSON null becomes SQL null.

    Set ``only`` to ``array`` or ``object`` to return null for values of any other type.
    """
    raw_value = F.from_json(text, f"{key} string", STRICT_JSON_OPTIONS)[key]
    if only is None:
        return raw_value
    opening_bracket, schema = _CONTAINERS[only]
    typed_value = F.from_json(text, f"{key} {schema}", STRICT_JSON_OPTIONS)[key]
    return F.when(
        raw_value.startswith(opening_bracket) & typed_value.isNotNull(), raw_value
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, object, array or null. SQL null stays null."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "OBJECT", "object")
        .when(type_name == "ARRAY", "array")
        .when(type_name == "VOID", "null")
        .when(type_name.isNotNull(), "number")
    )


def string_member(value: Column, key: str) -> Column:
    """Return a variant's top-level field if it is a JSON string, otherwise null."""
    field = F.try_variant_get(value, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
