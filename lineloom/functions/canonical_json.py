"""Linear-time fallback that uses Python's parser for JSON rejected by Spark's variant parser.

It runs in Python workers, so callers should pass only the rows that need it.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Escape only quotes, backslashes and control characters, matching Spark's output.
_ESCAPES = {code: f"\\u{code:04X}" for code in range(0x20)} | str.maketrans(
    {
        '"': '\\"',
        "\\": "\\\\",
        "\b": "\\b",
        "\t": "\\t",
        "\n": "\\n",
        "\f": "\\f",
        "\r": "\\r",
    }
)
_RECURSION_LIMIT = 4000


def _to_compact_json(value: object) -> str:
    """Serialize a parsed value as compact JSON. Numbers are passed as their source bytes to preserve precision."""
    if isinstance(value, str):
        return f'"{value.translate(_ESCAPES)}"'
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_to_compact_json(key)}:{_to_compact_json(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_to_compact_json(element) for element in value]) + "]"
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, allow_nan=False)
    )


def canonical_text(text: str | None) -> bytes | None:
    """Canonicalize one string like :func:`canonical_json`. A lone surrogate becomes ``?``, as it does in Spark."""
    if text is None:
        return None
    sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
    try:
        return _to_compact_json(
            json.loads(text, parse_int=str.encode, parse_float=str.encode)
        ).encode(errors="replace")
    except (ValueError, RecursionError):
        return None


def canonical_json(text: Column) -> Column:
    """Return compact JSON with keys sorted recursively by code point, or null if the text is not one JSON value.

    For duplicate keys, the last value is kept.
    """

    def canonicalize_batch(batch: pa.Array) -> pa.Array:
        return pa.array([canonical_text(value.as_py()) for value in batch], pa.string())

    return F.arrow_udf(canonicalize_batch, "string")(F.make_valid_utf8(text))
