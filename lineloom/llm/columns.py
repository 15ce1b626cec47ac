"""Helpers for adding computed columns. Only UDF inputs leave the JVM, and they are processed in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lineloom.plans.joins import quoted

_BLOCK_BYTES = 1 << 20


def to_valid_unicode(column: str = "text") -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(utf8_bytes()).alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Flatten a struct into top-level columns. ``field_names`` must list its fields.

    Unpacking with a generator makes Spark evaluate the struct once, however many filters and projections use it.
    """
    array_col = temp_column_name()
    return (
        df.withColumn(array_col, F.array(struct))
        .drop(*field_names)
        .select("*", F.inline_outer(array_col))
        .drop(array_col)
    )


def transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter or rewrite ``columns`` with ``transform``. Other columns pass through unchanged, and none are added."""
    struct_col = temp_column_name()
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    transformed_df = transform(
        df.select(
            *columns,
            F.struct(F.lit(0).alias(struct_col), *other_cols).alias(struct_col),
        )
    )
    return transformed_df.select(
        *(
            F.col(name) if name in columns else F.col(struct_col)[name].alias(name)
            for name in df.columns
        )
    )


def _blocks(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _blocks(batch[: len(batch) // 2], max_bytes)
        yield from _blocks(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def with_block_results(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    func: Callable[..., Iterable],
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``func`` in an Arrow UDF.

    ``func`` takes one Arrow array per input and returns one sequence per output column. Each call receives up to
    about ``block_bytes`` of input, or a single row that exceeds that limit.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(batch, block_bytes):
                columns = [
                    (
                        values.cast(field.type)
                        if isinstance(values, pa.Array)
                        else pa.array(values, field.type)
                    )
                    for values, field in zip(
                        func(*block.flatten()), fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(
        df, F.arrow_udf(process_batches, result_type)(input_struct), result_type.names
    )


def with_row_results(
    df: DataFrame, inputs: Sequence[Column], schema: str, func: Callable[..., tuple]
) -> DataFrame:
    """Row-wise variant of :func:`with_block_results`. ``func`` takes one row's Python values and returns a tuple."""

    def map_rows(*columns: pa.Array) -> Iterable:
        return zip(*map(func, *(column.to_pylist() for column in columns)))

    return with_block_results(df, inputs, schema, map_rows)


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and their offsets (see :func:`lengths_to_offsets`)."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
