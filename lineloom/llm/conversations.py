"""Repair chat log structure: an optional system turn followed by alternating user and assistant turns.

The input has columns ``conv_id, turn, role, text``. Each row is labelled with the first fault that applies:

- ``blank``: its text is null or only ASCII whitespace;
- ``duplicate``: an earlier row of the conversation has the same role and text;
- ``truncated``: its last non-whitespace character is not ``.``, ``!`` or ``?``.

Blank and duplicate rows are deleted. :mod:`lineloom.llm.turn_order` finds the minimum-cost edits for the rest:
keeping a row, deleting it, reassigning its role or inserting an empty turn. Roles are compared by their initial.

Faults are detected in SQL, and only role initials and faults are sent to Python. A conversation of more than
``part_rows`` rows is split into parts. Each part is reduced to one state transition step, the boundary states are
computed from those steps, and then every part is repaired independently. No task holds more than ``part_rows`` rows
or steps of a conversation at a time.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lineloom.llm.columns import to_valid_unicode, with_row_results
from lineloom.llm.turn_order import (
    BLANK,
    DUPLICATE,
    FAULTS,
    OPENING,
    TRUNCATED,
    Step,
    compose_steps,
    find_best_state_path,
    plan_repair,
    build_row_steps,
)
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.numbering import number_rows
from lineloom.plans.staging import stage, stage_and_measure

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_PART_KEY = ("conv_id", "part")
_ROW_ORDER = ("turn", "role", "text")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_STEP_SCHEMA = "step array<array<array<long>>>"


def _serialize_step(step: Step) -> list:
    return [list(transitions.items()) for transitions in step]


def _deserialize_steps(steps: Sequence[list]) -> list[Step]:
    return [[dict(transitions) for transitions in step] for step in steps]


def _role_initials(rows: Column) -> Column:
    return F.transform(rows["role"], lambda role: F.left(role, F.lit(1)))


def _aggregate_part_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Collect each part into a sorted ``rows`` array with faults. ``seen`` flags duplicates of an earlier part's rows."""
    occurrence = F.row_number().over(
        Window.partitionBy(*key_cols, "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("seen") | (F.col("copy") > 1), DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*_ROW_ORDER, "copy", fault.alias("fault")))
    )
    return (
        df.repartition(*key_cols)
        .withColumn("copy", occurrence)
        .groupBy(*key_cols)
        .agg(sorted_rows.alias("rows"))
    )


def _split_into_parts(df: DataFrame, part_rows: int) -> DataFrame:
    """Add each row's ``part`` number and a ``seen`` flag, true if its role and text occur in an earlier part."""
    # Salt the sort key so that range partitioning spreads even heavily duplicated rows.
    salted_df = stage(df.withColumn("salt", F.monotonically_increasing_id()))
    numbered_df = number_rows(
        salted_df, "number", [*_ROW_ORDER, "salt"], within=["conv_id"]
    ).withColumns(
        {"part": F.expr(f"(number - 1) DIV {part_rows}"), "digest": F.sha2("text", 256)}
    )
    dedup_keys = ["conv_id", "role", "digest"]
    part_ranges_df = numbered_df.groupBy(*dedup_keys).agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    duplicates_df = stage(
        part_ranges_df.where("first_part < last_part").drop("last_part")
    )
    return join_on(numbered_df, duplicates_df, dedup_keys, "left").withColumn(
        "seen", F.col("part") > F.col("first_part")
    )


def _with_states(parts_df: DataFrame, states_df: DataFrame | None) -> DataFrame:
    """Add each part's ``first`` and ``last`` state. If ``states_df`` is None, treat each part as a whole conversation."""
    if states_df is None:
        return parts_df.withColumns(
            {"first": F.lit(OPENING), "last": F.lit(None).cast("int")}
        )
    return join_on(parts_df, states_df, _PART_KEY)


def _compute_boundary_states(
    steps_df: DataFrame, max_parts: int, group_size: int
) -> DataFrame:
    """Return ``conv_id, part, first, last`` from each part's ``step``, given at most ``max_parts`` per conversation.

    Parts are processed in groups of ``group_size``. If there are several groups, their boundary states are computed
    first, recursively. ``last`` is null for the final part of a conversation.
    """
    sorted_steps = F.sort_array(F.collect_list(F.struct("part", "step")))["step"].alias(
        "steps"
    )
    groups_df = steps_df.groupBy(
        "conv_id", F.expr(f"part DIV {group_size}").alias("group")
    ).agg(sorted_steps)
    groups_df = groups_df.withColumnRenamed("group", "part")
    group_states_df = None
    if max_parts > group_size:
        groups_df = stage(groups_df)
        composed_df = with_row_results(
            groups_df,
            [F.col("steps")],
            _STEP_SCHEMA,
            lambda s: [_serialize_step(compose_steps(_deserialize_steps(s)))],
        )
        group_states_df = _compute_boundary_states(
            composed_df, -(-max_parts // group_size), group_size
        )

    def resolve_states(
        serialized_steps: list, first: int, last: int | None
    ) -> tuple[list, list]:
        inner_states = find_best_state_path(
            _deserialize_steps(serialized_steps), first, last
        )[:-1]
        return [first, *inner_states], [*inner_states, last]

    inputs = [F.col("steps"), F.col("first"), F.col("last")]
    states_df = with_row_results(
        _with_states(groups_df, group_states_df),
        inputs,
        "first array<int>, last array<int>",
        resolve_states,
    )
    return states_df.select(
        *_PART_KEY, F.posexplode(F.arrays_zip("first", "last")).alias("place", "states")
    ).selectExpr("conv_id", f"part * {group_size} + place AS part", "states.*")


def _split_long_conversations(
    df: DataFrame, max_rows: int, part_rows: int
) -> DataFrame:
    """Split long conversations into parts with boundary states. ``before`` holds the preceding row's turn and role."""
    parts_df = stage(_aggregate_part_rows(_split_into_parts(df, part_rows), _PART_KEY))
    inputs = [_role_initials(F.col("rows")), F.col("rows.fault")]
    steps_df = with_row_results(
        parts_df,
        inputs,
        _STEP_SCHEMA,
        lambda *args: [_serialize_step(compose_steps(build_row_steps(*args)))],
    )
    states_df = _compute_boundary_states(steps_df, -(-max_rows // part_rows), part_rows)
    last_row = F.struct(
        *(F.element_at(f"rows.{name}", -1).alias(name) for name in ("turn", "role"))
    )
    preceding_df = parts_df.select(
        "conv_id", (F.col("part") + 1).alias("part"), last_row.alias("before")
    )
    return _with_states(
        parts_df, stage(join_on(states_df, preceding_df, _PART_KEY, "left"))
    )


def _fault_count_columns() -> dict[str, Column]:
    """Build expressions that count each part's faults, missing turn numbers and illegal role transitions."""

    def sum_adjacent_pairs(field: str, pair_fn) -> Column:
        values = F.col(f"rows.{field}")
        extended = F.when(F.isnull("before"), values).otherwise(
            F.array_prepend(values, F.col(f"before.{field}"))
        )
        previous, current = (
            F.slice(extended, start, F.size(extended) - 1) for start in (1, 2)
        )
        pair_values = F.zip_with(previous, current, pair_fn)
        return F.aggregate(pair_values, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def is_illegal(previous: Column, current: Column) -> Column:
        initials = F.concat_ws(
            "", F.left(previous, F.lit(1)), F.left(current, F.lit(1))
        )
        return (~initials.isin(*_VALID_ROLE_TRANSITIONS)).cast("long")

    def count_fault(fault: str) -> Column:
        return F.size(
            F.filter("rows.fault", lambda row_fault: row_fault == fault)
        ).cast("long")

    return {
        "gaps": sum_adjacent_pairs(
            "turn",
            lambda previous, current: F.greatest(current - previous - 1, F.lit(0)),
        ),
        **{fault: count_fault(fault) for fault in FAULTS},
        "illegal": sum_adjacent_pairs("role", is_illegal),
    }


def repair_conversations(turns_df: DataFrame, part_rows: int = 256) -> DataFrame:
    """Repair conversations, returning one row per ``conv_id`` and zero-based ``part``.

    ``whole`` is true if the conversation has a single part. ``turns`` holds the repaired ``turn, role, text`` in
    order; inserted turns have a null turn number and empty text. ``audit`` has the initials of the edits (Keep,
    Rerole, Delete, Insert) and ``cost`` their total cost. ``gaps`` counts missing turn numbers, ``illegal`` counts
    invalid role transitions, and ``blank``, ``duplicate`` and ``truncated`` count the faults. Concatenating the parts
    gives the same repair regardless of ``part_rows``.

    Rows are sorted by turn, role and text, nulls first, so all but one of a set of identical rows are duplicates.
    Null text is blank, a null or empty role is never kept, and rows with a null ``conv_id`` form one conversation.
    Texts of any length pass through unchanged. Other columns are ignored, and empty input gives an empty result.
    """
    if part_rows < 2:
        raise ValueError("A part must hold at least two rows.")
    role = F.make_valid_utf8(F.col("role").cast("string")).alias("role")
    rows_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role,
        to_valid_unicode().alias("text"),
    )
    sizes_df = rows_df.groupBy("conv_id").count().where(F.col("count") > part_rows)
    long_df, max_rows = stage_and_measure(
        sizes_df, F.coalesce(F.max("count"), F.lit(0))
    )

    short_df = anti_join(rows_df, long_df.select("conv_id")) if max_rows else rows_df
    short_df = _aggregate_part_rows(
        short_df.withColumn("seen", F.lit(False)), ["conv_id"]
    ).withColumn("part", F.lit(0).cast("long"))
    null_before = F.lit(None).cast("struct<turn: long, role: string>")
    parts_df = _with_states(short_df, None).withColumns(
        {"whole": F.lit(True), "before": null_before}
    )
    if max_rows:
        split_df = _split_long_conversations(
            semi_join(rows_df, long_df.select("conv_id")), max_rows, part_rows
        )
        parts_df = parts_df.unionByName(split_df.withColumn("whole", F.lit(False)))

    def build_turn(plan_entry: Column) -> Column:
        row = F.get("rows", plan_entry["row"])
        role = F.coalesce(plan_entry["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    inputs = [
        _role_initials(F.col("rows")),
        F.col("rows.fault"),
        F.col("first"),
        F.col("last"),
    ]
    schema = "audit string, cost long, plan array<struct<row: int, role: string>>"
    planned_df = with_row_results(parts_df, inputs, schema, plan_repair).withColumns(
        _fault_count_columns()
    )
    return planned_df.select(
        *_PART_KEY,
        "whole",
        *COUNT_COLUMNS,
        "audit",
        F.transform("plan", build_turn).alias("turns"),
    )


def repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode :func:`repair_conversations` output to one row per turn. Sort by ``part`` and ``place`` for turn order."""
    return parts_df.select(
        *_PART_KEY, F.posexplode("turns").alias("place", "repaired")
    ).select(*_PART_KEY, "place", "repaired.*")


def repair_report(parts_df: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output to one row per conversation with its counts, ``audit`` and digest.

    ``repaired_sha256`` hashes the repaired turns as ``role:text``, joined by line feeds. SHA-256 digests cannot be
    merged, so the parts of a long conversation are streamed sequentially through a single task.
    """
    lines = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
        ),
        "\n",
    )
    whole_df = parts_df.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )
    schema = whole_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_parts = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(sorted_parts, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update(separator + part["lines"])
                    separator = b"\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], arrow_schema)

    split_df = parts_df.where("NOT whole").select(
        *_PART_KEY, *COUNT_COLUMNS, "audit", lines.cast("binary").alias("lines")
    )
    return union_all(
        [
            whole_df,
            split_df.repartition("conv_id")
            .sortWithinPartitions(*_PART_KEY)
            .mapInArrow(merge_parts, schema),
        ]
    )
