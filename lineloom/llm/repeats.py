"""Find and remove long repeated byte strings using a sparse suffix array partitioned and sorted by Spark.

1. Each window of ``min_length`` bytes selects a content-defined anchor, so identical windows select the same one.
   The consecutive windows that share an anchor form its *context* (:mod:`lineloom.llm.anchors`).
2. Anchored suffixes are grouped into *buckets* by prefix. Single-suffix buckets cannot contain a repeat, and
   contexts are deduplicated, so bytes are fetched only once per distinct candidate context.
3. Oversized buckets are split on additional window bytes until each fits in a task.
4. Each bucket is sorted and its interval tree scanned for maximal repeats (:mod:`lineloom.llm.suffix_intervals`).

All occurrences of a window map to the same bucket, so the result is exact barring a 128-bit hash collision.
Repeated word sequences are found the same way, with each word encoded as a 64-bit digest. A single scan selects both
kinds of anchor. The two searches then run sequentially, so that only one has its contexts on disk at a time.

Texts are UTF-8 bytes of any length, null texts are treated as empty, and matches never cross document boundaries.
Every row is a document, even if ``doc_id`` is null or duplicated, so duplicate rows count as repeats of each other.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from lineloom.functions.json_text import evaluate_once
from lineloom.llm.anchors import (
    CONTEXT_TYPE,
    WORD_BYTES,
    MatchRule,
    extract_contexts,
    word_digests,
)
from lineloom.llm.bloom import BloomFilter
from lineloom.llm.columns import (
    document_key,
    temp_column_name,
    utf8_bytes,
    with_block_results,
    with_row_results,
)
from lineloom.llm.suffix_intervals import Repeat, find_maximal_repeats
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.staging import stage, stage_and_count, stage_and_clean_up

MAX_BUCKET = 1000

_SPLIT_WAYS = 4
_ROWS_AT_ONCE = 10_000
_BEYOND_ANY_TEXT = 1 << 32
_IS_IN_WORD = bytes(not bytes([byte]).isspace() for byte in range(256))
_SPANS = "array<struct<start: long, end: long>>"
_CUT = (
    f"spans {_SPANS}, kept_text string, kept_bytes binary, n_bytes long, n_removed long"
)

# Maps a bucket's context ids, leads, suffixes and repeats to rows that begin with ``context, offset, length``.
_RepeatReporter = Callable[
    [Sequence[bytes], Sequence[bytes], Sequence[bytes], Iterable[Repeat]],
    Iterable[tuple],
]


def _select_document_bytes(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("document"), utf8_bytes().alias("data")
    )


def _find_candidate_positions(
    documents: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return the contexts of each ``document`` whose bucket may contain a repeat, using one scan for all rules."""
    if min(rule.min_length for rule in rules) < 2:
        raise ValueError(
            "min_length must be at least 2, and min_shared_words at least 1."
        )

    def extract_block_contexts(texts: pa.Array) -> Iterable:
        return [extract_contexts(texts.to_pylist(), rules)]

    def build_candidates() -> DataFrame:
        extracted = with_block_results(
            _select_document_bytes(documents),
            [F.col("data")],
            f"contexts array<{CONTEXT_TYPE}>",
            extract_block_contexts,
        )
        positions = stage(extracted.select("document", F.inline("contexts")))
        bucket_weights = positions.groupBy("bucket").agg(
            F.sum("weight").alias("weight")
        )
        candidate_buckets = stage(bucket_weights.where("weight > 1").select("bucket"))
        candidates, _ = BloomFilter(candidate_buckets).split(
            positions.drop("weight"), "bucket"
        )
        # Both sides are read from files, so a plain join can split a skewed bucket. The single numeric join key
        # also allows a radix sort.
        return candidates.join(candidate_buckets, "bucket", "left_semi")

    return stage_and_clean_up(documents.sparkSession, build_candidates)


def _fetch_contexts(texts: DataFrame, places: DataFrame, by_words: bool) -> DataFrame:
    """Return ``context, bucket, lead, copies, owner, content``, reading each context from its first document.

    Word sequences only match across documents, so with ``by_words``, ``owner`` identifies the document when exactly
    one contains the context. Otherwise it is 0.
    """

    def slice_contents(
        data: bytes, starts: list[int], sizes: list[int]
    ) -> tuple[list[bytes]]:
        encoded = word_digests(data) if by_words else data
        return ([encoded[start : start + size] for start, size in zip(starts, sizes)],)

    has_single_owner = F.lit(by_words) & (F.count("*") == 1)
    distinct_contexts = places.groupBy("context", "bucket", "lead", "size").agg(
        F.sum(F.size("starts")).alias("copies"),
        F.when(has_single_owner, F.min(F.xxhash64("document")))
        .otherwise(0)
        .alias("owner"),
        F.min(F.struct("document", F.col("starts")[0].alias("start"))).alias("first"),
    )
    contexts_by_document = distinct_contexts.groupBy(
        F.col("first.document").alias("document")
    ).agg(
        F.collect_list(
            F.struct(
                "context", "bucket", "lead", "copies", "owner", "first.start", "size"
            )
        ).alias("wanted")
    )
    sliced = with_row_results(
        join_on(texts, contexts_by_document, ["document"]),
        [F.col("data"), F.col("wanted.start"), F.col("wanted.size")],
        "content array<binary>",
        slice_contents,
    )
    return (
        sliced.select(F.inline(F.arrays_zip("wanted", "content")))
        .select("wanted.*", "content")
        .drop("start", "size")
    )


def _split_contexts(contexts: DataFrame, min_length: int, choices: int) -> DataFrame:
    """Split contexts into parts of at most ``choices`` windows, bucketed by all the bytes those windows share.

    Windows are assigned to parts by their distance from the anchor, so identical windows stay in the same bucket.
    """
    return (
        contexts.withColumn("nearest", F.expr(f"lead - length(content) + {min_length}"))
        .selectExpr(
            "*",
            f"explode(sequence(nearest - nearest % {choices}, lead, {choices})) AS moved",
        )
        .withColumn("farthest", F.expr(f"least(lead, moved + {choices - 1})"))
        .selectExpr(
            "context AS parent",
            "lead - farthest AS shift_in_parent",
            f"xxhash64(bucket, moved, substring(content, lead - moved + 1, {min_length - choices + 1})) AS bucket",
            "farthest - moved AS lead",
            "copies",
            "owner",
            f"substring(content, lead - farthest + 1, farthest - greatest(nearest, moved) + {min_length}) AS content",
        )
        .withColumn(
            "context",
            F.expr("unhex(sha2(concat(binary(concat(bucket, ':')), content), 256))"),
        )
    )


def _iter_bounded_buckets(
    contexts: DataFrame, places: DataFrame, rule: MatchRule, max_bucket: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Repeatedly split oversized buckets, yielding the contexts that fit and the current positions each round.

    Splitting always terminates: once each context is a single window, a bucket deduplicates to one context.
    """
    choices = rule.choices
    while choices > 1:
        bucket_sizes = contexts.groupBy("bucket").count()
        oversized, n_oversized = stage_and_count(
            bucket_sizes.where(F.col("count") > max_bucket).select("bucket")
        )
        if not n_oversized:
            break
        yield anti_join(contexts, oversized), places
        choices = -(-choices // _SPLIT_WAYS)
        parts = _split_contexts(
            semi_join(contexts, oversized), rule.min_length, choices
        )
        parent_mapping = parts.select("parent", "context", "shift_in_parent").distinct()
        remapped = join_on(
            places.withColumnRenamed("context", "parent"), parent_mapping, ["parent"]
        )
        places = stage(
            remapped.selectExpr(
                "context", "document", "starts", "shift + shift_in_parent AS shift"
            )
        )
        aggregations = F.sum("copies").alias("copies"), F.expr(
            "IF(min(owner) = max(owner), min(owner), 0) AS owner"
        )
        contexts = stage(
            parts.groupBy("context", "bucket", "lead", "content").agg(*aggregations)
        )
    yield contexts, places


def _exclude_single_owner_repeats(
    repeats: Iterable[Repeat], owners: np.ndarray
) -> Iterable[Repeat]:
    """Filter out repeats whose contexts all have the same nonzero owner."""
    for repeat in repeats:
        member_owners = owners[repeat.members]
        if not member_owners[0] or (member_owners != member_owners[0]).any():
            yield repeat


def _iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows, converting column by column. Columns must be numeric or binary, without nulls."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _scan(
    contexts: DataFrame, min_length: int, report: _RepeatReporter, schema: pa.Schema
) -> DataFrame:
    """Sort the suffixes of each bucket and report its maximal repeats."""

    def scan_bucket(rows: Iterable[tuple]) -> Iterable[tuple]:
        # Two entries are enough to detect a repeat, however many copies of the context exist.
        entries = [
            entry
            for _, copies, *entry in dict.fromkeys(rows)
            for _ in range(min(copies, 2))
        ]
        owners, ids, leads, suffixes = zip(*entries)
        repeats = find_maximal_repeats(leads, suffixes, min_length)
        return report(
            ids,
            leads,
            suffixes,
            (
                _exclude_single_owner_repeats(repeats, np.array(owners))
                if any(owners)
                else repeats
            ),
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(_iter_batch_rows, batches))
        results = chain.from_iterable(
            scan_bucket(bucket) for _, bucket in groupby(rows, itemgetter(0))
        )
        while batch_rows := list(islice(results, _ROWS_AT_ONCE)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    split_exprs = (
        "substring(content, 1, lead) AS lead",
        "substring(content, lead + 1) AS suffix",
    )
    suffixes = contexts.selectExpr("bucket", "copies", "owner", "context", *split_exprs)
    suffix_array = suffixes.repartition("bucket").sortWithinPartitions(
        "bucket", "suffix"
    )
    return suffix_array.mapInArrow(scan_partition, from_arrow_schema(schema))


def _locate_repeats(
    documents: DataFrame,
    places: DataFrame,
    rule: MatchRule,
    max_bucket: int,
    report: _RepeatReporter,
    *more: tuple[str, pa.DataType],
) -> DataFrame:
    """Map the output of ``report`` to each ``document``: ``length`` bytes at ``offset`` from each of ``starts``."""
    places = places.where(F.col("by_words") == rule.by_words)
    contexts = stage(
        _fetch_contexts(_select_document_bytes(documents), places, rule.by_words)
    )
    places = places.selectExpr("context", "document", "starts", "0 AS shift")
    contexts, places = map(
        union_all, zip(*_iter_bounded_buckets(contexts, places, rule, max_bucket))
    )
    schema = pa.schema(
        [
            ("context", pa.binary()),
            ("offset", pa.int32()),
            ("length", pa.int32()),
            *more,
        ]
    )
    matches = join_on(
        places, _scan(contexts, rule.min_length, report, schema), ["context"]
    )
    return matches.withColumn("offset", F.col("offset") + F.col("shift")).drop(
        "context", "shift"
    )


def _iter_covered_ranges(
    ids: Sequence[bytes],
    leads: Sequence[bytes],
    _: Sequence[bytes],
    repeats: Iterable[Repeat],
) -> Iterable[tuple]:
    """Return one covered range per context. Its repeats all contain the anchor, so their union is contiguous."""
    max_before, max_after = np.zeros((2, len(ids)), np.int64)
    for repeat in repeats:
        max_before[repeat.members] = np.maximum(
            max_before[repeat.members], repeat.before
        )
        max_after[repeat.members] = np.maximum(max_after[repeat.members], repeat.after)
    extents = zip(ids, leads, max_before.tolist(), max_after.tolist())
    return dict.fromkeys(
        (context, len(lead) - left, left + right)
        for context, lead, left, right in extents
        if right
    )


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def _merge_ranges(ranges: pa.ListArray) -> list[pa.ListArray]:
    """Merge each document's ranges. Documents get disjoint offsets, so a whole block is merged in one pass."""
    positions, offsets, lengths = ranges.flatten().flatten()
    document_offsets = np.arange(len(ranges) + 1) * _BEYOND_ANY_TEXT
    shifts = (
        document_offsets[:-1].repeat(ranges.value_lengths().to_numpy())
        + offsets.to_numpy()
    )
    copies = positions.value_lengths().to_numpy()
    starts = positions.flatten().to_numpy() + shifts.repeat(copies)
    starts, ends = np.sort(starts), np.sort(starts + lengths.to_numpy().repeat(copies))
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts % _BEYOND_ANY_TEXT, ends % _BEYOND_ANY_TEXT], ["start", "end"]
    )
    return [pa.ListArray.from_arrays(np.searchsorted(starts, document_offsets), spans)]


def _find_repeated_spans(
    documents: DataFrame, places: DataFrame, rule: MatchRule, max_bucket: int
) -> DataFrame:
    matches = _locate_repeats(documents, places, rule, max_bucket, _iter_covered_ranges)
    ranges = matches.groupBy("document").agg(
        F.collect_set(F.struct("starts", "offset", "length")).alias("ranges")
    )
    return with_block_results(
        ranges, [F.col("ranges")], f"spans {_SPANS}", _merge_ranges
    ).drop("ranges")


def _remove_spans(data: bytes, spans: list[dict], runs: list[dict]) -> tuple:
    """Remove spans from ``data`` and return ``spans, kept_text, kept_bytes, n_bytes, n_removed``.

    ``runs`` are byte ranges in the word-digest encoding; a word is removed only if its digest is fully covered.
    """
    ranges = [(span["start"], span["end"]) for span in spans]
    if runs:
        word_bounds = np.flatnonzero(
            np.diff(np.frombuffer((b" " + data + b" ").translate(_IS_IN_WORD), bool))
        ).reshape(-1, 2)
        ranges += [
            (
                word_bounds[-(-run["start"] // WORD_BYTES), 0],
                word_bounds[run["end"] // WORD_BYTES - 1, 1],
            )
            for run in runs
        ]
        ranges = _merged(sorted(ranges))
    boundaries = [0, *chain.from_iterable(ranges), len(data)]
    segments = [
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    kept_bytes = b"".join(segments)
    return (
        ranges,
        "".join(segment.decode(errors="ignore") for segment in segments),
        kept_bytes,
        len(data),
        len(data) - len(kept_bytes),
    )


def _with_spans_removed(df: DataFrame, spans: str, runs: str) -> DataFrame:
    """Add the output columns of :func:`_remove_spans`. Only texts with spans to remove are sent to Python."""
    data = utf8_bytes()
    has_spans = F.size(spans) + F.size(runs) > 0
    defaults = {
        "kept_text": data.cast("string"),
        "kept_bytes": data,
        "n_bytes": F.length(data),
    }
    inputs = [F.when(has_spans, data).otherwise(F.lit(b"")), F.col(spans), F.col(runs)]
    results = with_row_results(df, inputs, _CUT, _remove_spans)
    return results.withColumns(
        {
            name: F.when(has_spans, F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def bytes_outside_spans(spans: str) -> Column:
    """Return the bytes of ``text`` outside a column of sorted, non-overlapping spans, without a Python UDF."""
    starts, ends = (
        F.col(spans)[field].cast("array<int>") for field in ("start", "end")
    )

    def concat_segments(data: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        return F.array_join(
            F.zip_with(
                F.array_prepend(ends, 0),
                F.array_append(starts, F.length(data)),
                slice_segment,
            ),
            "",
        )

    return F.when(
        F.size(spans) > 0, evaluate_once(utf8_bytes(), concat_segments).cast("binary")
    ).otherwise(utf8_bytes())


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    max_bucket: int = MAX_BUCKET,
    min_shared_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text. Matching uses the original
    input. Adds the removed ``spans`` (byte ``start`` and exclusive ``end``), ``n_bytes``, ``n_removed``, and the
    remaining content as ``kept_bytes`` and ``kept_text``. The latter omits characters split by a span boundary.

    With ``min_shared_words``, sequences of that many words shared with another document are also removed, regardless
    of byte length. Words are separated by any ASCII whitespace, which is removed when both adjacent words are.
    The spans matched by the byte rule alone are then added as ``byte_spans``.

    ``max_bucket`` limits the number of distinct contexts a task holds at a time and does not affect the result.
    Texts whose anchors occur nowhere else are not shuffled.
    """
    rules = [MatchRule(min_length)]
    key_col = temp_column_name()
    runs_col = temp_column_name()
    temp_spans_col = temp_column_name()
    if min_shared_words is not None:
        rules.append(MatchRule(WORD_BYTES * min_shared_words, by_words=True))
    spans_col = temp_spans_col if min_shared_words is None else "byte_spans"

    positions = _find_candidate_positions(documents, rules)
    candidate_filter = BloomFilter(stage(positions.select("document").distinct()))
    candidates, non_candidates = candidate_filter.split(
        documents.drop(spans_col).withColumn(key_col, document_key()), key_col
    )
    candidates = stage(candidates)

    def find_rule_spans(rule: MatchRule) -> DataFrame:
        search = partial(_find_repeated_spans, candidates, positions, rule, max_bucket)
        return stage_and_clean_up(documents.sparkSession, search).toDF(
            key_col, runs_col if rule.by_words else spans_col
        )

    matches, *word_matches = map(find_rule_spans, rules)
    matches = (
        matches.join(*word_matches, key_col, "full")
        if word_matches
        else matches.withColumn(runs_col, F.lit(None).cast(_SPANS))
    )
    annotated = union_all(
        [candidates.join(matches, key_col, "left"), non_candidates]
    ).drop(key_col)
    annotated = annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in (spans_col, runs_col)}
    )
    return _with_spans_removed(annotated, spans_col, runs_col).drop(
        runs_col, temp_spans_col
    )


def _iter_occurrences(
    ids: Sequence[bytes],
    leads: Sequence[bytes],
    suffixes: Sequence[bytes],
    repeats: Iterable[Repeat],
) -> Iterable[tuple]:
    """Yield one row per repeat and context, with a digest of the repeated bytes as the ``section``."""
    for before, after, members in repeats:
        lead = leads[members[0]]
        suffix = suffixes[members[0]]
        section = xxh3_128_digest(lead[len(lead) - before :] + suffix[:after])
        yield from dict.fromkeys(
            (ids[i], len(leads[i]) - before, before + after, section)
            for i in members.tolist()
        )


def _chain_sections(occurrences: DataFrame) -> DataFrame:
    """Reassemble repeats longer than a context by merging overlapping sections that always occur together.

    Returns each chain's first ``section``, total ``length`` and ``n_occurrences``.
    """
    first_occurrences = occurrences.groupBy("section").agg(
        F.min(F.struct("document", "start")).alias("first")
    )
    position_hash = F.xxhash64("document", F.col("start") - F.col("first.start")).cast(
        "decimal(38, 0)"
    )
    sections = (
        join_on(occurrences, first_occurrences, ["section"])
        .groupBy("section", "first", "length")
        .agg(F.sum(position_hash).alias("places"), F.count("*").alias("n_occurrences"))
        .select("section", "first.*", "length", "places", "n_occurrences")
    )
    partition_cols = ["document", "places", "n_occurrences"]
    end = F.col("start") + F.col("length")
    window = Window.partitionBy(*partition_cols).orderBy("start", "length")
    starts_new_chain = F.col("start") >= F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sections.withColumn("apart", starts_new_chain)
        .withColumn("chain", F.count_if("apart").over(window))
        .groupBy(*partition_cols, "chain")
        .agg(
            F.min_by("section", F.struct("start", "length")).alias("section"),
            (F.max(end) - F.min("start")).alias("length"),
        )
        .select("section", "length", "n_occurrences")
    )


def find_repeat_groups(
    documents: DataFrame, min_length: int = 400, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return ``group_id, length, n_occurrences, doc_id, start`` for every occurrence of each maximal repeat.

    A group lists exactly the occurrences of one string of at least ``min_length`` bytes. The string ends where its
    occurrences diverge, or where it reaches a more frequent passage of at least ``min_length`` bytes, which forms a
    separate group. Together the groups cover the bytes that :func:`remove_repeats` removes.

    Many near-duplicates of one text produce many nested repeats, so the output can be far larger than the input.
    :func:`remove_repeats` avoids this cost by merging the groups during the scan.
    """

    def build_groups() -> DataFrame:
        rule = MatchRule(min_length)
        positions = _find_candidate_positions(documents, [rule])
        matches = _locate_repeats(
            documents,
            positions,
            rule,
            max_bucket,
            _iter_occurrences,
            ("section", pa.binary()),
        )
        starts = F.explode(F.transform("starts", lambda start: start + F.col("offset")))
        occurrences = stage(
            matches.select("section", "length", "document", starts.alias("start"))
        )
        return join_on(
            occurrences.drop("length"), _chain_sections(occurrences), ["section"]
        ).select(
            F.lower(F.hex("section")).alias("group_id"),
            "length",
            "n_occurrences",
            "document.doc_id",
            "start",
        )

    return stage_and_clean_up(documents.sparkSession, build_groups)
