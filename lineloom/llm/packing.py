"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Pieces are hash-partitioned into partitions of bounded size, and each partition is packed with best-fit decreasing.
Dual feasible functions give a lower bound on the number of sequences a partition needs, so a partition that meets
its bound is provably optimal. Unfilled sequences from the other partitions are reshuffled and repacked.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.bpe import ENCODING_BLOCK_BYTES, BytePairCodec
from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    share,
    temp_column_name,
    with_block_results,
)
from lineloom.plans.joins import union_all
from lineloom.plans.staging import (
    stage_and_count,
    stage_and_measure,
    stage_and_clean_up,
)

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "gap")
_PACKED_SCHEMA = "item long, length long, sequence_id long, offset long, partition long, gap long, unfilled boolean"
_NUM_STEP_FUNCTIONS = 32


def _ceil_div(numerator, denominator):
    return -(-numerator // denominator)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            bin_id = num_bins
            free_size = capacity
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
        bins[item] = bin_id
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales items so that any set that fit in one bin still fits, which makes the rescaled
    total a lower bound. Two families are evaluated (Fekete and Schepers, 2001). A threshold function drops items
    below the threshold and rounds items that leave less free space than the threshold up to a full bin. A step
    function with ``k`` steps rounds an item down to whole units of ``1 / (k + 1)`` of a bin and counts each unit
    as ``1 / k``.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    volume_below = lengths_to_offsets(sizes * counts)
    count_below = lengths_to_offsets(counts)
    thresholds = np.append(sizes[2 * sizes <= capacity], 0)
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, "right")
    threshold_bounds = (
        _ceil_div(volume_below[end] - volume_below[start], capacity)
        + len(lengths)
        - count_below[end]
    )

    k = np.arange(1, _NUM_STEP_FUNCTIONS + 1)[:, None]
    quotient, remainder = np.divmod((k + 1) * sizes, capacity)
    step_bounds = _ceil_div(
        np.where(remainder == 0, k * sizes, quotient * capacity) @ counts,
        k[:, 0] * capacity,
    )
    return int(max(threshold_bounds.max(), step_bounds.max()))


def _repack(items: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing assignment if it uses fewer sequences.

    Each sequence takes the ID of its first item.
    """
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    existing_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)

    order = np.argsort(bins, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = lengths_to_offsets(np.bincount(bins))
    token_offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": item_ids[bin_starts[bins]],
            "offset": token_offsets[:-1] - token_offsets[bin_starts[bins]],
            "partition": items["partition"],
            "gap": np.full(len(bins), bins[-1] + 1 - lower_bound(lengths, capacity)),
            "unfilled": np.diff(token_offsets[bin_starts])[bins] < capacity,
        }
    )


def _place(
    items: DataFrame, num_items: int, capacity: int, partition_size: int
) -> DataFrame:
    """Pack ``item, length`` rows, reshuffling until every partition is provably optimal or a round saves no sequences.

    Sequences are shuffled as a unit, so a partition can always fall back to its existing assignment and the
    sequence count never increases.
    """
    needs_repack = F.col("unfilled") & (F.col("gap") > 0)
    is_first = F.col("offset") == 0
    metrics = F.array(
        F.count_if(is_first),
        F.count_if(needs_repack),
        F.count_if(needs_repack & is_first),
    )
    pending = items.withColumn("sequence_id", F.col("item"))
    num_input_sequences = num_items
    finalized, first_partition = [], 0
    while True:
        num_partitions = max(1, _ceil_div(num_items, partition_size))
        partition = first_partition + F.pmod(
            F.xxhash64(F.lit(first_partition), "sequence_id"), num_partitions
        )
        partitioned = pending.select(
            "item", "length", "sequence_id", partition.alias("partition")
        )
        packed = partitioned.groupBy("partition").applyInArrow(
            lambda table: _repack(table, capacity), _PACKED_SCHEMA
        )
        packed, (num_sequences, num_items, num_pending_sequences) = stage_and_measure(
            packed, metrics
        )
        if (
            not num_items
            or num_partitions == 1
            or (finalized and num_sequences == num_input_sequences)
        ):
            return union_all([*finalized, packed]).select("item", *_PLACEMENT_COLUMNS)
        finalized.append(packed.where(~needs_repack).withColumn("gap", F.lit(0)))
        pending = packed.where(needs_repack)
        num_input_sequences = num_pending_sequences
        first_partition += num_partitions


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 50_000
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``partition`` identifies the partition, of about ``partition_size`` rows, in which the row was packed. ``gap`` is
    the number of sequences by which that partition exceeds its lower bound; 0 means it is provably optimal.

    Packing uses only row IDs and lengths. Duplicate rows are packed separately, and ties are broken by input order.
    A row whose length is null, below 1 or above ``capacity`` is returned with null placement columns.
    """
    id_col = temp_column_name()
    indexed, num_rows = stage_and_count(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    items = indexed.select(
        F.col(id_col).alias("item"), F.col("length").cast("long").alias("length")
    )
    items = items.where(F.col("length").between(1, capacity))
    placements = stage_and_clean_up(
        pieces.sparkSession, lambda: _place(items, num_rows, capacity, partition_size)
    )
    return indexed.join(
        placements.withColumnRenamed("item", id_col), id_col, "left"
    ).drop(id_col)


def tokenize_into_pieces(
    documents: DataFrame, codec: BytePairCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. ``ids`` holds little-endian uint32 values, the format that training
    code memory-maps from disk. Null or empty text produces one piece containing only ``end_id``. Each row is treated
    as a separate document, even if its ``doc_id`` is null or duplicated.
    """
    shared_codec = share(documents.sparkSession, codec)

    def split_into_pieces(ids: np.ndarray) -> list[tuple]:
        parts = (
            (start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
        return [
            (start // capacity, start, len(part), part.tobytes())
            for start, part in parts
        ]

    def tokenize_block(texts: pa.Array) -> Iterable:
        encoded = shared_codec.value.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        return [
            [
                split_into_pieces(ids[start:end])
                for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
            ]
        ]

    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    tokenized = with_block_results(
        documents.select("doc_id", "text"),
        [to_valid_unicode()],
        schema,
        tokenize_block,
        ENCODING_BLOCK_BYTES,
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets`` rows, each within the packing capacity.

    Pieces with a null ``sequence_id`` are dropped. Null and duplicate ``doc_id`` values are preserved in ``doc_ids``.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
