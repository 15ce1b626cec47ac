"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and give each a threshold of at least -1. If the sum of ``threshold + 1`` over all
partitions exceeds the maximum distance, every match lies within the threshold of at least one partition. Any such
allocation is exact, so each fingerprint uses the one with the fewest estimated candidates: it skips a partition
where its value is common in exchange for a larger search radius in one where it is rare.

Bit statistics are computed over all fingerprints and have a fixed size. They affect only the cost, not the result.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on
from lineloom.plans.staging import stage

_BITS = 64
_HISTOGRAM_BITS = 13
_PLAN_BATCH_SIZE = 2048
_ROW_BATCH_SIZE = 1 << 16
# Shuffling one probe takes about as long as comparing this many candidates.
_PROBE_COST = 50


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def _split_into_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    ]


def _mask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _bit_correlations(fingerprints_df: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((_BITS, _BITS))
        for batch in batches:
            bits = _bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "together": pair_counts.ravel()}
        )

    counts_df = (
        fingerprints_df.mapInArrow(count_bit_pairs, "cell long, together double")
        .groupBy("cell")
        .sum("together")
    )
    joint_probs = (
        np.array([count for _, count in sorted(counts_df.collect())]).reshape(
            _BITS, _BITS
        )
        / num_fingerprints
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    return np.abs(covariance) / np.outer(stddev, stddev)


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed fingerprints; larger inputs need wider partitions."""

    def estimate_cost(count: int) -> float:
        width = _BITS // count
        num_probes = sum(
            _ball_size(width, (max_distance + 1 + part) // count - 1)
            for part in range(count)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2 ** (_BITS / count))

    return min(range(1, min(max_distance + 1, _BITS) + 1), key=estimate_cost)


def group_bits(correlations: np.ndarray, count: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``count`` partitions of roughly equal width.

    This confines skew to a few partitions, which the affected fingerprints can then skip.
    """
    unassigned, partitions = list(range(_BITS)), []
    for part in range(count):
        selected: list[int] = []
        for _ in range((_BITS + part) // count):
            selected.append(
                unassigned.pop(
                    int(
                        correlations[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(selected)
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed ``[partition, fingerprint]``, using dynamic programming.

    ``costs[partition][fingerprint, threshold + 1]`` covers the thresholds from -1 to the maximum distance.
    """
    num_rows, num_choices = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((num_rows, num_choices, num_choices), np.inf)
        for allocation in range(num_choices):
            candidate_costs[:, allocation:, allocation] = (
                min_costs[:, : num_choices - allocation] + cost[:, [allocation]]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_choices - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _shares_by_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the total relative frequency at each Hamming distance from each value, indexed ``[value, distance]``."""
    values = np.arange(len(frequencies))
    table = np.zeros((len(frequencies), max_distance + 1), np.float32)
    table[:, 0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table


class SearchPlan:
    """Bit partitions, with histograms over short blocks of each partition for estimating candidate counts."""

    def __init__(
        self,
        fingerprints_df: DataFrame,
        num_fingerprints: int,
        max_distance: int,
        count: int,
    ):
        self._total = num_fingerprints
        self._max_distance = max_distance
        self.partitions = group_bits(
            _bit_correlations(fingerprints_df, num_fingerprints), count
        )
        self._blocks = [
            (part, block.tolist())
            for part, bits in enumerate(self.partitions)
            for block in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
        ]
        block_exprs = ", ".join(
            " + ".join(
                f"{1 << position} * getbit(fingerprint, {bit})"
                for position, bit in enumerate(bits)
            )
            for _, bits in self._blocks
        )
        counts_df = (
            fingerprints_df.selectExpr(f"posexplode(array({block_exprs}))")
            .groupBy("pos", "col")
            .count()
        )
        histograms = [np.zeros(1 << len(bits)) for _, bits in self._blocks]
        for block, value, value_count in counts_df.collect():
            histograms[block][value] = value_count / num_fingerprints
        self._tables = [
            _shares_by_distance(histogram, max_distance) for histogram in histograms
        ]

    def _costs(self, bits: np.ndarray, part: int) -> np.ndarray:
        """Estimate the cost of each threshold for one partition, assuming its blocks are independent."""
        num_distances = self._max_distance + 1
        probs = np.eye(1, num_distances).repeat(len(bits), axis=0)
        for (block_part, block), table in zip(self._blocks, self._tables):
            if block_part == part:
                block_probs = table[bits[:, block] @ (1 << np.arange(len(block)))]
                probs = np.stack(
                    [
                        (probs[:, : d + 1] * block_probs[:, d::-1]).sum(axis=1)
                        for d in range(num_distances)
                    ],
                    axis=1,
                )
        probe_counts = np.array(
            [
                _ball_size(len(self.partitions[part]), radius)
                for radius in range(num_distances)
            ],
            float,
        )
        return np.pad(
            self._total * probs.cumsum(axis=1) + _PROBE_COST * probe_counts,
            ((0, 0), (1, 0)),
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the search thresholds, indexed ``[partition, fingerprint]``."""
        bits = _bit_matrix(fingerprints)
        return allocate_thresholds(
            [self._costs(bits, part) for part in range(len(self.partitions))]
        )


def _build_entries_and_probes(
    fingerprints_df: DataFrame, plan: SearchPlan
) -> DataFrame:
    """Emit an index entry for each fingerprint and partition, plus a probe for each value within its threshold."""

    def build_batches(
        part: int, is_probe: bool, fingerprints: np.ndarray, flip_masks: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_into_batches(
            fingerprints, max(1, _ROW_BATCH_SIZE // len(flip_masks))
        ):
            values = (
                (chunk & _mask(plan.partitions[part]))[:, None] ^ flip_masks
            ).ravel()
            constants = {
                "part": np.full(len(values), part),
                "probe": np.full(len(values), is_probe),
            }
            yield pa.record_batch(
                constants
                | {"value": values, "fingerprint": chunk.repeat(len(flip_masks))}
            )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_flip_masks(part: int, radius: int) -> np.ndarray:
            return np.array(
                [
                    _mask(bits)
                    for n in range(radius + 1)
                    for bits in combinations(plan.partitions[part], n)
                ]
            )

        for batch in batches:
            for fingerprints in _split_into_batches(
                batch["fingerprint"].to_numpy(), _PLAN_BATCH_SIZE
            ):
                for part, thresholds in enumerate(plan.thresholds(fingerprints)):
                    yield from build_batches(
                        part, False, fingerprints, get_flip_masks(part, 0)
                    )
                    for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                        yield from build_batches(
                            part,
                            True,
                            fingerprints[thresholds == radius],
                            get_flip_masks(part, radius),
                        )

    return fingerprints_df.mapInArrow(
        index_and_probe, "part long, probe boolean, value long, fingerprint long"
    )


def _assign_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Return ``tile, probe, fingerprint``, splitting skewed buckets into tiles that cover each probe-entry pair once."""
    bucket_keys = ["part", "value"]
    tile_counts_df = df.groupBy(*bucket_keys).agg(
        F.ceil(F.count_if("probe") / tile_size).alias("probe_tiles"),
        F.ceil(F.count_if(~F.col("probe")) / tile_size).alias("entry_tiles"),
    )
    return (
        join_on(
            df,
            stage(tile_counts_df.where("probe_tiles > 1 OR entry_tiles > 1")),
            bucket_keys,
            "left",
        )
        .fillna(1, ["probe_tiles", "entry_tiles"])
        .where("probe_tiles > 0 AND entry_tiles > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), IF(probe, probe_tiles, entry_tiles)) AS own",
            "explode(sequence(0, IF(probe, entry_tiles, probe_tiles) - 1)) AS other",
        )
        .withColumn(
            "tile",
            F.expr(
                "xxhash64(part, value, IF(probe, own, other), IF(probe, other, own))"
            ),
        )
        .select("tile", "probe", "fingerprint")
    )


def spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to a forest with the same connected components, linking each vertex to its root."""
    vertices, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([vertices, vertices[roots]])[:, roots != np.arange(len(vertices))]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows that are sorted by tile so that no tile is split across batches."""
    pending = None
    for batch in filter(len, batches):
        table = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        tiles = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield table[:last_tile_start]
        pending = table[last_tile_start:]
    if pending is not None:
        yield pending


def _verify_candidates(tiles_df: DataFrame, max_distance: int) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            tile, is_probe, fingerprints = (
                column.to_numpy() for column in table.columns
            )
            edges = [np.empty((2, 0), np.int64)]
            for start, end in pairwise(
                [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            ):
                probe_start = end - np.count_nonzero(is_probe[start:end])
                entries = fingerprints[start:probe_start]
                probes = fingerprints[probe_start:end]
                distances = np.bitwise_count(
                    (probes[:, None] ^ entries).view(np.uint64)
                )
                probe_indices, entry_indices = np.nonzero(
                    (distances > 0) & (distances <= max_distance)
                )
                if len(probe_indices):
                    edges.append(
                        spanning_links(
                            np.stack([probes[probe_indices], entries[entry_indices]])
                        )
                    )
            src, dst = spanning_links(np.hstack(edges))
            yield pa.record_batch({"src": src, "dst": dst})

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile", "probe")
        .mapInArrow(verify, "src long, dst long")
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_bit_partitions: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct and non-null, and the input is scanned several times. A task compares
    about ``tile_size`` probes with as many entries at a time and keeps a spanning forest, so a dense cluster is never
    expanded into all its pairs. By default, ``num_bit_partitions`` is derived from the number of fingerprints.
    """
    num_fingerprints = fingerprints_df.count()
    if not num_fingerprints:
        return fingerprints_df.selectExpr("fingerprint AS src", "fingerprint AS dst")
    plan = SearchPlan(
        fingerprints_df,
        num_fingerprints,
        max_distance,
        num_bit_partitions or partition_count(num_fingerprints, max_distance),
    )
    return _verify_candidates(
        _assign_tiles(_build_entries_and_probes(fingerprints_df, plan), tile_size),
        max_distance,
    )
