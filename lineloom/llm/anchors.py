"""Vectorized suffix sampling for a sparse suffix array over a block of texts.

Each sliding window of ``min_length`` bytes selects an *anchor* (a minimizer) based only on its content, so identical
windows select the same anchor. Consecutive windows that share an anchor form its *context*. The bytes common to all
of those windows, starting at the anchor, are hashed into the *bucket* key.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest, xxh3_128_digest

from lineloom.llm.columns import lengths_to_offsets

WORD_BYTES = 8
CONTEXT_TYPE = "struct<context: binary, bucket: long, by_words: boolean, lead: int, size: int, starts: array<int>, weight: int>"

# Together, these two limits ensure that a position fits in the low 16 bits of a uint32.
_WINDOW_BATCH_SIZE = 1 << 15
_MAX_ANCHOR_CANDIDATES = 1 << 15
_POSITION_MASK = np.uint32(0xFFFF)
_DIGEST_BATCH_SIZE = 1 << 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class MatchRule(NamedTuple):
    """Match on ``min_length`` bytes of raw text, or of its 64-bit word digests if ``by_words`` is set."""

    min_length: int
    by_words: bool = False

    @property
    def choices(self) -> int:
        """Number of leading window bytes that are anchor candidates. More yield fewer suffixes but coarser buckets."""
        return min(max(1, self.min_length * 16 // 25), _MAX_ANCHOR_CANDIDATES)

    @property
    def step(self) -> int:
        """Stride between consecutive windows, in bytes."""
        return WORD_BYTES if self.by_words else 1


def word_digests(data: bytes) -> bytes:
    """Split a text on ASCII whitespace and concatenate the 64-bit digests of its words."""
    return b"".join(map(xxh3_64_digest, data.split()))


def _select_anchors(data: bytes, rule: MatchRule) -> np.ndarray:
    """Return the position, in strides, of each window's lowest-hashing 8-byte candidate. Ties go to the first."""
    num_candidates = -(-rule.choices // rule.step)
    num_windows = max(0, (len(data) - rule.min_length) // rule.step + 1)
    prefixes = np.ndarray(
        len(data) // rule.step, "<u8", data + bytes(8), strides=(rule.step,)
    )
    # The shift discards prefix bytes that could extend past the end of a short window.
    multiplier = np.uint64(
        (_GOLDEN_RATIO << 8 * max(0, 7 + rule.choices - rule.min_length)) % 2**64
    )
    anchors = np.empty(num_windows, np.uint32)
    positions = np.arange(_POSITION_MASK + 1, dtype=np.uint32)
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, num_windows) + num_candidates - 1
        hashes = (prefixes[start:end] * multiplier >> np.uint64(32)).astype(np.uint32)
        minima = hashes & ~_POSITION_MASK | positions[: end - start]
        width = 1
        while width < num_candidates:
            shift = min(width, num_candidates - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        anchors[start : start + len(minima)] = (minima & _POSITION_MASK) + start
    return anchors


def _hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the 128-bit digest of each byte span as a pair of int64 values."""
    digests = np.empty((len(starts), 2), np.int64)
    for batch_start in range(0, len(starts), _DIGEST_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _DIGEST_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        digest_bytes = b"".join(
            [xxh3_128_digest(data[start:end], seed) for start, end in spans]
        )
        digests[batch] = np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)
    return digests


def _group_by_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the offsets of each group of equal keys. The last key is the primary sort key."""
    order = np.lexsort(keys)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = np.diff([key[order] for key in keys]).any(axis=0)
    return order, np.flatnonzero(is_boundary)


def _flag_one_context_per_text(buckets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return 1 for one context per (text, bucket) pair and 0 for the rest."""
    order, group_offsets = _group_by_keys(buckets, text_ids)
    return np.bincount(order[group_offsets[:-1]], minlength=len(order))


def _extract_rule_contexts(
    texts: Sequence[bytes], rule: MatchRule
) -> tuple[np.ndarray, pa.StructArray]:
    """Extract each text's distinct contexts for one rule. Return parallel arrays of text indices and contexts."""
    texts = list(map(word_digests, texts)) if rule.by_words else texts
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    step = rule.step
    anchors = _select_anchors(data, rule)
    text_starts = offsets[:-1] // step
    text_stops = (offsets[1:] - rule.min_length) // step + 1

    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[text_starts[text_starts < text_stops]] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    # Exclude windows that cross a text boundary.
    in_bounds = boundaries[:-1] < text_stops[text_ids]
    run_starts = boundaries[:-1][in_bounds]
    run_stops = boundaries[1:][in_bounds]
    text_ids = text_ids[in_bounds]
    starts = run_starts * step
    ends = (np.minimum(run_stops, text_stops[text_ids]) - 1) * step + rule.min_length

    digests = _hash_spans(data, starts, ends, seed=rule.by_words)
    order, group_offsets = _group_by_keys(*digests.T, text_ids)
    distinct = order[group_offsets[:-1]]
    anchor_offsets = anchors[run_starts[distinct]].astype(np.int64) * step
    buckets = _hash_spans(
        data,
        anchor_offsets,
        anchor_offsets + rule.min_length - rule.choices + 1,
        seed=rule.by_words,
    )[:, 0]
    context_keys = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(distinct), [None, pa.py_buffer(digests[distinct])]
    )
    fields = {
        "context": context_keys.cast(pa.binary()),
        "bucket": buckets,
        "by_words": np.full(len(distinct), rule.by_words),
        "lead": anchor_offsets - starts[distinct],
        "size": ends[distinct] - starts[distinct],
        "starts": pa.ListArray.from_arrays(
            group_offsets, (starts - offsets[text_ids])[order]
        ),
        "weight": (
            _flag_one_context_per_text(buckets, text_ids[distinct])
            if rule.by_words
            else np.diff(group_offsets)
        ),
    }
    return text_ids[distinct], pa.StructArray.from_arrays(
        list(fields.values()), list(fields)
    )


def extract_contexts(
    texts: Sequence[bytes], rules: Sequence[MatchRule]
) -> pa.ListArray:
    """Return each text's distinct contexts for all rules as a list of :data:`CONTEXT_TYPE` structs.

    ``context`` is the digest of the ``size`` bytes at each offset in ``starts``, and ``lead`` is the anchor's byte
    offset within that span. Texts shorter than one window have no contexts. A text's contexts are independent of
    the other texts in the block.

    A bucket can contain a duplicate only if its total ``weight`` is at least 2. In byte mode, each occurrence has
    weight 1. In word mode, only matches across texts count, so each text contributes 1 per bucket regardless of
    its number of occurrences.
    """
    text_ids, contexts = zip(*(_extract_rule_contexts(texts, rule) for rule in rules))
    text_ids = np.concatenate(text_ids)
    sorted_contexts = pa.concat_arrays(contexts).take(
        np.argsort(text_ids, kind="stable")
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), sorted_contexts
    )
