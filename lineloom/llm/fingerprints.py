"""Polynomial rolling hash fingerprints for texts and their spans.

The prefix array of a text holds the prefix sums of ``(code point + 1) * base ** position`` modulo a prime. The hash
of a span is the difference of two entries, so any two spans are compared in constant time, and the longest common
extension of two positions is found by binary search. Three primes give 96 bits. The bases are public, so the hashes
distinguish ordinary texts but do not resist adversarial collisions.

Positions are zero-based code point offsets. Null text is treated as empty, and texts of any length are hashed in
full. Each row is processed independently, so there is no shuffle and duplicate rows give identical results.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    code_points,
    with_block_results,
)

# The three largest primes below 2 ** 32 (so a product of two residues fits in 64 bits), each paired with a base.
PRIMES_AND_BASES = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)

_STRIDE = 1 << 14


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


class _PrefixArray:
    """Prefix sums for one prime, built in blocks of ``_STRIDE`` symbols and reduced modulo the prime on read."""

    def __init__(self, symbols: np.ndarray, prime: int, base: int):
        self.prime = prime
        self._fine = _modular_powers(base, _STRIDE, prime)
        self._coarse = _modular_powers(
            pow(base, _STRIDE, prime), len(symbols) // _STRIDE + 1, prime
        )
        self._within = np.zeros((len(self._coarse), _STRIDE + 1), np.uint64)
        for block_index, start in enumerate(range(0, len(symbols), _STRIDE)):
            block = symbols[start : start + _STRIDE]
            terms = (block + 1) * self._fine[: len(block)]
            np.cumsum(
                terms - terms // prime * prime,
                out=self._within[block_index, 1 : len(block) + 1],
            )
        block_sums = self._within[:, -1] % prime * self._coarse % prime
        self._before = (np.cumsum(block_sums) - block_sums) % prime

    def power(self, positions: np.ndarray) -> np.ndarray:
        """Return ``base ** position`` modulo the prime for each position."""
        return (
            self._coarse[positions // _STRIDE]
            * self._fine[positions % _STRIDE]
            % self.prime
        )

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(ends, _STRIDE)
        return (
            self._before[blocks]
            + self._within[blocks, offsets] % self.prime * self._coarse[blocks]
        ) % self.prime

    def scaled_hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hash of each span multiplied by ``base ** start``, modulo the prime."""
        return (
            self._prefix(starts + lengths) + self.prime - self._prefix(starts)
        ) % self.prime


class PrefixHashes:
    """Prefix hashes over the concatenated texts of several equal-length columns.

    ``starts[column, row]`` and ``lengths[column, row]`` locate each text; the methods take arrays of such positions.
    """

    def __init__(self, columns: Sequence[pa.Array]):
        texts = [text for column in columns for text in column.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in texts])
        self.starts = offsets[:-1].reshape(len(columns), -1)
        self.lengths = np.diff(offsets).reshape(len(columns), -1)
        symbols = code_points("".join(texts))
        self._arrays = [
            _PrefixArray(symbols, prime, base) for prime, base in PRIMES_AND_BASES
        ]

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Return a 24-digit hex fingerprint for each span that depends only on its content."""
        hex_hashes = []
        for array in self._arrays:
            pairs = zip(
                array.scaled_hash(starts, lengths).tolist(),
                array.power(starts).tolist(),
            )
            hex_hashes.append(
                [
                    f"{scaled * pow(power, -1, array.prime) % array.prime:08x}"
                    for scaled, power in pairs
                ]
            )
        return list(map("".join, zip(*hex_hashes)))

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether the spans of the given lengths starting at ``left`` and ``right`` are equal."""
        matches = [
            array.scaled_hash(left, lengths) * array.power(right) % array.prime
            == array.scaled_hash(right, lengths) * array.power(left) % array.prime
            for array in self._arrays
        ]
        return np.all(matches, axis=0)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return each position pair's longest common extension, forwards or backwards, capped at ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = self.equal(left - mid * backwards, right - mid * backwards, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low


def fingerprint_texts(df: DataFrame, compare_with: Sequence[str] = ()) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and compare the text with the ``compare_with`` columns of the same row.

    Each compared column adds ``<name>_fingerprint``, ``<name>_prefix`` (the common prefix length in code points),
    ``<name>_suffix`` (the common suffix length, excluding that prefix) and ``<name>_likeness`` (the fraction of the
    longer text covered by the prefix and suffix). The fraction is 1 for equal texts, including two empty ones.
    """

    def fingerprint_block(*columns: pa.Array) -> Iterable:
        hashes = PrefixHashes(columns)
        (start, length), *others = zip(hashes.starts, hashes.lengths)
        yield hashes.fingerprints(start, length)
        for other_start, other_length in others:
            min_length = np.minimum(length, other_length)
            max_length = np.maximum(length, other_length)
            prefix = hashes.extension(start, other_start, min_length)
            suffix = hashes.extension(
                start + length,
                other_start + other_length,
                min_length - prefix,
                backwards=True,
            )
            similarity = np.where(
                max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
            )
            yield from (
                hashes.fingerprints(other_start, other_length),
                prefix,
                suffix,
                similarity,
            )

    schema = "fingerprint string" + "".join(
        f", `{name}_fingerprint` string, `{name}_prefix` long, `{name}_suffix` long, `{name}_likeness` double"
        for name in compare_with
    )
    return with_block_results(
        df,
        [to_valid_unicode(name) for name in ("text", *compare_with)],
        schema,
        fingerprint_block,
    )


def compare_spans(df: DataFrame, other_col: str = "text") -> DataFrame:
    """Compare ``text`` with ``other_col`` over each row's ``spans``, an array of ``start, other_start, length``.

    Adds two arrays in span order: ``spans_equal``, and ``extensions``, the longest common extension in code points
    from the two starts. An out-of-bounds span is never equal, and an out-of-bounds start has an extension of 0; null
    fields count as out of bounds. Null ``spans`` produce empty arrays.
    """

    def compare_block(
        texts: pa.Array, other_texts: pa.Array, spans: pa.ListArray
    ) -> Iterable:
        hashes = PrefixHashes([texts, other_texts])
        counts = spans.value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(spans)), counts)
        *starts, length = (
            field.fill_null(-1).to_numpy() for field in spans.flatten().flatten()
        )
        remaining = (hashes.lengths[:, row_indices] - starts).min(axis=0)
        valid_start = (np.min(starts, axis=0) >= 0) & (remaining >= 0)
        valid_span = valid_start & (0 <= length) & (length <= remaining)
        left, right = hashes.starts[:, row_indices] + np.where(valid_start, starts, 0)
        yield pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            valid_span & hashes.equal(left, right, length * valid_span),
        )
        yield pa.ListArray.from_arrays(
            lengths_to_offsets(counts),
            hashes.extension(left, right, remaining * valid_start),
        )

    fields = ("start", "other_start", "length")
    spans = F.transform(
        "spans", lambda span: F.struct(*(span[field].cast("long") for field in fields))
    )
    schema = "spans_equal array<boolean>, extensions array<long>"
    return with_block_results(
        df,
        [to_valid_unicode(), to_valid_unicode(other_col), spans],
        schema,
        compare_block,
    )
