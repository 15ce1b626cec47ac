"""Text quality filtering based on word statistics and length-dependent compression ratio bands."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor

from lineloom.functions.json_text import evaluate_once
from lineloom.llm.columns import (
    temp_column_name,
    utf8_bytes,
    with_block_results,
    with_struct_fields,
)
from lineloom.plans.staging import stage

SPREADS_BELOW = 3.5
SPREADS_ABOVE = 6.0
MIN_SAMPLES = 30

_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Length classes are log-scale bins, four per doubling, up to Spark's maximum string size of 2 GB.
_CLASSES_PER_DOUBLING = 4
_CLASS_STARTS = [
    0,
    *sorted({math.ceil(2 ** ((i + 0.5) / _CLASSES_PER_DOUBLING)) for i in range(124)}),
]
_RATIO_STEPS = 1000
_NEIGHBOURS = 2
_MAD_TO_DEVIATION = 1.4826

_WORD_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_PARTS_TYPE = "array<struct<digest: long, size: int, packed: int>>"
_VERDICT_COLUMNS = (
    "kept",
    "reason",
    "ratio",
    "repetitive_share",
    "incompressible_share",
)


class Band(NamedTuple):
    """Accepted compression ratio range (compressed / original size) for texts of at least ``from_bytes`` bytes."""

    from_bytes: int
    lowest: float
    highest: float


# Defaults for UTF-8 prose at zstandard level 3. The ratio decreases with length as the frame header and the first
# occurrence of each word are amortized. Very short texts are incompressible, so they have no upper bound. These bounds
# must hold for any language, so they only catch extreme outliers; use fit_bands for corpus-specific bounds.
PROSE_BANDS = (
    Band(0, 0.50, math.inf),
    Band(128, 0.40, math.inf),
    Band(256, 0.35, 1.00),
    Band(512, 0.30, 0.88),
    Band(1024, 0.26, 0.77),
    Band(2048, 0.23, 0.74),
    Band(4096, 0.20, 0.70),
    Band(16384, 0.16, 0.65),
    Band(65536, 0.12, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`. ``bands`` must ascend from 0 bytes and match the zstandard ``level``."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[Band] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_outlying_share: float = 0.3

    def band(self, size: int) -> Band:
        """Return the band for a text or chunk of ``size`` bytes."""
        return self.bands[
            bisect_right(self.bands, size, key=lambda band: band.from_bytes) - 1
        ]


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterable[tuple]:
        return zip(*(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)))

    counts = Counter(iter_ngrams())
    if len(counts) >= len(words) - _REPEAT_WINDOW + 1:
        return 0
    is_repeated = np.fromiter(map(counts.get, iter_ngrams()), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))


def _word_statistics(data: bytes) -> tuple[int, int, int, int, int]:
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _chunks(data: bytes, size: int) -> Iterable[bytes]:
    return (data[start : start + size] for start in range(0, len(data), size))


def _with_quality_metrics(
    documents_df: DataFrame, rules: QualityRules, parts_col: str
) -> DataFrame:
    """Add word statistics, ``base_failed`` and compression metrics.

    ``parts_col`` holds the digest, original size and compressed size of the full text, followed by those of each
    chunk if there is more than one.
    """

    def compute_metrics(data: bytes, compressor: ZstdCompressor) -> tuple:
        parts = (
            [data, *_chunks(data, rules.chunk_bytes)]
            if len(data) > rules.chunk_bytes
            else filter(None, [data])
        )
        part_metrics = [
            (xxh3_64_intdigest(part) >> 1, len(part), len(compressor.compress(part)))
            for part in parts
        ]
        return *_word_statistics(data), part_metrics

    def compute_block_metrics(texts: pa.Array) -> Iterable:
        compressor = ZstdCompressor(level=rules.level)
        return zip(*(compute_metrics(data, compressor) for data in texts.to_pylist()))

    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    base_failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    metrics_df = with_block_results(
        documents_df,
        [utf8_bytes()],
        f"{_WORD_MEASURES}, {parts_col} {_PARTS_TYPE}",
        compute_block_metrics,
    )
    return metrics_df.withColumn("base_failed", base_failed)


def _length_class(size: Column, starts: Sequence[int]) -> Column:
    """Return the index of the bin containing ``size``, given ascending, inclusive lower bounds ``starts``."""
    return F.size(F.filter(F.lit(list(starts)), lambda start: start <= size)) - 1


def _apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules, parts_col: str
) -> DataFrame:
    """Replace ``parts_col`` with the verdict columns. Requires neither the text nor a Python UDF."""
    starts, *bounds = zip(*rules.bands)
    lower_bounds, upper_bounds = (F.lit(list(map(float, values))) for values in bounds)

    def evaluate_part(part: Column) -> Column:
        size = part["size"].alias("size")
        ratio = (part["packed"] / part["size"]).alias("ratio")

        def check_bounds(band_index: Column) -> Column:
            return F.struct(
                size,
                ratio,
                (ratio < lower_bounds[band_index]).alias("below"),
                (ratio > upper_bounds[band_index]).alias("above"),
            )

        return evaluate_once(_length_class(size, starts), check_bounds)

    def build_verdict(parts: Column) -> Column:
        document = F.get(parts, 0)
        chunks = F.when(F.size(parts) > 1, F.slice(parts, 2, F.size(parts))).otherwise(
            parts
        )

        def sum_flagged_bytes(flag: str) -> Column:
            return F.aggregate(
                F.filter(chunks, lambda chunk: chunk[flag])["size"],
                F.lit(0),
                lambda acc, x: acc + x,
            )

        bytes_below = sum_flagged_bytes("below")
        bytes_above = sum_flagged_bytes("above")
        exceeds_outlier_limit = (
            bytes_below + bytes_above > rules.max_outlying_share * document["size"]
        )
        reason = (
            F.when(F.col("n_words") < rules.min_words, "too_short")
            .when(F.col("base_failed"), "repeated_words")
            .when(document["below"], "repetitive")
            .when(document["above"], "incompressible")
            .when(
                exceeds_outlier_limit,
                F.when(bytes_below >= bytes_above, "repetitive_chunks").otherwise(
                    "incompressible_chunks"
                ),
            )
        )
        shares = (
            F.coalesce(num_bytes / document["size"], F.lit(0.0))
            for num_bytes in (bytes_below, bytes_above)
        )
        values = reason.isNull(), reason, document["ratio"], *shares
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(_VERDICT_COLUMNS, values, strict=True)
            )
        )

    return with_struct_fields(
        metrics_df,
        evaluate_once(F.transform(parts_col, evaluate_part), build_verdict),
        _VERDICT_COLUMNS,
    ).drop(parts_col)


def evaluate_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``kept`` flag, a rejection ``reason`` and the underlying quality metrics to each document.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). ``base_failed`` is set if a text has too few words or
    too many repeated words.

    The remaining texts are rejected if their zstandard ``ratio`` is outside the band for their length, or if too
    large a fraction of their bytes is in outlier chunks (``repetitive_share``, ``incompressible_share``). Chunk-level
    checks catch filler and encoded blobs that average out over the full text. Values exactly at a threshold pass.

    Null text is treated as empty: it is rejected as too short and has a null ratio. Texts are never truncated. Rows
    are evaluated independently without a shuffle, so duplicate rows produce identical results.
    """
    parts_col = temp_column_name()
    return _apply_quality_rules(
        _with_quality_metrics(documents_df, rules, parts_col), rules, parts_col
    )


def _ratio_histograms(
    metrics_df: DataFrame, parts_col: str
) -> list[tuple[int, dict[int, int]]]:
    """Collect a compression ratio histogram of distinct texts and chunks for each length class, sorted by class."""
    samples_df = (
        metrics_df.where("NOT base_failed").select(F.inline(parts_col)).distinct()
    )
    ratio_bin = F.rint(float(_RATIO_STEPS) * F.col("packed") / F.col("size")).cast(
        "int"
    )
    counts_df = samples_df.groupBy(
        _length_class(F.col("size"), _CLASS_STARTS).alias("length_class"),
        ratio_bin.alias("step"),
    ).count()
    histograms_df = counts_df.groupBy("length_class").agg(
        F.map_from_entries(F.collect_list(F.struct("step", "count")))
    )
    return sorted(map(tuple, histograms_df.collect()))


def _weighted_median(values: Iterable[int], counts: Iterable[int]) -> int:
    return int(
        np.quantile(list(values), 0.5, weights=list(counts), method="inverted_cdf")
    )


def _compute_ratio_stats(
    histograms: Iterable[tuple], min_samples: int
) -> Iterable[tuple[int, float, float]]:
    """Yield ``(length_class, median, spread)``. Sparse classes are pooled under their weighted median class."""
    class_counts, bin_counts = Counter(), Counter()
    for length_class, histogram in histograms:
        class_counts[length_class] = sum(histogram.values())
        bin_counts.update(histogram)
        if bin_counts.total() >= min_samples:
            median = _weighted_median(bin_counts, bin_counts.values())
            spread = _MAD_TO_DEVIATION * max(
                1,
                _weighted_median(
                    (abs(ratio_bin - median) for ratio_bin in bin_counts),
                    bin_counts.values(),
                ),
            )
            # Skip classes where most texts are too short to compress, as their ratios only reflect the frame header.
            if median < _RATIO_STEPS:
                yield _weighted_median(
                    class_counts, class_counts.values()
                ), median / _RATIO_STEPS, spread / _RATIO_STEPS
            class_counts, bin_counts = Counter(), Counter()


def _smooth_spreads(
    ratio_stats: Sequence[tuple[int, float, float]],
) -> Iterable[tuple[int, float, float]]:
    """Raise each spread to at least the rolling median of the spreads around it.

    Classes with a spread below half of that median are dominated by near-duplicates and are dropped.
    """
    for i, (length_class, median, spread) in enumerate(ratio_stats):
        rolling_spread = float(
            np.median(
                [
                    other
                    for _, _, other in ratio_stats[
                        max(0, i - _NEIGHBOURS) : i + _NEIGHBOURS + 1
                    ]
                ]
            )
        )
        if 2 * spread >= rolling_spread:
            yield length_class, median, max(spread, rolling_spread)


def _fit_bands_from_histograms(
    histograms: Iterable[tuple],
    rules: QualityRules,
    spreads_below: float,
    spreads_above: float,
    min_samples: int,
) -> QualityRules:
    ratio_stats = list(
        _smooth_spreads(list(_compute_ratio_stats(histograms, min_samples)))
    )
    if not ratio_stats:
        return rules
    classes, medians, spreads = zip(*ratio_stats)
    lower_bounds = [
        median - spreads_below * spread for median, spread in zip(medians, spreads)
    ]
    upper_bounds = [
        median + spreads_above * spread for median, spread in zip(medians, spreads)
    ]
    trend_start = bisect_right(classes, classes[-1] - 2 * _CLASSES_PER_DOUBLING) - 1

    def build_band(length_class: int, start: int) -> Band:
        left = bisect_right(classes, length_class) - 1
        right = bisect_left(classes, length_class)
        if left < 0:
            default_band = rules.band(start)
            return Band(
                start,
                min(default_band.lowest, lower_bounds[0]),
                max(default_band.highest, upper_bounds[0]),
            )
        if right < len(classes):
            return Band(
                start,
                min(lower_bounds[left], lower_bounds[right]),
                max(upper_bounds[left], upper_bounds[right]),
            )
        if trend_start < 0:
            return Band(
                start, min(rules.band(start).lowest, lower_bounds[-1]), upper_bounds[-1]
            )
        decay_exponent = (length_class - classes[-1]) / (
            classes[-1] - classes[trend_start]
        )
        return Band(
            start,
            lower_bounds[-1]
            * min(1.0, medians[-1] / medians[trend_start]) ** decay_exponent,
            upper_bounds[-1],
        )

    return replace(
        rules,
        bands=tuple(
            build_band(*class_and_start) for class_and_start in enumerate(_CLASS_STARTS)
        ),
    )


def fit_bands(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    spreads_below: float = SPREADS_BELOW,
    spreads_above: float = SPREADS_ABOVE,
    min_samples: int = MIN_SAMPLES,
) -> QualityRules:
    """Return ``rules`` with bands fitted to the corpus. Fitting is unsupervised and assumes mostly clean text.

    Ratios are computed for every text that passes the word rules and for its chunks, counting duplicates once. Spark
    aggregates them into bins of width 0.001, which bounds the data collected to the driver. Each length class's band
    extends from its median by multiples of a spread derived from the median absolute deviation (MAD). The upper
    margin is wider than the lower one because a few names or numbers raise the ratio of clean prose.

    A class with fewer than ``min_samples`` samples uses the widest bounds of the fitted classes on either side. Past
    the last fitted class, the lower bound is extrapolated from the median's decline over the previous two doublings
    in length. Bounds that cannot be estimated from the corpus fall back to ``rules``. Null and empty texts fail the
    word rules and are excluded. Only the ``text`` column is used.
    """
    parts_col = temp_column_name()
    histograms = _ratio_histograms(
        _with_quality_metrics(documents_df.select("text"), rules, parts_col), parts_col
    )
    return _fit_bands_from_histograms(
        histograms, rules, spreads_below, spreads_above, min_samples
    )


def fit_and_evaluate_quality(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    spreads_below: float = SPREADS_BELOW,
    spreads_above: float = SPREADS_ABOVE,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Combine :func:`fit_bands` and :func:`evaluate_quality` on the same documents, dropping the ``text`` column.

    Each text is read and compressed once. Its metrics are staged with the other columns and reused for both fitting
    and evaluation. Null, empty and long texts, ties and duplicate rows are handled as in those two functions.
    """
    parts_col = temp_column_name()
    metrics_df = stage(
        _with_quality_metrics(documents_df, rules, parts_col).drop("text")
    )
    fitted_rules = _fit_bands_from_histograms(
        _ratio_histograms(metrics_df, parts_col),
        rules,
        spreads_below,
        spreads_above,
        min_samples,
    )
    return _apply_quality_rules(metrics_df, fitted_rules, parts_col)
