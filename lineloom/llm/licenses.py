"""Detect license notices anywhere in a text using only Spark SQL expressions.

A notice is a small part of its document, so whole documents cannot be compared with templates. Instead, both are
split into short overlapping windows of word shingles. A MinHash band collision between windows identifies a candidate
template and its estimated start position. Candidates are verified by containment: the fraction of the template's
shingles found in the passage. Related licenses share most of their wording, so when several templates match the same
passage, only the one that covers the most of it is kept.

Texts are scanned once. Their windows are joined with the broadcast template index, and only the candidate passages
are shuffled.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import document_key
from lineloom.llm.license_templates import TEMPLATES, Template
from lineloom.plans.joins import join_on

_MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. ``window`` and ``overlap`` are in shingles; ``miss_probability`` determines the band count."""

    shingle_words: int = 3
    window: int = 8
    overlap: int = 2
    rows_per_band: int = 1
    min_containment: float = 0.8
    miss_probability: float = 0.001

    def least_similarity(self, n_shingles: int) -> float:
        """Return a lower bound on the best window pair's Jaccard similarity when a template of this size matches.

        Shingles missing from the passage split the template into contiguous runs. At least one text window and one
        template window share the longest run, or as much of it as the window overlap guarantees.
        """
        max_missing = math.floor(n_shingles * (1 - self.min_containment) + 1e-9)
        min_shared = min(
            math.ceil((n_shingles - max_missing) / (max_missing + 1)), self.overlap + 1
        )
        return min_shared / (self.window + min(n_shingles, self.window) - min_shared)

    def bands(self, template_sizes: Iterable[int]) -> int:
        """Return the minimum band count that keeps each match's false negative rate within ``miss_probability``."""
        p_collision = (
            min(map(self.least_similarity, template_sizes)) ** self.rows_per_band
        )
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(self.miss_probability) / math.log1p(-p_collision))
        )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.col(text_col).cast("string")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _shingles(words_col: str, size: int) -> Column:
    starts = F.filter(
        F.sequence(F.lit(1), F.size(words_col) + 1),
        lambda start: start + size - 1 <= F.size(words_col),
    )
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, size), " ")
    )


def _band_keys(
    texts: DataFrame, settings: ScanSettings, n_bands: int, stride: int
) -> DataFrame:
    """Return one row with ``start`` and ``band_key`` for each band of each window of ``words``.

    A window's shingles are separate columns rather than an array so that everything stays in whole-stage codegen. A
    window that extends past the end of the text repeats its last shingle, which does not affect the MinHash.
    """
    last_start = f"size(words) - {settings.shingle_words}"
    offsets = range(settings.window)

    def build_shingle_expr(offset: int) -> str:
        words = ", ".join(
            f"words[least(start + {offset}, {last_start}) + {i}]"
            for i in range(settings.shingle_words)
        )
        return f"xxhash64({words}) AS shingle_{offset}"

    def minhash(row: int) -> Column:
        return F.least(
            *(
                F.xxhash64(
                    F.col("seed").bitwiseXOR(row).bitwiseXOR(F.col(f"shingle_{i}"))
                )
                for i in offsets
            )
        )

    starts = (
        f"sequence(0, greatest({last_start} - {settings.window - stride}, 0), {stride})"
    )
    return (
        texts.selectExpr(
            "*", f"explode(IF({last_start} >= 0, {starts}, NULL)) AS start"
        )
        .selectExpr("*", *map(build_shingle_expr, offsets))
        .withColumn(
            "seed",
            F.explode(F.array(*(F.xxhash64(F.lit(band)) for band in range(n_bands)))),
        )
        .select(
            *texts.columns,
            "start",
            F.xxhash64(*map(minhash, range(settings.rows_per_band))).alias("band_key"),
        )
    )


def _position_tolerance(settings: ScanSettings) -> Column:
    """Return the maximum shingle displacement, allowing for rounding and insertions of a quarter of the template."""
    return F.expr(f"INT({2 * settings.window} + length DIV 4)")


def _passage_start(settings: ScanSettings) -> Column:
    return F.greatest(F.col("origin") - _position_tolerance(settings), F.lit(0))


def _find_candidate_passages(
    documents: DataFrame, templates_df: DataFrame, settings: ScanSettings, n_bands: int
) -> DataFrame:
    """Return ``document, template, origin, passage``: each candidate's estimated start and the words it may span.

    Origins are rounded to a multiple of the window size so that a notice's many collisions deduplicate to few passages.
    """
    window_size = settings.window
    index = _band_keys(
        templates_df.select("template", "length", "words"), settings, n_bands, stride=1
    )
    index = index.selectExpr(
        "band_key", "template", "length", f"start DIV {window_size} AS offset"
    ).distinct()
    texts = documents.select(
        document_key().alias("document"), _words("text").alias("words")
    )
    windows = _band_keys(
        texts, settings, n_bands, stride=window_size - settings.overlap
    )
    start = _passage_start(settings)
    passage = F.slice(
        "words",
        start + 1,
        F.col("origin") + F.col("length") + _position_tolerance(settings) - start,
    )
    # The single-element explode slices the passage inside the join's generated code, so the full text is never copied.
    return (
        windows.join(F.broadcast(index), "band_key")
        .withColumn(
            "origin", F.expr(f"INT((start DIV {window_size} - offset) * {window_size})")
        )
        .select(
            "document",
            "template",
            "origin",
            F.explode(F.array(passage)).alias("passage"),
        )
        .groupBy("document", "template", "origin")
        .agg(F.first("passage").alias("passage"))
    )


def _shortest_covering_prefix(aligned_shingles: Column) -> Column:
    """Return the shortest prefix of an array of aligned shingles that contains every distinct shingle."""
    last_distinct = F.element_at(F.array_distinct(aligned_shingles["shingle"]), -1)
    return F.slice(
        aligned_shingles,
        1,
        F.array_position(aligned_shingles["shingle"], last_distinct).cast("int"),
    )


def _verify_passages(
    passages: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return the passages that meet the containment threshold, each spanning ``word`` to ``last_word``.

    ``n_held`` counts the distinct shingles near their expected template positions, and the span is trimmed to just
    cover them. This keeps an adjacent, related notice from inflating the match or being absorbed into it.
    """
    passage_start = _passage_start(settings)
    tolerance = _position_tolerance(settings)

    def align_shingle(shingle: Column, i: Column) -> Column:
        expected_pos = passage_start + i - F.col("origin")
        min_pos = F.greatest(expected_pos - tolerance, F.lit(0))
        nearby = F.slice(
            "in_order", min_pos + 1, expected_pos + tolerance - min_pos + 1
        )
        return F.when(
            F.array_contains(nearby, shingle),
            F.struct(shingle.alias("shingle"), (passage_start + i).alias("word")),
        )

    return (
        passages.join(
            F.broadcast(
                templates_df.select(
                    "template", "license", "length", "in_order", "wanted"
                )
            ),
            "template",
        )
        .withColumn(
            "shingles", F.explode(F.array(_shingles("passage", settings.shingle_words)))
        )
        .withColumn(
            "containment",
            F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted"),
        )
        .where(F.col("containment") >= settings.min_containment)
        .withColumn(
            "held",
            F.explode(F.array(F.array_compact(F.transform("shingles", align_shingle)))),
        )
        .where(F.size("held") > 0)
        .withColumn("held", F.reverse(_shortest_covering_prefix(F.col("held"))))
        .withColumn("held", _shortest_covering_prefix(F.col("held")))
        .select(
            "document",
            "license",
            "containment",
            F.size("wanted").alias("n_shingles"),
            F.size(F.array_distinct("held.shingle")).alias("n_held"),
            F.array_min("held.word").alias("word"),
            (F.array_max("held.word") + settings.shingle_words - 1).alias("last_word"),
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Rank the matches at each word by aligned shingle count and keep those that rank first at their own midpoint."""
    rank_key = F.struct(
        (-F.col("n_held")).alias("fewer"),
        (-F.col("containment")).alias("shortfall"),
        "license",
        "word",
        F.expr("(word + last_word) DIV 2").alias("middle"),
        "containment",
        "n_shingles",
    )
    exploded = matches.select(
        "document",
        rank_key.alias("claim"),
        F.explode(F.sequence("word", "last_word")).alias("at"),
    )
    best_per_word = exploded.groupBy("document", "at").agg(
        F.min("claim").alias("claim")
    )
    return best_per_word.where("at = claim.middle").select("document", "claim.*")


def _find_best_matches(
    documents: DataFrame, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    """Return the same matches as :func:`find_licenses`, keyed by ``document`` instead of ``doc_id``."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = (
        documents.sparkSession.tvf.posexplode(template_array)
        .selectExpr("pos AS template", "col[0] AS license", "col[1] AS text")
        .withColumn("words", _words("text"))
        .withColumns(
            {
                "length": F.size("words"),
                "in_order": _shingles("words", settings.shingle_words),
            }
        )
        .withColumn("wanted", F.array_distinct("in_order"))
    )
    word_counts, shingle_counts = zip(
        *templates_df.select("length", F.size("wanted")).collect()
    )
    if not min(shingle_counts):
        raise ValueError(
            f"Every template needs at least {settings.shingle_words} words."
        )
    n_bands = settings.bands(shingle_counts)
    if sum(word_counts) * n_bands > _MAX_INDEX_ROWS:
        raise ValueError(
            "The index of these templates is too large to broadcast; scan for fewer at a time."
        )

    matches = _resolve_overlapping_matches(
        _verify_passages(
            _find_candidate_passages(documents, templates_df, settings, n_bands),
            templates_df,
            settings,
        )
    )
    best_match = F.max(
        F.struct("containment", "n_shingles", (-F.col("word")).alias("earliness"))
    ).alias("best")
    return (
        matches.groupBy("document", "license")
        .agg(best_match)
        .selectExpr(
            "document",
            "license",
            "best.containment",
            "best.n_shingles",
            "-best.earliness AS word",
        )
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id, license, containment, n_shingles, word`` for every license found in a document.

    ``containment`` is the exact fraction of a template's ``n_shingles`` found in the passage starting at the
    zero-based index ``word``. Each passage is assigned one license, ranked by matched shingle count, then containment,
    then name. Each license reports its passage with the highest containment, with ties going to the longest and then
    the earliest. Rows with the same ``doc_id`` and text are treated as one document.
    """
    return (
        _find_best_matches(documents, templates, settings)
        .select("document.doc_id", "*")
        .drop("document")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``doc_id, license, containment, licenses`` for each row: its best match and all matches, best first.

    Containment ties go to the longer template, then to the name that sorts first. Unmatched texts, including those
    that are null, empty or shorter than a shingle, get a null license, containment 0 and an empty ``licenses`` array.
    Texts are scanned in full regardless of length. Each row is matched on its own text, even if ``doc_id`` is null or
    duplicated. Other columns are ignored.
    """
    rank_key = F.struct(
        (-F.col("containment")).alias("shortfall"), -F.col("n_shingles"), "license"
    )
    matches = _find_best_matches(documents, templates, settings).groupBy("document")
    matches = matches.agg(
        F.max("containment").alias("containment"),
        F.array_sort(F.collect_list(rank_key))["license"].alias("licenses"),
    )
    return join_on(
        documents.select(document_key().alias("document")),
        matches,
        ["document"],
        "left",
    ).selectExpr(
        "document.doc_id",
        "licenses[0] AS license",
        "coalesce(containment, 0) AS containment",
        "coalesce(licenses, array()) AS licenses",
    )
