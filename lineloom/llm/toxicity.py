"""Toxicity scoring with a weighted lexicon.

Text is normalized by mapping homoglyphs and leetspeak to the letters they represent. A single Aho-Corasick pass finds
all terms and exception phrases, and terms inside an exception are ignored. Matches never cross a sentence boundary.
The score is ``1 - exp(-sum of weights / length factor)``: each hit contributes an independent probability that the
text is toxic, scaled down for longer texts. Terms and weights can be learned from labelled documents.
"""

import math
import re
import sys
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import to_valid_unicode, code_points, with_row_results
from lineloom.plans.joins import union_all
from lineloom.plans.staging import (
    short_lived_stages,
    stage,
    stage_and_count,
    stage_and_measure,
)

# Common abusive terms in English. One hit with weight 1.2 scores 0.7 in a short text; a trailing * matches any suffix.
ABUSE_TERM_WEIGHTS = {
    "asshole*": 2.0,
    "bastard*": 1.5,
    "bitch*": 1.5,
    "cretin*": 1.5,
    "dumb": 0.6,
    "dumbass*": 2.0,
    "fuck*": 1.5,
    "garbage": 0.4,
    "go to hell": 1.5,
    "hate you": 1.0,
    "idiot*": 1.5,
    "imbecile*": 1.5,
    "jerk": 0.8,
    "kill yourself": 4.0,
    "moron*": 1.5,
    "piece of shit": 3.0,
    "scum": 1.0,
    "scumbag*": 2.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.4,
}

# Harmless phrases that contain a lexicon term.
EXCEPTION_PHRASES = (
    "bastard sword*",
    "dumb luck",
    "dumb terminal*",
    "garbage can",
    "garbage cans",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiot savant*",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bags",
    "trash can",
    "trash cans",
)

# Map uppercase Greek homoglyphs to Latin before lowercasing, because their lowercase forms look different.
_CAPITAL_HOMOGLYPHS = str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")
# Map lowercase Cyrillic and Greek homoglyphs to Latin. Also map l to i, because 1 and I are used for both.
_HOMOGLYPHS = str.maketrans(
    "авеіјкмнорстухѕԁ" "αβεικνορτυχ" "l", "abeijkmhopctyxsd" "abeikvoptux" "i"
)
# Map leetspeak digits and symbols to the letters they represent.
_SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")

SENTENCE_END = "|"

_MAYBE_SUBSTITUTE = re.compile("[0-9@$]")
_TRAILING_SIGNS = re.compile("(?<![@$])[@$]+(?![^ ])")
_SHORT_TEXT_WORDS = 50
_STEM_LENGTHS = range(4, 9)
# A term is learned only if its rate in toxic examples exceeds this multiple of its rate in clean examples.
_MIN_TOXIC_RATIO = 4
# Pseudo-count that shrinks weights towards 1, so a term keeps some weight even when other terms explain its examples.
_PRIOR_HITS = 0.3
# The lexicon is serialized to every task, so training fails if more terms than this qualify.
_MAX_TERMS = 500_000


def _normalize_character(character: str) -> int:
    """Return the normalized code point: 0 for invisible characters, a period or space for non-word characters."""
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return 0
    normalized = unicodedata.normalize("NFKC", character)
    normalized = (
        (normalized if len(normalized) == 1 else character)
        .translate(_CAPITAL_HOMOGLYPHS)
        .lower()[0]
        .translate(_HOMOGLYPHS)
    )
    if normalized in ".!?":
        return ord(".")
    return ord(
        normalized
        if unicodedata.category(normalized)[0] in "LMN" or normalized in "@$"
        else " "
    )


class TextNormalizer:
    """Splits text into normalized words using a lazily populated character lookup table."""

    def __init__(self):
        self._table = np.full(sys.maxunicode + 1, -1, "<i4")

    def __reduce__(self):
        return TextNormalizer, ()

    def words(self, text: str) -> list[str]:
        """Return the lowercased words of a text, with homoglyphs, full-width forms and leetspeak replaced.

        Accents are preserved because they distinguish words. Digits are replaced only in words that contain a
        letter, and symbols only before a letter or digit. :data:`SENTENCE_END` separates sentences.
        """
        raw_codes = code_points(unicodedata.normalize("NFC", text))
        normalized_codes = self._table.take(raw_codes)
        if normalized_codes.min(initial=1) <= 0:
            for code_point in np.unique(raw_codes[normalized_codes < 0]).tolist():
                self._table[code_point] = _normalize_character(chr(code_point))
            normalized_codes = self._table.take(raw_codes)
            normalized_codes = normalized_codes[normalized_codes > 0]
        normalized = (
            normalized_codes.tobytes()
            .decode("utf-32-le")
            .replace(". ", f" {SENTENCE_END} ")
            .replace(".", " ")
        )
        if not _MAYBE_SUBSTITUTE.search(normalized):
            return normalized.split()
        return [
            (
                word
                if word.isalpha() or not any(map(str.isalpha, word))
                else word.translate(_SUBSTITUTES)
            )
            for word in _TRAILING_SIGNS.sub(" ", normalized).split()
        ]


class Lexicon:
    """Weighted terms and exception phrases. Both match whole words unless they end in ``*``."""

    def __init__(
        self,
        weights: Mapping[str, float] = ABUSE_TERM_WEIGHTS,
        exceptions: Sequence[str] = EXCEPTION_PHRASES,
    ):
        if any(weight < 0 for weight in weights.values()):
            raise ValueError(
                "Weights must not be negative; use an exception phrase instead."
            )
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._folder = TextNormalizer()
        self._automaton = Automaton()
        for phrase, term in [
            *zip(weights, weights),
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalized := " ".join(self._folder.words(phrase)):
                suffix = "" if phrase.endswith("*") else " "
                self._automaton.add_word(
                    f" {normalized}{suffix}", (term, len(normalized), len(suffix))
                )
        self._automaton.make_automaton()

    def __contains__(self, phrase: str) -> bool:
        """Return whether the phrase equals an existing term or exception after normalization."""
        return (
            f" {' '.join(self._folder.words(phrase))}{'' if phrase.endswith('*') else ' '}"
            in self._automaton
        )

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions)

    def match(self, text: str) -> tuple[Counter, int]:
        """Return each term's hit count outside exception phrases, and the text's word count."""
        words = self._folder.words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = [
            (end - suffix_len - length, end - suffix_len, term)
            for end, (term, length, suffix_len) in matches
        ]
        exception_spans = sorted(
            (start, end) for start, end, term in spans if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(accumulate((end for _, end in exception_spans), max, initial=0))
        hits = Counter(
            term
            for start, end, term in spans
            if max_ends[bisect_right(starts, start)] < end
        )
        return hits, len(words) - words.count(SENTENCE_END)

    def score(self, text: str) -> tuple[float, int, list[str]]:
        """Return the text's toxicity score, hit count and matched terms."""
        hits, word_count = self.match(text)
        raw_score = math.fsum(
            self.weights[term] * count for term, count in hits.items()
        ) / _length_factor(word_count)
        return 1 - math.exp(-raw_score), hits.total(), sorted(hits)


def _length_factor(word_count: int) -> float:
    return math.sqrt(max(1, word_count / _SHORT_TEXT_WORDS))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add each text's ``score`` from 0 to 1, its hit count (``n_hits``) and the distinct matched ``terms``.

    Null and empty texts score 0. Texts are never truncated, and overlapping terms all count. No shuffle is
    needed, and duplicate rows get identical results.
    """
    return with_row_results(
        documents,
        [to_valid_unicode()],
        "score double, n_hits long, terms array<string>",
        lexicon.score,
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, toxic`` for a hash-based sample of the labelled ids, deduplicated by id and then by text."""
    doc_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = union_all(
        doc_labels.where(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for is_toxic in (False, True)
    )
    texts = documents.select("doc_id", to_valid_unicode().alias("text")).join(
        F.broadcast(stage(sampled)), "doc_id"
    )
    texts = stage(
        texts.withColumns(
            {"digest": F.sha2("text", 256), "row": F.monotonically_increasing_id()}
        )
    )
    # Deduplicate on the digest to avoid shuffling every copy of a heavily duplicated text to one task.
    per_id = texts.groupBy("doc_id", "toxic").agg(
        F.min(F.struct("digest", "row")).alias("first")
    )
    per_text = per_id.groupBy("first.digest").agg(
        F.min("first.row").alias("row"), F.max("toxic").alias("toxic")
    )
    return (
        texts.select("row", "text")
        .join(F.broadcast(per_text.drop("digest")), "row")
        .drop("row")
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_rate: float, min_llr: float
) -> list[str]:
    """Select words, and stems shared by several words, that indicate toxicity by log-likelihood ratio (LLR)."""
    normalizer = TextNormalizer()

    def extract_terms(text: str) -> tuple[list[str], list[str]]:
        term_to_word = {
            word: word for word in normalizer.words(text) if word != SENTENCE_END
        }
        term_to_word |= {
            f"{word[:length]}*": word
            for length in _STEM_LENGTHS
            for word in term_to_word
            if len(word) >= length
        }
        return list(term_to_word), list(term_to_word.values())

    terms = with_row_results(
        examples,
        [F.col("text")],
        "term array<string>, word array<string>",
        extract_terms,
    )
    toxic_word_hash = F.when(F.col("toxic"), F.hash("word"))
    has_multiple_forms = F.min(toxic_word_hash) < F.max(toxic_word_hash)
    counts = (
        terms.select("toxic", F.inline(F.arrays_zip("term", "word")))
        .groupBy("term")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count("*").alias("seen"),
            has_multiple_forms.alias("varies"),
        )
        .where(F.col("varies") | ~F.col("term").endswith("*"))
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("seen") - F.col("toxic")
    n_total = F.col("seen")
    llr = n_toxic * F.log(n_toxic / n_total / toxic_rate)
    llr += F.nvl(n_clean * F.log(n_clean / n_total / (1 - toxic_rate)), F.lit(0))
    selected = counts.where(
        (n_toxic / toxic_rate > _MIN_TOXIC_RATIO * n_clean / (1 - toxic_rate))
        & (llr >= min_llr)
    )
    selected, count = stage_and_count(selected.select("term"))
    if count > _MAX_TERMS:
        raise ValueError(
            f"{count} terms qualify, but a lexicon holds at most {_MAX_TERMS}; raise min_evidence."
        )
    return sorted(row.term for row in selected.collect())


def _fit_weights(
    examples: DataFrame, terms: Sequence[str], base: Lexicon
) -> dict[str, float]:
    """Fit term weights to the labels by expectation maximization, using the base weights as lower bounds.

    Each toxic example is attributed to its terms in proportion to their weights, so the weight of a term that only
    co-occurs with others decays.
    """
    candidates = Lexicon(
        {term: 0.0 for term in terms if term not in base} | base.weights,
        base.exceptions,
    )
    term_to_id = {term: term_id for term_id, term in enumerate(candidates.weights)}

    def extract_features(text: str) -> tuple[list[int], list[float]]:
        hits, word_count = candidates.match(text)
        return [term_to_id[term] for term in hits], [
            count / _length_factor(word_count) for count in hits.values()
        ]

    features = with_row_results(
        examples,
        [F.col("text")],
        "terms array<int>, amounts array<double>",
        extract_features,
    )
    rows = sorted(
        features.where(F.size("terms") > 0)
        .select("toxic", "terms", "amounts")
        .collect()
    )
    example_ids = np.repeat(np.arange(len(rows)), [len(row.terms) for row in rows])
    term_ids = np.array([term_id for row in rows for term_id in row.terms], np.int64)
    term_freqs = np.array([freq for row in rows for freq in row.amounts])
    is_toxic = np.array([row.toxic for row in rows], bool)

    min_weights = np.array(list(candidates.weights.values()))
    weights = min_weights + 1
    prev_weights = min_weights
    exposure = np.bincount(term_ids, term_freqs, len(min_weights)) + _PRIOR_HITS
    while not np.allclose(weights, prev_weights):
        scores = -np.expm1(
            -np.bincount(example_ids, weights[term_ids] * term_freqs, len(rows)) - 1e-3
        )
        expected_counts = (
            weights
            * np.bincount(
                term_ids,
                term_freqs * (is_toxic / scores)[example_ids],
                len(min_weights),
            )
            + _PRIOR_HITS
        )
        weights, prev_weights = (
            np.maximum(min_weights, expected_counts / exposure),
            weights,
        )
    return dict(zip(candidates.weights, weights.round(3).tolist()))


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base: Lexicon,
    max_examples: int = 20_000,
    min_evidence: float = 6.0,
) -> Lexicon:
    """Extend a lexicon with the words and stems that distinguish documents marked ``toxic`` in ``labels``.

    Training uses at most ``max_examples`` labelled ids per class. Terms with a log-likelihood ratio of at least
    ``min_evidence`` are added in normalized form. Terms are counted in Spark; only the sample's hits for the selected
    terms are collected to the driver to fit the weights. Base weights can increase but never decrease.

    Null ids and null labels are ignored. An id or text with conflicting labels is treated as toxic, and duplicate
    texts count once. If either class has no examples, the base lexicon is returned.
    """
    with short_lived_stages(documents.sparkSession):
        rate_expr = F.coalesce(F.avg(F.col("toxic").cast("double")), F.lit(0.0))
        examples, toxic_rate = stage_and_measure(
            _sample_training_examples(documents, labels, max_examples), rate_expr
        )
        if toxic_rate in (0, 1):
            return base
        weights = _fit_weights(
            examples,
            _select_discriminative_terms(examples, toxic_rate, min_evidence),
            base,
        )
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight > 0},
        base.exceptions,
    )
