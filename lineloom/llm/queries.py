"""Predefined corpus queries: functions of ``(spark, data_dir)`` over ``documents``, ``labels`` and ``benchmark``."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm.bpe import BytePairCodec, encode_texts
from lineloom.llm.columns import utf8_bytes
from lineloom.llm.compression import fit_and_evaluate_quality
from lineloom.llm.language import identify_languages, train_language_network
from lineloom.llm.licenses import scan_licenses
from lineloom.llm.packing import pack_pieces, tokenize_into_pieces
from lineloom.llm.pseudonyms import pseudonymize
from lineloom.llm.repeats import bytes_outside_spans, remove_repeats
from lineloom.llm.search import TERM_PATTERN, rank_documents
from lineloom.llm.simhash import find_near_duplicate_groups
from lineloom.llm.token_counts import ChunkEncoder, count_tokens
from lineloom.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
MIN_REPEAT_BYTES = 400
MIN_SHARED_WORDS = 51

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.lineloom.pseudonym.secret"
_DEMO_KEY = "for demonstration only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_codec(folder: str | None = None) -> BytePairCodec:
    """The vocabulary ``word_bpe_49k.json`` in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return BytePairCodec(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def byte_encoder(folder: str | None = None) -> ChunkEncoder:
    """The vocabulary ``byte_bpe_50k.json`` in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    return ChunkEncoder(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config.

    If it is unset, warn and fall back to a public demo key, which lets anyone reverse the pseudonyms.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so the pseudonyms protect nothing.",
            stacklevel=2,
        )
    return key or _DEMO_KEY


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the number and kinds of values replaced.

    ``key_is_public`` is true when no secret was configured, in which case anyone can reverse the pseudonyms.
    """
    key = pseudonym_key(spark)
    return pseudonymize(read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        "kinds",
        F.lit(key == _DEMO_KEY).alias("key_is_public"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and whether it passes the corpus-fitted thresholds."""
    return fit_and_evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


# The columns of document_quality that do not depend on a compressor.
WORD_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row, unnest(range(1, len(words) - 3)) AS start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS content
    FROM texts
), repeated AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, content) > 1), range(5) AS steps(step)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (row)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two thirds of the labels; the rest are ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(
        documents, learn_lexicon(documents, train_labels, Lexicon())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_hits",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of 400+ bytes and report each document's removal counts and remaining-bytes hash.

    ``text`` is the cleaned training text. It also excludes shorter passages of over 50 words shared across documents.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = remove_repeats(
        documents, MIN_REPEAT_BYTES, min_shared_words=MIN_SHARED_WORDS
    )
    num_bytes = F.length(utf8_bytes()).cast("long")
    return cleaned.withColumn("left", bytes_outside_spans("byte_spans")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("left")).alias("n_removed"),
        F.size("byte_spans").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
        F.col("kept_text").alias("text"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on 80% of the corpus; the rest is ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = identify_languages(
        documents, train_language_network(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return encode_texts(
        read_documents(spark, data_dir), word_codec(), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each piece's placement and token ID checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), word_codec(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 512-token context window."""
    return count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), byte_encoder()
    ).select(
        "doc_id",
        F.length(utf8_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_chunks",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, as candidates for test set contamination."""
    return rank_documents(
        read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        k=10,
    )


_TERMS = f"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM_PATTERN}'
)) AS term"""

BENCHMARK_MATCHES_SQL = f"""
WITH occurrences AS (SELECT row, doc_id, {_TERMS} FROM (SELECT row_number() OVER () AS row, * FROM documents)),
postings AS (SELECT *, count(*) AS tf FROM occurrences GROUP BY ALL),
lengths AS (SELECT row, count(*) AS n FROM occurrences GROUP BY ALL),
totals AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_documents
),
norms AS (SELECT row, 100 - 75 + (75 * n * n_documents) // n_terms AS m FROM lengths, totals),
scores AS (
    SELECT item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (row)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
