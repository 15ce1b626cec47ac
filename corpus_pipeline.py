"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All but the last
preserve the input columns. The first stage drops null and empty texts, and the second deduplicates rows, keeping
the lowest id in each group. Texts are never truncated on read. Null ids and extra columns pass through, and
empty input produces empty output. Language ties are broken alphabetically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.llm.columns import transform_columns
from lineloom.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_network,
)
from lineloom.llm.packing import pack_pieces, tokenize_into_pieces
from lineloom.llm.pseudonyms import pseudonymize
from lineloom.llm.queries import (
    END_OF_DOCUMENT,
    MIN_REPEAT_BYTES,
    SEQUENCE_TOKENS,
    MIN_SHARED_WORDS,
    pseudonym_key,
    read_documents,
    word_codec,
)
from lineloom.llm.repeats import remove_repeats
from lineloom.llm.simhash import drop_near_duplicates
from lineloom.plans.staging import stage_and_clean_up

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in a language found in ``lang``. Return no rows if ``lang`` has no labels."""
    model = train_language_network(docs)
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    is_accepted &= F.col("familiarity") >= MIN_FAMILIARITY
    return transform_columns(
        docs,
        ["text"],
        lambda text_df: identify_languages(text_df, model).where(is_accepted),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and passages of over 50 words shared across documents.

    Documents left blank by the removal are dropped.
    """

    def deduplicate_passages(text_df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed") == 0
        deduped_df = remove_repeats(
            text_df, MIN_REPEAT_BYTES, min_shared_words=MIN_SHARED_WORDS
        )
        filtered_df = deduped_df.where(is_unchanged | F.col("kept_text").rlike(r"\S"))
        return filtered_df.withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
        )

    return _recompute_char_count(
        transform_columns(docs, ["doc_id", "text"], deduplicate_passages)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the session's key."""
    return _recompute_char_count(
        transform_columns(
            docs, ["text"], lambda text_df: pseudonymize(text_df, pseudonym_key(spark))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, word_codec(), SEQUENCE_TOKENS, END_OF_DOCUMENT),
        SEQUENCE_TOKENS,
    )


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``.

    Each result is written as Parquet to the shared checkpoint directory and read back for the next stage, then
    deleted once that stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage_fn) = stages
        return stage_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
