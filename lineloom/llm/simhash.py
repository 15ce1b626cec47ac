"""SimHash near-duplicate detection: texts sharing most shingles have fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lineloom.graph.components import connected_components
from lineloom.llm.bloom import BloomFilter
from lineloom.llm.columns import (
    document_key,
    temp_column_name,
    utf8_bytes,
    with_row_results,
)
from lineloom.llm.hamming import link_fingerprints
from lineloom.plans.joins import join_on, anti_join, semi_join
from lineloom.plans.staging import stage, stage_and_measure, stage_and_clean_up

# Match the seed of Spark's xxhash64, so that a shingle has the same hash in SQL.
_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(data: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text without words has fingerprint 0.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``document, fingerprint, leader`` per row, where ``leader`` is the group's lowest-id document."""

    def compute_fingerprint(data: bytes) -> tuple[int]:
        return (simhash(data, shingle_words),)

    def build_groups() -> DataFrame:
        keyed = documents.select(document_key().alias("document"), "text")
        hashed = stage(
            with_row_results(
                keyed, [utf8_bytes()], "fingerprint long", compute_fingerprint
            ).drop("text")
        )
        sort_key = F.struct(F.isnull("document.doc_id").alias("anonymous"), "document")
        fingerprints = stage(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )

        components = connected_components(
            link_fingerprints(fingerprints.select("fingerprint"), max_distance)
        )
        labeled = fingerprints.join(
            components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left"
        )
        labeled = labeled.withColumn("label", F.coalesce("label", "fingerprint"))
        representatives = labeled.groupBy("label").agg(
            F.min("first")["document"].alias("leader")
        )
        return join_on(
            hashed,
            join_on(labeled, representatives, ["label"]).select(
                "fingerprint", "leader"
            ),
            ["fingerprint"],
        )

    return stage_and_clean_up(documents.sparkSession, build_groups)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents and return ``doc_id, fingerprint, component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the lowest ``doc_id``
    in the connected component. Texts are read once, in full, and are never shuffled. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Tied bits resolve to 0. Duplicate
    rows are preserved. Null ids are skipped, so ``component_id`` is null only if every id in the group is null.
    Other columns are ignored.
    """
    grouped = _with_group_representatives(documents, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then arbitrarily among
    rows with the same id and text. A Bloom filter of the keys to drop or deduplicate lets nearly all other rows
    skip the shuffle.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance
    ).groupBy(F.col("document").alias(key_col))
    representative_counts = grouped.agg(
        F.count_if(F.col("document") == F.col("leader")).alias(count_col)
    )
    duplicates, n_repeated_representatives = stage_and_measure(
        representative_counts.where(F.col(count_col) != 1),
        F.count_if(F.col(count_col) > 1),
    )
    candidates, non_candidates = BloomFilter(duplicates.select(key_col)).split(
        documents.withColumn(key_col, document_key()), key_col
    )
    deduplicated = non_candidates.union(
        anti_join(candidates, duplicates.select(key_col))
    )
    if n_repeated_representatives:
        deduplicated = deduplicated.union(
            semi_join(
                candidates, duplicates.where(F.col(count_col) > 1).select(key_col)
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
