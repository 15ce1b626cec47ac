"""Ranked lexical search: exact top-k BM25 retrieval for each query item.

Terms are maximal sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Scores are integers, so they do not depend on summation order. Given ``N`` documents with at least one term, ``L``
total terms, document length ``n``, term frequency ``tf`` and document frequency ``df``::

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    m      = 100 - b + (b * n * N) div L                      b in hundredths
    impact = (10^9 * tf) div (1000 * tf + k1 * m)             k1 in tenths

The score is the sum of ``weight * impact`` over the item's terms, including duplicates.

Documents stay in their input partitions. Items are broadcast in size-bounded blocks, each as a tree, and every task
runs a :mod:`dual-tree search <lineloom.llm.dual_tree>` over its own documents. Only term counts and each task's top
documents are shuffled, so neither frequent terms nor heavily duplicated texts create a hot key.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineloom.llm.columns import (
    lengths_to_offsets,
    to_valid_unicode,
    share,
    text_buffers,
    with_block_results,
)
from lineloom.llm.dual_tree import DualTreeSearch, MaxTree, SparseRows
from lineloom.plans.joins import union_all
from lineloom.plans.numbering import top_per_group, with_exclusive_running_sum
from lineloom.plans.staging import stage, stage_and_measure, stage_and_clean_up

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOLDED_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TEXT_BLOCK_BYTES = 4 << 20
# Sample one in this many documents and search them first to seed the score thresholds for the rest.
_ONE_AHEAD_IN = 64


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters and the batch sizes that bound memory use. The sizes never affect results.

    ``item_block`` and ``document_batch`` count the distinct terms of each item or document. A block exceeds its
    size by at most one item.
    """

    k1_tenths: int = 8
    b_hundredths: int = 75
    item_block: int = 250_000
    document_batch: int = 1_000_000

    def __post_init__(self):
        if (
            self.k1_tenths < 0
            or not 0 <= self.b_hundredths <= 100
            or min(self.item_block, self.document_batch) < 1
        ):
            raise ValueError(
                "k1 must not be negative, b must lie between 0 and 1, and sizes must be positive."
            )


def _build_item_blocks(
    items: DataFrame, block_size: int
) -> tuple[DataFrame, list[int]]:
    """Return ``item, item_id, terms, block`` for each distinct item with terms, and the sorted block ids."""
    lowercased = F.translate("text", _UPPER_CASE, _UPPER_CASE.lower())
    tokenized = (
        items.select("item_id", to_valid_unicode().alias("text"))
        .distinct()
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0).alias("terms"),
        )
        .withColumn("size", F.size(F.array_distinct("terms")))
        .where("size > 0")
    )
    numbered = with_exclusive_running_sum(
        tokenized, "item", "size", ["item_id", F.xxhash64("terms")]
    )
    blocks, block_ids = stage_and_measure(
        numbered.withColumn("block", F.expr(f"item DIV {block_size}")),
        F.collect_set("block"),
    )
    return blocks, sorted(block_ids)


def _count_terms(terms: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each term list."""
    term_ids = (
        pc.index_in(terms.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    keys = pc.list_parent_indices(terms).to_numpy() * len(vocabulary) + term_ids
    keys, counts = np.unique(keys[term_ids >= 0], return_counts=True)
    row_indices, column_indices = np.divmod(keys, len(vocabulary))
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(terms))),
        column_indices,
        counts,
    )


def _build_term_vectors(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``doc_id, n, terms, counts`` for each document with terms. The arrays cover vocabulary terms only."""
    shared_vocabulary = share(documents.sparkSession, vocabulary)

    def vectorize(texts: pa.Array) -> Iterable:
        data, offsets = text_buffers(texts)
        normalized = pa.py_buffer(data.tobytes().translate(_FOLDED_BYTES))
        trimmed = pc.ascii_trim_whitespace(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), normalized
            )
        )
        terms = pc.ascii_split_whitespace(trimmed)
        term_counts = _count_terms(terms, shared_vocabulary.value)
        yield pc.if_else(pc.equal(trimmed, ""), 0, pc.list_value_length(terms))
        yield pa.LargeListArray.from_arrays(term_counts.starts, term_counts.columns)
        yield pa.LargeListArray.from_arrays(term_counts.starts, term_counts.values)

    schema = "n long, terms array<int>, counts array<int>"
    vectors = with_block_results(
        documents.select("doc_id", "text"),
        [to_valid_unicode()],
        schema,
        vectorize,
        _TEXT_BLOCK_BYTES,
    )
    return vectors.where("n > 0").drop("text")


def _compute_term_weights(
    vectors: DataFrame, vocabulary_size: int, n_documents: int
) -> np.ndarray:
    """Compute the IDF weight of each vocabulary term, or 0 if it appears in no document."""
    weights = np.zeros(vocabulary_size, np.int64)
    for term_id, doc_freq in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        weights[term_id] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _rebatch_by_term_count(
    batches: Iterator[pa.RecordBatch], target_terms: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of approximately ``target_terms`` terms."""
    buffered, remaining_capacity = [], target_terms
    for batch in batches:
        while len(batch):
            cumulative_terms = np.cumsum(
                pc.list_value_length(batch["terms"]).to_numpy()
            )
            n_rows = min(
                int(np.searchsorted(cumulative_terms, remaining_capacity)) + 1,
                len(batch),
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_capacity = remaining_capacity - cumulative_terms[n_rows - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_capacity = [], target_terms
    if buffered:
        yield pa.Table.from_batches(buffered)


def _score_top_k_candidates(
    vectors: DataFrame,
    item_tree: MaxTree,
    vocabulary_size: int,
    min_scores: np.ndarray,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return ``row, doc_id, score`` for documents that entered an item's top ``k`` within their partition."""
    shared_inputs = share(vectors.sparkSession, (item_tree, min_scores))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, thresholds = shared_inputs.value
        searcher = DualTreeSearch(tree, vocabulary_size, k, thresholds)
        for batch in _rebatch_by_term_count(batches, settings.document_batch):
            doc_ids, norms, terms, counts = (
                column.combine_chunks() for column in batch.sort_by("doc_id").columns
            )
            sizes = terms.value_lengths().to_numpy()
            tf = counts.flatten().to_numpy().astype(np.int64)
            impacts = (
                10**9
                * tf
                // (1000 * tf + settings.k1_tenths * np.repeat(norms.to_numpy(), sizes))
            )
            item_rows, doc_rows, scores = searcher.search(
                SparseRows(
                    lengths_to_offsets(sizes), terms.flatten().to_numpy(), impacts
                )
            )
            yield pa.record_batch(
                {"row": item_rows, "doc_id": doc_ids.take(doc_rows), "score": scores}
            )

    schema = (
        StructType()
        .add("row", "long")
        .add("doc_id", vectors.schema["doc_id"].dataType)
        .add("score", "long")
    )
    return vectors.select("doc_id", "m", "terms", "counts").mapInArrow(
        search_partition, schema
    )


def _empty_search_results(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "0L AS item", "0 AS rank", "doc_id", "0L AS score"
    ).where(F.lit(False))


def _search_block(
    documents: DataFrame, block: pa.Table, k: int, settings: SearchSettings
) -> DataFrame:
    """Return ``item, rank, doc_id, score`` for the top ``k`` documents of each item in a block."""
    terms = block["terms"].combine_chunks()
    vocabulary = terms.flatten().unique()
    corpus_stats = F.array(F.count("n"), F.sum("n"))
    vectors, (n_documents, n_terms) = stage_and_measure(
        _build_term_vectors(documents, vocabulary), corpus_stats
    )
    if not n_documents:
        return _empty_search_results(documents)

    item_tf = _count_terms(terms, vocabulary)
    weights = _compute_term_weights(vectors, len(vocabulary), n_documents)
    item_tree = MaxTree(
        SparseRows(
            item_tf.starts, item_tf.columns, item_tf.values * weights[item_tf.columns]
        )
    )
    b = settings.b_hundredths
    length_norm = F.expr(
        f"{100 - b} + CAST({b} * n AS decimal(19, 0)) * {n_documents} DIV {n_terms}"
    )
    vectors = vectors.where(F.size("terms") > 0).withColumn("m", length_norm)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates, ["row"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )

    min_scores = np.ones(len(block), np.int64)
    is_sampled = F.pmod(F.xxhash64("doc_id", "n"), _ONE_AHEAD_IN) == 0
    sample_hits = stage(
        select_top_k(
            _score_top_k_candidates(
                vectors.where(is_sampled),
                item_tree,
                len(vocabulary),
                min_scores,
                k,
                settings,
            )
        )
    )
    for row, score in (
        sample_hits.where(F.col("rank") == k).select("row", "score").collect()
    ):
        min_scores[row] = score
    remaining_hits = _score_top_k_candidates(
        vectors.where(~is_sampled), item_tree, len(vocabulary), min_scores, k, settings
    )
    item_lookup = documents.sparkSession.createDataFrame(
        pa.table({"row": np.arange(len(block)), "item": block["item"]})
    )
    return (
        select_top_k(sample_hits.drop("rank").unionByName(remaining_hits))
        .join(item_lookup, "row")
        .drop("row")
    )


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` positive-scoring documents per ``item_id, text``.

    Ranks start at 1. Ties are broken by ascending ``doc_id``, nulls last. Texts are never truncated. Null or empty
    texts have no terms: such documents are not counted, and such items return no results. Every row of
    ``documents`` counts as a document, including duplicates. Items are deduplicated, and different texts with the
    same ``item_id`` are ranked separately. Other columns are ignored, and empty input produces an empty result.

    The documents are read once per block of items.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = documents.sparkSession
    blocks, block_ids = _build_item_blocks(items, settings.item_block)

    def find_block_hits(block_id: int) -> DataFrame:
        block = (
            blocks.where(F.col("block") == block_id).select("item", "terms").toArrow()
        )
        return stage_and_clean_up(
            spark, lambda: _search_block(documents, block, k, settings)
        )

    hits = union_all(
        [_empty_search_results(documents), *map(find_block_hits, block_ids)]
    )
    return hits.join(blocks.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )
