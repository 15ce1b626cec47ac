import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lineloom.llm.columns import lengths_to_offsets
from lineloom.llm.dual_tree import DualTreeSearch, MaxTree, SparseRows
from lineloom.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from lineloom.llm.search import SearchSettings, rank_documents
from tests.llm.corpus import ODD_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_data_dir, make_df


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def terms(text):
    return [
        term.lower()
        for term in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def brute_force_bm25(corpus, queries, k, k1=8, b=75):
    doc_terms = [
        (doc_id, Counter(terms(text))) for doc_id, text in corpus if terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_terms)
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)

    def score_term(term, tf):
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
        )
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, text in set(queries):
        scored = [
            (sum(score_term(term, tf) for term in terms(text) if term in tf), doc_id)
            for doc_id, tf in doc_terms
        ]
        ranked = sorted(
            (pair for pair in scored if pair[0]),
            key=lambda pair: (-pair[0], pair[1] is None, pair[1]),
        )
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:k], start=1)
        )


def to_sparse_rows(dense):
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


def generate_topic_rows(rng, n_rows, n_topics, width=12):
    """Generate rows that are each nonzero only in one topic's columns, always including that topic's first column."""
    values = rng.integers(0, 4, (n_rows, 1, width)) + (np.arange(width) == 0)
    return (
        values
        * np.eye(n_topics, dtype=int)[rng.integers(n_topics, size=n_rows)][:, :, None]
    ).reshape(n_rows, -1)


def test_tree_node_stores_column_maxima_of_its_subtree():
    dense = generate_topic_rows(np.random.default_rng(0), 37, 3)
    tree = MaxTree(to_sparse_rows(dense))
    for height, level in enumerate(tree.levels):
        node_maxima = np.zeros((len(level), dense.shape[1]), int)
        node_maxima[level.owners(), level.columns] = level.values
        assert np.array_equal(
            node_maxima,
            np.maximum.reduceat(dense[tree.order], range(0, 37, tree.fan_out**height)),
        )


@pytest.mark.parametrize(
    "n_items, n_documents, k",
    [(1, 1, 1), (3, 8, 20), (70, 9, 2), (17, 600, 5), (300, 70, 1)],
)
def test_pruning_preserves_top_k_and_breaks_ties_by_row_order(n_items, n_documents, k):
    rng = np.random.default_rng(n_items)
    query_vectors = generate_topic_rows(rng, n_items, 3, 4)
    doc_vectors = generate_topic_rows(rng, n_documents, 3, 4)
    search = DualTreeSearch(
        MaxTree(to_sparse_rows(query_vectors)),
        query_vectors.shape[1],
        k,
        np.ones(n_items, int),
    )
    expected = [
        (item, document, scores[document])
        for item, scores in enumerate(query_vectors @ doc_vectors.T)
        for document in np.argsort(-scores, kind="stable")[:k]
        if scores[document]
    ]
    assert_same_rows(zip(*search.search(to_sparse_rows(doc_vectors))), expected)


def test_prunes_most_pairs_and_high_min_score_prunes_all():
    rng = np.random.default_rng(1)
    query_vectors = generate_topic_rows(rng, 64, 4)
    doc_vectors = generate_topic_rows(rng, 4096, 4)
    for min_score, max_scored_fraction in ((1, 0.3), (10**6, 0)):
        search = DualTreeSearch(
            MaxTree(to_sparse_rows(query_vectors)),
            query_vectors.shape[1],
            3,
            np.full(64, min_score),
        )
        search.search(to_sparse_rows(doc_vectors))
        assert search.scored <= max_scored_fraction * 64 * 4096


def test_bm25_scores_match_hand_computed_example(spark):
    # N = 2 and L = 4. The IDF is floor(1000 ln(6/5)) = 182 for "a" and 693 for "b"; the length norms are 137 and 62.
    ranked_df = rank_documents(
        documents(spark, ["A b_b", "a", "?!"]), items(spark, [(7, "a, B b unknown")])
    )
    top_score = 182 * (10**9 // 2096) + 2 * 693 * (2 * 10**9 // 3096)
    assert_same_rows(
        ranked_df, [(7, 1, 0, top_score), (7, 2, 1, 182 * (10**9 // 1496))]
    )


@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(12, 100, item_block=40, document_batch=150)],
)
def test_ranking_matches_brute_force_with_edge_cases_and_many_duplicates(
    spark, settings
):
    rng = random.Random(1)
    corpus = [
        (rng.randrange(10**6), generate_text(i % 150, 1 + i % 30)) for i in range(300)
    ]
    corpus += [(i, "the same É text") for i in range(200, 0, -1)] + [
        (None, "the same É text"),
        (None, "lonely"),
    ]
    corpus += [
        *enumerate(ODD_TEXTS),
        (-1, generate_text(1, 40_000) + " needle"),
        (5, "twice twice"),
        (5, "twice twice"),
    ]
    queries = [(i, generate_text(i, 8)) for i in range(8)] + [
        (9, "SAME É"),
        (9, "é 日本語 ΣΑΣ"),
        (None, "lonely needle"),
    ]
    queries += [(10, "twice"), (10, "twice"), (11, None), (12, ""), (13, "absent")]
    ids, texts = zip(*corpus)
    ranked_df = rank_documents(
        documents(spark, texts, ids), items(spark, queries), 3, settings
    )
    assert_same_rows(
        ranked_df,
        brute_force_bm25(corpus, queries, 3, settings.k1_tenths, settings.b_hundredths),
    )


@pytest.mark.parametrize(
    "texts, questions", [([], [(1, "a")]), (["a"], []), ([None, "..."], [(1, "a")])]
)
def test_returns_empty_dataframe_when_nothing_matches(spark, texts, questions):
    ranked_df = rank_documents(documents(spark, texts), items(spark, questions))
    assert ranked_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert ranked_df.isEmpty()


def test_benchmark_query_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{get_data_dir('sf0.01')}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(BENCHMARK_MATCHES_SQL))
    assert len(expected) == 400
    assert_same_rows(benchmark_matches(spark, get_data_dir("sf0.01")), expected)
