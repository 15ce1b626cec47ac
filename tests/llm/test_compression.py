import base64
import random
from statistics import median

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from lineloom.llm.compression import (
    Band,
    QualityRules,
    _chunks,
    fit_bands,
    fit_and_evaluate_quality,
    evaluate_quality,
)
from lineloom.llm.queries import WORD_STATISTICS_SQL, document_quality, read_documents
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_data_dir


def make_random_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(48)).decode() for _ in range(num_words)
    )


def make_repetitive_text(num_words):
    return " ".join(
        f"placeholder-placeholder-placeholder-placeholder-{i}" for i in range(num_words)
    )


def test_word_statistics_match_hand_computed_values(spark):
    rows = collect_sorted_by_id(
        evaluate_quality(
            documents(spark, ["a b c d é\n \n \nx#\xa0<y\na b c d é", None])
        )
    )
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ]
    assert counts == [(11, 15, 2, 1, 10), (0, 0, 0, 0, 0)]
    assert [(row.kept, row.reason) for row in rows] == [
        (False, "repeated_words"),
        (False, "too_short"),
    ]
    assert rows[1].ratio is None


def test_word_statistics_match_reference_sql(spark, tmp_path):
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    edge_cases_df = documents(
        spark,
        [*ODD_TEXTS, boundary_text, boundary_text[:-3], "a\r\na\na\r\n", "a a a a a a"],
    )
    table = edge_cases_df.union(
        read_documents(spark, get_data_dir("sf0.001"))
    ).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", table).sql(WORD_STATISTICS_SQL)
        )
    assert_same_rows(
        document_quality(spark, str(tmp_path)).select(*expected.column_names), expected
    )


def test_bands_reject_outliers_that_pass_word_rules(spark):
    cases = {
        generate_text(1, 12): None,
        generate_text(2, 50_000): None,
        make_repetitive_text(200): "repetitive",
        make_random_text(100): "incompressible",
        f"{generate_text(3, 5000)} {make_repetitive_text(280)}": "repetitive_chunks",
        f"{generate_text(4, 3000)} {make_random_text(220)}": "incompressible_chunks",
    }
    rows = collect_sorted_by_id(evaluate_quality(documents(spark, list(cases))))
    assert not any(row.base_failed for row in rows)
    assert [(row.kept, row.reason) for row in rows] == [
        (not reason, reason) for reason in cases.values()
    ]
    assert [row.ratio for row in rows] == [
        len(zstandard.compress(text.encode(), 3)) / len(text) for text in cases
    ]


def test_band_bounds_are_inclusive_and_depend_on_length(spark):
    text = generate_text(5, 100)
    ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    rules = QualityRules(bands=[Band(0, 0.9, 1.0), Band(len(text), ratio, ratio)])
    assert [
        row.kept
        for row in collect_sorted_by_id(
            evaluate_quality(documents(spark, [text, text[:-1]]), rules)
        )
    ] == [True, False]


def test_high_quality_corpus_documents_are_within_bands(spark):
    quality_labels = read_shared_column("labels", "quality", "sf0.01")
    high_quality_rows = [
        row
        for row in document_quality(spark, get_data_dir("sf0.01")).collect()
        if quality_labels.get(row.doc_id)
    ]
    assert high_quality_rows and all(
        row.kept != row.base_failed for row in high_quality_rows
    )


def make_normal_texts():
    return [generate_text(seed, round(30 * 1.005**seed)) for seed in range(900)]


def test_document_quality_rejects_corpus_outliers(spark, tmp_path):
    # The corrupted texts and base64-encoded words are synthetic test data.
    rng = random.Random(0)
    padded = [
        generate_text(1000 + num_words, num_words).replace(" ", "### ")
        for num_words in (300, 1000, 6000)
    ]
    encoded = [
        " ".join(base64.b64encode(rng.randbytes(6)).decode() for _ in range(num_words))
        for num_words in (45, 90)
    ]
    normal_texts = [
        *make_normal_texts(),
        generate_text(1, 12),
        generate_text(2, 100_000),
    ]
    pq.write_table(
        documents(spark, [*padded, *encoded, *normal_texts]).toArrow(),
        tmp_path / "documents.parquet",
    )
    reasons = [
        row.reason
        for row in collect_sorted_by_id(document_quality(spark, str(tmp_path)))
    ]
    assert reasons[:5] == ["repetitive"] * 3 + ["incompressible"] * 2
    # One of the 900 random texts may fall beyond 3.5 scaled median absolute deviations (MADs) by chance.
    assert sum(map(bool, reasons[5:])) <= 1 and reasons[-2:] == [None, None]


def test_duplicates_do_not_narrow_bands(spark):
    normal_texts = make_normal_texts()
    duplicate_text = generate_text(2000, 150)
    df = documents(spark, normal_texts)
    baseline_rules = fit_bands(df)
    assert (
        fit_bands(documents(spark, normal_texts + normal_texts[500:501] * 2000))
        == baseline_rules
    )
    near_duplicate_rules = fit_bands(
        documents(spark, normal_texts + [f"{duplicate_text} {i}" for i in range(2000)])
    )
    before, after = (
        [row.kept for row in collect_sorted_by_id(evaluate_quality(df, rules))]
        for rules in (baseline_rules, near_duplicate_rules)
    )
    assert after == before


def test_fit_bands_keeps_defaults_with_too_few_texts(spark):
    for texts in ([], [*ODD_TEXTS, generate_text(1, 100)]):
        assert fit_bands(documents(spark, texts)) == QualityRules()


def test_quality_filter_matches_direct_comparison_with_fitted_bands(spark):
    rules = fit_bands(read_documents(spark, get_data_dir("sf0.01")))

    def is_within_band(data):
        _, min_ratio, max_ratio = max(
            band for band in rules.bands if band[0] <= len(data)
        )
        return (
            min_ratio
            <= len(zstandard.compress(data, rules.level)) / len(data)
            <= max_ratio
        )

    def passes_filter(data):
        outlier_bytes = sum(
            len(chunk)
            for chunk in _chunks(data, rules.chunk_bytes)
            if not is_within_band(chunk)
        )
        return is_within_band(data) and outlier_bytes <= rules.max_outlying_share * len(
            data
        )

    rows = collect_sorted_by_id(document_quality(spark, get_data_dir("sf0.01")))
    texts = read_shared_column("documents", "text", "sf0.01").values()
    assert [row.kept for row in rows] == [
        not row.base_failed and passes_filter(t.encode()) for row, t in zip(rows, texts)
    ]
    assert any(not row.kept and not row.base_failed for row in rows)


def test_band_is_derived_from_median_and_mad_of_length_bucket(spark):
    texts = [generate_text(seed, 200)[:700] for seed in range(101)]
    ratios = [
        round(len(zstandard.compress(text.encode(), 3)) / 700, 3) for text in texts
    ]
    scaled_mad = 1.4826 * median(abs(ratio - median(ratios)) for ratio in ratios)
    expected = median(ratios) - 3.5 * scaled_mad, median(ratios) + 6 * scaled_mad
    assert fit_bands(documents(spark, texts)).band(700)[1:] == pytest.approx(
        expected, abs=1e-4
    )


def test_fit_and_evaluate_matches_separate_steps(spark):
    df = documents(
        spark,
        [
            *ODD_TEXTS,
            *make_normal_texts()[::3],
            make_repetitive_text(200),
            make_random_text(100),
        ],
    )
    assert_same_rows(
        fit_and_evaluate_quality(df), evaluate_quality(df, fit_bands(df)).drop("text")
    )
