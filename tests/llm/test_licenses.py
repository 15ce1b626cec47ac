import random
import re
from statistics import mean

import pytest

from lineloom.llm.license_templates import TEMPLATES, FULL_TEXTS, Template
from lineloom.llm.licenses import ScanSettings, find_licenses, scan_licenses
from lineloom.llm.queries import document_licenses
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_text,
    read_shared_column,
)
from tests.support import assert_same_rows, get_data_dir


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


TEMPLATE_SHINGLES = [
    (name, shingles(template_text)) for name, template_text in TEMPLATES
]


def brute_force_license_match(text):
    """Compare the text with every template and return ``{license: containment}``. Assumes at most one notice."""
    text_shingles = shingles(text)
    ranks = [
        (
            -len(template_shingles & text_shingles),
            -len(template_shingles & text_shingles) / len(template_shingles),
            name,
        )
        for name, template_shingles in TEMPLATE_SHINGLES
    ]
    return {
        name: -neg_containment
        for _, neg_containment, name in sorted(
            rank for rank in ranks if rank[1] <= -0.8
        )[:1]
    }


def test_uppercased_and_edited_templates_match_brute_force_at_every_offset(spark):
    def insert_word(template_text):
        words = template_text.split()
        return " ".join(
            [*words[: len(words) // 2], "inserted", *words[len(words) // 2 :]]
        )

    cases = [
        (
            name if transform is str.upper else None,
            f"{generate_text(offset, offset)}\n{transform(template_text)}\n{generate_text(9, 5 * (offset % 3))}",
        )
        for name, template_text in TEMPLATES
        for transform in (str.upper, insert_word)
        for offset in range(7)
    ]
    assert all(
        list(brute_force_license_match(text)) == [name] for name, text in cases if name
    )
    expected = [
        (i, *match)
        for i, (_, text) in enumerate(cases)
        for match in brute_force_license_match(text).items()
    ]
    assert any(containment < 1 for _, _, containment in expected)
    result_df = find_licenses(
        documents(spark, [text for _, text in cases]).repartition(8)
    )
    assert_same_rows(result_df.select("doc_id", "license", "containment"), expected)


def test_detects_full_license_texts_with_one_in_thirty_words_mutated(spark):
    rng = random.Random(0)

    def mutate_word(word):
        return (
            rng.choice(["", "other", f"{word} more"]) if rng.random() < 1 / 30 else word
        )

    def add_noise(template_text):
        return " ".join(
            [
                generate_text(rng.random(), 40),
                *map(mutate_word, template_text.split()),
                generate_text(rng.random(), 40),
            ]
        )

    cases = [
        (name, add_noise(template_text))
        for name, template_text in TEMPLATES
        if len(template_text.split()) > 60
        for _ in range(10)
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for _, text in cases]))
    )
    assert (
        len(cases) >= 130
        and mean(row.licenses == [name] for row, (name, _) in zip(rows, cases)) >= 0.9
    )


def test_matches_one_license_per_passage_and_ignores_scattered_words(spark):
    notices = {
        name: template_text
        for name, template_text in TEMPLATES
        if "either" in template_text
    } | FULL_TEXTS
    similar_licenses = ["BSD-2-Clause", "BSD-3-Clause", "0BSD", "ISC"]
    expected = {
        notices["LGPL-3.0"]: {"LGPL-3.0"},
        notices["GPL-2.0"]: {"GPL-2.0"},
        f"{notices['GPL-2.0']} {notices['LGPL-3.0']}": {"GPL-2.0", "LGPL-3.0"},
        " ".join(map(notices.get, similar_licenses)): set(similar_licenses),
        "SPDX-License-Identifier: BSD-3-Clause\nText under CC BY-SA 3.0": {
            "BSD-3-Clause",
            "CC-BY-SA-3.0",
        },
        f"{generate_text(1, 60_000)} All rights reserved": {
            "LicenseRef-All-Rights-Reserved"
        },
    }
    scattered_text = f"under the MIT {generate_text(2, 90)} the MIT License"
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, [*expected, scattered_text, *ODD_TEXTS]))
    )
    for row, licenses in zip(rows, expected.values()):
        assert (set(row.licenses), row.containment) == (licenses, 1)
    assert all(row[1:] == (None, 0.0, []) for row in rows[len(expected) :])


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(rows_per_band=2, miss_probability=0.01)]
)
def test_lsh_band_count_is_minimal_for_target_miss_probability(settings):
    num_bands = settings.bands(range(1, 500))
    collision_prob = (1 / 8) ** settings.rows_per_band
    assert (
        (1 - collision_prob) ** num_bands
        <= settings.miss_probability
        < (1 - collision_prob) ** (num_bands - 1)
    )


def test_custom_templates_with_two_rows_per_band(spark):
    custom_templates = [Template("own", generate_text(7, 40))]
    texts = [f"{generate_text(8, 33)} {generate_text(7, 40)}", generate_text(9, 80)]
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(spark, texts),
            custom_templates,
            ScanSettings(shingle_words=5, rows_per_band=2),
        )
    )
    assert [row.license for row in rows] == ["own", None]
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, texts), [Template("own", "too short")])


def test_corpus_licenses_match_brute_force_without_python_udfs(spark):
    result_df = document_licenses(spark, get_data_dir("sf0.01"))
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    expected = [
        set(brute_force_license_match(text))
        for text in read_shared_column("documents", "text", "sf0.01").values()
    ]
    assert (
        any(expected)
        and [set(row.licenses) for row in collect_sorted_by_id(result_df)] == expected
    )


def test_rows_with_duplicate_doc_ids_are_scanned_independently(spark):
    texts = [
        f"{generate_text(1, 30)} Released under the MIT License.",
        generate_text(2, 30),
        generate_text(2, 30),
    ] * 2
    result_df = scan_licenses(
        documents(spark, texts, [7, 7, 7, None, None, None])
    ).select("doc_id", "license")
    assert_same_rows(
        result_df,
        [(doc_id, name) for doc_id in (7, None) for name in ("MIT", None, None)],
    )
