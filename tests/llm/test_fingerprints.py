import random
from os.path import commonprefix

from lineloom.llm.fingerprints import PRIMES_AND_BASES, compare_spans, fingerprint_texts
from tests.llm.corpus import ODD_TEXTS, collect_sorted_by_id, documents, generate_text
from tests.support import make_df


def horner(text):
    hex_digest = ""
    for prime, base in PRIMES_AND_BASES:
        value = 0
        for character in reversed(text or ""):
            value = (value * base + ord(character) + 1) % prime
        hex_digest += f"{value:08x}"
    return hex_digest


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    texts = [
        *ODD_TEXTS,
        "\0",
        "\0\0",
        generate_text(1, 20_000),
        generate_text(1, 20_000) + "!",
        "\U0010ffff" * (1 << 15),
        "x",
    ]
    assert [
        row.fingerprint
        for row in collect_sorted_by_id(fingerprint_texts(documents(spark, texts)))
    ] == list(map(horner, texts))


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = generate_text(2, 30_000)
    cases = {
        ("abcdef", "abcdef"): (6, 0, 1.0),
        ("ab😀def", "abXXdef"): (2, 3, 5 / 7),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("abc", "xyz"): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
        ("a", None): (0, 0, 0.0),
        (long_text, f"{long_text[:70_001]}#{long_text[70_002:]}"): (
            70_001,
            len(long_text) - 70_002,
            (len(long_text) - 1) / len(long_text),
        ),
    }
    pairs_df = make_df(
        spark,
        "doc_id int, text string, other string",
        [(i, *pair) for i, pair in enumerate(cases)],
    )
    rows = collect_sorted_by_id(fingerprint_texts(pairs_df, ["other"]))
    assert [
        (row.other_prefix, row.other_suffix, row.other_likeness) for row in rows
    ] == list(cases.values())
    assert [row.other_fingerprint for row in rows] == [
        horner(other) for _, other in cases
    ]


def test_spans_and_extensions_match_direct_comparison(spark):
    rng = random.Random(3)

    def make_random_text():
        return "".join(rng.choices("aaaaé", k=rng.randint(0, 30)))

    def make_random_spans():
        return [tuple(rng.choices([None, *range(-1, 20)], k=3)) for _ in range(40)]

    rows = [
        (i, make_random_text(), make_random_text(), make_random_spans())
        for i in range(40)
    ]
    rows += [(40, None, None, [(0, 0, 0), None]), (41, "a", "a", None)]
    schema = "doc_id int, text string, other string, spans array<struct<start: int, other_start: int, length: int>>"
    for row in compare_spans(spark.createDataFrame(rows, schema), "other").collect():
        first = row.text or ""
        second = row.other or ""
        expected = []
        for span in row.spans or []:
            start, other_start, length = (
                -1 if value is None else value for value in span or [None] * 3
            )
            in_bounds = 0 <= start <= len(first) and 0 <= other_start <= len(second)
            extension = (
                len(commonprefix([first[start:], second[other_start:]]))
                if in_bounds
                else 0
            )
            expected.append((in_bounds and 0 <= length <= extension, extension))
        assert list(zip(row.spans_equal, row.extensions)) == expected
