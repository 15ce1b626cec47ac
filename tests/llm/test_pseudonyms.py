import random
import re
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from lineloom.llm.pseudonyms import pseudonymize, reidentify
from lineloom.llm.queries import pseudonymized_documents, read_documents
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    read_shared_column,
)
from tests.support import get_data_dir

# The key and all numbers, dates and addresses here are synthetic test data.
KEY = "test key"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("phone", "+1 (212) 555-0142"),
    ("phone", "212.555.0142"),
    ("phone", "+44 20 7946 0958"),
    ("ssn", "667-05-1120"),
    ("ipv4", "203.0.113.77"),
    ("email", "Ada.Test7@mail.example.com"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "February 29, 1984"),
    ("date", "29 February 1984"),
]
NON_PII_VALUES = [
    "4111111111111112",
    "DE89370400440532013001",
    "666-05-1120 078-00-1120",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "1983-02-29 31.04.2001 1899-12-31 2100-01-01",
    "x4111111111111111 0.4111111111111111 version 2.0 +44 1234",
    "9" * 100_000,
]


def rewritten(spark, texts, key=KEY):
    return collect_sorted_by_id(pseudonymize(documents(spark, texts), key))


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def passes_luhn(card):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits(card)))
        )
        % 10
        == 0
    )


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    rows = rewritten(spark, [f"See {value}." for _, value in PII_VALUES])
    assert [row.kinds for row in rows] == [[kind] for kind, _ in PII_VALUES]
    pseudonyms = [row.text[4:-1] for row in rows]
    assert all(
        pseudonym != original
        for pseudonym, (_, original) in zip(pseudonyms, PII_VALUES)
    )
    assert [shape(value) for value in pseudonyms[:14]] == [
        shape(value) for _, value in PII_VALUES[:14]
    ]

    assert (
        all(map(passes_luhn, pseudonyms[:3]))
        and digits(pseudonyms[0]) == digits(pseudonyms[1])
        and pseudonyms[2][0] == "3"
    )
    for iban in pseudonyms[3:5]:
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "
                )
            )
            % 97
            == 1
        )
    assert digits(pseudonyms[5]) == "1" + digits(pseudonyms[6]) and pseudonyms[
        7
    ].startswith("+44")
    assert max(map(int, pseudonyms[9].split("."))) <= 255 and pseudonyms[10].endswith(
        "@mail.example.com"
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, pseudonyms[11:], date_formats))) == 1


def test_iban_length_is_determined_by_country_code(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in (" 100 EUR", " 2024", " SEPA", ".")
    ]
    rows = rewritten(spark, [iban + suffix for iban, suffix in cases])
    assert [row.kinds for row in rows] == [["iban"]] * len(cases)
    assert all(
        iban not in row.text and row.text[len(iban) :] == suffix
        for row, (iban, suffix) in zip(rows, cases)
    )
    restored = collect_sorted_by_id(
        reidentify(documents(spark, [row.text for row in rows]), KEY)
    )
    assert [row.text for row in restored] == [iban + suffix for iban, suffix in cases]


def test_values_failing_validation_are_unchanged(spark):
    texts = NON_PII_VALUES + ODD_TEXTS
    assert [(row.text, row.kinds) for row in rewritten(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_pseudonymization_is_bijective_over_full_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    rows = rewritten(spark, [" ".join(addresses[start::10]) for start in range(10)])
    assert sorted(address for row in rows for address in row.text.split()) == addresses


def test_reidentify_restores_adjacent_values_only_with_correct_key(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (*range(0, 73_049, 487), 73_048)
    ]
    ssns = [f"{area:03d}-01-0001" for area in (1, 665, 667, 899)]
    text = " ".join(
        [
            *(value for _, value in PII_VALUES[:7]),
            *dates,
            *ssns,
            *(f"{value}," for _, value in PII_VALUES),
        ]
    )
    [pseudonymized] = rewritten(spark, [text])
    assert len(pseudonymized.kinds) == 7 + len(dates) + len(ssns) + len(PII_VALUES)
    assert reidentify(documents(spark, [pseudonymized.text]), KEY).first().text == text
    assert (
        reidentify(documents(spark, [pseudonymized.text]), "another key").first().text
        != text
    )


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, ["a"]), "")


def test_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        pseudonymize(read_documents(spark, get_data_dir("sf0.001")), KEY)
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_replaces_all_emails_phones_and_ips_in_corpus(spark, settings):
    settings({"spark.lineloom.pseudonym.secret": KEY})
    pii_pattern = re.compile(r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|\d+\.\d+\.\d+\.\d+")
    original_texts = read_shared_column("documents", "text", "sf0.01")
    rows = collect_sorted_by_id(pseudonymized_documents(spark, get_data_dir("sf0.01")))
    assert sum(row.n_replaced for row in rows) > 20 and not any(
        row.key_is_public for row in rows
    )
    for row in rows:
        assert not set(pii_pattern.findall(original_texts[row.doc_id])) & set(
            pii_pattern.findall(row.text)
        )
        assert (row.text == original_texts[row.doc_id]) == (row.n_replaced == 0)


def feistel(kind, values, radices):
    secret = "pseudonym-key-" + sha256(KEY.encode()).hexdigest()
    values = list(values)
    for round_index in range(10):
        message = [
            secret,
            kind,
            round_index,
            *radices,
            *values[1 - round_index % 2 :: 2],
        ]
        seed = sha256("|".join(map(str, message)).encode()).hexdigest()
        for i in range(round_index % 2, len(values), 2):
            values[i] = (
                values[i] + int(sha256(f"{seed}|{i}".encode()).hexdigest()[:15], 16)
            ) % radices[i]
    return values


def permute_text(kind, text):
    alphabets = [
        "0123456789",
        "abcdefghijklmnopqrstuvwxyz",
        "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    ]
    symbols = [
        (alphabet, alphabet.index(char))
        for char in text
        for alphabet in alphabets
        if char in alphabet
    ]
    permuted_indices = feistel(
        kind,
        [index for _, index in symbols],
        [len(alphabet) for alphabet, _ in symbols],
    )
    replacements = (
        alphabet[index] for (alphabet, _), index in zip(symbols, permuted_indices)
    )
    return re.sub(r"[^\W_]", lambda _: next(replacements), text)


def with_check_digit(payload):
    return next(
        payload + digit for digit in "0123456789" if passes_luhn(payload + digit)
    )


def generate_value_and_pseudonym(rng):
    """Return a synthetic PII value and its pseudonym from the reference implementation."""

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    kind = rng.choice(["card", "phone", "email", "date"])
    if kind == "card":
        payload = fill_digits(
            rng.choice(["### #### #### ###", "###-####-####-###", "#" * 14])
        )
        return with_check_digit("4" + payload), with_check_digit(
            "4" + permute_text(kind, payload)
        )
    if kind == "phone":
        formats = {
            "": "### ### ####",
            "+1 ": "(###) ###-####",
            "+44 ": "## #### ####",
            "+420 ": "### ### ###",
        }
        country_code = rng.choice(list(formats))
        number = fill_digits(formats[country_code])
        return country_code + number, country_code + permute_text(kind, number)
    if kind == "email":
        local_part = rng.choice(["иван", "ada.test", fill_digits("user_##")])
        return (
            f"{local_part}@example.com",
            f"{permute_text(kind, local_part)}@example.com",
        )
    min_date = date(1900, 1, 1)
    original = pseudonym = min_date + timedelta(rng.randrange(73_049))
    while True:
        low, high = feistel(
            kind, divmod((pseudonym - min_date).days, 17)[::-1], [17, 4297]
        )
        pseudonym = min_date + timedelta(low + 17 * high)
        if (pseudonym.day > 12) == (original.day > 12):
            break
    formats = ["{0:%Y-%m-%d}", "{0:%Y/%m/%d}", "{0:%m/%d/%Y}", "{0.day} {0:%B %Y}"]
    formats += ["{0:%d/%m/%Y}"] * (original.day > 12) + ["{0:%b} {0.day}, {0.year}"] * (
        original.month != 5
    )
    date_format = rng.choice(
        formats + ["{0.month}/{0.day}/{0.year}"] * (original.month < 10)
    )
    return date_format.format(original), date_format.format(pseudonym)


def test_pseudonyms_match_reference_regardless_of_surrounding_text(spark):
    rng, texts, expected = random.Random(1), [], []
    for _ in range(150):
        parts = []
        for _ in range(4):
            prefix = rng.choice(["", "in 2024 ", "flight BA01 ", "😀(", "no. 7, "])
            suffix = rng.choice([" 12 people", ".", ",", " ok"])
            parts.append(
                [
                    f"{prefix}{value}{suffix}"
                    for value in generate_value_and_pseudonym(rng)
                ]
            )
        texts.append(" ".join(original for original, _ in parts))
        expected.append(" ".join(pseudonymized for _, pseudonymized in parts))
    assert [row.text for row in rewritten(spark, texts)] == expected


def test_replaces_cards_overlapping_invalid_candidates_and_consecutive_cards(spark):
    card = "4111 1111 1111 1111"
    texts = [card, f"in 2024 {card}", f"5000 {card}", f"{card} " * 3000]
    standalone, after_year, after_number, consecutive = rewritten(spark, texts)
    assert (after_year.text, after_number.text) == (
        f"in 2024 {standalone.text}",
        f"5000 {standalone.text}",
    )
    assert consecutive.text == f"{standalone.text} " * 3000
