"""Format-preserving pseudonymization of PII, implemented entirely in Spark SQL expressions.

Each value is parsed as a mixed-radix number, such as the four octets of an IPv4 address. A keyed Feistel network
permutes these numbers, and the result is rendered in the value's original format with a recomputed check digit.
The domain is exactly the set of valid values, so pseudonyms never collide. No lookup table or shuffle is needed:
the mapping depends only on the key, so equal values always get the same pseudonym.

Candidates are matched at every position, including inside other candidates, and are validated before overlaps are
resolved. An invalid candidate therefore never hides a valid one that it overlaps.
"""

import hashlib
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.llm.columns import temp_column_name, with_struct_fields

_FEISTEL_ROUNDS = 10
# With this many steps, cycle walking fails to reach the original date class in only about 1 in 10^14 cases.
_MAX_CYCLE_WALK_STEPS = 64
_SYMBOL = "[0-9A-Za-z]"

# Character ranges (first and last character) within which a symbol is permuted: digits, Latin, Greek, Cyrillic,
# Hebrew, Arabic, Devanagari, kana, Han and Hangul.
ALPHABETS = (
    "09 AZ az ÀÖ ØÞ ßö øÿ Āſ ΑΡ ΣΩ αω АЯ ая את ءغ في अह ぁゖ ァヺ 一龥 가힣".split()
)
_PERMUTED_CHAR_PATTERN = f"[{''.join('-'.join(alphabet) for alphabet in ALPHABETS)}]"

# Calling codes of countries with fixed-length national numbers, keyed by that length.
_PHONE_COUNTRIES = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 61 351 380 420 421",
    10: "1 7 30 44 52 90 91",
}

# The 73,049 days from 1900 through 2099, encoded as two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# SEPA country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


class Format(NamedTuple):
    """A text format for one kind of PII. Formats of the same ``kind`` share a permutation.

    The permutation is reapplied until ``class_of`` gives the same result as for the original digits (cycle walking).
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    class_of: Callable[[Column], Column] = lambda digits: F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, new: F.concat_ws("", prefix, new),
    )
    return F.array_join(parts, "")


def _place(digit: Column, radix: Column | int) -> Column:
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _alphabet(symbol: Column) -> Column:
    """Return the ``start`` code point and ``size`` of the alphabet containing ``symbol``."""
    cases = " ".join(
        f"WHEN code <= {ord(last)} THEN named_struct('start', {ord(first)}, 'size', {ord(last) - ord(first) + 1})"
        for first, last in ALPHABETS
    )
    return F.call_function(
        "transform", F.array(F.ascii(symbol)), F.expr(f"code -> CASE {cases} END")
    )[0]


def _character(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _symbol_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    parts: str,
    finish: Callable[[Column], Column] = lambda value: value,
) -> Format:
    """Build a format that permutes the letters and digits in the second of the three capture groups in ``parts``."""

    def encode_symbol(symbol: Column) -> Column:
        return _let(
            _alphabet(symbol),
            lambda alphabet: _place(
                F.ascii(symbol) - alphabet["start"], alphabet["size"]
            ),
        )

    def to_mixed_radix(value: Column) -> Column:
        return F.transform(
            _extract_matches(F.regexp_extract(value, parts, 2), _PERMUTED_CHAR_PATTERN),
            encode_symbol,
        )

    def format_value(value: Column, digits: Column) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(value, parts, group) for group in (1, 2, 3)
        )
        code_points = F.zip_with(
            _extract_matches(body, _PERMUTED_CHAR_PATTERN),
            digits,
            lambda symbol, digit: _alphabet(symbol)["start"] + digit,
        )
        symbols = F.transform(code_points, _character)
        return _let(
            F.concat(
                prefix, _replace_matches(body, _PERMUTED_CHAR_PATTERN, symbols), suffix
            ),
            finish,
        )

    return Format(kind, pattern, is_valid, to_mixed_radix, format_value)


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _luhn_remainder(card: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return F.when((position % 2 == 0) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        )

    terms = F.transform(F.reverse(_extract_numbers(card, r"\d")), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def _with_luhn_digit(card: Column) -> Column:
    payload = F.left(card, F.length(card) - 1)
    return F.concat(
        payload,
        F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10).cast("string"),
    )


def _with_iban_digits(iban: Column) -> Column:
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    symbols = _extract_matches(F.concat(account, country, F.lit("00")), _SYMBOL)
    values = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, v: (acc * F.when(v < 10, 10).otherwise(100) + v) % 97,
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _iban_pattern() -> str:
    """Build a regex for IBANs written without spaces or in groups of four.

    Country-specific lengths prevent a match from consuming a trailing amount.
    """

    def build_grouped_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
        return f"(?<=(?:{countries.replace(' ', '|')})..)(?: [0-9A-Z]{{4}}){{{num_groups}}}{last_group}"

    fixed_length = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES.items()
    )
    return (
        r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|"
        + fixed_length
        + r"|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)"
    )


def _phone_pattern() -> str:
    """Build a regex for North American and international phone numbers.

    Country-specific lengths, where known, prevent a match from consuming a trailing number.
    """
    digit = r"(?:[ ().-]{0,2}\d)"
    fixed_length = (
        rf"\+(?:{codes.replace(' ', '|')}){digit}{{{length}}}"
        for length, codes in _PHONE_COUNTRIES.items()
    )
    national = rf"(?<!(?<!{_SYMBOL})\+1[ .-]?)(?:(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})"
    return "|".join([*fixed_length, national, r"\+[2-9](?:[ ()-]{0,2}\d){5,14}"])


def _ssn_places(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    return F.array(
        _place(area - 1 - (area > 666).cast("int"), 898),
        _place(group - 1, 99),
        _place(serial - 1, 9999),
    )


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _select_by_octet_width(
    octet: Column, one_digit: int, two_digits: int, three_digits: int
) -> Column:
    return (
        F.when(octet < 10, one_digit)
        .when(octet < 100, two_digits)
        .otherwise(three_digits)
    )


def _ipv4_places(value: Column) -> Column:
    return F.transform(
        _extract_numbers(value),
        lambda o: _place(
            o - _select_by_octet_width(o, 0, 10, 100),
            _select_by_octet_width(o, 10, 90, 156),
        ),
    )


def _format_ipv4(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        _extract_numbers(value),
        digits,
        lambda octet, digit: _select_by_octet_width(octet, 0, 10, 100) + digit,
    )
    return F.array_join(octets.cast("array<string>"), ".")


def date_format(pattern: str, datetime_format: str) -> Format:
    """Build a format for dates in 1900-2099 that match the regex and parse with the Spark ``datetime_format``."""
    low_radix, high_radix = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return F.datediff(F.try_to_date(value, datetime_format), F.lit(_FIRST_DAY))

    def to_mixed_radix(value: Column) -> Column:
        return _let(
            to_day_offset(value),
            lambda offset: F.array(
                _place(offset % low_radix, low_radix),
                _place(F.floor(offset / low_radix), high_radix),
            ),
        )

    def to_date(digits: Column) -> Column:
        return F.date_add(
            F.lit(_FIRST_DAY), (digits[0] + digits[1] * low_radix).cast("int")
        )

    # Only a day above 12 identifies a date as day-first, so those days must map to other days above 12.
    return Format(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, low_radix * high_radix - 1),
        to_mixed_radix,
        lambda _, digits: F.date_format(to_date(digits), datetime_format),
        lambda digits: F.dayofmonth(to_date(digits)) > 12,
    )


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_MAILBOX = r"[\p{L}\d._%+-]"

# Order matters: if several formats match at one position, the first sets the match span and the first valid one is used.
FORMATS = (
    _symbol_format(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}+@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
        lambda value: value.rlike(f"{_PERMUTED_CHAR_PATTERN}.*@"),
        parts="()(.*)(@.*)",
    ),
    _symbol_format(
        "iban",
        _iban_pattern(),
        lambda value: _with_iban_digits(value) == value,
        parts="(.{4})(.*)()",
        finish=_with_iban_digits,
    ),
    _symbol_format(
        "card",
        r"(?<!\d\.)(?:\d{14,19}|4\d{12}|(?!19|20)\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        lambda value: _luhn_remainder(value) == 0,
        parts="([12].|.)(.*)(.)",
        finish=_with_luhn_digit,
    ),
    _symbol_format(
        "phone",
        _phone_pattern(),
        lambda value: F.regexp_count(value, F.lit(r"\d")).between(8, 15),
        parts=r"(\+[17]|\+(?:35|38|42|85)\d|\+\d\d|\+\d|)(.*)()",
    ),
    Format(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _ssn_places,
        _format_ssn,
    ),
    Format(
        "ipv4",
        rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        lambda value: F.array_max(_extract_numbers(value)) <= 255,
        _ipv4_places,
        _format_ipv4,
    ),
    date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    date_format(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    date_format(r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    date_format(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    date_format(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    date_format(rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    date_format(rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
)


def _feistel(
    initial_digits: Column, radices: Column, secret: Column, backwards: bool
) -> Column:
    """Permute the digits with a Feistel network.

    Even and odd positions form the two halves; each round adds a keyed hash of one half to the other.
    """
    rounds = list(range(_FEISTEL_ROUNDS))[:: -1 if backwards else 1]

    def apply_round(digits: Column, round_index: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = F.pmod(digit - shift if backwards else digit + shift, radices[i])
            return F.when(i % 2 == round_index % 2, shifted).otherwise(digit)

        fixed_half = F.filter(digits, lambda _, i: i % 2 != round_index % 2)
        message = F.concat_ws(
            "|",
            secret,
            round_index,
            radices.cast("array<string>"),
            fixed_half.cast("array<string>"),
        )
        return _let(
            F.sha2(message, 256),
            lambda seed: F.transform(
                digits, lambda digit, i: shift_digit(seed, digit, i)
            ),
        )

    return F.aggregate(F.lit(rounds), initial_digits, apply_round)


def _case_when(cases: Sequence[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))


def _cycle_walk(
    places: Column,
    secret: Column,
    class_of: Callable[[Column], Column],
    backwards: bool,
) -> Column:
    """Reapply the permutation until the digits return to their original class, giving a permutation of each class."""

    def step(state: Column, _: Column) -> Column:
        def build_state(digits: Column) -> Column:
            return F.struct(
                digits.alias("digits"),
                (class_of(digits) == class_of(places["digit"])).alias("arrived"),
            )

        permuted = _let(
            places["radix"],
            lambda radices: _feistel(state["digits"], radices, secret, backwards),
        )
        return F.when(state["arrived"], state).otherwise(_let(permuted, build_state))

    initial_state = F.struct(
        places["digit"].alias("digits"), F.lit(False).alias("arrived")
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_CYCLE_WALK_STEPS), initial_state, step
    )["digits"]


def _find_format_index(value: Column, formats: Sequence[Format]) -> Column:
    """Return the index of the first format in which the candidate is valid, or null if there is none."""
    conditions = (
        F.when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))
        for fmt in formats
    )
    return _case_when(
        [(condition, F.lit(index)) for index, condition in enumerate(conditions)]
    )


def _pseudonym(
    value: Column,
    format_index: Column,
    secret: str,
    formats: Sequence[Format],
    backwards: bool,
) -> Column:
    def dispatch(build_expr: Callable[[Format], Column]) -> Column:
        return _case_when(
            [(format_index == i, build_expr(fmt)) for i, fmt in enumerate(formats)]
        )

    def permute(places: Column) -> Column:
        tweaked_secret = F.lit([f"{secret}|{fmt.kind}" for fmt in formats])[
            format_index
        ]
        return _cycle_walk(
            places,
            tweaked_secret,
            lambda digits: dispatch(lambda fmt: fmt.class_of(digits)),
            backwards,
        )

    digits = _let(dispatch(lambda fmt: fmt.places(value)), permute)
    return _let(digits, lambda bound: dispatch(lambda fmt: fmt.write(value, bound)))


def _split_at_candidates(text: Column, formats: Sequence[Format]) -> Column:
    """Prepend a space to the text and split it before every candidate.

    Each piece holds its ``text``, the candidate ``value`` and the candidate's format index, ``number``.
    """
    combined_pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    lookahead = f"(?<!{_SYMBOL})(?=({combined_pattern})(?:(?!{_SYMBOL})|(?=T\\d\\d:)))"

    def build_piece(part: Column, value: Column) -> Column:
        return F.struct(
            part.alias("text"),
            value.alias("value"),
            _find_format_index(value, formats).alias("number"),
        )

    def split_text(candidates: Column) -> Column:
        parts = F.split(F.concat(F.lit(" "), text), lookahead)
        return F.when(
            F.size(candidates) > 0,
            F.zip_with(parts, F.array_prepend(candidates, F.lit("")), build_piece),
        )

    return _let(
        F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(lookahead), 1)),
        split_text,
    )


def _resolve_overlaps(pieces: Column) -> Column:
    """Set ``number`` to null for each valid candidate that starts inside an earlier accepted match."""

    def step(state: Column, i: Column) -> Column:
        is_valid = pieces[i]["number"].isNotNull()
        overlaps = state["reach"] > 0
        covered_chars = F.when(
            is_valid & ~overlaps, F.length(pieces[i]["value"])
        ).otherwise(state["reach"])
        skipped = F.when(
            is_valid & overlaps, F.array_append(state["passed"], i)
        ).otherwise(state["passed"])
        remaining_chars = F.greatest(
            covered_chars - F.length(pieces[i]["text"]), F.lit(0)
        )
        return F.struct(remaining_chars.alias("reach"), skipped.alias("passed"))

    def clear_format_indices(skipped: Column) -> Column:
        return F.transform(
            pieces,
            lambda piece, i: piece.withField(
                "number", F.when(~F.array_contains(skipped, i), piece["number"])
            ),
        )

    initial_state = F.struct(
        F.lit(0).alias("reach"), F.array().cast("array<int>").alias("passed")
    )
    return _let(
        F.aggregate(F.transform(pieces, lambda _, i: i), initial_state, step)["passed"],
        clear_format_indices,
    )


def _rewrite_pii(
    documents: DataFrame, key: str, formats: Sequence[Format], backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    secret = "pseudonym-key-" + hashlib.sha256(key.encode()).hexdigest()
    text = F.col("text").cast("string")
    delimiter = temp_column_name()

    def replace_match(piece: Column, segment: Column) -> Column:
        pseudonym = _pseudonym(
            piece["value"], piece["number"], secret, formats, backwards
        )
        return F.concat(pseudonym, F.substr(segment, F.length(piece["value"]) + 1))

    def build_result(pieces: Column) -> Column:
        matches = F.filter(pieces, lambda piece: piece["number"].isNotNull())
        delimited = F.transform(
            pieces,
            lambda p: F.concat_ws(
                "", F.when(p["number"].isNotNull(), delimiter), p["text"]
            ),
        )

        def rewrite_segments(segments: Column) -> Column:
            replaced = F.zip_with(
                matches, F.slice(segments, 2, F.size(segments)), replace_match
            )
            return F.concat_ws("", F.substr(segments[0], F.lit(2)), replaced)

        rewritten = F.when(
            F.size(matches) > 0,
            _let(F.split(F.array_join(delimited, ""), delimiter), rewrite_segments),
        ).otherwise(text)
        kinds = F.transform(
            matches, lambda piece: F.lit([fmt.kind for fmt in formats])[piece["number"]]
        )
        return F.struct(
            rewritten.alias("text"), F.coalesce(kinds, F.array()).alias("kinds")
        )

    return with_struct_fields(
        documents,
        _let(
            _let(_split_at_candidates(text, formats), _resolve_overlaps), build_result
        ),
        ["text", "kinds"],
    )


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the replaced ``kinds`` in order of appearance.

    Card numbers (Luhn), IBANs (mod 97), phone numbers (length), US social security numbers and IPv4 addresses
    (ranges), dates (calendar) and the local part of email addresses are mapped to other valid values of the same
    kind. Values that fail validation are left unchanged. Separators, case, country codes, email domains and a card's
    first digit are preserved, and a value gets the same pseudonym regardless of formatting. Every match of a format
    must contain a digit or an ``@``.

    If two valid values overlap, the first is replaced; a grouped card number is never matched starting at a year.
    Dates with slashes are parsed month-first unless only day-first is valid. For countries without a fixed phone
    number length, a match also consumes any digits that directly follow it.

    Null or empty text is returned unchanged with empty ``kinds``. Text of any length is scanned in full, and
    duplicate rows produce identical results. A digest of the key appears in the query plan; redact it from logs by
    setting ``spark.sql.redaction.string.regex`` to ``pseudonym-key-\\w+``.
    """
    return _rewrite_pii(documents, key, formats, backwards=False)


def reidentify(
    documents: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize` with the same key. Restored dates may differ in padding or use full month names."""
    return _rewrite_pii(documents, key, formats, backwards=True)
