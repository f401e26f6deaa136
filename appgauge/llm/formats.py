"""PII formats: how each type of value is detected, validated, parsed into fields and rendered back to text."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from appgauge.llm.corpus import let

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
# A factorisation of the 73,049 days from FIRST_DATE to LAST_DATE inclusive.
_DATE_ROWS, _DATE_COLUMNS = 17, 4297
# The first of the 49 (7 x 7) leap years in the supported date range.
_FIRST_LEAP_YEAR = 1904
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Countries whose IBANs end in a full four-character group, keyed by IBAN length.
_EVEN_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
# One- and two-digit country calling codes outside North America. All other codes have three digits.
_CALLING_CODE = r"7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Calling codes with fixed-length national numbers, keyed by that length.
_NATIONAL_LENGTHS = {
    8: "45|47|65|852",
    9: "27|31|33|34|40|41|48|61|351|375|380|420|421|998",
    10: "7|30|44|52|90|91",
}
# Character ranges permuted in email addresses: digits and lowercase Latin, Greek and Cyrillic letters, plus
# Hebrew and Arabic letters. The corresponding uppercase ranges follow.
_ALPHANUMERIC_RANGES = (
    "09",
    "az",
    "àö",
    "øþ",
    "αρ",
    "σω",
    "ая",
    "ѐџ",
    "\u05d0\u05ea",
    "\u0621\u063a",
    "\u0641\u064a",
)
_UPPER_RANGES = ("AZ", "ÀÖ", "ØÞ", "ΑΡ", "ΣΩ", "АЯ", "ЀЏ")
_CARD_PREFIX = r"(?:2[2-7]|[3-6]\d)\d{2}"
# Matches a run of four-digit groups longer than a card number, where the last group does not start a date.
EMBEDDED_CARD_PATTERN = _CARD_PREFIX + r"(?:[ -]\d{4}){4,}(?![-/]\d\d[-/])"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format whose values match `pattern` and pass `is_valid`.

    `fields` extracts the identifying parts of a value, each a `number` in the range [`low`, `low` + `size`). Any
    replacement numbers in these ranges also form a valid value, which `write` renders in the original layout.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate alternating elements of `separators` and `parts`, starting with a separator."""
    return F.array_join(
        F.zip_with(separators, parts, lambda sep, part: F.concat_ws("", sep, part)), ""
    )


def _field(number: Column, low: Column | int, size: Column | int) -> Column:
    parts = {"number": number, "low": low, "size": size}
    return F.struct(
        *(F.lit(part).cast("int").alias(name) for name, part in parts.items())
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _digit_fields(digits: Column) -> Column:
    return F.transform(_extract_all(digits, r"\d"), lambda digit: _field(digit, 0, 10))


def _concat_numbers(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), "")


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of `value` with `digits`, leaving all other characters in place."""
    prefix = F.left(
        _extract_digits(value), F.length(_extract_digits(value)) - F.length(digits)
    )
    return interleave(
        F.split(value, r"\d"), _extract_all(F.concat(prefix, digits), r"\d")
    )


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit, pos):
        return let(
            digit.cast("int") * (2 - pos % 2),
            lambda product: product - F.when(product > 9, 9).otherwise(0),
        )

    total = F.aggregate(
        F.transform(_extract_all(F.reverse(payload), r"\d"), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _card() -> PiiFormat:
    """Build the payment card format. Preserves the two-digit network prefix and recomputes the Luhn check digit."""

    def extract_payload(value):
        return F.regexp_replace(_extract_digits(value), r"\d$", "")

    return PiiFormat(
        "card",
        _CARD_PREFIX + r"(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda value: _append_luhn_digit(extract_payload(value))
        == _extract_digits(value),
        lambda value: _digit_fields(extract_payload(value).substr(3, 18)),
        lambda value, numbers: _replace_last_digits(
            value,
            _append_luhn_digit(F.concat(value.substr(1, 2), _concat_numbers(numbers))),
        ),
    )


def split_at_cards(candidate: Column) -> Column:
    """Split an `EMBEDDED_CARD_PATTERN` match around its valid card numbers, preferring the leftmost on overlap.

    Any other candidate is returned as a single-element array.
    """
    group_len = len("0000 ")
    card_len = len("0000 0000 0000 0000")

    def split_run(run: Column) -> Column:
        def slice_run(start: Column, end: Column) -> Column:
            return F.substring(run, start + 1, end - start).cast("string")

        def is_card(start: Column) -> Column:
            return let(
                slice_run(start, start + card_len),
                lambda value: value.rlike(f"^{_CARD_PREFIX}") & CARD.is_valid(value),
            )

        def append_if_disjoint(bounds: Column, start: Column) -> Column:
            return F.when(
                start >= F.element_at(bounds, -1),
                F.concat(bounds, F.array(start, start + card_len)),
            ).otherwise(bounds)

        def split_at_bounds(bounds: Column) -> Column:
            return F.transform(
                bounds,
                lambda start, i: slice_run(
                    start, F.coalesce(F.get(bounds, i + 1), F.length(run))
                ),
            )

        card_starts = F.filter(
            F.sequence(F.lit(0), F.length(run) - card_len, F.lit(group_len)), is_card
        )
        return F.aggregate(
            card_starts, F.array(F.lit(0)), append_if_disjoint, split_at_bounds
        )

    # Cast to binary so that slicing a long run does not have to scan the preceding characters.
    is_run = candidate.rlike(f"^{EMBEDDED_CARD_PATTERN}$")
    return F.when(is_run, let(candidate.cast("binary"), split_run)).otherwise(
        F.array(candidate)
    )


def _iban() -> PiiFormat:
    """Build the IBAN format. Preserves the country code and all letters, and recomputes the mod-97 check digits."""

    def with_check_digits(value):
        country = value.substr(1, 2)
        account = value.substr(5, 60)
        char_values = F.transform(
            _extract_all(F.concat(account, country), r"\w"),
            lambda char: F.conv(char, 36, 10).cast("int"),
        )
        remainder = F.aggregate(
            char_values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return F.concat(
            country, F.format_string("%02d", 98 - remainder * 100 % 97), account
        )

    # If the last group is full, only the country's IBAN length distinguishes a word such as EUR from another group.
    fixed_length = (
        rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{size // 4 - 1}}}"
        for size, codes in _EVEN_IBAN_COUNTRIES.items()
    )
    variable_length = (
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )
    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{'|'.join([*fixed_length, variable_length])})",
        lambda value: with_check_digits(value) == value,
        lambda value: _digit_fields(value.substr(5, 60)),
        lambda value, numbers: let(
            _replace_last_digits(value, _concat_numbers(numbers)), with_check_digits
        ),
    )


def _social_security_number() -> PiiFormat:
    """Build the SSN format. Valid areas are 001-899 except 666, and the group and serial must be non-zero."""

    def extract_fields(value):
        area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
        return F.array(
            _field(area - (area > 666).cast("int"), 1, 898),
            _field(group, 1, 99),
            _field(serial, 1, 9999),
        )

    return PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000"),
        extract_fields,
        lambda _, numbers: F.format_string(
            "%03d-%02d-%04d",
            numbers[0] + (numbers[0] >= 666).cast("int"),
            numbers[1],
            numbers[2],
        ),
    )


def _north_american_phone() -> PiiFormat:
    """Build the North American phone format. Area and exchange codes below 200 are valid only with a +1 prefix."""

    def extract_codes(value):
        return [
            _extract_digits(value).substr(start, 3).cast("int") for start in (-10, -7)
        ]

    def extract_fields(value):
        code_fields = (
            F.when(code >= 200, _field(code, 200, 800)).otherwise(_field(code, 0, 200))
            for code in extract_codes(value)
        )
        return F.array(*code_fields, _field(value.substr(-4, 4), 0, 10_000))

    return PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        lambda value: value.startswith("+") | (F.least(*extract_codes(value)) >= 200),
        extract_fields,
        lambda value, numbers: _replace_last_digits(
            value, F.format_string("%03d%03d%04d", numbers[0], numbers[1], numbers[2])
        ),
    )


def _international_phone() -> PiiFormat:
    """Build the +<calling code><national number> phone format. Preserves the code and any (0) trunk prefix.

    A match ends at the country's fixed length. For variable-length numbers, it ends after a group of six or more
    digits, or where a shorter group would follow one of four or more, to avoid consuming an unrelated trailing number.
    """
    first_digit = r"[ -]?(?:\(0\) ?)?+\(?\d"
    next_digit = r"(?:\)?[ -]?\d)"
    fixed_length = (
        f"(?:{codes}){first_digit}{next_digit}{{{length - 1}}}"
        for length, codes in _NATIONAL_LENGTHS.items()
    )
    trailing_digit = r"(?:(?:-|(?<!\d{4}) |(?<!\d{6}) (?=\d{4}))?\d)"
    variable_length = (
        f"(?>{_CALLING_CODE}){first_digit}{next_digit}{{5}}{trailing_digit}{{0,7}}"
    )

    def extract_national_number(value):
        return F.regexp_replace(
            _extract_digits(F.replace(value, F.lit("(0)"))), f"^(?:{_CALLING_CODE})", ""
        )

    return PiiFormat(
        "phone",
        rf"\+(?=[2-9])(?:{'|'.join([*fixed_length, variable_length])})",
        lambda _: F.lit(True),
        lambda value: _digit_fields(extract_national_number(value)),
        lambda value, numbers: _replace_last_digits(value, _concat_numbers(numbers)),
    )


def _ip_address() -> PiiFormat:
    """Build the IPv4 address format. Preserves the number of digits in each octet."""

    def to_field(octet):
        ranges = [_field(octet, 0, 10), _field(octet, 10, 90), _field(octet, 100, 156)]
        return F.element_at(F.array(*ranges), F.length(octet))

    return PiiFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: F.forall(
            _extract_all(value, r"\d+"),
            lambda octet: (octet.cast("int") < 256) & ~octet.rlike(r"^0\d"),
        ),
        lambda value: F.transform(_extract_all(value, r"\d+"), to_field),
        lambda _, numbers: F.array_join(numbers.cast("array<string>"), "."),
    )


def _date(pattern: str, *date_formats: str) -> PiiFormat:
    """Build a format for valid dates from `FIRST_DATE` to `LAST_DATE`. Pseudonyms are consistent across formats.

    The `date_formats` differ in zero padding. The output uses the first one that matches the original value.
    """

    def parse_date(value):
        return F.try_to_date(value, min(date_formats, key=len))

    def format_like(value, day):
        candidates = (
            F.when(
                F.date_format(parse_date(value), fmt) == value, F.date_format(day, fmt)
            )
            for fmt in date_formats
        )
        return F.coalesce(*candidates)

    def is_valid(value):
        return parse_date(value).between(FIRST_DATE, LAST_DATE)

    def extract_fields(value):
        offset = F.datediff(parse_date(value), F.lit(FIRST_DATE))
        return F.array(
            _field(offset % _DATE_ROWS, 0, _DATE_ROWS),
            _field(F.floor(offset / _DATE_ROWS), 0, _DATE_COLUMNS),
        )

    def render(value, numbers):
        return format_like(
            value, F.date_add(F.lit(FIRST_DATE), numbers[0] + numbers[1] * _DATE_ROWS)
        )

    return PiiFormat("date", pattern, is_valid, extract_fields, render)


def _day_first_date() -> PiiFormat:
    """Build the format for unambiguous dd/MM/yyyy dates (day > 12). Pseudonyms also have a day above 12.

    They are therefore not consistent with the same date in other formats. Leap days map to leap days.
    """
    non_leap_dates = (FIRST_DATE + timedelta(offset) for offset in range(365))
    unambiguous_days = [f"{day:%d/%m}" for day in non_leap_dates if day.day > 12]
    base_format = _date(r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy")

    def build_day_lookup():
        return F.split(F.lit(" ".join(unambiguous_days)), " ")

    def extract_fields(value):
        year = value.substr(7, 4).cast("int")
        leap_year_idx = F.floor((year - _FIRST_LEAP_YEAR) / 4)
        leap_day_fields = F.array(
            _field(leap_year_idx % 7, 0, 7), _field(F.floor(leap_year_idx / 7), 0, 7)
        )
        day_field = _field(
            F.array_position(build_day_lookup(), value.substr(1, 5)),
            1,
            len(unambiguous_days),
        )
        num_years = LAST_DATE.year - FIRST_DATE.year + 1
        return F.when(value.startswith("29/02"), leap_day_fields).otherwise(
            F.array(day_field, _field(year, FIRST_DATE.year, num_years))
        )

    def render(value, numbers):
        leap_day = F.format_string(
            "29/02/%d", _FIRST_LEAP_YEAR + 4 * (numbers[0] + 7 * numbers[1])
        )
        non_leap_day = F.format_string(
            "%s/%d", F.element_at(build_day_lookup(), numbers[0]), numbers[1]
        )
        return F.when(value.startswith("29/02"), leap_day).otherwise(non_leap_day)

    return PiiFormat(
        "date",
        r"(?:1[3-9]|[23]\d)/\d{2}/\d{4}",
        base_format.is_valid,
        extract_fields,
        render,
    )


def _email() -> PiiFormat:
    """Build the email format. Preserves the domain, and the range and case of each local-part letter or digit."""
    local_char_pattern = (
        f"[{''.join(map('-'.join, _ALPHANUMERIC_RANGES + _UPPER_RANGES))}](?=.*@)"
    )
    ranges = [
        (ord(low), ord(high) - ord(low) + 1) for low, high in _ALPHANUMERIC_RANGES
    ]
    non_ascii = r"À-ɏ\u0386-\u04ff\u05d0-\u05ea\u0621-\u064a"

    def to_field(char):
        code_point = F.ascii(F.lower(char))
        return F.coalesce(
            *(
                F.when(code_point < low + size, _field(code_point, low, size))
                for low, size in ranges
            )
        )

    def match_case(char, code_point):
        return F.format_string(
            "%c", code_point + F.ascii(char) - F.ascii(F.lower(char))
        )

    def render(value, numbers):
        return interleave(
            F.split(value, local_char_pattern),
            F.zip_with(_extract_all(value, local_char_pattern), numbers, match_case),
        )

    return PiiFormat(
        "email",
        rf"[\w{non_ascii}][\w{non_ascii}.%+-]{{0,63}}+@(?:[A-Za-z{non_ascii}\d-]{{1,63}}\.){{1,8}}[A-Za-z{non_ascii}]{{2,24}}",
        lambda _: F.lit(True),
        lambda value: F.transform(_extract_all(value, local_char_pattern), to_field),
        render,
    )


EMAIL, CARD = _email(), _card()
NUMBERS_AND_DATES = (
    CARD,
    _iban(),
    _social_security_number(),
    _north_american_phone(),
    _international_phone(),
    _ip_address(),
    _date(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    _date(r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    _date(
        r"\d{1,2}\.\d{1,2}\.\d{4}", "dd.MM.yyyy", "d.M.yyyy", "d.MM.yyyy", "dd.M.yyyy"
    ),
    _date(r"\d{1,2}/\d{1,2}/\d{4}", "MM/dd/yyyy", "M/d/yyyy", "M/dd/yyyy", "MM/d/yyyy"),
    _day_first_date(),
    _date(_MONTH + r" \d{1,2}, \d{4}", "MMMM d, yyyy", "MMMM dd, yyyy"),
    _date(r"\d{1,2} " + _MONTH + r" \d{4}", "d MMMM yyyy", "dd MMMM yyyy"),
    _date(_SHORT_MONTH + r" \d{1,2}, \d{4}", "MMM d, yyyy", "MMM dd, yyyy"),
    _date(r"\d{1,2} " + _SHORT_MONTH + r" \d{4}", "d MMM yyyy", "dd MMM yyyy"),
)
