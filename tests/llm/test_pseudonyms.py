"""Test that pseudonyms are valid, key-dependent, one-to-one and reversible. All keys and PII here are synthetic."""

import re
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from appgauge.llm.pseudonyms import pseudonymise, restore
from appgauge.llm.queries import pseudonymised_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_records, values

KEY = "made-up key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        "+1 (848) 555-0173",
        "212-555-0100",
        "+12125550100",
        "+49 30 1234567",
        "+380441234567",
    ],
    "ip_address": ["192.0.2.17", "10.255.100.9"],
    "date": [
        "1984-02-29",
        "1984/02/29",
        "29.02.1984",
        "02/29/1984",
        "February 29, 1984",
        "29 February 1984",
    ],
    "email": [
        "Jane.Doe+7@mail.example.com",
        "x1@example.org",
        "Émile.müller@example.org",
    ],
}
NON_PII_NEAR_MISSES = (
    "4111111111111112 DE88370400440532013000 666-12-3456 123-00-4567 012-555-0100 256.1.1.1 1.2.3.4.5 01.2.3.4 "
    "29/02/2023 31/04/2020 13/13/2020 2/30/2020 Feb 30, 2020 "
    "2023-02-29 1899-12-31 31.04.2020 v192.0.2.17 a4111111111111111f 3.4111111111111111 12345 name@host"
)


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    samples = [
        (kind, value) for kind, examples in PII_VALUES.items() for value in examples
    ]
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"See {value}, or ({value}).")
            for doc_id, (_, value) in enumerate(samples)
        ],
    )
    pseudonymised_df = pseudonymise(docs, KEY)
    assert values(restore(pseudonymised_df, KEY), "doc_id", "text") == values(docs)
    pseudonym_by_value = {}
    for row in to_records(pseudonymised_df):
        (kind, value), pseudonym = (
            samples[row["doc_id"]],
            row["replacements"][0]["value"],
        )
        assert (
            row["text"] == f"See {pseudonym}, or ({pseudonym})."
            and row["replacements"] == [{"kind": kind, "value": pseudonym}] * 2
        )
        pseudonym_by_value[value] = pseudonym
    return pseudonym_by_value


def test_changes_every_value_and_preserves_format(pseudonyms):
    def to_format_mask(value):
        for char_range in ("0-9", "a-z", "A-Z", "à-þ", "À-Þ"):
            value = re.sub(f"[{char_range}]", char_range[0], value)
        return value

    assert all(pseudonym != value for value, pseudonym in pseudonyms.items())
    assert all(
        to_format_mask(pseudonym) == to_format_mask(value)
        for value, pseudonym in pseudonyms.items()
        if "February" not in value
    )


def test_check_digits_and_ranges_remain_valid(pseudonyms):
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][:2] == card[:2]
        for card in PII_VALUES["card"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in PII_VALUES["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        int(octet) < 256
        for value in PII_VALUES["ip_address"]
        for octet in pseudonyms[value].split(".")
    )
    assert pseudonyms["+49 30 1234567"].startswith("+49 ") and pseudonyms[
        "+380441234567"
    ].startswith("+380")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    assert (
        len(
            {
                datetime.strptime(pseudonyms[day], fmt)
                for day, fmt in zip(PII_VALUES["date"], date_formats)
            }
        )
        == 1
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        "+1" + pseudonyms["212-555-0100"].replace("-", "") == pseudonyms["+12125550100"]
    )


def test_mapping_is_a_key_dependent_permutation(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 23)
    ]
    docs = create_documents_df(spark, enumerate(addresses + dates))
    first, second = (
        [text for _, text in values(pseudonymise(docs, key), "doc_id", "text")]
        for key in (KEY, "other")
    )
    assert sorted(first[:10_000]) == addresses and len(
        set(map(date.fromisoformat, first[10_000:]))
    ) == len(dates)
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_detects_pii_adjacent_to_words_or_years(spark):
    templates = {
        "BE68 5390 0754 7034": "{} BIC GKCCBEBB",
        "AT61 1904 3002 3457 3201": "{} 2500 EUR",
        "ES91 2100 0418 4502 0005 1332": "{} EUR",
        "4111 1111 1111 1111": "since 2024 {}",
        "2221 0000 0000 0009": "{} 2027",
        "+49 30 1234567": "{} 24 hours",
        "+49 30 123 4567": "{} 24 hours",
        "+33 1 23 45 67 89": "{} 24 heures",
        "+7 (495) 123-45-67": "тел. {} 9 утра",
        "+44 (0)20 7946 0958": "({}) 2024",
        "иван@example.org": "пишите: {}.",
    }
    rows = [(0, value) for value in templates] + [
        (1, template.format(value)) for value, template in templates.items()
    ]
    texts = [
        row["text"]
        for row in to_records(pseudonymise(create_documents_df(spark, rows), KEY))
    ]
    standalone = texts[: len(templates)]
    in_context = texts[len(templates) :]
    assert not set(standalone) & set(templates)
    assert in_context == [
        template.format(pseudonym)
        for pseudonym, template in zip(standalone, templates.values())
    ]


def test_detects_cards_among_other_four_digit_groups(spark, pseudonyms):
    cards = PII_VALUES["card"][1:3]
    templates = [
        "order 4521 {0}",
        "4521 {0} {1} 0001 0002",
        "0001 " * 20_000 + "4521 " + "0001 " * 20_000 + "{1}",
    ]
    pseudonymised_df = pseudonymise(
        create_documents_df(
            spark, enumerate(template.format(*cards) for template in templates)
        ),
        KEY,
    )
    expected = [template.format(*map(pseudonyms.get, cards)) for template in templates]
    assert values(pseudonymised_df, "doc_id", "text") == list(enumerate(expected))


def test_pseudonyms_are_consistent_across_brackets_trunk_prefixes_padding_and_case(
    spark,
):
    phones = [
        "+7 (495) 123-45-67",
        "+74951234567",
        "+44 (0)20 7946 0958",
        "+442079460958",
    ]
    dates = {
        "2020-03-05": "%Y-%m-%d",
        "March 05, 2020": "%B %d, %Y",
        "5.3.2020": "%d.%m.%Y",
        "05 Mar 2020": "%d %b %Y",
    }
    docs = create_documents_df(
        spark, enumerate([*phones, "Иван.Ёж@почта.рф", "иван.ёж@почта.рф", *dates])
    )
    pseudonymised_rows = values(pseudonymise(docs, KEY), "doc_id", "text")
    texts = [text for _, text in pseudonymised_rows]
    assert [re.sub(r"\(0\)|[ ()-]", "", text) for text in texts[0:4:2]] == texts[1:4:2]
    assert texts[4].lower() == texts[5] != "иван.ёж@почта.рф"
    (day,) = {
        datetime.strptime(text, fmt) for text, fmt in zip(texts[6:], dates.values())
    }
    assert day != datetime(2020, 3, 5)
    assert (
        values(
            restore(create_documents_df(spark, pseudonymised_rows[:6]), KEY),
            "doc_id",
            "text",
        )
        == values(docs)[:6]
    )


def reference_feistel(kind, fields):
    """Encrypt `(number, domain)` fields with a Feistel network, returning one number from each domain."""
    numbers = [number - domain.start for number, domain in fields]
    tweak = sha256(KEY.encode()).hexdigest() + kind
    for round_index in range(10):
        seed = "|".join(
            map(
                str,
                [tweak, len(numbers), round_index, *numbers[1 - round_index % 2 :: 2]],
            )
        )
        for index in range(round_index % 2, len(numbers), 2):
            shift = int(sha256(f"{seed}|{index}".encode()).hexdigest()[:15], 16)
            numbers[index] = (numbers[index] + shift) % len(fields[index][1])
    return [domain[number] for number, (_, domain) in zip(numbers, fields)]


def pair_with_ranges(numbers, *ranges):
    return [
        (number, next(domain for domain in ranges if number in domain))
        for number in numbers
    ]


def plain_pseudonym(value):
    """Compute the reference pseudonym for a lowercase email address, +1 phone number, IP address or card number."""
    if "@" in value:
        char_fields = pair_with_ranges(
            map(ord, re.findall(r"[a-z\d](?=.*@)", value)),
            range(48, 58),
            range(97, 123),
        )
        encrypted_code_points = iter(reference_feistel("email", char_fields))
        return re.sub(
            r"[a-z\d](?=.*@)", lambda _: chr(next(encrypted_code_points)), value
        )
    numbers = list(map(int, re.findall(r"\d+", value)))
    if value.startswith("+1"):
        fields = [
            *pair_with_ranges(numbers[1:3], range(200), range(200, 1000)),
            (numbers[3], range(10_000)),
        ]
        return "+1 ({:03}) {:03}-{:04}".format(*reference_feistel("phone", fields))
    if "." in value:
        octets = pair_with_ranges(numbers, range(10), range(10, 100), range(100, 256))
        return ".".join(map(str, reference_feistel("ip_address", octets)))
    payload = value[:2] + "".join(
        map(
            str,
            reference_feistel(
                "card", pair_with_ranges(map(int, value[2:-1]), range(10))
            ),
        )
    )
    return next(
        filter(passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10)))
    )


def test_query_matches_reference_feistel_network(spark, sample_dir, pseudonyms):
    for value in (
        "4111111111111111",
        "+1 (848) 555-0173",
        "192.0.2.17",
        "10.255.100.9",
        "x1@example.org",
    ):
        assert pseudonyms[value] == plain_pseudonym(value)
    contact_pattern = re.compile(
        r"\+1 \(\d{3}\) \d{3}-\d{4}|(?<!\S)[a-z\d.]+@[a-z.]+com"
    )
    contacts_by_doc = {
        doc_id: contact_pattern.findall(text)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    pseudonymised_rows = values(
        pseudonymised_documents(spark, sample_dir, key=KEY), "doc_id", "text"
    )
    assert any(contacts_by_doc.values())
    assert all(
        contact_pattern.findall(text)
        == list(map(plain_pseudonym, contacts_by_doc[doc_id]))
        for doc_id, text in pseudonymised_rows
    )


def test_short_and_long_date_formats_map_to_same_date(spark):
    dates = {
        "1984-02-09": "%Y-%m-%d",
        "2/9/1984": "%m/%d/%Y",
        "Feb 9, 1984": "%b %d, %Y",
        "9 Feb 1984": "%d %b %Y",
    }
    pseudonymised_rows = values(
        pseudonymise(create_documents_df(spark, enumerate(dates)), KEY),
        "doc_id",
        "text",
    )
    (day,) = {
        datetime.strptime(text, fmt)
        for (_, text), fmt in zip(pseudonymised_rows, dates.values())
    }
    assert day != datetime(1984, 2, 9)


def test_day_first_dates_preserve_format_and_round_trip(spark):
    all_dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(73_049))
    dates = [
        day
        for day in all_dates
        if day.day > 12 and day.toordinal() % 31 == 0 or (day.month, day.day) == (2, 29)
    ]
    docs = create_documents_df(spark, enumerate(f"{day:%d/%m/%Y}" for day in dates))
    pseudonymised_rows = values(pseudonymise(docs, KEY), "doc_id", "text")
    pseudonymised_dates = [
        datetime.strptime(text, "%d/%m/%Y").date() for _, text in pseudonymised_rows
    ]
    assert (
        all(day.day > 12 for day in pseudonymised_dates)
        and sum(a == b for a, b in zip(dates, pseudonymised_dates)) < 10
    )
    assert values(
        restore(create_documents_df(spark, pseudonymised_rows), KEY), "doc_id", "text"
    ) == values(docs)


def test_near_misses_and_edge_case_rows_are_unchanged(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, NON_PII_NEAR_MISSES),
        (21, "1" * 50_000),
        (22, "a." * 50_000 + "@"),
    ]
    pseudonymised_df = pseudonymise(
        with_conflicting_columns(create_documents_df(spark, rows)), KEY
    )
    assert values(pseudonymised_df, "doc_id", "text", "replacements") == [
        (*row, []) for row in sort_rows(rows)
    ]


def test_sample_round_trips_and_plan_has_no_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    pseudonymised_df = pseudonymised_documents(spark, sample_dir, key=KEY)
    pseudonymised_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan) and KEY not in plan
    original_rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert values(restore(pseudonymised_df, KEY), "doc_id", "text") == sort_rows(
        original_rows
    )
    contacts = set(
        re.findall(
            r"\+1 \(\d+\) \d+-\d+|[\w.]+@[\w.]+com",
            " ".join(text for _, text in original_rows),
        )
    )
    assert contacts and not any(
        contact in text
        for (text,) in values(pseudonymised_df, "text")
        for contact in contacts
    )


def test_running_without_a_key_warns(spark, sample_dir):
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonymised_documents(spark, sample_dir)
