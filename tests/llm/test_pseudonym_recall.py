"""Measure pseudonymisation recall per PII type, using randomly generated values embedded in text."""

import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from appgauge.llm.pseudonyms import pseudonymise
from tests.llm.support import create_documents_df, generate_text
from tests.llm.test_pseudonyms import KEY, passes_luhn
from tests.support import values

VALUES_PER_KIND = 200
CONTEXT_TEMPLATES = (
    "Write {} down.",
    "({})",
    'value="{}";',
    "first,{},last",
    "номер: {}!",
    "\t{}\n",
    "see {}.",
    "{} 24 times",
)


def fill_random_template(rng: random.Random, *templates: str) -> str:
    """Pick a random template and replace each # with a random digit and each ? with a digit from 2 to 5."""
    placeholder_digits = {"#": "0123456789", "?": "2345"}
    return "".join(
        rng.choice(placeholder_digits.get(char, char)) for char in rng.choice(templates)
    )


def card(rng):
    payload = fill_random_template(
        rng,
        "4" + "#" * 14,
        "4### #### #### ###",
        "5?##-####-####-###",
        "37## ###### ####",
        "62" + "#" * 16,
    )
    return next(
        filter(passes_luhn, (f"{payload}{check_digit}" for check_digit in range(10)))
    )


def iban(rng):
    country, account = fill_random_template(
        rng,
        "DE:" + "#" * 18,
        "DE: #### #### #### #### ##",
        "GB: WEST #### #### #### ##",
        "BE: #### #### ####",
    ).split(":")
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00".replace(" ", ""))
    )
    return f"{country}{98 - number % 97:02}{account}"


def ssn(rng):
    return fill_random_template(rng, "?##-?#-###?")


def phone(rng):
    us_templates = (
        "+1 (?##) ?##-####",
        "?##-?##-####",
        "(?##) ?##-####",
        "?##.?##.####",
    )
    return fill_random_template(
        rng,
        *us_templates,
        "+7 (?##) ###-##-##",
        "+44 (0)20 #### ####",
        "+49 30 #######",
        "+33 ? ## ## ## ##",
    )


def ip_address(rng):
    return ".".join(str(rng.randrange(256)) for _ in range(4))


def calendar_date(rng):
    day = date(1900, 1, 1) + timedelta(rng.randrange(73_049))
    padded_formats = (
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %b %Y",
    )
    return day.strftime(
        rng.choice(
            [
                *padded_formats,
                f"{day.day}.{day.month}.%Y",
                f"%b {day.day}, %Y",
                f"{day.day} %B %Y",
            ]
        )
    )


def email(rng):
    local_part = rng.choice("._-+").join(
        generate_text(
            rng.random(), 2, rng.choice(["ba ko Ri mü 7", "ба ко Ри"])
        ).split()
    )
    return f"{local_part}@{rng.choice(['example.org', 'mail.example.com'])}"


PII_GENERATORS = (card, iban, ssn, phone, ip_address, calendar_date, email)


@pytest.fixture(scope="module")
def recall(spark):
    """Return recall per PII generator.

    A value is a hit if it is fully replaced by the pseudonym it gets in isolation and the surrounding text is unchanged.
    """
    rng = random.Random(1)
    samples = [
        (generator, generator(rng), rng.choice(CONTEXT_TEMPLATES))
        for generator in PII_GENERATORS
        for _ in range(VALUES_PER_KIND)
    ]
    texts = (
        text
        for _, value, template in samples
        for text in (value, template.format(value))
    )
    result_rows = values(
        pseudonymise(create_documents_df(spark, enumerate(texts)), KEY),
        "doc_id",
        "text",
        "replacements",
    )
    hits_by_generator = defaultdict(list)
    for (generator, _, template), (_, pseudonym, _), (_, text, replacements) in zip(
        samples, result_rows[::2], result_rows[1::2]
    ):
        hits_by_generator[generator].append(
            text == template.format(pseudonym)
            and [replacement["value"] for replacement in replacements] == [pseudonym]
        )
    return {generator: mean(hits) for generator, hits in hits_by_generator.items()}


@pytest.mark.parametrize("kind", PII_GENERATORS)
def test_replaces_all_generated_pii_values(recall, kind):
    assert recall[kind] == 1
