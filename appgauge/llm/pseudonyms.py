"""Format-preserving pseudonyms for personal data, in SQL expressions alone.

A validated value is replaced by another valid value of its format. The replacement is a keyed permutation, so
equal values stay equal and different ones stay different, across documents and runs, without a lookup table or
a shuffle. The permutation is an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002) with SHA-256 as its round function. Whoever has the key can undo it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgauge.llm.corpus import let
from appgauge.llm.formats import (
    EMBEDDED_CARD_PATTERN,
    EMAIL,
    NUMBERS_AND_DATES,
    interleave,
    split_at_cards,
)

FEISTEL_STEPS = 10
_FORMATS = (EMAIL, *NUMBERS_AND_DATES)
# A value is not part of a longer word or dotted number, but the time of day may follow a date.
_CANDIDATE_PATTERN = (
    rf"(?<!\w)(?:{EMAIL.pattern}|(?=[\d+(A-Z])(?<!\d\.)"
    rf"(?:{EMBEDDED_CARD_PATTERN}|{'|'.join(each.pattern for each in NUMBERS_AND_DATES)})(?:(?!\w|\.\d)|(?=T\d\d:)))"
)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in `text`, and list each replacement's `kind` and new `value` in `replacements`.

    It covers payment cards, IBANs, social security and phone numbers, IPv4 addresses, dates and e-mail addresses.
    Look-alikes that fail their check, such as 30 February, stay as they are, like all other text. A null text
    stays null and has no replacements. Each row is treated on its own. A hash of the key is part of the query
    plan, so plans and event logs need the same protection as the key. A task's memory grows with its longest text.
    """
    return _replace_values(docs, key, direction=1)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Undo `pseudonymise` with the same key.

    A pseudonym such as 15 May 1950 or 12/25/1950 does not show how its date was abbreviated or padded, so that date
    comes back in the usual form. A value cannot be restored if its pseudonym reads as another value: a card that
    also passes the check together with a four-digit number before it, or a one-digit area code that becomes (0).
    """
    return _replace_values(docs, key, direction=-1)


def feistel_permute(fields: Column, tweak: Column, direction: int) -> Column:
    """Permute an array of fields, each within its range, and return the new numbers. Direction -1 is the inverse.

    The fields at even and at odd places are the two halves. Each step shifts every field of one half by a hash
    of the other half, the step and the `tweak`, which holds the key.
    """

    def shift_half(numbers, step):
        def shift(number, place, seed):
            hashed = F.sha2(F.concat_ws("|", seed, place), 256).substr(1, 15)
            moved = F.pmod(
                number + direction * F.conv(hashed, 16, 10).cast("long"),
                fields[place]["size"],
            )
            return F.when(place % 2 == step % 2, moved.cast("int")).otherwise(number)

        other_half = F.filter(numbers, lambda _, place: place % 2 != step % 2).cast(
            "array<string>"
        )
        return let(
            F.concat_ws("|", tweak, F.size(numbers), step, other_half),
            lambda seed: F.transform(
                numbers, lambda number, place: shift(number, place, seed)
            ),
        )

    steps = F.lit(list(range(FEISTEL_STEPS))[::direction])
    from_zero = F.transform(fields, lambda field: field["number"] - field["low"]).cast(
        "array<int>"
    )
    return F.zip_with(
        F.aggregate(steps, from_zero, shift_half),
        fields,
        lambda number, field: number + field["low"],
    )


def _replace_values(docs: DataFrame, key: str, direction: int) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    text, found = F.col("text"), F.col("replacements")
    candidates = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_CANDIDATE_PATTERN), 0
    )
    secret = F.sha2(F.lit(key), 256)

    def replaced_pieces(candidate: Column) -> Column:
        return F.transform(
            split_at_cards(candidate), lambda piece: _replace(piece, secret, direction)
        )

    judged = docs.withColumn("replacements", F.transform(candidates, replaced_pieces))
    written = F.transform(found, lambda pieces: F.array_join(pieces["value"], ""))
    rewritten = F.when(
        F.size(found) > 0, interleave(F.split(text, _CANDIDATE_PATTERN), written)
    ).otherwise(text)
    valid = F.filter(F.flatten(found), lambda piece: piece["kind"].isNotNull())
    return judged.withColumns({"text": rewritten, "replacements": valid})


def _replace(value: Column, secret: Column, direction: int) -> Column:
    """The `kind` and new `value` of a candidate. One that is not valid keeps its value and has no kind."""

    def as_format(number):
        def chosen(of_format):
            return F.coalesce(
                *(
                    F.when(number == place, of_format(each))
                    for place, each in enumerate(_FORMATS)
                )
            )

        kind = chosen(lambda each: F.lit(each.kind))
        permuted = let(
            chosen(lambda each: each.fields(value)),
            lambda f: feistel_permute(f, F.concat(secret, kind), direction),
        )
        written = let(
            permuted, lambda numbers: chosen(lambda each: each.write(value, numbers))
        )
        return F.struct(
            kind.alias("kind"),
            F.when(number.isNull(), value).otherwise(written).alias("value"),
        )

    fits = (
        F.when(
            value.rlike(f"^(?:{each.pattern})$"), F.when(each.is_valid(value), place)
        )
        for place, each in enumerate(_FORMATS)
    )
    return let(F.coalesce(*fits), as_format)
