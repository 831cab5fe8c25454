"""PII recognizers: regex patterns, validators and context words.

The patterns use possessive quantifiers and lookbehinds where plain ones would match the same text.
This keeps matching linear and avoids stack overflows on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    ``score`` is the base confidence of a valid match. A nearby context word from ``support`` raises
    it, and one from ``doubt`` lowers it. ``hint`` is a cheap prefilter pattern that must match
    every text in which ``pattern`` matches.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()
    hint: str = "[0-9@]"


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def compute_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), compute_term)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric string has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: when(
        length(_extract_digits(value)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(value)),
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_iban(value: Column) -> Column:
    compact = replace(value, lit(" "))
    return length(compact).between(15, 34) & passes_mod_97(compact)


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_NUMBER_WORDS = ("order", "invoice", "isbn", "serial", "tracking")

# These matches are reported on format alone, regardless of context words.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.85,
        support=("email", "e-mail", "contact", "mailto", "courriel", "correo"),
        doubt=("git", "ssh"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.7,
        support=("ip", "address", "host", "server", "client", "login"),
        doubt=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.75,
        _CARD_WORDS,
        _REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        0.7,
        _PHONE_WORDS,
        _REFERENCE_NUMBER_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.85,
        support=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # The rest are prone to false positives and need supporting context to reach the usual threshold.
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _make_card_validator(13, 15),
        0.4,
        _CARD_WORDS,
        _REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        0.3,
        _PHONE_WORDS,
        _REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        ("ssn", "social security"),
        _REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{24,}+",
        lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        0.3,
        support=("token", "key", "apikey", "secret", "password", "bearer"),
        doubt=("commit", "checksum", "hash"),
    ),
)
