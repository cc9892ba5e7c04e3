"""Generate candidate PII spans from text, each with format and context features.

Generators favor recall and may overlap: one number can be a candidate phone number, card number and ID. All patterns
run in linear time and constant stack space on any input, using possessive quantifiers and leading boundary assertions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmart.llm.spans import find_matches


class CandidateGenerator(NamedTuple):
    """Rules for one kind of PII: a Java regex, a cheap `trigger` prefilter that every match contains, and a validator.

    `cues` is a regex of context keywords that precede such a value. A generator without cues needs no model: its
    matches are PII if and only if they pass validation.
    """

    kind: str
    pattern: str
    trigger: str
    is_well_formed: Callable[[Column], Column]
    cues: str | None = None


def passes_luhn(value: Column) -> Column:
    """Check whether a value has 12 to 19 digits and passes the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Check whether a value passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_DIGIT_PATTERN = "[0-9]"
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _make_regex_validator("@"),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _DIGIT_PATTERN, _has_valid_octets
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", _DIGIT_PATTERN, passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _DIGIT_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | @ )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        r"(?i)[ \[(](?:at|@)[ \])]",
        _make_regex_validator(r"(?i)[\[(]at[\])]| @ |\bdot\b"),
        "e-?mail|write|contact|reach",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+",
        ":",
        _make_regex_validator("::|(?::[^:]+){7}"),
        "ip|ipv6|host|client|address",
    ),
    CandidateGenerator(
        "card_number",
        r"(?<![0-9])(?:[0-9]{4}(?:[ .-]?[0-9]{4}){3}|[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        _DIGIT_PATTERN,
        passes_luhn,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,11}(?![0-9])",
        _DIGIT_PATTERN,
        _make_regex_validator(
            r"^(?:\(\d{2,5}\) ?\d{3,4}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4})$"
        ),
        "phone|tel|telephone|mobile|cell|fax|call|text|reach|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _DIGIT_PATTERN,
        _make_regex_validator(r"^(?!000|666)\d{3}-(?!00)\d\d-(?!0000)"),
        "ssn|social security|tax id|taxpayer|national id|passport",
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _DIGIT_PATTERN,
        passes_mod_97,
        "iban|account|transfer|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "birth_date",
        rf"\b(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}})\b",
        _DIGIT_PATTERN,
        _make_regex_validator(r"(?:19|20)\d\d"),
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    CandidateGenerator(
        "address",
        rf"\b\d{{1,5}}(?: {_NAME_PATTERN}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)\b",
        _DIGIT_PATTERN,
        _make_regex_validator("(?<!Court|Way|Drive)$"),
        "address|lives?|resides?|ship|deliver|home",
    ),
    CandidateGenerator(
        "person",
        rf"(?:\b(?:Mrs?|Ms|Dr|Prof)\.? |(?<=ame is |ame: |Dear )){_NAME_PATTERN}(?: {_NAME_PATTERN})?",
        r"M[rs]|Dr|Prof|ame[ :]|Dear",
        _make_regex_validator(r"^(?:Mrs?|Ms|Dr|Prof)\. | "),
        "(?:my|his|her|their|full|first|last) name|patient|signed",
    ),
)
PII_KINDS = [generator.kind for generator in CANDIDATE_GENERATORS]
UNAMBIGUOUS_KINDS = [
    generator.kind for generator in CANDIDATE_GENERATORS if not generator.cues
]
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, features: array<double>>>"
)

# Keywords that precede a non-PII number, and units that follow one.
_NON_PII_CUE_PATTERN = "order|invoice|version|build|isbn|sku|serial|tracking|ticket|part|total|released|published|file|product"
_UNIT_PATTERN = r"%(?!%)|€|(?:usd|eur|kg|km|ms|bytes|units|views|points)\b"


def candidates(text: Column) -> Column:
    """Return the candidate spans, each with `start`, `end`, `kind` and `features` (null for unambiguous kinds)."""
    by_trigger: dict[str, list[Column]] = {}
    for generator in CANDIDATE_GENERATORS:
        by_trigger.setdefault(generator.trigger, []).append(
            _generate_candidates(text, generator)
        )
    return F.concat(
        *(
            F.when(text.rlike(trigger), F.concat(*span_arrays)).otherwise(F.array())
            for trigger, span_arrays in by_trigger.items()
        )
    )


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    def build_candidate(match: Column) -> Column:
        features = (
            _extract_features(match, generator)
            if generator.cues
            else F.lit(None).cast("array<double>")
        )
        return F.struct(match["start"], match["end"], F.lit(generator.kind), features)

    matches = find_matches(text, generator.pattern)
    if not generator.cues:
        matches = F.filter(
            matches, lambda match: generator.is_well_formed(match["value"])
        )
    return F.transform(matches, build_candidate).cast(_CANDIDATES_SCHEMA)


def _extract_features(match: Column, generator: CandidateGenerator) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    features = (
        F.lit(PII_KINDS.index(generator.kind)),
        generator.is_well_formed(value),
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"[^\p{L}\p{N}]")),
        before.rlike(rf"(?iU)\b(?:{generator.cues})\b[^0-9\n]{{0,25}}$"),
        before.rlike(rf"(?i)\b(?:{_NON_PII_CUE_PATTERN})\b[^0-9,;\n]{{0,10}}$"),
        before.rlike(r"(?:[\w/$€]|\w[.-])\z") | after.rlike(r"^(?:\w|[./-]\d)"),
        after.rlike(f"(?i)^ ?(?:{_UNIT_PATTERN})"),
    )
    return F.array(*(feature.cast("double") for feature in features))
