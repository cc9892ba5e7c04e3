"""Synthetic annotated sentences for training the PII model when no annotated corpus is available.

All values are generated from templates, where # is a digit, % a digit from 2 to 9, * a lowercase letter, ^ an uppercase
letter, & a hexadecimal digit, and ?? two digits chosen to make the checksum valid.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.llm.pii_candidates import passes_luhn, passes_mod_97

NUM_VARIANTS = 6


class _TemplateFamily(NamedTuple):
    """Value templates and context prefixes for one kind of PII.

    `telling` templates are PII unless they follow a non-PII prefix. `ambiguous` templates are PII only after one of
    the prefixes in `leads`.
    """

    kind: str
    telling: tuple[str, ...]
    ambiguous: tuple[str, ...]
    leads: tuple[str, ...]


_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "spelled_email",
        (
            "***** at ******* dot com",
            "****.****[at]*****[dot]org",
            "***##(at)*****.net",
            "*** [at] ****** [dot] de",
        ),
        ("******** at ******.com", "**** at ****.***"),
        ("Email me: ", "write to ", "you can contact "),
    ),
    _TemplateFamily(
        "ipv6",
        (
            "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
            "2001:&&&::&&&&:&&",
            "fe80::&&&&:&&&:&&&&",
        ),
        (),
        ("client IP ", "from host "),
    ),
    _TemplateFamily("ipv6", (), ("1#:3#:4#", "#:2#:0#", "&&:&&:&&:&&"), ()),
    _TemplateFamily(
        "card_number",
        (
            "4### #### #### ##??",
            "5###-####-####-##??",
            "4###.####.####.##??",
            "37## ###### ###??",
            "4#############??",
        ),
        ("#### #### #### ####", "################", "###############"),
        ("card number ", "Visa: ", "paid with my card ", "tarjeta "),
    ),
    _TemplateFamily(
        "local_phone",
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "(0##) #### ####",
        ),
        (
            "%#########",
            "0### ######",
            "%##-####",
            "%## %## ####",
            "0##/#######",
            "%######",
            "%###########",
        ),
        ("Phone: ", "call me on ", "Tel. ", "my mobile number is ", "Telefon "),
    ),
    _TemplateFamily(
        "national_id",
        ("%##-%#-###%", "1##-#%-%###"),
        ("#########", "### ## ####"),
        ("SSN ", "social security number: ", "tax id is ", "passport no. "),
    ),
    _TemplateFamily(
        "iban",
        (
            "DE?? #### #### #### #### ##",
            "FR?? #### #### #### #### #### ###",
            "GB??^^^^##############",
            "NO??###########",
        ),
        ("^^##^^^^########", "^^## #### #### #### #### ##"),
        ("IBAN: ", "transfer it to ", "bank account "),
    ),
    _TemplateFamily(
        "birth_date",
        (),
        (
            "19##-0%-1#",
            "200#-0%-2#",
            "1#/0%/19##",
            "%.%.19##",
            "March 1#, 19##",
            "% June 19##",
        ),
        ("born on ", "Date of birth: ", "DOB ", "geboren am "),
    ),
    _TemplateFamily(
        "address",
        (
            "%## ^***** Street",
            "%# ^**** ^*** Avenue",
            "%### ^*** Rd",
            "% ^******* Lane",
        ),
        ("%# ^****** Court", "%## ^*** Drive", "% ^**** Way"),
        ("lives at ", "Address: ", "ship it to "),
    ),
    _TemplateFamily(
        "person",
        ("Mr. ^*****", "Dr. ^*** ^******", "Mrs ^**** ^****", "Prof. ^*******"),
        (),
        ("signed by ",),
    ),
    _TemplateFamily(
        "person",
        ("^**** ^******", "^** ^***"),
        ("^*****",),
        ("My name is ", "Full name: ", "Patient name: "),
    ),
)
_NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "*** ****** ",
    "****, **** **. ",
    "Note:\n",
    "see (",
    "Dear ",
)
_NON_PII_PREFIXES = (
    "Order ",
    "invoice no. ",
    "build ",
    "ISBN ",
    "tracking code ",
    "product name: ",
    "***/",
    "total: $",
)
_NEUTRAL_SUFFIXES = ("", ". ^*** ****", " *** *****", ", ***", ")", "\n")
_UNIT_SUFFIXES = (" EUR", " bytes", " views")
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[2:],
    "*": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.hexdigits[:16],
}


def generate_synthetic_examples(
    spark: SparkSession, n_variants: int = NUM_VARIANTS
) -> DataFrame:
    """Generate `text` and its PII `spans`, with `n_variants` examples per combination of prefix and value template."""
    schema = "array<struct<kind: string, lead: string, shape: string, ends: array<string>, is_personal: boolean>>"
    templates = spark.range(n_variants).select(
        "id",
        F.inline(
            F.from_json(F.lit(json.dumps(list(_iter_sentence_templates()))), schema)
        ),
    )
    templates = templates.withColumn("seed", F.xxhash64("id", "lead", "shape"))
    examples = templates.withColumns(
        {
            "lead": _fill_placeholders(F.col("lead")),
            "value": _fill_placeholders(F.col("shape")),
            "ending": _fill_placeholders(
                F.expr("ends[cast(pmod(seed, size(ends)) as int)]")
            ),
        }
    ).withColumn("value", _with_check_digits(F.col("value")))
    span = F.expr(
        "named_struct('start', length(lead), 'end', length(lead) + length(value), 'kind', kind)"
    )
    return examples.select(
        F.concat("lead", "value", "ending").alias("text"),
        F.when(F.col("is_personal"), F.array(span)).otherwise(F.array()).alias("spans"),
    )


def _iter_sentence_templates() -> Iterator[dict]:
    for kind, distinctive, ambiguous, pii_prefixes in _TEMPLATE_FAMILIES:
        cases = (
            (pii_prefixes, distinctive + ambiguous, _NEUTRAL_SUFFIXES, True),
            (_NEUTRAL_PREFIXES, distinctive, _NEUTRAL_SUFFIXES, True),
            (_NEUTRAL_PREFIXES, ambiguous, _NEUTRAL_SUFFIXES, False),
            (_NON_PII_PREFIXES, distinctive + ambiguous, _NEUTRAL_SUFFIXES, False),
            (("about ", *pii_prefixes[:1]), ambiguous, _UNIT_SUFFIXES, False),
        )
        for prefixes, templates, suffixes, is_pii in cases:
            for prefix, template in product(prefixes, templates):
                yield {
                    "kind": kind,
                    "lead": prefix,
                    "shape": template,
                    "ends": suffixes,
                    "is_personal": is_pii,
                }


def _fill_placeholders(template: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(_PLACEHOLDER_ALPHABETS)),
        F.lit(list(_PLACEHOLDER_ALPHABETS.values())),
    )

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, symbol), symbol)
        index = F.pmod(
            F.xxhash64("seed", position), F.greatest(F.length(alphabet), F.lit(1))
        ).cast("int")
        return F.substring(alphabet, index + 1, 1)

    return F.array_join(F.transform(F.split(template, ""), sample_char), "")


def _with_check_digits(value: Column) -> Column:
    def has_valid_checksum(candidate: Column) -> Column:
        return F.when(F.col("kind") == "iban", passes_mod_97(candidate)).otherwise(
            passes_luhn(candidate)
        )

    digit_pairs = F.expr("transform(sequence(2, 98), n -> format_string('%02d', n))")
    candidates = F.transform(
        digit_pairs, lambda digits: F.replace(value, F.lit("??"), digits)
    )
    return F.when(
        value.contains("??"), F.filter(candidates, has_valid_checksum)[0]
    ).otherwise(value)
