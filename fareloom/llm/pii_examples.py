"""Synthetic annotated sentences for training the PII detector when no labeled data is available.

Each sentence contains one value generated from a template: either PII or a similar-looking hard negative.
"""

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from fareloom.llm.pii_candidates import luhn_remainder

# Character set for each template placeholder. A trailing CHECK_DIGIT is replaced with a valid Luhn check digit.
PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}
CHECK_DIGIT = "~"

# Context placed before and after a generated value.
_NEUTRAL_PREFIXES = ("", "see ", "and then ", "it is ", "Details:\n", "as noted, ")
_SUFFIXES = ("", ".", " for now", ", or not", "\nNext", " and so on.")
_NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial: ",
    "tracking number ",
    "ticket ",
    "part ",
    "total ",
    "ref ",
)
_PHONE_PREFIXES = ("call ", "Phone: ", "tel. ", "call me on ", "fax ", "mobile number ")
_CARD_PREFIXES = ("card ", "Visa: ", "credit card number ", "debit card ")
_NATIONAL_ID_PREFIXES = ("SSN ", "ssn: ", "social security number ", "tax id ")
_SECRET_PREFIXES = (
    "password=",
    "password = '",
    'token = "',
    "api_key=",
    "secret: ",
    "pwd=",
    "auth_token=",
    "Password: ",
)
_SETTING_PREFIXES = ("Note: ", "mode=", 'name = "', "https:")

_OBFUSCATED_EMAILS = (
    "????? [at] ?????? [dot] com",
    "????.???(at)?????.org",
    "?????? at ????? dot net",
    "???[at]????[dot]co[dot]uk",
)
_CARD_NUMBERS = (
    "4##############~",
    "5### #### #### ###~",
    "4###-####-####-###~",
    "37## ###### ####~",
)
_SHORT_NUMBERS = (
    "#",
    "##",
    "#.#",
    "20##",
    "20##-0#-1#",
    "19##-20##",
    "+#.##",
    "#####",
    "#.########",
)
_MIDDLE_NUMBERS = ("#" * 10, "#" * 8, "### ### ###", "## ### ###", "#" * 9, "#" * 12)
_LONG_NUMBERS = ("0" + "#" * 15, "#### #### #### ####", "978-#-####-####-#", "#" * 20)
_DIGESTS = ("%" * 40, "%" * 32, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")
_LONG_WORDS = (
    "?" * 20,
    "K" + "?" * 25,
    "??????-????-???????-????",
    "MAX_OPEN_FILES_PER_USER",
    "-" * 30,
    "AB" * 11,
)


class ExampleTemplate(NamedTuple):
    """Value templates for one PII kind (None for negative examples), with their prefixes and suffixes."""

    kind: str | None
    templates: Sequence[str]
    leads: Sequence[str]
    tails: Sequence[str] = _SUFFIXES


EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        ["?????.##@mail#.??????.com", "???@????.org"],
        [*_NEUTRAL_PREFIXES, "email ", "write to "],
    ),
    ExampleTemplate(
        "email", _OBFUSCATED_EMAILS, [*_NEUTRAL_PREFIXES, "email ", "contact: "]
    ),
    ExampleTemplate(
        None,
        ["look at ??????.com", "hosted at ????.???.org"],
        _NEUTRAL_PREFIXES,
        [" on the dot today", " with a dot in it"],
    ),
    ExampleTemplate(
        "ip",
        ["1##.1##.##.#", "##.#.1##.##"],
        [*_NEUTRAL_PREFIXES, "ip ", "login from "],
    ),
    ExampleTemplate(
        "ip",
        [
            "2001:%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%%",
            "2a0#:%%%%::%%%",
            "fe80::%%%%:%%%%:%%",
        ],
        [*_NEUTRAL_PREFIXES, "host "],
    ),
    ExampleTemplate(
        None,
        ["1#:3#:4#", "#:##:##", "0#:2#:1#:##", "#.#.3###.##", "9##.4##.##.#"],
        [*_NEUTRAL_PREFIXES, "version "],
    ),
    ExampleTemplate(
        "card",
        [*_CARD_NUMBERS, "4###.####.####.###~"],
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    ExampleTemplate(
        "card",
        _CARD_NUMBERS,
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
        [" 12 2031 774", " 10.20.30.400 then", " 2029 311"],
    ),
    ExampleTemplate("card", _CARD_NUMBERS[:1], ["room 55-3296 ", "in 20419 "]),
    ExampleTemplate(
        "card", ["4### #### #### ####", "5###############"], _CARD_PREFIXES
    ),
    ExampleTemplate(None, _LONG_NUMBERS, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES),
    ExampleTemplate(
        "phone",
        ["+1 (###) ###-####", "+44 ## #### ####", "+49 ### #######"],
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    ExampleTemplate(
        "phone",
        ["+1 (###) ###-####", "+33 ### ### ####"],
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
        [" 9100200300400501 then"],
    ),
    ExampleTemplate(
        "phone",
        ["(###) ###-####", "###-###-####", "###.###.####", "(0##) #### ####"],
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    ExampleTemplate(
        "phone",
        ["##########", "0## #### ####", "### ### ###", "0### ######"],
        _PHONE_PREFIXES,
    ),
    ExampleTemplate(None, _MIDDLE_NUMBERS, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES),
    ExampleTemplate(None, ["###-###-####", "###-##-####"], _NON_PII_PREFIXES),
    ExampleTemplate(
        "national_id", ["###-##-####"], _NEUTRAL_PREFIXES + _NATIONAL_ID_PREFIXES
    ),
    ExampleTemplate("national_id", ["#########", "### ## ####"], _NATIONAL_ID_PREFIXES),
    ExampleTemplate(
        None, _SHORT_NUMBERS, _NEUTRAL_PREFIXES + _PHONE_PREFIXES + _CARD_PREFIXES
    ),
    ExampleTemplate(
        "secret",
        ["%" * 18, "%" * 40, "*" * 12, "*" * 32, "????##!??", "%" * 24, "^?????####"],
        _SECRET_PREFIXES,
    ),
    ExampleTemplate(
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "AIza" + "*" * 35],
        _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
    ),
    ExampleTemplate(
        None, _DIGESTS, [*_NEUTRAL_PREFIXES, "commit ", "sha256: ", "hash="]
    ),
    ExampleTemplate(None, _LONG_WORDS, [*_NEUTRAL_PREFIXES, "key "]),
    ExampleTemplate(
        None,
        ["???????", "T?????", "?????_????", "//?????.com/???", "%%%%%%"],
        _SETTING_PREFIXES,
    ),
    ExampleTemplate(
        None,
        ["required", "forgotten", "Please"],
        ["Password: ", "secret: ", "The key: "],
    ),
)


def generate_annotated_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Deterministically generate ``count`` rows of ``text`` and ``spans`` (kind, start, end)."""

    def choose(options: Column, salt: Column | str) -> Column:
        return options[
            pmod(xxhash64(lit(seed), "id", lit(salt)), size(options)).cast("int")
        ]

    alphabets = create_map(
        *(
            lit(part)
            for placeholder, alphabet in PLACEHOLDERS.items()
            for part in (placeholder, alphabet)
        )
    )
    value_chars = transform(
        split(choose(col("templates"), "template"), ""),
        lambda char, i: coalesce(
            choose(split(try_element_at(alphabets, char), ""), i), char
        ),
    )
    templates = from_json(
        lit(json.dumps([template._asdict() for template in EXAMPLE_TEMPLATES])),
        "array<struct<kind: string, templates: array<string>, leads: array<string>, tails: array<string>>>",
    )
    samples = (
        spark.range(count, numPartitions=1)
        .select("id", choose(templates, "family").alias("family"))
        .select("id", "family.*")
        .select(
            "kind",
            choose(col("leads"), "lead").alias("lead"),
            array_join(value_chars, "").alias("value"),
            choose(col("tails"), "tail").alias("tail"),
        )
    )
    check_digit = (10 - luhn_remainder(translate("value", CHECK_DIGIT, "0"))) % 10
    value = replace("value", lit(CHECK_DIGIT), check_digit.cast("string"))
    span = struct(
        "kind",
        length("lead").alias("start"),
        (length("lead") + length("value")).alias("end"),
    )
    return samples.select(
        concat("lead", value, "tail").alias("text"),
        F.filter(array(span), lambda annotation: annotation.kind.isNotNull()).alias(
            "spans"
        ),
    )
