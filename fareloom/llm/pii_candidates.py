"""Generate candidate PII spans and extract their format and context features.

Generators favor recall and run independently, so their spans can overlap. Regex quantifiers are
possessive or bounded to avoid catastrophic backtracking and deep recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fareloom.llm.expressions import between, encode_utf32, let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "secret")
CONTEXT_LENGTH = 32

# Keywords that typically precede each PII kind, and keywords that precede non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": "contact|e-?mail|mail|reach|write",
    "ip": "address|client|host|ip|ipv6|login|server",
    "card": "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa",
    "phone": "call|cell|dial|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone|whatsapp",
    "national_id": "social security|ssn|tax id|taxpayer",
    "secret": "api_?key|auth|bearer|credentials?|key|passphrase|passwd|password|pwd|secret|token",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "build|checksum|commit|date|hash|invoice|isbn|item|md5|order|part|price|ref|release|section|serial|sha1?|sha256|"
    "sku|ticket|total|tracking|version"
)
# Access key prefixes used by common services.
KEY_PREFIXES = "AIza|AKIA|ASIA|ghp_|glpat-|sk[-_]|xox[bp]-"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn checksum modulo 10, which is 0 for a valid check digit. Non-digits are ignored."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = regexp_extract_all(reverse(number), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & (
        luhn_remainder(value) == 0
    )


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex applied only to texts that match the cheaper ``trigger`` prefilter.

    A match that passes ``is_certain`` is a base span, which is redacted regardless of the model score.
    """

    kind: str
    trigger: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", is_card_number),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:] ?["']?)[!#-&*+\-./0-9?-Z^_a-z~]{6,}(?<!\.)"""
    ),
    CandidateGenerator("secret", "", r"(?<![\w-])[\w-]{20,}+"),
    CandidateGenerator(
        "email",
        r"[\[(]at[\])]| dot ",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{2,63}}+){{1,5}}",
    ),
)

_CANDIDATE_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, generator: int, is_base: boolean>>"


def _find_match_spans(generator: CandidateGenerator, text: Column) -> Column:
    """Find the leftmost non-overlapping matches. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, generator.pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(
            matches,
            F.slice(
                prefix_scan(segment_lengths, lambda total, length: total + length),
                2,
                size(matches),
            ),
            lambda value, end: struct(
                lit(generator.kind),
                end - F.length(value),
                end,
                lit(CANDIDATE_GENERATORS.index(generator)),
                generator.is_certain(value),
            ),
        )
        return _spans_or_empty(size(matches) > 0, spans)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_spans)


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans.cast(_CANDIDATE_SPANS_TYPE)).otherwise(
        array().cast(_CANDIDATE_SPANS_TYPE)
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _has_preceding_keyword(before: Column, keywords: str) -> Column:
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]{{0,16}}\z"
    )


def _features(
    span: Column, value: Column, before: Column, after: Column
) -> dict[str, Column]:
    length = F.length(value)
    return {
        **{
            f"generator_{i}": span.generator == i
            for i in range(len(CANDIDATE_GENERATORS))
        },
        "is_base": span.is_base,
        "length": length,
        "digits": _count_matches(value, "[0-9]"),
        "letter_share": _count_matches(value, "[A-Za-z]") / length,
        "capital_share": _count_matches(value, "[A-Z]") / length,
        "separators": _count_matches(value, "[^A-Za-z0-9]+"),
        "class_changes": _count_matches(
            value, "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"
        )
        / length,
        "passes_luhn": is_card_number(value),
        "has_country_code": value.startswith("+"),
        "has_brackets": value.rlike(r"[\[(]"),
        "has_key_prefix": value.rlike(f"^(?:{KEY_PREFIXES})"),
        "has_usual_groups": value.rlike(r"^\d{3}([.-])\d{2,3}\1\d{4}$|::| dot "),
        "cued": coalesce(
            *(
                when(span.kind == kind, _has_preceding_keyword(before, keywords))
                for kind, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        "counter_cued": _has_preceding_keyword(before, NEGATIVE_CONTEXT_KEYWORDS),
        "assigned": before.rlike(r"""= ?["']?\z"""),
        "joined": before.rlike(r"(?:[\w+]|\d[.,:/-])\z")
        | after.rlike(r"^(?:\w|[.,:/-]\d)"),
        "among_numbers": before.rlike(r"[\d)] \z") | after.rlike(r"^ \d"),
    }


def find_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text: kind, start, end (in code points), is_base and features."""

    def add_features(spans: Column, code_points: Column) -> Column:
        def featurize_span(span: Column) -> Column:
            context_window = struct(
                between(code_points, span.start, span.end).alias("value"),
                between(
                    code_points,
                    greatest(span.start - CONTEXT_LENGTH, lit(0)),
                    span.start,
                ).alias("before"),
                between(code_points, span.end, span.end + CONTEXT_LENGTH).alias(
                    "after"
                ),
            )
            features = let(
                context_window,
                lambda context: array(
                    *(
                        feature.cast("double")
                        for feature in _features(
                            span, context.value, context.before, context.after
                        ).values()
                    )
                ),
            )
            return span.dropFields("generator").withField("features", features)

        return transform(spans, featurize_span)

    candidates = []
    for trigger, group in groupby(
        CANDIDATE_GENERATORS, lambda generator: generator.trigger
    ):
        spans = concat(*(_find_match_spans(generator, text) for generator in group))
        candidates.append(
            _spans_or_empty(text.rlike(trigger), spans) if trigger else spans
        )
    return let(
        concat(*candidates),
        lambda spans: let(
            when(size(spans) > 0, encode_utf32(text)),
            lambda code_points: add_features(spans, code_points),
        ),
    )
