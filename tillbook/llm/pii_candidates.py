"""Generate candidate PII spans and their features using only built-in Spark functions.

Each kind has a strict generator, whose validated matches are always treated as PII, and a loose,
high-recall generator, whose matches must be scored by a model. Generators run independently, so
their spans can overlap. The patterns never rescan a run of characters, so matching time is linear
in the text length.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.expressions import array_sum, let, running_totals

KINDS = ("email", "ip", "card", "phone")
_CONTEXT_CHARS = 40

# Context keywords that precede each PII kind or non-PII numbers, and units that follow amounts.
_PII_CONTEXT_PATTERNS = {
    "email": "mail|write|contact|reach|courriel|correo|kontakt",
    "ip": "ip|addr|host|client|login|peer",
    "card": "card|visa|master|amex|paid|carte|karte|kreditkarte|tarjeta",
    "phone": "phone|call|t[eé]l|mobil|cell|fax|ring|handy|appel|llam|m[oó]vil",
}
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|ean|serial|track|ticket|ref|version|build|id|total|sum|population|time|"
    "date|page|chapter|score|checksum|commande|facture|rechnung|bestell|pedido"
)
_UNITS_PATTERN = r"%|€|\$|eur|usd|km|kg|ms|bytes|people|units|items"
_DATE_PATTERN = (
    r"^((19|20)\d\d[-. ]?[01]\d[-. ]?[0-3]\d|[0-3]?\d[-.][0-3]?\d[-.](19|20)\d\d)( |$)"
)
_YEARS_PATTERN = r"^[12]\d{3}( ?[- ] ?[12]\d{3})+$"


class CandidateGenerator(NamedTuple):
    """A regex `pattern` that generates candidates. Strict generators filter them with `valid`.

    As a prefilter, a text is searched only if it contains one of the `marks` substrings, or a digit
    when `marks` is empty.
    """

    kind: str
    pattern: str
    marks: tuple[str, ...] = ()
    valid: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all characters except 0-9."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the trailing check digit is valid."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(12, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_CHARS = "[A-Za-z0-9-]"
_AT_PATTERN = r"(?: ?[\[(](?i:at)[\])] ?| (?:at|AT|@) )"
_DOT_PATTERN = r"(?: ?[\[(](?i:dot)[\])] ?| (?:dot|DOT) |\.)"
_OBFUSCATED_EMAIL_MARKERS = (
    "at]",
    "at)",
    "AT]",
    "AT)",
    "dot]",
    "dot)",
    " dot ",
    " DOT ",
    " @ ",
)
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:(?<!{_LOCAL_PART_CHARS})|\G){_LOCAL_PART_CHARS}++@{_DOMAIN_LABEL_CHARS}++(?:\.{_DOMAIN_LABEL_CHARS}++)++",
        ("@",),
        F.isnotnull,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", valid=_is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", valid=_is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_phone),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}{{1,64}}+{_AT_PATTERN}"
        rf"{_DOMAIN_LABEL_CHARS}{{1,63}}+(?:{_DOT_PATTERN}{_DOMAIN_LABEL_CHARS}{{1,63}}+){{1,4}}",
        _OBFUSCATED_EMAIL_MARKERS,
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])", (":",)
    ),
    CandidateGenerator(
        "card", r"(?<!\w)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\w)"
    ),
    CandidateGenerator("phone", r"(?<![\w+])\(?\d[\d ().-]{5,16}\d(?!\w)"),
)


def find_candidates(text: Column) -> Column:
    """Return an array of candidate spans (`kind`, `start`, `end`, `strict`, `features`).

    `features` is null for strict spans. Offsets are in code points, and `end` is exclusive. Null
    text yields no candidates.
    """

    def run_generators(has_digit: Column) -> Column:
        candidates = []
        for generator in CANDIDATE_GENERATORS:
            passes_prefilter = reduce(
                or_,
                [text.contains(marker) for marker in generator.marks] or [has_digit],
            )
            candidates.append(
                F.when(passes_prefilter, _find_match_spans(text, generator))
            )
        return F.flatten(F.array_compact(F.array(*candidates)))

    def add_features(span: Column) -> Column:
        features = F.when(~span["strict"], F.array(*_extract_features(span)))
        fields = ("kind", "start", "end", "strict")
        return F.struct(
            *[span[name].alias(name) for name in fields], features.alias("features")
        )

    return F.transform(let(text.rlike("[0-9]"), run_generators), add_features)


def _find_match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches with their offsets and surrounding context.

    Spark returns matches without offsets, so these are computed as running totals of the match and
    gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(generator.valid is not None).alias("strict"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running_totals(lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(F.size(matches) > 0, let(gaps, lambda g: build_spans(matches, g)))

    spans = let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)
    if generator.valid is None:
        return spans
    return F.filter(spans, lambda span: generator.valid(span["value"]))


def _extract_features(span: Column) -> list[Column]:
    """Return the span's format and context features as small non-negative integers."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    digits = extract_digits(value)
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"\w+"), 0), lambda g: F.length(g)
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)\b({keywords})\S*(\s+\S+){{0,2}}\s*$")

    format_features = [
        F.array_position(F.lit(list(KINDS)), span["kind"]),
        F.length(value),
        F.length(digits),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in (" ", "-", r"\.", ":", r"[(\[]", "[a-z]")
        ],
        F.size(group_lengths),
        F.array_max(group_lengths),
        F.element_at(group_lengths, 1),
        F.element_at(group_lengths, -1),
        F.greatest(F.ascii(digits) - ord("0"), F.lit(0)),
        F.size(F.array_distinct(F.split(digits, ""))),
        luhn_remainder(digits) == 0,
        value.contains("::"),
        value.rlike(_DATE_PATTERN) | value.rlike(_YEARS_PATTERN),
        value.rlike(r"(?i)\b(com|org|net|edu|gov|[a-z]{2})$"),
    ]
    context_features = [
        *map(is_preceded_by, _PII_CONTEXT_PATTERNS.values()),
        is_preceded_by(_NON_PII_CONTEXT_PATTERN),
        before.rlike(r"[$€#/=.,-]$"),
        after.rlike(rf"(?i)^ ?({_UNITS_PATTERN})(?![\p{{L}}%$])"),
        after.rlike(r"^[ .,:-]?\d"),
    ]
    return [feature.cast("int") for feature in format_features + context_features]
