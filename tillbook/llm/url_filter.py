"""Classify pages by URL alone, using explicit rules first and keyword matching as a fallback.

A single Aho-Corasick automaton matches all vocabulary terms in one pass over each URL. There is no
shuffle, so data skew across hosts does not affect performance.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.functions import unique_column_name

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
        "rejected": pa.bool_(),
    }
)


class UrlRule(NamedTuple):
    """A rule to `allow` or `block` URLs with the `path` prefix on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms. A single `strict` term blocks a URL.

    A URL is also blocked if it matches at least `least_soft_terms` distinct `soft` terms whose
    weights sum to at least `least_soft_weight`.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    least_soft_terms: int = 2
    least_soft_weight: float = 1.5


# Keywords of adult, gambling, pharma and spam sites. Lower-weight terms are also common elsewhere.
BLOCKLIST_VOCABULARY = Vocabulary(
    strict=frozenset(
        "camgirl camgirls cialis hentai porn porno viagra warez xxx".split()
    ),
    soft={
        **dict.fromkeys(
            "adult erotic escort escorts nude nudes sex webcam".split(), 1.0
        ),
        **dict.fromkeys(
            "bet bets betting casino jackpot poker roulette slots".split(), 1.0
        ),
        **dict.fromkeys("ads keygen payday pharma pills replica spam".split(), 1.0),
        **dict.fromkeys(
            "bonus cheap click farm free hot live loans track win x".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    vocabulary: Vocabulary = BLOCKLIST_VOCABULARY,
    rules: Sequence[UrlRule] = (),
    into: str = "judgement",
) -> DataFrame:
    """Add a struct column `into` with each `url`'s `verdict` (`allow` or `block`) and the reasons.

    `host` runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and `path`
    runs from there to `?` or `#`. The longest matching `rule` takes precedence, with ties going to
    the longer host and then to `block`. If no rule matches, the vocabulary determines the verdict:
    `strict_hits` and `soft_hits` count occurrences, `terms` lists the distinct matched terms, and
    `soft_weight` sums the weights of the soft ones.

    Terms are matched case-insensitively in the percent-decoded URL, and only as whole words or in
    words made up entirely of terms: `sex` matches in `/free-sex1` and `freesex`, but not `essex`.

    A null or empty URL is allowed. Its host and path are empty, as for any URL without `://`. Rows
    are classified independently and URLs are not truncated. Duplicates are preserved, and empty
    input produces empty output. Invalid UTF-8 bytes are treated as U+FFFD. An existing `into`
    column is overwritten, and all other columns pass through.
    """
    parts_col = unique_column_name("found", pages)
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parts = F.struct(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        _build_hits_udf(vocabulary)(url).alias("hits"),
    )
    host, path, hits = (F.col(parts_col)[name] for name in ("host", "path", "hits"))
    rule = _match_longest_rule(rules, host, path)
    keyword_verdict = F.when(hits["rejected"], "block").otherwise("allow")
    classification = F.struct(
        host.alias("host"),
        path.alias("path"),
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], keyword_verdict).alias("verdict"),
        *[hits[name].alias(name) for name in _HITS_TYPE.names if name != "rejected"],
    )
    return (
        pages.withColumn(parts_col, parts)
        .withColumn(into, classification)
        .drop(parts_col)
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def get_precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for verdict, domain, prefix in sorted(rules, key=get_precedence, reverse=True):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict!r}")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            prefix
        )
        rule_struct = F.struct(
            F.lit(domain + prefix).alias("name"), F.lit(verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def _build_hits_udf(vocabulary: Vocabulary):
    @F.arrow_udf(from_arrow_type(_HITS_TYPE))
    def vocabulary_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in {*vocabulary.strict, *vocabulary.soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = (
                _find_whole_word_matches(automaton, unquote(url).lower())
                for url in urls.to_pylist()
            )
            yield pa.array(
                [_score_terms(terms, vocabulary) for terms in matches], _HITS_TYPE
            )

    return vocabulary_hits


def _find_whole_word_matches(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return matches that reach a word boundary on both sides, directly or via adjacent terms."""

    def is_inside_word(position: int) -> bool:
        return 0 < position < len(url) and url[position - 1 : position + 1].isalpha()

    matches = automaton.iter(url) if len(automaton) else ()
    left_anchored, ends = [], set()
    for last_index, term in matches:
        if (start := last_index + 1 - len(term)) in ends or not is_inside_word(start):
            left_anchored.append((start, last_index + 1, term))
            ends.add(last_index + 1)
    terms, starts = [], set()
    for start, end, term in reversed(left_anchored):
        if end in starts or not is_inside_word(end):
            terms.append(term)
            starts.add(start)
    return terms


def _score_terms(terms: list[str], vocabulary: Vocabulary) -> tuple:
    strict_hits = sum(term in vocabulary.strict for term in terms)
    distinct_terms = sorted(set(terms))
    weights = [
        vocabulary.soft[term]
        for term in distinct_terms
        if term not in vocabulary.strict
    ]
    has_min_terms = len(weights) >= vocabulary.least_soft_terms
    rejected = strict_hits > 0 or (
        has_min_terms and sum(weights) >= vocabulary.least_soft_weight
    )
    return (
        strict_hits,
        len(terms) - strict_hits,
        float(sum(weights)),
        distinct_terms,
        rejected,
    )
