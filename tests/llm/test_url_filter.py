"""Tests that URL rules take precedence over terms and that term matching respects word boundaries."""

import itertools
import re

import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import read_table_rows
from tillbook.llm import jobs
from tillbook.llm.__main__ import main
from tillbook.llm.url_filter import UrlRule, Vocabulary, classify_urls


def collect_url_judgements(spark, urls, **kwargs):
    pages_df = table(spark, "url string", [(url,) for url in urls])
    return [row.judgement for row in classify_urls(pages_df, **kwargs).collect()]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://net/x": ("net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/en/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "HTTP://É.Example.NET/en/A?b#c": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://xxx.org/fr/#/x": ("xxx.org", "/fr/", "org/fr/", "allow"),
        "http://xxx.org/fr": ("xxx.org", "/fr", None, "block"),
        "a://b://example.com/de/": ("b:", "//example.com/de/", None, "allow"),
        "://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        result[:4]
        for result in collect_url_judgements(spark, cases, rules=jobs.URL_RULES)
    ] == list(cases.values())


def test_blocks_on_strict_term_or_combined_soft_term_weight(spark):
    cases = {
        "http://a.example/P%4Frn2": ("block", 1, 0, 0.0),
        "http://essex.example/specialist/alphabet": ("allow", 0, 0, 0.0),
        "http://casino.example/casino/casino": ("allow", 0, 3, 1.0),
        "http://free.example/live": ("allow", 0, 2, 1.0),
        "http://casino.example/?q=bonus": ("block", 0, 2, 1.5),
        "http://freecasinobonus.example/": ("block", 0, 3, 2.0),
        "http://freedomcasino.example/bonusé": ("allow", 0, 0, 0.0),
        "http://a.example/" + "pad/" * 100_000 + "warez": ("block", 1, 0, 0.0),
    }
    assert [result[3:7] for result in collect_url_judgements(spark, cases)] == list(
        cases.values()
    )


def test_overlapping_term_counts_match_brute_force_search(spark):
    terms = ["ab", "abb", "b", "ba"]
    urls = ["".join(chars) for chars in itertools.product("ab-", repeat=6)]
    compound_pattern = f"(?:{'|'.join(terms)})*"

    def count_occurrences(url):
        return sum(
            url.startswith(term, start)
            and bool(re.search(f"(^|-){compound_pattern}$", url[:start]))
            and bool(re.match(f"{compound_pattern}(-|$)", url[start + len(term) :]))
            for start in range(len(url))
            for term in terms
        )

    results = collect_url_judgements(
        spark, urls, vocabulary=Vocabulary(frozenset(terms), {})
    )
    assert [result.strict_hits for result in results] == list(
        map(count_occurrences, urls)
    )


def test_rule_tie_breaking_empty_vocabulary_and_invalid_rule(spark):
    rules = [
        UrlRule("block", "b", "/x/"),
        UrlRule("allow", "a.b", "/"),
        UrlRule("allow", "c"),
        UrlRule("block", "c"),
    ]
    results = collect_url_judgements(
        spark,
        ["x://a.b/x/", "x://c/"],
        rules=rules,
        vocabulary=Vocabulary(frozenset(), {}),
    )
    assert [result.verdict for result in results] == ["allow", "block"]
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_judgements(spark, [], rules=[UrlRule("deny", "c")])


def test_preserves_input_rows_and_columns(spark):
    pages_df = with_conflicting_columns(
        table(spark, "url string", [("u",), ("u",)]), "_found", "judgement", "host"
    )
    result_df = classify_urls(pages_df)
    assert result_df.columns == pages_df.columns
    assert [(row["_found"], row.judgement.verdict) for row in result_df.collect()] == [
        ("mine", "allow")
    ] * 2
    assert classify_urls(pages_df.limit(0)).isEmpty()


def test_cli_job_classifies_all_pages(spark, medium_dir, output_dir):
    urls_by_id = {
        page["page_id"]: page["url"] for page in read_table_rows(medium_dir, "pages")
    }
    main(["url_verdicts", "--input", medium_dir, "--save", output_dir])
    rows = spark.read.parquet(output_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls_by_id)
    assert all(f"://{row.host}{row.path}" in urls_by_id[row.page_id] for row in rows)
    assert {row.rule for row in rows} == {
        None,
        *(rule.host + rule.path for rule in jobs.URL_RULES),
    }
