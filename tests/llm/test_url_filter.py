"""Tests for the glob automaton against regexes and for URL filter verdicts on hand-written cases."""

import random
import re

import pytest

from tests.llm.corpora import kept_its_own_columns, with_conflicting_columns
from wakeline.llm.queries import URL_RULES
from wakeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
)
from wakeline.sources.tables import create_literal_df


def create_urls_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url STRING")


@pytest.mark.parametrize("n_globs", [0, 1, 40, 400])
def test_finds_first_matching_glob_across_machine_word_boundaries(n_globs):
    rng = random.Random(n_globs)
    globs = [
        "".join(rng.choices("abé#*?", [4, 4, 2, 1, 2, 1], k=rng.randint(4, 9)))
        for _ in range(n_globs)
    ]
    texts = [
        "".join(rng.choices("abé#z", [4, 4, 2, 1, 1], k=rng.randint(0, 10)))
        for _ in range(1500)
    ]
    patterns = [
        re.compile(glob.replace("?", "[^#]").replace("*", "[^#]*")) for glob in globs
    ]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), None)
        for text in texts
    ]
    assert list(GlobAutomaton(globs).first_matches(texts)) == expected


def test_hosts_paths_and_verdicts_for_typical_and_edge_case_urls(spark):
    long_path = "/en/" + "x" * 50_000
    cases = [
        (
            "https://Blog.Example.NET/en/1?x=/de/#top",
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://a.net?/", "a.net", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("http://É.com/a.net/b://c.net/", "É.com", "/a.net/b://c.net/", None, ALLOW),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        ("a.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = with_conflicting_columns(
        create_urls_df(spark, [case[0] for case in cases]), "host", "verdict"
    )
    result = apply_url_rules(pages, URL_RULES).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result
    ] == cases
    assert all(map(kept_its_own_columns, result))
    assert apply_url_rules(create_urls_df(spark, []), URL_RULES).collect() == []


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule(ALLOW, "a.org/x?z"),
        UrlRule(BLOCK, "a.org/xy?"),
        UrlRule(ALLOW, "cdn*.b.org/*.gif"),
    ]
    urls = [
        "x://a.org/xyz",
        "x://a.org/x-z",
        "x://m.cdn7.b.org/i/1.gif",
        "x://cdn.c.org/.b.org/1.gif",
    ]
    verdicts = (
        apply_url_rules(create_urls_df(spark, urls), rules, default=BLOCK)
        .select("rule", "verdict")
        .collect()
    )
    assert verdicts == [
        ("a.org/xy?", BLOCK),
        ("a.org/x?z", ALLOW),
        ("cdn*.b.org/*.gif", ALLOW),
        (None, BLOCK),
    ]
