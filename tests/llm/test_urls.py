"""All URLs and pages in these tests are synthetic."""

from collections import Counter

import pytest

from costloom.errors import RejectedRowsError
from costloom.llm import queries, queries_sql, recipe
from costloom.llm.urls import extract_alias_links, apply_url_rules
from tests.llm.support import table, with_conflicting_columns
from tests.support import to_multiset, run_sql

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/de/x?q=/en/#f",
            "a.example.net",
            "/de/x",
            "net/",
            "block",
        ),
        ("http://example.net/en/", "example.net", "/en/", "example.net/en/", "allow"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (
            "http://m.example.com/de/1",
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        ("http://bare.net?x=/", "bare.net", "", None, "allow"),
        ("x://É.org/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases.append(cases[0])
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, url, None) for url, *_ in cases])
    )
    verdicts_df = apply_url_rules(
        pages_df.selectExpr("*", "1 AS verdict", "2 AS host"),
        table(spark, RULES_SCHEMA, recipe.URL_RULES),
    )
    assert to_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(spark):
    spam_url = "http://spam.net/offer"
    cases = [
        ("http://a.test/1", make_canonical_link_html(spam_url), "block", spam_url),
        ("https://A.test:443/1#top", "", "block", spam_url),
        (
            "http://b.test/2",
            '<meta http-equiv="refresh" content="0; url=//a.test/1">',
            "block",
            spam_url,
        ),
        ("http://hop0.test/", None, "block", spam_url),
        (
            "http://long.test/",
            "x" * 1_000_000 + make_canonical_link_html(spam_url),
            "block",
            spam_url,
        ),
        ("http://example.net/en/home", None, "allow", None),
        (
            "http://mirror.test/home",
            make_canonical_link_html("http://example.net/en/home"),
            "allow",
            None,
        ),
        (
            "http://thief.net/copy",
            make_canonical_link_html("http://mirror.test/home"),
            "block",
            None,
        ),
        ("http://loop.test/a", make_canonical_link_html("b"), "allow", None),
        ("http://loop.test/b", make_canonical_link_html("a"), "allow", None),
        (None, make_canonical_link_html(spam_url), "allow", None),
    ]
    hops = [f"http://hop{n}.test/" for n in range(40)] + ["http://b.test/2"]
    redirects_df = table(
        spark,
        "url string, target string",
        [*zip(hops, hops[1:]), (None, spam_url), (spam_url, None)],
    )
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
    )
    verdicts_df = apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, recipe.URL_RULES), redirects_df
    )
    assert to_multiset(verdicts_df, "url", "verdict", "blocked_alias") == Counter(
        (url, *expected) for url, _, *expected in cases
    )


def test_link_extraction_handles_markup_variants_and_ignores_comments_and_scripts(
    spark,
):
    cases = {
        "<LINK HREF='../c?a=1&amp;b=2&copy=3' REL='Canonical'/>": "http://s.test/c?a=1&b=2&copy=3",
        "<link\nrel=canonical href=/plain>": "http://s.test/plain",
        """<meta content="5;URL='next'" http-equiv=Refresh>""": "http://s.test/a/next",
        '<link rel="stylesheet" href="/style"><meta http-equiv="refresh" content="30">': None,
        f"<!-- {make_canonical_link_html('/old')} --><script>'{make_canonical_link_html('/code')}'</script>": None,
        make_canonical_link_html("http://[broken"): None,
    }
    links_df = extract_alias_links(
        table(spark, PAGES_SCHEMA, [(1, "http://s.test/a/b", html) for html in cases])
    )
    assert to_multiset(links_df.dropna(), "target") == Counter(
        (target,) for target in cases.values() if target
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert (result_df.columns, to_multiset(result_df)) == run_sql(
        sample_dir, queries_sql.URL_VERDICTS
    )


def test_accepts_empty_tables_and_rejects_rule_with_null_verdict(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    assert apply_url_rules(pages_df, table(spark, RULES_SCHEMA, [])).collect() == []
    with pytest.raises(RejectedRowsError):
        apply_url_rules(pages_df, table(spark, RULES_SCHEMA, [("net", "/", None)]))
