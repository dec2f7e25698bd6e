"""Tests for URL filtering. All sites and pages are synthetic."""

import re

import pytest

from feewright.llm.queries import URL_RULES, url_verdicts
from feewright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.support import create_df
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_table_rows

RULES = [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")]


def create_pages_df(spark, rows):
    return create_df(spark, rows, "page_id long, url string, html string")


def make_canonical_link_html(url):
    return f'<html><head><LINK href="{url}" REL=Canonical></head>'


def reference_url_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        longest_rule and longest_rule.host + longest_rule.path,
        longest_rule.verdict if longest_rule else ALLOW,
    )


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://ORG/",
        "x://Ä.Example.org/en/12?a=/b#c",
    ]
    urls += [
        "http://myexample.org/es/",
        "http://example.org/ES/",
        "http://a.com:81/de/",
        "http://a.com?/de/",
    ]
    urls += [
        "\nhttp://a.com/de/\n1",
        "a?b=http://com/de/://c",
        "http://.com/fr/",
        "http://a.com/de/" + "x" * 100_000,
    ]
    rows = [(n % 7 or None, url, None) for n, url in enumerate(urls)] * 2
    verdicts_df = filter_urls(create_pages_df(spark, rows), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_rows_equal(
        verdicts_df,
        [(page_id, *reference_url_verdict(url)) for page_id, url, _ in rows],
    )


def test_block_propagates_in_both_directions_unless_alias_is_allowed(spark):
    cases = [
        ("http://a.test/", make_canonical_link_html("//bad.test/1"), BLOCK, "alias"),
        ("https://A.test:443?utm_source=feed#top", None, BLOCK, "alias"),
        (
            "http://a.test/x/y",
            "<meta http-equiv=Refresh content=\"0; URL='../'\">",
            BLOCK,
            "alias",
        ),
        ("http://a.test/?page=2", "", ALLOW, "default"),
        (
            "http://bad.test/2",
            make_canonical_link_html("http://b.test/"),
            BLOCK,
            "rule",
        ),
        ("http://b.test/", None, BLOCK, "alias"),
        (
            "http://bad.test/3",
            make_canonical_link_html("http://c.test/"),
            BLOCK,
            "rule",
        ),
        (
            "http://c.test/",
            make_canonical_link_html("http://good.test/"),
            ALLOW,
            "alias",
        ),
        ("http://good.test/", None, ALLOW, "rule"),
        (
            "http://d.test/",
            f"<!--{make_canonical_link_html('//bad.test/1')}--><body>{make_canonical_link_html('//bad.test/1')}",
            ALLOW,
            "default",
        ),
        (
            "http://e.test/",
            "<![odd "
            + make_canonical_link_html("http://[broken")
            + make_canonical_link_html("http://[broken"),
            ALLOW,
            "default",
        ),
        (None, make_canonical_link_html("http://bad.test/1"), ALLOW, "default"),
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, [(n, *case[:2]) for n, case in enumerate(cases)]), RULES
    )
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict", "decided_by"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_resolves_long_redirect_chains_cycles_and_hubs(spark):
    chain_edges = [
        (f"http://chain.test/{n}", f"http://chain.test/{(n + 1) % 60}")
        for n in range(60)
    ]
    hub_edges = [(f"http://spoke.test/{n}", "http://hub.test/") for n in range(300)]
    redirects = [
        *chain_edges,
        *hub_edges,
        ("http://chain.test/30", "http://www.bad.test/"),
        (None, "http://hub.test/"),
    ]
    rows = [(n, source, None) for n, (source, _) in enumerate(chain_edges + hub_edges)]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows),
        RULES,
        create_df(spark, redirects, "source string, target string"),
    )
    group_counts_df = (
        verdicts_df.groupBy("alias_group", "verdict").count().drop("alias_group")
    )
    assert_rows_equal(group_counts_df, [(BLOCK, 60), (ALLOW, 300)])


def test_handles_empty_inputs_and_conflicting_or_invalid_rules(spark):
    pages_df = create_pages_df(spark, [(1, "http://bad.test/", None)])
    assert filter_urls(create_pages_df(spark, []), RULES).collect() == []
    assert filter_urls(pages_df, []).first().decided_by == "default"
    assert (
        filter_urls(pages_df, [*RULES, UrlRule(ALLOW, "BAD.test")]).first().verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(pages_df, [UrlRule("deny", "bad.test")])


def test_query_matches_reference(spark, medium_data):
    expected = [
        (page["page_id"], *reference_url_verdict(page["url"]))
        for page in read_table_rows(medium_data, "pages")
    ]
    assert_rows_equal(
        url_verdicts(spark, medium_data).drop("decided_by", "alias_group"), expected
    )
