import re

import pyarrow.parquet as pq

from fundlake.llm import queries, url_filter
from fundlake.operators.frames import from_rows
from tests.llm.corpora import sort_rows, with_conflicting_columns

# All URLs in this module are synthetic.
BLOCKED_URL = "https://example.com/en/bad"


def make_pages_df(spark, rows):
    return from_rows(spark, rows, "url string, html string").repartition(3)


def run_url_filter(spark, urls, links=(), rules=queries.URL_RULES):
    return url_filter.classify_urls(
        with_conflicting_columns(
            make_pages_df(spark, [(url, None) for url in urls]),
            "host",
            "Verdict",
            "action",
        ),
        from_rows(spark, rules, "host string, path string, action string"),
        from_rows(spark, links, "source string, target string"),
    )


def reference_rule_match(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + prefix, action)
        for domain, prefix, action in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_sample_page_verdicts_match_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = sort_rows(
        (row["page_id"], *reference_rule_match(row["url"])) for row in rows
    )
    assert (
        sort_rows(
            queries.url_verdicts(spark, sample_dir).drop("blocked_alias").collect()
        )
        == expected
    )


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "x:///en/",
        BLOCKED_URL,
        BLOCKED_URL,
        "http://com",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/?a#b",
        "http://notexample.com/en/",
        "http://É.net/fr/\nx",
    ]
    urls += [
        "http://a.net/ES/",
        "http://a.net:80/es/",
        "http://a.net?/es/",
        "a?b://net/es/://c",
    ]
    urls += [f"http://{'a.' * 20_000}net/es/{'b' * 100_000}"]
    result_df = run_url_filter(spark, urls).select(
        "url", "host", "path", "rule", "verdict", "action"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (url, *reference_rule_match(url), "action") for url in urls
    )


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(spark):
    alias_chain = [f"http://short.org/{step * 37 % 101}" for step in range(101)]
    allowed_url = "https://www.example.com/en/mirror"
    alias_of_allowed = "http://other.org/a"
    links = [
        *zip(alias_chain, alias_chain[1:]),
        (alias_chain[50], BLOCKED_URL),
        (alias_chain[-1], alias_chain[0]),
    ]
    links += [
        (allowed_url, BLOCKED_URL),
        (alias_of_allowed, allowed_url),
        (None, BLOCKED_URL),
        ("junk", BLOCKED_URL),
    ]
    links += [
        ("http://fine.org/", "http://fine.org/home"),
        ("http://fine.org/", None),
    ] * 2
    expected_blocked = [*alias_chain, alias_of_allowed, "HTTPS://Short.org/0#top"]
    expected_allowed = [
        allowed_url,
        "http://fine.org/",
        "http://short.org/0?page=2",
        "junk",
        None,
    ]
    rows = run_url_filter(spark, expected_blocked + expected_allowed, links).collect()
    assert sort_rows(
        (row.url, row.blocked_alias) for row in rows if row.verdict == "block"
    ) == sort_rows((url, BLOCKED_URL) for url in expected_blocked)
    assert {row.url for row in rows if row.verdict == "allow"} == set(expected_allowed)


def test_block_verdict_propagates_to_thousands_of_aliases(spark):
    urls = [f"http://parked{number}.org/" for number in range(3000)]
    result_df = run_url_filter(spark, urls, [(url, BLOCKED_URL) for url in urls[:2000]])
    assert result_df.where("verdict = 'block' AND rule IS NULL").count() == 2000


def test_allow_takes_precedence_on_tie_and_invalid_rules_are_ignored(spark):
    rules = [("a.org", "/", "block"), ("A.org", "/", "allow"), ("b.org", None, "block")]
    rules += [(None, "/", "block"), ("", "", "block"), ("a.org", "/x", None)]
    result_df = run_url_filter(
        spark, ["http://a.org/x", "http://b.org", None], rules=rules
    )
    expected = [("a.org/", "allow"), ("b.org", "block"), (None, "allow")]
    assert sort_rows(result_df.select("rule", "verdict").collect()) == sort_rows(
        expected
    )


def test_extracts_canonical_and_meta_refresh_links(spark):
    target_by_html = {
        '<LINK href="/b?x=1&amp;y=2" REL="Canonical">': "http://a.org/b?x=1&y=2",
        "<base href='//cdn.org/x/'><link rel=canonical href=c />": "http://cdn.org/x/c",
        """<meta http-equiv="refresh" content="0; URL='https://b.org/'">""": "https://b.org/",
        f"<script>{'x' * 10**6}</script><!-- --><link rel=canonical href=../up>": "http://a.org/up",
    }
    html_without_aliases = [
        None,
        "",
        '<!-- <link rel="canonical" href="/no"> -->',
        '<script>write(\'<link rel="canonical" href="/no">\')</script>',
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">',
        '<link rel="canonical"><link rel="canonical" href="http://[broken">',
    ]
    rows = [
        ("http://a.org/dir/page", html)
        for html in (*target_by_html, *html_without_aliases)
    ]
    links_df = url_filter.extract_page_links(
        make_pages_df(spark, [*rows, (None, next(iter(target_by_html)))])
    )
    assert sort_rows(links_df.collect()) == sort_rows(
        (rows[0][0], target) for target in target_by_html.values()
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).collect() == []
    assert run_url_filter(spark, [BLOCKED_URL], rules=[]).first().verdict == "allow"
