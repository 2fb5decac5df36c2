"""Test that URL filtering applies explicit rules first, then falls back to the path template's label purity."""

import pytest

from shelfcensus.llm.queries import URL_RULES
from shelfcensus.llm.url_filter import Rule, TreeSettings, apply_rules, judge_urls
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows

# All hosts and paths in this module are synthetic.
SITE = "https://shop.example.org"


def make_pages_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


def labels(spark, rows):
    return table(spark, "url string, bad boolean", rows)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://WWW.Example.com/en/a?b/#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("ftp://net/es/\nx#/fr/", "net", "/es/\nx", "net/es/", "block"),
        ("a?b://É.net/fr/c://d", "É.net", "/fr/c://d", "net/fr/", "block"),
        *((url, "", "", None, None) for url in ("example.com/en/", "://", "", None)),
    ]
    assert_rows(
        apply_rules(make_pages_df(spark, [row[0] for row in expected]), URL_RULES),
        expected,
    )


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "org", "/")]
    assert (
        apply_rules(make_pages_df(spark, [f"{SITE}/"]), rules).first().verdict
        == "block"
    )


@pytest.fixture(scope="module")
def judged(spark):
    section_labels = {
        "tag": True,
        "search": True,
        "news": False,
        "blog": False,
        "unseen": None,
    }
    urls = [
        f"{SITE}/{section}/{n}.html" for section in section_labels for n in range(60)
    ]
    urls += [
        f"{SITE}/user/{name}/{leaf}"
        for name in generate_text(1, 40, 10**6).split()
        for leaf in ("posts", "login")
    ]
    labelled_urls = [
        (url, section_labels.get(url.split("/")[3], url.endswith("login")))
        for url in urls[::3]
    ]
    urls += [f"{SITE}/f/0a1b2c3d4e5f", f"{SITE}/tag/9"]
    other_host_urls = [
        "http://other.example.org/tag/1.html",
        "http://one.example.org/x",
    ]
    labelled_urls.append(("http://one.example.org/x", True))
    rules = [Rule("allow", "example.org", "/tag/7")]
    return {
        row.url: row
        for row in judge_urls(
            make_pages_df(spark, urls + other_host_urls),
            labels(spark, labelled_urls),
            rules,
        ).collect()
    }


def test_similar_branches_share_template_and_unlabelled_pages_inherit_verdict(judged):
    def get_template_and_verdict(section):
        return tuple(
            judged[f"{SITE}/{section}/1.html"][name] for name in ("template", "verdict")
        )

    assert (
        get_template_and_verdict("tag")
        == get_template_and_verdict("search")
        == ("/{worse}/{n}.html", "block")
    )
    assert (
        get_template_and_verdict("news")
        == get_template_and_verdict("blog")
        == ("/{better}/{n}.html", "allow")
    )
    assert get_template_and_verdict("unseen") == ("/unseen/{n}.html", "allow")


def test_tree_splits_below_wildcard_nodes(judged):
    leaves = {
        (url.rpartition("/")[2], row.template, row.verdict)
        for url, row in judged.items()
        if "/user/" in url
    }
    assert leaves == {
        ("login", "/*/*/{worse}", "block"),
        ("posts", "/*/*/{better}", "allow"),
    }


def test_allows_urls_with_rule_override_different_host_or_too_few_labels(judged):
    for url in (
        f"{SITE}/tag/7.html",
        "http://other.example.org/tag/1.html",
        "http://one.example.org/x",
    ):
        assert judged[url].verdict == "allow"


def test_handles_edge_case_duplicate_and_long_urls(spark):
    deep_url = SITE + "/a" * 50_000
    result_df = judge_urls(
        make_pages_df(spark, [None, None, "", deep_url, deep_url, f"{deep_url}/b"]),
        labels(spark, [(None, False), (deep_url, None), *[(deep_url, True)] * 9]),
        settings=TreeSettings(min_urls=1, depth=2),
    )
    path = deep_url.removeprefix(SITE)
    expected = [("/", "allow")] * 3 + [(path, "block")] * 2 + [(f"{path}/b", "allow")]
    assert_rows(result_df.select("template", "verdict"), expected)


def test_empty_tables(spark):
    assert_rows(judge_urls(make_pages_df(spark, []), labels(spark, [])), [])


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    result_columns = ["host", "path", "rule", "template", "purity", "verdict"]
    result_df = judge_urls(
        add_colliding_columns(make_pages_df(spark, [SITE]), *result_columns),
        add_colliding_columns(labels(spark, []), *result_columns),
    )
    assert_colliding_columns_preserved(result_df)
    assert_rows(
        result_df.select(result_columns),
        [("shop.example.org", "", None, "/", 0.0, "allow")],
    )
