import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import row_multiset, with_conflicting_columns
from tripflow.llm import statements
from tripflow.llm.queries import URL_RULES, url_verdicts
from tripflow.llm.url_filter import classify_urls, create_rule_table


def run_url_filter(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    return classify_urls(
        pages_df, with_conflicting_columns(create_rule_table(spark, rules)), **options
    )


def test_sample_page_verdicts_match_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    assert row_multiset(url_verdicts(spark, sample_dir)) == Counter(
        connection.sql(statements.URL_VERDICTS).fetchall()
    )


def test_parses_and_classifies_example_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        "https://WWW.Example.com/en/a?x=/y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        f"http://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(None, url) for url in expected] * 2
    assert row_multiset(run_url_filter(spark, pages, URL_RULES)) == Counter(
        (None, *expected[url]) for _, url in pages
    )


def test_nested_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "a-b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    urls = [(random_host(), random_path()) for _ in range(2000)] + [
        ("b.a", "/x")
    ] * 1000
    expected = Counter()
    for page_id, (url_host, url_path) in enumerate(urls):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{url_host}".endswith(f".{domain}") and url_path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected[page_id, url_host, url_path, rule, verdict] += 1
    pages = [(page_id, "http://" + "".join(url)) for page_id, url in enumerate(urls)]
    assert (
        row_multiset(run_url_filter(spark, pages, rules, default="block")) == expected
    )


def test_edge_case_rules_and_empty_tables(spark):
    rules = [("block", None, "/"), ("block", "", ""), ("block", "ORG", None)]
    verdicts_df = run_url_filter(spark, [(1, "http://a.org"), (2, None)], rules)
    assert row_multiset(verdicts_df, "rule", "verdict") == {
        ("org", "block"): 1,
        (None, "allow"): 1,
    }
    assert run_url_filter(spark, [], rules).count() == 0
    assert row_multiset(
        run_url_filter(spark, [(1, "http://a.org/")], []), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(Exception, match="must be allow or block"):
        run_url_filter(spark, [(1, "http://a.org/")], [("maybe", "org", "/")]).collect()
