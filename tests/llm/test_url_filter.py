"""Test indexed URL rule matching against a brute-force scan of the rules. All URLs are synthetic."""

import random
import re

import duckdb
import pytest

from tallymeans.errors import BadInputError
from tallymeans.llm.queries import URL_VERDICTS_SQL, url_verdicts
from tallymeans.llm.url_filter import index_rules, apply_url_rules, parse_urls
from tallymeans.operators import joins
from tallymeans.sources.tables import create_local_df, table_path
from tests.llm.corpora import sort_rows, read_table_rows, with_conflicting_columns

EDGE_CASE_URLS = (
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com/",
        "http://a.com",
        "http://a.com?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://example.com/EN/",
        "http://badexample.com/en/",
    ),
    *(
        "http://x.www.example.com/en/#/es/",
        "http://example.com:80/en/",
        "http://İI.net/fr/\nx",
    ),
    *(
        "a?b://x.net/es/://y.com/",
        "http://x.org/a.net/es/",
        "http://x.net/es/" + "a/" * 50_000,
    ),
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, "page_id BIGINT, url STRING", rows)
    )


def make_rules_df(spark, rows):
    return create_local_df(spark, "host STRING, path STRING, verdict STRING", rows)


def test_url_verdicts_matches_reference_sql_including_edge_cases(
    spark, small_tables, tmp_path
):
    rows = read_table_rows(small_tables, "pages", "page_id", "url")
    rows += [
        *enumerate(EDGE_CASE_URLS),
        rows[0],
        (None, EDGE_CASE_URLS[7]),
        (None, None),
    ]
    path = table_path(str(tmp_path), "pages")
    pages(spark, rows).write.parquet(path)
    expected = (
        duckdb.read_parquet(f"{path}/*.parquet")
        .query("pages", URL_VERDICTS_SQL)
        .fetchall()
    )
    assert sort_rows(url_verdicts(spark, str(tmp_path))) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_indexed_wildcard_rules_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def make_random_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(1, 6)))

    def compute_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + path_prefix), action, domain + path_prefix)
            for domain, path_prefix, action in rules
            if re.fullmatch(
                rf"(.*\.)?{'.*'.join(map(re.escape, domain.split('*'))) or '.*'}", host
            )
            and re.match(".*".join(map(re.escape, path_prefix.split("*"))), path)
        ]
        return max(matching_rules)[:0:-1] if matching_rules else (None, "block")

    rules = [
        (make_random_string("aab.*"), "/" + make_random_string("aB/+*"), action)
        for action in ["allow", "block"] * 75
    ]
    rules += [("", "*/a/", "allow"), ("b.a", "", "allow")]
    urls = [
        (i, make_random_string("aab."), "/" + make_random_string("aBb/+"))
        for i in range(1500)
    ]
    pages_df = pages(spark, [(i, f"http://{host}{path}") for i, host, path in urls])
    verdicts_df = apply_url_rules(
        pages_df, make_rules_df(spark, rules), default="block"
    )
    assert sort_rows(verdicts_df) == [
        (*url, *compute_expected_verdict(*url[1:])) for url in urls
    ]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    urls_df = parse_urls(
        pages(spark, [(1, "http://shop.com/ads/"), (2, "http://shop.com/")])
    )
    rules = [
        ("shop.com", "/ads/banner", "block"),
        (None, "/x*", "block"),
        ("com", None, "allow"),
    ]
    index_df = index_rules(make_rules_df(spark, rules), urls_df).select("rule", "token")
    assert sort_rows(index_df) == [
        ("/x*", ""),
        ("com", "com"),
        ("shop.com/ads/banner", "ads"),
    ]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), make_rules_df(spark, [("a", "/", "block")])
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a/")]), make_rules_df(spark, [])
    )
    assert sort_rows(verdicts_df) == [(1, "a", "/", None, "allow")]
    with pytest.raises(BadInputError):
        apply_url_rules(pages(spark, []), make_rules_df(spark, [("a", "/", None)]))
