"""Tests for URL filtering rules on synthetic URLs."""

import pyarrow as pa
import pyarrow.parquet as pq

from cartlake.llm.corpus import create_literal_df
from cartlake.llm.queries import url_filter
from cartlake.llm.statements import URL_VERDICTS_SQL
from cartlake.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tests.llm.support import assert_matches_sql, with_edge_cases, write_table
from tests.support import assert_rows_equal

HOSTS = [
    "com",
    "",
    ".com",
    "EXAMPLE.com",
    "notexample.com",
    "a.www.example.com",
    "wwww.example.com",
    "x.net",
    "É.NET",
]
HOSTS += [
    "example.com.",
    "example.com:80",
    "me@example.com",
    "a\nb.net",
    "a." * 20_000 + "net",
    "example.org",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/a?b#c",
    "?/en/",
    "#/es/",
    "/es/x://y",
    "//fr/",
    "/fr/" + "d/" * 20_000,
]


def make_pages_table(urls):
    return pa.table(
        {
            "page_id": pa.array(range(len(urls)), pa.int64()),
            "url": pa.array(urls, pa.string()),
        }
    )


def test_edge_case_urls_match_sql(spark, tmp_path):
    table = make_pages_table(
        [
            None,
            "",
            "example.com/en/",
            "://",
            *(f"http://{host}{suffix}" for host in HOSTS for suffix in URL_SUFFIXES),
        ]
    )
    result = url_filter(spark, write_table(tmp_path, with_edge_cases(table), "pages"))
    assert_matches_sql(result, URL_VERDICTS_SQL, pages=table)


def test_sample_pages_match_sql(spark, sample):
    table = pq.read_table(f"{sample}/pages.parquet")
    assert_matches_sql(url_filter(spark, sample), URL_VERDICTS_SQL, pages=table)


def test_handles_ties_partial_names_and_prefix_collisions(spark):
    rules = [("a.test", "/abc", "block"), ("b.a.test", "/a", "allow")]
    rules += [("C.test", None, "allow"), ("c.test", "", "block")]
    rules += [
        (None, "/", "block"),
        ("test", "/", None),
        *((f"{n}.invalid", "/", "block") for n in range(2000)),
    ]
    urls = [
        "x://b.a.test/abcd",
        "x://a.test/abcd",
        "x://a.test/ab",
        "x://c.test",
        "x://d.test/",
    ]
    rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
    result = apply_url_rules(
        spark.createDataFrame(make_pages_table(urls)),
        rules_df,
        default="unlisted",
        prefix_bytes=1,
    )
    assert_rows_equal(
        result.select("page_id", "rule", "verdict"),
        [
            (0, "b.a.test/a", "allow"),
            (1, "a.test/abc", "block"),
            (2, None, "unlisted"),
            (3, "c.test", "block"),
            (4, None, "unlisted"),
        ],
    )


def test_uses_default_verdict_without_rules(spark):
    result = apply_url_rules(
        spark.createDataFrame(make_pages_table(["x://a/b"])),
        create_literal_df(spark, [], RULE_SCHEMA),
        "block",
    )
    assert_rows_equal(result, [(0, "a", "/b", None, "block")])
