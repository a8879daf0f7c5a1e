import pytest
from pyspark.sql import functions as F

from formline.llm.bloom_cascade import build_cascade, estimate_cascade_bytes, is_listed
from formline.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from formline.llm.url_filter import UrlRule, classify_urls
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, write_corpus

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://A.Example.NET/en/x?y=/z#w": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net?q=/en/": ("example.net", "", None, "allow"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "://É.example.com/de/\n://b.org/fr/": (
        "É.example.com",
        "/de/\n://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://m.casino-win.example.org/fr/": (
        "m.casino-win.example.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    "http://me@casino-win.example.org.:80/": (
        "me@casino-win.example.org.:80",
        "/",
        None,
        "block",
    ),
    "http://roads.example.org/"
    + "a" * 50_000: ("roads.example.org", "/" + "a" * 50_000, None, "allow"),
}


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr("formline.llm.bloom_cascade._PAGE_BYTES", 100)
    universe = spark.range(6_000).selectExpr(
        "string(id) AS key", "id % 5 = 0 AS listed"
    )
    levels = build_cascade(universe, min_bits=512)
    assert len(levels) > 2 and sum(
        len(level.data) for level in levels
    ) < estimate_cascade_bytes(1_200, 4_800)
    assert universe.filter(is_listed(levels, F.col("key")) != F.col("listed")).isEmpty()
    assert not universe.filter(
        is_listed(levels[:1], F.col("key")) != F.col("listed")
    ).isEmpty()


def test_longest_rule_wins_with_block_list_fallback_and_no_joins_or_python_udfs(
    spark, tmp_path
):
    folder = write_corpus(tmp_path, pages=list(enumerate(CASES)))
    verdicts = url_verdicts(spark, folder)
    assert_same_rows(
        verdicts.drop("listed"),
        [(page_id, *case) for page_id, case in enumerate(CASES.values())],
    )
    assert_matches_sql(verdicts, URL_VERDICTS_SQL, folder)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    "limits, is_one_pass", [((), True), ((100,), True), ((100, 200), False)]
)
def test_block_list_matches_only_exact_domains_and_subdomains(
    spark, cluttered, limits, is_one_pass
):
    hosts = {
        f"{prefix}site{n}.example": n % 3 == 0 and prefix != "x"
        for n in range(300)
        for prefix in ("", "a.b.", "x")
    }
    block_list = [(f"Site{n}.example",) for n in range(0, 900, 3)] + [
        (None,),
        ("",),
        ("site0.example",),
    ]
    pages = cluttered(
        [(None, f"http://{host}/") for host in hosts] * 2, "host", "listed"
    )
    pages = pages.withColumnRenamed("text", "url")
    classified = classify_urls(
        pages, spark.createDataFrame(block_list, "domain string"), URL_RULES, *limits
    )
    assert (
        set(COLLIDING_COLUMN_NAMES) < set(classified.columns)
        and (not classified.inputFiles()) == is_one_pass
    )
    expected = [
        (host, "block" if blocked else "allow") for host, blocked in hosts.items()
    ] * 2
    assert_same_rows(classified.select("host", "verdict"), expected)


def test_very_long_hosts_are_matched_without_truncation(spark, tmp_path):
    hosts = {
        "ads." + "a." * 50_000 + "com": True,
        "b.ads." + "a." * 50_000 + "com": True,
        "a." * 50_001 + "com": False,
        "ads." * 25_000 + "@example.com": False,
        "ads-" * 25_000: False,
    }
    folder = write_corpus(
        tmp_path,
        pages=[(page_id, f"http://{host}/") for page_id, host in enumerate(hosts)],
    )
    assert_same_rows(
        url_verdicts(spark, folder).select("host", "listed"), list(hosts.items())
    )


def test_first_rule_wins_on_tie(spark):
    pages = spark.sql("SELECT 'http://a.b.example/x/y' AS url")
    empty_block_list = spark.sql("SELECT '' AS domain")
    tied = [UrlRule("allow", "b.example", "/x/"), UrlRule("block", "a.b.example", "/")]
    assert [
        classify_urls(pages, empty_block_list, rules).first().verdict
        for rules in (tied, tied[::-1])
    ] == ["allow", "block"]


def test_uses_block_list_from_corpus_folder(spark, tmp_path):
    folder = write_corpus(
        tmp_path, pages=[(0, "http://casino.example/"), (1, "http://m.quiet.example/")]
    )
    spark.sql("SELECT 'quiet.example' AS domain").write.parquet(
        f"{folder}/block_list.parquet"
    )
    assert_same_rows(
        url_verdicts(spark, folder).select("page_id", "verdict"),
        [(0, "allow"), (1, "block")],
    )
