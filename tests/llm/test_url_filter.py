import random

import pytest

from tests.llm.support import make_df, read_rows, run_named_sql, write_table
from tests.support import assert_same_rows, final_plan
from tillwatch.llm.bloom_cascade import build_cascade, is_listed
from tillwatch.llm.queries import url_verdicts
from tillwatch.llm.url_filter import apply_url_rules

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http:///org/",
    "http://org",
    "http://org/",
    "http://example.org?next=/es/",
    "HTTP://WWW.EXAMPLE.ORG/es/É#top",
    "http://É.example.org/ES/",
    "http://notexample.org/es/1",
    "http://example.org:80/es/",
    "http://example.org/en/10?go=http://a.com/de/",
    "http://a.com/de",
    "http://a.com/de/\nnext",
    "http://" + "a." * 100_000 + "com/fr/" + "x" * 500_000,
]


def test_url_verdicts_match_reference_sql(spark, sample, tmp_path):
    urls = EDGE_CASE_URLS + [row["url"] for row in read_rows(sample, "pages")]
    source_dir = write_table(tmp_path, "pages", enumerate(urls), PAGES_SCHEMA)
    result = url_verdicts(spark, source_dir)
    assert_same_rows(result, run_named_sql("url_verdicts", source_dir, "pages"))
    assert "Join" not in final_plan(result) and "Exchange" not in final_plan(result)


def test_multilevel_bloom_cascade_is_exact_and_compact(spark):
    keys = [f"host{i}.example/" for i in range(60_000)]
    listed_df = make_df(
        spark, [(key,) for key in keys[::10] + ["elsewhere/"]], "key string"
    )
    universe_df = make_df(
        spark, [(key,) for key in keys + keys[:1] * 30_000], "key string"
    )
    levels = build_cascade(listed_df, universe_df)
    assert len(levels) >= 3 and sum(bits.nbytes for bits, _ in levels) < 2 * 6000
    assert is_listed(levels, keys).tolist() == [i % 10 == 0 for i in range(len(keys))]
    assert is_listed(levels[:1], keys).sum() > 6000
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(listed_df, universe_df, max_bytes=1000)


def test_random_rules_match_brute_force(spark):
    rng = random.Random(5)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices("abcde", k=rng.randint(2, 4))
        path = rng.choices("xy/", k=rng.randint(0, 4))
        return ".".join(labels), "/" + "".join(path)

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [random_host_and_path() for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (page_id, best[0] + best[1], best[2]) if best else (page_id, None, "block")
        )
    pages_df = make_df(
        spark,
        enumerate(f"https://{host}{path}" for host, path in url_parts),
        PAGES_SCHEMA,
    )
    result = apply_url_rules(
        pages_df, make_df(spark, rules, RULES_SCHEMA), default="block"
    )
    assert_same_rows(result.select("page_id", "rule", "verdict"), expected)


def test_handles_malformed_rules_null_ids_duplicates_and_column_collisions(spark):
    rules = [
        ("A.com", None, "block"),
        ("a.com", "ok", "allow"),
        (None, "/", "block"),
        ("b.com", "/", None),
    ]
    urls = [
        (None, "http://a.com"),
        (1, "http://a.com/ok/"),
        (1, "http://a.com/ok/"),
        (2, "http://b.com/"),
    ]
    pages_df = make_df(
        spark, urls, PAGES_SCHEMA, extra=("host", "rule", "verdict", "key")
    )
    result = apply_url_rules(
        pages_df, make_df(spark, rules, RULES_SCHEMA, extra=("key",))
    )
    expected = [
        (None, "a.com", "block"),
        (1, "a.com/ok", "allow"),
        (1, "a.com/ok", "allow"),
        (2, None, "allow"),
    ]
    assert_same_rows(
        result.select("page_id", "rule", "verdict", "key"),
        [(*row, "extra") for row in expected],
    )


def test_handles_empty_inputs_and_rejects_oversized_rule(spark):
    pages_df = make_df(spark, [(1, "http://a.com/")], PAGES_SCHEMA)
    rules_df = make_df(spark, [("com", "/", "block")], RULES_SCHEMA)
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="longer than"):
        apply_url_rules(
            pages_df, make_df(spark, [("com", "/" * 5000, "block")], RULES_SCHEMA)
        )
