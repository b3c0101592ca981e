"""Allow or block URLs by host and path prefix, without joining the pages to the rules.

Each URL expands to a few candidate keys: every host suffix combined with every path prefix, limited to the
lengths that occur in the rules. A Bloom filter cascade built over all candidate keys gives an exact membership
test for rule keys. A second cascade, built over the rules, identifies the block rules.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    translate,
    when,
)

from tillwatch.llm.batches import map_slices, apply_batch_udf
from tillwatch.llm.bloom_cascade import MAX_BYTES, build_cascade, is_listed

ALLOW, BLOCK = "allow", "block"
# Bounds the number of distinct rule lengths collected to the driver.
MAX_RULE_CHARS = 4096


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lowercase_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null or empty path matches every path. The longest
    rule takes precedence, with ties broken by the longer host. A rule listed as both allow and block blocks.
    Rules with no host or an unknown verdict are ignored. Both cascades are broadcast, and each may use up to
    ``max_bytes``.

    Every row is evaluated regardless of its id, including duplicates. A null URL, or one without ``://``, has an
    empty host and path. If no rule matches, the rule is null and the verdict is ``default``. Input columns are
    preserved unless they share a name with one of the four new columns. ``pages`` must be deterministic.
    """
    rules = _normalize_rules(rules)
    parsed = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    get_keys = partial(_candidate_rule_keys, *_rule_lengths(rules))

    def emit_keys(hosts: pa.Array, paths: pa.Array) -> Iterator[tuple]:
        yield (list(set().union(*map(get_keys, hosts.to_pylist(), paths.to_pylist()))),)

    rule_cascade = build_cascade(
        rules,
        map_slices(parsed.select("host", "path"), emit_keys, "key string"),
        max_bytes,
    )
    block_cascade = build_cascade(
        rules.filter(col("verdict") == BLOCK), rules, max_bytes
    )
    cascades = pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))

    def match_urls(hosts: pa.Array, paths: pa.Array) -> list[tuple]:
        rule_levels, block_levels = cascades.value
        keys_by_page = list(map(get_keys, hosts.to_pylist(), paths.to_pylist()))
        distinct_keys = list(set().union(*keys_by_page))
        matches = list(compress(distinct_keys, is_listed(rule_levels, distinct_keys)))
        verdicts = {
            key: BLOCK if blocked else ALLOW
            for key, blocked in zip(matches, is_listed(block_levels, matches))
        }
        longest_matches = (
            max(filter(verdicts.get, keys), key=len, default=None)
            for keys in keys_by_page
        )
        return [(rule, verdicts.get(rule, default)) for rule in longest_matches]

    df = parsed.withColumn(
        "rule",
        apply_batch_udf(
            match_urls, "struct<key: string, verdict: string>", "host", "path"
        ),
    )
    return df.withColumns({"rule": col("rule.key"), "verdict": col("rule.verdict")})


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, lowercase hosts, add any missing leading slash to paths and derive the ``key``."""
    host = _lowercase_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        host.alias("host"),
        path.alias("path"),
        concat(host, path).alias("key"),
        "verdict",
    )


def _rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Return the distinct host label counts and path lengths of the rules, in descending order."""
    within_limit = F.length("key") <= MAX_RULE_CHARS
    label_counts, path_lengths, oversized_count = rules.agg(
        collect_set(when(within_limit, size(split("host", r"\.")))),
        collect_set(when(within_limit, F.length("path"))),
        count_if(~within_limit),
    ).first()
    if oversized_count:
        raise ValueError(
            f"{oversized_count} rules are longer than {MAX_RULE_CHARS} characters."
        )
    return sorted(label_counts, reverse=True), sorted(path_lengths, reverse=True)


def _candidate_rule_keys(
    label_counts: list[int], path_lengths: list[int], host: str, path: str
) -> list[str]:
    """Return the rule keys that could match a URL, longest host suffix first."""
    labels = host.split(".") if host else []
    host_suffixes = (
        ".".join(labels[-count:]) for count in label_counts if count <= len(labels)
    )
    return [
        suffix + path[:length]
        for suffix in host_suffixes
        for length in path_lengths
        if length <= len(path)
    ]
