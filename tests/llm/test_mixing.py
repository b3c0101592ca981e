import random
from collections import Counter

import pytest

from tests.llm.support import make_df, read_rows, split_words, write_table
from tests.support import assert_same_rows, session_settings
from tillwatch.llm.mixing import mix, plan_mix, water_fill
from tillwatch.llm.queries import source_mix

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_reference_and_are_met_within_half_a_document(
    spark, sample, tmp_path
):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample, "documents")
    ]
    edge_cases = [
        (None, "Z"),
        ("", "Z"),
        ("a\x0bb\xa0c", None),
        ("w " * 300_000, "😀"),
        ("x y", "￿"),
        ("x", ""),
    ]
    rows += [(-n, *row) for n, row in enumerate(edge_cases, 1)]
    result = source_mix(
        spark, write_table(tmp_path, "documents", rows, SOURCE_DOCS_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.size) for row in result) == sorted(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    sources = [*sorted({row.source for row in result} - {None}), None]
    sizes = {
        source: sum(row.size for row in result if row.source == source)
        for source in sources
    }
    targets = reference_targets(
        sizes, {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}, 1.5, 2
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.repeats and 0 <= row.repeats <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize("scale", [0.3, 2.4, 5])
def test_water_fill_redistributes_until_no_source_exceeds_cap(spark, scale):
    rng = random.Random(1)
    sizes = {n: int(1.5**n) for n in range(30)}
    weights = {n: rng.randint(1, 9) for n in range(30)}
    sources_df = make_df(
        spark,
        [(n, sizes[n], weights[n]) for n in sizes],
        "source int, source_size long, weight int",
    )
    actual = dict(
        water_fill(sources_df, scale, 2.5).select("source", "target").collect()
    )
    assert actual == pytest.approx(reference_targets(sizes, weights, scale, 2.5))


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(
        spark,
        [(n, "w " * (1 + n % 7), "hot" if n % 3 else f"s{n % 5}") for n in range(900)],
        SOURCE_DOCS_SCHEMA,
    )
    weights_df = make_df(
        spark, [("hot", 9.0), *((f"s{n}", 1.0) for n in range(5))], WEIGHTS_SCHEMA
    )

    def count_sampled_ids(seed: int) -> Counter:
        return Counter(
            row.doc_id for row in mix(docs, weights_df, scale=1.4, seed=seed).collect()
        )

    baseline = count_sampled_ids(1)
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": "false"},
    ):
        assert count_sampled_ids(1) == baseline
    assert count_sampled_ids(2) != baseline and set(baseline.values()) == {1, 2}


def test_handles_edge_case_weights_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", None),
        *[(1, "c", "s")] * 2,
        (2, "d", "unlisted"),
        (3, "e", "null"),
        (4, "f", "minus"),
    ]
    weight_rows = [
        (None, 1.0),
        ("s", 1.0),
        ("s", 2.0),
        ("null", None),
        ("minus", -1.0),
        ("gone", 5.0),
    ]
    weights_df = make_df(spark, weight_rows, WEIGHTS_SCHEMA)
    docs = make_df(
        spark, rows, SOURCE_DOCS_SCHEMA, extra=("size", "weight", "repeats", "original")
    )
    assert_same_rows(
        mix(docs, weights_df, scale=9), [(*row, *["extra"] * 4) for row in rows[:3] * 2]
    )
    plan_df = (
        plan_mix(docs, weights_df)
        .filter("doc_id = 1")
        .select("size", "source_size", "target", "repeats", "weight")
    )
    assert_same_rows(plan_df, [(1, 2, 4.0, 2, "extra")] * 2)


def test_handles_empty_input(spark, tmp_path):
    assert (
        source_mix(
            spark, write_table(tmp_path, "documents", [], SOURCE_DOCS_SCHEMA)
        ).collect()
        == []
    )
