import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, sha2

from tests.llm.support import (
    make_df,
    random_text,
    read_rows,
    run_named_sql,
    write_table,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    collect_plan_metrics,
    session_settings,
)
from tillwatch.llm import exact_copies
from tillwatch.llm.digest_runs import merge_runs
from tillwatch.llm.exact_copies import group_exact_duplicates, lower_ascii
from tillwatch.llm.queries import exact_copy_groups
from tillwatch.storage.scratch import materialize


def test_duplicate_groups_match_sql_spec(spark, sample, tmp_path):
    long_text = random_text(1, 400_000)
    texts = [
        None,
        "",
        " ",
        "Ab",
        "aB",
        "ab ",
        "É",
        "é",
        "a\x00b",
        long_text,
        long_text.upper(),
        f"{long_text}.",
    ]
    rows = [*enumerate(texts, -50), (2**63 - 1, "ends"), (-(2**63), "ENDS")]
    rows += [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    data_dir = write_table(tmp_path, "documents", rows)
    assert_same_rows(
        exact_copy_groups(spark, data_dir),
        run_named_sql("exact_copy_groups", data_dir, "documents"),
    )


@pytest.mark.parametrize(("fan_in", "levels"), [(2, 4), (3, 3), (16, 1)])
def test_merge_tree_has_logarithmic_depth_and_groups_by_digest_and_content(
    spark, fan_in, levels
):
    rng = random.Random(1)
    digests = [-(2**63), 2**63 - 1, *(rng.getrandbits(64) - 2**63 for _ in range(200))]
    rows = [
        (rng.choice(digests) if n % 3 else 0, rng.choice([b"", b"one", b"other"]), n)
        for n in range(3000)
    ]
    ids_by_key = defaultdict(list)
    for digest, content, row_id in rows:
        ids_by_key[digest, content].append(row_id)
    merged_df = merge_runs(
        make_df(spark, rows, "digest long, content binary, id long").repartition(11),
        fan_in,
    )
    assert_same_rows(
        merged_df, [(*key, min(ids), len(ids)) for key, ids in ids_by_key.items()]
    )
    assert final_plan(merged_df).count("FlatMapGroupsInArrow") == levels


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_df(spark, [(n, f"text {n % 40}") for n in range(60)])
    groups_df = group_exact_duplicates(docs, digest_bits=2).drop("text_sha256")
    assert_same_rows(
        groups_df, [(n, n % 40, 2 if n % 40 < 20 else 1, n < 40) for n in range(60)]
    )


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "c"),
        (3, "c"),
        (4, "A"),
    ]
    groups_df = group_exact_duplicates(
        make_df(spark, rows, extra=("digest", "content", "keep_id", "id", "count"))
    )
    expected = [
        (1, 1, 2, True),
        (1, 1, 1, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert_same_rows(groups_df.drop("text_sha256"), expected)
    assert group_exact_duplicates(make_df(spark, [])).collect() == []


def test_lower_ascii_preserves_other_bytes_and_uses_no_python_udf(spark):
    # Synthetic test data; the last two values are deliberately invalid UTF-8.
    texts = [
        b"",
        bytes(range(128)),
        "ÀÉÎ İK Σ 😀 AZ@[".encode(),
        b"A\xff\x80Z",
        bytes(range(256)),
    ]
    docs = make_df(spark, enumerate(texts), "doc_id long, text binary")
    digests_df = docs.select(
        "doc_id", sha2(lower_ascii(col("text").cast("string")), 256)
    )
    assert_same_rows(
        digests_df,
        [(n, hashlib.sha256(text.lower()).hexdigest()) for n, text in enumerate(texts)],
    )
    assert "Python" not in final_plan(digests_df)


def test_unique_texts_are_not_shuffled(spark, tmp_path, monkeypatch):
    def materialize_with_metrics(df):
        shuffle_bytes.extend(
            collect_plan_metrics(df, "Exchange", "shuffleBytesWritten")
        )
        return materialize(df)

    texts = [random_text(n % 99, 2000) for n in range(100)]
    shuffle_bytes = []
    monkeypatch.setattr(exact_copies, "materialize", materialize_with_metrics)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        groups_df = materialize_with_metrics(
            exact_copy_groups(
                spark, write_table(tmp_path, "documents", enumerate(texts))
            )
        )
    assert_same_rows(
        groups_df.filter("group_size > 1").select("doc_id", "keep_id"),
        [(0, 99), (99, 99)],
    )
    assert sum(shuffle_bytes) < sum(map(len, texts)) / 10
