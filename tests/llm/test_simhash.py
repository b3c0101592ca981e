import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    make_df,
    lower_ascii,
    random_text,
    read_rows,
    split_words,
    write_table,
)
from tests.support import assert_same_rows
from tillwatch.llm.queries import near_copy_groups
from tillwatch.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
)


def plain_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def brute_force_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def test_fingerprints_and_groups_match_brute_force(spark, sample, tmp_path):
    long_text = random_text(1, 70_000)
    edge_cases = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "one two",
        "É b c",
        "é b c",
        "a\xa0b c d",
        "a b c d",
        "x " * 9,
    ]
    texts = [
        *edge_cases,
        long_text,
        f"{long_text} more",
        *(row["text"] for row in read_rows(sample, "documents")[:400]),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        len(texts), brute_force_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in range(len(texts))
    ]
    assert_same_rows(
        near_copy_groups(spark, write_table(tmp_path, "documents", enumerate(texts))),
        expected,
    )


@pytest.mark.parametrize(
    ("distance", "shared_blocks", "max_bucket"), [(3, 3, 24), (2, 1, 512)]
)
def test_splitting_dense_cluster_preserves_connected_components(
    spark, distance, shared_blocks, max_bucket
):
    rng = random.Random(3)
    centre, fingerprints = rng.getrandbits(64), set()
    for bit_positions, max_flips in [(range(50, 64), 9)] * 400 + [(range(64), 5)] * 400:
        fingerprints.add(
            centre
            ^ sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips))
            )
        )
    fingerprints = rng.sample(sorted(fingerprints), len(fingerprints))
    nodes_df = make_df(
        spark,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "node long, fingerprint long",
    )
    edges = find_near_duplicate_edges(
        nodes_df, distance, shared_blocks, max_bucket
    ).collect()
    expected = reference_connected_components(
        len(fingerprints), brute_force_hamming_pairs(fingerprints, distance)
    )
    assert reference_connected_components(
        len(fingerprints), edges
    ) == expected and 1 < len(set(expected)) < len(fingerprints)
    assert len(edges) < len(brute_force_hamming_pairs(fingerprints, distance))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (None, "a b c"),
        (5, None),
        (4, ""),
        (9, "other words here"),
    ]
    docs = make_df(spark, rows, extra=("fingerprint", "component_id", "doc", "place"))
    expected = [(3, "A  b c"), (4, ""), (9, "other words here")]
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, *["extra"] * 4) for row in expected]
    )


def test_handles_empty_input_and_rejects_too_small_max_bucket(spark):
    assert simhash_groups(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_bucket"):
        simhash_groups(make_df(spark, []), max_bucket=4)
