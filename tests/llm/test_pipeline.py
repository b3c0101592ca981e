import hashlib
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import make_df, random_text, read_rows, split_words, write_table
from tests.support import assert_same_rows
from tillwatch.llm.queries import read_corpus
from tillwatch.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_transforms_previous_stage_output(spark, sample):
    stage_dfs = [read_corpus(spark, sample)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, cleaned, deduped, mixed, encoded = (df.collect() for df in stage_dfs)

    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    label_counts = Counter(labels.values())
    filtered_counts = Counter(labels.get(row.doc_id) for row in filtered)
    assert (
        set(filtered) < set(raw)
        and filtered_counts[1] >= 0.98 * label_counts[1]
        and filtered_counts[0] <= 0.1 * label_counts[0]
    )

    def max_line_doc_frequency(rows: list) -> int:
        return max(
            Counter(
                line for row in rows for line in set(row.text.split("\n")) if line
            ).values()
        )

    assert len(cleaned) == len(filtered) and max_line_doc_frequency(
        cleaned
    ) < 5 <= max_line_doc_frequency(filtered)
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert set(deduped) < set(cleaned) and len({row.text for row in deduped}) == len(
        deduped
    )

    def count_words(rows: list) -> int:
        return sum(len(split_words(row.text)) for row in rows)

    assert set(mixed) <= set(deduped) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(1.5 * count_words(deduped), rel=0.02)
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in encoded], digests)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_classifier", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("source_mixing", [None, None, 3, 3, 3, 3, 4]),
        ("sentencepiece", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(
    spark, tmp_path, name, kept_ids
):
    rows = [
        (None, "No id", None, "a", None),
        (1, None, None, None, None),
        (2, "", "en", None, 0),
    ]
    rows += [
        *[(3, "Twice", "en", "a", 5)] * 2,
        (4, random_text(1, 100_000), "en", "b", -1),
    ]
    extra_cols = (
        "score",
        "original",
        "dropped_lines",
        "component_id",
        "repeats",
        "ids",
        "doc",
        "odd.name",
    )
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA, extra_cols)
    result_df = dict(STAGES)[name](
        spark, docs, write_table(tmp_path, "labels", [(3, None)], LABELS_SCHEMA)
    )
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept_ids)
    if name != STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and {row[5:] for row in actual} == {
            ("extra",) * len(extra_cols)
        }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABELS_SCHEMA)
    result_df = run(spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA))
    assert result_df.collect() == [] and "ids" in result_df.columns
