import math
import re
from collections import Counter, defaultdict

from tests.llm.support import make_df, random_text, read_rows, split_words
from tests.support import assert_same_rows, final_plan
from tillwatch.llm.line_templates import drop_template_lines, find_template_lines
from tillwatch.llm.queries import texts_without_boilerplate


def reference_drop_template_lines(
    texts: dict[int, str], min_docs: int = 5, depth: int = 3
) -> list[tuple]:
    line_slots, support = {}, Counter()
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9]", word) else word
                for word in split_words(line)
            ]
            tokens = (
                masked if any(map(str.isalpha, "".join(masked))) else split_words(line)
            )
            if tokens:
                line_slots[doc_id, line_no] = [
                    (len(tokens), *tokens[:depth], *slot) for slot in enumerate(tokens)
                ]
                support.update(line_slots[doc_id, line_no])
    templates, template_docs = {}, defaultdict(set)
    for (doc_id, line_no), slots in line_slots.items():
        min_support = sorted(map(support.get, slots))[-math.ceil(len(slots) * 7 / 10)]
        templates[doc_id, line_no] = tuple(
            slot[-1] if support[slot] >= min_support else "<*>" for slot in slots
        )
        template_docs[templates[doc_id, line_no]].add(doc_id)
    cleaned = []
    for doc_id, text in texts.items():
        lines = list(enumerate(text.split("\n")))
        dropped = [
            line_no
            for line_no, _ in lines
            if len(template_docs[templates.get((doc_id, line_no))]) >= min_docs
        ]
        cleaned_text = "\n".join(
            line for line_no, line in lines if line_no not in dropped
        )
        cleaned.append((doc_id, cleaned_text, len(dropped), dropped))
    return cleaned


def test_sample_matches_reference_and_uses_no_python_udf(spark, sample):
    expected = reference_drop_template_lines(
        {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    )
    result_df = texts_without_boilerplate(spark, sample)
    assert_same_rows(result_df, expected)
    assert any(row[2] for row in expected) and not re.search(
        "Python|Arrow|Pandas", final_plan(result_df)
    )


def test_numbers_and_variable_tokens_become_template_wildcards(spark):
    def make_page(page_no: int) -> str:
        byline = f"This entry was posted by {random_text(page_no % 3, 1)} in the section {random_text(50 + page_no, 1)} of our site"
        same_prefix_line = f"This entry was {random_text(100 + page_no, 10)}"
        return f" Page {page_no}\tof  12\r\n{random_text(200 + page_no, 13)}\n\n{byline}\n{same_prefix_line}\n{page_no} {page_no}"

    template_lines_df = find_template_lines(
        make_df(spark, [(page_no, make_page(page_no)) for page_no in range(6)])
    )
    assert_same_rows(
        template_lines_df.where("is_first").select(
            "doc_id", "line_no", "template", "doc_count"
        ),
        [
            (0, 0, "Page <*> of <*>", 6),
            (0, 3, "This entry was posted by <*> in the section <*> of our site", 6),
        ],
    )
    assert template_lines_df.count() == 12


def test_min_docs_counts_distinct_documents(spark):
    rows = [
        (1, "again\n" * 9),
        *[(2, "copied row")] * 9,
        (3, "footer"),
        (None, "x\nfooter"),
        (None, "footer\ny"),
    ]
    cleaned_df = drop_template_lines(make_df(spark, rows), min_docs=3)
    expected = [(*row, []) for row in rows[:10]] + [
        (3, "", [0]),
        (None, "x", [1]),
        (None, "y", [0]),
    ]
    assert_same_rows(cleaned_df, expected)


def test_keep_first_preserves_first_document_and_edge_case_rows(spark):
    unique_lines = [random_text(seed, 3) for seed in range(20_000)]
    long_text = "\nAll rights reserved\n".join(unique_lines)
    rows = [
        (5, long_text),
        (2, "All rights reserved"),
        (7, None),
        (8, ""),
        (9, "\n \n"),
        (10, "z" * 1_000_000),
    ]
    docs = make_df(
        spark, rows, extra=("dropped_lines", "numbers", "doc", "line", "text_hash")
    )
    cleaned_df = drop_template_lines(docs, min_docs=2, keep_first=True)
    expected = [(5, "\n".join(unique_lines)), *rows[1:]]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "numbers"),
        [(*row, "extra") for row in expected],
    )


def test_extracts_template_from_very_long_line_in_linear_time(spark):
    docs = make_df(
        spark,
        [
            (doc_id, f"{random_text(1, 100_000)} {random_text(doc_id, 1)}")
            for doc_id in (2, 3)
        ],
    )
    assert_same_rows(
        drop_template_lines(docs, min_docs=2), [(2, "", [0]), (3, "", [0])]
    )


def test_handles_empty_input(spark):
    assert drop_template_lines(make_df(spark, [])).collect() == []
