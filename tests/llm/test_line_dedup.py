"""Test line-window deduplication against hand-computed results."""

from tests.llm.support import documents, sort_rows
from tests.support import get_physical_plan, collect_sorted_rows
from viewlake.llm.line_dedup import remove_repeated_lines


def test_removes_later_duplicate_windows_and_merges_overlaps(spark, many_tasks):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\nb\nc\nd\ny", "x\ny", [1, 2, 3, 4]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "\n a\r\n\nb\t\nc\n\nend", "\n\nend", [1, 2, 3, 4]),
        (5, "p\nq\nr\ns\np\nq\nr", "p\nq\nr\ns", [4, 5, 6]),
        (6, "b\nc\nd", "", [0, 1, 2]),
        (7, "a\nb", "a\nb", []),
        (8, "\n\n\n\n\n\n", "\n\n\n\n\n\n", []),
        (9, "", "", []),
        (10, None, None, []),
        (11, "A\nB\nC", "A\nB\nC", []),
        (None, "p\nq\nr\nnew", "new", [0, 1, 2]),
    ]
    deduped_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(
        deduped_df, "document.doc_id", "document.text", "text", "removed_lines"
    ) == sort_rows(cases)
    assert "Arrow" not in get_physical_plan(deduped_df)


def test_keeps_one_copy_of_frequent_passage_and_scans_long_text_fully(
    spark, many_tasks
):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    rows = [(doc_id, f"own {doc_id}\nhot 1\nhot 2\nhot 3") for doc_id in range(500)]
    deduped_df = remove_repeated_lines(
        documents(spark, [*rows, (500, f"{long_text}\nhot 1\nhot 2\nhot 3")])
    )
    expected = [
        rows[0],
        *((doc_id, f"own {doc_id}") for doc_id in range(1, 500)),
        (500, long_text),
    ]
    assert collect_sorted_rows(deduped_df, "document.doc_id", "text") == expected
