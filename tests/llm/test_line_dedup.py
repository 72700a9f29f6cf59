"""Test line deduplication against a sequential sliding-window reference implementation."""

import random

import pytest

from pacegrid.llm import jobs
from pacegrid.llm.line_dedup import remove_repeated_lines
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import DOCS_SCHEMA, has_python_operator, read_parquet_rows
from tests.support import assert_rows_equal, sorted_rows


def reference_line_dedup(rows, window_size=3):
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window_size + 1):
            window_indices = nonblank_indices[start : start + window_size]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        deduped_rows.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return deduped_rows


def test_matches_reference_on_sample_documents(spark, sample_tables):
    result_df = jobs.deduplicated_lines(spark, sample_tables)
    expected = reference_line_dedup(
        read_parquet_rows(sample_tables, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        sorted_rows(result_df, "doc_id", "text", "n_removed_lines"), expected
    )
    assert any(num_removed for *_, num_removed in expected) and not has_python_operator(
        result_df
    )


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_random_and_very_long_texts(spark, many_partitions, size):
    rng = random.Random(size)
    lines = [*"abcdefghijkl", "", " ", "a\r"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 20)))) for n in range(200)
    ]
    rows.append(
        (200, "\n".join(str(n if n % 5 == 0 else n % 5) for n in range(100_000)))
    )
    result_df = remove_repeated_lines(create_local_df(spark, rows, DOCS_SCHEMA), size)
    assert_rows_equal(
        sorted_rows(result_df, "doc_id", "text"),
        [row[:2] for row in reference_line_dedup(rows, size)],
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(None, "a\nb\nc\nd"), (1, None), (2, ""), (3, "a\nb"), (4, "a\nb\nc")]
    rows += [(5, "x\na\nb\n\nc\nd\ny")] * 2 + [(6, "p\nq\nr")] * 2
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "7 as _document", "8 as removed_lines"
    )
    assert_rows_equal(
        sorted_rows(remove_repeated_lines(docs_df)),
        [
            *((*row, 7, []) for row in rows[:4]),
            (4, "", 7, [{"start": 0, "end": 3}]),
            *[(5, "x\ny", 7, [{"start": 1, "end": 6}])] * 2,
            *[(6, "p\nq\nr", 7, [])] * 2,
        ],
    )


def test_empty_input(spark):
    assert (
        remove_repeated_lines(create_local_df(spark, [], DOCS_SCHEMA)).collect() == []
    )
