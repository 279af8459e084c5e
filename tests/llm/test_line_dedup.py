"""Test line deduplication against a brute-force reference that compares every window of lines."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    kept_its_own_columns,
    generate_text,
    find_consecutive_spans,
    normalize_rows,
    with_conflicting_columns,
)
from wakeline.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(rows, min_run):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for size in range(1, min_run + 1):
            for start in range(len(lines) - size + 1):
                window = tuple(lines[start : start + size])
                if window in seen and (
                    size == min_run or len(" ".join(window).encode().split()) > 50
                ):
                    removed_indices.update(range(start, start + size))
                seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, deduped_text, len(lines), len(
            removed_indices
        ), find_consecutive_spans(removed_indices)


@pytest.mark.parametrize(("min_run", "n_distinct"), [(1, 400), (3, 12), (5, 4)])
def test_removes_duplicate_sequences_regardless_of_line_frequency(
    spark, min_run, n_distinct
):
    rng = random.Random(min_run)
    rows = [
        (
            doc_id,
            "\n".join(
                f"line {rng.randrange(n_distinct)}" for _ in range(rng.randint(1, 25))
            ),
        )
        for doc_id in range(80)
    ]
    result = remove_repeated_lines(documents(spark, rows), min_run).collect()
    assert normalize_rows(result) == normalize_rows(
        brute_force_line_dedup(rows, min_run)
    )


def test_removes_one_or_two_line_duplicates_over_fifty_words(spark):
    rng = random.Random(0)
    line_51, line_50, line_25, other_line_25, line_26, line_60 = (
        generate_text(rng, n_words) for n_words in (51, 50, 25, 25, 26, 60)
    )
    original_text = f"{line_51}\ncaption\n{line_25}\n{line_26}\na\n{line_50}\nb\n{line_25}\n{other_line_25}"
    at_threshold_text = f" {line_50} \nc\n{line_25}\n{other_line_25}"
    cases = [
        (1, original_text, original_text),
        (2, f"before\n {line_51}\r\nafter", "before\nafter"),
        (3, f"own\n{line_25}\n\n{line_26}", "own"),
        (4, line_51, ""),
        (5, f"{line_51}\ncaption", ""),
        (6, at_threshold_text, at_threshold_text),
        (7, f"{line_26}\n{line_25}", f"{line_26}\n{line_25}"),
        (8, f"{line_60}\nmiddle\n{line_60}", f"{line_60}\nmiddle"),
    ]
    result = remove_repeated_lines(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    assert normalize_rows((row.doc_id, row.text) for row in result) == normalize_rows(
        case[::2] for case in cases
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"row {index}" for index in range(30_000))
    cases = [
        (1, "a\nb\nc", "a\nb\nc"),
        (1, "a\nb\nc", "a\nb\nc"),
        (2, "\nown\n\n  a \r\n\nb\nc\n\nend\n", "own\n\nend\n"),
        (3, "a\nb\nother\nb\nc", "a\nb\nother\nb\nc"),
        (4, "x\nx\nx\nx\nx", "x"),
        (5, None, None),
        (6, "", ""),
        (7, " \n\n\n\n", " \n\n\n\n"),
        (8, f"{long_text}\nmiddle\n{long_text}", f"{long_text}\nmiddle"),
        (None, "a\nb\nc\nlast", "last"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_lines"
    )
    result = remove_repeated_lines(docs).collect()
    assert normalize_rows((row.doc_id, row.text) for row in result) == normalize_rows(
        case[::2] for case in cases
    )
    assert {row.n_lines for row in result if row.doc_id in (5, 6, 7)} == {0}
    assert all(map(kept_its_own_columns, result))


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
