"""Tests for substring deduplication against a brute-force reference that counts every word n-gram."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    documents,
    kept_its_own_columns,
    generate_text,
    find_consecutive_spans,
    normalize_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from wakeline.llm.substring_dedup import remove_repeated_passages


def brute_force_substring_dedup(rows, size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_on_whitespace(text))
    )
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(
            removed_positions
        ), find_consecutive_spans(removed_positions)


def normalize_result(result):
    return normalize_rows(
        (
            row.doc_id,
            split_on_whitespace(row.text),
            row.n_words,
            row.n_removed,
            row.repeats,
        )
        for row in result
    )


@pytest.mark.parametrize(("min_words", "vocabulary"), [(1, 3000), (6, 4), (11, 2)])
def test_finds_random_duplicates_across_buckets(spark, min_words, vocabulary):
    rng = random.Random(min_words)
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 60), vocabulary))
        for doc_id in range(60)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), min_words, bucket_bytes=1000
    )
    assert normalize_result(result.collect()) == normalize_rows(
        brute_force_substring_dedup(rows, min_words)
    )


def test_min_passage_length_is_exact_at_every_offset(spark):
    rng, rows = random.Random(0), []
    for length in (34, 35):
        for offset in range(19):
            passage = generate_text(rng, length, 10**9)
            rows += [
                (length, f"{generate_text(rng, prefix_len, 10**9)} {passage}")
                for prefix_len in (offset, 1)
            ]
    result = remove_repeated_passages(
        documents(spark, rows), bucket_bytes=3000
    ).collect()
    assert {(row.doc_id, row.n_removed) for row in result} == {(34, 0), (35, 35)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 200_000)
    rows = [
        (1, "Keep\tthis.\none two three\n\nAnd  this."),
        (None, "one\r\ntwo \x0b three"),
        (2, "One two three, or one\xa0two three"),
        (3, "a repeated row"),
        (3, "a repeated row"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, f"{long_text} é {long_text[:999]}"),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "repeats"), 3
    ).collect()
    assert normalize_result(result) == normalize_rows(
        brute_force_substring_dedup(rows, 3)
    )
    texts = {row.doc_id: row.text for row in result}
    assert [texts[doc_id] for doc_id in (1, 3, 4, 5, 6)] == [
        "Keep\tthis.\nAnd  this.",
        "",
        None,
        "",
        " \n",
    ]
    assert all(map(kept_its_own_columns, result))


def test_handles_empty_table_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    assert remove_repeated_passages(documents(spark, [(1, None)])).collect() == [
        (1, None, 0, 0, [])
    ]
