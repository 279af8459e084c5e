"""Test the prefix-filtered join against a brute-force reference that checks every window at every offset."""

import random
import re

import pytest

from tests.llm.corpora import (
    to_ascii_lowercase,
    documents,
    kept_its_own_columns,
    generate_text,
    find_consecutive_spans,
    normalize_rows,
    with_conflicting_columns,
)
from wakeline.llm.decontamination import drop_contaminated, find_contamination
from wakeline.sources.tables import create_literal_df


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_ascii_lowercase(text))


def runs(words, width):
    return [words[start : start + width] for start in range(len(words) - width + 1)]


def brute_force_contamination(
    rows, items, window_words=10, min_containment=1.0, shingle_words=5
):
    def meets_min_containment(span, window):
        width = min(shingle_words, len(window))
        matches = [
            left == right
            for left, right in zip(runs(span, width), runs(window, width), strict=True)
        ]
        return sum(matches) / len(matches) >= min_containment

    tokenized_items = [(item_id, reference_tokenize(text)) for item_id, text in items]
    windows = [
        (item_id, ngram)
        for item_id, words in tokenized_items
        if words
        for ngram in runs(words, min(len(words), window_words))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = (
            reference_tokenize(text),
            set(),
            set(),
        )
        for item_id, window in windows:
            for start, span in enumerate(runs(words, len(window))):
                if span == window or (
                    min_containment < 1 and meets_min_containment(span, window)
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), find_consecutive_spans(matched_positions), len(
            matched_positions
        ), sorted(matched_item_ids - {None}), bool(matched_positions)


@pytest.mark.parametrize("settings", [(10, 1.0, 5), (8, 0.7, 2)])
def test_random_overlaps_match_brute_force(spark, either_size, settings):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, rng.randint(0, 40), 2)) for doc_id in range(60)]
    items = [
        (item_id, generate_text(rng, length, 2))
        for item_id, length in enumerate([7, 9, 10, 11, 14, 20])
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), *settings
    ).collect()
    assert normalize_rows(result) == normalize_rows(
        brute_force_contamination(rows, items, *settings)
    )
    assert {row.contaminated for row in result} == {True, False}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(1)
    quote = generate_text(rng, 12)
    long_text = generate_text(rng, 40_000)
    items = [
        (10, quote),
        (9, quote),
        (9, quote),
        (2, "Café!"),
        (3, "to be"),
        (None, "nameless"),
        (4, "?"),
        (5, None),
    ]
    rows = [
        (1, f"{long_text} {quote.upper().replace(' ', ', ')}"),
        (2, " ".join(quote.split()[:9])),
        (3, "CAFÉ or cafés"),
        (4, "To be, or not to_be, a café"),
        (4, "To be, or not to_be, a café"),
        (4, "another text"),
        (None, "nameless"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "items")
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    assert normalize_rows(
        find_contamination(docs, benchmark_df).collect()
    ) == normalize_rows(brute_force_contamination(rows, items))
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 4, 5, 6]
    assert all(map(kept_its_own_columns, clean_rows))


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert result_df.collect() == [(1, 1, [], 0, [], False)]
