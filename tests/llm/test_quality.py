"""Tests for the pairwise ranker on held-out documents and for threshold selection on hand-computed counts."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    kept_its_own_columns,
    generate_text,
    with_conflicting_columns,
)
from wakeline.llm.quality import (
    STEPS_PER_UNIT,
    Ranker,
    StrengthCounts,
    classify_quality,
)
from wakeline.sources.tables import create_literal_df


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id BIGINT, quality INT")


def corrupt_text(rng, text):
    """Return synthetic low-quality text: uppercased, pipe-separated or repetitive."""
    words = text.split()
    return rng.choice([text.upper(), " | ".join(words), " ".join(words[:3] * 20)])


def test_classifier_generalizes_to_unlabelled_and_edge_case_documents(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(5 if doc_id % 4 else 40, 200))
        for doc_id in range(300)
    ]
    rows = [
        (doc_id, text if doc_id % 4 else corrupt_text(rng, text))
        for doc_id, text in enumerate(texts)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, generate_text(rng, 200_000, 10**6)),
        (None, texts[1]),
        (1, texts[1]),
    ]
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)]
    invalid_labels = [(200, None), (201, 0), (201, 1), (999, 0), (None, 0)]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_cases), "score", "strength"
    )
    result = classify_quality(
        docs, labels(spark, valid_labels + invalid_labels), max_pairs=200
    ).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows + edge_cases)
    assert [by_id[doc_id].predicted for doc_id in range(300)] == [
        int(doc_id % 4 > 0) for doc_id in range(300)
    ]
    assert by_id[-1].score == by_id[-2].score and by_id[None].score == by_id[1].score
    assert by_id[-3].predicted == 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert all(map(kept_its_own_columns, result))


def test_ranker_learns_order_from_pairwise_preferences(spark):
    rng = random.Random(1)
    rows = [
        (
            level,
            f"{generate_text(rng, 100 - level)} {generate_text(rng, level).upper()}",
        )
        for level in range(0, 100, 5)
    ]
    pairs = [
        (better, worse)
        for better in range(0, 100, 10)
        for worse in range(better + 10, 100, 10)
    ]
    docs = documents(spark, rows)
    ranker = Ranker.fit(
        docs,
        create_literal_df(
            spark, [*pairs, (None, 0), (0, 999)], "better BIGINT, worse BIGINT"
        ),
    )
    ranked = sorted(docs.select(-ranker.strength("text"), "doc_id").collect())
    assert [doc_id for _, doc_id in ranked] == list(range(0, 100, 5))


def test_threshold_is_in_widest_gap_with_best_label_agreement():
    steps = np.array([-9, -8, -7, 1, 2, 3]) * STEPS_PER_UNIT
    counts = StrengthCounts(
        steps, *np.array([[1, 1, 1, 1, 3, 3], [0, 0, 0, 0, 3, 2], [1, 1, 0, 0, 0, 1]])
    )
    assert counts.best_share() == 0.3
    assert [
        counts.quantile(fraction) for fraction in (0, 0.3, 0.5, 1)
    ] == pytest.approx([-10, -3, 1.5, 4], abs=0.01)


def test_empty_tables(spark):
    assert (
        classify_quality(documents(spark, []), labels(spark, [(1, 0)])).collect() == []
    )
    unlabelled = classify_quality(
        documents(spark, [(1, "a"), (2, "B!")]), labels(spark, [])
    ).collect()
    assert [(row.strength, row.predicted) for row in unlabelled] == [(0, 1), (0, 1)]
