"""Test the pipeline stages in sequence on stage-specific cases, edge cases and empty input."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    kept_its_own_columns,
    normalize_rows,
    with_conflicting_columns,
)
from wakeline.llm.queries import TABLES, read_corpus_table
from wakeline.sources.scratch import materialize
from wakeline.sources.tables import create_literal_df


def test_each_stage_drops_expected_documents(spark, medium_dir):
    high_quality_df = read_corpus_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    samples = (
        read_corpus_table(spark, medium_dir, "documents")
        .join(high_quality_df, "doc_id")
        .orderBy("doc_id")
        .take(20)
    )
    vocabulary = " ".join(row.text for row in samples).split()
    rng = random.Random(0)

    def generate_lines(count, words_per_line=30):
        return "\n".join(
            " ".join(rng.choices(vocabulary, k=words_per_line)) for _ in range(count)
        )

    shared_lines = generate_lines(3)
    long_line = generate_lines(1, 900)
    benchmark_text = read_corpus_table(spark, medium_dir, "benchmark").first().text
    unique_line = generate_lines(1)
    texts = {
        1: f"{shared_lines}\n{generate_lines(2)}",
        2: generate_lines(5).upper().replace(" ", "!! "),
        3: f"{unique_line}\n{shared_lines}",
        4: shared_lines,
        5: long_line,
        6: f"{long_line} more",
        7: f"{generate_lines(4)} {benchmark_text}",
        8: generate_lines(600),
        9: None,
        10: "",
        None: generate_lines(2),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    docs = create_literal_df(spark, [*rows, rows[0]], TABLES["documents"])
    docs, input_columns, stage_outputs = (
        with_conflicting_columns(docs, "score", "n_removed"),
        None,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs = docs.columns, materialize(stage(spark, docs, medium_dir))
        stage_outputs.append({row.doc_id: row for row in docs.collect()})
        assert docs.columns == input_columns
        assert all(
            kept_its_own_columns(row) and row.n_removed == "n_removed"
            for row in stage_outputs[-1].values()
        )
    assert [
        set(before) - set(after)
        for before, after in zip([texts, *stage_outputs], stage_outputs)
    ] == [{2}, {4}, {6, 10}, {7}]
    assert (stage_outputs[1][3].text, stage_outputs[1][3].n_chars) == (
        unique_line,
        len(unique_line),
    )
    assert docs.count() == len(stage_outputs[-1])
    order = corpus_pipeline.mix_sources(spark, docs, medium_dir).collect()
    assert {row.doc_id for row in order} <= {1, 3, 5, 8, None}
    assert {row.source for row in order} == {"web", None}


def test_every_stage_handles_empty_input(spark, small_dir):
    empty_df = create_literal_df(spark, [], TABLES["documents"])
    assert [
        stage(spark, empty_df, small_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_full_run_returns_training_order_of_distinct_clean_documents(spark, small_dir):
    order_df = corpus_pipeline.run(spark, small_dir)
    sampled_docs = order_df.select("doc_id", "text").distinct().collect()
    low_quality_ids = {
        row.doc_id
        for row in read_corpus_table(spark, small_dir, "labels")
        .filter("quality = 0")
        .collect()
    }
    assert len({text for _, text in sampled_docs}) == len(sampled_docs) > 80
    assert not low_quality_ids & {doc_id for doc_id, _ in sampled_docs}
    assert order_df.filter(
        "position NOT BETWEEN 0 AND 1 OR words > size OR epoch > 2"
    ).isEmpty()


def test_interrupted_run_resumes_from_completed_stages(
    spark, small_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:2])
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == len(
        corpus_pipeline.STAGES
    )
    assert normalize_rows(resumed_df.collect()) == normalize_rows(
        corpus_pipeline.run(spark, small_dir).collect()
    )
