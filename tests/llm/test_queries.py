"""Tests for the corpus queries against reference SQL, Python reference implementations or held-out labels."""

import hashlib
import html
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_table, run_sql
from tests.llm import test_line_dedup, test_secret_scan, test_simhash
from tests.llm.corpora import documents, normalize_rows, split_on_whitespace
from wakeline.llm import queries, queries_sql
from wakeline.llm.secret_scan import BASE_RULES


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name", ["substring_dedup", "url_verdicts", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), small_dir, queries.TABLES)
    assert_same_table(getattr(queries, name)(spark, small_dir).toArrow(), expected)


def test_line_dedup_matches_brute_force(spark, small_dir, texts):
    expected = test_line_dedup.brute_force_line_dedup(texts.items(), 3)
    assert normalize_rows(
        queries.line_dedup(spark, small_dir).collect()
    ) == normalize_rows(expected)


def test_quality_scores_on_held_out_labels(spark, medium_dir):
    labels = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    confusion = Counter((row.quality, row.predicted) for row in held_out)
    assert (
        confusion[1, 0] <= 0.02 * confusion[1, 1]
        and confusion[0, 1] <= 0.1 * confusion[0, 0]
    )


def test_main_text_extracts_article_blocks(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    pages = queries.read_corpus_table(spark, medium_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert normalize_rows(
        queries.main_text(spark, medium_dir).collect()
    ) == normalize_rows(expected)


def test_simhash_groups_match_brute_force(spark, small_dir, texts):
    fingerprints = {
        doc_id: test_simhash.reference_fingerprint(text)
        for doc_id, text in texts.items()
    }
    groups = test_simhash.reference_groups(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{bits:016x}",
            min(
                other_id for other_id in texts if fingerprints[other_id] in groups[bits]
            ),
        )
        for doc_id, bits in fingerprints.items()
    ]
    assert normalize_rows(
        queries.simhash_groups(spark, small_dir).collect()
    ) == normalize_rows(expected)


def test_source_mix_meets_targets_proportional_to_weights(spark, small_dir, texts):
    mix = queries.source_mix(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    sources = sorted({(row.source, row.source_size, row.target) for row in mix})
    target_per_weight = max(
        target / (rank % 3 + 1) for rank, (_, _, target) in enumerate(sources)
    )
    for rank, (source, size, target) in enumerate(sources):
        assert target == pytest.approx(
            min(3 * size, target_per_weight * (rank % 3 + 1))
        )
        assert sum(row.taken for row in mix if row.source == source) == pytest.approx(
            target, abs=0.5
        )
    assert sum(target for _, _, target in sources) == pytest.approx(
        sum(row.size for row in mix)
    )


def test_secret_spans_match_regular_expressions(spark, medium_dir):
    def build_expected_row(doc_id, matches):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        kind_counts = Counter(kind for kind, _, _ in matches)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        )

    docs = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    expected = [
        build_expected_row(
            row.doc_id, test_secret_scan.plain_scan(row.text, BASE_RULES)
        )
        for row in docs
    ]
    assert normalize_rows(
        queries.secret_spans(spark, medium_dir).collect()
    ) == normalize_rows(expected)
    assert any(row[-1] for row in expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        f'é😀 Token = "{"ab" * 12}"': "assign:3:36,hex:12:36",
        f"api_key:AKIA{'Z' * 16}": "assign:0:28,access:8:28",
        "password = abcde passwd=abcdef": "assign:17:30",
        None: "",
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = (
        queries.secret_spans(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
