"""Test prefix hashes against direct string comparisons."""

import random
from os.path import commonprefix

from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from wakeline.llm.fingerprints import (
    common_extension,
    fingerprint,
    likeness,
    span_hashes,
)
from wakeline.sources.tables import create_literal_df


def generate_random_string(rng, length):
    return "".join(rng.choices("a\0é😀", [12, 1, 1, 1], k=length))


def test_common_extensions_are_exact(spark):
    rng = random.Random(0)
    long_text = generate_text(random.Random(1), 200_000)
    rows = [
        (
            generate_random_string(rng, 30),
            rng.randint(0, 30),
            generate_random_string(rng, 20),
            rng.randint(0, 20),
        )
        for _ in range(300)
    ]
    rows += [
        (long_text, 0, long_text, 0),
        (f"{long_text}x", 5, f"??{long_text}y", 7),
        (None, 0, "a", 0),
        ("", 0, "", 0),
    ]
    expected = [len(commonprefix([(a or "")[i:], b[j:]])) for a, i, b, j in rows]
    invalid_offset_rows = [
        ("aa", -1, "aa", 0),
        ("aa", 3, "aa", 0),
        ("aa", None, "aa", 0),
    ]
    pairs_df = create_literal_df(
        spark, rows + invalid_offset_rows, "a STRING, i INT, b STRING, j INT"
    )
    result = pairs_df.select(
        common_extension("a", F.col("i"), "b", F.col("j"))
    ).collect()
    assert [length for (length,) in result] == [*expected, 0, 0, 0]


def test_span_hashes_match_iff_substrings_match(spark):
    rng = random.Random(2)
    spans = [(start, end) for start in range(13) for end in range(start, 13)]
    rows = [(generate_random_string(rng, 12), spans) for _ in range(40)]
    edge_cases = [
        ("ab", [(1, 3), (2, 1), (None, 1), None]),
        ("ab", None),
        (None, [(0, 1)]),
    ]
    df = create_literal_df(
        spark,
        rows + edge_cases,
        "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>",
    )
    hashes = [
        row_hashes
        for (row_hashes,) in df.select(span_hashes("text", "spans")).collect()
    ]
    pairs = {
        (text[a:b], value)
        for (text, _), row_hashes in zip(rows, hashes)
        for (a, b), value in zip(spans, row_hashes)
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert hashes[len(rows) :] == [[None] * 4, [], [None]]


def test_similarity_reflects_common_prefix_and_suffix(spark):
    text = generate_text(random.Random(3), 2000)
    edits = [(start, end) for start in (0, 7, 3000) for end in (3001, 9000, len(text))]
    rows = [
        (text, text[:start] + "#" * (end - start) + text[end:]) for start, end in edits
    ]
    rows += [(text, text), (None, ""), ("", "a"), ("aaa", "aaaa")]
    df = create_literal_df(spark, rows, "a STRING, b STRING")
    scores = [
        score
        for (score,) in df.select(
            likeness(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    for (start, end), score in zip(edits, scores):
        shared_fraction = (len(text) - (end - start)) / len(text)
        assert shared_fraction * 8 / 9 <= score <= shared_fraction
    assert scores[len(edits) :] == [1, 1, 0, 0.75]


def test_fingerprint_depends_only_on_text(spark):
    long_text = generate_text(random.Random(4), 300_000)
    texts = [
        "ab",
        "ba",
        "ab\0",
        None,
        "",
        long_text,
        "ab",
        long_text[:999_999] + "#" + long_text[10**6 :],
        long_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(1, text) for text in texts]), "fingerprint"
    )
    pairs = {
        (text or "", digest)
        for text, digest in docs.select("text", fingerprint("text")).collect()
    }
    assert len(pairs) == len({digest for _, digest in pairs}) == 6
    assert max(len(digest) for _, digest in pairs) < 1500
    assert documents(spark, []).select(fingerprint("text")).collect() == []
