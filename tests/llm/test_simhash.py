"""Tests for SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    to_ascii_lowercase,
    documents,
    kept_its_own_columns,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from wakeline.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    key_masks,
    near_duplicate_groups,
)
from wakeline.sources.tables import create_literal_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = split_on_whitespace(to_ascii_lowercase(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = {bits: {bits} for bits in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 4 and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def flip_random_bits(rng, bits, n_flips, positions=range(64)):
    return bits ^ sum(1 << bit for bit in rng.sample(positions, n_flips))


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_blocking_key_at_every_corpus_size(n_fingerprints):
    masks = key_masks(n_fingerprints, 4).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(0, 64, 3), 4)],
        np.uint64,
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert n_fingerprints / 2 ** int(np.bitwise_count(masks).min()) < 1000


def test_components_of_chains_and_dense_clusters_are_exact_with_tiling(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 10 == 9 else 4))
    cluster = {
        flip_random_bits(rng, centre, rng.randint(1, 9), range(22)) for _ in range(500)
    }
    groups = reference_groups({*chain, *cluster})
    fingerprints_df = create_literal_df(
        spark, [(to_signed_int64(bits),) for bits in groups], "fingerprint BIGINT"
    )
    components = {}
    for row in hamming_components(fingerprints_df, 4, tile_rows=3).collect():
        components.setdefault(row.component, set()).add(row.fingerprint % 2**64)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, groups.values())
    )


def test_fingerprints_and_groups_match_reference_on_typical_and_edge_case_rows(spark):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 400) for _ in range(8)]
    texts = [
        f"{base} {generate_text(rng, n_extra)}"
        for base in base_texts
        for n_extra in (0, 1, 6, 300)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É",
        "é",
        "a b c",
        "a\tb\nc",
        "a b c d",
        generate_text(rng, 30_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "one"), (None, "all alone")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    doc_hashes = [(doc_id, bits) for (doc_id, _), bits in zip(rows, fingerprints)]
    expected = [
        (
            doc_id,
            to_signed_int64(bits),
            min(
                (
                    i
                    for i, other in doc_hashes
                    if other in groups[bits] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in doc_hashes
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    assert normalize_rows(near_duplicate_groups(docs).collect()) == normalize_rows(
        expected
    )


def test_keeps_one_row_per_group(spark):
    rows = [
        (5, "same words"),
        (2, "Same  words"),
        (2, "Same  words"),
        (7, None),
        (8, ""),
        (None, "other"),
    ]
    deduped = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert normalize_rows(row[:2] for row in deduped) == normalize_rows(
        [(2, "Same  words"), (7, None), (None, "other")]
    )
    assert all(map(kept_its_own_columns, deduped))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_duplicates_are_reduced_map_side_before_their_only_shuffle(
    spark, as_if_large, capsys
):
    deduped_df = drop_near_duplicates(
        documents(
            spark, [(None, "the same few words")] * 300 + [(1, "quite another text")]
        )
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\(doc.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning(doc") == 2
    assert sorted(row.text for row in deduped_df.collect()) == [
        "quite another text",
        "the same few words",
    ]
