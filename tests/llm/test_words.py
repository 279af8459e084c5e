"""Tests for vectorized word hashing against the xxHash library."""

import random

import numpy as np
import xxhash

from wakeline.llm.words import TokenizedTexts, window_hashes


def test_phrase_hashes_match_xxhash_at_every_length():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(b"abc\0\xc3\xa9 \t\n", k=rng.randint(0, 150)))
        for _ in range(80)
    ]
    tokenized = TokenizedTexts([b"", *texts, b" "])
    words = [word for text in texts for word in text.split()]
    assert tokenized.counts.tolist() == [0, *(len(text.split()) for text in texts), 0]
    spans = [
        (start, start + size)
        for size in range(1, 30)
        for start in range(len(words) - size + 1)
    ]
    expected = [
        xxhash.xxh64_intdigest(b" ".join(words[start:end]), 42) for start, end in spans
    ]
    assert tokenized.phrase_hashes(*np.array(spans).T, seed=42).tolist() == expected


def test_window_hashes_avoid_polynomial_hash_collisions_on_thue_morse_text():
    letters = [b"ab"[i.bit_count() % 2 :][:1] for i in range(6000)]
    for size in (1, 18, 2048):
        windows = [
            b"".join(letters[start : start + size])
            for start in range(len(letters) - size + 1)
        ]
        hashes = window_hashes(
            TokenizedTexts([b" ".join(letters)]).hashes(), size
        ).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )
