"""Vectorized word tokenization and n-gram hashing for batches of texts, with no per-word Python loop."""

from collections.abc import Sequence

import numpy as np
import xxhash

from wakeline.llm.batches import lengths_to_offsets

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# The five XXH64 primes, and the number of bytes consumed per round by its four accumulators.
PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
STRIPE_BYTES = 32

# Batch size for hashing spans, small enough to keep all temporary arrays in the CPU cache.
SPANS_PER_STEP = 2**14


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text i spans words `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        codes = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(WHITESPACE_TO_SPACE), np.uint8
        )
        is_space = codes == ord(" ")
        is_extra_space = is_space[1:] & is_space[:-1]
        normalized = codes[1:][~is_extra_space]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._data = normalized.tobytes() + bytes(8)
        self._offsets = np.concatenate(
            [[0], np.flatnonzero(normalized == ord(" ")) + 1]
        )
        self.bounds = np.searchsorted(
            self._offsets,
            text_starts - np.flatnonzero(is_extra_space).searchsorted(text_starts),
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def places(self) -> np.ndarray:
        """Return each word's position within its own text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= np.repeat(self.bounds[1:], self.counts)
        )

    def phrase_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of each non-empty word span, with its words joined by single spaces."""
        byte_starts = self._offsets[starts]
        byte_ends = self._offsets[ends] - 1
        batches = [
            slice(i, i + SPANS_PER_STEP)
            for i in range(0, max(len(byte_starts), 1), SPANS_PER_STEP)
        ]
        return np.concatenate(
            [
                _xxh64(self._data, byte_starts[batch], byte_ends[batch], seed)
                for batch in batches
            ]
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.phrase_hashes(np.arange(len(self)), np.arange(1, len(self) + 1))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of `size` hashes by repeatedly doubling the window width."""
    width = 1
    while step := min(width, size - width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * PRIMES[0] + second
    return (mixed ^ mixed >> 29) * PRIMES[1]


def _xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Compute XXH64 vectorized over byte spans. `data` must extend at least eight bytes past each span."""
    p1, p2, p3, p4, p5 = PRIMES
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = np.full(len(starts), (seed + p5) % 2**64, np.uint64)

    rows = np.flatnonzero(lengths >= STRIPE_BYTES)
    lanes = [
        _xxh64_round(
            (seed + initial) % 2**64, uint64_view[starts[rows] + 8 * lane_index]
        )
        for lane_index, initial in enumerate([p1 + p2, p2, 0, -p1])
    ]
    merged = sum(map(_rotate_left, lanes, [1, 7, 12, 18]))
    for lane in lanes:
        merged = (merged ^ _xxh64_round(0, lane)) * p1 + p4
    hashes[rows] = merged
    hashes += lengths.view(np.uint64)

    remaining = lengths & STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        rows = np.flatnonzero(remaining >= offset + 8)
        chunk = uint64_view[(ends - remaining)[rows] + offset]
        hashes[rows] = _rotate_left(hashes[rows] ^ _xxh64_round(0, chunk), 27) * p1 + p4
    tail, rows = uint64_view[ends - (remaining & 7)], np.flatnonzero(remaining & 4 != 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ (tail[rows] & 0xFFFFFFFF) * p1, 23) * p2 + p3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(remaining & 3 > offset)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * p5, 11) * p1
        )

    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    hashes ^= hashes >> 32
    # Spans with two or more stripes are too rare to be worth vectorizing, so fall back to xxhash.
    for row in np.flatnonzero(lengths >= 2 * STRIPE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : ends[row]], seed)
    return hashes


def _xxh64_round(accumulator: int, chunk: np.ndarray) -> np.ndarray:
    return _rotate_left(chunk * PRIMES[1] + accumulator, 31) * PRIMES[0]


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
