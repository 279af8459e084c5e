"""Document fingerprints based on polynomial prefix hashes.

All prefix hashes of a text are computed in one pass. The hash of any span can be derived from two of
them, so spans are compared in constant time, and the longest common extension of two texts from given
offsets is found by binary search.

A fingerprint stores a text's length, its full hash, and truncated hashes of its prefixes and suffixes
at geometrically spaced checkpoint lengths. Two versions of a document can then be compared without
their texts, and fingerprint size is logarithmic in the text length.

Lengths and offsets are in code points. Null text is treated as empty, and long texts are not truncated.
All functions operate row by row on their input columns, so duplicate rows get identical results,
empty input returns no rows, and other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column
from wakeline.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    strings,
    make_text_udf,
)
from wakeline.llm.columns import let

# (base, prime) pairs for two independent hashes. Products of residues fit in 64 bits.
HASH_PARAMS = ((911_382_323, 2**31 - 1), (972_663_749, 2**31 - 19))

# Prefix and suffix lengths hashed in a fingerprint: those with at most four significant bits.
CHECKPOINT_LENGTHS = np.unique(
    [digits << shift for digits in range(1, 16) for shift in range(29)]
)
CHECKPOINT_DIGITS = 4


class PrefixHashes:
    """Modular prefix hash arrays for a batch of texts. Methods are vectorized, with one array element per query."""

    def __init__(self, texts: list[str], powers: "_Powers"):
        code_points, offsets = to_code_points(texts)
        self._offsets = offsets[:-1]
        self.lengths = np.diff(offsets)
        self._fields = []
        for prime, base_powers, inverse_powers in powers.up_to(len(code_points)):
            terms = np.zeros(len(code_points) + 1, np.uint64)
            np.multiply(code_points + 1, base_powers[: len(code_points)], out=terms[1:])
            terms %= prime
            self._fields.append((prime, np.cumsum(terms, out=terms), inverse_powers))

    def of_spans(
        self, text_indices: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the 62-bit hash of one span for each entry in `text_indices`."""
        offsets = self._offsets[text_indices] + starts
        high, low = (
            (prefix_sums[offsets + lengths] - prefix_sums[offsets])
            % prime
            * inverse_powers[offsets]
            % prime
            for prime, prefix_sums, inverse_powers in self._fields
        )
        return high << 31 | low

    def common_extensions(
        self, starts: np.ndarray, other: "PrefixHashes", other_starts: np.ndarray
    ) -> np.ndarray:
        """Return the match length between each text and its counterpart in `other`, from the given offsets."""
        high = np.minimum(self.lengths - starts, other.lengths - other_starts)
        high[(starts < 0) | (other_starts < 0)] = 0
        low = np.zeros_like(high)
        while len(rows := np.flatnonzero(low < high)):
            mid = (low[rows] + high[rows] + 1) // 2
            is_match = self.of_spans(rows, starts[rows], mid) == other.of_spans(
                rows, other_starts[rows], mid
            )
            low[rows[is_match]] = mid[is_match]
            high[rows[~is_match]] = mid[~is_match] - 1
        return low


class _Powers:
    """Per-task cache of the powers of each base and its modular inverse, grown on demand."""

    def __init__(self):
        self._tables = []

    def up_to(self, exponent: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        if not self._tables or len(self._tables[0][1]) <= exponent:
            self._tables = [
                (
                    prime,
                    _build_power_table(base, prime, exponent),
                    _build_power_table(pow(base, -1, prime), prime, exponent),
                )
                for base, prime in HASH_PARAMS
            ]
        return self._tables


def fingerprint(text: ColumnLike) -> Column:
    """Compute a text's fingerprint, formatted in hex as `length:full hash:prefix hashes:suffix hashes`."""
    powers = _Powers()
    return make_text_udf(
        lambda texts: _encode_fingerprints(PrefixHashes(strings(texts), powers)),
        "string",
    )(text)


def likeness(left: ColumnLike, right: ColumnLike) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by a common prefix or suffix.

    Returns 1 only for identical texts, and otherwise underestimates by at most 1/9. Returns null if either is null.
    """

    def compute_similarity(pair: Column) -> Column:
        lhs, rhs = pair[0], pair[1]
        lengths = [F.conv(parts[0], 16, 10).cast("long") for parts in (lhs, rhs)]
        overlap = _last_common_checkpoint(lhs[2], rhs[2]) + _last_common_checkpoint(
            lhs[3], rhs[3]
        )
        max_length = F.greatest(*lengths)
        return F.when(lhs == rhs, 1.0).when(
            lhs != rhs, F.least(overlap, *lengths, max_length - 1) / max_length
        )

    return let(F.array(F.split(left, ":"), F.split(right, ":")), compute_similarity)


def common_extension(
    left: ColumnLike, left_start: Column, right: ColumnLike, right_start: Column
) -> Column:
    """Return the exact number of consecutive code points that match in two texts from the given offsets.

    Returns 0 if an offset is null or out of bounds.
    """
    powers = _Powers()

    def match_batch(
        lefts: pa.Array, left_starts: pa.Array, rights: pa.Array, right_starts: pa.Array
    ) -> np.ndarray:
        left_hashes = PrefixHashes(strings(lefts), powers)
        right_hashes = PrefixHashes(strings(rights), powers)
        left_offsets, right_offsets = (
            starts.fill_null(-1).to_numpy() for starts in (left_starts, right_starts)
        )
        return left_hashes.common_extensions(left_offsets, right_hashes, right_offsets)

    return make_text_udf(match_batch, "long")(
        left, left_start.cast("long"), right, right_start.cast("long")
    )


def span_hashes(text: ColumnLike, spans: ColumnLike) -> Column:
    """Hash each span in an array. Spans with the same content get the same hash, even across texts.

    A null or out-of-bounds span hashes to null. A null `spans` array returns an empty array.
    """
    powers = _Powers()

    def hash_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        hashes = PrefixHashes(strings(texts), powers)
        counts = span_lists.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(texts)), counts)
        starts, ends = (
            field.fill_null(-1).to_numpy() for field in span_lists.flatten().flatten()
        )
        is_valid = (starts >= 0) & (starts <= ends) & (ends <= hashes.lengths[rows])
        values = hashes.of_spans(
            rows, starts * is_valid, (ends - starts) * is_valid
        ).astype(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pa.array(values, mask=~is_valid)
        )

    int64_spans = as_column(spans).cast("array<struct<start: long, end: long>>")
    return make_text_udf(hash_spans, "array<long>")(text, int64_spans)


def _build_power_table(base: int, prime: int, exponent: int) -> np.ndarray:
    table = np.ones(1, np.uint64)
    while len(table) <= exponent:
        table = np.concatenate([table, table * pow(base, len(table), prime) % prime])
    return table


def _encode_fingerprints(hashes: PrefixHashes) -> list[str]:
    text_indices = np.arange(len(hashes.lengths))
    n_checkpoints = np.searchsorted(CHECKPOINT_LENGTHS, hashes.lengths, side="right")
    offsets = lengths_to_offsets(n_checkpoints)
    rows = np.repeat(text_indices, n_checkpoints)
    span_lengths = CHECKPOINT_LENGTHS[np.arange(len(rows)) - offsets[rows]]
    prefix_hex, suffix_hex = (
        hashes.of_spans(rows, starts, span_lengths)
        .astype(f">u{CHECKPOINT_DIGITS // 2}")
        .tobytes()
        .hex()
        for starts in (0, hashes.lengths[rows] - span_lengths)
    )
    digests = hashes.of_spans(text_indices, 0, hashes.lengths)
    bounds = (offsets * CHECKPOINT_DIGITS).tolist()
    return [
        f"{size:x}:{digest:016x}:{prefix_hex[start:end]}:{suffix_hex[start:end]}"
        for size, digest, start, end in zip(
            hashes.lengths.tolist(), digests.tolist(), bounds, bounds[1:], strict=False
        )
    ]


def _last_common_checkpoint(left: Column, right: Column) -> Column:
    """Binary search for the largest checkpoint length up to which two checkpoint hash strings match."""

    def advance_if_match(n_common: Column, step: Column) -> Column:
        end = (n_common + step) * CHECKPOINT_DIGITS
        is_match = (end <= F.length(left)) & (F.left(left, end) == F.left(right, end))
        return F.when(is_match, n_common + step).otherwise(n_common)

    steps = [2**bit for bit in reversed(range(len(CHECKPOINT_LENGTHS).bit_length()))]
    return F.lit(np.append(0, CHECKPOINT_LENGTHS))[
        F.aggregate(F.lit(steps), F.lit(0), advance_if_match)
    ]
