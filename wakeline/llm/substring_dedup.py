"""Substring deduplication using fixed-block anchors.

Texts are split into blocks of half the minimum duplicate length, so every duplicate contains a full block.

1. *Probe.* The blocks form a hash-sharded index. Every block-length sliding window is looked up in
   the index, and is a hit if it matches a block and its word sequence occurs more than once.
2. *Extend.* Each hit is extended to the minimum duplicate length, using every split of the extra
   words between left and right. An extension is confirmed if another hit has the same extension.
   Hits are grouped by extension hash, never compared pairwise.
3. *Remove.* Confirmed extensions are merged into maximal duplicate spans and removed from the text.

Texts are shuffled once, into buckets of a few megabytes. A bucket sends each shard its distinct hashes
in one packed row and receives one bit per hash. This costs four bytes per probe and limits skew: a
passage that appears in every document reaches its shard only once per bucket.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.llm.batches import lengths_to_offsets, to_utf8_bytes
from wakeline.llm.columns import SPANS_TYPE, pack_row, unpack_rows
from wakeline.llm.words import TokenizedTexts, combine_hashes, window_hashes

MIN_WORDS = 35
BUCKET_BYTES = 4 * 2**20
ROW_BYTES = 64

LOOKUP_REQUEST_SCHEMA = (
    "bucket long, shard long, n_keys long, keys binary, indexed binary, repeated binary"
)
LOOKUP_RESPONSE_SCHEMA = "bucket long, shard long, n_keys long, found binary"
RESULT_SCHEMA = f"kept string, n_words long, n_removed long, repeats {SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that also occurs at another position.

    All occurrences are removed, including those within a single document. Returns each row with its
    remaining `text`, plus `n_words`, `n_removed` and `repeats` (the removed word spans). Passages are
    compared by their words, ignoring whitespace differences; hash collisions cause a false match about
    once in 10^13 extensions. Each task needs roughly 30 times `bucket_bytes` of memory.

    Null or blank texts have no words and are unchanged; long texts are not truncated. IDs are only used
    to distribute rows and may be null or duplicated. Each row is a separate document, so passages in
    duplicate rows count as duplicates. Empty input gives empty output. Output columns overwrite
    existing columns of the same name.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    n_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length(text)) + ROW_BYTES)).first()[0] or 1
    )
    n_buckets = math.ceil(n_bytes / bucket_bytes)
    rows = docs.select(
        F.pmod(F.xxhash64(id_column, text), F.lit(n_buckets)).alias("bucket"),
        pack_row(),
    )
    schema = StructType([rows.schema["row"], *StructType.fromDDL(RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    load_bucket = partial(_Bucket, text=text, min_words=min_words, n_shards=n_buckets)

    def build_probes(bucket: pa.Table) -> pa.Table:
        return load_bucket(bucket).probes.as_rows()

    def extend_hits(bucket: pa.Table, hits: pa.Table) -> pa.Table:
        return load_bucket(bucket).extensions(hits).as_rows()

    def remove_duplicates(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            [bucket["row"], *load_bucket(bucket).without_repeats(responses)],
            schema=arrow_schema,
        )

    # All three passes over the buckets belong to one query, so they reuse the same shuffle.
    buckets = rows.groupBy("bucket")
    hits = _run_shard_lookups(
        buckets.applyInArrow(build_probes, LOOKUP_REQUEST_SCHEMA)
    ).repartition("bucket")
    confirmed = _run_shard_lookups(
        buckets.cogroup(hits.groupBy("bucket")).applyInArrow(
            extend_hits, LOOKUP_REQUEST_SCHEMA
        )
    )
    responses = hits.withColumn("is_hit", F.lit(True)).union(
        confirmed.withColumn("is_hit", F.lit(False))
    )
    results = buckets.cogroup(responses.groupBy("bucket")).applyInArrow(
        remove_duplicates, schema
    )
    return unpack_rows(
        results,
        {text: "kept", **{name: name for name in ("n_words", "n_removed", "repeats")}},
    )


class _LookupRequests:
    """A bucket's shard lookup requests for the word windows at `starts`.

    Windows are deduplicated by their 64-bit `routing_hashes`. The routing hash selects the shard, and
    `keys` identify windows within it. Only windows flagged as `indexed` can be matched by others.
    """

    def __init__(
        self,
        bucket: "_Bucket",
        starts: np.ndarray,
        routing_hashes: np.ndarray,
        keys: np.ndarray,
        indexed: np.ndarray,
    ):
        self._bucket_no = bucket.number
        self._starts = starts
        distinct, self._question_of, counts = np.unique(
            routing_hashes, return_inverse=True, return_counts=True
        )
        self._shards = ((distinct >> 32) * bucket.n_shards >> 32).astype(np.int64)
        self._repeated = counts > 1
        self._keys = np.empty(len(distinct), keys.dtype)
        self._keys[self._question_of] = keys
        self._indexed = np.zeros(len(distinct), bool)
        self._indexed[self._question_of[indexed]] = True

    def as_rows(self) -> pa.Table:
        """Return one `LOOKUP_REQUEST_SCHEMA` row for each shard with keys to look up."""
        shard_starts = np.flatnonzero(np.diff(self._shards, prepend=-1))
        bounds = np.append(shard_starts, len(self._shards))
        return pa.table(
            {
                "bucket": np.full(len(shard_starts), self._bucket_no),
                "shard": self._shards[shard_starts],
                "n_keys": np.diff(bounds),
                "keys": pa.array(
                    [self._keys[a:b].tobytes() for a, b in pairwise(bounds)],
                    pa.binary(),
                ),
                "indexed": _pack_bits(self._indexed, bounds),
                "repeated": _pack_bits(self._repeated, bounds),
            }
        )

    def found(self, responses: pa.Table) -> np.ndarray:
        """Return the start positions of the windows that the shards matched."""
        return self._starts[
            _unpack_bits(responses.sort_by("shard"), "found")[self._question_of]
        ]


class _Bucket:
    """One bucket of texts. Its lookup requests depend only on the texts, so each pass can recompute them."""

    def __init__(self, rows: pa.Table, text: str, min_words: int, n_shards: int):
        self.number = rows["bucket"][0].as_py()
        self.n_shards = n_shards
        self._min_words = min_words
        self._block = (min_words + 1) // 2
        self._originals = rows["row"].combine_chunks().field(text)
        self._texts = to_utf8_bytes(self._originals)
        self._words = TokenizedTexts(self._texts)
        self._hashes = window_hashes(self._words.hashes(), self._block)
        starts = self._words.window_starts(self._block)
        hashes = self._hashes[starts]
        is_block = self._words.places()[starts] % self._block == 0
        # Truncated keys cause a few false positives, which the extension pass filters out.
        self.probes = _LookupRequests(
            self, starts, hashes, hashes.astype(np.uint32), is_block
        )

    def extensions(self, hits: pa.Table) -> _LookupRequests:
        """Build lookup requests for every window of `min_words` words that contains a hit."""
        n_extra_words = self._min_words - self._block
        hit_starts = self.probes.found(hits)
        contains_hit = _spans_to_mask(
            np.maximum(hit_starts - n_extra_words, 0), hit_starts + 1, len(self._words)
        )
        starts = self._words.window_starts(self._min_words)
        starts = starts[contains_hit[starts]]
        # Two blocks, one at each end, cover the whole extension.
        left = self._hashes[starts]
        right = self._hashes[starts + n_extra_words]
        return _LookupRequests(
            self,
            starts,
            combine_hashes(left, right),
            combine_hashes(right, left),
            np.ones(len(starts), bool),
        )

    def without_repeats(self, responses: pa.Table) -> list:
        """Remove duplicate spans using both rounds of lookup responses and return the `RESULT_SCHEMA` columns."""
        is_hit = responses["is_hit"].to_numpy()
        starts = self.extensions(responses.filter(is_hit)).found(
            responses.filter(~is_hit)
        )
        is_duplicate = _spans_to_mask(
            starts, starts + self._min_words, len(self._words)
        )
        spans = [
            _mask_to_spans(is_duplicate[start:end])
            for start, end in pairwise(self._words.bounds)
        ]
        deduplicated = pa.array(
            map(_remove_spans, self._texts, spans), pa.binary(), size=len(spans)
        ).view(pa.string())
        return [
            pc.if_else(self._originals.is_null(), None, deduplicated),
            self._words.counts,
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            spans,
        ]


def _run_shard_lookups(questions: DataFrame) -> DataFrame:
    return questions.groupBy("shard").applyInArrow(
        _lookup_shard_keys, LOOKUP_RESPONSE_SCHEMA
    )


def _lookup_shard_keys(questions: pa.Table) -> pa.Table:
    """Resolve one shard's lookup requests. A key matches if any bucket indexed it and it occurs more than once."""
    bounds = lengths_to_offsets(questions["n_keys"].to_numpy())
    packed = b"".join(questions["keys"].to_pylist())
    keys = np.frombuffer(packed, f"u{len(packed) // bounds[-1]}")
    _, key_indices, request_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    repeated = request_counts > 1
    indexed = np.zeros(len(request_counts), bool)
    repeated[key_indices[_unpack_bits(questions, "repeated")]] = True
    indexed[key_indices[_unpack_bits(questions, "indexed")]] = True
    found = _pack_bits((repeated & indexed)[key_indices], bounds)
    return questions.select(["bucket", "shard", "n_keys"]).append_column("found", found)


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    if not mask.any():
        return []
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2], strict=True))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    if not spans:
        return text
    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    word_offsets = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False))[::2], len(text)
    )
    edges = [0, *word_offsets[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
    )


def _pack_bits(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [np.packbits(flags[start:end]).tobytes() for start, end in pairwise(bounds)],
        pa.binary(),
    )


def _unpack_bits(rows: pa.Table, column: str) -> np.ndarray:
    packed = zip(rows[column].to_pylist(), rows["n_keys"].to_pylist(), strict=True)
    parts = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=count)
        for bits, count in packed
    ]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(bool)
