"""Cluster near-duplicate documents by SimHash fingerprint.

If the 64 bits are split into more blocks than the maximum Hamming distance, near duplicates match on at
least `n_blocks - max_distance` blocks. Each combination of that many blocks forms a join key, and
candidates that share a key are verified by Hamming distance (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007).

Only distinct fingerprints are joined, and each task emits a spanning forest instead of all its edges.
A hot key is hash-partitioned into tiles, which are first clustered independently. This puts almost all
of a large near-duplicate cluster in one component, so only the rest are replicated to all of the key's tiles.
"""

import math
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.batches import make_text_udf, to_utf8_bytes
from wakeline.llm.columns import document_key, pack_row
from wakeline.llm.spreading import salted_join, with_group_minimum
from wakeline.llm.words import TokenizedTexts
from wakeline.operators.graph import connected_components, local_connected_components
from wakeline.operators.joins import Lookup
from wakeline.operators.kernels import map_groups
from wakeline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 256

# Approximate cost of shuffling one extra key per fingerprint, measured in comparisons.
KEY_COST = 64


def simhash(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint, setting each bit that is set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased first. A text shorter than a shingle counts as one; a text with no words gives 0.
    """
    return make_text_udf(partial(_compute_fingerprints, size=shingle_words), "long")(
        text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and blank
    texts have fingerprint 0 and are matched normally; long texts are hashed in full. Duplicate rows are
    preserved. `component_id` is null only if every id in the group is null. Empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    hashed_df, components_df = _compute_fingerprint_components(
        docs, shingle_words, max_distance, id_column, text
    )
    canonical_df = with_group_minimum(
        components_df, "component", F.col("doc"), "fingerprint"
    )
    groups_df = salted_join(
        hashed_df, canonical_df.select("fingerprint", "first"), "fingerprint", "doc"
    )
    return groups_df.select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id from each of the `near_duplicate_groups`, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    _, components_df = _compute_fingerprint_components(
        docs, shingle_words, max_distance, id_column, text
    )
    min_df = components_df.groupBy("component").agg(F.min("doc").alias("doc"))
    # Match the materialized key's exact type so the join needs no cast and can share the window's shuffle.
    keyed_df = docs.select(
        pack_row(),
        document_key(id_column, text).cast(min_df.schema["doc"].dataType).alias("doc"),
    )
    row_num = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    # Applying the window before the join lets each task drop duplicate rows ahead of the shuffle.
    return (
        keyed_df.withColumn("copy_no", row_num)
        .filter("copy_no = 1")
        .join(min_df, "doc", "left_semi")
        .select("row.*")
    )


def hamming_components(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Label each row with its connected `component`. Expects materialized rows with distinct `fingerprint`s."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    masks = key_masks(fingerprints_df.count(), max_distance)
    keyed_df = fingerprints_df.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"),
    )
    tile_counts_df = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    hot_keys = Lookup(tile_counts_df.filter("n_tiles > 1"), ["key"])
    tile = F.pmod(F.xxhash64("fingerprint", "key"), F.coalesce("n_tiles", F.lit(1)))
    tiled_df = hot_keys.join(keyed_df, "left").withColumn("tile", tile)
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges_df = map_groups(
        tiled_df.drop("n_tiles"), ["key", "tile"], [], find_edges, "src long, dst long"
    )
    components_df = materialize(
        _merged(fingerprints_df.withColumn("component", F.col("fingerprint")), edges_df)
    )
    if not hot_keys.n_rows:
        return components_df
    members = tiled_df.filter("n_tiles > 1").join(
        components_df.select("fingerprint", "component"), "fingerprint"
    )
    return materialize(
        _merged(
            components_df, _find_cross_tile_edges(materialize(members), max_distance)
        )
    )


def key_masks(n_fingerprints: int, max_distance: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

    More blocks produce more keys, but longer ones with fewer random collisions. The block count is chosen
    to minimize cost for the number of fingerprints; it does not affect which pairs are found.
    """

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            64 * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (KEY_COST + expected_collisions)

    n_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64)


def _compute_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc` key and `fingerprint`, and each distinct fingerprint's minimum `doc` and `component`."""
    hashed_df = materialize(
        docs.select(
            document_key(id_column, text).alias("doc"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    return hashed_df, hamming_components(distinct_df, max_distance)


def _compute_fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    words = TokenizedTexts([text.lower() for text in to_utf8_bytes(texts)])
    is_start = words.places() == 0
    is_start[words.window_starts(size)] = True
    starts = np.flatnonzero(is_start)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], words.counts)[starts])
    bits = np.unpackbits(
        words.phrase_hashes(starts, ends, HASH_SEED).view(np.uint8)
    ).reshape(-1, 64)
    majority_bits = [
        bits[start:end].sum(axis=0, dtype=np.uint32) > (end - start) // 2
        for start, end in pairwise(np.searchsorted(starts, words.bounds).tolist())
    ]
    return np.packbits(majority_bits).view(np.int64)


def _find_spanning_edges(
    members: pa.Table, bounds: np.ndarray, max_distance: int
) -> pa.Table:
    """Verify candidate pairs within each tile and link each fingerprint to the minimum of its component."""
    fingerprints = members["fingerprint"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    rows, pairs = np.arange(len(bits)), []
    for offset in count(1):
        rows = rows[rows + offset < tile_end[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        pairs.append([nodes[matches], nodes[matches + offset]])
        if not len(rows):
            break
    roots = distinct[
        local_connected_components(len(distinct), *np.concatenate(pairs, axis=1))
    ]
    return pa.table({"src": distinct, "dst": roots}).filter(distinct != roots)


def _find_cross_tile_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between each hot key's components. Every such edge has an endpoint outside the key's largest one."""
    largest_df = (
        members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    probes_df = (
        salted_join(members, largest_df, "key", "fingerprint")
        .filter("component <> largest")
        .selectExpr(
            "key",
            "explode(sequence(0, n_tiles - 1)) AS tile",
            "fingerprint AS visitor",
            "component AS src",
        )
    )
    is_match = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("visitor"))) <= max_distance
    )
    candidates_df = members.withColumnRenamed("component", "dst").join(
        probes_df, ["key", "tile"]
    )
    return candidates_df.filter(is_match & (F.col("src") != F.col("dst"))).select(
        "src", "dst"
    )


def _merged(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Merge components connected by `edges_df`, assigning their rows the same `component` label."""
    mapping_df = connected_components(edges_df).toDF("component", "merged")
    joined_df = components_df.join(mapping_df, "component", "left")
    return joined_df.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
