"""Set similarity join using MinHash LSH banding to avoid an all-pairs comparison."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import blocked_join
from wakeline.sources.scratch import checkpoint

# More hashes per band yield fewer candidates. At a threshold of 0.5, a pair becomes a candidate with
# probability 4% at similarity 0.2, and 0.1% at similarity 0.1.
HASHES_PER_BAND = 5
FALSE_NEGATIVE_RATE = 0.02


def find_similar_sets(
    sets: DataFrame, threshold: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least `threshold`, which must be below 1.

    `sets` has a unique `name` and a sorted array of distinct `items`. Returns `name_a` and
    `name_b` in ascending order, with the exact `n_shared` and `similarity`. A pair exactly at the
    threshold is missed with probability `false_negative_rate`; more similar pairs are missed less often.

    Identical sets are deduplicated before the search and expanded again only in the output.
    """
    sets = checkpoint(sets.withColumn("set_id", F.unhex(F.md5(F.to_json("items")))))
    # Hashing is CPU-heavy relative to the data size, so partitions must not be coalesced by size.
    n_partitions = sets.sparkSession.sparkContext.defaultParallelism
    distinct_sets = checkpoint(
        sets.select("set_id", "items").distinct().repartition(n_partitions, "set_id")
    )
    verified_pairs = (
        candidate_pairs(distinct_sets, threshold, false_negative_rate)
        .join(distinct_sets.toDF("id_a", "items_a"), "id_a")
        .join(distinct_sets.toDF("id_b", "items_b"), "id_b")
        .withColumn(
            "n_shared", F.size(F.array_intersect("items_a", "items_b")).cast("long")
        )
        .withColumn(
            "similarity",
            F.expr("n_shared / (size(items_a) + size(items_b) - n_shared)"),
        )
        .filter(F.col("similarity") >= threshold)
        .drop("items_a", "items_b")
    )
    set_names = sets.select("set_id", "name")
    with_left_name = verified_pairs.join(set_names.toDF("id_a", "one"), "id_a")
    named_pairs = blocked_join(
        set_names.toDF("id_b", "other"), with_left_name, ["id_b"], "other"
    )
    return named_pairs.filter("id_a <> id_b OR one < other").selectExpr(
        "least(one, other) AS name_a",
        "greatest(one, other) AS name_b",
        "n_shared",
        "similarity",
    )


def candidate_pairs(
    sets: DataFrame, threshold: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> DataFrame:
    """Return `set_id` pairs that share a band hash and have comparable sizes, including self-pairs.

    Each pair is emitted once, for its first matching band.
    """
    n_bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - threshold**HASHES_PER_BAND)
    )
    signatures = checkpoint(
        sets.select(
            "set_id",
            F.size("items").alias("n"),
            _band_keys("items", n_bands).alias("bands"),
        )
    )
    bands = signatures.selectExpr("*", "posexplode(bands) AS (at, band)").selectExpr(
        "set_id", "n", "band", "slice(bands, 1, at)"
    )
    left, right = (
        bands.toDF(f"id_{side}", f"size_{side}", "band", f"earlier_{side}")
        for side in "ab"
    )
    return (
        blocked_join(left, right, ["band"], "id_a")
        .filter("id_a < id_b")
        .filter(
            F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")
        )
        .filter(~F.arrays_overlap("earlier_a", "earlier_b"))
        .select("id_a", "id_b")
        .union(signatures.select("set_id", "set_id"))
    )


def _band_keys(items_col: str, n_bands: int) -> Column:
    """Compute one hash per band. Two sets get the same hash if all their MinHashes in that band match."""

    def min_hash(band: Column, hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                items_col, lambda item: F.xxhash64(item, band, F.lit(hash_index))
            )
        )

    return F.transform(
        F.sequence(F.lit(1), F.lit(n_bands)),
        lambda band: F.xxhash64(
            *[min_hash(band, hash_index) for hash_index in range(HASHES_PER_BAND)]
        ),
    )
