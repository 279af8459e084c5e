"""Approximate quantiles from mergeable sketches, in a single pass."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import stack_columns
from wakeline.session import get_shuffle_partitions

# A KLL sketch of size k has a rank error of about 2.7 / k at 99% confidence. Use twice that factor.
SKETCH_SIZE_FACTOR = 5.4


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles of several double columns per group.

    Returns the exact `n_values` and an `estimates` array matching `probabilities` for each group and
    `feature`. Nulls are ignored, and `estimates` is null if there are no values. A hot key receives a
    sketch from every task, so sketches are merged in two stages rather than all in one task.
    """
    sketch_size = math.ceil(SKETCH_SIZE_FACTOR / rank_error)
    salt = F.spark_partition_id() % math.isqrt(get_shuffle_partitions(df.sparkSession))
    n_values = F.kll_sketch_get_n_double("sketch")
    estimates = F.when(
        n_values > 0,
        F.kll_sketch_get_quantile_double("sketch", F.lit(list(probabilities))),
    )
    return (
        df.withColumn("_branch", salt)
        .groupBy(*keys, "_branch")
        .agg(
            *[
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in features
            ]
        )
        .groupBy(*keys)
        .agg(
            *[
                F.kll_merge_agg_double(name, sketch_size).alias(name)
                for name in features
            ]
        )
        .select(*keys, stack_columns(features, "feature", "sketch"))
        .select(
            *keys, "feature", n_values.alias("n_values"), estimates.alias("estimates")
        )
    )
