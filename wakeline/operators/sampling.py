"""Random samples of an exact size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAFETY_SIGMAS = 10


def sample_exactly(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are at most `size`.

    Assigns each row a random number and keeps the rows with the smallest ones. Only rows below a
    threshold are sorted, so the sort handles about `size` rows regardless of table size. The
    threshold has a margin of ten standard deviations, so the probability of too few rows is below 1e-20.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    threshold = (size + SAFETY_SIGMAS * math.sqrt(size) + SAFETY_SIGMAS**2) / n_rows
    candidates = df.withColumn("_draw", F.rand(seed)).filter(F.col("_draw") < threshold)
    return candidates.orderBy("_draw").limit(size).drop("_draw")
