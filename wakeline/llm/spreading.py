"""Salted joins that attach a per-key value to every row when the keys may be heavily skewed.

Rows are salted by a column that varies within a key, and each key's value is replicated only to the
salts present in its rows. A hot key is thus distributed across all tasks, and a rare key is not replicated.
Both functions read `df` twice, so materialize it first if it is expensive to compute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import get_shuffle_partitions

SALTS_PER_PARTITION = 4


def with_group_minimum(
    df: DataFrame, key: str, value: Column, salt_by: str, min_rows: int = 1
) -> DataFrame:
    """Add the minimum `value` per key as `first`, dropping keys with fewer than `min_rows` rows."""
    salted_df = _with_salt(df, salt_by)
    groups_df = salted_df.groupBy(key).agg(
        F.min(value).alias("first"),
        F.count("*").alias("n_rows"),
        F.collect_set("salt").alias("salts"),
    )
    replicated_df = groups_df.filter(F.col("n_rows") >= min_rows).select(
        key, "first", F.explode("salts").alias("salt")
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join on a salted key. `lookup_df` can be any size but must have one row per key."""
    salted_df = _with_salt(df, salt_by)
    salts_df = salted_df.groupBy(key).agg(F.collect_set("salt").alias("salt"))
    replicated_df = lookup_df.join(salts_df, key).withColumn("salt", F.explode("salt"))
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
