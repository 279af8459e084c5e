"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wakeline.operators.scans import LastKnown, NextKnown
from wakeline.operators.sequences import Sequences
from wakeline.session import get_broadcast_threshold
from wakeline.sources.scratch import checkpoint_with_metrics

NUM_SALTS = 32
BLOCK_ROWS = 256


class Lookup:
    """A checkpointed lookup table with one or a few rows per key, whose size sets the join strategy.

    Tables such as per-ship statistics are usually small but grow with the fleet. A table within
    the broadcast threshold is broadcast. Larger ones use a salted shuffle join, which spreads a
    hot key's rows across many tasks. Keys are compared with null-safe equality.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        row_bytes = F.expr(_estimated_size_sql("", table.schema))
        self.table, metrics = checkpoint_with_metrics(
            table, n_rows=F.count("*"), n_bytes=F.sum(row_bytes)
        )
        self.n_rows = metrics["n_rows"]
        if not self.n_rows:
            # Mark the table as empty in the plan, so the optimizer can eliminate joins with it.
            self.table = self.table.limit(0)
        self.is_small = (metrics["n_bytes"] or 0) <= get_broadcast_threshold(
            table.sparkSession
        )

    @property
    def hinted(self) -> DataFrame:
        """The table for use in custom joins, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.is_small else self.table

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table onto `df`; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        table = self.table.withColumnsRenamed(
            {key: f"_lookup_{key}" for key in self.keys}
        )
        conditions = [
            F.col(key).eqNullSafe(F.col(f"_lookup_{key}")) for key in self.keys
        ]
        if self.is_small:
            table = F.broadcast(table)
        else:
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
            )
            conditions.append(
                F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)) == F.col("_salt")
            )
        return df.join(table, conditions, how).drop(
            "_salt", *[f"_lookup_{key}" for key in self.keys]
        )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    sequences: Sequences,
    columns: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Match each left row to the latest right row at or before it, or if `forward` the earliest at or after.

    Both sides must have the key and order columns of `sequences`, and `right` must be unique on them.
    The matched row's `columns` are returned in the `match` struct, which is null if there is no match.
    The sides are unioned and scanned, which avoids generating candidate pairs.
    """
    sort_columns = [*sequences.keys, *sequences.order]
    combined = left.withColumn("_turn", F.lit(0)).unionByName(
        right.select(*sort_columns, F.struct(*columns).alias("_fact")).withColumn(
            "_turn", F.lit(1 if forward else -1)
        ),
        allowMissingColumns=True,
    )
    nearest = NextKnown("_fact") if forward else LastKnown("_fact")
    matched = sequences.scan(combined, ties=["_turn"], match=nearest)
    return matched.filter("_turn = 0").select(*left.columns, "match")


def blocked_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], left_id_column: str
) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join on `join_keys`.

    The cost is quadratic in the rows per key, which Spark's byte-based skew handling does not
    detect. Left rows of hot keys are therefore hashed into blocks, and each right row is replicated
    to every block of its key, spreading the work across tasks.
    """
    block_counts = left.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks")
    )
    hot_keys = Lookup(block_counts.filter("_blocks > 1"), join_keys)
    if not hot_keys.n_rows:
        return left.join(right, list(join_keys))
    n_blocks = F.coalesce("_blocks", F.lit(1))
    salted = hot_keys.join(left, "left").withColumn(
        "_block", F.pmod(F.hash(left_id_column), n_blocks)
    )
    replicated = hot_keys.join(right, "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return (
        salted.drop("_blocks")
        .join(replicated.drop("_blocks"), [*join_keys, "_block"])
        .drop("_block")
    )


def _estimated_size_sql(prefix: str, schema: StructType) -> str:
    """Build SQL that estimates a row's or struct's size in bytes: 8 per field plus variable-length data."""
    terms = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        name = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_estimated_size_sql(f"{name}.", field.dataType))
        elif isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType):
            terms.append(
                f"coalesce(octet_length(to_json({name})) + 8 * size({name}), 0)"
            )
    return " + ".join(terms)
