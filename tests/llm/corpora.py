"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources.tables import create_literal_df

# Names of intermediate columns used by the operators.
INTERNAL_COLUMN_NAMES = "row doc id first salt bucket part lines removed words before lot wrapper shingle".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` rows."""
    return create_literal_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that conflict with the internal columns and `output_columns`, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b", *output_columns]}
    )


def kept_its_own_columns(row) -> bool:
    """Return whether the columns that `with_conflicting_columns` adds by default are unchanged in `row`."""
    return all(row[name] == name for name in [*INTERNAL_COLUMN_NAMES, "a.b"])


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate lowercase words sampled uniformly from a vocabulary of `vocab_size` words."""
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(f"t{rng.randrange(vocab_size)}" for _ in range(n_words)).translate(
        digits_to_letters
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_consecutive_spans(indices: set[int]) -> list[tuple[int, int]]:
    starts = sorted(index for index in indices if index - 1 not in indices)
    return list(
        zip(
            starts,
            sorted(index + 1 for index in indices if index + 1 not in indices),
            strict=True,
        )
    )


def normalize_rows(rows) -> list[str]:
    """Normalize Rows or equivalent tuples for order-independent comparison."""

    def to_nested_lists(value):
        return (
            [to_nested_lists(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        )

    return sorted(repr(to_nested_lists(row)) for row in rows)
