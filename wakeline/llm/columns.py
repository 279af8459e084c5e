"""Column expressions shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike, as_column

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark may inline a projected array into a lambda that indexes it, recomputing the array for
    every element. Binding it to a lambda variable prevents this.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def consecutive_spans(numbers: Column) -> Column:
    """Group an array of distinct integers into maximal spans of consecutive values."""

    def build_spans(sorted_numbers: Column) -> Column:
        starts = F.filter(
            sorted_numbers, lambda x, i: ~F.get(sorted_numbers, i - 1).eqNullSafe(x - 1)
        )
        inclusive_ends = F.filter(
            sorted_numbers, lambda x, i: ~F.get(sorted_numbers, i + 1).eqNullSafe(x + 1)
        )
        return F.zip_with(
            starts, inclusive_ends, lambda start, end: F.struct(start, end + 1)
        )

    return let(F.sort_array(numbers), build_spans).cast(SPANS_TYPE)


def document_key(id_column: str, text: str) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids.

    Documents sort by `id`, nulls last, and then by a hash of the text. Rows that match on both are
    treated as the same document.
    """
    doc_id = as_column(id_column)
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("digest"),
    )


def pack_row(columns: Sequence[str] | None = None) -> Column:
    """Pack `columns` (default: all) into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*columns or ["*"]).alias("row")


def unpack_rows(df: DataFrame, outputs: dict[str, ColumnLike]) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `outputs`, overwriting columns with the same name."""
    temp_column = f"_outputs_{uuid.uuid4().hex}"
    output_struct = F.struct(
        *[as_column(value).alias(name) for name, value in outputs.items()]
    )
    unpacked = df.select("row", output_struct.alias(temp_column)).select(
        "row.*", temp_column
    )
    return unpacked.withColumns(
        {name: F.col(temp_column)[name] for name in outputs}
    ).drop(temp_column)
