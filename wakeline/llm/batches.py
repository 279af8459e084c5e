"""Helpers for passing text to NumPy kernels in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wakeline.operators.kernels import register_pickle_by_value

# Kernels allocate several arrays with one element per character. This size keeps them in the CPU cache.
CHUNK_BYTES = 2**18

register_pickle_by_value()


def make_text_udf(
    kernel: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on chunks of whole rows, passing one Arrow array per column.

    The kernel must return one value of `return_type` (a DDL string) per row.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(*chunk), arrow_type) for chunk in iter_chunks(*columns)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def iter_chunks(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Split equal-length columns at row boundaries into chunks of about `CHUNK_BYTES` of text."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    _, starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // CHUNK_BYTES, return_index=True
    )
    for start, end in pairwise([*starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def strings(texts: pa.Array) -> list[str]:
    """Decode each text to a Python string. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as one flat array, along with each text's offsets."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        list(map(len, texts))
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
