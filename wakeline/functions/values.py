"""Null and NaN handling, plus general-purpose column helpers.

Spark sorts NaN above every number, and both a filter and its negation drop rows whose condition is null.
These helpers apply one convention: missing values are null, and predicates on them are false.
"""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnLike) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def finite_or_null(value: ColumnLike) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) <= sys.float_info.max, number)


def holds(condition: ColumnLike) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def any_true(conditions: Iterable[ColumnLike]) -> Column:
    """Check whether at least one condition is true. Never returns null."""
    return holds(reduce(operator.or_, map(as_column, conditions), F.lit(False)))


def sum_or_zero(value: ColumnLike) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def stack_columns(columns: Iterable[str], name: str, value: str) -> Column:
    """Return a generator expression that unpivots each column into a (`name`, `value`) row.

    Intended for arrays and structs, for which `DataFrame.unpivot` loses Spark's code generation.
    """
    structs = [
        F.struct(F.lit(column).alias(name), F.col(column).alias(value))
        for column in columns
    ]
    return F.inline(F.array(*structs))
