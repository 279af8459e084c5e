"""Declarative data quality rules, each with a reason code, a condition and an action."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import any_true

CODE_SEPARATOR = ";"


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that rejects rows where `fires` is true or, if `blanks` is set, nulls that column instead.

    A null condition counts as false. A rule with `needs_previous` reads the `previous` struct.
    """

    code: str
    fires: Column
    blanks: str | None = None
    needs_previous: bool = False


def reason_text(rules: Sequence[Rule]) -> Column:
    """Concatenate the codes of the violated rules in rule order. The result is empty if there are none."""
    return F.concat_ws(
        CODE_SEPARATOR, *[F.when(rule.fires, rule.code) for rule in rules]
    )


def reason_codes(reason: Column | str) -> Column:
    """Split a reason string into an array of distinct, non-empty codes."""
    return F.array_remove(F.array_distinct(F.split(reason, CODE_SEPARATOR)), "")


def is_rejected(rules: Sequence[Rule]) -> Column:
    """Return whether the row violates any rejecting rule. The result is never null."""
    return any_true(rule.fires for rule in rules if not rule.blanks)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `dq_reason` and `rejected`, and null out invalid fields. All rules evaluate the original values."""
    cleaned_cols = {
        field: F.when(
            ~any_true(r.fires for r in rules if r.blanks == field), F.col(field)
        )
        for field in {rule.blanks for rule in rules if rule.blanks}
    }
    dq_cols = {"dq_reason": reason_text(rules), "rejected": is_rejected(rules)}
    return df.withColumns({**dq_cols, **cleaned_cols})


def split_rejected(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into disjoint valid and rejected DataFrames. Rejected rows include `dq_reason`."""
    valid_df = df.filter("NOT rejected").select(*columns)
    return valid_df, df.filter("rejected").select(*columns, "dq_reason")
