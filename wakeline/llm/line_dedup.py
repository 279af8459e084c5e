"""Deduplicate runs of lines across a corpus using winnowing.

The minimum of every `min_run` consecutive line hashes is selected as a fingerprint, so identical runs of
that length always share one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each occurrence of
a fingerprint is joined to its first occurrence, and the match is extended in both directions.

Two occurrences may also match each other where both differ from the first. Windows not covered by a
match are therefore grouped by their line hashes, which finds the rest without an all-pairs comparison.

A line may be a whole paragraph, so a run too short for winnowing can still be a long passage. Each such
window is fingerprinted directly and needs no match extension.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import holds
from wakeline.llm.columns import (
    WHITESPACE_PATTERN,
    document_key,
    indices,
    let,
    pack_row,
    consecutive_spans,
    unpack_rows,
)
from wakeline.llm.spreading import with_group_minimum
from wakeline.sources.scratch import materialize

MIN_RUN = 3

# A run with more words than this counts as a passage, regardless of its line count.
PASSAGE_WORDS = 50

# A line break followed by a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = MIN_RUN,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate runs of `min_run` or more lines, keeping the first occurrence by id and line number.

    Shorter duplicate runs are also removed if they exceed `PASSAGE_WORDS` words, split on ASCII whitespace.

    Returns each row with its deduplicated `text`, plus `n_lines`, `n_removed` and `removed_runs` (the
    removed line spans). Lines are trimmed and compared by 64-bit hash. Blank lines are not counted and
    are kept or removed with the preceding line. The earlier run may be in the same document and may
    overlap the later one, so a long run of identical lines collapses to a single line.

    Null or blank text has no lines and is unchanged, and long texts are not truncated. Null ids sort
    last, and ties on id are broken by text hash. Rows with the same id and text are treated as one document
    and get the same result. Empty input returns no rows. Output columns overwrite those of the same name.
    """
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    doc_key = document_key(id_column, text).alias("doc")
    fingerprints = let(
        _line_hashes(F.col(text)), lambda hashes: _winnow(hashes, min_run)
    )
    occurrences = materialize(docs.select(doc_key, F.inline(fingerprints)))
    matches = materialize(_extend_matches(occurrences, min_run))
    duplicate_runs = matches.filter(
        F.col("above") + F.col("below") + 1 >= min_run
    ).select(
        "doc",
        F.sequence(
            F.col("line") - F.col("above"), F.col("line") + F.col("below")
        ).alias("lines"),
    )
    passages = materialize(
        docs.select(doc_key, F.inline(_passage_fingerprints(F.col(text), min_run)))
    )
    duplicate_lines = (
        duplicate_runs.union(_find_remaining_repeats(matches, min_run))
        .union(
            _get_later_occurrences(passages, "fingerprint").select(
                "doc", F.sequence("line", "last_line")
            )
        )
        .select("doc", F.explode("lines").alias("line"))
        .groupBy("doc")
        .agg(F.collect_set("line").alias("removed"))
    )
    return _delete_lines(
        docs.select(pack_row(), doc_key).join(duplicate_lines, "doc", "left"), text
    )


def _split_lines(text: Column) -> Column:
    """Split text into non-blank lines, each including any blank lines that follow it."""
    segments = F.split(F.coalesce(text, F.lit("")), LINE_BREAK_PATTERN)
    return F.filter(segments, lambda segment, i: (i > 0) | segment.rlike(r"\S"))


def _trimmed_lines(text: Column) -> Column:
    return F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(string.whitespace))
    )


def _line_hashes(text: Column) -> Column:
    return F.transform(_trimmed_lines(text), lambda line: F.xxhash64(line))


def _passage_fingerprints(text: Column, min_run: int) -> Column:
    """Return (`fingerprint`, `line`, `last_line`) per window of under `min_run` lines and over `PASSAGE_WORDS` words."""

    def summarize_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("digest"),
            F.size(F.split(line, WHITESPACE_PATTERN)).alias("n_words"),
        )

    def find_passages(lines: Column, size: Column) -> Column:
        def is_passage(start: Column) -> Column:
            n_words = F.aggregate(
                F.slice(lines, start + 1, size),
                F.lit(0),
                lambda acc, line: acc + line.n_words,
            )
            return n_words > PASSAGE_WORDS

        def fingerprint_window(start: Column) -> Column:
            fingerprint = F.xxhash64(F.slice(lines, start + 1, size).digest).alias(
                "fingerprint"
            )
            return F.struct(
                fingerprint, start.alias("line"), (start + size - 1).alias("last_line")
            )

        return F.transform(
            F.filter(indices(F.size(lines) - size + 1), is_passage), fingerprint_window
        )

    def find_all_passages(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                indices(F.lit(min_run - 1)), lambda i: find_passages(lines, i + 1)
            )
        )

    return let(F.transform(_trimmed_lines(text), summarize_line), find_all_passages)


def _argmin(window: Column) -> Column:
    """Return the zero-based index of the first minimum hash in a window."""
    return (F.array_position(window, F.array_min(window)) - 1).cast("int")


def _winnow(hashes: Column, min_run: int) -> Column:
    """Select each window's minimum hash as a `fingerprint`, with its `line` and a centered `context` of hashes."""
    window_starts = indices(F.size(hashes) - min_run + 1)
    selected_lines = F.transform(
        window_starts,
        lambda start: start + _argmin(F.slice(hashes, start + 1, min_run)),
    )
    return F.transform(
        F.array_distinct(selected_lines),
        lambda line: F.struct(
            hashes[line].alias("fingerprint"),
            line.alias("line"),
            F.array(
                *[
                    F.get(hashes, line + offset)
                    for offset in range(1 - min_run, min_run)
                ]
            ).alias("context"),
        ),
    )


def _extend_matches(occurrences: DataFrame, min_run: int) -> DataFrame:
    """Return each later occurrence of a fingerprint, with how many lines `above` and `below` match the first.

    Matches are extended only to the edge of the context. Lines beyond it are covered by the next fingerprint.
    """

    def match_length(context_indices: range) -> Column:
        match_flags = [
            holds(F.col("context")[i] == F.col("first.context")[i])
            for i in context_indices
        ]
        return (F.array_position(F.array(*match_flags, F.lit(False)), False) - 1).cast(
            "int"
        )

    lengths = {
        "above": match_length(range(min_run - 2, -1, -1)),
        "below": match_length(range(min_run, 2 * min_run - 1)),
    }
    later_occurrences = _get_later_occurrences(occurrences, "fingerprint", "context")
    return later_occurrences.withColumns(lengths).drop("first", "fingerprint")


def _find_remaining_repeats(matches: DataFrame, min_run: int) -> DataFrame:
    """Return the lines of windows that duplicate each other but differ from their fingerprint's first occurrence."""
    offset, window = F.col("lead"), F.col("window")
    unmatched = (
        matches.withColumn("lead", F.explode(indices(F.lit(min_run))))
        .filter((offset > F.col("above")) | (min_run - 1 - offset > F.col("below")))
        .withColumn("window", F.slice("context", min_run - offset, min_run))
        .filter((_argmin(window) == offset) & F.forall(window, F.isnotnull))
        .select("doc", (F.col("line") - offset).alias("line"), "window")
    )
    return _get_later_occurrences(unmatched, "window").select(
        "doc", F.sequence("line", F.col("line") + min_run - 1)
    )


def _get_later_occurrences(
    occurrences: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Return all but the first occurrence of each key, with the first attached as the `first` column."""
    with_first = with_group_minimum(
        occurrences, key, F.struct("doc", "line", *extra_columns), "doc", min_rows=2
    )
    return with_first.filter("doc <> first.doc OR line <> first.line")


def _delete_lines(df: DataFrame, text: str) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), "removed")
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    original_text = F.col("row")[text]
    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    output_columns = {
        text: F.when(F.isnull("removed"), original_text).otherwise(
            let(F.col("lines"), join_remaining_lines)
        ),
        "n_lines": F.size("lines").cast("long"),
        "n_removed": F.size(removed_indices).cast("long"),
        "removed_runs": consecutive_spans(removed_indices),
    }
    return unpack_rows(
        df.withColumn("lines", _split_lines(original_text)), output_columns
    )
