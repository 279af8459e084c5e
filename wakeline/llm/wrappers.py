"""Wrapper induction: infer union-free regular expressions over page token streams.

Each page starts as its own wrapper, and two wrappers are merged by aligning them (Crescenzi, Mecca and
Merialdo, "RoadRunner", 2001). Mismatched text becomes a variable slot, consecutive repeats of a
subsequence become a repeated group, and a term present on only one side becomes optional.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import count
from operator import iadd
from typing import NamedTuple

import numpy as np

from wakeline.llm.html_tokens import END, TEXT

GROUP = "#group"
MAX_GROUP_LENGTH = 4


class Evidence(NamedTuple):
    """Statistics for a text term. `digest` is the hash of its text if constant so far, or None for a slot."""

    digest: int | None
    n_pages: int
    n_chars: int
    n_linked: int

    def __add__(self, other: "Evidence") -> "Evidence":
        digest = self.digest if self.digest == other.digest else None
        return Evidence(
            digest,
            self.n_pages + other.n_pages,
            self.n_chars + other.n_chars,
            self.n_linked + other.n_linked,
        )


class Term(NamedTuple):
    """A wrapper tree node: an element with child terms, a `GROUP` of adjacent terms, or a `TEXT`.

    For a text term, `holds` is its `Evidence`, or its block indices in a single-page outline.
    """

    label: str
    body: tuple["Term", ...] = ()
    holds: Evidence | Sequence[int] = ()
    optional: bool = False
    repeated: bool = False

    @classmethod
    def outline(cls, stream: Sequence[str]) -> "Term":
        """Build a wrapper from a single token stream."""
        tokens, block_indices = iter(stream), count()

        def parse_siblings() -> Iterator[Term]:
            while (label := next(tokens, END)) != END:
                yield (
                    cls(TEXT, holds=[next(block_indices)])
                    if label == TEXT
                    else cls(label, _collapse_repeats(parse_siblings()))
                )

        return cls(GROUP, _collapse_repeats(parse_siblings()))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a wrapper and its evidence from `json.dumps` output."""

        def decode_term(label: str, body: list, evidence: list, *flags: bool) -> Term:
            return cls(
                label,
                tuple(decode_term(*term) for term in body),
                Evidence(*evidence) if evidence else (),
                *flags,
            )

        return decode_term(*json.loads(text))

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants in document order."""
        yield self
        for term in self.body:
            yield from term.walk()

    def texts(self) -> list["Term"]:
        """Return the text terms in this subtree in document order."""
        return [term for term in self.walk() if term.label == TEXT]

    def filled(self, evidence: Iterator[Evidence | tuple]) -> "Term":
        """Return a copy with `evidence` assigned to the text terms in document order."""
        if self.label == TEXT:
            return self._replace(holds=next(evidence))
        return self._replace(body=tuple(term.filled(evidence) for term in self.body))

    def __str__(self) -> str:
        """Render the expression, with `$` for a slot and `T` for constant text."""
        pattern = "".join(map(str, self.body))
        if self.label == TEXT:
            pattern = "$" if self.holds[0] is None else "T"
        elif self.label != GROUP:
            pattern = f"<{self.label}>{pattern}</>"
        quantifier = {(True, True): "*", (True, False): "?", (False, True): "+"}.get(
            (self.optional, self.repeated)
        )
        return f"({pattern}){quantifier}" if quantifier else pattern


def generalised(one: Term | None, other: Term | None) -> Term:
    """Merge two aligned terms into a term that matches anything either does. None represents a gap."""
    if one is None or other is None:
        return (one or other)._replace(optional=True)
    body = tuple(generalised(*pair) for pair in align_terms(one.body, other.body))
    optional = one.optional or other.optional
    repeated = one.repeated or other.repeated
    # Extend block lists in place; copying would make collapsing repeats on a long page quadratic.
    return Term(one.label, body, iadd(one.holds, other.holds), optional, repeated)


def align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences to maximize similarity, returning pairs in order with None for gaps."""
    if [term.label for term in left] == [term.label for term in right]:
        return list(zip(left, right, strict=True))
    if not left or not right:
        return [(term, None) for term in left] + [(None, term) for term in right]
    left, right = _group_matching_terms(left, right), _group_matching_terms(right, left)
    left_masks, right_masks = _compute_gap_masks(left, right)
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        skip_left = i < len(left) and left_masks[i] >> j & 1
        skip_right = j < len(right) and (i == len(left) or right_masks[i] >> j & 1)
        if skip_left and skip_right:
            # Order unrelated optional terms by label so that independently built wrappers still align.
            skip_left = left[i].label <= right[j].label
            skip_right = not skip_left
        pairs.append((None if skip_right else left[i], None if skip_left else right[j]))
        i, j = i + (not skip_right), j + (not skip_left)
    return pairs


def _compute_gap_masks(
    left: Sequence[Term], right: Sequence[Term]
) -> tuple[list[int], list[int]]:
    """Return bitmasks for each side marking where skipping its next term does not lower the alignment score.

    Bit j of mask i corresponds to `left[i], right[j]`. Only one row of the score matrix is retained at a
    time, so pages with many thousands of siblings can be aligned.
    """

    def to_bitmask(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    signatures, by_label = {}, {}
    signature_ids = np.array(
        [
            signatures.setdefault(
                (term.label, frozenset(_parent_child_labels(term))), len(signatures)
            )
            for term in right
        ],
        int,
    )
    for (label, right_edges), signature_id in signatures.items():
        by_label.setdefault(label, []).append((signature_id, right_edges))
    prev_scores = np.zeros(len(right) + 1)
    left_masks = []
    right_masks = []
    for term in reversed(left):
        scores = prev_scores.copy()
        if term.label in by_label:
            similarity = np.zeros(len(signatures))
            left_edges = _parent_child_labels(term)
            for signature_id, right_edges in by_label[term.label]:
                similarity[signature_id] = _jaccard_similarity(left_edges, right_edges)
            scores[:-1] = np.maximum(
                prev_scores[:-1], prev_scores[1:] + similarity[signature_ids]
            )
            scores = np.maximum.accumulate(scores[::-1])[::-1]
        left_masks.append(to_bitmask(scores == prev_scores))
        right_masks.append(to_bitmask(scores[:-1] == scores[1:]))
        prev_scores = scores
    return left_masks[::-1], right_masks[::-1]


def _collapse_repeats(terms: Iterator[Term]) -> tuple[Term, ...]:
    """Collapse consecutive sibling subsequences with the same structure into a single repeated term."""
    collapsed: list[Term] = []
    for term in terms:
        collapsed.append(term)
        size = 1
        while size <= MAX_GROUP_LENGTH and size < len(collapsed):
            suffix = _as_single_term(collapsed[-size:])
            start = (
                len(collapsed)
                - size
                - (1 if collapsed[-size - 1].label == suffix.label else size)
            )
            if start >= 0 and _has_same_structure(
                preceding := _as_single_term(collapsed[start:-size]), suffix
            ):
                collapsed[start:] = [
                    generalised(preceding, suffix)._replace(repeated=True)
                ]
                size = 0
            size += 1
    return tuple(collapsed)


def _group_matching_terms(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> list[Term]:
    """Group each subsequence of `terms` that matches one repetition of a group in `other_terms`."""
    terms = list(terms)
    for group in (other for other in other_terms if other.label == GROUP):
        for start in range(len(terms)):
            window = terms[start : start + len(group.body)]
            if _has_same_structure(Term(GROUP, tuple(window)), group):
                terms[start : start + len(window)] = [_as_single_term(window)]
    return terms


def _as_single_term(terms: Sequence[Term]) -> Term:
    return terms[0] if len(terms) == 1 else Term(GROUP, tuple(terms))


def _has_same_structure(one: Term, other: Term) -> bool:
    if one.label != other.label:
        return False
    if one.label == GROUP:
        return len(one.body) == len(other.body) and all(
            map(_has_same_structure, one.body, other.body)
        )
    return _parent_child_labels(one) == _parent_child_labels(other)


def _parent_child_labels(term: Term) -> set[tuple[str, str]]:
    """Return a term's structural signature: the set of (parent, child) label pairs in its subtree."""
    return {
        ("", term.label),
        *(
            (parent.label, child.label)
            for parent in term.walk()
            for child in parent.body
        ),
    }


def _jaccard_similarity(one: set, other: set) -> float:
    return len(one & other) / len(one | other)
