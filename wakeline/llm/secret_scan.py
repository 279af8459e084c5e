"""Detect and redact credentials in text.

All rules are compiled into one minimal DFA, so scanning costs one table lookup per byte regardless of
the number of rules. The DFA runs in reverse and therefore reports where matches *start*, as leftmost
matching requires. Only those few offsets are rescanned to find where the matches end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.automata import SEPARATOR, Automaton
from wakeline.llm.batches import (
    lengths_to_offsets,
    strings,
    make_text_udf,
    to_utf8_bytes,
)

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches `pattern` immediately following the prefix pattern `after`.

    Both patterns are greedy. A secret shorter than `min_length` characters is not reported, but still
    consumes its input. Unlike a counted repetition in the pattern, `min_length` adds no DFA states.
    With `whole_match`, the reported span includes the prefix, which does not count toward `min_length`.
    """

    kind: str
    pattern: str
    min_length: int = 1
    after: str = ""
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        after=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of keys, tokens and credentials in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*KEY-----",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=32),
    SecretRule("bearer", r"[\w.~+/=-]+", min_length=20, after=r"Bearer\x20+"),
    SecretRule("url_login", r"[\w.%-]+:[^\s/?#@]+@", after=r"://"),
)


class SecretScanner:
    """Scan texts for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = list(rules)
        self._combined = Automaton.of_starts(
            [f"(?:{rule.after})(?:{rule.pattern})" for rule in rules]
        )
        self._anchored = [
            (Automaton.anchored(rule.after), Automaton.anchored(rule.pattern))
            for rule in rules
        ]
        if any(
            secret_dfa.accepts[secret_dfa.start, 0] for _, secret_dfa in self._anchored
        ):
            raise ValueError("The pattern of a secret must not match the empty text.")

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as (kind, start, end) with code point offsets, sorted by start, then rule."""
        data = bytes([SEPARATOR]).join(texts)
        byte_values = np.frombuffer(data, np.uint8)
        states = self._combined.states(byte_values[::-1])[::-1]
        starts = np.flatnonzero(self._combined.accepts.any(axis=1)[states])
        matches = sorted(
            (start, rule_idx, secret_start, end)
            for rule_idx, start_mask in enumerate(
                self._combined.accepts[states[starts]].T
            )
            for start, secret_start, end in self._leftmost(
                rule_idx, data, starts[start_mask].tolist()
            )
        )
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        continuations = np.flatnonzero(byte_values & 0xC0 == 0x80)
        results = [[] for _ in texts]
        for start, rule_idx, secret_start, end in matches:
            row = np.searchsorted(offsets, start, side="right") - 1
            rule = self._rules[rule_idx]
            byte_pos = np.array([offsets[row], start, secret_start, end])
            base_cp, start_cp, secret_start_cp, end_cp = (
                byte_pos - np.searchsorted(continuations, byte_pos)
            ).tolist()
            if end_cp - secret_start_cp >= rule.min_length:
                results[row].append((rule.kind, start_cp - base_cp, end_cp - base_cp))
        return results

    def _leftmost(
        self, rule_idx: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield a rule's leftmost non-overlapping matches as (span start, secret start, end) byte offsets."""
        prefix_dfa, secret_dfa = self._anchored[rule_idx]
        last_end = 0
        for start in starts:
            if start < last_end:
                continue
            for secret_start in reversed(list(prefix_dfa.match_ends(data, start))):
                if end := max(secret_dfa.match_ends(data, secret_start), default=0):
                    yield (
                        start if self._rules[rule_idx].whole_match else secret_start
                    ), secret_start, end
                    last_end = end
                    break


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column with the `kind` and the `start` and `end` code point offsets of each match.

    Each rule reports its leftmost non-overlapping matches. Matches from different rules may overlap, and
    are sorted by start offset, then by rule order.

    Null or empty texts have no secrets; long texts are scanned in full. Rows are scanned independently, so
    duplicates are preserved and empty input gives empty output. An existing `secrets` column is overwritten.
    """
    scanner = SecretScanner(rules)
    return docs.withColumn(
        "secrets",
        make_text_udf(lambda texts: scanner.scan(to_utf8_bytes(texts)), SECRETS_SCHEMA)(
            text
        ),
    )


def redact_secrets(text: ColumnLike, secrets: ColumnLike = "secrets") -> Column:
    """Replace each secret in the text with `[kind]`. Overlapping spans are merged and use the first one's kind."""

    def redact(texts: pa.Array, spans: pa.Array) -> list[str]:
        return [
            "".join(_iter_redacted_segments(*row))
            for row in zip(strings(texts), spans.to_pylist(), strict=True)
        ]

    return F.when(F.isnotnull(text), make_text_udf(redact, "string")(text, secrets))


def _iter_redacted_segments(text: str, secrets: list[dict] | None) -> Iterator[str]:
    last_end = 0
    for secret in secrets or ():
        if secret["start"] >= last_end:
            yield f"{text[last_end : secret['start']]}[{secret['kind']}]"
        last_end = max(last_end, secret["end"])
    yield text[last_end:]
