"""Allow or block URLs using bit-parallel glob matching.

Each character of each rule maps to one bit in a state vector that may span multiple machine words.
For each URL character, the state is shifted by one and masked with the positions that accept that
character; `*` keeps its position active (Baeza-Yates and Gonnet's Shift-And, 1992). Matching needs no
joins or shuffles, and no rule or URL can cause backtracking.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.values import ColumnLike
from wakeline.llm.batches import to_code_points, strings, make_text_udf
from wakeline.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"

# A canonical URL is a dot, the host, this separator and the path. Neither host nor path can contain it.
HOST_END = "#"

# Number of machine words of state updated per step, across all URLs in a batch.
STATE_WORDS = 2**16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs matching a `pattern` such as `example.com/de/` or `ads*.example.org/*.gif`.

    The part before the first slash matches the host and all its subdomains; the rest matches a path
    prefix. In either part, `*` matches any sequence of characters and `?` matches a single character.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def glob(self) -> str:
        """The pattern expanded to match a full canonical URL."""
        host, slash, path = self.pattern.partition("/")
        return f"*.{host.encode().lower().decode()}{HOST_END}{slash}{path}*"


class GlobAutomaton:
    """Globs compiled into Shift-And bitmasks. Wildcards match any character except `HOST_END`."""

    def __init__(self, globs: list[str]):
        # Mask 0 is shared by all characters that do not appear in any glob.
        self._alphabet = np.array(
            sorted(map(ord, set("".join(globs)) - set("*?") | {HOST_END}))
        )
        symbols = {chr(code): index for index, code in enumerate(self._alphabet, 1)}
        wildcard = np.arange(len(symbols) + 1) != symbols[HOST_END]
        self._n_words = sum(len(glob.replace("*", "")) + 1 for glob in globs) // 64 + 1
        self._enter, self._stay = np.zeros((2, len(wildcard), self._n_words), np.uint64)
        self._initial, self._final = np.zeros((2, self._n_words), np.uint64)
        self._final_bits, bit = [], 0
        for glob in globs:
            self._initial[bit // 64] |= _state_bit_mask(bit)
            for character in glob:
                if character == "*":
                    self._stay[wildcard, bit // 64] |= _state_bit_mask(bit)
                else:
                    bit += 1
                    self._enter[
                        symbols.get(character, wildcard), bit // 64
                    ] |= _state_bit_mask(bit)
            self._final[bit // 64] |= _state_bit_mask(bit)
            self._final_bits.append(bit)
            bit += 1

    def first_matches(self, texts: list[str]) -> Iterator[int | None]:
        """Yield the index of the first glob that fully matches each text, or None if there is no match."""
        batch_size = max(STATE_WORDS // self._n_words, 1)
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._final
            word_index = (accepted != 0).argmax(axis=1)
            word = accepted[np.arange(len(accepted)), word_index]
            glob_indices = np.searchsorted(
                self._final_bits, 64 * word_index + np.bitwise_count(~word & (word - 1))
            )
            yield from np.where(word != 0, glob_indices, None)

    def _run(self, texts: list[str]) -> np.ndarray:
        """Return the final state for each text. Steps are vectorized across texts, sorted longest first."""
        codes, bounds = to_code_points(texts)
        alphabet_positions = np.searchsorted(self._alphabet, codes, side="right")
        symbols = np.where(
            self._alphabet[alphabet_positions - 1] == codes, alphabet_positions, 0
        )
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        states = np.tile(self._initial, (len(texts), 1))
        for offset, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            state = states[:n_active]
            current_symbols = symbols[starts[:n_active] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (
                shifted & self._enter[current_symbols]
                | state & self._stay[current_symbols]
            )
        return states[np.argsort(order)]


def url_host(url: ColumnLike) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 1)
    )


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule` (the matched pattern) and `verdict` columns for each URL.

    The longest matching pattern takes precedence. Ties are broken by preferring block rules, then by
    code point order. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path; long URLs are not truncated. Rows are
    evaluated independently, so duplicates are preserved and empty input gives empty output. Output
    columns overwrite existing columns of the same name.
    """
    ranked = sorted(
        set(rules),
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    )
    automaton = GlobAutomaton([rule.glob for rule in ranked])
    decisions = {None: (None, default)} | {
        index: (rule.pattern, rule.verdict) for index, rule in enumerate(ranked)
    }

    def match_rules(canonical_urls: pa.Array) -> list[tuple[str | None, str]]:
        return [
            decisions[index]
            for index in automaton.first_matches(strings(canonical_urls))
        ]

    host, path = url_host(url), url_path(url)
    canonical = F.concat(F.lit("."), host, F.lit(HOST_END), path)
    decision = make_text_udf(match_rules, "rule string, verdict string")(canonical)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )


def _state_bit_mask(bit_index: int) -> np.uint64:
    """Return the mask for a state bit within its machine word."""
    return np.uint64(1 << bit_index % 64)
