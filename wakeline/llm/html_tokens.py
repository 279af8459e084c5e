"""Tokenize an HTML page into a well-nested stream of block tags and text.

Inline markup is merged into the surrounding text, and content that a browser would not render is skipped.
Missing end tags are inserted, so pages from one template produce similar streams even with malformed HTML.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

from wakeline.llm.furniture import wraps_main_content, is_boilerplate_label

TEXT, END = "#text", "/"

# Wrappers are traversed recursively, so plain containers beyond this depth are flattened, except the innermost ones.
MAX_DEPTH = 60
INNERMOST_LEVELS = 20

# HTML elements that break the text flow. Block tags open a container, while break tags only split the text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
BREAK_TAGS = frozenset(["hr", "body"])

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Every alternative can terminate at end of input, so unclosed markup causes no backtracking.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|noscript|template|textarea|select|iframe|svg)(?![^\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PATTERN = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
LONG_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """The text between two block tags, and the number of its characters that are link text."""

    text: str
    n_linked: int


class Tokens:
    """A tokenized page: a `stream` of labels, `END` and `TEXT` tokens, with one entry in `blocks` per `TEXT`.

    A label is a tag followed by the names in its class, id and role attributes, with digits removed.
    """

    def __init__(self, page: str):
        self.stream: list[str] = []
        self.blocks: list[Block] = []
        self._open: list[str] = []
        self._n_open: dict[str, int] = {}
        self._is_deep = False
        leading_text, *parts = MARKUP_PATTERN.split(page)
        fragments = [leading_text]
        n_link_chars = 0
        in_link = False
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS or tag in BREAK_TAGS:
                self._add_text(fragments, n_link_chars)
                fragments, n_link_chars = [], 0
                in_link = in_link and not slash
                if slash:
                    self._end(tag)
                elif tag in BLOCK_TAGS:
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not slash and "href" in attributes.lower()
            elif tag == "br":
                fragments.append(" ")
            if text:
                fragments.append(text)
                n_link_chars += len(text.strip()) if in_link else 0
        self._add_text(fragments, n_link_chars)
        self.stream += [END] * len(self._open)
        if self._is_deep:
            self.stream = list(_flatten_deep_containers(self.stream))

    def _add_text(self, fragments: list[str], n_link_chars: int) -> None:
        if fragments and (
            text := " ".join("".join(map(_decode_entities, fragments)).split())
        ):
            self.stream.append(TEXT)
            self.blocks.append(Block(text, min(n_link_chars, len(text))))

    def _start(self, tag: str, attributes: str) -> None:
        while self._open and (
            self._open[-1] == "p"
            or self._open[-1] in IMPLICITLY_CLOSED_TAGS.get(tag, ())
        ):
            self._end(self._open[-1])
        self._open.append(tag)
        self._n_open[tag] = self._n_open.get(tag, 0) + 1
        self._is_deep |= len(self._open) > MAX_DEPTH
        self.stream.append(
            " ".join([tag, *_extract_names(attributes.lower())]) if attributes else tag
        )

    def _end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._n_open.get(tag):
            closed_tag = self._open.pop()
            self._n_open[closed_tag] -= 1
            self.stream.append(END)


def _flatten_deep_containers(stream: list[str]) -> Iterator[str]:
    """Unwrap deeply nested containers that have the same role as a deeply nested ancestor.

    There are few roles, so this bounds the depth while preserving the set of roles enclosing each text.
    """
    roles = _get_container_roles(stream)
    open_roles = set()
    stack = []
    for i, label in enumerate(stream):
        should_emit = True
        if label == END:
            role, should_emit = stack.pop()
            if should_emit:
                open_roles.discard(role)
        elif label != TEXT:
            role = roles.get(i)
            should_emit = role is None or role not in open_roles
            open_roles.add(role)
            stack.append((role, should_emit))
        if should_emit:
            yield label


def _get_container_roles(stream: list[str]) -> dict[int, str]:
    """Map the stream index of each deep element outside the innermost levels to its tag or boilerplate category."""
    roles, stack = {}, []
    for i, label in enumerate(stream):
        if label == END:
            start, tag, tags, height = stack.pop()
            if len(stack) >= MAX_DEPTH and height > INNERMOST_LEVELS:
                # Headers get a separate role because they may contain the headline.
                role = "header furniture" if "header" in stream[start] else "furniture"
                roles[start] = (
                    role
                    if is_boilerplate_label(stream[start])
                    and not wraps_main_content(tag, tags)
                    else tag
                )
            if stack:
                parent_start, parent_tag, parent_tags, parent_height = stack[-1]
                stack[-1] = (
                    parent_start,
                    parent_tag,
                    parent_tags | tags,
                    max(parent_height, height + 1),
                )
        elif label != TEXT:
            tag = label.partition(" ")[0]
            stack.append((i, tag, {tag}, 1))
    return roles


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return (
        html.unescape(LONG_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _extract_names(attributes: str) -> list[str]:
    values = dict(ATTRIBUTE_PATTERN.findall(attributes))
    names = {
        name
        for key in ("class", "id", "role")
        for name in NAME_PATTERN.findall(values.get(key, ""))
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        names.add("hidden")
    return sorted(names)
