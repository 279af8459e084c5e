"""Locate the article content in a wrapper using text statistics and HTML markup."""

from collections.abc import Iterator

from wakeline.llm.furniture import wraps_main_content, is_boilerplate_label
from wakeline.llm.html_tokens import TEXT
from wakeline.llm.wrappers import GROUP, Term

# Minimum number of pages on which a text must be identical to count as template text.
MIN_PAGES_FOR_CONSTANT = 3

# Minimum share of the prose among sibling terms that one must hold to be chosen as the article container.
ARTICLE_SHARE = 0.6

HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
PROSE_TAGS = HEADINGS | {"blockquote", "dl", "ol", "p", "pre", "ul"}
LAYOUT_LABELS = frozenset(["div", "table", "td", "tr"])


def find_article_slots(wrapper: Term) -> list[int]:
    """Return the indices of the wrapper's text slots that make up the article, in document order."""
    prose = [
        text for part in _find_article_parts(wrapper) for text in _iter_prose(part)
    ]
    # If no text varies, the pages are duplicates, so constant text is not treated as template text.
    if n_pages := max(
        (text.holds.n_pages for text in prose if text.holds.digest is None), default=0
    ):
        min_pages = max(MIN_PAGES_FOR_CONSTANT, n_pages / 2)
        prose = [
            text
            for text in prose
            if text.holds.digest is None or text.holds.n_pages < min_pages
        ]
    prose_ids = set(map(id, prose))
    return [
        index for index, text in enumerate(wrapper.texts()) if id(text) in prose_ids
    ]


def _find_article_parts(region: Term) -> list[Term]:
    """Return the smallest term containing the article, prepending the preceding headline if it has none."""
    headlines = []
    while _tag(region) != "article" and (best := _find_main_part(region)):
        for part in region.body[: list(map(id, region.body)).index(id(best))]:
            headlines += [
                term
                for term in _iter_headlines(part)
                if _has_variable_text(term, if_seen_once=not _is_boilerplate(part))
            ]
        region = best
    return [region] if any(_iter_headlines(region)) else [*headlines[-1:], region]


def _find_main_part(region: Term) -> Term | None:
    """Return the child of `region` that contains the article, or None if no single child does."""
    parts = [part for part in region.body if not _is_boilerplate(part)]
    marked_parts = list(filter(_has_main_content_markup, parts))
    marked_parts = [
        part for part in marked_parts if any(_iter_headlines(part))
    ] or marked_parts
    if len(marked_parts) == 1 or not parts:
        return next(iter(marked_parts), None)
    *siblings, best = sorted(marked_parts or parts, key=_weight)
    if best.repeated or _tag(best) in {TEXT, GROUP, *PROSE_TAGS}:
        return None
    for sibling in filter(_has_variable_text, siblings):
        if _tag(sibling) in PROSE_TAGS - {"h1"} or (
            sibling.label == best.label and best.label not in LAYOUT_LABELS
        ):
            return None
    return (
        best
        if _weight(best) >= ARTICLE_SHARE * sum(map(_weight, [best, *siblings]))
        else None
    )


def _iter_prose(term: Term) -> Iterator[Term]:
    """Yield the text slots in a term, skipping boilerplate and link-heavy text."""
    for part in term.body:
        if part.label == TEXT:
            if _tag(term) in HEADINGS or 2 * part.holds.n_linked <= part.holds.n_chars:
                yield part
        else:
            for subtree in _iter_headlines(part) if _is_boilerplate(part) else [part]:
                yield from _iter_prose(subtree)


def _iter_headlines(term: Term) -> Iterator[Term]:
    """Yield the `h1` headings in a term, skipping boilerplate other than headers."""
    if _tag(term) == "h1":
        yield term
    elif "header" in term.label or not _is_boilerplate(term):
        for part in term.body:
            yield from _iter_headlines(part)


def _weight(term: Term) -> float:
    """Return a term's mean prose characters per page. Constant text is down-weighted by its page count."""
    text_stats = (text.holds for text in _iter_prose(Term(GROUP, (term,))))
    return sum(
        stats.n_chars / stats.n_pages ** (1 if stats.digest is None else 2)
        for stats in text_stats
    )


def _has_variable_text(term: Term, if_seen_once: bool = True) -> bool:
    return any(
        text.holds.digest is None or (if_seen_once and text.holds.n_pages == 1)
        for text in _iter_prose(term)
    )


def _has_main_content_markup(term: Term) -> bool:
    """Check whether a term is an `article` or `main` element, or contains one outside boilerplate."""
    return _tag(term) in ("article", "main") or any(
        _has_main_content_markup(part)
        for part in term.body
        if not _is_boilerplate(part)
    )


def _is_boilerplate(term: Term) -> bool:
    """Check whether a term is labelled as boilerplate and does not wrap the main content."""
    return is_boilerplate_label(term.label) and not wraps_main_content(
        _tag(term), set(map(_tag, term.walk()))
    )


def _tag(term: Term) -> str:
    return term.label.partition(" ")[0]
