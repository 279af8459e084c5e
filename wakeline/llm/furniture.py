"""Detect boilerplate elements around an article, such as menus and ads, from their markup."""

import re

# Tags, and keywords in class, id and role attributes, that commonly indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = (
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr header hidden "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
).split()
BOILERPLATE_NAME_PATTERN = re.compile(
    rf" (?!(?:category|has|no|tag|with)[-_])(?:\S*[-_])?(?:{'|'.join(BOILERPLATE_WORDS)})(?![a-z])"
)


def is_boilerplate_label(label: str) -> bool:
    """Return whether an element's tag or its class, id or role names indicate boilerplate."""
    return label.partition(" ")[0] in BOILERPLATE_TAGS or bool(
        BOILERPLATE_NAME_PATTERN.search(label)
    )


def wraps_main_content(tag: str, subtree_tags: set[str]) -> bool:
    """Return whether an element wraps the main content, even if labeled boilerplate. `subtree_tags` includes `tag`."""
    return "main" in subtree_tags or (
        "h1" in subtree_tags and ("article" in subtree_tags or tag == "form")
    )
