"""Rules for detecting HTML boilerplate from tags, ARIA roles, attribute values and headings."""

from __future__ import annotations

import re

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "discussion disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup related replies reply respond share sharing side sidebar signup "
    "social subscribe toolbar topbar widget".split()
)
SIDEBAR_WORDS = frozenset(("aside", "side", "sidebar"))
HEADER_WORDS = frozenset(("head", "header"))
ARTICLE_WORDS = frozenset("article content entry main post story".split())

NAMING_ATTRIBUTES = ("class", "id", "itemprop", "itemtype")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# State classes such as "has-sidebar" or "tag-social" don't describe the element's own role.
STATE_CLASS_PATTERN = re.compile(
    r"(?:category|has|no|tag|with)[-_].*|comments-(?:open|closed)"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+[a-z]*|[a-z]+")
# Prefixes and suffixes often concatenated with a keyword, as in "topnav" or "commentlist".
AFFIX_PATTERN = re.compile(
    r"^(?:left|main|page|right|site|top|user)"
    r"|(?:area|bar|block|box|container|list|section|slot|unit|wrap|wrapper)$"
)
# Generated names such as "css-9ad3f" can contain short keywords by chance.
GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")

# Advert labels and comment section headings in English, German, Spanish and French.
ADVERT_LABEL_PATTERN = re.compile(
    r"\W{0,3}(?:advert(?:isement)?|sponsored(?: content)?|anzeige|werbung|publicidad|publicité)"
    r"\W{0,3}",
    re.IGNORECASE,
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |no |readers?'? |user )?(?:comments?|kommentare?|comentarios?|commentaires?)"
    r"(?: ?\(\d+\))?:?|\d+ (?:replies|responses)|(?:add|leave) a (?:comment|reply)",
    re.IGNORECASE,
)
# The author attribution line of a user comment, such as "Alice wrote:".
ATTRIBUTION_PATTERN = re.compile(r".{1,40} (?:wrote|says|schrieb|escribió|a écrit) ?:")


def extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    """Return the lowercase words found in the attributes that identify an element."""
    if not attributes:
        return set()
    names = " ".join(attributes.get(name, "") for name in NAMING_ATTRIBUTES).split()
    label = attributes.get("aria-label", "")
    if (
        ADVERT_LABEL_PATTERN.fullmatch(label)
        or "data-ad" in attributes
        or "data-ad-slot" in attributes
    ):
        names.append("advert")
    elif COMMENTS_HEADING_PATTERN.fullmatch(label):
        names.append("comments")
    semantic_names = (name for name in names if not STATE_CLASS_PATTERN.fullmatch(name))
    tokens = (token for name in semantic_names for token in re.split("[-_]", name))
    readable_tokens = (
        token for token in tokens if not GENERATED_NAME_PATTERN.search(token)
    )
    words = {
        word.lower()
        for token in readable_tokens
        for word in NAME_WORD_PATTERN.findall(token)
    }
    return words | {AFFIX_PATTERN.sub("", word) for word in words}


def is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or has a boilerplate tag or ARIA role."""
    return (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or "style" in attributes
        and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
