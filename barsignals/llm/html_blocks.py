"""Extract the visible text blocks of an HTML page, with their zone and container in the markup."""

import html
import re
from collections import Counter
from itertools import batched
from typing import NamedTuple

# Zones, from least to most likely to hold the main content. FURNITURE is boilerplate, and LINKS
# is PLAIN text that is mostly links.
FURNITURE, LINKS, PLAIN, MAIN, ARTICLE = range(5)

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
_SIBLING_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg video".split()
)
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe widget""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as "has-sidebar" describe the layout or the topic, not the element.
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


class Block(NamedTuple):
    text: str
    zone: int
    container: int  # ID of the nearest enclosing container (div, section, etc.)
    depth: int  # number of enclosing containers


class _Element(NamedTuple):
    tag: str
    zone: int = PLAIN
    container: int = 0
    depth: int = 0
    # The zone to restore for a heading inside an article's header, or an article inside a form.
    outer_zone: int = FURNITURE
    # Inline boilerplate is skipped without splitting the surrounding block.
    is_muted: bool = False


def page_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed.

    As in a browser, unclosed elements end with their parent and unmatched end tags are ignored.
    """
    blocks, fragments, link_chars = [], [], 0
    text_parent = _Element("")
    stack, open_counts = [text_parent], Counter()

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            zone = (
                LINKS
                if text_parent.zone == PLAIN and 2 * link_chars > len(text)
                else text_parent.zone
            )
            blocks.append(Block(text, zone, text_parent.container, text_parent.depth))
        fragments.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    *parts, tail = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", page))
    tokens = [*batched(parts, 1 + _MARKUP.groups), (tail, None, "/", "body", "")]
    for token_idx, (text, _, is_end_tag, tag, attributes) in enumerate(tokens, 1):
        if text and not stack[-1].is_muted:
            text_parent = stack[-1]
            fragments.append(html.unescape(text))
            link_chars += len(text.strip()) if open_counts["a"] else 0
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and fragments:
            flush_block()
        if is_end_tag:
            close_element(tag)
        elif tag not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            if is_block:
                close_element("p")
            if tag in _SIBLING_TAGS and stack[-1].tag == tag:
                close_element(tag)
            stack.append(_child(stack[-1], tag, attributes, token_idx))
            open_counts[tag] += 1
    return blocks


def _child(parent: _Element, tag: str, attributes: str, element_id: int) -> _Element:
    """Build the element for a start tag inside ``parent``."""
    own_zone = _classify_zone(tag, attributes)
    if tag not in _BLOCK_TAGS:
        if own_zone == FURNITURE and parent.zone != FURNITURE:
            return _Element(tag, FURNITURE, is_muted=True)
        return parent._replace(tag=tag)
    position = (
        (element_id, parent.depth + 1)
        if tag in _CONTAINER_TAGS
        else (parent.container, parent.depth)
    )
    if own_zone == FURNITURE:
        is_article_header = parent.zone >= MAIN and "header" in f"{tag} {attributes}"
        return _Element(
            tag, FURNITURE, *position, parent.zone if is_article_header else FURNITURE
        )
    if tag == "form":
        return _Element(tag, FURNITURE, *position, min(parent.zone, PLAIN))
    if parent.zone != FURNITURE or own_zone == MAIN:
        return _Element(tag, max(parent.zone, own_zone), *position)
    if (
        own_zone == ARTICLE
        and parent.outer_zone
        or tag in _HEADINGS
        and parent.outer_zone >= MAIN
    ):
        return _Element(tag, max(parent.outer_zone, own_zone), *position)
    return parent._replace(tag=tag)


def _classify_zone(tag: str, attributes: str) -> int:
    """Classify an element's zone using only its own tag and attributes."""
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    if attributes and tag not in ("html", "body", "main"):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        keywords = map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", identifiers)))
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords):
            return FURNITURE
        if values.get("itemprop") == "articleBody":
            return ARTICLE
        tag = values.get("role", tag)
    return ARTICLE if tag == "article" else MAIN if tag == "main" else PLAIN
