"""Split an HTML page into text blocks, each with its preceding tags. Malformed markup never raises an error.

Semantic elements such as ``nav`` and ``article`` are classified directly. Classes and ids are only hints:
"related-posts" clearly marks boilerplate, while "related-work" could be article content. Vague hints apply only
outside articles, and hints inside code or in a heading's id are ignored. Forms and hinted elements that appear to
wrap an article are recorded, so that the hint can be overridden once the page's main content has been located.
"""

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Standard HTML element names, grouped by their role in text extraction.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer label legend menu nav object select svg template video".split()
)
HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords commonly used in classes, ids and roles to mark boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# Words that describe only an element's structure or position, and so do not weaken a hint.
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form icons inline inner "
    "item items left link links list main media page post posts right section site slot stories thread tools top unit "
    "wrap wrapper".split()
)
CONTENT_NAMES = frozenset(
    "article article-body article-content articlebody entry-content main-content post-body post-content "
    "story-body".split()
)
# Classes such as "has-sidebar" and "comments-open" describe the page, not the element they are set on.
MODIFIER_WORDS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)
# A block with at least this many words counts as a paragraph, regardless of its enclosing element.
_MIN_PARAGRAPH_WORDS = 20

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Prefilter matching part of every attribute name that ``_extract_attribute_names`` reads. Most links and images have none.
_NAMING_ATTRIBUTE_PATTERN = re.compile("class|id|role|itemprop|style")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in NON_TEXT_ELEMENTS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0++(?=[0-9])")


class Zone(IntEnum):
    """Page region implied by the markup, ordered from most to least likely to be the article."""

    ARTICLE = 0
    MAIN = 1
    UNMARKED = 2
    ARTICLE_IN_FURNITURE = 3
    FURNITURE = 4


class BoilerplateHint(IntEnum):
    """How strongly an element's attributes indicate boilerplate."""

    NONE = 0
    VAGUE = 1
    PLAIN = 2
    COMMENTS = 3


class Block(NamedTuple):
    """A text block. ``markup`` and ``text`` are space-separated tokens; ``linked`` is true if it is mostly link text.

    ``unhinted_zone`` is the zone the block would have if forms and hints were ignored.
    """

    markup: str
    text: str
    zone: int
    unhinted_zone: int
    linked: bool


class _Element(NamedTuple):
    """An open element. ``began`` holds the page's block, paragraph and article counts at its start tag."""

    name: str
    zone: Zone
    unhinted_zone: Zone
    hint: BoilerplateHint = BoilerplateHint.NONE
    began: tuple[int, int, int] = (0, 0, 0)


def extract_blocks(html: str) -> list[Block]:
    """Return the non-blank blocks in order, with character references decoded and no scripts, styles or comments."""
    return parse_html(html)[0]


def parse_html(html: str) -> tuple[list[Block], list[tuple[int, int, bool]]]:
    """Return the blocks and, for each form or hinted element, its block range and whether it may wrap an article."""
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        start, end = match.span()
        if position < start:
            parser.add_text(html[position:start])
        closing_slash, name, attributes = match.groups()
        position = end
        if not name:
            continue
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name not in NON_TEXT_ELEMENTS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[name].search(html, position).end()
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Tracks the stack of open elements and accumulates the current block."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._wrappers: list[tuple[int, int, BoilerplateHint, bool]] = []
        self._stack = [_Element("", Zone.UNMARKED, Zone.UNMARKED)]
        self._open = defaultdict(int)
        self._markup = []
        self._texts = []
        self._link_chars = 0
        self._paragraphs = 0
        self._articles = 0
        self._has_article = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._texts.append(text)
        if self._open["a"]:
            self._link_chars += len(text.strip())

    def open(self, name: str, attributes: str) -> None:
        if (
            name not in INLINE_ELEMENTS
            and name not in VOID_ELEMENTS
            and name != "button"
            and self._open["p"]
        ):
            self.close("p")
        if (
            self._stack[-1].name == name
            and name in IMPLICITLY_CLOSED_ELEMENTS
            or name == "a"
            and self._open["a"]
        ):
            self.close(name)
        parent = self._stack[-1]
        names = _extract_attribute_names(attributes) if attributes else ()
        in_code = bool(names and (self._open["code"] or self._open["pre"]))
        zone, unhinted_zone, hint = _classify_element(
            name, () if in_code else names, parent.zone, parent.unhinted_zone
        )
        if self._texts and (
            name not in INLINE_ELEMENTS
            or (hint or zone != parent.zone)
            and name not in VOID_ELEMENTS
        ):
            self._end_block()
        if not self._texts:
            self._markup.append(f"<{name}.{names[0]}" if names else f"<{name}")
        if name not in VOID_ELEMENTS and (name == "a" or not attributes.endswith("/")):
            start_counts = len(self._blocks), self._paragraphs, self._articles
            self._stack.append(_Element(name, zone, unhinted_zone, hint, start_counts))
            self._open[name] += 1
            self._articles += name == "article"
            self._has_article = self._has_article or zone == Zone.ARTICLE

    def close(self, name: str) -> None:
        depth = len(self._stack)
        if self._open[name]:
            depth -= 1
            while self._stack[depth].name != name:
                depth -= 1
        innermost = self._stack[-1]
        if (
            name not in INLINE_ELEMENTS
            or depth < len(self._stack)
            and (innermost.hint or innermost.zone != self._stack[depth - 1].zone)
        ):
            if self._texts:
                self._end_block()
            self._markup.append(f"</{name}")
        self._unwind(depth)

    def finish(self) -> tuple[list[Block], list[tuple[int, int, bool]]]:
        self._end_block()
        self._unwind(1)
        # If the page has an unambiguous article, trust PLAIN hints no matter how much text they cover.
        max_overridable_hint = (
            BoilerplateHint.VAGUE if self._has_article else BoilerplateHint.PLAIN
        )
        return self._blocks, [
            (*span, has_content and hint <= max_overridable_hint)
            for *span, hint, has_content in self._wrappers
        ]

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            name, _, _, hint, (start, paragraphs_before, articles_before) = (
                self._stack.pop()
            )
            self._open[name] -= 1
            if hint and start < len(self._blocks):
                min_paragraphs = 1 if hint == BoilerplateHint.VAGUE else 2
                has_content = (
                    self._articles > articles_before
                    or self._paragraphs - paragraphs_before >= min_paragraphs
                )
                self._wrappers.append((start, len(self._blocks), hint, has_content))

    def _end_block(self) -> None:
        if words := "".join(self._texts).removeprefix("\ufeff").split():
            text, (name, zone, unhinted_zone, _, _) = " ".join(words), self._stack[-1]
            is_link_heavy = 2 * self._link_chars > len(text)
            self._blocks.append(
                Block(
                    " ".join(self._markup) or "<",
                    text,
                    zone,
                    unhinted_zone,
                    is_link_heavy,
                )
            )
            self._paragraphs += not is_link_heavy and (
                self._open["p"] > 0
                or name == "h1"
                or len(words) >= _MIN_PARAGRAPH_WORDS
            )
            self._markup = []
        self._texts, self._link_chars = [], 0


def _extract_attribute_names(attributes: str) -> tuple[str, ...]:
    """Return the class, id, role and itemprop values, with ids prefixed by "#", plus "hidden" for hidden elements."""
    names, attributes = [], attributes.lower()
    if not _NAMING_ATTRIBUTE_PATTERN.search(attributes):
        return ()
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if key in ("class", "id", "role", "itemprop"):
            names += [
                "#" + name if key == "id" else name
                for name in value.strip("\"'").split()
            ]
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.append("hidden")
    return tuple(names)


@lru_cache(maxsize=4096)
def _classify_element(
    element: str, names: tuple[str, ...], outer: Zone, unhinted_outer: Zone
) -> tuple[Zone, Zone, BoilerplateHint]:
    """Return an element's zone, its zone when hints are ignored, and its own boilerplate hint."""
    if element in ("html", "body"):
        return outer, unhinted_outer, BoilerplateHint.NONE
    if element == "main":
        return (
            min(outer, Zone.MAIN),
            min(unhinted_outer, Zone.MAIN),
            BoilerplateHint.NONE,
        )
    unprefixed_names = {name.removeprefix("#") for name in names}
    is_article = element == "article" or bool(CONTENT_NAMES & unprefixed_names)

    def resolve_zone(parent_zone: Zone) -> Zone:
        if "hidden" in names or element in BOILERPLATE_ELEMENTS:
            return Zone.FURNITURE
        if is_article:
            return (
                Zone.ARTICLE
                if parent_zone <= Zone.UNMARKED
                else Zone.ARTICLE_IN_FURNITURE
            )
        if element == "header":
            # Keep an article's header because it contains the headline.
            return parent_zone if parent_zone == Zone.ARTICLE else Zone.FURNITURE
        return (
            Zone.MAIN
            if "main" in unprefixed_names and parent_zone == Zone.UNMARKED
            else parent_zone
        )

    unhinted_zone = resolve_zone(unhinted_outer)
    hints = [
        _get_boilerplate_hint(name, element, in_article=unhinted_zone == Zone.ARTICLE)
        for name in names
    ]
    if element == "form":
        hints.append(
            BoilerplateHint.PLAIN
            if unhinted_zone == Zone.ARTICLE
            else BoilerplateHint.VAGUE
        )
    hint = max(hints, default=BoilerplateHint.NONE)
    return resolve_zone(Zone.FURNITURE if hint else outer), unhinted_zone, hint


def _get_boilerplate_hint(name: str, element: str, in_article: bool) -> BoilerplateHint:
    words, is_id = re.findall("[^-_#0-9]+", name), name.startswith("#")
    keywords = (
        BOILERPLATE_WORDS - COMMENT_WORDS
        if element in INLINE_ELEMENTS
        else BOILERPLATE_WORDS
    )
    keywords |= set() if in_article else {"header"}
    boundary_matches = keywords.intersection(words[:1] + words[-1:])
    if (
        not boundary_matches
        or MODIFIER_WORDS.intersection(words)
        or is_id
        and element in HEADING_ELEMENTS
    ):
        return BoilerplateHint.NONE
    is_unambiguous = (keywords | LAYOUT_WORDS).issuperset(words)
    if boundary_matches & COMMENT_WORDS and (
        is_unambiguous or not is_id and element != "article"
    ):
        return BoilerplateHint.COMMENTS
    return (
        BoilerplateHint.PLAIN
        if is_unambiguous
        else BoilerplateHint.NONE if in_article or is_id else BoilerplateHint.VAGUE
    )
