"""Parse HTML pages into trees of block-level elements with text blocks as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

TEXT, LAYOUT, PARAGRAPH, TITLE, ARTICLE = range(5)
# Block-level tags indexed by node kind. The first entries correspond to the constants above.
_TAG_GROUPS = (
    "",
    "div section center details summary hgroup",
    "p",
    "h1",
    "article",
    "main",
    "h2 h3 h4 h5 h6",
    "blockquote pre figure figcaption",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "header",
    "footer address",
    "nav menu",
    "aside dialog",
    "form fieldset",
    "button label legend",
)
TAG_TO_KIND = {
    tag: kind for kind, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
N_KINDS = len(_TAG_GROUPS)

# Keywords in a class, id or role that indicate an element's purpose. "content" must come last.
CUES = {
    "comments": "comment comments commentlist reply replies discussion responses disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo adslot",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer",
    "form": "newsletter subscribe subscription signup login search",
    "extras": "share sharing social related recommended popular trending tags teaser byline meta",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination toolbar",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "footer": "footer foot bottom copyright legal colophon contentinfo",
    "header": "header head masthead top topbar banner logo brand",
    "content": "article content main post entry story body text prose",
}
_WORD_TO_CUE = {
    word: cue for cue, words in enumerate(CUES.values(), 1) for word in words.split()
}
_CONTENT_CUE = len(CUES)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "script style title template noscript select textarea "
    "svg iframe object canvas audio video".split()
)
# Start tag -> (tags whose nearest open element it closes, container tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLIED_END_SEARCH_DEPTH = 32
# int() raises on strings with thousands of digits, and no valid code point is that long.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")


@dataclass(frozen=True)
class Forest:
    """Columnar representation of the nodes of several pages, in document order.

    Each page starts with a root node whose parent is -1. ``cues`` holds the 1-based index of the
    first non-content ``CUES`` group matched by a node's attributes, or 0 if there is no match.
    """

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    cues: np.ndarray
    named_content: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @property
    def pages(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.parents < 0) - 1


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse pages with browser-like error recovery, skipping hidden and non-rendered content."""
    nodes, texts = [], []
    for html in pages:
        _PageParser(nodes, texts).read(html)
    return Forest(*np.array(nodes, np.int64).reshape(-1, 6).T, texts)


@lru_cache(maxsize=1 << 14)
def _match_cues(names: str) -> tuple[int, bool]:
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
    matched_cues = {_WORD_TO_CUE.get(word.lower()) for word in words} - {None}
    return min(matched_cues - {_CONTENT_CUE}, default=0), _CONTENT_CUE in matched_cues


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _PageParser(HTMLParser):
    """Parses one page and appends its nodes to the shared output lists."""

    def __init__(self, nodes: list[tuple], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars, self._in_link = 0, False
        # State of the current hidden element: its tag, same-tag nesting count and stack depth.
        self._hidden_tag = None
        self._hidden_nesting = 0
        self._hidden_depth = 0

    def read(self, html: str) -> None:
        self._open.append(("", self._add(LAYOUT)))
        html = _OVERLONG_CHAR_REF.sub(
            "&#65533", html.removeprefix("\N{BYTE ORDER MARK}")
        )
        # Don't call close(), so a truncated tag or comment is dropped instead of parsed as text.
        self.feed(html + " ")
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        kind = TAG_TO_KIND.get(tag)
        if kind is not None and self._hidden_tag not in _NON_RENDERED_TAGS:
            self._begin_element(tag, kind, attributes)
        elif tag == self._hidden_tag:
            self._hidden_nesting += 1
        if self._hidden_tag:
            return
        if tag in ("br", "hr"):
            self._end_block()
        elif tag in _NON_RENDERED_TAGS or (
            attrs
            and _is_hidden(attributes)
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
        ):
            self._hidden_tag, self._hidden_nesting, self._hidden_depth = (
                tag,
                1,
                len(self._open),
            )
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in TAG_TO_KIND:
            if self._open_tags[tag] and self._hidden_tag not in _NON_RENDERED_TAGS:
                self._end_element(tag)
        elif tag == self._hidden_tag:
            self._hidden_nesting -= 1
            self._hidden_tag = tag if self._hidden_nesting else None
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._hidden_tag:
            self._pending.append(data)
            self._link_chars += len(data) * self._in_link

    def _begin_element(
        self, tag: str, kind: int, attributes: dict[str, str | None]
    ) -> None:
        self._end_block()
        if self._open[-1][0] == "p" and tag not in ("button", "label"):
            self._end_element("p")
        if tag in _IMPLIED_END_TAGS:
            siblings, containers = _IMPLIED_END_TAGS[tag]
            ancestors = (
                name for name, _ in reversed(self._open[-_IMPLIED_END_SEARCH_DEPTH:])
            )
            matched_tag = next(
                (name for name in ancestors if name in siblings or name in containers),
                None,
            )
            if matched_tag in siblings:
                self._end_element(matched_tag)
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        self._open.append((tag, self._add(kind, *_match_cues(names))))
        self._open_tags[tag] += 1

    def _end_element(self, tag: str) -> None:
        self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1
        self._in_link = False
        if len(self._open) < self._hidden_depth:
            self._hidden_tag = None

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add(TEXT, text=text)
            self._pending, self._link_chars = [], 0

    def _add(
        self, kind: int, cue: int = 0, has_content_cue: bool = False, text: str = ""
    ) -> int:
        parent = self._open[-1][1] if self._open else -1
        link_chars = min(self._link_chars, len(text))
        self._nodes.append(
            (parent, len(self._open), kind, cue, has_content_cue, link_chars)
        )
        self._texts.append(text)
        return len(self._nodes) - 1
