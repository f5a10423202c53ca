"""Tokenize HTML into a balanced sequence of block-level tags and the text between them.

A token's key is a hash of its tag name or text and its ancestor path, so the same tag or phrase
gets a different key when it appears in a different context on the page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Token kinds: text, end tag, and the start tags of a leaf block (such as a paragraph), a container,
# and a container explicitly marked as the article.
TEXT, END, LEAF, CONTAINER, ARTICLE = range(5)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*>?
      | (script|style|title|textarea|select|noscript|template|iframe|svg)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_LINE_BREAKS = {"br", "hr"}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_LEAVES = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "pre",
    "blockquote",
    "address",
    "figure",
    "figcaption",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
    "details",
    "summary",
}
_CONTAINERS = {"div", "section", "td", "center", "article", "main"}
_BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "button",
    "dialog",
}
_BLOCKS = _LEAVES | _CONTAINERS | _BOILERPLATE_TAGS

# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "masthead",
    "banner",
    "footer",
    "contentinfo",
    "sidebar",
    "complementary",
    "related",
    "share",
    "cookie",
    "cookies",
    "consent",
    "notice",
    "popup",
    "modal",
    "newsletter",
    "subscribe",
    "ad",
    "ads",
    "advert",
    "advertisement",
    "sponsor",
    "sponsored",
    "promo",
    "comment",
    "comments",
    "replies",
}

# Names containing these words (e.g. "has-sidebar") describe the layout, not the element itself.
_LAYOUT_WORDS = {"has", "with", "without", "no", "and", "layout", "tag", "category"}


@dataclass
class TokenizedPage:
    """A page's tokens, stored as parallel lists.

    Attributes:
        weights: Non-link character count of each non-boilerplate text token; 0 for other tokens.
        blocks: Non-boilerplate text blocks, keyed by token position.
        headline: Position of the first text block inside an ``h1``.
        headings: Heading level of each text block inside an ``h1`` to ``h6``, keyed by position.
        sections: Positions of ``section`` start tags.
    """

    keys: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    weights: list[int] = field(default_factory=list)
    blocks: dict[int, str] = field(default_factory=dict)
    headline: int | None = None
    headings: dict[int, int] = field(default_factory=dict)
    sections: set[int] = field(default_factory=set)


class _Element(NamedTuple):
    name: str
    key: int
    kind: int
    is_furniture: bool = False
    in_article: bool = False


def tokenize_html(html: str) -> TokenizedPage:
    """Tokenize any string as HTML, inserting missing end tags and ignoring unmatched ones."""
    tokenizer, pos = _HtmlTokenizer(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            tokenizer.characters(html[pos : match.start()])
        pos = match.end()
        _, slash, name, attributes = match.groups()
        if name:
            tokenizer.tag(name.lower(), attributes, is_end=bool(slash))
    tokenizer.characters(html[pos:])
    return tokenizer.finish()


class _HtmlTokenizer:
    def __init__(self):
        self._page = TokenizedPage()
        self._open: list[_Element] = []
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._weight = 0
        self._in_link = False
        self._push(_Element("", 0, CONTAINER))

    def characters(self, raw: str) -> None:
        text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._text.append(text)
        if not self._in_link:
            self._weight += len(text.strip())

    def tag(self, name: str, attributes: str, is_end: bool) -> None:
        if name == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif name in _LINE_BREAKS:
            self._end_text()
        elif name in _BLOCKS:
            self._end_text()
            if not is_end:
                tags_to_close = _IMPLIED_END_TAGS.get(name, ())
                while (
                    self._open[-1].name == "p" or self._open[-1].name in tags_to_close
                ):
                    self._pop()
                self._push(_build_element(self._open[-1], name, attributes))
            elif self._n_open[name]:
                self._in_link = False
                while self._pop() != name:
                    pass

    def finish(self) -> TokenizedPage:
        self._end_text()
        while self._open:
            self._pop()
        return self._page

    def _end_text(self) -> None:
        if not self._text:
            return
        page, parent = self._page, self._open[-1]
        if text := " ".join("".join(self._text).split()):
            if not parent.is_furniture:
                page.blocks[len(page.keys)] = text
                if parent.name == "h1" and page.headline is None:
                    page.headline = len(page.keys)
                if parent.name in _HEADING_LEVELS:
                    page.headings[len(page.keys)] = _HEADING_LEVELS[parent.name]
            self._add(
                _key(f">{text}", parent),
                TEXT,
                0 if parent.is_furniture else self._weight,
            )
        self._text, self._weight = [], 0

    def _push(self, element: _Element) -> None:
        if element.name == "section":
            self._page.sections.add(len(self._page.keys))
        self._open.append(element)
        self._n_open[element.name] += 1
        self._add(element.key, element.kind, 0)

    def _pop(self) -> str:
        element = self._open.pop()
        self._n_open[element.name] -= 1
        self._add(~element.key, END, 0)
        return element.name

    def _add(self, key: int, kind: int, weight: int) -> None:
        self._page.keys.append(key)
        self._page.kinds.append(kind)
        self._page.weights.append(weight)


@lru_cache(maxsize=4096)
def _build_element(parent: _Element, name: str, attributes: str) -> _Element:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    label_words = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", x)} for x in labels
    ]
    hints = {
        word for words in label_words if not words & _LAYOUT_WORDS for word in words
    }

    is_main = name == "main" or attrs.get("role") == "main"
    is_article = is_main or name == "article" or attrs.get("role") == "article"
    is_hidden = "hidden" in attrs or re.search(
        r"display:\s*none", attrs.get("style", "")
    )
    is_header = name == "header" or "header" in hints
    is_boilerplate = bool(
        is_hidden
        or hints & _BOILERPLATE_WORDS
        or (not parent.in_article if is_header else name in _BOILERPLATE_TAGS)
    )
    # Some sites wrap the whole page in a form or mislabeled container, so a main element resets
    # the inherited boilerplate flag.
    is_boilerplate = not is_main and (is_boilerplate or parent.is_furniture)

    role = re.sub(r"\d+", "", labels[0]) if labels else ""
    kind = ARTICLE if is_article else CONTAINER if name in _CONTAINERS else LEAF
    return _Element(
        name,
        _key(f"<{name} {role}", parent),
        kind,
        is_boilerplate,
        is_article or parent.in_article,
    )


def _key(token: str, parent: _Element) -> int:
    return xxh64_intdigest(token.encode(), parent.key) >> 1
