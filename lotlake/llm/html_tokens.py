"""Tokenize HTML into a flat sequence of tag and text tokens, each described by a feature that can be weighted.

An element whose markup identifies it as boilerplate, such as a menu, advert or comment thread, is collapsed into
a single tag token. Malformed HTML is parsed on a best-effort basis and never raises an error.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Token zones: inside or outside the region marked up as the article, or on a page with no such markup.
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# HTML elements grouped by their role in a page.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre br".split())
ITEM_TAGS = frozenset(
    "ul ol li dl dt dd thead tbody tfoot tr th td caption figure figcaption details summary".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div table center address hgroup hr header fieldset".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form dialog".split())
_INVISIBLE_TAGS = frozenset(
    "button select template svg canvas object audio video".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_BLOCK_TAGS = PROSE_TAGS | ITEM_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate, with a separate set for headers.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo
    nav navbar navigation menu breadcrumb breadcrumbs pagination search
    sidebar complementary related widget share social footer contentinfo copyright
    notice cookie cookies consent alert dialog popup modal newsletter subscribe
    comment comments replies""".split()
)
_HEADER_NAMES = frozenset("header masthead banner".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_IN_NAME = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")


class Token(NamedTuple):
    """A text token, or a tag if ``text`` is None. ``name`` identifies the tag or the element enclosing the text."""

    name: str
    text: str | None
    block: int
    in_article: bool
    in_main: bool


@dataclass
class _Element:
    name: str
    block_name: str
    first_token: int
    is_furniture: bool


def tokenize(page: str) -> list[Token]:
    """Return the page's tokens in document order, with character references decoded."""
    builder, position = _TokenBuilder(), 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        name = (markup[2] or "").lower()
        if markup[1]:
            builder.close(name)
        elif name in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
            position = _RAW_TEXT_ENDS[name].search(page, position).end()
        elif name:
            builder.open(name, markup[3].lower())
    builder.add_text(page[position:])
    return builder.finish()


def assign_zones(tokens: list[Token]) -> list[str]:
    """Return each token's zone. The article region is defined by ``<article>``, falling back to ``<main>``."""
    text_tokens = [token for token in tokens if token.text and not token.text.isspace()]
    if any(token.in_article for token in text_tokens):
        return [INSIDE if token.in_article else OUTSIDE for token in tokens]
    if any(token.in_main for token in text_tokens):
        return [INSIDE if token.in_main else OUTSIDE for token in tokens]
    return [UNMARKED] * len(tokens)


def extract_block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-blank block, keyed by block number in document order."""
    fragments: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            fragments.setdefault(token.block, []).append(token.text)
    return {
        block: text
        for block, texts in fragments.items()
        if (text := normalize_whitespace("".join(texts))) and not text.isspace()
    }


def normalize_whitespace(text: str) -> str:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return _WHITE_SPACE.sub(" ", text).strip(" ")


class _TokenBuilder:
    """Builds the token list while tracking the stack of open elements."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._stack = [_Element("", "body", 0, False)]
        self._open: Counter[str] = Counter()
        self._block = 0
        self._wrappers = 0

    def add_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._append(
                "link" if self._open["a"] else self._stack[-1].block_name, decoded
            )

    def open(self, name: str, attributes: str) -> None:
        parent_block = self._stack[-1].block_name
        if parent_block in _CLOSED_BY_SIBLINGS.get(name, ()) or (
            parent_block == "p" and name in _BLOCK_TAGS and name != "br"
        ):
            self.close(parent_block)
        first_token = len(self._tokens)
        is_boilerplate = self._is_furniture(name, attributes)
        self._add_tag(name)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            block_name = name if name in _BLOCK_TAGS else self._stack[-1].block_name
            self._stack.append(_Element(name, block_name, first_token, is_boilerplate))
            self._open[name] += 1
        if name == "main" or (name == "h1" and self._open["article"]):
            # Treat the article's ancestors as layout wrappers, not boilerplate, even a form or an unclosed menu.
            self._wrappers = len(self._stack)

    def close(self, name: str) -> None:
        if self._open[name]:
            while self._pop() != name:
                pass
        elif name in _BLOCK_TAGS:
            self._add_tag(name)

    def finish(self) -> list[Token]:
        while len(self._stack) > 1:
            self._pop()
        return self._tokens

    def _pop(self) -> str:
        is_wrapper = len(self._stack) <= self._wrappers
        element = self._stack.pop()
        self._open[element.name] -= 1
        self._wrappers = min(self._wrappers, len(self._stack))
        if element.is_furniture and not is_wrapper:
            del self._tokens[element.first_token :]
            self._append("furniture", None)
        else:
            self._add_tag(element.name)
        return element.name

    def _add_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._block += 1
        self._append(name if name in _BLOCK_TAGS else "inline", None)

    def _append(self, name: str, text: str | None) -> None:
        self._tokens.append(
            Token(
                name,
                text,
                self._block,
                self._open["article"] > 0,
                self._open["main"] > 0,
            )
        )

    def _is_furniture(self, name: str, attributes: str) -> bool:
        in_article = self._open["article"] > 0
        # By HTML convention, a nested <article> is a comment on the outer article.
        if (
            name in _BOILERPLATE_TAGS
            or name in _INVISIBLE_TAGS
            or name == ("article" if in_article else "header")
        ):
            return True
        if (
            not attributes
            or name in ("html", "body", "main")
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        attribute_values = dict(_ATTRIBUTE.findall(attributes))
        if "hidden" in attribute_values or "display:none" in attribute_values.get(
            "style", ""
        ).replace(" ", ""):
            return True
        identifiers = " ".join(
            attribute_values.get(attribute, "") for attribute in ("class", "id", "role")
        )
        keywords = set(re.findall("[a-z]+", _STATE_IN_NAME.sub("", identifiers)))
        return bool(
            keywords & _BOILERPLATE_NAMES
            or (keywords & _HEADER_NAMES and not in_article)
        )
