"""Tokenize HTML into a balanced stream of block-level open and close tokens and the text blocks between them.

Inline markup, comments, scripts and styles emit no tokens. Omitted optional end tags are inserted and unmatched end
tags are ignored, so any input produces a balanced stream in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

OPEN, CLOSE, TEXT, LINK = "open", "close", "#text", "#link"

# (token kind, element key or block text). A key is the tag name followed by ``.`` and the first class.
Token = tuple[str, str]

# Key prefix for elements whose tag, class, id or role identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# As in browsers, nesting depth is capped. Deeper elements only act as text block separators.
_MAX_DEPTH = 100

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)
_CONTENT_TAGS = frozenset(
    """address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup legend li main
    ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = HEADINGS | _BOILERPLATE_TAGS | _CONTENT_TAGS
_PROSE_TAGS = HEADINGS | {"blockquote", "dd", "figcaption", "li", "p", "pre"}
_TAGS_ALLOWED_IN_PARAGRAPH = frozenset(
    "audio button canvas option select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
    "option": ("option",),
}
# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and reader comments.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |!--.*?(?:-->|\Z)
        |[!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as ``has-sidebar`` and ``tag-social`` describe the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"\d{3,}")
_WORD_CHARACTER = re.compile(r"\w")
# Python limits the length of str-to-int conversions, and no valid code point has more than seven digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{8,})")


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, decoding character references and collapsing whitespace in each text block."""
    stream = _TokenStream()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    stream.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag:
            stream.add_tag(tag.lower(), attributes)
        if text:
            stream.add_text(text)
    return stream.finish()


def get_tag(key: str) -> str:
    """Return the tag name from an element key."""
    return key.removeprefix(BOILERPLATE_MARKER).partition(".")[0]


class _TokenStream:
    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._open: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links = 0
        self._in_link = False
        self._has_prose = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _LONG_CHAR_REFERENCE.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                )
            )
        self._pieces.append(text)
        self._has_prose = (
            self._has_prose or not self._in_link and bool(_WORD_CHARACTER.search(text))
        )

    def add_tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name in _BLOCK_TAGS:
            if self._pieces:
                self._end_block()
            if name == tag:
                self._start(name, attributes)
            elif self._open_counts[name]:
                while self._close() != name:
                    pass
        elif name == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif name in ("br", "hr"):
            self._pieces.append(" ")

    def finish(self) -> list[Token]:
        self._end_block()
        while self._open:
            self._close()
        return self._tokens

    def _start(self, name: str, attributes: str) -> None:
        if name not in _TAGS_ALLOWED_IN_PARAGRAPH and self._open[-1:] == ["p"]:
            self._close()
        while self._open and self._open[-1] in _IMPLIED_END_TAGS.get(name, ()):
            self._close()
        if len(self._open) < _MAX_DEPTH:
            is_plain = (
                name == "main"
                or not attributes
                and name not in _BOILERPLATE_TAGS
                and name != "article"
            )
            self._tokens.append(
                (
                    OPEN,
                    (
                        name
                        if is_plain
                        else _build_element_key(
                            name, attributes, self._open_counts["article"] > 0
                        )
                    ),
                )
            )
        self._open.append(name)
        self._open_counts[name] += 1
        if name == "svg" and attributes.endswith("/"):
            self._close()

    def _close(self) -> str:
        name = self._open.pop()
        self._open_counts[name] -= 1
        self._in_link = False
        if len(self._open) < _MAX_DEPTH:
            self._tokens.append((CLOSE, name))
        return name

    def _end_block(self) -> None:
        """Flush buffered text as a token. Multiple links with no other text, outside a prose element, become a menu."""
        if text := " ".join("".join(self._pieces).split()):
            if self._has_prose or not (self._links or self._in_link):
                self._tokens.append((TEXT, text))
            elif self._links < 2 or self._open and self._open[-1] in _PROSE_TAGS:
                self._tokens.append((LINK, text))
            else:
                self._tokens += [
                    (OPEN, f"{BOILERPLATE_MARKER}menu"),
                    (LINK, text),
                    (CLOSE, "menu"),
                ]
        self._pieces, self._links, self._has_prose = [], 0, False


def _build_element_key(name: str, attributes: str, in_article: bool) -> str:
    attrs = {
        attribute.lower(): "".join(value_groups)
        for attribute, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", attrs.get("class", ""))
    identifiers = (
        f"{classes} {attrs.get('id', '')} {attrs.get('role', '')}"
        if name not in HEADINGS
        else ""
    )
    hints = {
        word.lower() for word in _NAME_WORD.findall(identifiers)
    } & _BOILERPLATE_WORDS | {name} & _BOILERPLATE_TAGS
    # Inside an article, a header contains the title, and nested articles are reader comments.
    is_boilerplate = hints - {"header"} | {name} & {"article"} if in_article else hints
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return BOILERPLATE_MARKER * bool(is_boilerplate or is_hidden) + ".".join(
        [name, *_SERIAL_NUMBER.sub("", classes).split()[:1]]
    )
