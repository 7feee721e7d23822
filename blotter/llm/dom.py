"""Parse HTML into a flattened DOM of visible elements and text nodes in linear time, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict

TEXT = "#text"

# Element categories from the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q rt ruby s samp small "
    "span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)
_DOCUMENT_TAGS = frozenset(("body", "head", "html"))
# Maps a start tag to (tags it implicitly closes, scope tags). An element stays open if it contains an open scope tag.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!(?=--).*?(?:--!?>|\Z)"
    rf"|({'|'.join(_SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1(?=[\s>/])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Used to truncate numeric character references, since Python refuses to parse integers with thousands of
# digits. Values that large are outside the Unicode range anyway.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Page:
    """A parsed page with nodes in document order, so parents precede their children. Node 0 is the root.

    Block elements, links, form labels and inline elements with attributes become nodes. Text nodes are leaves
    tagged TEXT. Their `texts` entries have character references decoded and a leading space after a block boundary.
    """

    def __init__(self, markup: str):
        self.parents = [-1]
        self.tags = ["body"]
        self.attributes = [""]
        self.texts = [""]
        self._path = [0]
        self._depths = defaultdict(list)
        self._gap = ""
        parts = _MARKUP.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if tag not in _INLINE_TAGS:
                    self._gap = " "
                if closing_slash:
                    self._close(tag)
                else:
                    self._open(tag, attributes)
            if text:
                self._add_text(text)

    def _add(self, tag: str, attributes: str, text: str) -> None:
        self.parents.append(self._path[-1])
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)

    def _open(self, tag: str, attributes: str) -> None:
        depths = self._depths
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for tag_to_close in tags_to_close:
                if depths[tag_to_close] and not any(
                    depths[scope_tag]
                    and depths[scope_tag][-1] > depths[tag_to_close][-1]
                    for scope_tag in scope_tags
                ):
                    self._close(tag_to_close)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or tag in _SKIPPED_TAGS:
            return
        if tag not in _INLINE_TAGS:
            self._close("p")
        elif not attributes and tag not in ("a", "button", "label", "span"):
            return
        self._add(tag, attributes, "")
        depths[tag].append(len(self._path))
        self._path.append(len(self.tags) - 1)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag does not close a nested block element."""
        if (depths := self._depths[tag]) and (
            tag not in _INLINE_TAGS or self.tags[self._path[-1]] in _INLINE_TAGS
        ):
            for _ in range(len(self._path) - depths[-1]):
                self._depths[self.tags[self._path.pop()]].pop()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        if not text or text.isspace():
            self._gap = self._gap or text
            return
        self._add(TEXT, "", self._gap + text)
        self._gap = ""
