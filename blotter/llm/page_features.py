"""Vectorized DOM node feature extraction and tree-constrained decoding for batches of pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np

from blotter.llm.dom import TEXT, Page
from blotter.llm.words import counts_to_offsets

# Common keywords in class, id and role attributes, grouped by the page section they indicate.
NAME_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement promo promoted sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "byline meta share sharing social tags",
}
TAG_KINDS = {
    "text": TEXT,
    "link": "a",
    "paragraph": "blockquote figcaption p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "table tbody td th thead tr",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "furniture": "aside button dialog footer label menu nav",
}
FLAGS = (*TAG_KINDS, "content_name", "header_name", "furniture_name", "hidden")

_BIT = {flag: 1 << position for position, flag in enumerate(FLAGS)}
_TAG_BITS = {
    tag: _BIT[kind] for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
_NAME_BITS = {
    word: _BIT.get(f"{kind}_name", _BIT["furniture_name"])
    for kind, words in NAME_WORDS.items()
    for word in words.split()
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or tag-cookies describe the page, not the element.
_STATE_CLASS = re.compile(r"(?<![\w-])(?:category|has|is|no|tag|with)[-_]\S*")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _parse_attribute_flags(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "itemprop", "role"):
            for word in _NAME_WORD.findall(_STATE_CLASS.sub("", value)):
                bits |= _NAME_BITS.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _NOT_DISPLAYED.search(value)):
            bits |= _BIT["hidden"]
    return bits


class DomForest:
    """DOM trees of several pages stored as flat arrays. Tree aggregations take one vectorized step per depth level."""

    def __init__(self, pages: Sequence[Page]):
        node_counts = [len(page.tags) for page in pages]
        self.bounds = counts_to_offsets(node_counts)
        self.roots = np.repeat(self.bounds[:-1], node_counts)
        self.parents = (
            np.maximum(0, np.concatenate([page.parents for page in pages])) + self.roots
        )
        self.texts = list(chain.from_iterable(page.texts for page in pages))
        self.attributes = list(chain.from_iterable(page.attributes for page in pages))

        attribute_bits = {
            attributes: _parse_attribute_flags(attributes)
            for attributes in set(self.attributes)
        }
        bits = np.array([_TAG_BITS.get(tag, 0) for page in pages for tag in page.tags])
        bits |= np.array([attribute_bits[attributes] for attributes in self.attributes])
        self.flags = {flag: bits & bit > 0 for flag, bit in _BIT.items()}
        self.chars = np.array([len(text.strip()) for text in self.texts], float)

        self.depths, ancestors = (self.parents != np.arange(len(bits))).astype(
            int
        ), self.parents
        while (ancestors != self.roots).any():
            self.depths = self.depths + self.depths[ancestors]
            ancestors = ancestors[ancestors]
        self.levels = np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]

    def below(self, *values: np.ndarray) -> np.ndarray:
        """Sum each array in `values` over every node's subtree."""
        totals = np.column_stack(values).astype(float)
        for level in reversed(self.levels):
            group_starts = np.flatnonzero(np.diff(self.parents[level], prepend=-1))
            totals[self.parents[level[group_starts]]] += np.add.reduceat(
                totals[level], group_starts
            )
        return totals.T

    def above(self, *values: np.ndarray) -> np.ndarray:
        """Return the maximum of each array in `values` over every node and its ancestors."""
        maxima = np.column_stack(values).astype(float)
        for level in self.levels:
            maxima[level] = np.maximum(maxima[level], maxima[self.parents[level]])
        return maxima.T

    def features(self) -> np.ndarray:
        """Build one feature row per node: own and inherited tag and attribute flags, densities and sibling statistics."""
        flags = self.flags
        parents = self.parents
        roots = self.roots
        (subtree_chars,) = self.below(self.chars)
        char_ratio = subtree_chars / np.maximum(subtree_chars[roots], 1)
        is_flagged = (
            flags["furniture"]
            | flags["furniture_name"]
            | flags["hidden"]
            | flags["form"]
        )
        is_landmark = flags["article"] | flags["main"]
        n_titles, n_main_tags = self.below(flags["title"], flags["main"])
        # An element flagged as boilerplate may just be a page-level wrapper if it contains the headline.
        (
            in_link,
            in_flagged,
            in_boilerplate,
            in_header,
            in_landmark,
            in_content,
            in_title,
            in_paragraph,
        ) = self.above(
            flags["link"],
            is_flagged,
            is_flagged & (n_titles + n_main_tags == 0),
            flags["header"] | flags["header_name"],
            is_landmark,
            flags["content_name"],
            flags["title"],
            flags["paragraph"],
        )
        prose_chars = self.chars * (1 - in_link) * (1 - in_boilerplate)
        (
            link_chars,
            subtree_prose,
            n_nodes,
            landmark_prose,
            content_prose,
            n_paragraphs,
        ) = self.below(
            self.chars * in_link,
            prose_chars,
            np.ones(len(prose_chars)),
            prose_chars * in_landmark,
            prose_chars * in_content,
            flags["paragraph"],
        )
        link_density = link_chars / np.maximum(subtree_chars, 1)
        prose_ratio = subtree_prose / np.maximum(subtree_prose[roots], 1)
        subtree_features = [
            subtree_chars,
            char_ratio,
            prose_ratio,
            link_density,
            subtree_chars / n_nodes,
            n_paragraphs,
            n_titles,
        ]

        is_child = self.depths > 0
        n_children = np.bincount(parents, is_child, len(parents))
        max_child_ratio = np.zeros(len(parents))
        paragraph_prose = np.bincount(
            parents, subtree_prose * flags["paragraph"], len(parents)
        )
        np.maximum.at(max_child_ratio, parents[is_child], prose_ratio[is_child])
        prose_offsets = np.cumsum(prose_chars) - prose_chars
        cumulative_titles = np.cumsum(flags["title"])
        sibling_features = [
            n_children[parents],
            max_child_ratio[parents],
            max_child_ratio[parents] - prose_ratio,
            subtree_chars[parents] / np.maximum(n_children[parents], 1),
            (prose_offsets - prose_offsets[parents])
            / np.maximum(subtree_prose[parents], 1),
        ]
        inherited_features = self.above(
            paragraph_prose / np.maximum(subtree_prose[roots], 1),
            (max_child_ratio[parents] - prose_ratio)
            * (n_nodes > 2)
            * (1 - in_paragraph),
            link_density * (1 - in_link),
        )
        page_features = [
            self.depths,
            (prose_offsets - prose_offsets[roots])
            / np.maximum(subtree_prose[roots], 1),
            cumulative_titles - cumulative_titles[roots],
            (1 - in_landmark)
            * landmark_prose[roots]
            / np.maximum(subtree_prose[roots], 1),
            (1 - in_content)
            * content_prose[roots]
            / np.maximum(subtree_prose[roots], 1),
        ]
        context_features = [
            in_link,
            in_flagged,
            in_boilerplate,
            in_header,
            in_landmark,
            in_content,
            in_title,
            in_paragraph,
        ]
        parent_features = [
            values[parents]
            for values in (
                *subtree_features,
                flags["heading"],
                flags["list"],
                flags["table"],
            )
        ]
        columns = [
            *flags.values(),
            *context_features,
            *subtree_features,
            *parent_features,
            *sibling_features,
            *inherited_features,
            *page_features,
        ]
        return np.array(columns, np.float32).T.copy()

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask, given that dropping a node also drops all its descendants."""
        gain = log_odds.astype(float)
        for level in reversed(self.levels):
            np.add.at(gain, self.parents[level], np.maximum(gain[level], 0))
        return self.above((gain <= 0) & (self.depths > 0))[0] == 0

    def joined(self, keep_mask: np.ndarray) -> list[str]:
        """Concatenate the text of the kept nodes of each page and normalize whitespace."""
        keep_mask = keep_mask.tolist()
        page_fragments = (
            compress(self.texts[start:stop], keep_mask[start:stop])
            for start, stop in pairwise(self.bounds.tolist())
        )
        return [" ".join("".join(fragments).split()) for fragments in page_fragments]
