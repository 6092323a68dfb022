"""Per-node markup, text and position features for the content model."""

import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np

from wardledger.llm.dom import HEADING_TAGS, TEXT_TAG, Node

# Tags and class/id/role keywords that sites use to mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header legal login masthead menu "
    "meta modal nav navbar navigation newsletter notice pager pagination popular popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup "
    "social sponsor sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_NOTICE_PATTERN = re.compile(
    "©|rights reserved|cookie|privacy|subscribe|newsletter|advertis|sponsored|sign up|log in"
    "|comment|repl(?:y|ies)|related|read more|share this|posted by|wrote:|says:"
)
_MAX_NOTICE_CHARS = 250

_TAG_GROUPS = [
    {TEXT_TAG},
    {"body"},
    {"article", "main"},
    {"h1"},
    HEADING_TAGS - {"h1"},
    {"p"},
    {"ul", "ol", "dl", "li", "dt", "dd"},
    {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"},
    {"blockquote", "pre", "figure", "figcaption"},
]
_GROUP_BY_TAG = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS, 1) for tag in tags
}
# Tags that belong to the text flow and do not define a page region.
_FLOW_TAGS = frozenset().union(*_TAG_GROUPS[3:], {TEXT_TAG, "hgroup"}) - {"td"}


class SubtreeStats:
    """Subtree aggregates and page region flags for each node.

    - `aside`: the node or an ancestor is marked as boilerplate (navigation, ads, comments, etc.)
    - `prose`: subtree character count, excluding boilerplate and blocks that are mostly links
    - `headed`: the node is in the smallest element containing both the headline and other prose
    - `densest`: the node is in the region with the most prose, not counting nested regions
    """

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self._upward = [
            (index, nodes[index].parent) for index in range(len(nodes) - 1, 0, -1)
        ]
        self.chars = self._summed([len(node.text) for node in nodes])
        self.link_chars = self._summed([node.link_chars for node in nodes])
        self.blocks = self._summed([node.tag == TEXT_TAG for node in nodes])
        self.controls = self._summed([node.controls for node in nodes])
        self.in_article = self._inherited([node.tag == "article" for node in nodes])
        self.named_article = self._inherited(
            [node.tag == "main" or _name_hints(node.names)[1] for node in nodes]
        )
        self.marked = self._marks()
        self.aside = self._inherited(self.marked)
        self.prose = self._summed(
            [
                (
                    0
                    if is_boilerplate or 2 * node.link_chars > len(node.text)
                    else len(node.text)
                )
                for node, is_boilerplate in zip(nodes, self.aside, strict=True)
            ]
        )
        self.headed = self._inside(self._headed_region())
        self.densest = self._inside(self._densest_region())

    def _summed(self, values: list[int]) -> list[int]:
        for child, parent in self._upward:
            values[parent] += values[child]
        return values

    def _inherited(self, flags: list[bool]) -> list[bool]:
        for child, parent in reversed(self._upward):
            flags[child] |= flags[parent]
        return flags

    def _inside(self, region: int | None) -> list[bool]:
        return self._inherited([index == region for index in range(len(self.nodes))])

    def _marks(self) -> list[bool]:
        """Flag boilerplate nodes, excluding page-level wrappers and an article's own header."""
        landmark_counts = self._summed(
            [node.tag in ("h1", "main") for node in self.nodes]
        )
        flags = []
        for index, node in enumerate(self.nodes):
            is_boilerplate = node.tag in _BOILERPLATE_TAGS or _name_hints(node.names)[0]
            if is_boilerplate and landmark_counts[index]:
                is_header = node.tag == "header" or "head" in node.names.lower()
                is_wrapper = not is_header and 2 * self.chars[index] > self.chars[0]
                is_boilerplate = not (
                    is_wrapper
                    or self.in_article[index]
                    or self.named_article[node.parent]
                )
            flags.append(is_boilerplate)
        return flags

    def _headed_region(self) -> int | None:
        """Find the headline's region. Use the last h1, as the site name precedes the headline."""
        prose_indices = [
            index for index, prose_chars in enumerate(self.prose) if prose_chars
        ]
        headlines = [index for index in prose_indices if self.nodes[index].tag == "h1"]
        if not headlines:
            return None
        region = headline = headlines[-1]
        while region and self.prose[region] <= self.prose[headline]:
            region = self.nodes[region].parent
        return region

    def _densest_region(self) -> int | None:
        regions, prose_by_region = [], Counter()
        for index, node in enumerate(self.nodes):
            regions.append(regions[node.parent] if node.tag in _FLOW_TAGS else index)
            if node.tag == TEXT_TAG and self.prose[index]:
                prose_by_region[regions[index]] += self.prose[index]
        return max(prose_by_region, key=prose_by_region.get, default=None)


def node_features(nodes: list[Node]) -> np.ndarray:
    """Build a page's feature matrix, with one row per node and most values in [0, 1]."""
    stats = SubtreeStats(nodes)
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)
    article_prose_pairs = list(zip(stats.in_article, stats.prose, strict=True))
    has_article = any(
        in_article and prose_chars for in_article, prose_chars in article_prose_pairs
    )
    has_headline = any(stats.headed)
    rows = []
    for index, node in enumerate(nodes):
        n_chars = stats.chars[index]
        n_blocks = stats.blocks[index]
        link_density = stats.link_chars[index] / max(n_chars, 1)
        is_region = node.tag not in _FLOW_TAGS
        rows.append(
            (
                stats.marked[index],
                stats.aside[index],
                stats.in_article[index],
                stats.named_article[index],
                has_article and not stats.in_article[index],
                stats.headed[index],
                has_headline and not stats.headed[index],
                stats.densest[index],
                stats.densest[index] and not has_headline and not has_article,
                stats.prose[index] / max(stats.prose[0], 1),
                math.log1p(n_chars / max(n_blocks, 1)) / 6,
                link_density,
                link_density > 0.5,
                stats.controls[index] > 0 and not stats.densest[index],
                is_region
                and n_blocks > 1
                and sibling_counts[node.parent, node.tag, node.names] > 1,
                0 < len(node.text) < _MAX_NOTICE_CHARS
                and bool(_NOTICE_PATTERN.search(node.text.lower())),
                _GROUP_BY_TAG.get(node.tag, 0),
                max(node.parent, 0),
            )
        )
    matrix = np.array(rows, np.float32)
    group_ids = matrix[:, -2].astype(int)
    parents = matrix[:, -1].astype(int)
    features = np.hstack(
        [matrix[:, :-2], np.eye(len(_TAG_GROUPS) + 1, dtype=np.float32)[group_ids]]
    )
    parent_features = features[parents]
    parent_features[0] = 0
    return np.hstack([features, parent_features])


@lru_cache(maxsize=4096)
def _name_hints(names: str) -> tuple[bool, bool]:
    """Return (is_boilerplate, is_article) based on class, id and role keywords."""
    names = _MODIFIER_CLASS_PATTERN.sub("", names)
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)}
    is_boilerplate = not words.isdisjoint(_BOILERPLATE_NAMES)
    return is_boilerplate, not is_boilerplate and not words.isdisjoint(_ARTICLE_NAMES)
