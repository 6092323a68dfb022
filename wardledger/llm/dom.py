"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_TAG = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
_NAMING_ATTRIBUTES = frozenset("aria-label class id itemprop role".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits, and no valid code point is that long.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass(slots=True)
class Node:
    """An element or text block. `names` holds attribute values such as class, id and role."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse_blocks(html: str) -> list[Node]:
    """Parse `html` into nodes in document order, starting with the root.

    Accepts any string, including malformed or deeply nested HTML. Character references are
    decoded and whitespace within a block is collapsed. Text from scripts, styles, comments,
    hidden elements and form controls is dropped.
    """
    builder = _TreeBuilder()
    html = _OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", html)
    # Match browser behavior: treat a marked section as a comment ending at the next ">".
    builder.feed(html.replace("<![", "<!_[").removeprefix("\ufeff"))
    builder.close()
    builder.end_text()
    return builder.nodes


@dataclass(slots=True)
class _OpenBlock:
    """An open block element and its stack of open inline elements as (tag, hidden, names)."""

    node: int
    tag: str
    hidden: bool
    inline: list[tuple[str, bool, str]] = field(default_factory=list)
    inline_tags: dict[str, int] = field(default_factory=dict)

    @property
    def hides(self) -> bool:
        return self.inline[-1][1] if self.inline else self.hidden

    @property
    def inline_names(self) -> str:
        return self.inline[-1][2] if self.inline else ""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenBlock(0, "body", False)]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._runs: list[tuple[str, bool, str]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1].node].controls += 1
        if tag in _CONTENTLESS_TAGS:
            if tag in ("br", "hr") and not self._open[-1].hides:
                self.end_text()
            return
        names = " ".join(
            [value for name, value in attrs if value and name in _NAMING_ATTRIBUTES]
        )
        while tag in _BLOCK_TAGS and self._open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end_block()
        block = self._open[-1]
        hidden = (
            block.hides or tag in _SKIPPED_TAGS or any(map(_is_hiding_attribute, attrs))
        )
        if tag in _BLOCK_TAGS:
            if not hidden:
                self.end_text()
            self._open.append(_OpenBlock(len(self.nodes), tag, hidden))
            self._open_tags[tag] += 1
            self.nodes.append(Node(tag, block.node, names))
        else:
            block.inline.append((tag, hidden, names or block.inline_names))
            block.inline_tags[tag] = block.inline_tags.get(tag, 0) + 1
            if tag == "a" and any(name == "href" for name, _ in attrs):
                self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._end_block() != tag:
                pass
        block = self._open[-1]
        closed_tag = None if block.inline_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag = block.inline.pop()[0]
            block.inline_tags[closed_tag] -= 1
        if tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        block = self._open[-1]
        if not block.hides:
            self._runs.append((data, self._link_depth > 0, block.inline_names))

    def end_text(self) -> None:
        """Flush buffered text to a leaf that inherits the names of any enclosing inline element."""
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join([run[0] for run in runs]).split())):
            link_chars = sum(len(data.strip()) for data, in_link, _ in runs if in_link)
            run_names = {names for data, _, names in runs if not data.isspace()}
            leaf_names = run_names.pop() if len(run_names) == 1 else ""
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1].node,
                    leaf_names,
                    text,
                    min(link_chars, len(text)),
                )
            )

    def _end_block(self) -> str:
        if not self._open[-1].hidden:
            self.end_text()
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _is_hiding_attribute(attribute: tuple[str, str | None]) -> bool:
    name, value = attribute
    return name == "hidden" or (
        name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
    )
