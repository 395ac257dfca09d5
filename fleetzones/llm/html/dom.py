"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves.

It never fails and runs in linear time. Inline markup stays inside its block, a line break ends the block, and anything
a browser would not render as text (scripts, styles, comments, form controls, hidden elements) is dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE = "#text"

# Element categories, following the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z!?/]))++)
       | <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|>?(.*?)(?:</\2\s*>|\Z))
       | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
       | <!--(?:-?>|.*?(?:-->|\Z))
       | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHARREF_RE = re.compile(r"&#\d{100,};?")


@dataclass
class DomTree:
    """DOM nodes in document order, parents first. Node 0 is the body, and `TEXT_NODE` nodes are the leaves."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["#root"])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: dict[int, str] = field(default_factory=dict)
    linked_chars: dict[int, int] = field(default_factory=dict)
    title: str = ""

    def add(self, parent: int, tag: str, attributes: str) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.attributes.append(attributes)
        return len(self.tags) - 1


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(raw_attributes)
    }


def parse_html(html: str) -> DomTree:
    builder = _TreeBuilder()
    for text, raw_tag, raw_text, closing_slash, tag, attributes in _TOKEN_RE.findall(
        html.removeprefix("\ufeff")
    ):
        if text:
            builder.text(text)
        elif closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag.lower() == "title" and not builder.tree.title:
            builder.tree.title = " ".join(_decode_entities(raw_text).split())
    builder.end_block()
    return builder.tree


class _TreeBuilder:
    def __init__(self):
        self.tree = DomTree()
        # Stack of open elements as (tag, node index). The index is None for elements that are not rendered.
        self._open: list[tuple[str, int | None]] = [("#root", 0)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked_chars = 0
        self._inline_attributes = ""

    def text(self, text: str) -> None:
        if self._open[-1][1] is not None and (self._pieces or not text.isspace()):
            text = _decode_entities(text)
            self._pieces.append(text)
            self._linked_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        is_skipped = tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            parent = self._open[-1][1]
            self._push(
                tag,
                (
                    None
                    if is_skipped or parent is None
                    else self.tree.add(parent, tag, attributes)
                ),
            )
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "body":
            self.tree.attributes[0] = attributes
        elif (
            tag == "html"
            or tag in _VOID_TAGS
            or (is_skipped and attributes.endswith("/"))
        ):
            return
        elif is_skipped or self._open_counts[tag]:
            self._push(tag, None)
        else:
            self._in_link |= tag == "a"
            if not self._pieces:
                self._inline_attributes = attributes or self._inline_attributes

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        if tag in ("a", "li", "p", "nav", "td"):
            self._in_link = False
        if self._open_counts[tag]:
            while self._pop() != tag:
                pass

    def end_block(self) -> None:
        """Flush the buffered text to a leaf, which inherits the attributes of the inline element it starts in."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = next(
                    node for _, node in reversed(self._open) if node is not None
                )
                leaf = self.tree.add(parent, TEXT_NODE, self._inline_attributes)
                self.tree.texts[leaf], self.tree.linked_chars[leaf] = text, min(
                    self._linked_chars, len(text)
                )
            self._pieces, self._linked_chars = [], 0
        self._inline_attributes = ""

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHARREF_RE.sub("\ufffd", text)) if "&" in text else text


def _is_hidden(raw_attributes: str) -> bool:
    if "hidden" not in raw_attributes and "none" not in raw_attributes:
        return False
    attributes = parse_attributes(raw_attributes)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
