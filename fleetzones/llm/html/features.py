"""Language-independent features for DOM nodes, based on markup, text statistics and position in the page."""

import math
import re
from collections import Counter

from fleetzones.llm.html.dom import TEXT_NODE, DomTree, parse_attributes

# Keywords commonly found in class, id and role attributes, by category. The model learns weights for each category.
_KEYWORDS_BY_CATEGORY = {
    "article": "article articlebody entry post prose story text",
    "page": "blog body content main page primary",
    "title": "headline heading title",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination skip tags toc",
    "frame": "banner bottom colophon contentinfo copyright foot footer legal logo masthead topbar",
    "header": "head header top",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsense advert advertisement advertising adverts promo promoted sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus feedback reactions replies reply respond responses reviews thread",
    "byline": "author bio byline date dateline meta",
}
_CATEGORY_BY_KEYWORD = {
    word: category
    for category, words in _KEYWORDS_BY_CATEGORY.items()
    for word in words.split()
}
_BOILERPLATE_CATEGORIES = frozenset(_KEYWORDS_BY_CATEGORY) - {
    "article",
    "title",
    "header",
}
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")

# Elements whose text is attributed to their parent container.
_FLOW_TAGS = frozenset(
    [TEXT_NODE, *"blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()]
)
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "nav"])
_PARAGRAPH_CHARS = 100


def extract_node_features(tree: DomTree) -> list[list[str]]:
    """Return the list of feature names for each node."""
    stats = _PageStats(tree)
    return [stats.features(node) for node in range(len(tree.tags))]


class _PageStats:
    """Per-node text statistics and four heuristic anchor nodes used to build positional features.

    `headline` is the most likely title, `lead` is the container of the first paragraph after it, `article` is the
    headline's nearest ancestor marked up as an article, and `core` is the container with the most direct body text.
    """

    def __init__(self, tree: DomTree):
        self.tree = tree
        self.kinds = [
            _classify_attributes(attrs) if node and attrs else []
            for node, attrs in enumerate(tree.attributes)
        ]
        num_nodes = len(tree.tags)
        self.is_aside = [False] * num_nodes
        for node in range(1, num_nodes):
            has_boilerplate_keyword = not _BOILERPLATE_CATEGORIES.isdisjoint(
                self.kinds[node]
            )
            self.is_aside[node] = (
                tree.tags[node] in _BOILERPLATE_TAGS or has_boilerplate_keyword
            )
        self.chars, self.linked, self.blocks, self.own_prose = (
            [0] * num_nodes for _ in range(4)
        )
        self.last = list(range(num_nodes))
        self._siblings = Counter(zip(tree.parents, tree.tags, tree.attributes))
        self._add_up()
        self.headline = self._headline()
        for node in range(1, num_nodes):
            is_wrapper = (
                self.relation(node, self.headline) == "holds"
                and 2 * self.chars[node] > self.chars[0]
            )
            self.is_aside[node] = self.is_aside[tree.parents[node]] or (
                self.is_aside[node] and not is_wrapper
            )
        self.lead = self._lead()
        self.article = self._article()
        self.core = max(
            (node for node, tag in enumerate(tree.tags) if tag not in _FLOW_TAGS),
            key=self._promise,
        )

    def features(self, node: int) -> list[str]:
        tags = self.tree.tags
        parent = self.tree.parents[node]
        group = (
            "text"
            if tags[node] == TEXT_NODE
            else "flow" if tags[node] in _FLOW_TAGS else "box"
        )
        core, lead, headline = (
            self.relation(node, anchor)
            for anchor in (self.core, self.lead, self.headline)
        )
        feature_names = [
            f"tag {tags[node]}",
            f"tag {tags[node]} in {tags[parent] if node else ''}",
            f"{group} links {math.ceil(4 * self.linked[node] / self.chars[node]) if self.chars[node] else 'empty'}",
            f"{group} core {core} headline {headline}",
            f"{group} aside {self.is_aside[node]}",
        ]
        if group == "box":
            feature_names += [
                f"size {min(self.chars[node].bit_length() // 2, 6)}",
                f"share {5 * (self.chars[node] - self.linked[node]) // max(self.chars[0] - self.linked[0], 1)}",
                f"blocks {min(self.blocks[node].bit_length(), 4)}",
                f"tag {tags[node]} core {core}",
                f"core {core} lead {lead} headline {headline}",
                f"{core} core, {self._kinship(node, self.core)}",
                f"{lead} lead, {self._kinship(node, self.lead)}",
                f"{core} core, article {self.relation(node, self.article)}",
                f"{core} core, ends the page {self.last[node] == self.last[0]}",
            ]
        for category in self.kinds[node]:
            feature_names += [f"name {category}", f"name {category} core {core}"]
        return feature_names

    def relation(self, node: int, anchor: int | None) -> str:
        if anchor is None or node == anchor:
            return "none" if anchor is None else "is"
        if node < anchor:
            return "holds" if anchor <= self.last[node] else "before"
        return "inside" if node <= self.last[anchor] else "after"

    def _kinship(self, node: int, anchor: int | None) -> str:
        tree = self.tree
        if anchor is None or tree.parents[node] != tree.parents[anchor]:
            return "apart"
        has_same_markup = (
            tree.tags[node] == tree.tags[anchor]
            and tree.attributes[node] == tree.attributes[anchor]
        )
        return (
            f"twin {tree.tags[node]}, named {bool(tree.attributes[node])}"
            if has_same_markup
            else "sibling"
        )

    def _add_up(self) -> None:
        """Compute each node's subtree character, link character and block counts, body text length and last descendant."""
        tree = self.tree
        for leaf, text in tree.texts.items():
            self.chars[leaf], self.linked[leaf], self.blocks[leaf] = (
                len(text),
                tree.linked_chars[leaf],
                1,
            )
            self.own_prose[leaf] = self.chars[leaf] - self.linked[leaf]
        for node in range(len(tree.tags) - 1, 0, -1):
            parent = tree.parents[node]
            self.chars[parent] += self.chars[node]
            self.linked[parent] += self.linked[node]
            self.blocks[parent] += self.blocks[node]
            self.last[parent] = max(self.last[parent], self.last[node])
            if self._is_paragraph(node) and not self.is_aside[node]:
                self.own_prose[parent] += self.own_prose[node]

    def _is_paragraph(self, node: int) -> bool:
        """Return whether a node is body text of its parent: a flow element, single-block div or repeated section."""
        tag = self.tree.tags[node]
        parent = self.tree.parents[node]
        if tag == "section":
            return self._siblings[parent, tag, self.tree.attributes[node]] > 1
        return tag in _FLOW_TAGS or (
            tag == "div" and self.blocks[node] == 1 and parent > 0
        )

    def _headline(self) -> int | None:
        """Find the best top-level heading or block matching the page title, preferring one followed by a paragraph."""
        tree, leaves = self.tree, list(self.tree.texts)
        scores, h2_count = {}, 0
        for i, leaf in enumerate(leaves):
            text = tree.texts[leaf]
            parent = tree.parents[leaf]
            base_score = (tree.tags[parent] == "h1") + (
                3 * len(text) > len(tree.title) and text in tree.title
            )
            if not base_score and tree.tags[parent] == "h2":
                h2_count += 1
                base_score = -h2_count
            if base_score:
                scores[leaf] = base_score + self._looks_like_a_headline(
                    leaf, leaves[i + 1 : i + 3]
                )
        return max(scores, key=scores.get, default=None)

    def _looks_like_a_headline(self, leaf: int, next_leaves: list[int]) -> float:
        tags, parents = self.tree.tags, self.tree.parents
        ancestors = [
            parents[leaf],
            parents[parents[leaf]],
            parents[max(parents[parents[leaf]], 0)],
        ]
        return (
            2 * any(tags[node] in ("article", "main") for node in ancestors)
            + any(
                self.own_prose[node] >= _PARAGRAPH_CHARS
                and not self.is_aside[parents[node]]
                for node in next_leaves
            )
            + min(self.chars[leaf], 60) / 30
            - any(
                tags[node] == "header" or "header" in self.kinds[node]
                for node in ancestors
            )
            - any(self.is_aside[node] for node in ancestors[:2])
            - (self.linked[leaf] > 0)
        )

    def _lead(self) -> int | None:
        candidates = [
            leaf
            for leaf in self.tree.texts
            if leaf > (self.headline or 0) and not self.is_aside[leaf]
        ]
        node = next(
            (leaf for leaf in candidates if self.own_prose[leaf] >= _PARAGRAPH_CHARS),
            None,
        )
        while node and self._is_paragraph(node):
            node = self.tree.parents[node]
        return node

    def _article(self) -> int | None:
        node = self.headline
        while (
            node
            and self.tree.tags[node] != "article"
            and self.kinds[node] not in (["article"], ["article", "page"])
        ):
            node = self.tree.parents[node]
        return node or None

    def _promise(self, node: int) -> float:
        is_boosted = node == self.lead or self.relation(node, self.headline) == "holds"
        is_penalised = self.is_aside[node] or self.relation(node, self.article) in (
            "before",
            "after",
        )
        return (
            self.own_prose[node]
            * (0.02 if is_penalised else 1)
            * (2 if is_boosted else 1)
        )


def _classify_attributes(raw_attributes: str) -> list[str]:
    attributes = parse_attributes(raw_attributes)
    tokens = _NAME_TOKEN_RE.findall(
        " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    return sorted(
        {
            _CATEGORY_BY_KEYWORD[token]
            for token in map(str.lower, tokens)
            if token in _CATEGORY_BY_KEYWORD
        }
    )
