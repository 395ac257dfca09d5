"""Train a main-text extraction model on labelled pages and apply it to every page without a shuffle."""

import json
import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from fleetzones.llm.common.batches import Batches, chunk_batches
from fleetzones.llm.html.dom import DomTree, parse_attributes, parse_html
from fleetzones.llm.html.features import extract_node_features
from fleetzones.llm.html.tree_model import (
    BOILERPLATE,
    CONTENT,
    WRAPPER,
    Forest,
    TreeCRF,
    train_crf,
)

LABEL_ATTRIBUTE = "data-main"

_LABEL_RE = re.compile(rf"\s{LABEL_ATTRIBUTE}=\S+")


@dataclass(frozen=True)
class ContentModel:
    """A trained model: the feature name-to-index mapping and the conditional random field (CRF)."""

    features: dict[str, int]
    field: TreeCRF

    def main_texts(self, pages: list[str], min_probability: float = 0.5) -> list[str]:
        """Return each page's text blocks whose marginal probability of being content is at least `min_probability`."""
        trees = [parse_html(page) for page in pages]
        forest = Forest.of(
            [(tree.parents, extract_node_features(tree)) for tree in trees],
            self.features,
        )
        is_content = (
            self.field.infer(forest)[0][:, CONTENT] >= min_probability
        ).tolist()
        offsets = np.cumsum([0, *(len(tree.tags) for tree in trees)]).tolist()
        return [
            "\n".join(
                text for leaf, text in tree.texts.items() if is_content[offset + leaf]
            )
            for tree, offset in zip(trees, offsets)
        ]

    def to_json(self) -> str:
        weights = [array.tolist() for array in vars(self.field).values()]
        return json.dumps({"features": self.features, "weights": weights})

    @classmethod
    def from_json(cls, text: str) -> "ContentModel":
        payload = json.loads(text)
        return cls(payload["features"], TreeCRF(*map(np.array, payload["weights"])))


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 1_500,
    max_page_nodes: int = 5_000,
    num_steps: int = 80,
) -> ContentModel:
    """Learn from `html` in which elements are marked `data-main="true"` or `"false"`. Other elements are as their
    parent is, and unmarked text is not main text.

    Tasks turn the pages into features. The field is fitted on a sample: the `max_pages` with the least hashes among
    those with at most `max_page_nodes` nodes. With no page at all, the model finds no main text.
    """
    schema = "draw long, parents array<int>, features array<array<string>>, states array<int>"
    examples_df = labelled_df.select(xxhash64("html").alias("draw"), "html").mapInArrow(
        _build_training_examples, schema
    )
    sample = (
        examples_df.where(size("parents") <= max_page_nodes)
        .orderBy("draw")
        .limit(max_pages)
        .toArrow()
        .to_pylist()
    )
    sample = sample or [_build_training_example("")]
    feature_names = sorted(
        {name for page in sample for node in page["features"] for name in node}
    )
    feature_index = {name: index for index, name in enumerate(feature_names)}
    forest = Forest.of(
        [(page["parents"], page["features"]) for page in sample], feature_index
    )
    states = np.concatenate([page["states"] for page in sample])
    return ContentModel(
        feature_index, train_crf(forest, states, len(feature_index), num_steps)
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_probability: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each row of `pages`.

    Blocks are output in document order, one per line, with character references decoded and whitespace collapsed.
    A page that is null, empty or has no main text yields an empty string. Pages of any length or depth are parsed in
    full, including malformed markup. Null ids, null URLs and duplicate rows are passed through.
    """

    def extract(batches: Batches) -> Batches:
        for chunk, raw_pages in chunk_batches(batches, "html"):
            texts = model.main_texts(
                [html.decode(errors="replace") for html in raw_pages], min_probability
            )
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    input_df = pages.select(col("page_id").cast("long"), "url", "html")
    return input_df.mapInArrow(extract, "page_id long, url string, text string")


def _build_training_examples(pages: Batches) -> Batches:
    int_list_type = pa.list_(pa.int32())
    features_type = pa.list_(pa.list_(pa.string()))
    schema = pa.schema(
        {"parents": int_list_type, "features": features_type, "states": int_list_type}
    )
    for chunk, raw_pages in chunk_batches(pages, "html"):
        examples = [
            _build_training_example(html.decode(errors="replace")) for html in raw_pages
        ]
        yield pa.RecordBatch.from_pylist(examples, schema).add_column(
            0, "draw", chunk["draw"]
        )


def _build_training_example(html: str) -> dict:
    """Build a training example, stripping label attributes before feature extraction to avoid label leakage."""
    tree = parse_html(html)
    unlabelled = replace(
        tree,
        attributes=[
            _LABEL_RE.sub("", raw_attributes) for raw_attributes in tree.attributes
        ],
    )
    return {
        "parents": tree.parents,
        "features": extract_node_features(unlabelled),
        "states": _derive_node_states(tree),
    }


def _derive_node_states(tree: DomTree) -> list[int]:
    """Label nodes containing main text as content, or as wrappers if one child element holds all the page's main text."""
    is_main = [False] * len(tree.tags)
    for node, parent in enumerate(tree.parents):
        label = parse_attributes(tree.attributes[node]).get(LABEL_ATTRIBUTE)
        is_main[node] = (
            (parent >= 0 and is_main[parent]) if label is None else label == "true"
        )
    main_blocks = [
        int(is_main[node] and node in tree.texts) for node in range(len(tree.tags))
    ]
    for node in range(len(tree.tags) - 1, 0, -1):
        main_blocks[tree.parents[node]] += main_blocks[node]
    states = [CONTENT if count else BOILERPLATE for count in main_blocks]
    for node in range(1, len(tree.tags)):
        if (
            node not in tree.texts
            and 0 < main_blocks[node] == main_blocks[0]
            and not is_main[tree.parents[node]]
        ):
            states[tree.parents[node]] = WRAPPER
    return states
