"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model scores each node on whether it is, or contains, main text. Decoding then selects the
highest-scoring set of nodes under two constraints: a kept node's parent is kept, and a kept
container has a kept child. Parsing, scoring and decoding run within each partition, with no shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from wattledger.folders import Location
from wattledger.llm.html_features import NodeArrays, compute_node_features
from wattledger.llm.html_layouts import labelled_page
from wattledger.llm.html_tree import BOILERPLATE_MASK, Forest
from wattledger.llm.tables import utf8_bytes_expr
from wattledger.llm.text_arrays import to_list_array
from wattledger.session import checkpoint, new_shared_path

_LABELLED_SCHEMA = "html binary, main_text binary"
_TRAINING_TASKS = 6


@dataclass(frozen=True)
class NodeModel:
    """A gradient-boosted tree ensemble flattened into NumPy arrays for scoring on executors."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray  # Left and right child indices. A leaf points to itself.
    values: np.ndarray  # Node predictions multiplied by the tree weight.

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the margin (half the log-odds of being main text) for each feature row."""
        flat_features = feature_matrix.ravel()
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        total = np.zeros(len(feature_matrix))
        for root in self.roots:
            nodes = None
            next_nodes = np.full(len(feature_matrix), root)
            while not np.array_equal(nodes, next_nodes):
                nodes = next_nodes
                goes_right = flat_features.take(
                    row_offsets + self.features.take(nodes)
                ) > self.thresholds.take(nodes)
                next_nodes = self.children.take(2 * nodes + goes_right)
            total += self.values.take(nodes)
        return total


def build_training_pages(
    pages: DataFrame, sample_size: int = 300, n_layouts: int = 2500
) -> DataFrame:
    """Build a labelled training set (html, main_text) for an unlabelled crawl.

    Combines `n_layouts` synthetic pages with those in a sample of `sample_size` `pages` that have
    exactly one landmark (`<article>` or `<main>`). Sampling is hash-based, so it is deterministic.
    """
    html_df = pages.selectExpr(
        f"{utf8_bytes_expr('html')} AS html", "xxhash64(page_id, url) AS draw"
    )
    landmark_df = (
        html_df.orderBy("draw", "html")
        .limit(sample_size)
        .mapInArrow(_label_from_landmarks, _LABELLED_SCHEMA)
    )
    seeds_df = pages.sparkSession.range(n_layouts, numPartitions=_TRAINING_TASKS - 1)
    return seeds_df.mapInArrow(_generate_synthetic_pages, _LABELLED_SCHEMA).union(
        landmark_df
    )


def fit_extractor(
    labelled_df: DataFrame,
    model_dir: str | None = None,
    n_trees: int = 36,
    max_depth: int = 6,
) -> NodeModel:
    """Train on `labelled_df` (html, main_text) and save the model to a new `model_dir`.

    A text block is labelled positive if it exactly matches a line of `main_text`.
    """
    spark = labelled_df.sparkSession
    examples_df = checkpoint(
        labelled_df.dropna(subset=["html", "main_text"])
        .selectExpr("binary(html) AS html", "binary(main_text) AS main_text")
        .mapInArrow(_generate_node_examples, "features array<float>, label double")
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=30,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model_dir = model_dir or new_shared_path(spark)
    classifier.fit(
        examples_df.withColumn("features", array_to_vector("features"))
    ).save(model_dir)
    return load_extractor(spark, model_dir)


def load_extractor(spark: SparkSession, model_dir: str) -> NodeModel:
    """Load a model saved by `fit_extractor`."""
    trees_df, nodes_df = (
        spark.read.parquet((Location(spark, model_dir) / name).pattern)
        for name in ("treesMetadata", "data")
    )
    weights = {tree_id: weight for tree_id, _, weight in trees_df.collect()}
    nodes = nodes_df.select("treeID", "nodeData.*").collect()
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    children = [
        [
            node_index.get((node.treeID, child), i)
            for child in (node.leftChild, node.rightChild)
        ]
        for i, node in enumerate(nodes)
    ]
    return NodeModel(
        roots=np.array([node_index[tree_id, 0] for tree_id in sorted(weights)]),
        features=np.array([max(node.split.featureIndex, 0) for node in nodes]),
        thresholds=np.array(
            [sum(node.split.leftCategoriesOrThreshold) for node in nodes]
        ),
        children=np.array(children),
        values=np.array([node.prediction * weights[node.treeID] for node in nodes]),
    )


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Return page_id, url, text and n_chars for each row of `pages` (page_id, url, html).

    The text holds the kept blocks of the whole page in document order, one per line, with character
    references decoded and whitespace collapsed. It is empty if the html is null or has no main text.
    Rows are processed independently regardless of id or length, other columns are ignored, and an
    empty input returns no rows.
    """
    html_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", f"{utf8_bytes_expr('html')} AS html"
    )
    text_df = html_df.mapInArrow(
        partial(_extract_batches, model), "page_id bigint, url string, text string"
    )
    return text_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def decode(parents: Sequence[int], margins: Sequence[float]) -> list[bool]:
    """Return the keep mask that maximises the sum of margins subject to the tree constraints.

    A kept node's parent is kept, and a kept node with children keeps at least one of them. Parents
    must precede their children, and a root is its own parent. Ties are broken by dropping nodes
    with zero gain and by preferring the first of equally scored children.
    """
    gains = list(margins)
    best_child: dict[int, int] = {}
    for node in reversed(range(len(parents))):
        if node in best_child:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= gains[best_child.setdefault(parent, node)]:
                best_child[parent] = node
    keep_mask: list[bool] = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child.get(parent) == node
        keep_mask.append(is_candidate and (parent == node or keep_mask[parent]))
    return keep_mask


def _parse_pages(html_docs: Iterable[bytes]) -> Forest:
    forest = Forest()
    for html in html_docs:
        forest.add_page(html)
    return forest


def _join_page_texts(forest: Forest, keep_mask: Sequence[bool]) -> list[str]:
    return [
        "\n".join(
            filter(
                None, itertools.compress(forest.texts[start:end], keep_mask[start:end])
            )
        )
        for start, end in itertools.pairwise([*forest.roots, len(keep_mask)])
    ]


def _extract_batches(
    model: NodeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        forest = _parse_pages(batch["html"].to_pylist())
        keep_mask = decode(
            forest.parents, model.margins(compute_node_features(forest)).tolist()
        )
        texts = pa.array(_join_page_texts(forest, keep_mask))
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def _label_from_landmarks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label pages that have exactly one landmark, using its title and non-boilerplate text."""
    for batch in filter(len, batches):
        forest = _parse_pages(batch["html"].to_pylist())
        nodes = NodeArrays(forest)
        is_landmark = nodes.is_a("landmark")
        is_boilerplate = nodes.hints & BOILERPLATE_MASK > 0
        is_in_landmark = is_landmark[nodes.nearest(is_landmark)]
        is_content = is_landmark[nodes.nearest(is_landmark | is_boilerplate)]
        texts = _join_page_texts(
            forest, is_content | is_in_landmark & nodes.is_a("title")
        )
        labelled_batch = batch.select(["html"]).append_column(
            "main_text", pa.array(texts, pa.binary())
        )
        yield labelled_batch.filter(nodes.subtree_sum(is_landmark)[forest.roots] == 1)


def _generate_synthetic_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = zip(*map(labelled_page, batch["id"].to_pylist()))
        arrays = [pa.array(column, pa.binary()) for column in columns]
        yield pa.record_batch(arrays, ["html", "main_text"])


def _generate_node_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        forest = _parse_pages(batch["html"].to_pylist())
        page_spans = itertools.pairwise([*forest.roots, len(forest.texts)])
        is_main = []
        for (start, end), main_text in zip(page_spans, batch["main_text"].to_pylist()):
            lines = set(main_text.decode("utf-8", "replace").split("\n")) - {""}
            is_main += [text in lines for text in forest.texts[start:end]]
        features = compute_node_features(forest)
        offsets = np.arange(len(features) + 1) * features.shape[1]
        labels = (NodeArrays(forest).subtree_sum(is_main) > 0).astype(float)
        yield pa.record_batch(
            {"features": to_list_array(features.ravel(), offsets), "label": labels}
        )
