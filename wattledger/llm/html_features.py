"""Node classifier features: subtree statistics, attribute hints, depth, siblings and page context."""

from __future__ import annotations

import numpy as np

from wattledger.llm.html_tree import (
    BOILERPLATE_MASK,
    TAG_FAMILIES,
    HINT_BITS,
    OUTRIGHT,
    Forest,
)

_FAMILY_INDEX = {name: index for index, name in enumerate(TAG_FAMILIES)}
_SENTENCE_ENDS = tuple(".!?。")
# Sentinel distance used when a node has no matching ancestor.
_NOT_FOUND_DISTANCE = 99


class NodeArrays:
    """A `Forest` as NumPy arrays, with vectorised subtree aggregations and ancestor lookups."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents)
        self.depths = np.array(forest.depths)
        self.families = np.array(forest.families)
        self.hints = np.array(forest.hints)
        self.own_chars = np.array([len(text) for text in forest.texts])
        self.numbers = np.arange(len(self.parents))
        self.is_root = self.parents == self.numbers
        self.roots = self.nearest(self.is_root)
        last_child = self.numbers.copy()
        np.maximum.at(last_child, self.parents, self.numbers)
        self.ends = _follow(last_child) + 1

    def is_a(self, family: str) -> np.ndarray:
        return self.families == _FAMILY_INDEX[family]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self matching `mask`, falling back to its root."""
        return _follow(np.where(mask, self.numbers, self.parents))

    def levels_to(self, mask: np.ndarray) -> np.ndarray:
        ancestors = self.nearest(mask)
        return np.where(
            mask[ancestors], self.depths - self.depths[ancestors], _NOT_FOUND_DISTANCE
        )

    def subtree_sum(self, counts: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        return prefix_sums[self.ends] - prefix_sums[self.numbers]

    def sum_before(self, counts: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `counts` within each page."""
        prefix_sums = np.cumsum(counts) - counts
        return prefix_sums - prefix_sums[self.roots]

    def child_sum(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, counts * ~self.is_root, len(counts))

    def group_max(self, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` in each node's group. Values must be non-negative."""
        max_by_group = np.zeros(len(values))
        np.maximum.at(max_by_group, groups, values)
        return max_by_group[groups]


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return one feature row per node. A page's features are independent of the other pages."""
    nodes = NodeArrays(forest)
    parents, roots = nodes.parents, nodes.roots
    own_link_chars = np.rint(
        np.minimum(forest.link_shares, 1) * nodes.own_chars
    ).astype(np.int64)
    n_chars = np.maximum(nodes.subtree_sum(nodes.own_chars), 1)
    n_blocks = np.maximum(nodes.subtree_sum(nodes.own_chars > 0), 1)
    n_sentences = nodes.subtree_sum(
        [text.endswith(_SENTENCE_ENDS) for text in forest.texts]
    )
    density_features = [
        n_chars,
        n_blocks,
        n_chars / n_chars[roots],
        n_chars / (nodes.ends - nodes.numbers),
        nodes.subtree_sum(own_link_chars) / n_chars,
        n_sentences / n_blocks,
    ]
    columns = [
        *density_features,
        *(column[parents] for column in density_features),
        *(nodes.is_a(family) for family in TAG_FAMILIES),
        nodes.depths,
        nodes.sum_before(nodes.own_chars) / n_chars[roots],
        *_sibling_features(nodes, n_chars),
        *_semantic_features(nodes, n_chars, nodes.own_chars - own_link_chars),
    ]
    return np.column_stack(columns).astype(np.float32)


def _sibling_features(nodes: NodeArrays, n_chars: np.ndarray) -> list[np.ndarray]:
    parents = nodes.parents
    n_siblings = np.maximum(nodes.child_sum(np.ones(len(n_chars))), 1)[parents]
    _, group_ids, group_sizes = np.unique(
        np.where(nodes.is_root, -1, parents * len(TAG_FAMILIES) + nodes.families),
        return_inverse=True,
        return_counts=True,
    )
    return [
        n_siblings,
        np.where(nodes.is_root, 1, group_sizes[group_ids]) / n_siblings,
        nodes.child_sum(nodes.is_a("paragraph"))[parents] / n_siblings,
        n_chars / np.maximum(nodes.group_max(parents, n_chars * ~nodes.is_root), 1),
        n_chars / n_chars[parents],
        nodes.numbers == parents + 1,
        nodes.ends == nodes.ends[parents],
    ]


def _semantic_features(
    nodes: NodeArrays, n_chars: np.ndarray, non_link_chars: np.ndarray
) -> list[np.ndarray]:
    """Encode node and ancestor hints, and position relative to the title and densest container."""
    is_boilerplate = nodes.hints & BOILERPLATE_MASK > 0
    is_content = (nodes.hints & HINT_BITS["content"] > 0) & ~is_boilerplate
    is_in_boilerplate = _is_in_boilerplate(nodes)
    is_title = nodes.is_a("title") & (non_link_chars > 0) & ~is_in_boilerplate
    has_title = nodes.subtree_sum(is_title) > 0
    # Ignore boilerplate hints on nodes containing the title: a layout wrapper may be named after its sidebar.
    boilerplate_distance = nodes.levels_to(is_boilerplate & ~has_title)
    content_chars = non_link_chars * (boilerplate_distance == _NOT_FOUND_DISTANCE)
    is_densest = _is_densest_container(nodes, content_chars)
    has_densest = nodes.subtree_sum(is_densest) > 0
    content_share = nodes.subtree_sum(content_chars) / np.maximum(
        nodes.subtree_sum(content_chars)[nodes.roots], 1
    )
    title_ancestors = nodes.nearest(
        has_title & (nodes.subtree_sum(content_chars * ~is_title) > 0)
    )
    is_landmark = nodes.is_a("landmark") & (boilerplate_distance == _NOT_FOUND_DISTANCE)
    is_in_landmark = (is_landmark & has_densest)[nodes.nearest(is_landmark)] & (
        boilerplate_distance == _NOT_FOUND_DISTANCE
    )
    return [
        *(nodes.hints & bit > 0 for bit in HINT_BITS.values()),
        nodes.subtree_sum(nodes.own_chars * is_in_boilerplate) / n_chars,
        nodes.hints[nodes.nearest(is_boilerplate)] & OUTRIGHT > 0,
        boilerplate_distance,
        nodes.levels_to(is_boilerplate & ~has_densest),
        n_chars[nodes.nearest(is_boilerplate)] / n_chars[nodes.roots],
        nodes.levels_to(is_content),
        nodes.levels_to(is_landmark),
        is_in_landmark,
        is_in_landmark
        & has_densest[nodes.parents]
        & (nodes.is_a("paragraph") | is_title),
        is_title & has_densest[nodes.parents],
        nodes.subtree_sum(is_landmark)[nodes.roots] > 0,
        nodes.subtree_sum(content_chars) / n_chars,
        content_share,
        nodes.levels_to(has_title),
        nodes.sum_before(is_title),
        nodes.group_max(nodes.roots, nodes.depths[title_ancestors])
        - nodes.depths[title_ancestors],
        nodes.levels_to(is_densest),
        nodes.levels_to(has_densest),
        nodes.sum_before(is_densest),
        nodes.levels_to(_is_densest_container(nodes, non_link_chars)),
        nodes.subtree_sum(content_chars)[nodes.roots] / n_chars[nodes.roots],
        nodes.hints[nodes.nearest(is_boilerplate)] & HINT_BITS["content"],
    ]


def _is_in_boilerplate(nodes: NodeArrays) -> np.ndarray:
    """Return a mask of nodes within unambiguous boilerplate, such as a menu, sidebar or advert.

    Headers and forms are excluded, since a header may contain the article title and a form may wrap
    the whole page. An element containing all of the page's titled landmarks is also excluded, as it
    is either misnamed or unclosed.
    """
    is_titled_landmark = nodes.is_a("landmark") & (
        nodes.subtree_sum(nodes.is_a("title")) > 0
    )
    n_titled = nodes.subtree_sum(is_titled_landmark)
    has_all_titled = (n_titled > 0) & (n_titled == n_titled[nodes.roots])
    flags = nodes.hints & (OUTRIGHT | HINT_BITS["header"] | HINT_BITS["form"])
    return nodes.levels_to((flags == OUTRIGHT) & ~has_all_titled) != _NOT_FOUND_DISTANCE


def _is_densest_container(nodes: NodeArrays, own_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes whose direct children have the most `own_chars` on their page.

    A paragraph counts as a single child, even if line breaks split it into child nodes.
    """
    child_chars = nodes.child_sum(own_chars)
    is_paragraph = nodes.is_a("paragraph")
    child_chars = child_chars * ~is_paragraph + nodes.child_sum(
        child_chars * is_paragraph
    )
    return (child_chars > 0) & (
        child_chars == nodes.group_max(nodes.roots, child_chars)
    )


def _follow(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its final index using pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
