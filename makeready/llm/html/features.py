"""Compute features for each DOM node from its markup, subtree, siblings and position on the page.

No feature depends on the words in the text, so a single model works for all languages.
"""

import numpy as np

from makeready.llm.html.dom import BOILERPLATE_MASK, NODE_FLAGS, DomForest

_MIN_PROSE_CHARS = 60


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    root, parent, depth, flags, inherited_flags = np.array(forest.nodes).T
    node = np.arange(len(root))
    ends = np.array(forest.ends)
    run_node, _, in_link = np.array(forest.runs, dtype=int).reshape(-1, 3).T
    run_lengths = np.array([len(text.strip()) for text in forest.texts])

    def sum_by_node(run_values: np.ndarray) -> np.ndarray:
        return np.bincount(run_node, run_values, len(node))

    def sum_range(
        values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[stops] - prefix_sums[starts]

    def sum_subtree(values: np.ndarray) -> np.ndarray:
        return sum_range(values, node, ends)

    def sum_ancestors(values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(ends, values, len(node) + 1)[:-1])

    def sum_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (depth > 0), len(node))[parent]

    def has_flag(*names: str) -> np.ndarray:
        return flags & sum(NODE_FLAGS[name] for name in names) > 0

    own_non_link_chars = sum_by_node(run_lengths * (1 - in_link))
    total_chars = sum_subtree(sum_by_node(run_lengths))
    non_link_chars = sum_subtree(own_non_link_chars)
    link_density = 1 - (non_link_chars + 1) / (total_chars + 1)
    title_count = sum_subtree(has_flag("title"))
    # A page-level wrapper can have a class such as "has-sidebar" without being boilerplate itself.
    is_page_wrapper = (title_count > 0) & (
        non_link_chars > non_link_chars[root] / 4
    ) | (sum_subtree(has_flag("main")) > 0)
    in_boilerplate = (
        sum_ancestors(
            ((flags & BOILERPLATE_MASK > 0) | has_flag("form")) & ~is_page_wrapper
        )
        > 0
    )
    own_content_chars = own_non_link_chars * ~in_boilerplate
    content_chars = sum_subtree(own_content_chars)
    prose_count = sum_subtree(own_content_chars >= _MIN_PROSE_CHARS)
    is_headline = has_flag("title") & ~in_boilerplate & (link_density < 0.5)
    # The article root is the smallest element with both a headline and over a quarter of the page's
    # content text (text outside links and boilerplate).
    is_article_root = (
        (sum_subtree(is_headline) > 0)
        & (content_chars > content_chars[root] / 4)
        & (content_chars > sum_subtree(own_content_chars * is_headline))
    )
    is_article_root &= sum_subtree(is_article_root) == 1

    next_sibling = np.minimum(ends, len(node) - 1)
    has_next = ends < ends[parent]
    prev_sibling = np.full(len(node), -1)
    prev_sibling[next_sibling[has_next]] = node[has_next]
    subtree_features = [
        total_chars,
        link_density,
        total_chars / (ends - node),
        prose_count,
        content_chars / (content_chars[root] + 1),
        sum_subtree(is_headline),
        sum_subtree(has_flag("paragraph") & ~in_boilerplate),
    ]
    features = [
        *(has_flag(name) for name in NODE_FLAGS),
        *(
            inherited_flags & NODE_FLAGS[name] > 0
            for name in ("article", "main", "content", "header", "head")
        ),
        inherited_flags & BOILERPLATE_MASK > 0,
        in_boilerplate,
        sum_ancestors(has_flag("article")),
        sum_ancestors(is_article_root),
        sum_ancestors((link_density > 0.5) & (depth > 0) & (prose_count == 0)),
        sum_subtree(has_flag("article", "main", "content") & ~in_boilerplate),
        sum_subtree(has_flag("article") & ~in_boilerplate)[root],
        sum_subtree(is_headline)[root],
        depth,
        content_chars,
        *subtree_features,
        *(feature[parent] for feature in subtree_features),
        (content_chars / (content_chars[root] + 1))[parent[parent]],
        sum_range(is_headline, root, node),
        sum_range(own_content_chars, root, node),
        sum_range(own_content_chars, ends, ends[root]),
        sum_siblings(np.ones(len(node))),
        sum_siblings(has_flag("paragraph", "bare_text")),
        sum_siblings(prose_count > 0),
        (total_chars + 1) / (total_chars[parent] + 1),
        *(
            np.where(has_next, feature[next_sibling], -1)
            for feature in (content_chars, link_density)
        ),
        *(
            np.where(prev_sibling >= 0, feature[prev_sibling], -1)
            for feature in (content_chars, link_density)
        ),
    ]
    return np.array(features, dtype=np.float32)
