"""Extract the main content of web pages and remove the boilerplate around and within it.

Gradient-boosted trees predict the log odds that each DOM node contains main text. Independent
predictions can be inconsistent, such as keeping a paragraph inside a dropped sidebar, so decoding
finds the most likely labelling subject to the constraint that every kept node's parent is kept.

Each page is parsed, scored and decoded in the Spark task that reads it, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, xxhash64

from makeready.llm.arrays import rechunk_batches
from makeready.llm.html.boosting import ObliviousTree, fit_trees, predict_log_odds
from makeready.llm.html.dom import DomForest
from makeready.llm.html.features import compute_node_features
from makeready.llm.html.layouts import composed_page
from makeready.llm.tables import read_corpus

_CHUNK_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, trees: Sequence[ObliviousTree]) -> DataFrame:
    """Add or replace the main ``text`` of each full ``html`` page, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a newline. ``<br>`` ends a block. All rows are preserved; null, empty and
    textless pages produce an empty string. ``trees`` come from :func:`train_extractor`.
    """

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        chunks = rechunk_batches(
            [pa.record_batch({"html": html})], "html", _CHUNK_BYTES
        )
        texts = (
            _predict_main_texts(DomForest(chunk["html"].to_pylist()), trees)
            for chunk in chunks
        )
        return pa.concat_arrays([pa.array([], pa.string()), *texts])

    return pages.withColumn("text", main_text_udf("html")).withColumn(
        "n_chars", length("text").cast("long")
    )


def train_extractor(
    examples: DataFrame, max_pages: int = 2000, max_nodes: int = 400
) -> list[ObliviousTree]:
    """Train the extraction model on rows of ``html`` and the expected main ``text``.

    Samples at most ``max_pages`` pages and ``max_nodes`` nodes per page. Rows with a null in either
    column are ignored. Use :func:`generate_synthetic_examples` if no labelled pages are available.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch["html"].to_pylist(), batch["text"].to_pylist())
            nodes = [
                _label_nodes(html, text, max_nodes).tobytes() for html, text in pages
            ]
            yield pa.record_batch(
                {"draw": batch["draw"], "nodes": pa.array(nodes, pa.binary())}
            )

    valid_examples = examples.select(
        "html", "text", xxhash64("html").alias("draw")
    ).dropna()
    sample = valid_examples.orderBy("draw").limit(max_pages)
    feature_table = sample.mapInArrow(featurise, "draw long, nodes binary").toArrow()
    node_bytes = b"".join(feature_table.sort_by("draw")["nodes"].to_pylist())
    if not node_bytes:
        raise ValueError("there are no pages to learn from")
    nodes = (
        np.frombuffer(node_bytes, np.float32)
        .reshape(-1, _label_nodes("", "", 1).size)
        .T.copy()
    )
    return fit_trees(nodes[1:], nodes[0])


def generate_synthetic_examples(
    spark: SparkSession, num_pages: int = 2000
) -> DataFrame:
    """Generate synthetic pages with common layouts, as rows of ``html`` and main ``text``."""
    html, text = zip(*map(composed_page, range(num_pages)))
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page in the corpus."""
    trees = train_extractor(generate_synthetic_examples(spark))
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"), trees)
    return pages.select("page_id", "url", "text", "n_chars")


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log odds while keeping every kept node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask


def _predict_main_texts(forest: DomForest, trees: Sequence[ObliviousTree]) -> pa.Array:
    roots, parents, *_ = zip(*forest.nodes)
    keep_mask = decode(
        parents, predict_log_odds(trees, compute_node_features(forest)).tolist()
    )
    runs = zip(forest.runs, forest.texts)
    runs = (
        (roots[node], block, text) for (node, block, _), text in runs if keep_mask[node]
    )
    blocks_by_root = {root: [] for root in dict.fromkeys(roots)}
    for (root, _), block_runs in groupby(runs, itemgetter(0, 1)):
        if words := "".join(map(itemgetter(2), block_runs)).split():
            blocks_by_root[root].append(" ".join(words))
    return pa.array(map("\n".join, blocks_by_root.values()), pa.string())


def _label_nodes(html: str, main_text: str, max_nodes: int) -> np.ndarray:
    """Return training rows (label, then features) for at most ``max_nodes`` nodes of one page.

    A node is labelled positive if its subtree has a block whose text is mostly in ``main_text``.
    """
    forest = DomForest([html])
    main_text = " ".join(main_text.split())
    net_matched_chars = np.zeros(len(forest.nodes))
    for (node, _, _), text in zip(forest.runs, forest.texts):
        text = " ".join(text.split())
        net_matched_chars[node] += len(text) if text in main_text else -len(text)
    cumulative_matches = np.concatenate([[0], np.cumsum(net_matched_chars > 0)])
    rows = np.vstack(
        [
            cumulative_matches[forest.ends] > cumulative_matches[:-1],
            compute_node_features(forest),
        ]
    ).T
    return np.random.default_rng(0).permutation(rows)[:max_nodes]
