"""Build one shard of an inverted index and search it with block-max WAND.

WAND (Broder et al., 2003) scores a document only if the upper bounds on its term scores add up to
the k-th best score so far, and Ding and Suel (2011) compute those bounds per block of postings.
Here the pivot test runs on arrays instead of cursors:

- The *lead* posting lists, for a query's rare terms, are short and are scanned in full.
- The *tail* posting lists, for its frequent terms, hold most postings but add little to the score.
  They are never scanned; each only contributes the maximum of the block containing the document.
- A document whose bound reaches the threshold is a pivot. Only then is it looked up in the tail
  lists. Pivots are scored highest bound first, and each batch raises the threshold for the rest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from makeready.llm.arrays import encode_words, concat_ranges, runs, split_words

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, frequencies array<long>, "
    "postings binary, counts binary"
)
MAX_DOCS_PER_SHARD = 1 << 16
SCORE_DIGITS = 6

_BLOCK_SIZE = 4
_TAIL_SHARE_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75


def compute_term_counts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and each posting's term id, text index and count.

    Postings are sorted by term, then text. Terms are lower-cased runs of letters and digits. Each
    distinct word is analysed once.
    """
    words, word_ids, doc_idx = split_words(texts)
    normalised = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", " ")
    vocabulary, term_ids, parent_idx = encode_words(pc.split_pattern(normalised, " "))
    sizes = np.bincount(parent_idx, minlength=len(words)).astype(np.int32)
    pairs = term_ids[
        concat_ranges((np.cumsum(sizes) - sizes)[word_ids], sizes[word_ids])
    ].astype(np.int64)
    pairs *= len(texts)
    pairs += np.repeat(doc_idx, sizes[word_ids])
    pairs.sort()
    starts, counts = runs(pairs)
    return vocabulary, *np.divmod(pairs[starts], len(texts)), counts


def build_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Index at most ``MAX_DOCS_PER_SHARD`` rows of ``doc_id`` and ``text`` into a single row."""
    # Sort by length: documents of similar length score similarly, which keeps block maxima tight.
    docs = docs.take(pc.sort_indices(pc.binary_length(docs["text"])))
    vocabulary, term_ids, doc_idx, counts = compute_term_counts(docs["text"])
    lengths = np.bincount(doc_idx, counts, len(docs)).astype(np.int64)
    frequencies = np.bincount(term_ids, minlength=len(vocabulary))
    arrays = dict(
        doc_ids=docs["doc_id"],
        lengths=lengths,
        terms=vocabulary,
        frequencies=frequencies,
    )
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            },
            "postings": [doc_idx.astype("<u2").tobytes()],
            "counts": [counts.astype("<u4").tobytes()],
        }
    )


class ShardSearcher:
    """Search one shard, normalising by the mean document length of the corpus, not of the shard."""

    def __init__(
        self, shard: pa.StructScalar, mean_length: float, bm25: Bm25Params
    ) -> None:
        self.doc_ids = shard["doc_ids"].values.to_numpy()
        self.fully_scored = 0
        self._terms = shard["terms"].values
        self._sizes = shard["frequencies"].values.to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._postings = np.frombuffer(shard["postings"].as_buffer(), "<u2")

        counts = np.frombuffer(shard["counts"].as_buffer(), "<u4")
        relative_lengths = shard["lengths"].values.to_numpy() / mean_length
        self._impacts = (bm25.k1 * (1 - bm25.b + bm25.b * relative_lengths))[
            self._postings
        ]
        self._impacts += counts
        np.divide(counts * (bm25.k1 + 1), self._impacts, out=self._impacts)

        tail_ids = np.flatnonzero(
            self._sizes > _TAIL_SHARE_THRESHOLD * len(self.doc_ids)
        )
        self._tail_rows = np.full(len(self._sizes), -1)
        self._tail_rows[tail_ids] = np.arange(len(tail_ids))
        num_blocks = -(-len(self.doc_ids) // _BLOCK_SIZE)
        self._tail = np.zeros((num_blocks * _BLOCK_SIZE, len(tail_ids)))
        posting_idx = concat_ranges(self._starts[tail_ids], self._sizes[tail_ids])
        tail_rows = np.repeat(np.arange(len(tail_ids)), self._sizes[tail_ids])
        self._tail[self._postings[posting_idx], tail_rows] = self._impacts[posting_idx]
        self._block_maxima = (
            self._tail.reshape(num_blocks, _BLOCK_SIZE, len(tail_ids))
            .max(axis=1)
            .T.copy()
        )

    def term_numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id in this shard, or -1 if it is not in the vocabulary."""
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy()

    def top(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents containing any of ``term_ids``."""
        term_ids, weights = term_ids[term_ids >= 0], weights[term_ids >= 0]
        is_lead = self._tail_rows[term_ids] < 0
        lead_scores = self._walk(term_ids[is_lead], weights[is_lead])
        tail_rows = self._tail_rows[term_ids[~is_lead]]
        weights = weights[~is_lead]
        tail_bounds = np.repeat(weights @ self._block_maxima[tail_rows], _BLOCK_SIZE)
        bounds = lead_scores + tail_bounds[: len(lead_scores)]
        tail_weights = np.bincount(tail_rows, weights, self._tail.shape[1])

        pivots, batch_size = np.flatnonzero(bounds), 4 * k
        top_docs, scores = pivots[:0], bounds[:0]
        while len(pivots):
            pivots = pivots[
                np.argpartition(-bounds[pivots], min(batch_size, len(pivots) - 1))
            ]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            exact_scores = lead_scores[batch] + self._tail[batch] @ tail_weights
            top_docs = np.concatenate([top_docs, batch[exact_scores > 0]])
            scores = np.concatenate(
                [scores, exact_scores[exact_scores > 0].round(SCORE_DIGITS)]
            )
            order = np.lexsort([self.doc_ids[top_docs], -scores])[:k]
            top_docs, scores = top_docs[order], scores[order]
            if len(top_docs) == k:
                pivots = pivots[bounds[pivots] >= scores[-1] - 10.0**-SCORE_DIGITS]
            self.fully_scored += len(batch)
            batch_size *= 2
        return self.doc_ids[top_docs], scores

    def _walk(self, term_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self._sizes[term_ids]
        posting_idx = concat_ranges(self._starts[term_ids], sizes)
        scores = self._impacts.take(posting_idx) * np.repeat(weights, sizes)
        return np.bincount(self._postings.take(posting_idx), scores, len(self.doc_ids))
