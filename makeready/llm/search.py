"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so postings are never shuffled and frequent terms are
spread across all shards. Query terms are weighted with corpus-wide statistics and sent to every
shard in bounded blocks. Scores are therefore comparable across shards, and merging the per-shard
top-k results gives the exact global top-k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from makeready.llm.arrays import rechunk_batches, runs
from makeready.llm.selection import bloom_semi_join, deduplicate_by_id
from makeready.llm.tables import read_corpus
from makeready.llm.wand import (
    MAX_DOCS_PER_SHARD,
    SHARD_SCHEMA,
    Bm25Params,
    ShardSearcher,
    build_shard,
    compute_term_counts,
)
from makeready.operators.joins import lookup
from makeready.workspace import materialize

_QUERY_CHUNK_BYTES = 4 << 20


def build_index(docs: DataFrame, shard_bytes: int = 16 << 20) -> DataFrame:
    """Index the full ``text`` of each document into a materialized table with one row per shard.

    Each shard covers about ``shard_bytes`` of text. Null and empty texts count as zero-length
    documents. Rows with the same ``doc_id`` are merged into one document with the maximum text,
    and rows with a null id are dropped.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_bytes = shard_bytes // MAX_DOCS_PER_SHARD + 1
        return map(
            build_shard, rechunk_batches(batches, "text", shard_bytes, row_bytes)
        )

    return materialize(
        _prepare_texts(docs, "doc_id").mapInArrow(build_shards, SHARD_SCHEMA),
        rows_per_file=1,
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_terms: int = 1 << 19,
) -> DataFrame:
    """Return the top ``k`` documents per query: ``query_id``, ``rank``, ``doc_id`` and ``score``.

    A query is the set of terms in its full ``text``, each weighted by the IDF
    ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six decimal places, and ties are
    broken by lowest id. Documents must contain a query term to match, so a null or empty query has
    no hits. Ids are handled as in :func:`build_index`. Each task holds about ``block_terms`` query
    terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    doc_lengths = index.select(explode("lengths").alias("length"))
    num_docs, mean_length = doc_lengths.agg(count("*"), avg("length")).first()

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _search_shard(
                    ShardSearcher(row, mean_length, bm25), row["asked"].values, k
                )

    query_blocks = _build_query_blocks(
        _prepare_texts(queries, "query_id"), index, num_docs, block_terms
    )
    shard_hits = index.crossJoin(query_blocks.hint("shuffle_replicate_nl")).mapInArrow(
        search_shards, "query_id long, hits array<struct<doc_id: long, score: double>>"
    )
    # The global top k documents are all in the k shards with the highest-ranked first hits.
    top_shards = _top_k_hits(
        shard_hits.selectExpr("*", "hits[0].score score", "hits[0].doc_id doc_id"), k
    )
    ranked = _top_k_hits(top_shards.select("query_id", inline("hits")), k)
    return ranked.select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches in the corpus for each document whose id is divisible by 100."""
    docs = read_corpus(spark, data_dir)
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs), queries)


def _prepare_texts(texts: DataFrame, id_col: str) -> DataFrame:
    return deduplicate_by_id(
        texts.select(col(id_col).cast("long"), "text").dropna(subset=id_col), id_col
    )


def _build_query_blocks(
    queries: DataFrame, index: DataFrame, num_docs: int, block_terms: int
) -> DataFrame:
    """Group IDF-weighted query terms into one ``asked`` array per block, never splitting a query."""
    query_terms = materialize(
        queries.mapInArrow(_extract_distinct_terms, "query_id long, term string")
    )
    index_terms = index.select(
        inline(arrays_zip("terms", "frequencies")).alias("term", "df")
    )
    matched_terms = bloom_semi_join(index_terms, query_terms, ["term"])
    doc_frequencies = matched_terms.groupBy("term").agg(F.sum("df").alias("df"))
    idf = log1p((num_docs - col("df") + 0.5) / (col("df") + 0.5)).alias("weight")
    block_id = pmod(xxhash64("query_id"), lit(query_terms.count() // block_terms + 1))
    blocks = (
        lookup(query_terms, doc_frequencies, ["term"])
        .groupBy(block_id)
        .agg(collect_list(struct("query_id", "term", idf)).alias("asked"))
    )
    return materialize(blocks.select("asked"), rows_per_file=1)


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text", _QUERY_CHUNK_BYTES):
        vocabulary, term_ids, row_indices, _ = compute_term_counts(chunk["text"])
        columns = {
            "query_id": chunk["query_id"].take(row_indices),
            "term": vocabulary.take(term_ids),
        }
        yield pa.record_batch(columns)


def _search_shard(
    searcher: ShardSearcher, query_terms: pa.StructArray, k: int
) -> pa.RecordBatch:
    query_ids, terms, weights = query_terms.sort(by="query_id").flatten()
    query_ids, terms, weights = (
        query_ids.to_numpy(),
        searcher.term_numbers(terms),
        weights.to_numpy(),
    )
    starts, sizes = runs(query_ids)
    spans = map(slice, starts, starts + sizes)
    doc_ids, scores = zip(
        *(searcher.top(terms[span], weights[span], k) for span in spans)
    )
    hits = pa.record_batch(
        {"doc_id": np.concatenate(doc_ids), "score": np.concatenate(scores)}
    )
    offsets = np.cumsum([0, *map(len, doc_ids)])
    hits = pa.ListArray.from_arrays(offsets, hits.to_struct_array())
    return pa.record_batch({"query_id": query_ids[starts], "hits": hits}).filter(
        np.diff(offsets) > 0
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(score_window)).filter(
        col("rank") <= k
    )
