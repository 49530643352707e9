"""Pipeline that turns raw documents into training shards.

Removes toxic documents, near-duplicates and benchmark contamination, in that order, then mixes
sources to target weights and assigns shards. Each stage is materialized before the next reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from makeready.llm.decontamination import decontaminate
from makeready.llm.jaccard import drop_near_duplicates
from makeready.llm.mixing import mixed_stream
from makeready.llm.sharding import assign_shards, file_order_columns
from makeready.llm.tables import read_corpus
from makeready.llm.toxicity import learn_corpus_lexicon, drop_toxic
from makeready.workspace import create_scratch_folder, scratch_scope

# Limits task memory: a task buffers its input row group on and off heap, plus its output row group.
_ROW_GROUP_BYTES = 16 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.3 or more against a lexicon learned from the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Null and blank texts are kept, as are rows with a null id. Other rows are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different values.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with weights proportional to ``size ** 0.7``, dropping excess rows.

    A null source is treated as its own source. Document text does not affect the result.
    """
    return mixed_stream(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` in file order, so that each shard preserves the source mix.

    No rows are dropped. A null text has the same weight as an empty one.
    """
    return assign_shards(docs, order=file_order_columns())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their ``shard`` and ``slot``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_dir = create_scratch_folder(spark)
        with scratch_scope():
            writer = stage(spark, docs, sf_dir).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.parquet(stage_dir, mode="append")
        docs = spark.read.parquet(stage_dir)
    return docs
