from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.texts import apply_random_edits, generate_text
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, score string, row string"


def write_data_folder(spark, data_dir, documents=(), labels=(), benchmark=()):
    make_df(spark, DOCUMENTS_SCHEMA, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = make_df(spark, "item_id bigint, text string", benchmark)
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(11)
    benchmark_text = generate_text(rng, 30)
    # "zorp" is a placeholder for a toxic term.
    texts = {n: generate_text(rng, 150) + " zorp zorp" * (n < 40) for n in range(400)}
    texts |= {
        400: texts[50],
        401: apply_random_edits(rng, texts[51], 1),
        402: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    texts |= {403: None, 404: ""}
    documents = [
        (n, text, "web" if n % 4 else None, "mine", "mine") for n, text in texts.items()
    ]
    labels = [(n, int(n < 40)) for n in range(5, 300)]
    data_dir = write_data_folder(
        spark, tmp_path, [*documents, documents[60]], labels, [(1, benchmark_text)]
    )

    docs, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", "score", "row"]
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())

    assert ids_by_stage["toxicity"] == sorted([60, *range(40, 405)])
    assert ids_by_stage["near_duplicates"] == [*range(40, 400), 402, 403, 404]
    assert ids_by_stage["decontamination"] == [*range(40, 400), 403, 404]
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    stream = docs.orderBy("shard", "slot").collect()
    web_share = 1 / (1 + (91 / 271) ** 0.7)
    assert all(row[:5] == documents[row.doc_id] for row in stream)
    assert Counter(row.source for row in stream)[None] == 91
    for length in range(len(stream)):
        assert (
            abs(
                sum(row.source == "web" for row in stream[:length]) - web_share * length
            )
            < 1.1
        )
    assert {row.shard for row in stream} == set(range(24))


def test_removes_long_fully_contaminated_document(spark, tmp_path):
    benchmark_text = generate_text(Random(12), 30)
    texts = [f"{benchmark_text} " * 800, "clean"]
    documents = [(n, text, "web", "mine", "mine") for n, text in enumerate(texts)]
    data_dir = write_data_folder(
        spark, tmp_path, documents, benchmark=[(1, benchmark_text)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert (
        corpus_pipeline.remove_benchmark_leaks(spark, docs, data_dir).collect()
        == documents[1:]
    )


def test_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path))
    assert result.columns[-2:] == ["shard", "slot"] and result.count() == 0
