import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, index_by_id, create_df, prose
from tillbook.workspace import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

QUESTION, STORY = prose(1, 30), prose(2, 20_000)
CLEAN_TEXTS = {doc_id: prose(doc_id, 40 + doc_id) for doc_id in range(10, 50)}

# The low-quality texts and the email address are synthetic.
LOW_QUALITY_TEXTS = {
    doc_id: f"{prose(doc_id, 1)} " * doc_id for doc_id in range(50, 80)
}
INJECTED_TEXTS = {
    100: STORY,
    101: f"{STORY} postscript",
    102: CLEAN_TEXTS[10],
    103: f"{prose(3, 40)} {QUESTION}",
    104: f"{prose(4, 40)} jane@example.org",
    105: None,
    106: "",
}


def write_source(spark, folder, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_TEXTS)) for doc_id in texts]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    items_df = create_df(
        spark, [(1, QUESTION)] if texts else [], "item_id long, text string"
    )
    items_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_applies_its_transform_and_preserves_clean_documents(spark, folder):
    texts = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    docs = write_source(spark, folder, texts)
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    results = []
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(
            stage(apply_stage(spark, results[-1] if results else docs, folder))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    high_quality, deduplicated, decontaminated, redacted, packed = results
    retained_ids = {row.doc_id for row in high_quality.collect()} - {None}
    assert retained_ids - {105, 106} == texts.keys() - LOW_QUALITY_TEXTS.keys() - {
        105,
        106,
    }
    assert index_by_id(deduplicated).keys() == retained_ids - {101, 102, 106}
    assert index_by_id(decontaminated).keys() == (
        retained_ids := retained_ids - {101, 102, 103, 106}
    )
    texts[104] = f"{prose(4, 40)} [EMAIL]"
    assert {
        doc_id: (row.text, row.n_chars) for doc_id, row in index_by_id(redacted).items()
    } == {doc_id: (texts[doc_id], len(texts[doc_id] or "")) for doc_id in retained_ids}
    assert {row.doc_id for row in packed.collect()} == retained_ids


@pytest.mark.parametrize(
    "texts",
    [CLEAN_TEXTS | LOW_QUALITY_TEXTS, {}],
    ids=["some documents", "empty tables"],
)
def test_pipeline_end_to_end(spark, folder, texts):
    write_source(spark, folder, texts)
    packed = corpus_pipeline.run(spark, folder, f"{folder}/stages").collect()
    assert spark.read.parquet(f"{folder}/stages/pii_redaction").count() == len(packed)
    assert sorted(row.doc_id for row in packed) == sorted(
        texts.keys() - LOW_QUALITY_TEXTS.keys()
    )


def test_resumes_from_failed_stage(spark, folder, monkeypatch):
    write_source(spark, folder, CLEAN_TEXTS)
    started_stages, failing_stages = [], {"second"}

    def make_filter_stage(name, doc_id):
        def apply_stage(spark, docs, sf_dir):
            started_stages.append(name)
            filtered_df = docs.filter(F.col("doc_id") != doc_id)
            error = F.raise_error("the write stops").cast("string")
            return (
                filtered_df.withColumn("text", error)
                if name in failing_stages
                else filtered_df
            )

        return name, apply_stage

    stages = [
        make_filter_stage("first", 10),
        make_filter_stage("second", 11),
        make_filter_stage("third", 12),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="the write stops"):
        corpus_pipeline.run(spark, folder, f"{folder}/stages")
    failing_stages.clear()
    result = corpus_pipeline.run(spark, folder, f"{folder}/stages", resume=True)
    assert started_stages == ["first", "second", "second", "third"]
    assert index_by_id(result).keys() == CLEAN_TEXTS.keys() - {10, 11, 12}
    with pytest.raises(ValueError, match="output folder"):
        corpus_pipeline.run(spark, folder, resume=True)
