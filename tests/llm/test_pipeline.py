"""End-to-end pipeline tests on a corpus that exercises all five stages."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    build_documents_df,
    apply_random_edits,
    make_low_quality_text,
    prose,
    with_conflicting_columns,
)

CLEAN_DOCS = [(n, prose(n, 150)) for n in range(100)]
LOW_QUALITY_DOCS = [(n, make_low_quality_text(n, 80)) for n in range(100, 140)]
BENCHMARK_ITEM = prose(900, 40)
# The email address and phone number are fictitious.
INJECTED_DOCS = [
    (200, CLEAN_DOCS[1][1]),
    (201, apply_random_edits(CLEAN_DOCS[2][1], 1, seed=1)),
    (202, f"{prose(202, 100)}\n{apply_random_edits(BENCHMARK_ITEM, 3, seed=1)}"),
    (203, f"{prose(203, 200)} ann [at] example.org, +1 555 010 4477"),
    (204, None),
    (None, ""),
    CLEAN_DOCS[3],
]


def write_corpus(spark, output_dir, rows):
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in rows[:140] if doc_id % 10
    ]
    tables = {
        "documents": with_conflicting_columns(
            build_documents_df(spark, rows).selectExpr("*", "length(text) AS n_chars")
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)] * bool(rows), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
    )


def test_each_stage_removes_only_targeted_content(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    clean_ids = list(range(100))
    extra_ids_by_stage = [[3, 200, 201, 202, 203], [202, 203], [203], [203]]
    for (_, run_stage), extra_ids in zip(
        corpus_pipeline.STAGES[:-1], extra_ids_by_stage, strict=True
    ):
        docs_df = run_stage(spark, docs_df, corpus_dir).checkpoint()
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            clean_ids + extra_ids
        )
    assert {row.doc_id: row.text for row in docs_df.collect()} == dict(CLEAN_DOCS) | {
        203: f"{prose(203, 200)} <EMAIL>, <PHONE>"
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_pipeline_packs_retained_documents(spark, corpus_dir):
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in packed_rows) == [*range(100), 203]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
