"""Test each pipeline stage, the end-to-end pipeline, and every query on empty tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from appgauge.llm import __main__ as command_line
from appgauge.llm.corpus import read_corpus_table
from appgauge.llm.quality import score_quality
from appgauge.llm.queries import JOBS, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def survivors(spark, sample_dir):
    return values(corpus_pipeline.run(spark, sample_dir), "doc_id", "decoded_sha256")


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "benchmark", "conversations", "embeddings"):
        read_corpus_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{corpus_dir}/{table}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_retains_most_documents_unchanged_and_drops_duplicates_and_low_quality(
    sample_dir, survivors
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    low_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(sample_dir, "labels", "doc_id", "quality")
        if quality == 0
    }
    assert all(
        digest == sha256(texts[doc_id].encode()).hexdigest()
        for doc_id, digest in survivors
    )
    assert 0.7 * len(texts) < len(survivors) == len({digest for _, digest in survivors})
    assert len(low_quality_ids & set(dict(survivors))) <= 0.05 * len(low_quality_ids)


def test_each_stage_removes_expected_documents(spark, sample_dir, survivors):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    first, second, third, *_ = sorted(
        (texts[doc_id] for doc_id, _ in survivors), key=len, reverse=True
    )
    (benchmark_text,), *_ = read_rows(sample_dir, "benchmark", "text")
    rows = [
        (1, "spam " * 400),
        (2, second),
        (3, second),
        (4, first),
        (5, f"{first} more"),
        (6, f"{third} {benchmark_text}"),
    ]
    docs, ids_by_stage = (
        create_documents_df(spark, rows).withColumn("n_chars", F.length("text")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sample_dir)
        ids_by_stage.append([doc_id for (doc_id,) in values(docs, "doc_id")])
    assert ids_by_stage == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 4, 6], [3, 4], [3, 4]]


# Indices into `EDGE_CASE_ROWS` of the rows each stage retains. The classifier's rows are derived from its scores.
EDGE_CASE_RETAINED_IDS = {
    "quality_classifier": None,
    "exact_dedup": [1, 2, 3, 4, 5, 6, 8, 12, 13, 14, 15],
    "simhash_near_dedup": [0, 3, 4, 5, 6, 11, 12, 13, 14],
    "benchmark_decontamination": range(len(EDGE_CASE_ROWS)),
}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_expected_edge_case_rows_unchanged(
    spark, sample_dir, name
):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert filtered_df.dtypes == docs.dtypes and set(
        values(filtered_df.drop("tags"))
    ) <= set(values(docs.drop("tags")))
    if EDGE_CASE_RETAINED_IDS[name]:
        expected = sort_rows(
            EDGE_CASE_ROWS[index] for index in EDGE_CASE_RETAINED_IDS[name]
        )
    else:
        expected = values(
            score_quality(docs, train_quality_model(spark, sample_dir)).filter(
                "score >= 0.3"
            ),
            "doc_id",
            "text",
        )
    assert expected and values(filtered_df, "doc_id", "text") == expected


def test_tokenise_round_trips_edge_case_rows(spark, sample_dir):
    tokens_df = corpus_pipeline.tokenise(
        spark,
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        sample_dir,
    )
    expected = sort_rows(
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert values(tokens_df, "doc_id", "decoded_sha256") == expected


def test_cli_writes_output_under_job_name(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["exact_copy_groups", "--input", sample_dir, "--output", output])
    output_df = spark.read.parquet(f"{output}/exact_copy_groups")
    assert values(output_df, "doc_id") == sorted(
        read_rows(sample_dir, "documents", "doc_id")
    )


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_tables_give_an_empty_result(spark, empty_corpus_dir, job):
    assert values(job(spark, empty_corpus_dir)) == []
