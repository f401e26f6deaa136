"""Test the language, toxicity and quality classifiers on held-out documents and edge cases."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from appgauge.llm.corpus import balanced_sample, in_fold, read_corpus_table
from appgauge.llm.language import identify_languages, train_language_identifier
from appgauge.llm.quality import score_quality, extract_text_features
from appgauge.llm.queries import (
    document_languages,
    train_quality_model,
    quality_scores,
    toxicity_scores,
)
from appgauge.llm.toxicity import score_toxicity, train_toxicity_classifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_records, values


def get_held_out_predictions_and_labels(rows, prediction_col, labels):
    return [
        (row[prediction_col], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result = to_records(document_languages(spark, sample_dir))
    labels = read_rows(sample_dir, "documents", "doc_id", "lang")
    assert len(result) == len(labels)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in result
    )
    assert (
        np.mean(
            [
                y_pred == y_true
                for y_pred, y_true in get_held_out_predictions_and_labels(
                    result, "lang_pred", dict(labels)
                )
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    ("job", "label", "least_f1"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.99)],
)
def test_held_out_f1_exceeds_threshold(spark, large_sample_dir, job, label, least_f1):
    labels = dict(read_rows(large_sample_dir, "labels", "doc_id", label))
    y_pred, y_true = np.array(
        get_held_out_predictions_and_labels(
            to_records(job(spark, large_sample_dir)), "predicted", labels
        )
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > least_f1


@pytest.mark.parametrize("job", [document_languages, toxicity_scores, quality_scores])
def test_predictions_are_independent_of_held_out_labels_source_and_partitioning(
    spark, sample_dir, tmp_path, job
):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, table) for table in ("documents", "labels")
    )
    docs_df = docs_df.withColumns(
        {
            "lang": F.when(in_fold(3, 1), "xx").otherwise(F.col("lang")),
            "source": F.lit("other"),
        }
    )
    labels_df = labels_df.withColumns(
        {
            name: F.abs(F.col(name) - in_fold(5, 0).cast("int"))
            for name in ("quality", "toxic")
        }
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.repartition(2).write.parquet(str(tmp_path / "labels.parquet"))
    assert values(job(spark, str(tmp_path))) == values(job(spark, sample_dir))


def test_language_identification_handles_edge_cases_long_texts_and_unknown_scripts(
    spark,
):
    syllables_by_lang = {
        "aa": "ba ko ri mu te sa lo ni ve du",
        "bb": "sch ütz eng pf ach",
        None: "qq xx",
    }
    rows = [
        (3 * n + k, generate_text(n, 60, syllables), lang)
        for n in range(40)
        for k, (lang, syllables) in enumerate(syllables_by_lang.items())
    ]
    train_df = spark.createDataFrame(
        [*rows, (900, None, "aa"), (901, "12", "cc")],
        "doc_id long, text string, lang string",
    )
    model = train_language_identifier(with_conflicting_columns(train_df), steps=3000)
    assert model.languages == ["aa", "bb"]

    mostly_bb_text = (
        f"{generate_text(1, 2000)} {generate_text(2, 20_000, syllables_by_lang['bb'])}"
    )
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, "12 + 3 ≠ 4 …"),
            (21, "Это совсем другой язык"),
            (22, mostly_bb_text),
        ],
    )
    result = to_records(identify_languages(with_conflicting_columns(docs_df), model))
    predictions = {row["doc_id"]: (row["lang_pred"], row["rejected"]) for row in result}
    assert len(result) == docs_df.count() and {
        predictions[doc_id] for doc_id in (1, 2, 3, 20)
    } == {("und", True)}
    assert (predictions[7], predictions[22]) == (("aa", False), ("bb", False))
    assert predictions[21] in [("aa", True), ("bb", True)]


def test_detects_toxicity_in_unseen_word_forms_and_at_end_of_long_text(spark):
    # Synthetic insults built from two shared stems.
    insults = [
        stem + suffix
        for stem in ("grux", "zolp")
        for suffix in ("ard", "ling", "ish", "o", "face")
    ]
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 40)} {' '.join(insults[n % 8 : n % 8 + 3])} {generate_text(-n, 40)}",
        )
        for n in range(60)
    ]
    docs_df = create_documents_df(
        spark,
        [
            *toxic_rows,
            *((n, generate_text(n, 80)) for n in range(60, 240)),
            (240, None),
        ],
    )
    labels_df = spark.createDataFrame(
        [*((n, int(n < 60)) for n in range(250)), (1, None), (None, 1)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_classifier(
        with_conflicting_columns(docs_df), labels_df.union(labels_df)
    )

    toxic_test_rows = [
        (20, f"{generate_text(500, 50_000)} GRUXARD, Zolpish! gruxo"),
        (21, f"gruxy {generate_text(501, 30)} zolpen gruxum"),
    ]
    scores = values(
        score_toxicity(
            with_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_ROWS + toxic_test_rows)
            ),
            model,
        ),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [20, 21]


@pytest.fixture(scope="module")
def machine(spark, sample_dir):
    return train_quality_model(spark, sample_dir)


def test_factorization_machine_matches_explicit_pairwise_interactions(machine):
    feature_ids, feature_values, _ = features = machine.standardised(
        extract_text_features([generate_text(1, 30).encode()], pa.array([[20]]))
    )
    vectors = machine.factors[feature_ids] * feature_values[:, None]
    expected = (
        machine.bias
        + machine.weights[feature_ids] @ feature_values
        + sum(a @ b for a, b in combinations(vectors, 2))
    )
    assert machine.log_odds(features)[0] == pytest.approx(expected, abs=1e-4)


def test_quality_scoring_handles_edge_cases(spark, machine):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("n_chars", F.col("doc_id"))
    scores = values(score_quality(docs_df, machine), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [
        0,
        0,
        0,
    ] and dict(scores)[9] < 0.3


def test_balanced_sample_caps_size_and_keeps_minority_class(spark):
    docs_df = spark.range(3000).select(
        (F.col("id") % 2000).alias("doc_id"), F.lit("text").alias("text")
    )
    sample_df = balanced_sample(
        docs_df, docs_df.withColumn("kind", F.col("doc_id") < 7), "kind", 100
    )
    assert values(
        sample_df.groupBy("label").agg(F.count("*"), F.count_distinct("doc_id"))
    ) == [(False, 50, 50), (True, 7, 7)]
