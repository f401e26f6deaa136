"""Test passage deduplication against a brute-force index of all sliding windows and a reference SQL query."""

import random

from appgauge.llm.queries import passage_deduplication
from appgauge.llm.sql import PASSAGE_DEDUPLICATION_SQL
from appgauge.llm.substrings import remove_repeated_passages
from appgauge.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, to_records, values

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window):
    tokenised_docs = [
        (doc_id, (text or "").encode().split()) for doc_id, text in sort_rows(rows)
    ]
    first_doc_by_window = {}
    for doc_id, words in tokenised_docs:
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        passage_deduplication(spark, sample_dir),
        run_corpus_sql(sample_dir, PASSAGE_DEDUPLICATION_SQL),
    )


def test_removes_50_word_match_from_later_document_but_keeps_49_word_match(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, f"{passage} {passage}"),
        (2, "a b\n" + passage.replace(" ", "\t ") + " c"),
        (3, passage.capitalize()),
    ]
    result = {
        row["doc_id"]: row
        for row in to_records(
            remove_repeated_passages(create_documents_df(spark, rows))
        )
    }
    assert [result[doc_id]["n_removed"] for doc_id in (1, 2, 3)] == [0, 50, 0]
    assert (result[2]["kept_text"], result[2]["removed_spans"]) == (
        "a b c",
        [{"start": 2, "end": 52}],
    )


def test_edge_case_rows_match_reference(spark):
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert values(result, *RESULT_COLUMNS) == sort_rows(
        reference_substring_dedup(EDGE_CASE_ROWS, 50)
    )


def test_salting_skewed_buckets_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    rng = random.Random(0)
    noise = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(240)]
    rows = [
        (n, f"{noise[n]} {generate_text(5, 12) if n % 2 else ''} {noise[-n]}")
        for n in range(120)
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window=9, minimiser_words=2, lane_size=12
    )
    assert values(result, *RESULT_COLUMNS) == sort_rows(
        reference_substring_dedup(rows, 9)
    )
