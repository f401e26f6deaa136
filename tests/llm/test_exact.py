"""Test exact deduplication against Python and SQL reference implementations."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from appgauge.llm import exact
from appgauge.llm.exact import drop_exact_duplicates, find_exact_duplicates
from appgauge.llm.queries import exact_copy_groups
from appgauge.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from appgauge.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, values


def reference_exact_dedup(rows, select_keep_id):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_keep_id(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        exact_copy_groups(spark, sample_dir),
        run_corpus_sql(sample_dir, EXACT_DUPLICATE_GROUPS_SQL),
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_deduplicates_edge_cases_by_exact_bytes(spark, keep, choose):
    rows = [*EDGE_CASE_ROWS, (20, "one"), (21, "One "), (None, "only without an id")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = sort_rows(reference_exact_dedup(rows, choose))
    assert values(find_exact_duplicates(docs_df, keep)) == expected

    deduped_df = drop_exact_duplicates(docs_df, keep)
    assert deduped_df.dtypes == docs_df.dtypes and set(values(deduped_df)) <= set(
        values(docs_df)
    )
    assert values(deduped_df, "doc_id") == [
        row[:1] for row in sort_rows({row for row in expected if row[3]})
    ]


def test_hash_collisions_and_key_skew_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        exact, "content_hash", lambda content: F.substring(content, 1, 1)
    )
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    rows = list(
        enumerate(
            ["apple"] * 60
            + ["apricot", "apricot", "avocado", "banana", "banana", "cherry"]
        )
    )
    assert values(find_exact_duplicates(create_documents_df(spark, rows))) == sort_rows(
        reference_exact_dedup(rows, min)
    )
    assert values(
        drop_exact_duplicates(create_documents_df(spark, rows)), "doc_id"
    ) == [(0,), (60,), (62,), (63,), (65,)]
