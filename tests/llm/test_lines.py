"""Test line deduplication against a brute-force line count and check the accuracy of its Bloom filters."""

import random
from collections import defaultdict

import pytest

from appgauge.llm import lines
from appgauge.llm.lines import (
    LineRule,
    build_repeated_line_filter,
    might_contain,
    remove_repeated_lines,
)
from appgauge.llm.queries import line_deduplication
from appgauge.llm.sql import LINE_DEDUPLICATION_SQL
from appgauge.operators import skew
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal

BOILERPLATE_NOTICE = "All rights are reserved here"


def reference_line_dedup(rows, rule):
    def normalise_line(line):
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalise_line, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)

    def is_dropped(doc_id, line):
        matching_ids = doc_ids_by_line[normalise_line(line)]
        select_keep_id = min if rule.keep == "smallest" else max
        is_repeated = (
            len(normalise_line(line)) >= rule.least_length
            and len(matching_ids) >= rule.least_documents
        )
        return is_repeated and doc_id != select_keep_id(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )

    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        dropped_indices = [
            i for i, line in enumerate(doc_lines) if is_dropped(doc_id, line)
        ]
        yield doc_id, len(doc_lines), dropped_indices, "\n".join(
            line for line in doc_lines if not is_dropped(doc_id, line)
        )


def run_line_dedup(docs_df, *args):
    deduped_df = remove_repeated_lines(docs_df, *args)
    return sort_rows(
        map(
            tuple,
            deduped_df.select(
                "doc_id", "n_lines", "dropped_lines", "kept_text"
            ).collect(),
        )
    )


def generate_pages(count):
    """Generate pages from a pool of lines with varied case and whitespace; every third page ends with boilerplate."""
    rng = random.Random(1)
    line_pool = [generate_text(seed, 1 + seed % 7) for seed in range(count)] + [
        "",
        "É" * 19,
        "É" * 20,
    ]
    formatters = [str, str.upper, " \t{}\r".format, "{} ".format]
    pages = (
        [rng.choice(formatters)(rng.choice(line_pool)) for _ in range(rng.randrange(9))]
        for _ in range(count)
    )
    return [
        (doc_id, "\n".join(page_lines + [BOILERPLATE_NOTICE] * (doc_id % 3 == 0)))
        for doc_id, page_lines in enumerate(pages)
    ]


def test_dedup_requires_three_documents_and_twenty_code_points_and_keeps_all_copies_in_one_document(
    spark,
):
    two_doc_line = "a line that is in just two of them"
    short_line = "é" * 19
    accented_line = "é" * 20
    rows = [
        (
            1,
            f"{BOILERPLATE_NOTICE}\n{two_doc_line}\n{two_doc_line}\n{short_line}\n{accented_line}",
        ),
        (
            2,
            f" {BOILERPLATE_NOTICE.upper()}\r\n{two_doc_line}\n{short_line}\n{accented_line.upper()}\n",
        ),
        (
            3,
            f"{BOILERPLATE_NOTICE}\n{short_line}\n{accented_line}\n{BOILERPLATE_NOTICE}",
        ),
    ]
    result = run_line_dedup(create_documents_df(spark, rows), LineRule(keep="largest"))
    assert [row[:3] for row in result] == [(1, 5, [0]), (2, 5, [0]), (3, 4, [])]


@pytest.mark.parametrize(
    "rule", [LineRule(keep="largest"), LineRule(least_length=0, least_documents=2)]
)
def test_matches_brute_force_with_edge_cases_and_conflicting_columns(spark, rule):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_pages(60),
        (None, BOILERPLATE_NOTICE),
        (99, f"{BOILERPLATE_NOTICE}\nown\n" * 5000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "1 AS kept_text", "2 AS line", "3 AS listing"
    )
    assert run_line_dedup(docs_df, rule) == sort_rows(reference_line_dedup(rows, rule))


def test_sharding_salting_and_filter_saturation_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(lines, "MOST_FILTER_WORDS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 2)
    rows = generate_pages(400)
    assert run_line_dedup(
        create_documents_df(spark, rows), LineRule(), 300
    ) == sort_rows(reference_line_dedup(rows, LineRule()))


def test_repeated_line_filter_finds_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    unique_lines, repeated_lines = (
        [f"{kind} line number {n:08}" for n in range(2000)]
        for kind in ("unique", "repeated")
    )
    # A line repeated within a single document counts as one occurrence.
    texts = [
        *repeated_lines,
        *(f"{line}\n{line}" for line in unique_lines),
        *repeated_lines,
    ]
    bloom_filter = build_repeated_line_filter(
        create_documents_df(spark, enumerate(texts)), LineRule(), shard_words=1024
    )
    assert might_contain(bloom_filter, map(str.encode, repeated_lines)).all()
    assert might_contain(bloom_filter, map(str.encode, unique_lines)).mean() < 0.005


def test_empty_input_returns_empty_result_with_expected_columns(spark):
    deduped_df = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, []))
    )
    assert deduped_df.isEmpty() and deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "dropped_lines",
        "kept_text",
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        line_deduplication(spark, sample_dir),
        run_corpus_sql(sample_dir, LINE_DEDUPLICATION_SQL),
    )
