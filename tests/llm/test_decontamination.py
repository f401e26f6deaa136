"""Test spaced-seed search against a brute-force comparison of all documents, benchmark items and offsets."""

import random
from itertools import combinations

import numpy as np
import pytest

from appgauge.llm import decontamination, prefilter
from appgauge.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_benchmark_overlaps,
)
from appgauge.llm.queries import benchmark_overlaps
from appgauge.llm.tasks import map_batches
from appgauge.llm.words import normalise_text
from appgauge.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_records, values


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def has_overlap(text, item):
    doc_words, item_words = text.split(), item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + pos < len(doc_words) and doc_words[offset + pos] == word
            for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 16]) >= 13 for start in range(len(item_words))
        ):
            return True
    return False


def test_sixteen_word_window_allows_any_three_substitutions_but_not_four(spark):
    item_words = [f"word{pos}" for pos in range(16)]
    substitutions = [*combinations(range(16), 3), *combinations(range(16), 4)]
    texts = (
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    )
    result_df = find_benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)),
        items(spark, [(1, " ".join(item_words))]),
    )
    assert values(result_df, "doc_id", "contaminated") == [
        (n, len(positions) == 3) for n, positions in enumerate(substitutions)
    ]


@pytest.mark.parametrize(
    ("lane_size", "filter_words", "common_from"),
    [(1000, 1 << 23, 64), (2, 1, 64), (2, 1, 0)],
)
def test_fuzzy_overlaps_match_brute_force_across_salting_and_filter_settings(
    spark, monkeypatch, lane_size, filter_words, common_from
):
    monkeypatch.setattr(decontamination, "COMMON_SEED_ITEMS", common_from)
    monkeypatch.setattr(prefilter, "MOST_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    benchmark_texts = [generate_text(n, 20 + 3 * n) for n in range(8)]
    texts = []
    for doc_id in range(120):
        fragment = rng.choice(benchmark_texts).split()[rng.randint(0, 10) :]
        altered = " ".join(
            "other" if rng.random() < 0.25 else word for word in fragment
        )
        texts.append(
            f"{generate_text(100 + doc_id, doc_id % 5)} {altered} {generate_text(300 + doc_id, doc_id % 3)}"
        )
    docs_df = create_documents_df(spark, enumerate(texts))
    benchmark_df = items(spark, enumerate(benchmark_texts))
    result = to_records(
        find_benchmark_overlaps(docs_df, benchmark_df, lane_size=lane_size)
    )
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(benchmark_texts)
        if has_overlap(text, item)
    }
    assert {
        (row["doc_id"], overlap["item_id"])
        for row in result
        for overlap in row["overlaps"]
    } == expected
    assert 30 < len(expected) < 110


def test_overlap_reports_word_offsets_ignoring_case_and_punctuation(spark):
    item_words = [f"mötß{pos}" for pos in range(20)]
    text = (
        "Two words: “"
        + ",\n".join(
            word.upper() for word in [*item_words[:9], "other", *item_words[10:]]
        )
        + "”, and more"
    )
    (record,) = to_records(
        find_benchmark_overlaps(
            create_documents_df(spark, [(1, text)]),
            items(spark, [(5, " ".join(item_words))] * 2),
        )
    )
    assert record["overlaps"] == [{"item_id": 5, "start": 2, "end": 22, "matched": 19}]


def test_shared_prefix_does_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    prefix = "which of the following statements is not true"
    benchmark_rows = [
        (n, f"{prefix} " + " ".join(f"item{n}word{pos}" for pos in range(72)))
        for n in range(30)
    ]
    doc_rows = [
        (n, benchmark_rows[n][1] if n % 7 == 0 else f"{prefix} {generate_text(n, 30)}")
        for n in range(30)
    ]
    result = to_records(
        find_benchmark_overlaps(
            create_documents_df(spark, doc_rows),
            items(spark, benchmark_rows),
            lane_size=4,
        )
    )
    full_overlap = {"start": 0, "end": 80, "matched": 80}
    expected = {
        n: [{"item_id": n, **full_overlap}] if n % 7 == 0 else [] for n in range(30)
    }
    assert {row["doc_id"]: row["overlaps"] for row in result} == expected


def test_shared_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    def map_batches_spy(rows, columns, batch_fn):
        if "item_context" in rows.columns:
            pair_counts.append(rows.count())
        return map_batches(rows, columns, batch_fn)

    pair_counts = []
    prefix = "which of the following statements is not true"
    monkeypatch.setattr(decontamination, "map_batches", map_batches_spy)
    benchmark_rows = [
        (n, f"{prefix} " + " ".join(f"item{n}word{pos}" for pos in range(12)))
        for n in range(10_000)
    ]
    doc_rows = [
        (
            n,
            (
                benchmark_rows[n][1]
                if n % 100 == 0
                else f"{prefix} {generate_text(n, 30)}"
            ),
        )
        for n in range(2000)
    ]
    contaminated_df = find_benchmark_overlaps(
        create_documents_df(spark, doc_rows), items(spark, benchmark_rows)
    ).filter("contaminated")
    assert values(contaminated_df.select("doc_id", "overlaps.item_id")) == [
        (n, [n]) for n in range(0, 2000, 100)
    ]
    assert pair_counts[0] < 1000


def test_short_items_require_full_match_and_unspaced_scripts_match_by_character(spark):
    question = "What is the capital of France today?"
    chinese = "下列哪一项不是光合作用所需要的条件请从以下四个选项中选择"
    benchmark_df = items(spark, [(1, question), (2, chinese), (3, "Name three primes")])
    texts = [
        f"Quiz: {question.upper()}",
        f"问题{chinese.replace('需要', '必需')}答案",
        "now name three primes.",
        "name three odd primes and what is the capital of Spain today",
        chinese[:10],
    ]
    result_df = find_benchmark_overlaps(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert values(result_df.select("doc_id", "overlaps.item_id")) == [
        (0, [1]),
        (1, [2]),
        (2, [3]),
        (3, []),
        (4, []),
    ]


def test_reports_every_item_span_when_document_contains_entire_benchmark(spark):
    benchmark_texts = [
        " ".join(f"item{n}word{pos}" for pos in range(30)) for n in range(300)
    ]
    docs_df = create_documents_df(spark, [(1, "\n".join(benchmark_texts))])
    (record,) = to_records(
        find_benchmark_overlaps(docs_df, items(spark, enumerate(benchmark_texts)))
    )
    assert record["overlaps"] == [
        {"item_id": n, "start": 30 * n, "end": 30 * n + 30, "matched": 30}
        for n in range(300)
    ]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_hashes, absent_hashes = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 1_008_000), [8000]
    )
    hash_filter = prefilter.Sieve.of(
        spark.createDataFrame(inserted_hashes[:, None].tolist(), "seed long"), "seed"
    )
    assert hash_filter.passing(inserted_hashes).tolist() == list(
        range(len(inserted_hashes))
    )
    assert len(hash_filter.passing(absent_hashes)) < len(absent_hashes) / 10_000


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    last_eight_words = " ".join(generate_text(3, 70_000).split()[-8:])
    benchmark_df = items(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "two words"),
            (None, "again " * 20),
            (4, last_eight_words),
        ],
    )
    clean_rows = [row for row in values(docs_df) if row[0] not in (5, 9, 10, 2**63 - 1)]
    assert values(drop_contaminated(docs_df, benchmark_df)) == clean_rows
    assert (
        find_benchmark_overlaps(docs_df, benchmark_df).filter("contaminated").count()
        == 4
    )
    assert values(drop_contaminated(docs_df, items(spark, []))) == values(docs_df)
    assert values(drop_contaminated(docs_df, items(spark, [(1, None)]))) == values(
        docs_df
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_flags_all_exact_matches_in_sample_and_few_other_documents(spark, sample_dir):
    def normalise(text):
        return b" ".join(normalise_text(text.encode()).split())

    benchmark_texts = [
        normalise(text) for (text,) in read_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalise(text)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in values(
            benchmark_overlaps(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )
