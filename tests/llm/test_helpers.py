"""Test the array helpers and the prefilter against simple reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from appgauge.llm import prefilter
from appgauge.llm.arrays import unique_with_inverse, stable_argsort
from appgauge.llm.tasks import rebatch_by_group
from appgauge.llm.words import Words
from tests.support import values


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_stable_argsort_and_unique_match_reference_for_any_int64(numbers):
    keys = np.array(numbers, np.int64)
    unique_keys, inverse = unique_with_inverse(keys)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    assert (
        unique_keys.tolist() == sorted(set(numbers))
        and unique_keys[inverse].tolist() == numbers
    )


@given(st.lists(st.text("a\0é \n\x1c", max_size=60).map(str.encode)))
def test_words_split_on_whitespace_and_hash_without_collisions(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.numbered().to_pylist() == expected
    assert (
        len(set(words.hashes()))
        == len(set(expected))
        == len(set(zip(words.hashes(), expected)))
    )


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_never_splits_a_group(keys, input_batch_size, target_batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_batch_size)
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, "key", target_batch_size)
    ]
    assert sum(rebatched, []) == keys and all(
        a[-1] < b[0] for a, b in zip(rebatched, rebatched[1:])
    )


@pytest.mark.parametrize(
    ("most_words", "most_candidates"), [(1 << 23, 1200), (2, 10_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_candidates
):
    monkeypatch.setattr(prefilter, "MOST_FILTER_WORDS", most_words)
    candidates, non_candidates = map(
        values, prefilter.split_candidates(spark.range(10_000), "id", spark.range(1000))
    )
    assert sorted(candidates + non_candidates) == values(spark.range(10_000))
    assert (
        candidates[:1000] == values(spark.range(1000))
        and len(candidates) <= most_candidates
    )
